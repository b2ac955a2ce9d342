"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than the space and the control characters 9 to 13; the letters
A to Z count as lower case. Hashes have 64 bits and are the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time. Hashing takes many times their memory, so a longer text is hashed in
#: stretches that end between its words.
BLOCK_BYTES = 250_000

SEPARATOR = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 2**64)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads small differences over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class Words(NamedTuple):
    """Word hashes of consecutive texts; text i has ``hashes[ends[i - 1]:ends[i]]``."""

    hashes: np.ndarray
    counts: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.counts)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts, with the end; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Slices of the column with about BLOCK_BYTES of text, as ``text_bytes`` gives them."""
    data, at = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(at, at[first] + BLOCK_BYTES, "right")) - 1)
        yield slice(first, last), data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def bounds(data: np.ndarray, at: np.ndarray, separator: np.ndarray = SEPARATOR) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end; no word goes on from one text into the next."""
    inside = ~separator[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = at[:-1][np.diff(at) > 0]
    starts[filled] = inside[filled]
    ends[filled[1:] - 1] = inside[filled[1:] - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


class Hasher:
    """Hashes stretches of a block of bytes through the sums of a polynomial over the block."""

    def __init__(self, data: np.ndarray, fold_case: bool = True) -> None:
        terms = BYTE_VALUES[LOWER[data] if fold_case else data]
        terms *= powers(BASE, len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self.sums[1:])
        self.inverse = powers(BASE_INVERSE, len(data) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def stretches(starts: np.ndarray, ends: np.ndarray) -> Iterator[slice]:
    """Consecutive words that span about BLOCK_BYTES; a longer word is alone."""
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + BLOCK_BYTES, "right")))
        yield slice(first, last)
        first = last


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for some in stretches(starts, ends):
        base = starts[some][0]
        hashes[some] = Hasher(data[base : ends[some][-1]]).hashes(starts[some] - base, ends[some] - base)
    return hashes


def words_of(data: np.ndarray, at: np.ndarray) -> Words:
    starts, ends = bounds(data, at)
    return Words(word_hashes(data, starts, ends), np.diff(np.searchsorted(starts, at)))


def shingles_of(words: Words, size: int, short: bool = False) -> Words:
    """Hashes of ``size`` consecutive words; a text with fewer words has them all as one shingle.

    With ``short``, the last words of each text also begin shingles, which end with the text.
    """
    total = len(words.hashes)
    left = np.repeat(words.ends, words.counts) - np.arange(total)  # words from here to the text's end
    hashes = words.hashes * np.uint64(BASE)
    for step in range(1, min(size, total)):
        factor = np.uint64(pow(BASE, 2 * step + 1, 2**64))
        hashes[: total - step] += np.where(left[: total - step] > step, words.hashes[step:] * factor, np.uint64(0))
    if short:
        return Words(mixed(hashes), words.counts)
    whole = (left == np.repeat(words.counts, words.counts)) & (left < size)
    counts = np.where(words.counts >= size, words.counts - size + 1, np.minimum(words.counts, 1))
    return Words(mixed(hashes[(left >= size) | whole]), counts)


def distinct(items: Words) -> Words:
    """The distinct hashes of each text, in ascending order."""
    found, start = [], 0
    for end in items.ends:
        found.append(np.unique(items.hashes[start:end]))
        start = end
    return Words(np.concatenate(found) if found else items.hashes, np.array([len(x) for x in found], np.int64))
