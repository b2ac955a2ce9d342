"""Exact token counts of every prefix of a text, without encoding it again for each question.

The tokens of a piece of text under byte-pair encoding end in exactly one way: the last token
is the one that stands unmerged beside the last token of what comes before it. So one pass
over a piece gives the count of each of its prefixes. Pieces repeat, and their counts are kept;
a text's counts are those of its pieces, added up.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.storage import read_table

#: How byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
#: Characters of pieces and pairs of tokens that are remembered, and characters counted at a time.
KEPT_CHARS, KEPT_PAIRS, GROUP_CHARS = 10_000_000, 500_000, 4_000_000


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class PrefixCounter:
    """Token counts under the byte-level BPE tokenizer that a ``.json`` file's content describes."""

    def __init__(self, content: str) -> None:
        described = json.loads(content)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[x] for x in token)
        merges = [x.split(" ") if isinstance(x, str) else x for x in described["model"]["merges"]]
        self.ranks = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(merges)}
        self.tokens = {bytes([x]) for x in range(256)} | {a + b for a, b in self.ranks}
        lengths: list[set[int]] = [set() for _ in range(256)]
        for token in self.tokens:
            lengths[token[-1]].add(len(token))
        self.lengths = [sorted(x, reverse=True) for x in lengths]
        self.special = [x["content"] for x in described.get("added_tokens", [])]
        self.stands: dict[tuple[bytes, bytes], bool] = {}
        self.pieces: dict[str, bytes] = {}
        self.kept_chars = 0
        self.split = regex.compile(SPLIT)
        self.space = regex.compile(r"\s{2,}(?=\S)")

    def merged(self, data: bytes) -> list[bytes]:
        """The tokens of a few bytes, merging the pair of the lowest rank first."""
        none = len(self.ranks)
        rank_of = lambda at: self.ranks.get((parts[at], parts[at + 1]), none)
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [rank_of(i) for i in range(len(parts) - 1)]
        while ranks and (lowest := min(ranks)) < none:
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of(at)
            if at:
                ranks[at - 1] = rank_of(at - 1)
        return parts

    def stand_apart(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens next to each other stay two tokens."""
        if len(self.stands) >= KEPT_PAIRS:
            self.stands.clear()
        apart = (left, right) not in self.ranks and self.merged(left + right) == [left, right]
        self.stands[left, right] = apart
        return apart

    def learn(self, pieces: Iterable[str]) -> None:
        """Work out the counts of new pieces; in sorted order, they share those of their beginnings."""
        wanted = set(pieces)
        if self.kept_chars > KEPT_CHARS:
            self.pieces.clear()
            self.kept_chars = 0
        tokens, lengths, stands = self.tokens, self.lengths, self.stands
        before, counts, last = b"", [0], [b""]
        for piece in sorted(wanted.difference(self.pieces)):
            data = piece.encode()
            same, most = 0, min(len(before), len(data))
            while same < most and before[same] == data[same]:
                same += 1
            del counts[same + 1 :], last[same + 1 :]
            for end in range(same + 1, len(data) + 1):
                for length in lengths[data[end - 1]]:
                    start = end - length
                    if start < 0 or (token := data[start:end]) not in tokens:
                        continue
                    if start and (apart := stands.get((last[start], token))) is None:
                        apart = self.stand_apart(last[start], token)
                    if not start or apart:
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
            before = data
            if len(data) > len(piece):  # only prefixes that end with a character count
                found = array("I", [n for n, byte in zip(counts[1:], data[1:] + b" ", strict=True) if byte & 0xC0 != 0x80])
            else:
                found = array("I", counts[1:])
            if piece in LONG_CONTRACTIONS:
                found[1] = 2  # its first two characters alone are a mark and a letter
            self.pieces[piece] = found.tobytes()
            self.kept_chars += len(piece)

    def ordinary_counts(self, text: str, pieces: list[str] | None = None) -> np.ndarray:
        """Item i is the number of tokens of the first i characters, special strings being ordinary text.

        ``pieces`` are the text's pieces, if they have been split off and learned.
        """
        if pieces is None:
            self.learn(pieces := self.split.findall(text))
        counts = np.zeros(len(text) + 1, np.int64)
        if not pieces:
            return counts
        within = np.frombuffer(b"".join(map(self.pieces.__getitem__, pieces)), np.uint32)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        whole = within[np.cumsum(sizes) - 1].astype(np.int64)
        counts[1:] = within + np.repeat(np.cumsum(whole) - whole, sizes)
        # White space before a word gives its last character to the word, unless the text ends there.
        for run in self.space.finditer(text):
            counts[run.end()] = counts[run.start()] + len(self.merged(run[0].encode()))
        return counts

    def counts_of(self, texts: list[str]) -> list[np.ndarray]:
        """``prefix_counts`` of each text; together they take less time."""
        split = [None if any(special in text for special in self.special) else self.split.findall(text) for text in texts]
        self.learn(chain.from_iterable(pieces for pieces in split if pieces))
        ordinary = [pieces is not None and self.ordinary_counts(text, pieces) for text, pieces in zip(texts, split)]
        return [self.prefix_counts(text) if counts is False else counts for text, counts in zip(texts, ordinary)]

    def prefix_counts(self, text: str) -> np.ndarray:
        """Item i is the number of tokens of the first i characters, a special string being one token."""
        if not any(special in text for special in self.special):
            return self.ordinary_counts(text)
        counts, start = [np.zeros(1, np.int64)], 0
        for found in regex.finditer("|".join(map(regex.escape, self.special)), text):
            until = self.ordinary_counts(text[start : found.end() - 1])[1:]  # its beginning is ordinary text
            before = counts[-1][-1]
            one = (until[found.start() - start - 1] if found.start() > start else 0) + 1
            counts += [until + before, np.array([before + one])]
            start = found.end()
        return np.concatenate([*counts, self.ordinary_counts(text[start:])[1:] + counts[-1][-1]])


def grouped(texts: pa.Array, chars: int) -> Iterator[list[str]]:
    """The texts in lists of about so many characters; a longer text is alone."""
    group, size = [], 0
    for text in texts:
        text = text.as_py()
        if group and size + len(text) > chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


@lru_cache(maxsize=2)
def counter(content: str) -> PrefixCounter:
    return PrefixCounter(content)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512, keep_prefixes: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``limit_chars`` of every whole text.

    ``tokenizer`` is the path of a byte-level BPE ``.json`` file that the driver can read.
    ``limit_chars`` is the length of the longest prefix with at most ``limit`` tokens. With
    ``keep_prefixes``, item i of ``prefix_tokens`` is the count of the first i characters. A null
    text is empty and has no tokens; repeated rows are counted one by one.
    """
    with open(tokenizer, encoding="utf-8") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())
    text = F.coalesce(F.col("text"), F.lit(""))
    source = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("limit_chars", T.LongType())]
    if keep_prefixes:
        added.append(T.StructField("prefix_tokens", T.ArrayType(T.LongType())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_of = counter(content.value).counts_of
        for batch in batches:
            totals, within, kept = [], [], []
            for group in grouped(batch["text"], GROUP_CHARS):
                for counts in counts_of(group):
                    totals.append(int(counts[-1]))
                    within.append(len(counts) - 1 - int(np.argmax(counts[::-1] <= limit)))
                    if keep_prefixes:
                        kept.append(counts)
            columns = [batch["doc_id"], batch["n_bytes"], pa.array(totals, pa.int64()), pa.array(within, pa.int64())]
            if keep_prefixes:
                columns.append(pa.array(kept, pa.list_(pa.int64())))
            names = ["doc_id", "n_bytes", "n_tokens", "limit_chars", "prefix_tokens"][: len(columns)]
            yield pa.RecordBatch.from_arrays(columns, names)

    return source.mapInArrow(count, T.StructType([*source.schema.fields[:2], *added]))


def token_report(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    Without a path, the tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer, limit)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "limit_chars")
