"""Document fingerprints: short strings that are as alike as the texts they stand for.

A fingerprint is a MinHash signature: for each of PERMUTATIONS universal hash functions, the
last byte of the least value over the text's shingles. Two texts agree in each with a
probability equal to the share of shingles that they have in common.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.near_duplicates import confirmed
from offerlens.llm.storage import stored
from offerlens.llm.words import Words, blocks, mixed, shingles_of, words_of

PERMUTATIONS = 128
SHINGLE_WORDS = 5
BAND_ROWS = 5

FACTORS = mixed(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
TERMS = mixed(np.arange(1001, PERMUTATIONS + 1001, dtype=np.uint64))


def signatures(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of PERMUTATIONS bytes per text. A text without words has the byte 255 throughout.

    Shingles end at every word, so the first ones are shorter; an edit at the end of a short
    text then leaves those before it as they were.
    """
    words = words_of(data, at)
    backwards = Words(words.hashes[::-1], words.counts[::-1])
    shingles = shingles_of(backwards, SHINGLE_WORDS, short=True).hashes[::-1]
    found = np.full((len(words.counts), PERMUTATIONS), 255, np.uint8)
    filled = np.flatnonzero(words.counts)
    if len(filled):
        starts = (words.ends - words.counts)[filled]
        for i, (factor, term) in enumerate(zip(FACTORS, TERMS, strict=True)):
            least = np.minimum.reduceat(shingles * factor + term, starts)
            found[filled, i] = mixed(least).astype(np.uint8)
    return found


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each whole text, in hexadecimal; a null text counts as empty."""
    return pa.array([row.tobytes().hex() for _, data, at in blocks(texts) for row in signatures(data, at)], pa.string())


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of common shingles, from 0 to 1."""
    byte = lambda print_, i: F.substr(print_, i * 2 + 1, F.lit(2))
    places = F.sequence(F.lit(0), F.lit(PERMUTATIONS - 1))
    same = F.size(F.filter(places, lambda i: byte(one, i) == byte(other, i))) / PERMUTATIONS
    return F.greatest((same - 1 / 256) / (1 - 1 / 256), F.lit(0.0))  # one byte in 256 agrees by chance


def similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Pairs ``a`` < ``b`` of documents that share ``percent`` percent of their shingles.

    Documents whose fingerprints agree on a band of BAND_ROWS bytes are compared with the least
    of them, on full shingle sets; groups of copies so give one pair per copy.
    """
    width = 2 * BAND_ROWS
    prints = docs.where("text is not null").select("doc_id", fingerprint("text").alias("print"))
    bands = F.array(*[F.substr("print", F.lit(i * width + 1), F.lit(width)) for i in range(PERMUTATIONS // BAND_ROWS)])
    banded = stored(prints.select("doc_id", F.posexplode(bands).alias("band", "key")), "bands")
    least = stored(banded.groupBy("band", "key").agg(F.min("doc_id").alias("a")), "band-heads")
    pairs = banded.join(least, ["band", "key"]).where("a < doc_id").select("a", F.col("doc_id").alias("b")).distinct()
    return confirmed(docs, stored(pairs, "pairs"), SHINGLE_WORDS, percent)


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprints of texts, and how like they are to an edited version and to the next text.

    ``versions`` has ``doc_id``, ``text``, ``edited_text`` and ``next_text``, none of them null.
    """
    prints = versions.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        fingerprint("text").alias("fingerprint"),
        fingerprint("edited_text").alias("edited_fingerprint"),
        fingerprint("next_text").alias("next_fingerprint"),
    )
    return prints.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
