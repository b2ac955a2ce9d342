"""Labelled examples for the text classifiers: a sample of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.llm.storage import stored
from offerlens.llm.words import blocks, shingles_of, words_of


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int) -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` labelled documents of each class, stored.

    ``learn`` selects the labels that may be used. Which of them are taken depends on a hash of
    ``doc_id`` alone, so reruns take the same ones. Labels other than 0 and 1 are ignored; a
    document labelled twice counts as 1 if one of its labels is.
    """
    known = labels.where(learn).select("doc_id", F.col(label).cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    taken = [known.where(F.col("label") == value).orderBy(*order).limit(per_class) for value in (0, 1)]
    chosen = taken[0].union(taken[1]).groupBy("doc_id").agg(F.max("label").alias("label"))
    # At most 2 * per_class ids are broadcast.
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "label", "text")
    return stored(without_copies(examples), "examples")


def without_copies(examples: DataFrame) -> DataFrame:
    """One example of each group that shares its least or greatest shingle, as most near copies do.

    Otherwise the words of one text with many copies would seem to mark its class.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, data, at in blocks(batch["text"]):
                sets = shingles_of(words_of(data, at), 5)
                texts = np.split(sets.hashes.view(np.int64), sets.ends[:-1])
                ends = [pa.array([int(pick(x)) if len(x) else 0 for x in texts]) for pick in (np.min, np.max)]
                part = batch.slice(place.start, len(texts))
                yield pa.RecordBatch.from_arrays([*part.columns, *ends], [*part.schema.names, "least", "most"])

    fields = [*examples.schema.fields, T.StructField("least", T.LongType()), T.StructField("most", T.LongType())]
    left = examples.mapInArrow(sketch, T.StructType(fields))
    for end in ("least", "most"):
        one = F.min_by(F.struct("doc_id", "label", "text", "most"), "doc_id").alias("one")
        left = left.groupBy("label", end).agg(one).select("one.*")
    return left.select("doc_id", "text", "label")


def held_out(remainder: int, of: int) -> Column:
    """Whether the checksum of ``doc_id`` as text leaves this remainder; such rows are for testing."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder
