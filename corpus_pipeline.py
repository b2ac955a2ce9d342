"""From raw documents to packed training rows: each stage works on what the one before kept.

``run(spark, tables_dir)`` reads ``documents``, ``labels`` and ``benchmark`` there and returns the
packed rows. The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
"""

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from offerlens.llm.decontamination import find_leaks
from offerlens.llm.mixing import mixed_documents
from offerlens.llm.near_duplicates import near_duplicates
from offerlens.llm.packing import pack_tokens
from offerlens.llm.storage import read_table, stored
from offerlens.llm.toxicity import score_toxicity

#: Text that passes to a Python worker at a time; a longer text passes alone.
BATCH_BYTES = 4_000_000


def in_small_batches(stage: Callable) -> Callable:
    """The stage with the session's Arrow batches bounded by size: 10,000 whole texts may take much memory."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, tables_dir)

    return bounded


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose ids are not among those rejected."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without(docs, score_toxicity(docs, read_table(spark, tables_dir, "labels")).where("toxic"))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without(docs, near_duplicates(docs).where("not kept"))


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without(docs, find_leaks(docs, read_table(spark, tables_dir, "benchmark")))


@in_small_batches
def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed_documents(docs)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pack_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("token_output", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
