"""Keeping one row per key.

``first_per_key`` ranks rows within a key with ``row_number`` and keeps rank 1. Spark plans
this as a partial ``WindowGroupLimit`` before the shuffle, so every map task sends at most
one row per key: a key that holds a third of all rows costs one row per partition, not a
third of the data in one task. A null key is a key like any other, so all null ids form one
group, as ``drop_duplicates`` does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` value: the first by ``order`` (give a total order to be deterministic)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).filter(F.col(_RANK) == 1).drop(_RANK)


def dedup_offers(raw: DataFrame, key: str = "id", arrival: str = "ingest_seq") -> DataFrame:
    """First-arrived row for each offer id (smallest ``ingest_seq``); later copies are dropped.

    Rows equal in ``ingest_seq`` are full copies, so any of them may win a tie. The result
    does not depend on row order or partitioning, and applying it twice changes nothing.
    """
    return first_per_key(raw, [key], [F.col(arrival).asc()])
