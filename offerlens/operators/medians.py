"""Exact medians of groups of any size.

``median`` gathers a group's values in one task. Here equal values are counted first, and the distinct
ones are sorted over all tasks, so a large group lies in several ranges. Running counts within the
ranges, and the totals of earlier ranges, show which values stand in the middle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import work_dir


def exact_medians(df: DataFrame, keys: Sequence[str], value: str, name: str, weight: Column | None = None) -> DataFrame:
    """``keys`` and the exact median ``name`` of each group's values that are not null.

    An even count gives the mean of the two middle values. Null is a key like any other; groups
    without values have no row. ``weight`` says how often a row counts, once by default.
    """
    work_dir(df.sparkSession)
    times = F.lit(1) if weight is None else weight
    counted = df.where(F.col(value).isNotNull()).groupBy(F.struct(*keys).alias("key"), F.col(value).alias("value"))
    ranged = counted.agg(F.sum(times).alias("times")).repartitionByRange("key", "value")
    # Both uses below must see the same ranges, so these are written down.
    ranged = ranged.withColumn("range", F.spark_partition_id()).checkpoint()

    totals = ranged.groupBy("key", "range").agg(F.sum("times").alias("here"))
    whole, earlier = Window.partitionBy("key"), Window.partitionBy("key").orderBy("range")
    starts = totals.select(
        "key", "range", (F.sum("here").over(earlier) - F.col("here")).alias("before"), F.sum("here").over(whole).alias("all")
    )
    within = Window.partitionBy("key", "range").orderBy("value")
    placed = ranged.withColumn("upto", F.sum("times").over(within)).join(starts, ["key", "range"])
    last = F.col("before") + F.col("upto")
    middle = [F.floor((F.col("all") + more) / 2) for more in (1, 2)]
    holds = [(last - F.col("times") < rank) & (rank <= last) for rank in middle]
    medians = placed.where(holds[0] | holds[1]).groupBy("key").agg(((F.min("value") + F.max("value")) / 2).alias(name))
    return medians.select("key.*", name)
