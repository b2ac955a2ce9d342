"""Landed search-response pages: parsing, flattening and arrival order.

A page body is JSON ``{"resultats": [offer, ...]}``. End-of-results pages (``{}``), error
pages (``{"message": ...}``) and bodies cut off mid-way carry no ``resultats`` array after
parsing with the declared schema, so they yield no rows and never fail the job.

Arrival order of page offers is ``fetched_at``, then ``source_file``, then the position in
``resultats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlens.session import work_dir

from offerlens.operators.dedup import first_per_key
from offerlens.schemas import OFFER_FIELDS, PAGE_BODY

PAGE_KEYS = ["source_file", "run_id", "page_start"]
ARRIVAL_ORDER = ["fetched_at", "source_file", "position"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with their ``resultats`` array parsed (null for unusable bodies); body dropped.

    Parsing an object ignores what follows it, so a body also has to be one whole JSON value.
    """
    one_value = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    parsed = F.when(one_value, F.from_json(F.col("body"), PAGE_BODY, {"mode": "PERMISSIVE"}))
    return pages.select(*[c for c in pages.columns if c != "body"], parsed.getField("resultats").alias("resultats"))


def page_offers(pages: DataFrame) -> DataFrame:
    """Only the pages whose body is valid JSON holding a ``resultats`` array."""
    return parse_pages(pages).filter(F.col("resultats").isNotNull())


def flatten_pages(pages: DataFrame) -> DataFrame:
    """One row per offer element: page columns, 0-based ``position`` and the offer fields."""
    valid = page_offers(pages)
    exploded = valid.select(
        *[c for c in valid.columns if c != "resultats"],
        F.posexplode("resultats").alias("position", "offer"),
    )
    return exploded.select(
        *[c for c in exploded.columns if c not in ("offer", "position")],
        F.col("position").cast("long").alias("position"),
        *[F.col("offer").getField(f).alias(f) for f in OFFER_FIELDS],
    )


def page_offsets(valid_pages: DataFrame, partitions: int) -> DataFrame:
    """Number of offer elements in all pages before each page, in (fetched_at, source_file) order.

    A global running sum would need a window over every page in one partition. Instead the
    narrow page keys are range-partitioned by the order, running sums are taken within each
    range, and the totals of the earlier ranges (one row per range, at most ``partitions``)
    are added through a broadcast join. The ranged keys are checkpointed so both uses see
    the same assignment of pages to ranges.
    """
    work_dir(valid_pages.sparkSession)
    keys = valid_pages.select("source_file", "fetched_at", F.size("resultats").cast("long").alias("_n"))
    ranged = (
        keys.repartitionByRange(partitions, "fetched_at", "source_file")
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_range").orderBy("fetched_at", "source_file").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = ranged.withColumn("_cum", F.sum("_n").over(within))
    totals = local.groupBy("_range").agg(F.sum("_n").alias("_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    return local.join(F.broadcast(offsets), "_range").select(
        "source_file", (F.col("_base") + F.col("_cum") - F.col("_n")).alias("page_offset")
    )


def ingest_pages(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every offer element of the usable pages, with its 1-based ``ingest_order``.

    Nothing is deduplicated: a retried page gives its offers again.
    """
    spark = pages.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    valid = page_offers(pages)
    offsets = page_offsets(valid, partitions)
    flat = flatten_pages(pages)
    ordered = flat.join(offsets, "source_file").withColumn(
        "ingest_order", F.col("page_offset") + F.col("position") + F.lit(1)
    )
    return ordered.select(*PAGE_KEYS, "position", "ingest_order", *OFFER_FIELDS)


def first_page_arrivals(flat: DataFrame) -> DataFrame:
    """First arrival of each id among flattened page offers (all null ids form one key)."""
    return first_per_key(flat, ["id"], [F.col(c).asc() for c in ARRIVAL_ORDER])


def pages_to_raw(pages: DataFrame) -> DataFrame:
    """The deduplicated nested raw offer table built from landed pages.

    Columns: the offer fields plus ``source_file`` and ``position`` of the first arrival.
    Retried pages add nothing, and the result does not depend on file order.
    """
    firsts = first_page_arrivals(flatten_pages(pages))
    return firsts.select(*OFFER_FIELDS, "source_file", "position")
