"""Mixing sources to target weights by a low-discrepancy schedule.

The documents of a source stand one after the other in a random but fixed order, over and over.
This stream is cut into blocks of equal length, about BLOCK_WORDS words. The schedule deals out
slots: multiples of the golden ratio, modulo 1, fall evenly into intervals as wide as the
sources' targets, so any stretch of the schedule has the mix of the whole. The n-th slot of a
source takes the n-th block of its stream.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 2_048
GOLDEN = (math.sqrt(5) - 1) / 2
#: Slots dealt out at a time.
CHUNK = 1 << 16
WEIGHTS = (3, 1, 2)


def share_out(sizes: Sequence[int], weights: Sequence[float], budget: float, most: float, least: float) -> np.ndarray:
    """Targets of sources, as words: ``budget`` times all sizes, shared by weight.

    No target exceeds ``most`` times its source's size; the excess goes to the others by weight.
    Each source has ``least`` times its size before the rest is shared.
    """
    sizes, weights = np.array(sizes, float), np.array(weights, float)
    room = (most - least) * sizes
    order = np.argsort(room / weights, kind="stable")
    left = (budget - least) * sizes.sum() - np.append(0, np.cumsum(room[order]))[:-1]
    sharing = np.cumsum(weights[order][::-1])[::-1]
    level = np.max(left / sharing, initial=0)  # what the sources that aren't full get for a weight of 1
    return least * sizes + np.minimum(level * weights, room)


def golden_sources(first: int, count: int, bounds: np.ndarray) -> np.ndarray:
    """The source of each slot from ``first`` on; ``bounds`` are the upper ends of the sources' intervals."""
    points = (np.arange(first, first + count) * GOLDEN + 0.5) % 1
    return np.minimum(np.searchsorted(bounds, points, "right"), len(bounds) - 1)


def ranked_slots(spark: SparkSession, slots: int, bounds: np.ndarray) -> DataFrame:
    """``slot``, ``place`` (of its source) and ``rank`` among the source's slots."""

    def dealt(row: int) -> np.ndarray:
        return golden_sources(row * CHUNK, min(CHUNK, slots - row * CHUNK), bounds)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch["id"].to_pylist():
                places, counts = np.unique(dealt(row), return_counts=True)
                columns = [pa.array(np.full(len(places), row)), pa.array(places), pa.array(counts)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "place", "slots"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, before in zip(batch["id"].to_pylist(), batch["before"].to_pylist(), strict=True):
                places = dealt(row)
                ranks = np.empty(len(places), np.int64)
                for known in before:
                    own = places == known["place"]
                    ranks[own] = known["rank"] + np.arange(np.count_nonzero(own))
                columns = [pa.array(np.arange(len(places)) + row * CHUNK), pa.array(places), pa.array(ranks)]
                yield pa.RecordBatch.from_arrays(columns, ["slot", "place", "rank"])

    chunks = spark.range(-(-slots // CHUNK))
    counts = chunks.mapInArrow(count, "id long, place long, slots long")
    earlier = Window.partitionBy("place").orderBy("id")
    before = counts.withColumn("rank", F.sum("slots").over(earlier) - F.col("slots"))
    before = before.groupBy("id").agg(F.collect_list(F.struct("place", "rank")).alias("before"))
    return before.mapInArrow(deal, "slot long, place long, rank long")


def streams(sized: DataFrame) -> DataFrame:
    """``start``: how many words of the same source come before each document in its stream."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = batch["size"].to_numpy()
            starts = total + np.cumsum(sizes) - sizes
            total += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(starts), pa.array(np.full(len(batch), part))], [*batch.schema.names, "start", "part"]
            )

    order = ["place", F.xxhash64("doc_id"), "doc_id"]
    kind = sized.schema["doc_id"].dataType.simpleString()
    sorted_docs = sized.select("doc_id", "place", "size").repartitionByRange(*order).sortWithinPartitions(*order)
    schema = f"doc_id {kind}, place long, size long, start long, part long"
    local = stored(sorted_docs.mapInArrow(add_up, schema), "streams")
    # One row for each task and source: what earlier tasks hold of the source.
    parts = local.groupBy("place", "part").agg(F.sum("size").alias("words"), F.min("start").alias("first"))
    earlier = F.sum("words").over(Window.partitionBy("place").orderBy("part")) - F.col("words")
    parts = stored(parts.select("place", "part", (earlier - F.col("first")).alias("shift")), "stream-parts")
    return local.join(parts, ["place", "part"]).select(
        "doc_id", "place", "size", (F.col("start") + F.col("shift")).alias("start")
    )


def mix_sources(
    docs: DataFrame, budget: float = 1.5, most: float = 2.0, least: float = 0.0, weights: Sequence[float] = WEIGHTS
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The schedule, the documents with their sizes, and the sources with their targets.

    Sources are ordered by code point, null last, and weigh ``weights``, repeating; ``share_out``
    says what the other numbers do. The schedule has ``slot``, ``doc_id``, and the words that it
    takes there, ``first_word`` and ``words``; a document may come again in later slots. A null
    text has no words. Documents without words are in no slot. Repeated rows are taken each.

    The totals of sources, one row for each, pass through the driver.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    repeated = [weights[i % len(weights)] for i in range(len(totals))]
    targets = share_out([row["size"] for row in totals], repeated, budget, most, least)
    slots = math.ceil(targets.sum() / BLOCK_WORDS)
    bounds = np.cumsum(targets) / max(targets.sum(), 1)
    rows = [(i, row["source"], row["size"], float(targets[i])) for i, row in enumerate(totals)]
    source_kind = docs.schema["source"].dataType.simpleString()
    sources = spark.createDataFrame(rows, f"place long, source {source_kind}, source_size long, target double")
    dealt = stored(ranked_slots(spark, slots, bounds), "slots")
    counts = dealt.groupBy("place").agg(F.count("*").alias("blocks"))
    # A source too small to have been dealt a slot gets one of its own, at the end.
    sources = stored(
        sources.join(F.broadcast(counts), "place", "left").withColumn("missed", F.isnull("blocks") & (F.col("target") >= 1))
        .withColumn("blocks", F.coalesce("blocks", F.lit(1))),
        "sources",
    )
    own = sources.where("missed").select((F.lit(slots) + F.col("place")).alias("slot"), "place", F.lit(0).cast("long").alias("rank"))
    documents = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
    documents = documents.select("doc_id", "place", "size", "source_size", "target", "blocks")
    placed = streams(documents.where("size > 0")).join(sources.drop("source"), "place")
    cycle = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))).alias("cycle")
    block = F.floor("target") / F.col("blocks")
    passes = placed.select("*", cycle, block.alias("block")).select(
        "doc_id", "place", "blocks", "block",
        (F.col("start") + F.col("cycle") * F.col("source_size")).alias("start"), "size", F.floor("target").alias("until"),
    )
    passes = passes.where("start < until").withColumn("end", F.least(F.col("start") + F.col("size"), "until"))
    last = F.col("blocks") - 1
    ranks = F.sequence(
        F.greatest(F.least(F.floor(F.col("start") / F.col("block")) - 1, last), F.lit(0).cast("long")),
        F.least(F.floor(F.col("end") / F.col("block")), last),
    )
    cut = passes.select("*", F.explode(ranks).alias("rank"))
    low = F.ceil(F.col("rank") * F.col("block"))
    high = F.when(F.col("rank") == last, F.col("until")).otherwise(F.ceil((F.col("rank") + 1) * F.col("block")))
    taken = cut.select(
        "doc_id", "place", "rank", "start", F.greatest("start", low).alias("from"), F.least("end", high).alias("to")
    ).where("from < to")
    schedule = taken.join(dealt.union(own), ["place", "rank"]).select(
        "slot", "doc_id", (F.col("from") - F.col("start")).alias("first_word"), (F.col("to") - F.col("from")).alias("words")
    )
    return schedule, documents, sources


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from every document."""
    schedule, documents, _ = mix_sources(read_table(spark, tables_dir, "documents"))
    nothing = F.lit(None).cast("long")
    rows = documents.select("doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("words")).unionByName(
        schedule.select("doc_id", nothing.alias("size"), nothing.alias("source_size"), F.lit(None).cast("double").alias("target"), "words")
    )
    return rows.groupBy("doc_id").agg(
        F.max("size").alias("size"),
        F.max("source_size").alias("source_size"),
        F.max("target").alias("target"),
        F.sum("words").alias("taken"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents in the order of a mix that has each at least once, and up to twice.

    Whole documents are repeated, as often as the mix takes all their words. Rows that repeat a
    ``doc_id``, null included, stay together and are each repeated as often as the others.
    """
    schedule, documents, _ = mix_sources(docs, least=1.0)
    sizes = documents.select("doc_id", "size", F.lit(0).cast("long").alias("words"), F.lit(None).cast("long").alias("slot"))
    taken = schedule.select("doc_id", F.lit(0).cast("long").alias("size"), "words", "slot")
    copies = sizes.unionByName(taken).groupBy("doc_id").agg(F.sum("size").alias("size"), F.sum("words").alias("words"), F.min("slot").alias("slot"))
    repeats = F.greatest(F.lit(1), F.floor(F.col("words") / F.col("size")).cast("int"))
    times = F.when(F.col("size") > 0, repeats).otherwise(1)
    placed = copies.select(
        F.col("doc_id").alias("__id"), F.coalesce("slot", F.lit(0)).alias("__slot"), F.explode(F.sequence(F.lit(1), times)).alias("__copy")
    )
    joined = docs.join(stored(placed, "placements"), F.col("doc_id").eqNullSafe(F.col("__id")))
    order = ["__slot", "doc_id", "__copy"]
    return joined.repartitionByRange(*order).sortWithinPartitions(*order).select(docs.columns)
