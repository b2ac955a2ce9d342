"""Exact top-k search by inner product, with a table of distances to many pivots.

By the triangle inequality, two vectors are at least as far apart as their distances to any pivot
differ; the largest difference gives the best bound. Together with the lengths of both vectors it
limits their inner product. Candidates lie in small groups with similar distances. Each query
evaluates the groups in the order of their limits until no further one can enter the result; whole
blocks of groups are ruled out in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import read_table, stored
from offerlens.llm.vectors import block_bounds, in_blocks, matrix, products, search_blocks, whole_numbers

PIVOTS = 32
#: Pivots are picked far from each other among this many rows, which a hash of their ids selects.
PIVOT_SAMPLE = 1_024
#: Candidates evaluated together, and queries handled at a time.
GROUP, QUERIES = 512, 1_024
#: Stands below all scores.
NOTHING = -(2**63)


def pick_pivots(rows: DataFrame, width: int) -> np.ndarray:
    """Rows of a bounded sample, each as far as possible from those picked before."""
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("vector").toArrow()
    vectors = matrix(sample["vector"], len(sample)).astype(float)
    pivots, apart = [], np.full(len(vectors), np.inf)
    while len(pivots) < PIVOTS and apart.max(initial=0) > 0:
        pivots.append(vectors[np.argmax(apart)])
        apart = np.minimum(apart, ((vectors - pivots[-1]) ** 2).sum(axis=1))
    return np.array(pivots).reshape(-1, width)


def with_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The rows with ``length`` squared, ``distances`` to all pivots and ``nearest``, the closest one."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch["vector"], len(batch)).astype(float)
            lengths = (vectors**2).sum(axis=1)
            squares = np.stack([((vectors - pivot) ** 2).sum(axis=1) for pivot in pivots], axis=1)
            ends = np.arange(len(batch) + 1, dtype=np.int32) * len(pivots)
            distances = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.sqrt(squares).ravel()))
            columns = [*batch.columns, pa.array(lengths), distances, pa.array(squares.argmin(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "length", "distances", "nearest"])

    return rows.mapInArrow(measure, "vec_id long, vector array<long>, length double, distances array<double>, nearest long")


def highest(lengths: np.ndarray, length: np.ndarray | float, apart: np.ndarray) -> np.ndarray:
    """The highest inner products of vectors with these squared lengths that are so far apart.

    A small margin keeps rounding from ruling out a score that is reached exactly.
    """
    limit = (lengths + length - apart**2) / 2
    return limit + 0.5 + 1e-9 * (lengths + length)


def search_block(table: pa.Table, asked: pa.RecordBatch, count: int) -> Iterator[pa.RecordBatch]:
    """The up to ``count`` best rows of a block for each query, as far as they reach its ``floor``."""
    ids, lengths = table["vec_id"].to_numpy(), table["length"].to_numpy()
    vectors, distances = (matrix(table[name], len(table)) for name in ("vector", "distances"))
    order = np.lexsort((distances.min(axis=1), distances.argmin(axis=1)))
    ids, lengths, vectors, distances = ids[order], lengths[order], vectors[order], distances[order]
    starts = np.arange(0, len(ids), GROUP)
    low, high = np.minimum.reduceat(distances, starts), np.maximum.reduceat(distances, starts)
    longest = np.maximum.reduceat(lengths, starts)
    # A key orders rows by score and, for equal scores, by falling id.
    by_id = np.argsort(-ids)
    place = np.empty(len(ids), np.int64)
    place[by_id] = np.arange(len(ids))

    for first in range(0, len(asked), QUERIES):
        part = asked.slice(first, QUERIES)
        names, queries, measured = part["vec_id"].to_numpy(), matrix(part["vector"], len(part)), matrix(part["distances"], len(part))
        floors = part["floor"].fill_null(NOTHING).to_numpy()
        apart = np.stack([np.maximum(x - high, low - x).max(axis=1) for x in measured]).clip(0)
        limits = highest(longest, part["length"].to_numpy()[:, None], apart)
        turns = np.argsort(-limits, axis=1)
        keys = np.full((len(part), count), NOTHING)
        least = floors.copy()
        for turn in turns.T:
            open_ = limits[np.arange(len(part)), turn] >= least
            if not open_.any():
                break
            for group in np.unique(turn[open_]):
                who = np.flatnonzero(open_ & (turn == group))
                rows = slice(starts[group], starts[group] + GROUP)
                found = products(queries[who], vectors[rows]) * len(ids) + place[rows]
                found[names[who, None] == ids[rows]] = NOTHING
                both = np.concatenate([keys[who], found], axis=1)
                keys[who] = np.partition(both, -count, axis=1)[:, -count:]
                last = keys[who].min(axis=1)
                least[who] = np.where(last == NOTHING, floors[who], np.maximum(floors[who], last // len(ids)))
        scores = keys // len(ids)
        query, column = np.nonzero((keys != NOTHING) & (scores >= floors[:, None]))
        chosen = ids[by_id[keys[query, column] % len(ids)]]
        columns = [pa.array(x) for x in (names[query], chosen, scores[query, column])]
        yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def blocks_within_reach(queries: DataFrame, bounds: pa.Table) -> DataFrame:
    """Each query once for every block, other than its own, that may hold a score of at least its ``floor``."""
    numbers, lengths = bounds["block"].to_numpy(), bounds["length"].to_numpy()
    low, high = (matrix(bounds[name], len(bounds)) for name in ("low", "high"))
    schema = queries.schema

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for measured, length, floor, own in zip(
                matrix(batch["distances"], len(batch)), batch["length"].to_numpy(),
                batch["floor"].to_pylist(), batch["home"].to_numpy(), strict=True,
            ):
                apart = np.maximum(np.maximum(measured - high, low - measured), 0).max(axis=1, initial=0)
                near = highest(lengths, length, apart) >= (-np.inf if floor is None else floor)
                chosen.append(numbers[near & (numbers != own)])
            ends = np.cumsum([0, *map(len, chosen)]).astype(np.int32)
            reached = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(chosen)))
            yield pa.RecordBatch.from_arrays([*batch.columns, reached], [*batch.schema.names, "blocks"])

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
    reached = queries.mapInArrow(choose, f"{fields}, blocks array<long>")
    return reached.withColumn("block", F.explode("blocks")).drop("blocks", "home")


def nearest_vectors(vectors: DataFrame, queries: Column, count: int = 20, scale: int = 64) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the best other rows for each row that ``queries`` selects.

    The score is the inner product of the vectors multiplied by ``scale`` and rounded down; the
    smaller ``vec_id`` wins ties; scores may have up to 45 bits. ``vectors`` has ``vec_id`` and ``embedding``; ``whole_numbers`` says
    which rows take no part. A query has fewer than ``count`` rows only if the table has no more.

    A query is first compared with its own block. The last score found there is the floor for all
    other blocks.
    """
    rows, width = whole_numbers(vectors, scale)
    pivots = pick_pivots(rows, width)
    if not len(pivots):  # no rows, or nothing but copies of one vector
        pivots = np.zeros((1, width))
    measured = with_distances(rows, pivots)
    blocks = in_blocks(measured, "nearest", F.get("distances", F.col("nearest").cast("int")), "vec_id").drop("nearest")
    asking = blocks.where(queries)

    def search(table: pa.Table, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return search_block(table, asked, count)

    schema = "query_id long, vec_id long, score long"
    at_home = stored(search_blocks(blocks, asking.withColumn("floor", F.lit(None).cast("long")), search, schema), "near")
    floors = at_home.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") >= count, F.min("score")).alias("floor")
    )
    bounds = block_bounds(blocks, "distances", len(pivots), F.max("length").alias("length"))
    left = blocks_within_reach(asking.withColumnRenamed("block", "home").join(floors, "vec_id", "left"), bounds)
    found = at_home.union(search_blocks(blocks, left, search, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
