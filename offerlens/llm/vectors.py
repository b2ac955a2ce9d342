"""Searching whole-number vectors block by block.

Rows are stored in an order that keeps similar vectors together and cut into blocks. Bounds of
each block tell which blocks a request has to read; the blocks and their requests then meet in
one shuffle, and a task holds one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.llm.storage import stored

#: Rows of a block. A table has at most MOST_BLOCKS blocks; beyond that blocks grow, so the bounds of
#: all blocks stay small enough to send to every task.
BLOCK_ROWS, MOST_BLOCKS = 4_096, 16_384
#: Row numbers within a partition lie below this bit.
PARTITION_BIT = 33


def whole_numbers(vectors: DataFrame, scale: int, *others: str) -> tuple[DataFrame, int]:
    """``vec_id``, ``vector`` = floor(scale * embedding) and ``others``, and the length of the vectors.

    Rows without an id, a vector or all of ``others``, or with a component that is null, not a
    number or infinite, are left out. An id that is repeated counts once, with its least values.
    Shorter vectors are filled up with zeros. The scores of two vectors must fit into 64 bits.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    known = vectors.where(finite).select(F.col("vec_id").cast("long"), numbers.alias("vector"), *others).dropna()
    once = known.groupBy("vec_id").agg(F.min(F.struct("vector", *others)).alias("row")).select("vec_id", "row.*")
    rows = stored(once, "vectors")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    return rows.withColumn("vector", filled), width


def in_blocks(rows: DataFrame, *order: Column | str) -> DataFrame:
    """The rows stored in this order, with the ``block`` that each lies in.

    Blocks are counted through all partitions, so their size doesn't depend on those.
    """
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered")
    partition = F.shiftright("place", PARTITION_BIT)
    sizes = dict(placed.groupBy(partition).count().collect())  # one row for each partition
    total, starts = 0, []
    for number, size in sorted(sizes.items()):
        starts.append((number, total))
        total += size
    block_rows = max(BLOCK_ROWS, -(-total // MOST_BLOCKS))
    offsets = F.broadcast(rows.sparkSession.createDataFrame(starts, "partition long, start long"))
    number = (F.col("start") + F.col("place").bitwiseAND(F.lit((1 << PARTITION_BIT) - 1))) / block_rows
    counted = placed.withColumn("partition", partition).join(offsets, "partition")
    return counted.withColumn("block", F.floor(number)).drop("partition", "place", "start")


def block_bounds(blocks: DataFrame, column: str, width: int, *others: Column) -> pa.Table:
    """For each block the least and largest value at each place of an array column, and ``others``."""
    low, high = (F.array(*(f(F.get(column, F.lit(i))) for i in range(width))) for f in (F.min, F.max))
    return blocks.groupBy("block").agg(low.alias("low"), high.alias("high"), *others).toArrow()


def matrix(column: pa.Array | pa.ChunkedArray, rows: int) -> np.ndarray:
    """An array column whose values all have the same length, one row each."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(rows, len(values) // max(rows, 1))


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices."""
    most = one.shape[1] * float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0))
    if most < 2**53:  # all sums are exact in floating point, which is much faster
        return (one.astype(float) @ other.astype(float).T).astype(np.int64)
    return one @ other.T


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` highest scores stand, in order; ties go to the smaller id."""
    kept = np.arange(len(scores))
    if len(scores) > count:
        kept = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return kept[np.lexsort((ids[kept], -scores[kept]))[:count]]


def search_blocks(
    blocks: DataFrame,
    requests: DataFrame,
    search: Callable[[pa.Table, pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """What ``search`` finds in each block for the requests to it, both given as Arrow data.

    ``requests`` name their ``block`` and may have further columns. Blocks without requests aren't
    read by any search.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, table = None, [], None
        for batch in batches:
            numbers = batch["block"].to_numpy()
            asks = batch["asks"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(batch)]):
                part = batch.slice(start, end - start)
                if numbers[start] != current:
                    current, held, table = numbers[start], [], None
                if not asks[start]:
                    held.append(part)
                    continue
                if table is None:
                    table, held = pa.Table.from_batches(held).combine_chunks(), []
                yield from search(table, part)

    wanted = blocks.join(requests.select("block").distinct(), "block", "left_semi")
    both = wanted.withColumn("asks", F.lit(False)).unionByName(
        requests.withColumn("asks", F.lit(True)), allowMissingColumns=True
    )
    return both.repartition("block").sortWithinPartitions("block", "asks").mapInArrow(run, schema)
