"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Candidates are stored along a Hilbert curve within their label and cut into blocks. A zone map holds
the least and largest value of each dimension in a block; interval arithmetic turns it into the
range of scores that a block can have with an anchor. An anchor reads only blocks whose range
meets one of its score windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.storage import stored
from offerlens.llm.vectors import best, block_bounds, in_blocks, matrix, products, search_blocks, whole_numbers

#: The curve runs through the dimensions that vary most, each cut into 2 ** CURVE_BITS cells.
CURVE_DIMENSIONS, CURVE_BITS = 15, 4
#: Anchors scored at a time.
ANCHORS = 128
LEAST, MOST = -(2**63), 2**63 - 1


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of cell numbers on the Hilbert curve through all cells."""
    axes = [column.astype(np.int64) for column in cells.T]
    for bit in range(bits - 1, 0, -1):  # turn and mirror the part of the curve below each cell
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (axes[0] ^ axis) & below)
            axes[i] = axes[i] ^ swapped
            axes[0] = axes[0] ^ np.where(upper, below, swapped if i else 0)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0) if axes else 0
    place = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            place = place << 1 | ((axis ^ flips) >> bit & 1)
    return place


def on_curve(rows: DataFrame, width: int) -> DataFrame:
    """The rows with their ``place`` on a Hilbert curve; cells divide two deviations around the mean."""
    value = [F.get("vector", F.lit(i)) for i in range(width)]
    spread = rows.agg(F.array(*map(F.avg, value)).alias("mean"), F.array(*map(F.stddev_pop, value)).alias("deviation")).first()
    mean, deviation = (np.array(x, float) for x in spread)
    chosen = np.argsort(-deviation, kind="stable")[:CURVE_DIMENSIONS]
    mean, size = mean[chosen], np.maximum(deviation[chosen] * 4 / (1 << CURVE_BITS), 1e-9)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (matrix(batch["vector"], len(batch))[:, chosen] - mean) / size + (1 << CURVE_BITS - 1)
            places = hilbert_index(np.clip(cells, 0, (1 << CURVE_BITS) - 1).astype(np.int64), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], [*batch.schema.names, "place"])

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in rows.schema)
    return rows.mapInArrow(place, f"{fields}, place long")


def with_blocks(requests: DataFrame, bounds: pa.Table) -> DataFrame:
    """Each request once for every block that may hold scores in one of its windows.

    ``same`` asks for rows of the anchor's own label, otherwise for those of all others.
    """
    numbers, first, last = (bounds[name].to_numpy() for name in ("block", "first_label", "last_label"))
    low, high = (matrix(bounds[name], len(bounds)) for name in ("low", "high"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = matrix(batch["vector"], len(batch))
            above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
            highest = products(above, high) + products(below, low)
            lowest = products(above, low) + products(below, high)
            chosen = []
            for i, (label, same, lows, highs) in enumerate(zip(
                batch["label"].to_numpy(), batch["same"].to_pylist(), batch["lows"].to_pylist(), batch["highs"].to_pylist(),
                strict=True,
            )):
                met = np.zeros(len(numbers), bool)
                for least, most in zip(lows, highs, strict=True):
                    met |= (highest[i] >= least) & (lowest[i] <= most) & (least <= most)
                fits = (first <= label) & (label <= last) if same else (first != label) | (last != label)
                chosen.append(numbers[met & fits])
            ends = np.cumsum([0, *map(len, chosen)]).astype(np.int32)
            reached = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(chosen)))
            yield pa.RecordBatch.from_arrays([*batch.columns, reached], [*batch.schema.names, "blocks"])

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in requests.schema)
    reached = requests.mapInArrow(choose, f"{fields}, blocks array<long>")
    return reached.withColumn("block", F.explode("blocks")).drop("blocks")


def search_windows(blocks: DataFrame, requests: DataFrame, count: int) -> DataFrame:
    """``anchor_id``, ``key``, ``vec_id``, ``score``: the best rows in each window, and those of each block."""

    def search(table: pa.Table, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, labels, vectors = table["vec_id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"], len(table))
        found: list[tuple[int, int, int, int]] = []
        for start in range(0, len(asked), ANCHORS):
            part = asked.slice(start, ANCHORS)
            scores = products(matrix(part["vector"], len(part)), vectors)
            for row, request in zip(scores, part.drop_columns("vector").to_pylist(), strict=True):
                fits = (labels == request["label"]) == request["same"]
                fits &= ids != request["vec_id"]
                for key, low, high in zip(request["keys"], request["lows"], request["highs"], strict=True):
                    inside = np.flatnonzero(fits & (row >= low) & (row <= high))
                    for i in inside[best(row[inside], ids[inside], count)]:
                        found.append((request["vec_id"], key, int(ids[i]), int(row[i])))
        columns = [pa.array(column, pa.int64()) for column in zip(*found)] if found else [pa.array([], pa.int64())] * 4
        yield pa.RecordBatch.from_arrays(columns, ["anchor_id", "key", "vec_id", "score"])

    return search_blocks(blocks, requests, search, "anchor_id long, key long, vec_id long, score long")


def ranked(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` selects the anchors by id. A score
    is the inner product of the vectors multiplied by ``scale`` and rounded down; the smaller id wins
    ties. An anchor's positives are the best other rows of its label. The negatives for a positive are
    the best rows of other labels that have at least ``least_percent`` percent of its score and no
    more than all of it. ``whole_numbers`` says which rows take no part. A positive without such rows,
    and an anchor without positives, has no row in the result.
    """
    rows, width = whole_numbers(vectors, scale, "label")
    blocks = in_blocks(on_curve(rows, width), "label", "place", "vec_id").drop("place")
    bounds = block_bounds(
        blocks, "vector", width, F.min("label").alias("first_label"), F.max("label").alias("last_label")
    )
    everything = [F.array(F.lit(x).cast("long")) for x in (0, LEAST, MOST)]
    asking = blocks.where(anchors).select(
        "vec_id", "vector", "label", "block", F.lit(True).alias("same"),
        *(column.alias(name) for column, name in zip(everything, ("keys", "lows", "highs"), strict=True)),
    )
    # The last positive in the anchor's own block is the least score that matters elsewhere.
    at_home = stored(search_windows(blocks, asking, positives), "near-positives")
    floors = at_home.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.when(F.count("*") >= positives, F.min("score")).alias("floor")
    )
    asking = asking.withColumnRenamed("block", "home").join(floors, "vec_id", "left")
    asking = asking.withColumn("lows", F.array(F.coalesce("floor", F.lit(LEAST)))).drop("floor")
    elsewhere = with_blocks(asking, bounds).where("block != home").drop("home")
    chosen = stored(ranked(at_home.union(search_windows(blocks, elsewhere, positives)), positives), "positives")

    lowest = F.ceil(F.col("score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    windows = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(  # at most `positives` values
        F.collect_list(F.struct(F.col("vec_id").alias("key"), lowest.alias("low"), F.col("score").alias("high"))).alias("windows")
    )
    wanted = asking.select("vec_id", "vector", "label").join(windows, "vec_id").select(
        "vec_id", "vector", "label", F.lit(False).alias("same"),
        F.col("windows.key").alias("keys"), F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs"),
    )
    found = ranked(search_windows(blocks, with_blocks(wanted, bounds), negatives), negatives)
    scores = chosen.select("anchor_id", F.col("vec_id").alias("key"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "key"]).select(
        "anchor_id", F.col("key").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
