"""Exact vector search and hard negatives against all scores computed by brute force."""

import itertools
import math
import random

import numpy as np
from offerlens.llm import exact_search, hard_negatives, vectors
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, label int, block string, score string"


def made_up(rng, copies=40):
    """Vectors in a few clusters and everywhere, with copies, ties, missing parts and repeated ids."""
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(700):
        centre = rng.choice(centres) if i % 3 else [0.0] * 6
        rows.append((i, [x + rng.gauss(0, 0.2) for x in centre], rng.choice((0, 0, 0, 1, 2))))
    rows += [(1000 + i, [0.5, -0.25, 0.0, 1.0, 0.125, -1.0], i % 2) for i in range(copies)]
    rows += [(2000, None, 1), (2020, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (2040, [math.nan] * 6, 1), (2060, [math.inf] * 6, 1)]
    rows += [(None, [1.0] * 6, 1), (2080, [0.1] * 6, None), (2100, [2.0, 1.0], 2), rows[0], (20, [9.0] * 6, 0)]
    return [(*row, "x", None) for row in rows]


def whole(rows, scale, labelled):
    kept = {}
    for vec_id, embedding, label, *_ in rows:
        if vec_id is None or embedding is None or (labelled and label is None):
            continue
        if all(x is not None and math.isfinite(x) for x in embedding):
            numbers = [math.floor(scale * float(np.float32(x))) for x in embedding]
            kept[vec_id] = min(kept.get(vec_id, (numbers, label)), (numbers, label))
    return kept


def score(one, other):
    return sum(a * b for a, b in zip(one, other))


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 100)
    monkeypatch.setattr(exact_search, "GROUP", 16)
    rows = made_up(random.Random(1))
    got = exact_search.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, 7).collect()
    kept, want = whole(rows, 64, False), []
    for query in (i for i in kept if i % 20 == 0):
        others = sorted((-score(kept[query][0], kept[i][0]), i) for i in kept if i != query)
        want += [(query, rank, i, -s) for rank, (s, i) in enumerate(others[:7], 1)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_hard_negatives(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 100)
    rows = made_up(random.Random(2))
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0, 3, 4, 60).collect()
    kept, want = whole(rows, 256, True), []
    for anchor in (i for i in kept if i % 50 == 0):
        vector, label = kept[anchor]
        scored = sorted((-score(vector, kept[i][0]), i) for i in kept if i != anchor)
        for own, positive in [x for x in scored if kept[x[1]][1] == label][:3]:
            hard = [(s, i) for s, i in scored if kept[i][1] != label and 60 * -own <= 100 * -s <= 100 * -own]
            want += [(anchor, positive, rank, i, -own, -s) for rank, (s, i) in enumerate(hard[:4], 1)]
    assert sorted(map(tuple, got)) == sorted(want) and want


def test_no_vectors_and_a_single_one(spark):
    for rows in ([], [(0, None, 1, None, None)], [(0, [1.0], 1, None, None)], [(0, [], 1, None, None), (20, [], 1, None, None)]):
        df = spark.createDataFrame(rows, SCHEMA)
        found = exact_search.nearest_vectors(df, F.col("vec_id") % 20 == 0).collect()
        assert len(found) == (2 if len(rows) == 2 else 0)
        assert hard_negatives.hard_negatives(df, F.col("vec_id") % 20 == 0).count() == 0


def test_only_near_blocks_are_searched(spark):
    # Made-up clusters far apart: scores are about 41 million within them and below 2 million between them.
    rows = [(i, [100.0 * (i % 4 == k) + (i * 37 % 101) / 100 for k in range(4)], i % 4, None, None) for i in range(400)]
    df, width = vectors.whole_numbers(spark.createDataFrame(rows, SCHEMA), 64)
    pivots = exact_search.pick_pivots(df, width)
    measured = exact_search.with_distances(df, pivots).withColumns({"block": F.col("nearest") * 0 + F.col("vec_id") % 4, "floor": F.lit(30_000_000)})
    bounds = vectors.block_bounds(measured, "distances", len(pivots), F.max("length").alias("length"))
    asked = measured.withColumnRenamed("block", "home").drop("nearest")
    assert exact_search.blocks_within_reach(asked.withColumn("home", F.lit(-1).cast("long")), bounds).count() == len(rows)


def test_hilbert_curve_visits_neighbours():
    for dimensions, bits in ((1, 3), (2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        places = hard_negatives.hilbert_index(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()
