"""Toxicity and quality scores: held-out accuracy, exact searches, and odd texts."""

import random

import numpy as np
import pyarrow as pa
from offerlens.llm import toxicity
from offerlens.llm.quality import score_quality
from offerlens.llm.storage import read_table
from pyspark.sql import functions as F

ODD = [None, "", " \n", "%%% |", "漢字" * 50]


def made_up(spark):
    """Texts of invented words, every third with one of three invented insults."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = [f"w{rng.randrange(400)}" for _ in range(40)]
        if i % 3 == 0:
            words[rng.randrange(40)] = rng.choice(("grumbleface", "snortling", "dunderous")) + rng.choice(("", "!", "s"))
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, int(i % 3 == 0), int(i % 3 != 0)))
    rows += [(1000 + i, text, None) for i, text in enumerate(ODD)]
    return (
        spark.createDataFrame(rows, "doc_id long, text string, score double"),
        spark.createDataFrame(labels + [(5000, None, None)], "doc_id long, toxic int, quality int"),
    )


def test_toxicity_of_held_out_texts(spark):
    docs, labels = made_up(spark)
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels, F.col("doc_id") % 4 != 1).collect()}
    assert len(found) == 600 + len(ODD)
    assert all(found[i].toxic == (i % 3 == 0) for i in range(1, 600, 4))
    assert all(found[i].score == toxicity.PRIOR and not found[i].evidence for i in range(1000, 1000 + len(ODD)))


def test_search_is_exact():
    rng = np.random.default_rng(1)
    terms, examples = 40, 900
    weights = np.where(rng.random((terms, examples)) < 0.3, rng.random((terms, examples)) ** 4, 0).astype(np.float32)
    postings = []
    for values in weights:
        order = np.argsort(-values, kind="stable")[: np.count_nonzero(values)]
        cut = [order[i : i + toxicity.BLOCK] for i in range(0, len(order), toxicity.BLOCK)]
        postings.append([(ids, values[ids], float(values[ids[0]])) for ids in cut])
    index = toxicity.Index(None, np.ones(terms), postings, weights, np.ones(examples), np.arange(examples))
    for size in (1, 2, 5, 20):
        chosen = np.sort(rng.choice(terms, size, replace=False))
        query = rng.random(size) ** 3
        _, scores = index.nearest(chosen, query)
        exact = np.sort(query @ weights[chosen])[::-1][: toxicity.NEIGHBOURS]
        assert np.allclose(scores, exact[exact > 0], atol=1e-5)


def test_terms_do_not_cross_texts():
    texts = pa.array(["ab", None, "", "cd ef", "ab"])
    (_, owners, hashes), = toxicity.terms_of(texts)
    assert owners.tolist() == [0, 3, 3, 4] and hashes[0] == hashes[3]


def test_quality_of_held_out_documents(spark, data_root):
    docs, labels = (read_table(spark, f"{data_root}/sf0.01", name) for name in ("documents", "labels"))
    odd = spark.createDataFrame([(-1 - i, text) for i, text in enumerate(ODD)], "doc_id long, text string")
    docs = docs.select("doc_id", "text").union(odd)
    scored = score_quality(docs, labels, F.col("doc_id") % 4 != 1)
    found = scored.join(labels, "doc_id", "left").collect()
    tested = [r for r in found if r.doc_id % 4 == 1 and r.quality is not None]
    assert sum(r.good == bool(r.quality) for r in tested) >= 0.95 * len(tested)
    assert all(0 <= r.score <= 1 for r in found) and len(found) == docs.count()


def test_without_labels(spark):
    docs, labels = made_up(spark)
    assert {r.score for r in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {toxicity.PRIOR}
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.0}
    assert score_quality(docs.limit(0), labels).count() == toxicity.score_toxicity(docs.limit(0), labels).count() == 0
