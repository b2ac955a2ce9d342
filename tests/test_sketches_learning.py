"""Approximate reports within their error bounds, and the learned views."""

import math
import os

import pytest
from pyspark.sql import functions as F

from offerlens.operators import model
from offerlens.operators.clean import clean_offers
from offerlens.operators.learning import fit_salary_model, offer_topic_clusters, predict_salary, salary_estimate, salary_features
from offerlens.operators.sketches import approx_distinct_companies_by_department, approx_salary_quantiles, approx_top_companies
from offerlens.sources.tables import offers_raw


@pytest.fixture(scope="module")
def facts(spark, data_root):
    return model.fact_offers(clean_offers(offers_raw(spark, os.path.join(data_root, "sf0.01")))).cache()


def test_distinct_companies_within_five_percent(facts):
    exact = dict(
        facts.filter(F.col("department") != "")
        .groupBy("department").agg(F.count_distinct(F.nullif("company_name", F.lit(""))).alias("n")).collect()
    )
    est = dict(approx_distinct_companies_by_department(facts).collect())
    assert est.keys() == exact.keys()
    for d, n in exact.items():
        assert abs(est[d] - n) <= (0 if n == 0 else 0.05 * n) + 0.5, d


def test_quantile_ranks(facts):
    values = {}
    for r in facts.filter((F.col("department") != "") & F.col("salary_median").isNotNull()).collect():
        values.setdefault(r.department, []).append(r.salary_median)
    for r in approx_salary_quantiles(facts).collect():
        vs = sorted(values[r.department])
        n = len(vs)
        assert r.offers_with_salary == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= max(1, 0.01 * n)


def test_top_companies_bounds(facts):
    named = facts.filter(F.col("company_name") != "")
    n = named.count()
    exact = dict(named.groupBy("company_name").count().collect())
    got = dict(approx_top_companies(facts).collect())
    for c, k in exact.items():
        if k >= 0.01 * n:
            assert c in got
        if k < 0.005 * n:
            assert c not in got
    for c, k in got.items():
        assert abs(k - exact[c]) <= 0.005 * n


def test_salary_estimate_beats_median_on_held_out_offers(spark, data_root):
    feats = salary_features(clean_offers(offers_raw(spark, os.path.join(data_root, "sf0.1")))).cache()
    held = F.abs(F.xxhash64("id")) % 5 == 0
    train, test = feats.filter(~held), feats.filter(held & F.col("salary_median").isNotNull())
    model_ = fit_salary_model(train)
    pred = predict_salary(test, model_).join(test.select("id", "salary_median"), "id")
    base = train.filter(F.col("salary_median").isNotNull()).agg(F.median("salary_median")).first()[0]
    mae = pred.agg(F.avg(F.abs(F.col("predicted_salary") - F.col("salary_median")))).first()[0]
    mae0 = test.agg(F.avg(F.abs(F.col("salary_median") - F.lit(base)))).first()[0]
    assert mae <= 0.9 * mae0, (mae, mae0)


def test_salary_estimate_rows(spark, data_root):
    clean = clean_offers(offers_raw(spark, os.path.join(data_root, "sf0.01")))
    est = salary_estimate(clean).join(salary_features(clean), "id")
    assert est.count() == clean.filter(F.col("id").isNotNull()).count()
    assert est.filter(F.col("predicted_salary").isNull() | ~F.col("predicted_salary").between(15000, 300000)).count() == 0
    keyed = est.groupBy("role", "contract_type", "experience_required", "department", F.array_join("skills", ",")).agg(
        F.count_distinct("predicted_salary").alias("k"))
    assert keyed.filter("k > 1").count() == 0
    known = est.filter(F.col("salary_median").isNotNull())
    mae = known.agg(F.avg(F.abs(F.col("predicted_salary") - F.col("salary_median")))).first()[0]
    med = known.agg(F.median("salary_median")).first()[0]
    mae0 = known.agg(F.avg(F.abs(F.col("salary_median") - F.lit(med)))).first()[0]
    assert mae <= 0.9 * mae0


def test_topic_clusters_cover_offers(spark, data_root):
    clean = clean_offers(offers_raw(spark, os.path.join(data_root, "sf0.01")))
    out = offer_topic_clusters(clean)
    assert out.count() == out.select("id").distinct().count() == clean.filter(F.col("id").isNotNull()).count()
    assert out.filter((F.col("skills_count") == 0) != (F.col("profile") == "no listed skill")).count() == 0
