"""Laws of the clean and fact tables on the small and the odd tables."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from offerlens.operators import kpis, model
from offerlens.operators.clean import clean_offers
from offerlens.operators.dedup import dedup_offers
from offerlens.sources.tables import offers_raw


@pytest.fixture(scope="module", params=["small", "odd"])
def raw(request, spark, small_tables, odd_tables):
    folder = small_tables if request.param == "small" else odd_tables
    return offers_raw(spark, folder)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_clean_laws(raw):
    clean = clean_offers(raw).cache()
    n = clean.count()
    assert clean.select("id").distinct().count() == n
    assert n == raw.select("id").distinct().count()
    bad_salary = clean.filter(
        ~((F.col("salary_min").isNull() & F.col("salary_max").isNull() & F.col("salary_median").isNull())
          | (F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull() & F.col("salary_median").between(15000, 300000)))
    ).count()
    assert bad_salary == 0
    assert clean.filter(F.col("skills").isNull() | (F.col("skills") != F.array_sort("skills"))).count() == 0
    assert clean.filter(F.col("is_remote").isNull()).count() == 0
    assert clean.filter(F.col("skills_count") != F.size("skills")).count() == 0


def test_dedup_idempotent_and_partition_free(raw):
    once = dedup_offers(raw)
    twice = dedup_offers(dedup_offers(raw))
    shuffled = dedup_offers(raw.repartition(7, "ingest_seq"))
    cols = ["id", "ingest_seq", "intitule"]
    assert sorted_rows(once.select(cols)) == sorted_rows(twice.select(cols)) == sorted_rows(shuffled.select(cols))
    firsts = raw.groupBy("id").agg(F.min("ingest_seq").alias("ingest_seq"))
    assert sorted_rows(once.select("id", "ingest_seq")) == sorted_rows(firsts.select("id", "ingest_seq"))


def test_kpi_totals(raw):
    clean = clean_offers(raw).cache()
    facts = model.fact_offers(clean)
    skills = model.fact_offer_skills(clean)
    total = facts.count()
    assert kpis.kpi_weekly_trend(facts).agg(F.sum("nb_offres")).first()[0] == total
    dept = facts.filter(F.col("department") != "").count()
    assert (kpis.kpi_geo(facts).agg(F.sum("nb_offres")).first()[0] or 0) == dept
    ctype = facts.filter(F.col("contract_type") != "").count()
    assert (kpis.kpi_contract_type(facts).agg(F.sum("nb_offres")).first()[0] or 0) == ctype
    assert skills.count() == facts.agg(F.sum("skills_count")).first()[0]
    assert skills.select("id", "skill").distinct().count() == skills.count()
    counts = dict(skills.groupBy("skill").count().collect())
    assert counts.get("sql", 0) >= counts.get("postgresql", 0)
    assert counts.get("sql", 0) >= counts.get("mysql", 0)


def test_deduplicated_input_changes_nothing(raw):
    a = clean_offers(raw).drop("description")
    b = clean_offers(dedup_offers(raw)).drop("description")
    assert sorted_rows(a.select("id", "city", "salary_median", "year")) == sorted_rows(b.select("id", "city", "salary_median", "year"))


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_plan_has_no_python_and_one_shuffle(spark, small_tables):
    spark.catalog.clearCache()
    clean = clean_offers(offers_raw(spark, small_tables), rules_before_shuffle=True)
    plan = plan_text(clean).split("\n\n")[0]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan


def exchange_inputs(plan: str) -> list[str]:
    blocks = plan.split("\n\n")
    return [b for b in blocks if b.lstrip().startswith("(") and ") Exchange" in b.split("\n")[0]]


def test_report_shuffles_carry_no_text(spark, small_tables):
    spark.catalog.clearCache()
    facts = model.fact_offers(clean_offers(offers_raw(spark, small_tables), rules_before_shuffle=True))
    for report in (kpis.kpi_geo(facts), kpis.kpi_weekly_trend(facts), kpis.kpi_salary_overview(facts)):
        exchanges = exchange_inputs(plan_text(report))
        assert exchanges
        assert not any("description" in e for e in exchanges)


def test_rule_placement_gives_same_rows(raw):
    before = clean_offers(raw, rules_before_shuffle=True).drop("description")
    after = clean_offers(raw, rules_before_shuffle=False).drop("description")
    cols = ["id", "city", "department", "salary_median", "skills_count", "is_remote", "year", "week"]
    assert sorted_rows(before.select(cols)) == sorted_rows(after.select(cols))
