"""One hand-computed case through cleaning, modelling and all six indicator tables."""

import pytest

from offerlens.operators import kpis, model
from offerlens.operators.clean import clean_offers
from offerlens.schemas import CLEAN_COLUMNS
from tests.builders import end_to_end_rows, raw_frame


@pytest.fixture(scope="module")
def tables(spark):
    clean = clean_offers(raw_frame(spark, end_to_end_rows())).cache()
    return clean, model.fact_offers(clean), model.fact_offer_skills(clean)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_clean_table_shape(tables):
    clean, facts, skills = tables
    assert clean.columns == CLEAN_COLUMNS
    assert clean.count() == 5
    assert skills.count() == 7
    titles = {r.id: r.description for r in clean.collect()}
    assert titles["A"] == "Python et PostgreSQL, télétravail"


def test_top_skills(tables):
    _, facts, skills = tables
    assert rows(kpis.kpi_top_skills(facts, skills)) == [
        ("sql", 3, 60.0), ("git", 2, 40.0), ("postgresql", 1, 20.0), ("python", 1, 20.0)
    ]


def test_salary_overview(tables):
    _, facts, _ = tables
    assert rows(kpis.kpi_salary_overview(facts)) == [(5, 3, 33000.0, 36000.0, 40.0)]


def test_geo(tables):
    _, facts, _ = tables
    assert rows(kpis.kpi_geo(facts)) == [("75", 2, 39000.0, 50.0), ("69", 1, None, 100.0), ("No", 1, None, 0.0)]


def test_weekly(tables):
    _, facts, _ = tables
    assert rows(kpis.kpi_weekly_trend(facts)) == [
        (2026, 1, 1, None), (2026, 12, 2, 39000.0), (2026, 13, 1, 30000.0), (None, None, 1, None)
    ]


def test_contracts(tables):
    _, facts, _ = tables
    assert rows(kpis.kpi_contract_type(facts)) == [("CDI", 2, 40.0), ("CDD", 1, 20.0), ("MIS", 1, 20.0)]


def test_cities(tables):
    _, facts, _ = tables
    assert rows(kpis.kpi_top_cities(facts)) == [("Paris", 2, 39000.0), ("Lyon 1Er Arrondissement", 1, None)]


def test_summaries(tables, spark):
    clean, facts, _ = tables
    assert rows(kpis.clean_summary(clean)) == [(5, 3, 4, 2)]
    assert rows(kpis.model_summary(facts)) == [(5, 7)]
    assert rows(kpis.ingest_summary(raw_frame(spark, end_to_end_rows()))) == [(6, 5)]


def test_empty_input(spark):
    facts = model.fact_offers(clean_offers(raw_frame(spark, [])))
    assert rows(kpis.kpi_salary_overview(facts)) == [(0, 0, None, None, None)]
    assert rows(kpis.kpi_top_skills(facts, model.fact_offer_skills(clean_offers(raw_frame(spark, []))))) == []


def test_strict_clean_table(spark):
    clean = {r.id: r for r in clean_offers(raw_frame(spark, end_to_end_rows()), strict=True).collect()}
    # Annual label ending in "sur 12.0 mois" is no longer multiplied.
    assert (clean["C"].salary_min, clean["C"].salary_max, clean["C"].salary_median) == (45000.0, 65000.0, 55000.0)
    # Word boundaries: PostgreSQL no longer yields sql, digitale no longer yields git.
    assert clean["A"].skills == ["postgresql", "python"]
    assert clean["C"].skills == []
    # A null postal code falls back to the commune code, here absent, so no 'No' department.
    assert clean["D"].department_api == "" and clean["D"].department == ""
    assert clean["B"].salary_median == 33000.0
