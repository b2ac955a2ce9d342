"""The tables behind the dashboard, all computed from one stored copy of the clean offers."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from offerlens.operators import insights, kpis, model
from offerlens.operators.cube import market_cube
from offerlens.sources import files


def dashboard_reports(clean: DataFrame) -> dict[str, DataFrame]:
    """The ten report tables that the dashboard loads, by name."""
    facts = model.fact_offers(clean)
    return {
        "kpi_cards": insights.kpi_cards(facts),
        "kpi_top_skills": kpis.kpi_top_skills(facts, model.fact_offer_skills(clean)),
        "salary_by_role": insights.salary_by_role(facts),
        "offers_map": insights.offers_map(facts),
        "kpi_contract_type": kpis.kpi_contract_type(facts),
        "kpi_weekly_trend": kpis.kpi_weekly_trend(facts),
        "remote_premium": insights.remote_premium(facts),
        "top_regional_markets": insights.top_regional_markets(facts),
        "weekly_peak": insights.weekly_peak(facts),
        "data_coverage": insights.data_coverage(facts),
    }


def refresh_dashboard(spark: SparkSession, clean: DataFrame, folder: str) -> DataFrame:
    """Store the clean offers, then write every report to ``folder/<report>``, replacing earlier ones.

    The text rules run once, for the stored copy. Rows are counted while they are written. Returns
    ``report``, ``row_count`` and ``offers``, the sum of ``nb_offres`` (null for reports without it).
    """
    stored_at = os.path.join(folder, "offers_clean")
    files.write_clean(clean, stored_at)
    written = []
    for name, report in dashboard_reports(files.read_clean(spark, stored_at)).items():
        counted = "nb_offres" in report.columns
        offers = F.sum("nb_offres") if counted else F.count(F.lit(None))
        seen = Observation(name)
        watched = report.observe(seen, F.count(F.lit(1)).alias("rows"), offers.alias("offers"))
        watched.write.mode("overwrite").parquet(os.path.join(folder, name))
        written.append((name, seen.get["rows"], (seen.get["offers"] or 0) if counted else None))
    return spark.createDataFrame(written, "report string, row_count long, offers long")


def publish_market_cube(spark: SparkSession, clean: DataFrame, folder: str) -> DataFrame:
    """Store the clean offers, then write ``folder/market_cube``, replacing the earlier one, and read it back.

    The dashboard looks up any choice of filters there as one row.
    """
    stored_at = os.path.join(folder, "offers_clean")
    files.write_clean(clean, stored_at)
    cube = market_cube(model.fact_offers(files.read_clean(spark, stored_at)))
    written = os.path.join(folder, "market_cube")
    cube.write.mode("overwrite").parquet(written)
    return spark.read.schema(cube.schema).parquet(written)
