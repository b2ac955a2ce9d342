"""The six exported indicator tables and the run summaries.

Grouped reports aggregate partially on each map task before shuffling on the group key, so a
department or employer holding a large share of offers costs one partial row per task.
An overall total that a group is compared with (a scalar subquery in SQL) is computed as a
one-row aggregate and attached with a broadcast cross join: its size is exactly one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.stats import count_true, pct, rounded_median, rows

TOP_N = 20


def _attach_total(df: DataFrame, total: DataFrame) -> DataFrame:
    """Attach a one-row aggregate to every row (uncorrelated scalar subquery)."""
    return df.crossJoin(F.broadcast(total))


def kpi_top_skills(facts: DataFrame, skills: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` skills by offers, with their share of all offers (skill-less offers included).

    The denominator counts distinct non-null ids of the fact table. Ids are unique there
    (deduplicated upstream), so a plain non-null count is the distinct count without a
    distinct aggregation.
    """
    total = facts.agg(F.count("id").alias("_offers"))
    per_skill = skills.groupBy("skill").agg(rows().alias("nb_offres"))
    return (
        _attach_total(per_skill, total)
        .select("skill", "nb_offres", pct(F.col("nb_offres"), F.col("_offers")).alias("pct_offres"))
        .orderBy(F.col("nb_offres").desc(), F.col("skill").asc())
        .limit(n)
    )


def kpi_salary_overview(facts: DataFrame) -> DataFrame:
    """One row: offers, offers with a salary, median and mean salary, remote share."""
    return facts.agg(
        rows().alias("total_offers"),
        F.count("salary_median").cast("long").alias("offers_with_salary"),
        rounded_median("salary_median").alias("median_salary"),
        F.round(F.avg("salary_median"), 0).alias("avg_salary"),
        pct(count_true(F.col("is_remote")), rows()).alias("pct_remote"),
    )


def kpi_geo(facts: DataFrame) -> DataFrame:
    """Offers, median salary and remote share per non-blank department (``No`` included)."""
    return (
        facts.filter(F.col("department") != "")
        .groupBy("department")
        .agg(
            rows().alias("nb_offres"),
            rounded_median("salary_median").alias("median_salary"),
            pct(count_true(F.col("is_remote")), rows()).alias("pct_remote"),
        )
        .orderBy(F.col("nb_offres").desc(), F.col("department").asc())
    )


def kpi_weekly_trend(facts: DataFrame) -> DataFrame:
    """Offers and median salary per ISO week in time order; undated offers form the last row."""
    return (
        facts.groupBy("year", "week")
        .agg(rows().alias("nb_offres"), rounded_median("salary_median").alias("median_salary"))
        .orderBy(F.col("year").asc_nulls_last(), F.col("week").asc_nulls_last())
    )


def kpi_contract_type(facts: DataFrame) -> DataFrame:
    """Offers per non-blank contract type, with their share of all offers (blank ones included)."""
    total = facts.agg(rows().alias("_offers"))
    per_type = facts.filter(F.col("contract_type") != "").groupBy("contract_type").agg(
        rows().alias("nb_offres")
    )
    return (
        _attach_total(per_type, total)
        .select("contract_type", "nb_offres", pct(F.col("nb_offres"), F.col("_offers")).alias("pct_offres"))
        .orderBy(F.col("nb_offres").desc(), F.col("contract_type").asc())
    )


def kpi_top_cities(facts: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` non-blank cities by offers, with median salary; same-named cities merge."""
    return (
        facts.filter(F.col("city") != "")
        .groupBy("city")
        .agg(rows().alias("nb_offres"), rounded_median("salary_median").alias("median_salary"))
        .orderBy(F.col("nb_offres").desc(), F.col("city").asc())
        .limit(n)
    )


def ingest_summary(raw: DataFrame) -> DataFrame:
    """Rows before and after deduplication by id (all null ids count as one id).

    Counting per id first (with map-side combining) and then summing avoids a distinct
    aggregation and treats the null id as one group.
    """
    per_id = raw.groupBy("id").agg(rows().alias("_n"))
    return per_id.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows_before"),
        rows().alias("rows_after"),
    )


def clean_summary(clean: DataFrame) -> DataFrame:
    """Clean rows, and how many have a salary, at least one skill, or are remote."""
    return clean.agg(
        rows().alias("clean_rows"),
        F.count("salary_median").cast("long").alias("with_salary"),
        count_true(F.col("skills_count") > 0).alias("with_skill"),
        count_true(F.col("is_remote")).alias("remote_offers"),
    )


def model_summary(facts: DataFrame) -> DataFrame:
    """Row counts of the two fact tables; the skill table has ``sum(skills_count)`` rows."""
    return facts.agg(
        rows().alias("offer_rows"),
        F.coalesce(F.sum("skills_count"), F.lit(0)).cast("long").alias("skill_rows"),
    )
