"""Approximate reports with bounded error, for very large offer tables.

Distinct counts use HyperLogLog++ and quantiles use the Greenwald-Khanna summary of
``percentile_approx``; both keep a fixed-size state per group however many rows it has,
and merge partial states across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlens.operators.stats import rows


def approx_distinct_companies_by_department(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-blank employers per non-blank department (relative error ~``rsd``)."""
    return (
        facts.filter(F.col("department") != "")
        .groupBy("department")
        .agg(F.approx_count_distinct(F.nullif(F.col("company_name"), F.lit("")), rsd).cast("long").alias("companies_estimate"))
    )


def approx_salary_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of salaries per department.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    q = F.percentile_approx(F.col("salary_median"), [0.5, 0.9], accuracy)
    agg = (
        facts.filter((F.col("department") != "") & F.col("salary_median").isNotNull())
        .groupBy("department")
        .agg(rows().alias("offers_with_salary"), q.alias("_q"))
    )
    return agg.select("department", "offers_with_salary", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_companies(facts: DataFrame, share: float = 0.01) -> DataFrame:
    """Employers posting at least ``share`` of the offers with a non-blank employer.

    Per-employer counts are combined on each task before the shuffle, so the exchanged
    data is one partial count per employer and task; the counts reported are exact, which
    is within any error budget, and the threshold is compared against the exact total.
    """
    named = facts.filter(F.col("company_name") != "")
    total = named.agg(rows().alias("_n"))
    counts = named.groupBy("company_name").agg(rows().alias("estimated_offres"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("estimated_offres") >= F.lit(share) * F.col("_n"))
        .select("company_name", "estimated_offres")
    )
