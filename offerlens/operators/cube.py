"""The headline numbers for every combination of the dashboard's filters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlens.operators.medians import exact_medians
from offerlens.operators.stats import count_true, not_blank, pct, rows

FILTERS = ("skill", "department", "contract_type")


def market_cube(facts: DataFrame) -> DataFrame:
    """``kpi_cards`` for each skill, department and contract type, each set or null (not set).

    Only combinations that an offer matches have a row. A blank value is none to filter by. Every
    offer counts in each of its combinations, at most four times one more than its skills. All
    offers share the row without filters, so distinct values are counted and medians found without
    gathering a group in one task. ``facts`` is read twice; pass a stored table.
    """

    def unset_or(column: str) -> Column:
        return F.when(not_blank(column), F.array(F.lit(None), column)).otherwise(F.array(F.lit(None).cast("string")))

    skills = F.concat(F.array(F.lit(None).cast("string")), F.coalesce("skills", F.array().cast("array<string>")))
    matched = facts.select("salary_median", "is_remote", "company_name", "city", "department", "contract_type", F.explode(skills).alias("skill"))
    for column in ("department", "contract_type"):
        matched = matched.withColumn("value", F.explode(unset_or(column))).drop(column).withColumnRenamed("value", column)

    counted = matched.groupBy(*FILTERS).agg(
        rows().alias("total_offers"),
        pct(count_true(F.col("is_remote")), rows()).alias("pct_remote"),
        F.count_distinct(F.nullif(F.col("company_name"), F.lit(""))).cast("long").alias("unique_companies"),
        F.count_distinct(F.nullif(F.col("city"), F.lit(""))).cast("long").alias("unique_cities"),
    )
    medians = exact_medians(matched, FILTERS, "salary_median", "median").alias("medians")
    same = [F.col(f"counted.{name}").eqNullSafe(F.col(f"medians.{name}")) for name in FILTERS]
    return counted.alias("counted").join(medians, same, "left").select(
        *[f"counted.{name}" for name in FILTERS],
        "total_offers", F.round("median", 0).alias("median_salary"), "pct_remote", "unique_companies", "unique_cities",
    )
