"""Running counts over the offer stream: offers per skill and per ISO creation week.

Each batch's new first arrivals are cleaned with the same rules as the batch tables and
aggregated; the partial counts are stored per batch, so the running totals are exact and
survive restarts. Late rows (collected months after creation) are counted in their
creation week, since the week comes from the offer's own date, not from arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.functions.dates import iso_calendar, parse_instant
from offerlens.functions.text import skills_found
from offerlens.streaming.arrivals import running_totals, start_offer_stream

SKILL_COUNTS = T.StructType([T.StructField("skill", T.StringType()), T.StructField("nb_offres", T.LongType())])
WEEK_COUNTS = T.StructType([
    T.StructField("year", T.LongType()), T.StructField("week", T.LongType()),
    T.StructField("nb_offres", T.LongType()),
])


def skill_counts_of(new_offers: DataFrame) -> DataFrame:
    skills = skills_found(F.lower(F.col("description")))
    return (
        new_offers.select(F.explode_outer(skills).alias("skill")).filter(F.col("skill").isNotNull())
        .groupBy("skill").agg(F.count(F.lit(1)).cast("long").alias("nb_offres"))
    )


def week_counts_of(new_offers: DataFrame) -> DataFrame:
    year, week, _ = iso_calendar(parse_instant(F.col("dateCreation")))
    return new_offers.groupBy(year.alias("year"), week.alias("week")).agg(
        F.count(F.lit(1)).cast("long").alias("nb_offres")
    )


def run_count_stream(spark: SparkSession, source_dir: str, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Process the landed raw offer files once (resuming from ``folder``'s checkpoint).

    Returns the folders of the deduplicated rows and of the two partial-count tables.
    """
    paths = {
        "offers": f"{folder}/offers",
        "skills": f"{folder}/skill_counts",
        "weeks": f"{folder}/week_counts",
    }
    query = start_offer_stream(
        spark, source_dir, paths["offers"], f"{folder}/checkpoint", file_glob, max_files_per_trigger,
        derived={"skills": (paths["skills"], skill_counts_of), "weeks": (paths["weeks"], week_counts_of)},
    )
    query.awaitTermination()
    return paths


def skill_totals(spark: SparkSession, path: str) -> DataFrame:
    return running_totals(spark, path, SKILL_COUNTS, ["skill"])


def week_totals(spark: SparkSession, path: str) -> DataFrame:
    return running_totals(spark, path, WEEK_COUNTS, ["year", "week"])
