"""The collection, cleaning and transform stages, and the job that runs them in order.

Stages share data only through stored tables, so each can be re-run on its own, and a
failed stage stops the run before the next one starts. Every write replaces its target, so
re-running a stage leaves the same outputs.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.operators import kpis, model
from offerlens.operators.clean import clean_offers, derive_offer_columns
from offerlens.operators.dedup import dedup_offers
from offerlens.operators.pages import first_page_arrivals, flatten_pages, pages_to_raw
from offerlens.operators.quality import quarantine_reason
from offerlens.schemas import OFFER_FIELDS, RAW
from offerlens.sources import files


class StageError(RuntimeError):
    """A stage failed; later stages were not started."""


# --------------------------------------------------------------------------- collection


def collect_pages_to_raw(spark: SparkSession, pages: DataFrame, raw_path: str) -> DataFrame:
    """Landed pages to the deduplicated nested raw table at ``raw_path``.

    Unusable pages yield nothing; the first arrival of each id is kept. The table is
    overwritten, and nothing is written when no offer was found (earlier content stays).
    Returns the table read back, or an empty frame when nothing was written.
    """
    table = pages_to_raw(pages)
    if not files.write_raw(table, raw_path):
        return table.limit(0)
    return spark.read.schema(table.schema).parquet(raw_path)


# --------------------------------------------------------------------------- merge


INCREMENT_SCHEMA = T.StructType(
    [f for f in RAW.fields if f.name in OFFER_FIELDS]
    + [
        T.StructField("origin", T.StringType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("collected_at", T.TimestampType()),
        T.StructField("batch", T.StringType()),
    ]
)


@dataclass(frozen=True)
class RawTable:
    """A raw offer table made of read-only base folders plus appended increments.

    Increments live in ``<increments>/batch=<key>`` folders. A merge writes exactly one
    increment, whose key is derived from the landed files it read, so re-running the same
    merge (or finishing it after a stop) rewrites the same folder with the same rows.
    """

    base_paths: tuple[str, ...]
    increments: str

    def base(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RAW).parquet(*self.base_paths)

    def increment_rows(self, spark: SparkSession, exclude_key: str | None = None) -> DataFrame | None:
        try:
            inc = spark.read.schema(INCREMENT_SCHEMA).parquet(self.increments)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        if exclude_key is not None:
            inc = inc.filter(F.col("batch") != exclude_key)
        return inc


def _batch_key(pages: DataFrame) -> str:
    """Deterministic key of a set of landed files, from their count and summed name hashes."""
    row = pages.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("source_file").cast("decimal(38,0)")).cast("string").alias("h"),
    ).first()
    return hashlib.sha1(f"{row['n']}:{row['h']}".encode()).hexdigest()[:16]


def incremental_raw_merge(spark: SparkSession, table: RawTable, pages: DataFrame) -> DataFrame:
    """Add to the raw table only the page offers whose id it does not hold yet.

    Existing rows are never replaced by newer copies. The ids already held (base and
    earlier increments) are matched null-safely, so all null ids form one key. Returns one
    row per distinct id over both inputs with ``id, intitule, dateActualisation, origin``.
    """
    key = _batch_key(pages)
    base = dedup_offers(table.base(spark)).select(
        "id", "intitule", "dateActualisation", F.lit("offers_raw").alias("origin")
    )
    earlier = table.increment_rows(spark, exclude_key=key)
    held = base.select("id")
    if earlier is not None:
        held = held.unionByName(earlier.select("id"))
    firsts = first_page_arrivals(flatten_pages(pages))
    new = firsts.join(held, firsts["id"].eqNullSafe(held["id"]), "left_anti").select(
        *OFFER_FIELDS,
        F.col("source_file").alias("origin"),
        "run_id",
        F.col("fetched_at").alias("collected_at"),
    )
    new.write.mode("overwrite").parquet(os.path.join(table.increments, f"batch={key}"))
    merged = table.increment_rows(spark)
    return base.unionByName(merged.select("id", "intitule", "dateActualisation", "origin"))


def merged_raw_rows(spark: SparkSession, table: RawTable) -> DataFrame:
    """Rows of the merged raw table in the raw schema.

    Base rows keep their ``ingest_seq``; increment rows are numbered after every base row.
    Increment ids are new by construction, so the first arrival of every id is the row the
    merge kept.
    """
    base = table.base(spark)
    inc = table.increment_rows(spark)
    if inc is None:
        return base
    top = base.agg(F.max("ingest_seq")).first()[0] or 0
    extra = inc.select(
        *OFFER_FIELDS,
        (F.lit(top + 1) + F.monotonically_increasing_id()).cast("long").alias("ingest_seq"),
        "collected_at",
        "run_id",
    )
    return base.unionByName(extra)


# --------------------------------------------------------------------------- validation


def validate_and_quarantine(raw: DataFrame, valid_path: str, quarantine_path: str) -> DataFrame:
    """Split raw arrivals into valid rows and quarantined rows with their reason.

    Writes the valid raw rows (for cleaning) and the quarantined raw rows with a ``reason``
    column, and returns ``ingest_seq, id, reason`` per arrival.
    """
    rows = raw.dropDuplicates(["ingest_seq"]).withColumn("reason", quarantine_reason())
    rows.filter(F.col("reason").isNull()).select(*RAW.fieldNames()).write.mode("overwrite").parquet(valid_path)
    rows.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
    return rows.select("ingest_seq", "id", "reason")


# --------------------------------------------------------------------------- cleaning


@dataclass
class CleanResult:
    clean: DataFrame
    summary: DataFrame


def clean_raw_to_offers(spark: SparkSession, raw_path: str, clean_path: str) -> CleanResult:
    """Read the raw table, derive the clean offers table and overwrite it at ``clean_path``.

    Fails (writing nothing) when the raw table is missing or empty. Returns the stored table
    and its four summary counts.
    """
    raw = files.read_raw(spark, raw_path)
    files.write_clean(clean_offers(raw, rules_before_shuffle=False), clean_path)
    stored = files.read_clean(spark, clean_path)
    return CleanResult(stored, kpis.clean_summary(stored))


def clean_rows_to_offers(spark: SparkSession, raw: DataFrame, clean_path: str) -> CleanResult:
    """As :func:`clean_raw_to_offers` for raw rows already in hand (already first arrivals)."""
    if raw.isEmpty():
        raise files.EmptyTableError("no raw rows to clean")
    files.write_clean(derive_offer_columns(dedup_offers(raw)), clean_path)
    stored = files.read_clean(spark, clean_path)
    return CleanResult(stored, kpis.clean_summary(stored))


# --------------------------------------------------------------------------- model and export

TABLE_NAMES = ("offers_clean", "fact_offers", "fact_offer_skills")

EXPORT_NAMES = (
    "export_fact_offers", "export_fact_offer_skills", "kpi_top_skills", "kpi_salary_overview",
    "kpi_geo", "kpi_weekly_trend", "kpi_contract_type", "kpi_top_cities",
)


def publish_tables(spark: SparkSession, clean: DataFrame, folder: str) -> DataFrame:
    """Store the clean, offer and offer-by-skill tables and register them as named views.

    The clean table is written once; the two fact tables are derived from the stored copy,
    so the text rules run once. The views read the stored Parquet, so SQL over them never
    re-runs the cleaning rules. Returns ``table_name, row_count`` per table.
    """
    clean_path = os.path.join(folder, "offers_clean")
    clean.write.mode("overwrite").parquet(clean_path)
    stored_clean = spark.read.parquet(clean_path)
    tables = {
        "offers_clean": None,
        "fact_offers": model.fact_offers(stored_clean),
        "fact_offer_skills": model.fact_offer_skills(stored_clean),
    }
    stored = []
    for name, df in tables.items():
        path = os.path.join(folder, name)
        if df is not None:
            df.write.mode("overwrite").parquet(path)
        view = spark.read.parquet(path)
        view.createOrReplaceTempView(name)
        stored.append(view.select(F.lit(name).alias("table_name")))
    counted = stored[0]
    for more in stored[1:]:
        counted = counted.unionByName(more)
    counts = dict(counted.groupBy("table_name").count().collect())
    return spark.createDataFrame([(n, int(counts.get(n, 0))) for n in tables], "table_name string, row_count long")


def export_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """The eight exported results, computed from the published named tables."""
    facts = spark.table("fact_offers")
    skills = spark.table("fact_offer_skills")
    return {
        "export_fact_offers": model.export_fact_offers(facts),
        "export_fact_offer_skills": model.export_fact_offer_skills(skills),
        "kpi_top_skills": kpis.kpi_top_skills(facts, skills),
        "kpi_salary_overview": kpis.kpi_salary_overview(facts),
        "kpi_geo": kpis.kpi_geo(facts),
        "kpi_weekly_trend": kpis.kpi_weekly_trend(facts),
        "kpi_contract_type": kpis.kpi_contract_type(facts),
        "kpi_top_cities": kpis.kpi_top_cities(facts),
    }


def csv_export(spark: SparkSession, results: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each result as CSV under ``folder/<name>`` and report rows and columns read back.

    The written files are read back in one CSV scan (quoted line breaks included) and the
    records counted per export folder.
    """
    widths = {}
    for name, df in results.items():
        files.write_csv(df, os.path.join(folder, name), single_file=not name.startswith("export_fact"))
        widths[name] = len(df.columns)
    paths = [os.path.join(folder, name) for name in results]
    counts = dict(
        files.count_csv_records(spark, paths)
        .groupBy(F.regexp_extract("_file", r"/([^/]+)/[^/]*$", 1).alias("export"))
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    )
    report = [(name, int(counts.get(name, 0)), widths[name]) for name in results]
    return spark.createDataFrame(report, "export string, row_count long, columns long")


def model_and_export(spark: SparkSession, clean_path: str, out_folder: str) -> DataFrame:
    """Publish the three tables from the stored clean table and write the eight CSV exports.

    Fails if the clean table is missing. Returns ``export, row_count, columns``.
    """
    clean = files.read_clean(spark, clean_path)
    publish_tables(spark, clean, os.path.join(out_folder, "tables"))
    return csv_export(spark, export_tables(spark), os.path.join(out_folder, "exports"))


def run_all_stages(spark: SparkSession, table: RawTable, pages: DataFrame, folder: str) -> DataFrame:
    """Merge landed pages, clean, model and export, in order, stopping at the first failure."""
    stages = [
        ("merge", lambda: incremental_raw_merge(spark, table, pages).count()),
        ("clean", lambda: clean_rows_to_offers(spark, merged_raw_rows(spark, table), os.path.join(folder, "clean"))),
        ("export", lambda: model_and_export(spark, os.path.join(folder, "clean"), os.path.join(folder, "out"))),
    ]
    result = None
    for name, run in stages:
        try:
            result = run()
        except Exception as exc:  # a failed stage stops the run
            raise StageError(f"stage {name} failed: {exc}") from exc
    return result
