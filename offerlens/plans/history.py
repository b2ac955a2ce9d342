"""The history of each offer's title, contract and salary, as dated versions.

A run writes the open version of every offer and, apart from them, the versions that it closed, so
closed versions are written once. The list of the landed files that a run has read is written last and
completes the run: what a stopped run left behind is ignored and replaced by the next one, and no
file is read twice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlens.functions.text import normalize_contract
from offerlens.operators.pages import ARRIVAL_ORDER, flatten_pages
from offerlens.sources import files

VALUES = ("title", "contract_type", "salary_label")
VERSIONS = (
    "id string, version long, title string, contract_type string, salary_label string, "
    "valid_from timestamp, valid_to timestamp"
)
FILES = "source_file string, run long"


def arrivals(offers: DataFrame, order: list, received: str) -> DataFrame:
    """The watched values of received offers that have an id, with their ``turn`` in the order of arrival."""
    return offers.where(F.col("id").isNotNull()).select(
        "id",
        F.struct(*order).alias("turn"),
        F.col("intitule").alias("title"),
        normalize_contract(F.col("typeContrat")).alias("contract_type"),
        F.coalesce(F.col("salaire.libelle"), F.lit("")).alias("salary_label"),
        F.col(received).alias("valid_from"),
    )


def versions(held: DataFrame, new: DataFrame) -> DataFrame:
    """The open versions ``held``, continued by new arrivals.

    An arrival that differs from the one before it in any watched value starts the next version and
    closes the one before.
    """
    first = held.withColumn("turn", F.lit(None).cast(new.schema["turn"].dataType)).drop("valid_to")
    rows = first.unionByName(new, allowMissingColumns=True)
    by_turn = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_first())
    values = F.struct(*VALUES)
    marked = rows.select(
        "*", F.row_number().over(by_turn).alias("place"), F.lag(values).over(by_turn).alias("earlier"),
        F.first("version").over(by_turn).alias("start"),
    )
    changed = marked.where((F.col("place") == 1) | ~values.eqNullSafe(F.col("earlier")))
    version = F.coalesce("start", F.lit(1)) + F.row_number().over(by_turn) - 1
    return changed.select(
        "id", version.cast("long").alias("version"), *VALUES, "valid_from", F.lead("valid_from").over(by_turn).alias("valid_to")
    )


@dataclass(frozen=True)
class OfferHistory:
    """A history table in a folder."""

    folder: str

    def _path(self, part: str, run: int | None = None) -> str:
        path = os.path.join(self.folder, part)
        return path if run is None else os.path.join(path, f"run={run}")

    def _files(self, spark: SparkSession) -> DataFrame:
        return files.read_if_present(spark, self._path("files"), FILES)

    def _last_run(self, spark: SparkSession) -> int:
        return self._files(spark).agg(F.max("run")).first()[0] or 0

    def _versions(self, spark: SparkSession) -> DataFrame:
        return files.read_if_present(spark, self._path("versions"), f"{VERSIONS}, run long, state string")

    def _open(self, spark: SparkSession, run: int) -> DataFrame:
        last = self._versions(spark).where((F.col("run") == run) & (F.col("state") == "open"))
        return last.drop("run", "state")

    def read(self, spark: SparkSession) -> DataFrame:
        """All versions; the last one of each id has no ``valid_to``."""
        run = self._last_run(spark)
        closed = self._versions(spark).where((F.col("run") <= run) & (F.col("state") == "closed"))
        return self._open(spark, run).unionByName(closed.drop("run", "state"))

    def _add(self, spark: SparkSession, new: DataFrame, sources: DataFrame) -> None:
        run = self._last_run(spark) + 1
        found = versions(self._open(spark, run - 1), new).withColumn("state", F.when(F.isnull("valid_to"), "open").otherwise("closed"))
        found.write.mode("overwrite").partitionBy("state").parquet(self._path("versions", run))
        sources.select("source_file").coalesce(1).write.mode("overwrite").parquet(self._path("files", run))

    def start(self, raw: DataFrame, source: str = "offers_raw") -> None:
        """Begin with the raw offer table, unless the history has begun."""
        spark = raw.sparkSession
        if self._last_run(spark):
            return
        order = [F.lit(None).cast("timestamp").alias("fetched_at"), F.lit(None).cast("string").alias("source_file"),
                 F.col("ingest_seq").alias("position")]
        received = arrivals(raw.dropDuplicates(["ingest_seq"]), order, "collected_at")
        self._add(spark, received, spark.createDataFrame([(source,)], "source_file string"))

    def update(self, pages: DataFrame) -> None:
        """Add the offers of landed pages that no earlier run has read."""
        spark = pages.sparkSession
        new = pages.join(self._files(spark).select("source_file"), "source_file", "left_anti")
        if not new.isEmpty():
            self._add(spark, arrivals(flatten_pages(new), [F.col(name) for name in ARRIVAL_ORDER], "fetched_at"), new)
