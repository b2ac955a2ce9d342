"""Parquet and CSV storage of the offer tables and reports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from offerlens.schemas import CLEAN_COLUMNS, RAW

BOM = "\ufeff"


class EmptyTableError(RuntimeError):
    """Raised when a table that must hold rows is empty."""


def write_parquet(df: DataFrame, path: str, skip_empty: bool = False) -> bool:
    """Replace the content of ``path`` with ``df``; returns whether anything was written.

    With ``skip_empty``, an empty ``df`` writes nothing and earlier content stays.
    """
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("overwrite").parquet(path)
    return True


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None,
                 require_rows: bool = False) -> DataFrame:
    """Read a Parquet folder; fails if it is missing and, with ``require_rows``, if it is empty."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    if require_rows and df.isEmpty():
        raise EmptyTableError(f"no rows in {path}")
    return df


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a Parquet folder, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_raw(df: DataFrame, path: str) -> bool:
    """Overwrite the nested raw offer table; writes nothing when there are no rows."""
    return write_parquet(df, path, skip_empty=True)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the nested raw offer table with its declared schema; fails if missing or empty."""
    return read_parquet(spark, path, RAW, require_rows=True)


def write_clean(df: DataFrame, path: str) -> None:
    write_parquet(df.select(*CLEAN_COLUMNS), path)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean offers table; fails if the folder is missing."""
    return read_parquet(spark, path).select(*CLEAN_COLUMNS)


CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def _csv_ready(df: DataFrame) -> DataFrame:
    """Arrays are joined with ``|``; the first header name carries the UTF-8 byte-order mark."""
    from pyspark.sql import functions as F

    cols = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(field.name)
        if isinstance(field.dataType, T.ArrayType):
            c = F.array_join(c, "|")
        name = BOM + field.name if i == 0 else field.name
        cols.append(c.alias(name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write an ordered result as CSV with a header, replacing earlier content.

    Row order is kept: a sorted result is range-partitioned, and part files are numbered in
    range order. Small reports are written as one file; large tables keep their partitions,
    each part starting with the header.
    """
    out = _csv_ready(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a CSV export back with every column as text (so codes such as '06' stay text)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)


def count_csv_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per CSV record (header excluded) of the files under ``paths``, with ``_file``.

    Files are parsed whole, so a quoted field holding a line break stays one record.
    """
    from pyspark.sql import functions as F

    reader = spark.read.schema("_first string").options(**CSV_OPTIONS).option("multiLine", "true")
    return reader.csv(paths).select(F.input_file_name().alias("_file"))
