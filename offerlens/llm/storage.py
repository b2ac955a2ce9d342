"""Reading corpus tables, and cutting lineage through tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from offerlens.session import work_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the folder named by ``spark.checkpoint.dir`` and read back.

    The rows survive lost executors, and a later join sees a plain scan, whose hot keys
    adaptive execution can split.
    """
    folder = f"{work_dir(df.sparkSession).rstrip('/')}/llm/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
