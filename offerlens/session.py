"""Session helpers: a local session for development, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "offerlens") -> SparkSession:
    """A local session with the settings the library is developed with.

    On a cluster, build the session with the cluster's own settings instead; the library
    only needs ``spark.checkpoint.dir`` to name a shared folder for writes that cut lineage.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode, a fresh temporary folder is created and
    set, so checkpoints and job outputs have a home. On a cluster the setting is required,
    because a machine-local folder is not visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="offerlens-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the work folder for one run of a job."""
    base = work_dir(spark)
    return os.path.join(_strip_scheme(base), "offerlens", purpose, uuid.uuid4().hex)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
