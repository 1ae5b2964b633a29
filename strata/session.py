"""Session defaults and shared storage locations.

Jobs never choose machine-local folders: output and lineage cuts go under the
shared locations that the cluster configures (``strata.work.dir`` or the SQL
warehouse, and ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this library relies on; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",  # JSON objects may repeat a key; the last value counts
}


def build_session(app_name: str = "strata", master: str | None = None, **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write their tables."""
    root = spark.conf.get("strata.work.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/strata"
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so reruns never see each other's files."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; one under the work root only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{work_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and read it back, cutting its lineage.

    Used for small intermediate tables that several branches of a plan read,
    and between rounds of iterative jobs.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
