"""Intermediate tables in the folder that all executors and the driver share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from strata.session import checkpoint_dir


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the checkpoint folder and read it back.

    What follows neither repeats the work nor depends on an executor that may be lost, and the
    files' sizes tell Spark which joins may broadcast.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/staged-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
