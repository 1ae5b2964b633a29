"""Relational tables read as parallel range scans over JDBC.

The bounds of the split column come from one aggregate query pushed to the
database; Spark then issues ``partitions`` range queries in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` range scans on the numeric ``column``."""
    props = dict(properties or {})
    bounds_query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, bounds_query, properties=props).collect()[0]
    if row["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(row["lo"]), upperBound=int(row["hi"]) + 1,
                           numPartitions=partitions, properties=props)
