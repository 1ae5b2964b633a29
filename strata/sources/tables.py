"""Access to the landed raw tables.

The landing area holds one Parquet table per feed; ``LandedTables`` reads each
one lazily and at most once per instance, so every dataset built from the same
instance shares the same scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Declared schema of each landed table; reading with it skips schema inference and pins the types.
LANDED_SCHEMAS = {
    "drop_files": "drop_id bigint, file_name string, dropped_at timestamp, size_bytes bigint",
    "drop_lines": "drop_id bigint, line_no int, line string",
    "indicator_pages": ("response_id bigint, run_id bigint, country_code string, indicator string, page int, "
                        "status int, fetched_at timestamp, body string"),
    "weather_calls": ("call_id bigint, city string, latitude double, longitude double, requested_at timestamp, "
                      "status int, body string"),
    "stat_lines": "line_id bigint, fetch_id bigint, dataset string, fetched_at timestamp, line_no int, line string",
    "transit_feeds": "feed_id bigint, fetched_at timestamp, status int, archive binary",
}
LANDED = tuple(LANDED_SCHEMAS)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = LANDED_SCHEMAS.get(name)
    return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)


def rebalanced(df: DataFrame) -> DataFrame:
    """Spread a scan over the cluster when its files yield fewer splits than there are cores.

    A large table arrives in many files and row groups and is left as it is;
    a table stored as one row group would otherwise be parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


class LandedTables:
    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    @cached_property
    def drop_files(self) -> DataFrame:
        return self.table("drop_files")

    @cached_property
    def drop_lines(self) -> DataFrame:
        return rebalanced(self.table("drop_lines"))

    @cached_property
    def indicator_pages(self) -> DataFrame:
        return rebalanced(self.table("indicator_pages"))

    @cached_property
    def weather_calls(self) -> DataFrame:
        return rebalanced(self.table("weather_calls"))

    @cached_property
    def stat_lines(self) -> DataFrame:
        return rebalanced(self.table("stat_lines"))

    @cached_property
    def transit_feeds(self) -> DataFrame:
        return self.table("transit_feeds")

    @cached_property
    def page_count(self) -> int:
        """Number of landed indicator responses; bounds per-run and per-request tables."""
        return self.table("indicator_pages").count()

    @cached_property
    def file_count(self) -> int:
        """Number of landed files; bounds every per-file table (read from Parquet metadata)."""
        return self.drop_files.count()
