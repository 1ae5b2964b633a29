"""Statistics jobs over a landing area: each takes ``(spark, source_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources import stats
from strata.workload import Workload


def stats_latest_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current value of every statistics series and period, from the newest download holding it."""
    return stats.latest_stat_values(Workload(spark, source_dir).stat_rows)
