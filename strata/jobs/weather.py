"""Weather jobs over a landing area: each takes ``(spark, source_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.constants import TEMPERATURE_RANGE
from strata.operators.quality import range_violations
from strata.plans import weather
from strata.session import new_work_dir
from strata.sources import weather as weather_src
from strata.tables import read_snapshots, write_snapshot
from strata.workload import Workload


def weather_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """One reading per weather call with status 200 and a JSON body, written as dated snapshots and read back.

    Skipped calls go to a quarantine beside them. ``target`` is the folder of both, by default a fresh one.
    """
    root = target or new_work_dir(spark, "weather")
    w = Workload(spark, source_dir)
    rows = w.weather_readings.select(*weather_src.READING_COLUMNS)
    write_snapshot(rows, f"{root}/raw", "requested_at")
    skipped = weather_src.quarantined_calls(w.tables.weather_calls)
    write_snapshot(skipped, f"{root}/quarantine", "requested_at")
    return read_snapshots(rows, f"{root}/raw").select(*weather_src.READING_COLUMNS)


def weather_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather calls the ingest skips, with the reason."""
    return weather_src.quarantined_calls(Workload(spark, source_dir).tables.weather_calls)


def silver_weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).silver_weather_daily


def weather_latest_reading(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.weather_latest_reading(Workload(spark, source_dir).weather_readings)


def weather_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.weather_anomaly_scores(Workload(spark, source_dir).weather_readings)


def weather_reading_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather.weather_reading_gaps(Workload(spark, source_dir).weather_readings)


def dq_weather_range(spark: SparkSession, source_dir: str) -> DataFrame:
    lo, hi = TEMPERATURE_RANGE
    bad = range_violations(Workload(spark, source_dir).weather_readings, "temperature_c", lo, hi)
    return bad.select("call_id", "city", "timestamp", "temperature_c")
