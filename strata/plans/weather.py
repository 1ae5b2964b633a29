"""Weather datasets over decoded readings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.constants import WEATHER_CITIES
from strata.functions.columns import exact_avg, exact_sum
from strata.operators.aggregates import pick_per_group

DAILY_COLUMNS = ("city", "country", "date", "avg_temperature_c", "avg_humidity_pct",
                 "total_precipitation_mm", "avg_wind_speed_kmh")


def silver_weather_daily(readings: DataFrame) -> DataFrame:
    """Per city, country and wall-clock day: mean temperature, humidity, wind; total precipitation."""
    daily = readings.groupBy("city", "country", F.to_date("timestamp").alias("date")).agg(
        exact_avg("temperature_c").alias("avg_temperature_c"),
        exact_avg("humidity_pct").alias("avg_humidity_pct"),
        exact_sum("precipitation_mm").alias("total_precipitation_mm"),
        exact_avg("wind_speed_kmh").alias("avg_wind_speed_kmh"))
    return daily.select(*DAILY_COLUMNS)


def weather_latest_reading(readings: DataFrame) -> DataFrame:
    """Most recent reading with a temperature per city (by reading time, then request time and call id)."""
    cols = ["call_id", "timestamp", "temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh"]
    timed = readings.where(F.col("timestamp").isNotNull() & F.col("temperature_c").isNotNull())
    picked = pick_per_group(timed, ["city"], ["timestamp", "requested_at", "call_id"], cols)
    return picked.select("city", *cols)


def weather_anomaly_scores(readings: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings whose temperature lies more than ``threshold`` standard deviations from its city-month norm.

    The norm is the mean and population standard deviation of all readings of
    that city in that calendar month (all years, repeated readings counting);
    both come from one partial aggregate, so a busy city costs no more than a
    quiet one. z is NULL when the deviation is 0.
    """
    valued = readings.where(F.col("temperature_c").isNotNull() & F.col("timestamp").isNotNull()).withColumn(
        "month", F.month("timestamp"))
    norms = valued.groupBy("city", "month").agg(F.avg("temperature_c").alias("mean_c"), F.stddev_pop("temperature_c").alias("std_c"))
    # One small row per city and month, which adaptive execution broadcasts.
    scored = valued.join(norms, ["city", "month"])
    z = F.try_divide(F.col("temperature_c") - F.col("mean_c"), F.col("std_c"))
    out = scored.select("call_id", "city", "timestamp", "temperature_c", z.alias("z"))
    return out.where(F.abs("z") > threshold)


def weather_reading_gaps(readings: DataFrame, first_day: date = date(2023, 1, 1), last_day: date = date(2026, 12, 31),
                         cities: Sequence[tuple[str, str]] = WEATHER_CITIES) -> DataFrame:
    """Days of a period on which a tracked city has no reading with a temperature.

    Each tracked city's calendar is generated with ``sequence`` (no join
    multiplies rows) and matched against the days that do have a reading.
    """
    spark = readings.sparkSession
    tracked = [c for c, _ in cities]
    calendar = spark.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in tracked])).alias("city")).select(
        "city", F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("date"))
    have = (readings.where(F.col("temperature_c").isNotNull() & F.col("city").isin(*tracked))
            .select("city", F.to_date("timestamp").alias("date")).distinct())
    return calendar.join(have, ["city", "date"], "left_anti")
