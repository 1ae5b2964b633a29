"""Current-weather API responses landed as one row per request.

A response with status 200 and a JSON body becomes one reading; any other
call is quarantined. The reading time is the provider's local wall clock
(``timestamp_ntz``), kept unconverted. A response without a ``current``
object, or whose ``current`` has no ``time`` key, is stamped with its request
time in UTC; an explicit null time stays NULL. Measures that are absent or
null are NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.constants import WEATHER_CITIES
from strata.functions.columns import json_value, utc_wall_clock, with_computed_once

# Measures of the ``current`` object and the reading columns they fill.
WEATHER_MEASURES = (
    ("temperature_2m", "temperature_c"),
    ("relative_humidity_2m", "humidity_pct"),
    ("precipitation", "precipitation_mm"),
    ("wind_speed_10m", "wind_speed_kmh"),
)
READING_COLUMNS = ("call_id", "city", "country", "latitude", "longitude", "timestamp", "temperature_c",
                   "humidity_pct", "precipitation_mm", "wind_speed_kmh", "requested_at")


def weather_outcome(status: Column, body: Column) -> Column:
    """``bad_status``, ``bad_body``, ``no_current`` or ``ok`` for one weather response."""
    v = json_value(body)
    current = F.variant_get(v, "$.current", "variant")
    return (F.when(status != 200, "bad_status")
            .when(v.isNull(), "bad_body")
            .when(current.isNull(), "no_current")
            .otherwise("ok"))


def city_country(city: Column, cities: Sequence[tuple[str, str]] = WEATHER_CITIES) -> Column:
    mapping = F.create_map(*[F.lit(x) for pair in cities for x in pair])
    return F.try_element_at(mapping, city)


def _reading_time(current: Column, requested_at: Column) -> Column:
    t = F.variant_get(current, "$.time", "variant")
    text = F.try_variant_get(current, "$.time", "string")
    parsed = text.try_cast("timestamp_ntz")
    return F.when(t.isNull(), utc_wall_clock(requested_at)).when(F.is_variant_null(t), F.lit(None)).otherwise(parsed)


def triage_weather(calls: DataFrame) -> DataFrame:
    return calls.select("call_id", "city", "status", weather_outcome(F.col("status"), F.col("body")).alias("outcome"))


def decode_weather_calls(calls: DataFrame, cities: Sequence[tuple[str, str]] = WEATHER_CITIES,
                         ingested_at: Column | None = None) -> DataFrame:
    """One reading per call with status 200 and a JSON body (``READING_COLUMNS`` plus ``_ingested_at``)."""
    ok = calls.where(F.col("status") == 200)
    parsed = with_computed_once(ok, "_v", json_value("body"))
    usable = with_computed_once(parsed.where(F.col("_v").isNotNull()), "_cur",
                                F.variant_get("_v", "$.current", "variant"))
    measures = [F.try_variant_get("_cur", f"$.{src}", "double").alias(dst) for src, dst in WEATHER_MEASURES]
    stamp = ingested_at if ingested_at is not None else F.col("requested_at")
    return usable.select(
        "call_id", "city", city_country(F.col("city"), cities).alias("country"), "latitude", "longitude",
        _reading_time(F.col("_cur"), F.col("requested_at")).alias("timestamp"),
        *measures, "requested_at", stamp.cast("timestamp").alias("_ingested_at"))


def quarantine_reason(status: Column, body: Column) -> Column:
    """``bad_status`` or ``bad_body`` for a call the ingest skips, NULL for a decoded one."""
    return F.when(status != 200, "bad_status").when(json_value(body).isNull(), "bad_body")


def quarantined_calls(calls: DataFrame) -> DataFrame:
    """Calls the ingest skips, with the reason, for retry or inspection."""
    out = calls.select("call_id", "city", "requested_at", "status",
                       quarantine_reason(F.col("status"), F.col("body")).alias("reason"))
    return out.where(F.col("reason").isNotNull())
