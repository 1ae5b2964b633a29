"""Daily weather maintained from a stream of weather responses.

Decoding is stateless; the daily rollup is a Structured Streaming aggregation
whose state (sums and counts per city, country and day) lives in the query's
checkpoint. Each trigger rewrites the complete rollup table, so a replayed
trigger leaves the same result. Failed calls go to a quarantine table through
a second query on the same source with an exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.functions.columns import exact_sum
from strata.plans.weather import DAILY_COLUMNS
from strata.sources.weather import decode_weather_calls, quarantined_calls


def _running_sums(readings: DataFrame) -> DataFrame:
    measures = ("temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh")
    aggs = []
    for m in measures:
        aggs += [exact_sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}")]
    return readings.groupBy("city", "country", F.to_date("timestamp").alias("date")).agg(*aggs)


def daily_from_sums(sums: DataFrame) -> DataFrame:
    def mean(m: str):
        return F.try_divide(F.col(f"sum_{m}").cast("double"), F.col(f"n_{m}").cast("double"))

    return sums.select(
        "city", "country", "date",
        mean("temperature_c").alias("avg_temperature_c"),
        mean("humidity_pct").alias("avg_humidity_pct"),
        F.col("sum_precipitation_mm").cast("double").alias("total_precipitation_mm"),
        mean("wind_speed_kmh").alias("avg_wind_speed_kmh")).select(*DAILY_COLUMNS)


def start_weather_stream(calls: DataFrame, output: str, checkpoint: str,
                         quarantine: str | None = None) -> list[StreamingQuery]:
    """Start the rollup (and the quarantine) over a streaming DataFrame of weather calls.

    Both queries run until the input is drained; restart them on the same
    checkpoint folder to continue.
    """
    sums = _running_sums(decode_weather_calls(calls))

    def write(batch: DataFrame, batch_id: int) -> None:
        daily_from_sums(batch).write.mode("overwrite").parquet(output)

    queries = [sums.writeStream.outputMode("complete").foreachBatch(write)
               .option("checkpointLocation", f"{checkpoint}/rollup").trigger(availableNow=True).start()]
    if quarantine is not None:
        queries.append(quarantined_calls(calls).writeStream.format("parquet").outputMode("append")
                       .option("path", quarantine).option("checkpointLocation", f"{checkpoint}/quarantine")
                       .trigger(availableNow=True).start())
    return queries
