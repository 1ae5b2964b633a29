from collections import Counter

from pyspark.sql import functions as F

from strata.jobs import loads
from strata.workload import Workload


def test_published_counts_match_sources(spark, data_dir):
    src = str(data_dir / "sf0.001")
    got = {(r.feed, r.ingest_date): r.row_count for r in loads.raw_snapshot_publish(spark, src).collect()}
    w = Workload(spark, src)
    weather = Counter(r.d for r in w.weather_readings.select(F.to_date("requested_at").alias("d")).collect())
    assert {d: n for (f, d), n in got.items() if f == "weather"} == dict(weather)
    stats = Counter(r.d for r in w.stat_rows.select(F.to_date("fetched_at").alias("d")).collect())
    assert {d: n for (f, d), n in got.items() if f == "eurostat"} == dict(stats)
    assert sum(n for (f, _), n in got.items() if f == "csv_sales") == w.sales_rows.count()
    assert spark.table("weather").count() == sum(weather.values())
