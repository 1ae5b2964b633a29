"""Inputs that are rare but allowed: long quoted fields, idle runs, damaged archives, extreme values. All are made up."""

import io
import zipfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from strata.functions.columns import csv_values, json_value
from strata.ingest import DropStore, ingested_rows, run_drop_ingest
from strata.operators.graph import connected_components, fewest_rides
from strata.plans.transit import route_trip_summary
from strata.plans.weather import silver_weather_daily, weather_anomaly_scores
from strata.sources.stats import reshape_stat_lines
from strata.sources.transit import member_counts, member_rows, unpack_archives


def test_csv_fields_of_any_length(spark):
    lines = ['"' + "x" * 20000 + '",b', '"' + '""' * 10000 + '",b', '"5"" pipe"x,b', ',"",a"b', '"a,b"', '"open,b']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string").select("i", csv_values("line").alias("v"))
    found = {r["i"]: r["v"] for r in rows.collect()}
    assert found == {0: ["x" * 20000, "b"], 1: ['"' * 10000, "b"], 2: ['5" pipex', "b"], 3: [None, None, 'a"b'], 4: ["a,b"], 5: ['"open', "b"]}


def test_only_a_single_json_value_counts(spark):
    texts = ['{"a": 1}', '{"a":1} xyz', "1,2", "", None, "[1, 2]", "nope", "null"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r["ok"] for r in rows.select("i", json_value("t").isNotNull().alias("ok")).orderBy("i").collect()] == [
        True, False, False, False, False, True, False, True]


def test_long_chains_are_one_component(spark):
    nodes = spark.range(300).select(F.format_string("s%03d", "id").alias("id"), F.lit(True).alias("real"))
    edges = spark.range(299).select(F.format_string("s%03d", "id").alias("src"), F.format_string("s%03d", F.col("id") + 1).alias("dst"))
    assert [r["component"] for r in connected_components(nodes, edges).select("component").distinct().collect()] == ["s000"]


def test_every_ride_of_a_long_line_counts(spark):
    legs = spark.range(12).select(F.col("id").alias("trip_id"), F.explode(F.array(
        F.struct(F.lit(1).alias("stop_sequence"), F.col("id").alias("grp")), F.struct(F.lit(2).alias("stop_sequence"), (F.col("id") + 1).alias("grp")))).alias("s")).select("trip_id", "s.*")
    rides = fewest_rides(legs, spark.range(13).select(F.col("id").alias("grp")), 0)
    assert {r["grp"]: r["rides"] for r in rides.collect()} == {i: i for i in range(13)}


def test_cells_beyond_the_header_stay(spark):
    now = datetime(2024, 1, 1)
    lines = [(1, "d", now, 1, "unit,geo\\T\t2020"), (1, "d", now, 2, "A,CZ\t1.5 p\t7")]
    rows = reshape_stat_lines(spark.createDataFrame(lines, "fetch_id long, dataset string, fetched_at timestamp, line_no int, line string"))
    assert [(r["geo"], r["time"], r["value"], r["flag"]) for r in rows.orderBy("value").collect()] == [("CZ", "2020", 1.5, "p"), ("CZ", None, 7.0, None)]


def test_an_idle_run_keeps_its_time_to_itself(spark, tmp_path):
    header = "sale_date,country_code,city,product_category,product_name,quantity,unit_price,currency"
    files = spark.createDataFrame([(1, "a.csv", datetime(2024, 6, 9), 10)], "drop_id long, file_name string, dropped_at timestamp, size_bytes long")
    lines = spark.createDataFrame([(1, 1, header), (1, 2, "2024-06-01,CZ,Brno,Food,Tea,1,2.5,EUR")], "drop_id long, line_no int, line string")
    store = DropStore(str(tmp_path))
    day = lambda n: datetime(2024, 6, n, 12, tzinfo=timezone.utc)
    run_drop_ingest(spark, files.limit(0), lines, store, day(2))
    assert ingested_rows(spark, store).count() == 0
    run_drop_ingest(spark, files, lines, store, day(9))
    run_drop_ingest(spark, files, lines, store, day(10))
    assert [r["at"] for r in ingested_rows(spark, store).select(F.unix_timestamp("_ingested_at").alias("at")).collect()] == [int(day(9).timestamp())]


def archive(**members):
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as z:
        for name, text in members.items():
            z.writestr(f"{name}.txt", text)
    return bytearray(raw.getvalue())


def test_damaged_archives_and_bare_headers(spark):
    good = archive(stops="﻿stop_id,stop_name\n1,\"A, B\"\n2\n", routes="route_id\n")
    feeds = spark.createDataFrame([(1, datetime(2024, 1, 1), 200, good), (2, datetime(2024, 1, 2), 200, bytearray(b"not a zip")), (3, datetime(2024, 1, 3), 500, None)],
                                  "feed_id long, fetched_at timestamp, status int, archive binary")
    assert {(r["feed_id"], r["member"]): r["row_count"] for r in member_counts(unpack_archives(feeds)).collect()} == {(1, "stops"): 2, (1, "routes"): 0}
    stops = member_rows(feeds, "stops", ["stop_name", "stop_id", "zone_id"]).orderBy("record_no").collect()
    assert [(r["stop_id"], r["stop_name"], r["zone_id"]) for r in stops] == [("1", "A, B", None), ("2", None, None)]


def test_blank_times_are_no_departures(spark):
    routes = spark.createDataFrame([("r", 3)], "route_id string, route_type int")
    trips = spark.createDataFrame([("t", "r")], "trip_id string, route_id string")
    times = spark.createDataFrame([("t", "a", None, "25:10:00"), ("t", "b", "9:00:00", "9:05:00"), ("t", "c", "26:00:00", None)],
                                  "trip_id string, stop_id string, arrival_time string, departure_time string")
    r = route_trip_summary(routes, trips, times).first()
    assert (r["trips"], r["stops"], r["first_departure"], r["last_arrival"]) == (1, 3, "9:05:00", "26:00:00")


def test_extreme_readings_pass_through(spark):
    rows = [(i, "Brno", "CZ", datetime(2024, 1, 1, 5), 9.97e36 if i == 0 else 1.0) for i in range(40)]
    readings = spark.createDataFrame(rows, "call_id long, city string, country string, timestamp timestamp_ntz, temperature_c double").select(
        "*", *(F.lit(2.0).alias(c) for c in ("humidity_pct", "precipitation_mm", "wind_speed_kmh")))
    daily = silver_weather_daily(readings).first()
    assert abs(daily["avg_temperature_c"] / (9.97e36 / 40) - 1) < 1e-9 and daily["total_precipitation_mm"] == 80.0
    assert [r["call_id"] for r in weather_anomaly_scores(readings).collect()] == [0]
