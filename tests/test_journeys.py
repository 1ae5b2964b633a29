"""Earliest arrivals and missing transfers against plain Python on a landed timetable, and on small made-up ones."""

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from strata.jobs import transit as jobs
from strata.operators.nearby import EARTH_RADIUS, nearby_pairs
from strata.plans import transit

from test_transit import member, newest_archive, seconds


@pytest.fixture(scope="module")
def src(data_dir):
    return str(data_dir / "sf0.01")


def arrivals_plainly(times, running, transfers, origin):
    walks = [(t["from_stop_id"], t["to_stop_id"], int(t.get("min_transfer_time") or 0)) for t in transfers]
    trips = {}
    for r in times:
        if r["trip_id"] in running:
            trips.setdefault(r["trip_id"], []).append((int(r["stop_sequence"]), r["stop_id"], r["arrival_time"], r["departure_time"]))
    reached, changed = {origin: 0}, True
    while changed:  # every trip and transfer again, until nothing gets earlier
        before = dict(reached)
        for calls in trips.values():
            for place, stop, _, departs in calls:
                if departs and stop in reached and reached[stop] <= seconds(departs):
                    for later, to, arrives, _ in calls:
                        if later > place and arrives:
                            reached[to] = min(reached.get(to, math.inf), seconds(arrives))
        for a, b, takes in walks:
            for x, y in ((a, b), (b, a)):
                if x in reached:
                    reached[y] = min(reached.get(y, math.inf), reached[x] + takes)
        changed = before != reached
    return reached


def test_earliest_arrivals_equal_a_plain_search(spark, src):
    feed = max((r for r in pq.read_table(f"{src}/transit_feeds.parquet").to_pylist() if r["status"] == 200), key=lambda r: (r["fetched_at"], r["feed_id"]))
    fetched = feed["fetched_at"].date()
    monday = fetched - timedelta(days=fetched.weekday())
    zf = newest_archive(src)
    services = {c["service_id"] for c in member(zf, "calendar") if c["monday"] == "1" and c["start_date"] <= f"{monday:%Y%m%d}" <= c["end_date"]}
    running = {t["trip_id"] for t in member(zf, "trips") if t["service_id"] in services}
    times = [r for r in member(zf, "stop_times") if r["stop_id"] and r["trip_id"]]
    expected = arrivals_plainly(times, running, member(zf, "transfers"), min(r["stop_id"] for r in times))
    assert {r.stop_id: r.arrival_s for r in jobs.earliest_arrivals(spark, src).collect()} == expected


def test_journeys_change_wait_and_pass_midnight(spark):
    calls = [("t1", "A", 1, "08:00:00", "08:00:00"), ("t1", "B", 2, "08:10:00", "08:11:00"), ("t1", "C", 3, None, "08:20:00"), ("t1", "D", 4, "08:30:00", None),
             ("t2", "B", 1, "08:10:00", "08:10:00"), ("t2", "E", 2, "08:20:00", "08:20:00"), ("t3", "B", 5, "23:50:00", "23:50:00"), ("t3", "E", 9, "24:10:00", "24:10:00"),
             ("t4", "D", 1, "08:05:00", "08:05:00"), ("t4", "F", 2, "08:06:00", "08:06:00"), ("off", "A", 1, "01:00:00", "01:00:00"), ("off", "F", 2, "02:00:00", "02:00:00")]
    times = spark.createDataFrame(calls + calls[:2], "trip_id string, stop_id string, stop_sequence string, arrival_time string, departure_time string")
    trips = spark.createDataFrame([(t, "no" if t == "off" else "yes") for t in ("t1", "t2", "t3", "t4", "off")], "trip_id string, service_id string")
    transfers = spark.createDataFrame([("G", "D", "60"), ("G", "H", None), ("B", "B", "5")], "from_stop_id string, to_stop_id string, min_transfer_time string")
    services = spark.createDataFrame([("yes",)], "service_id string")
    found = {r.stop_id: r.arrival_s for r in transit.earliest_arrivals(times, trips, services, transfers).collect()}
    at = lambda h, m: 3600 * h + 60 * m
    assert found == {"A": 0, "B": at(8, 10), "D": at(8, 30), "E": at(8, 20), "G": at(8, 31), "H": at(8, 31)}
    assert transit.earliest_arrivals(times.limit(0), trips, services, transfers).count() == 0


def test_services_of_a_day(spark):
    rows = [("runs", "1", "20240101", "20240108"), ("ended", "1", "20240101", "20240107"), ("other day", "0", "20240101", "20241231"), ("unclear", "1", "soon", "20241231")]
    calendar = spark.createDataFrame(rows, "service_id string, monday string, start_date string, end_date string")
    from pyspark.sql import functions as F

    assert [r.service_id for r in transit.running_services(calendar, F.lit(date(2024, 1, 8))).collect()] == ["runs"]


def metres(a, b):
    (p, x), (q, y) = (map(math.radians, c) for c in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(h))


def test_missing_transfers_equal_all_pairs(spark, src):
    zf, places, listed = newest_archive(src), {}, set()
    for s in member(zf, "stops"):
        if s["stop_id"]:
            places.setdefault(s["stop_id"], s)
    places = {k: (float(s["stop_lat"]), float(s["stop_lon"]), s.get("parent_station")) for k, s in places.items() if s["stop_lat"] and s["stop_lon"]}
    for t in member(zf, "transfers"):
        listed.add(frozenset((t["from_stop_id"], t["to_stop_id"])))
    expected = {(a, b): metres(places[a][:2], places[b][:2]) for a in places for b in places
                if a < b and frozenset((a, b)) not in listed and not (places[a][2] and places[a][2] == places[b][2])
                and metres(places[a][:2], places[b][:2]) <= 500}
    result = jobs.missing_transfer_links(spark, src)
    assert {(r.stop_a, r.stop_b): r.distance_m for r in result.collect()} == pytest.approx(expected, abs=1e-6)
    plan = result._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_near_places_at_poles_and_date_line(spark):
    spots = {"n1": (90.0, 0.0), "n2": (89.999, 170.0), "d1": (0.0, 179.999), "d2": (0.0, -179.999), "d3": (0.0, 179.9), "s1": (50.0, 14.0), "s2": (50.0, 14.0), "none": (None, 1.0)}
    rows = spark.createDataFrame([(k, *v) for k, v in spots.items()], "key string, lat double, lon double")
    found = {(r.a, r.b): r.distance for r in nearby_pairs(rows, "key", 300.0).collect()}
    assert found == pytest.approx({("n1", "n2"): metres(spots["n1"], spots["n2"]), ("d1", "d2"): metres(spots["d1"], spots["d2"]), ("s1", "s2"): 0.0}, abs=1e-6)
