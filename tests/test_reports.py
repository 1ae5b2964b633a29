"""Timetable checks, vehicle demand, gap filling, rain and line accounting against plain Python or by hand. Small rows are made up."""

import io
import zipfile
from collections import Counter, defaultdict
from datetime import date, datetime, time, timedelta

import pyarrow.parquet as pq
import pytest

from strata.jobs import sales as sales_jobs
from strata.jobs import transit as jobs
from strata.plans import economy, sales
from strata.plans.transit import WEEKDAYS

from test_transit import member, seconds


@pytest.fixture(scope="module")
def src(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def feeds(src):
    found = [r for r in pq.read_table(f"{src}/transit_feeds.parquet").to_pylist() if r["status"] == 200]
    return sorted(found, key=lambda r: (r["fetched_at"], r["feed_id"]))


def read(feed, name):
    with zipfile.ZipFile(io.BytesIO(feed["archive"])) as zf:
        return member(zf, name) if f"{name}.txt" in zf.namelist() else []


def test_vehicle_demand_equals_a_count_of_every_second_that_matters(spark, src, feeds):
    feed = feeds[-1]
    last = feed["fetched_at"].date()
    kinds, spans, services = {}, defaultdict(lambda: [[], []]), defaultdict(list)
    for r in read(feed, "routes"):
        kinds.setdefault(r["route_id"], int(r["route_type"]))
    for r in read(feed, "stop_times"):
        for side, column in enumerate(("departure_time", "arrival_time")):
            if r[column]:
                spans[r["trip_id"]][side].append(seconds(r[column]))
    for c in read(feed, "calendar"):
        services[c["service_id"]].append(c)
    under_way = defaultdict(set)
    for t in read(feed, "trips"):
        leaves, arrives = spans[t["trip_id"]]
        for back in range(12):
            day = last - timedelta(days=back)
            runs = any(c["start_date"] <= f"{day:%Y%m%d}" <= c["end_date"] and c[WEEKDAYS[day.isoweekday() % 7]] == "1" for c in services[t["service_id"]])
            if runs and leaves and arrives and min(leaves) < max(arrives):
                start = datetime.combine(day, time())
                under_way[kinds.get(t["route_id"])].add((start + timedelta(seconds=min(leaves)), start + timedelta(seconds=max(arrives)), t["trip_id"], day))
    expected = {}
    for kind, trips in under_way.items():
        for back in range(7):
            begin = datetime.combine(last - timedelta(days=back), time())
            moments = {begin} | {s for s, *_ in trips if begin <= s < begin + timedelta(days=1)}
            most, at = max(((sum(s <= m < e for s, e, *_ in trips), m) for m in moments), key=lambda x: (x[0], -x[1].timestamp()))
            if most:
                expected[kind, begin.date()] = (most, at)
    assert {(r.route_type, r.date): (r.vehicles, r.peak_at) for r in jobs.peak_vehicle_demand(spark, src).collect()} == expected


def test_timetable_violations_equal_a_plain_count(spark, src, feeds):
    expected = {}
    for feed in feeds:
        trips, times, stops = (read(feed, m) for m in ("trips", "stop_times", "stops"))
        ids = {m: {r[c] for r in read(feed, m) if r[c]} for m, c in (("routes", "route_id"), ("calendar", "service_id"), ("trips", "trip_id"), ("stops", "stop_id"))}
        places, calls = defaultdict(set), defaultdict(list)
        for r in times:
            places[r["trip_id"]].add(int(r["stop_sequence"]))
            if r["trip_id"] and r["departure_time"]:
                calls[r["trip_id"]].append((int(r["stop_sequence"]), seconds(r["departure_time"])))
        back = lambda r: r["arrival_time"] and (
            (r["departure_time"] and seconds(r["arrival_time"]) > seconds(r["departure_time"]))
            or any(place < int(r["stop_sequence"]) and seconds(r["arrival_time"]) < departs for place, departs in calls[r["trip_id"]]))
        counts = {
            "trip_route": sum(r["route_id"] not in ids["routes"] for r in trips), "trip_service": sum(r["service_id"] not in ids["calendar"] for r in trips),
            "stop_time_trip": sum(r["trip_id"] not in ids["trips"] for r in times), "stop_time_stop": sum(r["stop_id"] not in ids["stops"] for r in times),
            "transfer_stop": sum(not {r["from_stop_id"], r["to_stop_id"]} <= ids["stops"] for r in read(feed, "transfers")),
            "unserved_stop": len(ids["stops"] - {r["stop_id"] for r in times}), "short_trip": sum(len(places[t]) < 2 for t in ids["trips"]),
            "time_order": sum(bool(back(r)) for r in times)}
        expected |= {(feed["feed_id"], rule): (n, n == 0) for rule, n in counts.items()}
    assert {(r.feed_id, r.rule): (r.violations, r.passed) for r in jobs.timetable_integrity_check(spark, src).collect()} == expected


def test_gaps_are_filled_on_a_line_and_carried_on(spark):
    rows = [("CZ", 2001, 10.0, None), ("CZ", 2002, None, None), ("CZ", 2005, 30.0, 0.0), ("AT", 2006, None, 7.0), ("SK", 2000, None, None)]
    found = economy.indicator_gap_fill(spark.createDataFrame(rows, "country_code string, year int, gdp double, growth double"), ["gdp", "growth"]).collect()
    series = defaultdict(list)
    for r in sorted(found, key=lambda r: r.year):
        series[r.country_code, r.measure].append((r.year, r.value, r.source[0]))
    assert series == {("CZ", "gdp"): [(2001, 10.0, "r"), (2002, 15.0, "i"), (2003, 20.0, "i"), (2004, 25.0, "i"), (2005, 30.0, "r"), (2006, 30.0, "c")],
                      ("CZ", "growth"): [(2005, 0.0, "r"), (2006, 0.0, "c")], ("AT", "growth"): [(2006, 7.0, "r")]}


def test_rain_counts_city_months_alike(spark):
    day = lambda m, d: date(2024, m, d)
    sold = [("A", day(1, 1), "Food", 10.0), ("A", day(1, 2), "Food", 4.0), ("A", day(1, 3), "Food", 8.0), ("A", day(1, 3), "Toys", 6.0), ("B", day(1, 1), "Food", 100.0),
            ("B", day(1, 2), "Food", 50.0), ("A", day(2, 1), "Food", 999.0), ("A", day(2, 2), "Books", 5.0)]
    silver = spark.createDataFrame(sold, "city string, sale_date date, product_category string, revenue_eur double").selectExpr("*", "'CZ' country_code", "'x' product_name")
    rain = [("A", day(1, 1), 2.0), ("A", day(1, 2), 0.0), ("A", day(1, 3), 0.0), ("B", day(1, 1), 0.0), ("B", day(1, 2), 0.1), ("A", day(2, 1), 1.0), ("A", day(2, 2), None)]
    days = spark.createDataFrame(rain, "city string, sale_date date, total_precipitation_mm double").selectExpr("*", "'CZ' country_code")
    found = {r.product_category: tuple(r)[1:] for r in sales.rain_sales_effect(sales.sales_cube(silver), days).collect()}
    assert found == {"Food": (2, 30.0, 53.0, pytest.approx(30 / 53)), "Toys": (2, 0.0, 1.5, 0.0)}


def test_every_line_has_one_outcome(spark, src):
    lines, files = (pq.read_table(f"{src}/{t}.parquet").to_pylist() for t in ("drop_lines", "drop_files"))
    found = sales_jobs.sales_line_accounting(spark, src).collect()
    assert sum(r.lines for r in found) == len(lines)
    by_outcome = Counter()
    for r in found:
        by_outcome[r.outcome] += r.lines
    names = {f["drop_id"]: f["file_name"] for f in files}
    assert by_outcome["not_csv"] == sum(not names.get(r["drop_id"], ".csv").endswith(".csv") for r in lines)
    reasons = Counter(r.reason for r in sales_jobs.sales_quarantine(spark, src).collect())
    assert {k: by_outcome[k] for k in reasons} == reasons
    silver = sales_jobs.silver_sales(spark, src)
    assert by_outcome["counted"] + by_outcome["no_rate"] == silver.count()
    assert by_outcome["no_rate"] == silver.where("currency is null or currency not in ('EUR', 'CZK', 'PLN', 'HUF')").count()
