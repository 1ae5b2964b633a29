import csv
import io
import zipfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from strata.merges import merge_indicator_runs, merge_stop_snapshots
from strata.workload import Workload


def first_records(archive):
    with zipfile.ZipFile(io.BytesIO(archive)) as zf, zf.open("stops.txt") as raw:
        out = {}
        for r in csv.DictReader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")):
            sid = r["stop_id"] or None
            if sid is not None and sid not in out:
                out[sid] = tuple(r[c] or None for c in ("stop_name", "stop_lat", "stop_lon", "zone_id"))
        return {k: (v[0], float(v[1]) if v[1] else None, float(v[2]) if v[2] else None, v[3]) for k, v in out.items()}


def test_stop_history_versions(spark, tmp_path, data_dir):
    src = str(data_dir / "sf0.01")
    feeds = sorted((r for r in pq.read_table(f"{src}/transit_feeds.parquet").to_pylist() if r["status"] == 200),
                   key=lambda r: (r["fetched_at"], r["feed_id"]))
    expected, open_versions = set(), {}
    for feed in feeds:
        ts = feed["fetched_at"].replace(tzinfo=None)
        snap = first_records(feed["archive"])
        for sid, (since, attrs) in list(open_versions.items()):
            if snap.get(sid) != attrs:
                expected.add((sid, since, ts, *attrs))
                del open_versions[sid]
        for sid, attrs in snap.items():
            if sid not in open_versions:
                open_versions[sid] = (ts, attrs)
    expected |= {(sid, since, None, *attrs) for sid, (since, attrs) in open_versions.items()}

    w = Workload(spark, src)
    root = str(tmp_path / "history")
    first = merge_stop_snapshots(spark, root, w.transit_stops, w.tables.transit_feeds, w.feed_bound)
    again = merge_stop_snapshots(spark, root, w.transit_stops, w.tables.transit_feeds, w.feed_bound)

    def rows(df):
        return {(r.stop_id, r.valid_from, r.valid_to, r.stop_name, r.stop_lat, r.stop_lon, r.zone_id)
                for r in df.collect()}
    assert rows(first) == expected
    assert rows(again) == expected


def test_indicator_upsert_newest_run_wins(spark, tmp_path, data_dir):
    w = Workload(spark, str(data_dir / "sf0.01"))
    rows = w.indicator_rows
    root = str(tmp_path / "upsert")
    runs = sorted(r.run_id for r in rows.select("run_id").distinct().collect())
    merge_indicator_runs(spark, root, rows.where(F.col("run_id").isin(*runs[:1])))
    table = merge_indicator_runs(spark, root, rows)
    again = merge_indicator_runs(spark, root, rows)
    starts = {r.run_id: r.s for r in rows.groupBy("run_id").agg(F.min("fetched_at").alias("s")).collect()}
    best = {}
    for r in rows.collect():
        key = (r.country_code, r.year, r.indicator)
        rank = (starts[r.run_id], r.run_id, r.fetched_at, r.response_id, r.value)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    expected = {k: (v[1].value, v[1].run_id) for k, v in best.items()}
    got = {(r.country_code, r.year, r.indicator): (r.value, r.run_id) for r in table.collect()}
    assert got == expected
    assert {(r.country_code, r.year, r.indicator): (r.value, r.run_id) for r in again.collect()} == expected
