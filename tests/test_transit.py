import csv
import io
import unicodedata
import zipfile
from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest

from strata.jobs import transit


def newest_archive(src):
    t = pq.read_table(f"{src}/transit_feeds.parquet").to_pylist()
    ok = [r for r in t if r["status"] == 200]
    best = max(ok, key=lambda r: (r["fetched_at"], r["feed_id"]))
    return zipfile.ZipFile(io.BytesIO(best["archive"]))


def member(zf, name):
    with zf.open(f"{name}.txt") as raw:
        return list(csv.DictReader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline="")))


@pytest.fixture(scope="module")
def src(data_dir):
    return str(data_dir / "sf0.01")


def test_components_match_union_find(spark, src):
    zf = newest_archive(src)
    stops = member(zf, "stops")
    nodes = {s["stop_id"] for s in stops if s["stop_id"]}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for t in member(zf, "transfers"):
        if t["from_stop_id"] in nodes and t["to_stop_id"] in nodes:
            union(t["from_stop_id"], t["to_stop_id"])
    by_parent = defaultdict(list)
    for s in stops:
        if s["stop_id"] and s.get("parent_station"):
            by_parent[s["parent_station"]].append(s["stop_id"])
    for group in by_parent.values():
        for other in group[1:]:
            union(group[0], other)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    expected = {n: (min(members[find(n)]), len(members[find(n)])) for n in nodes}
    got = {r.stop_id: (r.component, r.size) for r in transit.stop_transfer_components(spark, src).collect()}
    assert got == expected


def test_reachability_matches_bfs(spark, src):
    zf = newest_archive(src)
    times = [r for r in member(zf, "stop_times") if r["stop_id"] and r["trip_id"]]
    transfers = member(zf, "transfers")
    trips = defaultdict(list)
    for r in times:
        trips[r["trip_id"]].append((int(r["stop_sequence"]), r["stop_id"]))
    ride = defaultdict(set)
    for seq in trips.values():
        for s1, a in seq:
            for s2, b in seq:
                if s2 > s1:
                    ride[a].add(b)
    walk = defaultdict(set)
    for t in transfers:
        walk[t["from_stop_id"]].add(t["to_stop_id"])
        walk[t["to_stop_id"]].add(t["from_stop_id"])
    origin = min(r["stop_id"] for r in times)
    dist = {origin: 0}
    dq = deque([origin])
    while dq:  # 0-1 breadth-first search: transfers cost 0, rides cost 1
        a = dq.popleft()
        for b in walk[a]:
            if b not in dist or dist[b] > dist[a]:
                dist[b] = dist[a]
                dq.appendleft(b)
        for b in ride[a]:
            if b not in dist or dist[b] > dist[a] + 1:
                dist[b] = dist[a] + 1
                dq.append(b)
    got = {r.stop_id: r.rides for r in transit.stop_reachability(spark, src).collect()}
    assert got == dist


def test_similar_names(spark, src):
    zf = newest_archive(src)
    keys = defaultdict(set)
    for s in member(zf, "stops"):
        if s["stop_id"] and s["stop_name"]:
            base = s["stop_name"].split(",")[0]
            folded = "".join(c for c in unicodedata.normalize("NFKD", base) if not unicodedata.combining(c))
            keys[" ".join(folded.lower().split())].add(s["stop_id"])
    expected = {k: sorted(v) for k, v in keys.items() if len(v) >= 2}
    got = {r.name_key: r.stop_ids for r in transit.similar_stop_names(spark, src).collect()}
    assert got == expected


def test_stop_extract_and_hubs(spark, src):
    zf = newest_archive(src)
    stops = member(zf, "stops")
    latest = transit.latest_stops_snapshot(spark, src)
    assert latest.count() == len(stops)
    codes = {r.stop_code for r in latest.collect()}
    assert any(c and c.startswith("0") for c in codes)
    inside = [s for s in stops if s["stop_lat"] and s["stop_lon"]
              and 49.8 <= float(s["stop_lat"]) <= 50.3 and 14.0 <= float(s["stop_lon"]) <= 14.9]
    assert transit.silver_transport_stops(spark, src).count() == len(inside)
    hubs = {r.region: r.total_stops for r in transit.gold_transport_hubs(spark, src).collect()}
    assert sum(hubs.values()) == len({s["stop_id"] for s in inside})


def test_archive_ingest_counts_records(spark, src):
    from strata.jobs import loads

    expected = {}
    for feed in pq.read_table(f"{src}/transit_feeds.parquet").to_pylist():
        if feed["status"] != 200:
            continue
        with zipfile.ZipFile(io.BytesIO(feed["archive"])) as zf:
            for name in ("agency", "routes", "stops", "trips", "stop_times", "calendar", "transfers"):
                if f"{name}.txt" in zf.namelist():
                    expected[(feed["feed_id"], name)] = len(member(zf, name))
    got = {(r.feed_id, r.member): r.row_count for r in loads.transit_archive_ingest(spark, src).collect()}
    assert got == expected


def seconds(text):
    h, m, s = (int(x) for x in text.strip().split(":"))
    return h * 3600 + m * 60 + s


def test_hourly_departures(spark, src):
    zf = newest_archive(src)
    expected = defaultdict(int)
    for r in member(zf, "stop_times"):
        if r["departure_time"]:
            expected[(r["stop_id"] or None, int(r["departure_time"].strip().split(":")[0]))] += 1
    got = {(r.stop_id, r.hour): r.departures for r in transit.stop_hourly_departures(spark, src).collect()}
    assert got == dict(expected)


def test_route_trip_summary(spark, src):
    zf = newest_archive(src)
    trips = defaultdict(set)
    for t in member(zf, "trips"):
        trips[t["route_id"]].add(t["trip_id"])
    times = defaultdict(list)
    for r in member(zf, "stop_times"):
        times[r["trip_id"]].append(r)
    expected = {}
    for route in member(zf, "routes"):
        rid = route["route_id"]
        rows = [r for t in trips.get(rid, ()) for r in times.get(t, [])]
        first = min((r["departure_time"] for r in rows if r["departure_time"]), key=seconds, default=None)
        last = max((r["arrival_time"] for r in rows if r["arrival_time"]), key=seconds, default=None)
        expected[rid] = (int(route["route_type"]), len(trips.get(rid, ())), len({r["stop_id"] for r in rows}),
                         first, last)
    got = {r.route_id: (r.route_type, r.trips, r.stops, r.first_departure, r.last_arrival)
           for r in transit.route_trip_summary(spark, src).collect()}
    assert got == expected


def test_snapshot_changes(spark, src):
    feeds = sorted((r for r in pq.read_table(f"{src}/transit_feeds.parquet").to_pylist() if r["status"] == 200),
                   key=lambda r: (r["fetched_at"], r["feed_id"]))
    old, new = ({s["stop_id"]: s for s in reversed(member(zipfile.ZipFile(io.BytesIO(f["archive"])), "stops"))
                 if s["stop_id"]} for f in feeds[-2:])

    def attrs(s):
        return (s["stop_name"] or None, float(s["stop_lat"]) if s["stop_lat"] else None,
                float(s["stop_lon"]) if s["stop_lon"] else None, s["zone_id"] or None)

    expected = {}
    for sid in set(old) | set(new):
        if sid not in old:
            expected[sid] = "added"
        elif sid not in new:
            expected[sid] = "removed"
        elif attrs(old[sid]) != attrs(new[sid]):
            expected[sid] = "changed"
    got = {r.stop_id: r.change for r in transit.stop_snapshot_changes(spark, src).collect()}
    assert got == expected


def test_hub_and_zone_values(spark, src):
    from decimal import ROUND_HALF_UP, Decimal

    zf = newest_archive(src)
    rows = []
    for s in member(zf, "stops"):
        if s["stop_lat"] and s["stop_lon"]:
            lat, lon = float(s["stop_lat"]), float(s["stop_lon"])
            if 49.8 <= lat <= 50.3 and 14.0 <= lon <= 14.9:
                region = ("Prague Centre" if 49.9 <= lat <= 50.2 and 14.2 <= lon <= 14.7
                          else "Prague Outer" if 50.0 <= lat <= 50.2 and 14.3 <= lon <= 14.6 else "Prague Region")
                rows.append((s["stop_id"] or None, s["zone_id"] or None, Decimal(s["stop_lat"]),
                             Decimal(s["stop_lon"]), region))

    def mean4(values):
        m = sum(values) / len(values)
        return float(m.quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))

    def summary(key_of):
        groups = defaultdict(list)
        for r in rows:
            groups[key_of(r)].append(r)
        return groups

    hubs = {k: (len({r[0] for r in g}), len({r[1] for r in g if r[1] is not None}),
                mean4([r[2] for r in g]), mean4([r[3] for r in g])) for k, g in summary(lambda r: r[4]).items()}
    got = {r.region: (r.total_stops, r.total_zones, r.avg_latitude, r.avg_longitude)
           for r in transit.gold_transport_hubs(spark, src).collect()}
    assert got == hubs
    zones = {k: (len({r[0] for r in g}), mean4([r[2] for r in g]), mean4([r[3] for r in g]))
             for k, g in summary(lambda r: r[1]).items()}
    got = {r.zone_id: (r.stops, r.avg_latitude, r.avg_longitude) for r in transit.zone_summary(spark, src).collect()}
    assert got == zones
