"""Damaged and odd timetable archives, made up for the test."""

import io
import zipfile
from datetime import datetime

from landed import landing

from strata.jobs import loads, transit
from strata.sources.transit import damaged_members, unpack_archives

FEEDS = "feed_id long, fetched_at timestamp, status int, archive binary"


def archive(**members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(f"{name}.txt", data)
    return out.getvalue()


def broken_member(data, name):
    """The archive with the packed bytes of one member overwritten."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        info = zf.getinfo(f"{name}.txt")
    at = info.header_offset + 30 + len(info.filename)
    return data[:at] + b"\xff" * info.compress_size + data[at + info.compress_size:]


def test_one_damaged_member_leaves_all_others(spark, tmp_path):
    stops = "stop_id,stop_name,stop_lat,stop_lon\n"
    whole = archive(stops=stops + "a,A,50,14\n", routes="route_id,route_type\n1,3\n")
    feeds = [(1, datetime(2024, 1, 1), 200, whole), (2, datetime(2024, 1, 2), 200, broken_member(whole, "stops")),
             (3, datetime(2024, 1, 3), 200, archive(stops=(stops + "b,caf\xe9,50,14\n").encode("latin-1"), routes="")),
             (4, datetime(2024, 1, 4), 200, archive(stops=stops + f"c,{'x' * 200_000},50,14\n")), (5, datetime(2024, 1, 5), 200, whole[:60]),
             (6, datetime(2024, 1, 6), 200, archive(routes="route_id\n")), (7, datetime(2024, 1, 7), 503, b"error")]
    src = landing(spark, tmp_path, transit_feeds=(feeds, FEEDS))
    rows = {r.feed_id: r.stop_name for r in transit.transit_stops_extract(spark, src).collect()}
    assert rows == {1: "A", 3: "caf�", 4: "x" * 200_000}
    counts = {(r.feed_id, r.member): r.row_count for r in loads.transit_archive_ingest(spark, src).collect()}
    assert counts == {(1, "stops"): 1, (1, "routes"): 1, (2, "stops"): 0, (2, "routes"): 1, (3, "stops"): 1, (3, "routes"): 0, (4, "stops"): 1, (6, "routes"): 0}
    damaged = damaged_members(unpack_archives(spark.read.parquet(f"{src}/transit_feeds.parquet"))).collect()
    assert [(r.feed_id, r.member) for r in damaged] == [(2, "stops")] and damaged[0].error
    # The newest archive with stops is the fourth.
    assert [r.stop_id for r in transit.latest_stops_snapshot(spark, src).collect()] == ["c"]


def test_no_archive_at_all(spark, tmp_path):
    src = landing(spark, tmp_path, transit_feeds=([(7, datetime(2024, 1, 7), 503, b"error")], FEEDS))
    assert transit.latest_stops_snapshot(spark, src).count() == 0
