"""Timetable archives (ZIP files of CSV members) landed one archive per row.

ZIP is not splittable and has no Spark reader, so this is the one place where
Python runs on the executors: ``mapInPandas`` opens each archive of its
partition, streams the listed members through the ``csv`` module and yields
records in bounded batches as (feed_id, member, record_no, fields). Binding
fields to header names, typing and everything downstream is DataFrame work.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.constants import TRANSIT_MEMBERS
from strata.functions.columns import empty_to_null
from strata.operators.joins import bounded_broadcast

RECORD_SCHEMA = "feed_id bigint, member string, record_no bigint, fields array<string>"
STOP_COLUMNS = ("feed_id", "fetched_at", "stop_id", "stop_name", "stop_lat", "stop_lon", "stop_code", "zone_id")
ROUTE_COLUMNS = ("feed_id", "fetched_at", "route_id", "route_short_name", "route_long_name", "route_type")
DAMAGED = -1  # record number in place of a member that can't be unpacked
_DAMAGES = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, NotImplementedError, ValueError)
_BATCH_ROWS = 20_000


def _damage(opened: zipfile.ZipFile, name: str) -> str | None:
    """Why a member can't be unpacked, found by unpacking it once without keeping anything."""
    try:
        with opened.open(name) as raw:
            while raw.read(1 << 20):
                pass
    except _DAMAGES as e:
        return f"{type(e).__name__}: {e}"[:500]
    return None


def _archive_records(feed_id: int, archive: bytes, members: Sequence[str]) -> Iterator[tuple]:
    """Records of the listed members: number 0 is the header, empty for an empty member, and -1 says why a member can't be read.

    Fields may have any length. Bytes that are not UTF-8 become U+FFFD.
    """
    csv.field_size_limit(2**31 - 1)
    try:
        opened = zipfile.ZipFile(io.BytesIO(archive))
    except _DAMAGES:  # a damaged download has no members and leaves the others alone
        return
    with opened as zf:
        present = set(zf.namelist())
        for member in members:
            name = f"{member}.txt"
            if name not in present:
                continue
            damage = _damage(zf, name)
            if damage:
                yield (feed_id, member, DAMAGED, [damage])
                continue
            with zf.open(name) as raw:
                text = io.TextIOWrapper(raw, encoding="utf-8-sig", errors="replace", newline="")
                record_no = 0
                for fields in csv.reader(text):
                    if not fields:
                        continue
                    yield (feed_id, member, record_no, fields)
                    record_no += 1
                if record_no == 0:
                    yield (feed_id, member, 0, [])


def _unpacker(members: Sequence[str], batch_rows: int):
    columns = ["feed_id", "member", "record_no", "fields"]

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buf: list[tuple] = []
        for pdf in batches:
            for feed_id, archive in zip(pdf["feed_id"], pdf["archive"]):
                for rec in _archive_records(int(feed_id), archive, members):
                    buf.append(rec)
                    if len(buf) >= batch_rows:
                        yield pd.DataFrame(buf, columns=columns)
                        buf = []
        if buf:
            yield pd.DataFrame(buf, columns=columns)

    return unpack


def unpack_archives(feeds: DataFrame, members: Sequence[str] = TRANSIT_MEMBERS,
                    batch_rows: int = _BATCH_ROWS, feed_bound: int | None = None) -> DataFrame:
    """Every CSV record of every listed member of every status-200 archive.

    Columns: ``feed_id, fetched_at, member, record_no, fields``; record 0 of a
    member is its header (byte-order mark removed). Absent members yield
    nothing and unlisted members are never opened.
    """
    ok = feeds.where(F.col("status") == 200)
    # Archives are large binary values: hashing them out by feed_id keeps few archives per task,
    # so a batch handed to Python never holds more than a handful of them.
    spread = ok.select("feed_id", "archive").repartition(max(1, min(feed_bound or 64, 4096)), "feed_id")
    records = spread.mapInPandas(_unpacker(tuple(members), batch_rows), RECORD_SCHEMA)
    stamps = ok.select("feed_id", "fetched_at")
    return records.join(bounded_broadcast(stamps, feed_bound), "feed_id")


def member_table(records: DataFrame, member: str, columns: Sequence[str], feed_bound: int | None = None) -> DataFrame:
    """Data records of one member bound to header names (text; empty → NULL; absent column → NULL).

    There is one header per archive, so the number of landed archives bounds
    the broadcast header table.
    """
    rows = records.where(F.col("member") == member)
    headers = rows.where(F.col("record_no") == 0).select("feed_id", F.col("fields").alias("header"))
    data = rows.where(F.col("record_no") > 0)
    joined = data.join(bounded_broadcast(headers, feed_bound), "feed_id")
    values = [empty_to_null(F.try_element_at("fields", F.array_position("header", c).cast("int")))
              .alias(c) for c in columns]
    return joined.select("feed_id", "fetched_at", "record_no", *values)


def member_rows(feeds: DataFrame, member: str, columns: Sequence[str], feed_bound: int | None = None) -> DataFrame:
    """As ``member_table``, but reads only this member and binds its header on the way: one unpacking, no header join."""
    names = ["feed_id", "record_no", *columns]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for feed_id, archive in zip(pdf["feed_id"], pdf["archive"]):
                rows, at = [], []
                for _, _, record_no, fields in _archive_records(int(feed_id), archive, [member]):
                    if record_no == DAMAGED:
                        continue
                    if record_no == 0:
                        at = [fields.index(c) if c in fields else len(fields) + 2**31 for c in columns]
                        continue
                    rows.append((feed_id, record_no, *((fields[i] or None) if i < len(fields) else None for i in at)))
                    if len(rows) >= _BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    ok = feeds.where(F.col("status") == 200)
    spread = ok.select("feed_id", "archive").repartition(max(1, min(feed_bound or 64, 4096)), "feed_id")
    schema = ", ".join(["feed_id bigint", "record_no bigint", *(f"{c} string" for c in columns)])
    return spread.mapInPandas(read, schema).join(bounded_broadcast(ok.select("feed_id", "fetched_at"), feed_bound), "feed_id").select(
        "feed_id", "fetched_at", "record_no", *columns)


def stops_extract(feeds: DataFrame, feed_bound: int | None = None) -> DataFrame:
    """Typed stop rows of every successful archive; ids stay text, coordinates become doubles."""
    t = member_rows(feeds, "stops", ["stop_id", "stop_name", "stop_lat", "stop_lon", "stop_code",
                                        "zone_id", "parent_station"], feed_bound)
    return t.select("feed_id", "fetched_at", "stop_id", "stop_name",
                    F.col("stop_lat").try_cast("double").alias("stop_lat"),
                    F.col("stop_lon").try_cast("double").alias("stop_lon"),
                    "stop_code", "zone_id", "parent_station", "record_no")


def routes_extract(feeds: DataFrame, feed_bound: int | None = None) -> DataFrame:
    """Typed route rows of every successful archive."""
    t = member_rows(feeds, "routes", ["route_id", "route_short_name", "route_long_name", "route_type"],
                     feed_bound)
    return t.select("feed_id", "fetched_at", "route_id", "route_short_name", "route_long_name",
                    F.col("route_type").try_cast("int").alias("route_type"), "record_no")


def member_counts(records: DataFrame) -> DataFrame:
    """Data records per archive and member (the header excluded); 0 for a member that can't be read."""
    return (records.groupBy("feed_id", "fetched_at", "member")
            .agg(F.count_if(F.col("record_no") > 0).alias("row_count")))


def damaged_members(records: DataFrame) -> DataFrame:
    """``feed_id, fetched_at, member, error`` of members that could not be unpacked."""
    return records.where(F.col("record_no") == DAMAGED).select("feed_id", "fetched_at", "member", F.col("fields")[0].alias("error"))
