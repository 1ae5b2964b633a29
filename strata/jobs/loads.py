"""Jobs that write: ingest runs, bronze range loads, snapshots, merges and the layered refresh.

Each takes ``(spark, source_dir)`` and returns what it wrote, read back from
storage. With ``target``, a folder, a job keeps its tables there from run to run: an
ingest takes no file twice, and a load leaves what lies outside its range. Without
it, each run writes to a fresh folder of the shared work root.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.catch_up import BatchedTable, batch_report, catch_up
from strata.constants import (
    INDICATOR_NOT_NULL,
    INDICATOR_RULES,
    INDICATOR_UNIQUE,
    SALES_NOT_NULL,
    SALES_UNIQUE,
    SERVICE_AREA,
    STOP_NOT_NULL,
    TEMPERATURE_RANGE,
    TRANSIT_MEMBERS,
    WEATHER_NOT_NULL,
)
from strata.corrections import CorrectedSales, correction_report, merge_arrivals
from strata.functions.columns import month_start, utc_date, utc_wall_clock
from strata.ingest import DropStore, ingested_rows, read_ledger, run_drop_ingest
from strata.merges import merge_indicator_runs, merge_stop_snapshots
from strata.operators.joins import bounded_broadcast
from strata.operators.quality import RowRule, UniqueRule, any_null, audit, outside, profile
from strata.plans import economy, sales, transit
from strata.refresh import RefreshedTables, refresh
from strata.session import materialize, new_work_dir
from strata.sources import csv_drop
from strata.sources import transit as transit_src
from strata.sources.indicators import INDICATOR_ROW_COLUMNS
from strata.sources.stats import STAT_COLUMNS
from strata.tables import (
    PartitionedTarget,
    audit_frame,
    load_all,
    month_partitions,
    publish,
    publish_table,
    read_snapshots,
    replace_range,
    write_snapshot,
)
from strata.workload import Workload

LEDGER_COLUMNS = ("file_name", "drop_id", "status", "reason", "row_count", "quarantined")


def _ingest(spark: SparkSession, source_dir: str, target: str | None) -> DropStore:
    w = Workload(spark, source_dir)
    store = DropStore(target or new_work_dir(spark, "csv_drop"))
    run_drop_ingest(spark, w.tables.drop_files, w.tables.drop_lines, store, w.run_ts, w.file_bound)
    return store


def csv_drop_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Ingest every dropped sales file once; the loaded rows, read back from the snapshot."""
    return ingested_rows(spark, _ingest(spark, source_dir, target))


def csv_drop_ledger(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The persisted file ledger after ingesting every drop."""
    return read_ledger(spark, _ingest(spark, source_dir, target)).select(*LEDGER_COLUMNS)


def _target(spark: SparkSession, kind: str, schema: str, partition: str, partition_type: str = "date",
            folder: str | None = None):
    root = folder or new_work_dir(spark, kind)
    # The catalog entry follows from the folder, so that a later run finds it again.
    name = f"{kind}_{uuid.uuid5(uuid.NAMESPACE_URL, root).hex[:12]}"
    return PartitionedTarget(name, f"{root}/table", schema, partition, partition_type), f"{root}/staging"


def _sales_rules():
    return [RowRule("not_null", any_null(SALES_NOT_NULL)), UniqueRule("unique_combination", SALES_UNIQUE)]


def load_sales_range(spark: SparkSession, target: PartitionedTarget, rows: DataFrame, start: date, end: date,
                     staging: str, gate: bool = True):
    """Replace ``[start, end]`` (inclusive, on sale_date) of a month-partitioned sales table."""
    in_range = F.col("sale_date").between(F.lit(start), F.lit(end))
    return replace_range(spark, target, rows, in_range, month_start("sale_date"),
                         month_partitions(start, end), _sales_rules(), staging, gate)


def bronze_sales_load(spark: SparkSession, source_dir: str, start: date = date(2024, 1, 1),
                      end: date = date(2024, 12, 31), target: str | None = None) -> DataFrame:
    """Audited load of a sale-date range into the bronze sales table; one row per audit."""
    w = Workload(spark, source_dir)
    table, staging = _target(spark, "bronze_sales", csv_drop.SALES_SCHEMA, "sale_month", folder=target)
    return audit_frame(spark, load_sales_range(spark, table, w.sales_rows, start, end, staging))


def _utc_bound(moment: datetime | date):
    """A UTC wall-clock bound as ``timestamp_ntz``, independent of the session time zone."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def sales_range_backfill(spark: SparkSession, source_dir: str, cutoff: datetime = datetime(2024, 3, 1),
                         start: date = date(2024, 1, 1), end: date = date(2024, 3, 31)) -> DataFrame:
    """Reload one sale-date range of a table built from earlier drops; other dates stay as they were.

    The earlier table holds the rows of files taken before ``cutoff`` (UTC).
    """
    w = Workload(spark, source_dir)
    target, staging = _target(spark, "sales_backfill", csv_drop.SALES_SCHEMA, "sale_month")
    early = w.taken_drops.where(utc_wall_clock("dropped_at") < _utc_bound(cutoff)).select("drop_id")
    prior = w.sales_rows_with_lineage.join(bounded_broadcast(early, w.file_bound), "drop_id", "left_semi")
    load_all(spark, target, prior.select(*csv_drop.SALES_NAMES), month_start("sale_date"))
    load_sales_range(spark, target, w.sales_rows, start, end, staging, gate=False)
    return target.read(spark).select(*csv_drop.SALES_NAMES)


INDICATOR_BRONZE_SCHEMA = ("country_code string, indicator string, indicator_name string, value double, "
                           "fetched_at timestamp, response_id bigint, _ingested_at timestamp")


def bronze_indicators_load(spark: SparkSession, source_dir: str, start: int = 2010, end: int = 2024,
                           target: str | None = None) -> DataFrame:
    """Audited load of a year range of the newest indicator snapshot, partitioned by year."""
    w = Workload(spark, source_dir)
    table, staging = _target(spark, "bronze_indicators", INDICATOR_BRONZE_SCHEMA, "year", "int", target)
    rows = w.latest_indicators.withColumn("_ingested_at", F.lit(w.run_ts).cast("timestamp"))
    rules = [RowRule("not_null", any_null(INDICATOR_NOT_NULL)), UniqueRule("unique_combination", INDICATOR_UNIQUE)]
    res = replace_range(spark, table, rows, F.col("year").between(start, end), F.col("year"),
                        list(range(start, end + 1)), rules, staging)
    return audit_frame(spark, res)


WEATHER_BRONZE_SCHEMA = ("call_id bigint, city string, country string, temperature_c double, humidity_pct double, "
                         "precipitation_mm double, wind_speed_kmh double, timestamp timestamp_ntz, "
                         "_ingested_at timestamp")


def bronze_weather_load(spark: SparkSession, source_dir: str, start: date = date(2024, 1, 1),
                        end: date = date(2024, 12, 31), target: str | None = None) -> DataFrame:
    """Audited load of the readings of whole days [start, end] (a day runs to the next midnight)."""
    w = Workload(spark, source_dir)
    table, staging = _target(spark, "bronze_weather", WEATHER_BRONZE_SCHEMA, "reading_month", folder=target)
    ts = F.col("timestamp")
    lo, hi = _utc_bound(start), F.date_add(F.lit(end), 1).cast("timestamp_ntz")
    in_range = (ts >= lo) & (ts < hi)
    rules = [RowRule("not_null", any_null(WEATHER_NOT_NULL))]
    res = replace_range(spark, table, w.weather_readings, in_range, month_start(F.to_date(ts)),
                        month_partitions(start, end), rules, staging)
    return audit_frame(spark, res)


STOPS_BRONZE_SCHEMA = ("feed_id bigint, fetched_at timestamp, stop_id string, stop_name string, stop_lat double, "
                       "stop_lon double, stop_code string, zone_id string, _ingested_at timestamp")


def bronze_stops_load(spark: SparkSession, source_dir: str, start: date = date(2024, 1, 1),
                      end: date = date(2024, 12, 31), target: str | None = None) -> DataFrame:
    """Audited load of the stop snapshots fetched in whole days [start, end]; history is kept."""
    w = Workload(spark, source_dir)
    table, staging = _target(spark, "bronze_stops", STOPS_BRONZE_SCHEMA, "fetch_month", folder=target)
    fetched = utc_wall_clock("fetched_at")
    lo, hi = _utc_bound(start), F.date_add(F.lit(end), 1).cast("timestamp_ntz")
    in_range = (fetched >= lo) & (fetched < hi)
    # Only the archives of the period are unpacked.
    rows = transit_src.stops_extract(w.tables.transit_feeds.where(in_range), w.feed_bound).withColumn(
        "_ingested_at", F.lit(w.run_ts).cast("timestamp"))
    res = replace_range(spark, table, rows, in_range, month_start(utc_date("fetched_at")),
                        month_partitions(start, end), [RowRule("not_null", any_null(STOP_NOT_NULL))], staging)
    return audit_frame(spark, res)


def bronze_catch_up(spark: SparkSession, source_dir: str, moments: Sequence[date | None] = (date(2025, 1, 1), None),
                    first: date = date(2023, 1, 1), last: date = date(2026, 12, 31), target: str | None = None) -> DataFrame:
    """Fill the lasting bronze sales table week by week and the weather table day by day, one run per moment.

    A run sees what had landed before its moment (00:00 UTC; None: everything) and tries the batches that end before it.
    Returns the last try of each batch and the rows that its table has.
    """
    w = Workload(spark, source_dir)
    root = target or new_work_dir(spark, "bronze_batches")
    sales_table = BatchedTable(f"{root}/sales", csv_drop.SALES_SCHEMA, F.col("sale_date"), first, last, 7, tuple(_sales_rules()))
    weather_table = BatchedTable(f"{root}/weather", WEATHER_BRONZE_SCHEMA, F.to_date("timestamp"), first, last, 1,
                                 (RowRule("not_null", any_null(WEATHER_NOT_NULL)),))
    for moment in moments:
        sold, readings = w.sales_rows_with_lineage, w.weather_readings
        if moment is not None:
            seen = w.taken_drops.where(utc_wall_clock("dropped_at") < _utc_bound(moment)).select("drop_id")
            sold = sold.join(bounded_broadcast(seen, w.file_bound), "drop_id", "left_semi")
            readings = readings.where(utc_wall_clock("requested_at") < _utc_bound(moment))
        catch_up(spark, sales_table, sold, moment)
        catch_up(spark, weather_table, readings, moment)
    reports = [batch_report(spark, t).select(F.lit(name).alias("dataset"), "*") for name, t in (("sales", sales_table), ("weather", weather_table))]
    return reports[0].unionByName(reports[1])


def sales_correction_merge(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge every arrival of each sales file into the lasting sales table; what later arrivals changed, per file name."""
    w = Workload(spark, source_dir)
    table = CorrectedSales(target or new_work_dir(spark, "corrected_sales"))
    merge_arrivals(spark, table, w.tables.drop_files, w.tables.drop_lines, w.run_ts, w.file_bound)
    return correction_report(spark, table)


def indicator_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Decoded indicator rows of successful runs, written as dated snapshots and read back.

    A run without rows writes no snapshot; all pages of a run land together.
    """
    w = Workload(spark, source_dir)
    path = f"{target or new_work_dir(spark, 'worldbank')}/raw"
    rows = w.indicator_rows.select(*INDICATOR_ROW_COLUMNS, "run_id")
    write_snapshot(rows, path, "fetched_at")
    return read_snapshots(rows, path).select(*INDICATOR_ROW_COLUMNS)


def stats_ingest(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Long statistics rows, written as one snapshot per dataset and download date, read back."""
    w = Workload(spark, source_dir)
    path = f"{target or new_work_dir(spark, 'eurostat')}/raw"
    write_snapshot(w.stat_rows, path, "fetched_at", extra_partitions=("dataset",))
    return read_snapshots(w.stat_rows, path).select(*STAT_COLUMNS)


def _column_name(name: str, position: int, taken: set[str]) -> str:
    clean = re.sub(r"[ ,;{}()\n\t=]", "_", name.strip()) or f"column_{position}"
    while clean in taken:
        clean = f"{clean}_{position}"
    taken.add(clean)
    return clean


def transit_archive_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpack each successful archive into one text table per listed member; rows per member and archive.

    Archives are unpacked once; the header names of each member (one header
    per archive, collected as metadata) become the columns of its table, and
    each member is written as dated snapshots of its own.
    """
    w = Workload(spark, source_dir)
    root = new_work_dir(spark, "gtfs")
    records = materialize(transit_src.unpack_archives(w.tables.transit_feeds, feed_bound=w.feed_bound))
    # One row per member present, also for one with nothing but a header.
    counts = transit_src.member_counts(records)
    headers: dict[str, list[str]] = {}
    for row in records.where(F.col("record_no") == 0).select("member", "fields").distinct().collect():
        names = headers.setdefault(row.member, [])
        names.extend(n for n in row.fields if n not in names)
    for member in (m for m in TRANSIT_MEMBERS if m in headers):
        taken: set[str] = {"feed_id", "fetched_at", "record_no", "ingest_date"}
        table = transit_src.member_table(records, member, headers[member], w.feed_bound)
        renamed = table.select("feed_id", "fetched_at", "record_no",
                               *[F.col(f"`{n}`").alias(_column_name(n, i, taken))
                                 for i, n in enumerate(headers[member])])
        write_snapshot(renamed, f"{root}/{member}", "fetched_at")
    return counts.select("feed_id", "fetched_at", "member", "row_count")


def raw_snapshot_publish(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write every decoded feed as dated snapshots and publish each as a named raw table."""
    w = Workload(spark, source_dir)
    root = target or new_work_dir(spark, "raw")
    arrivals = w.taken_drops.select("drop_id", F.col("dropped_at").alias("_stamp"))
    feeds = {
        "csv_sales": w.sales_rows_with_lineage.join(bounded_broadcast(arrivals, w.file_bound), "drop_id")
        .select(*csv_drop.SALES_NAMES, "_stamp"),
        "worldbank": w.indicator_rows.select(*INDICATOR_ROW_COLUMNS, F.col("fetched_at").alias("_stamp")),
        "weather": w.weather_readings.withColumn("_stamp", F.col("requested_at")),
        "eurostat": w.stat_rows.withColumn("_stamp", F.col("fetched_at")),
        "gtfs_stops": w.transit_stops.withColumn("_stamp", F.col("fetched_at")),
        "gtfs_routes": w.transit_routes.withColumn("_stamp", F.col("fetched_at")),
    }
    counts = []
    for feed, df in feeds.items():
        path = f"{root}/{feed}"
        write_snapshot(df.drop("record_no"), path, "_stamp")
        table = publish(spark, feed, read_snapshots(df.drop("record_no"), path))
        counts.append(table.groupBy("ingest_date").agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(feed).alias("feed"), "ingest_date", "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def raw_table_profile(spark: SparkSession, source_dir: str, schema: str = "raw", target: str | None = None) -> DataFrame:
    """Publish the six decoded feeds as catalog tables for later sessions, and profile every column."""
    w = Workload(spark, source_dir)
    root = target or new_work_dir(spark, "raw_tables")
    feeds = {
        "csv_sales": w.sales_rows,
        "worldbank": w.indicator_rows.select(*INDICATOR_ROW_COLUMNS),
        "weather": w.weather_readings.select("city", "country", "timestamp", "temperature_c", "humidity_pct", "precipitation_mm", "wind_speed_kmh"),
        "eurostat": w.stat_rows.select("dataset", "geo", "time", "value"),
        "gtfs_stops": w.transit_stops.select("stop_id", "stop_name", "stop_lat", "stop_lon", "stop_code", "zone_id"),
        "gtfs_routes": w.transit_routes.select("route_id", "route_short_name", "route_long_name", "route_type"),
    }
    return reduce(DataFrame.unionByName, [profile(publish_table(f"{schema}.{name}", df, f"{root}/{name}"), name) for name, df in feeds.items()])


def indicator_value_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyed indicator table after merging every successful run in order (newest run wins)."""
    w = Workload(spark, source_dir)
    root = new_work_dir(spark, "indicator_upsert")
    return merge_indicator_runs(spark, root, w.indicator_rows)


def stops_history_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned stop history after merging every successful timetable snapshot in time order."""
    w = Workload(spark, source_dir)
    root = new_work_dir(spark, "stops_history")
    return merge_stop_snapshots(spark, root, w.transit_stops, w.tables.transit_feeds, w.feed_bound)


LAYERED_DATASETS = (
    "silver_sales", "silver_weather_daily", "silver_transport_stops", "silver_economic_indicators",
    "gold_sales_analytics", "gold_cost_of_living", "gold_development_score", "gold_population_growth",
    "gold_city_economic_index", "gold_transport_hubs",
)


def layered_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild silver and gold from the raw feeds, each dataset once, registered by name; row counts."""
    w = Workload(spark, source_dir)
    root = new_work_dir(spark, "layered")

    def build(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}")
        return publish(spark, name, spark.read.schema(df.schema).parquet(f"{root}/{name}"))

    s_sales = build("silver_sales", w.silver_sales)
    s_weather = build("silver_weather_daily", w.silver_weather_daily)
    s_stops = build("silver_transport_stops", w.silver_transport_stops)
    s_econ = build("silver_economic_indicators", w.silver_economic_indicators)
    build("gold_sales_analytics", sales.gold_sales_analytics(sales.sales_cube(s_sales)))
    cost = build("gold_cost_of_living", economy.gold_cost_of_living(s_econ))
    build("gold_development_score", economy.gold_development_score(cost))
    build("gold_population_growth", economy.gold_population_growth(s_econ))
    build("gold_city_economic_index", economy.gold_city_economic_index(s_econ, s_weather))
    build("gold_transport_hubs", transit.gold_transport_hubs(s_stops))
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("dataset"), "row_count")
              for n in LAYERED_DATASETS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def incremental_refresh(spark: SparkSession, source_dir: str, target: str | None = None, moments: Sequence[datetime | None] = (
        datetime(2025, 1, 1, tzinfo=timezone.utc), datetime(2026, 1, 1, tzinfo=timezone.utc), None)) -> DataFrame:
    """Refresh lasting silver and gold tables from newly landed data, one run per moment; what each run changed in each table.

    A run sees what had landed before its moment (None: everything).
    """
    w = Workload(spark, source_dir)
    tables = RefreshedTables(spark, target or new_work_dir(spark, "refreshed"))
    for moment in moments:
        refresh(tables, w.tables, w.run_ts, moment)
    return tables.report()


def dq_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every audit and quality rule over the four bronze inputs: violations and pass or fail."""
    w = Workload(spark, source_dir)
    lo, hi = TEMPERATURE_RANGE
    lat_lo, lat_hi, lon_lo, lon_hi = SERVICE_AREA
    ind_rules = [RowRule(name, (F.col("indicator_name") == ind) & outside(F.col("value"), a, b))
                 for name, ind, a, b in INDICATOR_RULES]
    parts = [
        audit(w.sales_rows, _sales_rules(), "sales"),
        audit(w.weather_readings, [RowRule("not_null", any_null(WEATHER_NOT_NULL)),
                                   RowRule("temperature_range", outside(F.col("temperature_c"), lo, hi))], "weather"),
        audit(w.latest_indicators, [RowRule("not_null", any_null(INDICATOR_NOT_NULL)),
                                    UniqueRule("unique_combination", INDICATOR_UNIQUE), *ind_rules], "indicators"),
        audit(w.latest_stops, [RowRule("not_null", any_null(STOP_NOT_NULL)),
                               UniqueRule("unique_stop_id", ("stop_id",)),
                               RowRule("service_area", outside(F.col("stop_lat"), lat_lo, lat_hi)
                                       | outside(F.col("stop_lon"), lon_lo, lon_hi))], "stops"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
