"""Transit jobs over a landing area: each takes ``(spark, source_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.constants import SERVICE_AREA
from strata.functions.columns import utc_date
from strata.operators.aggregates import repeated_keys
from strata.operators.graph import connected_components, fewest_rides
from strata.session import materialize
from strata.operators.quality import box_violations
from strata.plans import transit
from strata.sources import transit as transit_src
from strata.sources.transit import ROUTE_COLUMNS, STOP_COLUMNS
from strata.workload import Workload


def _current(w: Workload):
    """The newest successful archive only (older ones are not unpacked)."""
    feeds = w.tables.transit_feeds
    return feeds.where(F.col("feed_id") == transit.newest_successful_feed(feeds))


def _member(w: Workload, feeds: DataFrame, member: str, columns) -> DataFrame:
    return transit_src.member_rows(feeds, member, columns, w.feed_bound)


def transit_stops_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).transit_stops.select(*STOP_COLUMNS)


def transit_routes_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).transit_routes.select(*ROUTE_COLUMNS)


def latest_stops_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).latest_stops.select(*STOP_COLUMNS)


def silver_transport_stops(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).silver_transport_stops


def gold_transport_hubs(spark: SparkSession, source_dir: str) -> DataFrame:
    return transit.gold_transport_hubs(Workload(spark, source_dir).silver_transport_stops)


def zone_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return transit.zone_summary(Workload(spark, source_dir).silver_transport_stops)


def dq_stop_box(spark: SparkSession, source_dir: str) -> DataFrame:
    bad = box_violations(Workload(spark, source_dir).latest_stops, "stop_lat", "stop_lon", SERVICE_AREA)
    return bad.select("stop_id", "stop_name", "stop_lat", "stop_lon")


def dq_stop_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_keys(Workload(spark, source_dir).latest_stops, ["stop_id"])


def route_trip_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    rec = _current(w)
    routes = _member(w, rec, "routes", ["route_id", "route_type"]).withColumn(
        "route_type", F.col("route_type").try_cast("int"))
    trips = _member(w, rec, "trips", ["trip_id", "route_id"])
    stop_times = _member(w, rec, "stop_times", ["trip_id", "stop_id", "arrival_time", "departure_time"])
    return transit.route_trip_summary(routes, trips, stop_times)


def stop_hourly_departures(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    stop_times = _member(w, _current(w), "stop_times", ["stop_id", "departure_time"])
    return transit.stop_hourly_departures(stop_times)


def similar_stop_names(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    stops = _member(w, _current(w), "stops", ["stop_id", "stop_name"])
    return transit.similar_stop_names(stops)


def stop_snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    pair = transit.newest_feeds(w.tables.transit_feeds, 2)
    feeds = w.tables.transit_feeds.join(F.broadcast(pair.select("feed_id")), "feed_id", "left_semi")
    stops = transit_src.stops_extract(feeds, w.feed_bound)
    return transit.stop_snapshot_changes(stops, pair)


def stop_transfer_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Walking clusters of the current timetable: transfers and shared parent stations link stops."""
    w = Workload(spark, source_dir)
    rec = _current(w)
    stops = materialize(_member(w, rec, "stops", ["stop_id", "parent_station"]).where(F.col("stop_id").isNotNull()))
    transfers = _member(w, rec, "transfers", ["from_stop_id", "to_stop_id"])
    real = stops.select(F.col("stop_id").alias("id")).distinct().withColumn("real", F.lit(True))
    parents = stops.where(F.col("parent_station").isNotNull()).select(
        F.col("stop_id").alias("src"), F.concat(F.lit("parent:"), "parent_station").alias("dst"))
    virtual = parents.select(F.col("dst").alias("id")).distinct().withColumn("real", F.lit(False))
    ids = real.select(F.col("id").alias("src"))
    linked = (transfers.select(F.col("from_stop_id").alias("src"), F.col("to_stop_id").alias("dst"))
              .join(ids, "src", "left_semi")
              .join(ids.withColumnRenamed("src", "dst"), "dst", "left_semi"))
    comps = connected_components(real.unionByName(virtual), linked.unionByName(parents))
    comps = comps.join(real.select("id"), "id", "left_semi").select(F.col("id").alias("stop_id"), "component")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select("stop_id", "component", F.col("size").cast("bigint"))


def stop_reachability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fewest vehicle rides from the smallest stop id of the current timetable to every stop."""
    w = Workload(spark, source_dir)
    rec = _current(w)
    st = _member(w, rec, "stop_times", ["trip_id", "stop_id", "stop_sequence"]).where(
        F.col("stop_id").isNotNull() & F.col("trip_id").isNotNull())
    st = materialize(st.select("trip_id", "stop_id", F.col("stop_sequence").try_cast("int").alias("stop_sequence")))
    transfers = _member(w, rec, "transfers", ["from_stop_id", "to_stop_id"]).where(
        F.col("from_stop_id").isNotNull() & F.col("to_stop_id").isNotNull())
    nodes = (st.select(F.col("stop_id").alias("id"))
             .unionByName(transfers.select(F.col("from_stop_id").alias("id")))
             .unionByName(transfers.select(F.col("to_stop_id").alias("id")))
             .distinct().withColumn("real", F.lit(True)))
    groups = connected_components(nodes, transfers.select(F.col("from_stop_id").alias("src"),
                                                          F.col("to_stop_id").alias("dst")))
    groups = materialize(groups.select(F.col("id").alias("stop_id"), F.col("component").alias("grp")))
    origin = st.select(F.min("stop_id")).scalar()
    origin_grp = groups.where(F.col("stop_id") == origin).select(F.min("grp")).scalar()
    timed = st.join(groups, "stop_id").select("trip_id", "stop_sequence", "grp")
    reached = fewest_rides(timed, groups, origin_grp)
    return groups.join(reached, "grp").select("stop_id", F.col("rides").cast("int"))


def missing_transfer_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of stops of the current timetable within walking distance (500 m) for which it lists no transfer."""
    w = Workload(spark, source_dir)
    rec = _current(w)
    stops = _member(w, rec, "stops", ["stop_id", "stop_lat", "stop_lon", "parent_station"]).withColumns(
        {c: F.col(c).try_cast("double") for c in ("stop_lat", "stop_lon")})
    return transit.missing_transfer_links(stops, _member(w, rec, "transfers", ["from_stop_id", "to_stop_id"]))


def earliest_arrivals(spark: SparkSession, source_dir: str, origin: str | None = None) -> DataFrame:
    """Earliest arrival at every stop of the current timetable on the last Monday up to its download, from one stop at 00:00."""
    w = Workload(spark, source_dir)
    rec = _current(w)
    day = F.date_sub(F.next_day(utc_date("fetched_at"), "Mon"), 7)
    services = transit.running_services(_member(w, rec, "calendar", ["service_id", "monday", "start_date", "end_date"]), day)
    return transit.earliest_arrivals(
        _member(w, rec, "stop_times", ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"]),
        _member(w, rec, "trips", ["trip_id", "service_id"]), services,
        _member(w, rec, "transfers", ["from_stop_id", "to_stop_id", "min_transfer_time"]), origin)


def peak_vehicle_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles of each kind that the current timetable needs at once, on each day of the week up to its download."""
    w = Workload(spark, source_dir)
    rec = _current(w)
    routes = _member(w, rec, "routes", ["route_id", "route_type"]).withColumn("route_type", F.col("route_type").try_cast("int"))
    calendar = _member(w, rec, "calendar", ["service_id", "start_date", "end_date", *transit.WEEKDAYS])
    return transit.peak_vehicle_demand(_member(w, rec, "trips", ["trip_id", "route_id", "service_id"]), routes, calendar,
                                       _member(w, rec, "stop_times", ["trip_id", "arrival_time", "departure_time"]))


def timetable_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """References, service and times of every successful archive, checked before use; each archive is unpacked once."""
    w = Workload(spark, source_dir)
    records = materialize(w.transit_records)
    return transit.timetable_integrity_check(
        w.tables.transit_feeds, lambda member, columns: transit_src.member_table(records, member, columns, w.feed_bound))
