"""Transit datasets over unpacked timetable archives.

"The current timetable" is the newest archive with status 200. It is chosen
with a scalar subquery over the small feed table (no archive bytes read), and
the filter is applied before unpacking, so older archives are never opened.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.constants import DEFAULT_REGION, REGION_BOXES, SERVICE_AREA
from strata.functions.columns import exact_avg, round_half_away, utc_date
from strata.operators.aggregates import pick_per_group
from strata.operators.nearby import nearby_pairs
from strata.session import materialize

STOP_ATTRS = ("stop_name", "stop_lat", "stop_lon", "zone_id")


def newest_successful_feed(feeds: DataFrame) -> Column:
    """Scalar subquery: ``feed_id`` of the newest status-200 archive (fetched_at, then feed_id)."""
    newest = feeds.where(F.col("status") == 200).select(F.max(F.struct("fetched_at", "feed_id")).alias("n"))
    return newest.select(F.col("n.feed_id")).scalar()


def newest_feeds(feeds: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest status-200 archives as (feed_id, fetched_at, age), age 0 the newest."""
    top = (feeds.where(F.col("status") == 200).select("feed_id", "fetched_at")
           .orderBy(F.desc("fetched_at"), F.desc("feed_id")).limit(n))
    w = Window.orderBy(F.desc("fetched_at"), F.desc("feed_id"))
    return top.withColumn("age", F.row_number().over(w) - 1)


def latest_stops_snapshot(feeds: DataFrame, stops_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Stop rows of the newest archive that has any.

    Archives are opened one at a time from the newest on, so that usually one is unpacked, and once.
    """
    age, older = F.struct("fetched_at", "feed_id"), F.lit(True)
    while True:
        newest = feeds.where((F.col("status") == 200) & older).agg(F.max(age).alias("n")).select("n.*").first()
        # Without any archive, nothing is unpacked and the columns are the same.
        stops = materialize(stops_of(feeds.where(F.col("feed_id").eqNullSafe(F.lit(newest.feed_id).cast("bigint")) & F.lit(newest.feed_id is not None))))
        if newest.feed_id is None or not stops.isEmpty():
            return stops
        older = age < feeds.where(F.col("feed_id") == newest.feed_id).agg(F.max(age)).scalar()


def in_box(lat: Column, lon: Column, box: tuple[float, float, float, float]) -> Column:
    lat_lo, lat_hi, lon_lo, lon_hi = box
    return lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)


def label_by_box(lat: Column, lon: Column, boxes=REGION_BOXES, default: str = DEFAULT_REGION) -> Column:
    """Name of the first box holding the point, else ``default``."""
    expr = None
    for name, box in boxes:
        expr = (F.when if expr is None else expr.when)(in_box(lat, lon, box), F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def silver_transport_stops(latest: DataFrame, area=SERVICE_AREA, boxes=REGION_BOXES,
                           default: str = DEFAULT_REGION) -> DataFrame:
    """Newest-snapshot stops inside the service area, labelled by region box (not deduplicated)."""
    lat, lon = F.col("stop_lat"), F.col("stop_lon")
    inside = latest.where(lat.isNotNull() & lon.isNotNull() & in_box(lat, lon, area))
    return inside.select("stop_id", "stop_name", "stop_lat", "stop_lon", "zone_id",
                         label_by_box(lat, lon, boxes, default).alias("region"))


def gold_transport_hubs(silver: DataFrame) -> DataFrame:
    """Per region: distinct stops, distinct non-NULL zones, mean position to 4 places."""
    return silver.groupBy("region").agg(
        F.count_distinct("stop_id").alias("total_stops"),
        F.count_distinct("zone_id").alias("total_zones"),
        round_half_away(exact_avg("stop_lat"), 4).alias("avg_latitude"),
        round_half_away(exact_avg("stop_lon"), 4).alias("avg_longitude"))


def zone_summary(silver: DataFrame) -> DataFrame:
    """Per fare zone of service-area stops: distinct stops and their mean position."""
    return silver.groupBy("zone_id").agg(
        F.count_distinct("stop_id").alias("stops"),
        round_half_away(exact_avg("stop_lat"), 4).alias("avg_latitude"),
        round_half_away(exact_avg("stop_lon"), 4).alias("avg_longitude"))


def time_seconds(text: Column) -> Column:
    """Seconds after midnight of a ``H:MM:SS`` time; hours may pass 23."""
    parts = F.split(F.trim(text), ":")
    h, m, s = (F.try_element_at(parts, F.lit(i)).try_cast("int") for i in (1, 2, 3))
    return h * 3600 + m * 60 + s


def route_trip_summary(routes: DataFrame, trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Per route: trips, distinct stops served, first departure and last arrival (original text)."""
    trip_route = trips.select("trip_id", "route_id").where(F.col("trip_id").isNotNull()).distinct()
    st = stop_times.select("trip_id", "stop_id", "arrival_time", "departure_time")
    served = st.join(trip_route, "trip_id")
    per_route = served.groupBy("route_id").agg(
        F.count_distinct("stop_id").alias("stops"),
        F.min(F.when(time_seconds(F.col("departure_time")).isNotNull(), F.struct(
            time_seconds(F.col("departure_time")).alias("s"), F.col("departure_time").alias("t"))))
        .getField("t").alias("first_departure"),
        F.max(F.when(time_seconds(F.col("arrival_time")).isNotNull(), F.struct(
            time_seconds(F.col("arrival_time")).alias("s"), F.col("arrival_time").alias("t"))))
        .getField("t").alias("last_arrival"))
    trip_counts = trip_route.groupBy("route_id").agg(F.count(F.lit(1)).alias("trips"))
    base = routes.select("route_id", "route_type").dropDuplicates(["route_id"])
    out = base.join(trip_counts, "route_id", "left").join(per_route, "route_id", "left")
    return out.select("route_id", "route_type",
                      F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
                      F.coalesce("stops", F.lit(0)).cast("bigint").alias("stops"),
                      "first_departure", "last_arrival")


def stop_hourly_departures(stop_times: DataFrame) -> DataFrame:
    """Departures per stop and service hour (hours past midnight stay 24, 25, ...)."""
    hour = F.try_element_at(F.split(F.trim("departure_time"), ":"), F.lit(1)).try_cast("int")
    return (stop_times.select("stop_id", hour.alias("hour")).where(F.col("hour").isNotNull())
            .groupBy("stop_id", "hour").agg(F.count(F.lit(1)).alias("departures")))


def first_stop_records(stops: DataFrame) -> DataFrame:
    """Per archive, the first record of each non-NULL stop_id with its attributes."""
    keyed = stops.where(F.col("stop_id").isNotNull())
    return pick_per_group(keyed, ["feed_id", "stop_id"], ["record_no"], ["fetched_at", *STOP_ATTRS], newest=False)


def _attrs_differ(prefix_a: str, prefix_b: str) -> Column:
    cond = F.lit(False)
    for a in STOP_ATTRS:
        cond = cond | ~F.col(f"{prefix_a}{a}").eqNullSafe(F.col(f"{prefix_b}{a}"))
    return cond


def stop_snapshot_changes(stops: DataFrame, pair: DataFrame) -> DataFrame:
    """Stops added, removed or changed between the newest (age 0) and previous (age 1) archive."""
    tags = F.broadcast(pair.select("feed_id", "age"))
    firsts = first_stop_records(stops.join(tags.select("feed_id"), "feed_id", "left_semi")).join(tags, "feed_id")
    new = firsts.where(F.col("age") == 0).select(
        "stop_id", F.lit(True).alias("in_new"), *[F.col(a).alias(f"new_{a}") for a in STOP_ATTRS])
    old = firsts.where(F.col("age") == 1).select(
        "stop_id", F.lit(True).alias("in_old"), *[F.col(a).alias(f"old_{a}") for a in STOP_ATTRS])
    both = old.join(new, "stop_id", "full")
    change = (F.when(F.col("in_old").isNull(), "added")
              .when(F.col("in_new").isNull(), "removed")
              .when(_attrs_differ("old_", "new_"), "changed"))
    out = both.select("*", change.alias("change")).where(F.col("change").isNotNull())
    return out.select(
        "stop_id", "change",
        F.col("old_stop_name").alias("old_name"), F.col("new_stop_name").alias("new_name"),
        F.col("old_stop_lat").alias("old_lat"), F.col("new_stop_lat").alias("new_lat"),
        F.col("old_stop_lon").alias("old_lon"), F.col("new_stop_lon").alias("new_lon"),
        F.col("old_zone_id").alias("old_zone"), F.col("new_zone_id").alias("new_zone"))


def similar_stop_names(stops: DataFrame) -> DataFrame:
    """Groups of distinct stop ids whose names match ignoring case, accents and a ', suffix'."""
    named = stops.where((F.col("stop_id").isNotNull()) & F.col("stop_name").isNotNull())
    base = F.regexp_replace(F.col("stop_name"), ",.*$", "")
    folded = F.regexp_replace(nfkd(base), r"\p{M}+", "")
    key = F.trim(F.regexp_replace(F.lower(folded), r"\s+", " "))
    keyed = named.select(key.alias("name_key"), "stop_id").distinct()
    groups = keyed.groupBy("name_key").agg(F.sort_array(F.collect_list("stop_id")).alias("stop_ids"))
    return groups.select("name_key", "stop_ids", F.size("stop_ids").cast("bigint").alias("count")).where(
        F.col("count") >= 2)


@F.pandas_udf(StringType())
def nfkd(names: pd.Series) -> pd.Series:
    """Unicode NFKD decomposition (no built-in Spark function exists for it)."""
    return names.map(lambda s: unicodedata.normalize("NFKD", s) if isinstance(s, str) else s)


def missing_transfer_links(stops: DataFrame, transfers: DataFrame, within: float = 500.0) -> DataFrame:
    """Pairs of stops at most ``within`` metres apart that no transfer links and that share no parent station.

    Takes the records of one archive; the first one of a stop counts.
    """
    first = pick_per_group(stops.where(F.col("stop_id").isNotNull()), ["stop_id"], ["record_no"], ["stop_lat", "stop_lon", "parent_station"], newest=False)
    near = nearby_pairs(first, "stop_id", within, "stop_lat", "stop_lon")
    pair = [F.least("from_stop_id", "to_stop_id").alias("a"), F.greatest("from_stop_id", "to_stop_id").alias("b")]
    listed = transfers.where(F.col("from_stop_id").isNotNull() & F.col("to_stop_id").isNotNull()).select(*pair).distinct()
    parents = first.select("stop_id", "parent_station")
    for side in ("a", "b"):
        near = near.join(parents.select(F.col("stop_id").alias(side), F.col("parent_station").alias(f"parent_{side}")), side)
    apart = near.join(listed, ["a", "b"], "left_anti").where(~F.coalesce(F.col("parent_a") == F.col("parent_b"), F.lit(False)))
    return apart.select(F.col("a").alias("stop_a"), F.col("b").alias("stop_b"), F.col("distance").alias("distance_m"))


def running_services(calendar: DataFrame, day: Column) -> DataFrame:
    """Services of ``calendar`` that run on ``day``, a Monday between their first and last date."""
    first, last = (F.try_to_date(c, "yyyyMMdd") for c in ("start_date", "end_date"))
    return calendar.where((F.trim("monday") == "1") & (first <= day) & (day <= last)).select("service_id").distinct()


def earliest_arrivals(stop_times: DataFrame, trips: DataFrame, services: DataFrame, transfers: DataFrame, origin: str | None = None) -> DataFrame:
    """``stop_id, arrival_s``: the earliest time each stop is reached on a day, leaving ``origin`` at its beginning.

    A trip is boarded at the first of its stops that is reached in time, and left at any later one. In each round all trips
    and transfers start from what the last round has improved; the rounds end when nothing gets earlier. Without ``origin``,
    the smallest ``stop_id`` in ``stop_times`` is taken.
    """
    times = stop_times.where(F.col("stop_id").isNotNull() & F.col("trip_id").isNotNull())
    running = trips.join(services, "service_id", "left_semi").select("trip_id").distinct()
    calls = materialize(times.join(running, "trip_id", "left_semi").select(
        "trip_id", "stop_id", F.col("stop_sequence").try_cast("int").alias("place"), time_seconds(F.col("arrival_time")).alias("arrives"),
        time_seconds(F.col("departure_time")).alias("departs")))
    seconds = F.coalesce(F.col("min_transfer_time").try_cast("int"), F.lit(0)).alias("seconds")
    ways = [transfers.select(F.col(a).alias("stop_id"), F.col(b).alias("to"), seconds) for a, b in
            (("from_stop_id", "to_stop_id"), ("to_stop_id", "from_stop_id"))]
    walks = materialize(ways[0].union(ways[1]).where("stop_id is not null and to is not null").groupBy("stop_id", "to").agg(F.min("seconds").alias("seconds")))
    start = F.lit(origin) if origin is not None else F.min("stop_id")
    reached = materialize(times.agg(start.alias("stop_id")).where("stop_id is not null").select("stop_id", F.lit(0).alias("arrival_s"), F.lit(True).alias("new")))
    while not reached.where("new").isEmpty():
        fresh = reached.where("new").select("stop_id", "arrival_s")
        boarded = calls.join(fresh, "stop_id").where("departs >= arrival_s").groupBy("trip_id").agg(F.min("place").alias("from"))
        ridden = calls.join(boarded, "trip_id").where("place > from and arrives is not null").select("stop_id", F.col("arrives").alias("arrival_s"))
        walked = fresh.join(walks, "stop_id").select(F.col("to").alias("stop_id"), (F.col("arrival_s") + F.col("seconds")).alias("arrival_s"))
        found = ridden.union(walked).groupBy("stop_id").agg(F.min("arrival_s").alias("found"))
        both = reached.drop("new").join(found, "stop_id", "full")
        reached = materialize(both.select("stop_id", F.least("arrival_s", "found").alias("arrival_s"),
                                          F.coalesce(F.col("found") < F.col("arrival_s"), F.col("arrival_s").isNull()).alias("new")))
    return reached.select("stop_id", "arrival_s")


WEEKDAYS = ("sunday", "monday", "tuesday", "wednesday", "thursday", "friday", "saturday")


def peak_vehicle_demand(trips: DataFrame, routes: DataFrame, calendar: DataFrame, stop_times: DataFrame, days: int = 7) -> DataFrame:
    """``route_type, date, vehicles, peak_at``: most trips under way at once on each of the last ``days`` days up to the download.

    A trip is under way from its first departure to before its last arrival, which may fall on a later date than its service day.
    Takes the records of one archive.
    """
    spans = stop_times.groupBy("trip_id").agg(F.min(time_seconds(F.col("departure_time"))).alias("leaves"),
                                              F.max(time_seconds(F.col("arrival_time"))).alias("arrives")).where("leaves < arrives")
    kinds = routes.where("route_id is not null").groupBy("route_id").agg(F.min_by("route_type", "record_no").alias("route_type"))
    last = utc_date("fetched_at")
    first = F.date_sub(last, days - 1)
    listed = trips.where("trip_id is not null").select("trip_id", "route_id", "service_id", first.alias("first"), last.alias("last")).distinct()
    timed = listed.join(kinds, "route_id", "left").join(spans, "trip_id")
    # A trip of an earlier service day may still run on the first date.
    late = F.floor((F.col("arrives") - 1) / 86400).cast("int")
    served = timed.select("*", F.explode(F.sequence(F.date_sub("first", late), F.col("last"))).alias("day"))
    begins, ends = (F.try_to_date(F.trim(c), "yyyyMMdd") for c in ("start_date", "end_date"))
    runs = calendar.where("service_id is not null").select("service_id", begins.alias("begins"), ends.alias("ends"), F.array(*WEEKDAYS).alias("week")).distinct()
    served = served.join(runs, "service_id").where(
        F.col("day").between(F.col("begins"), F.col("ends")) & (F.trim(F.element_at("week", F.dayofweek("day"))) == "1")).select(
        "trip_id", "route_type", "first", "last", "day", "leaves", "arrives").distinct()
    # Each date that a trip touches has its own part of it, in seconds of that date.
    touched = served.select("*", F.explode(F.sequence(F.floor(F.col("leaves") / 86400), late.cast("long"))).alias("later")).withColumn(
        "date", F.date_add("day", F.col("later").cast("int"))).where("date between first and last")
    offset = F.col("later") * 86400
    changes = touched.select("route_type", "date", F.inline(F.array(
        F.struct(F.greatest(F.col("leaves") - offset, F.lit(0)).alias("second"), F.lit(1).alias("change")),
        F.struct(F.least(F.col("arrives") - offset, F.lit(86400)).alias("second"), F.lit(-1).alias("change")))))
    moments = changes.groupBy("route_type", "date", "second").agg(F.sum("change").alias("change"))
    under_way = F.sum("change").over(Window.partitionBy("route_type", "date").orderBy("second"))
    peak = moments.withColumn("vehicles", under_way).groupBy("route_type", "date").agg(
        F.max(F.struct("vehicles", (-F.col("second")).alias("earliest"))).alias("peak"))
    at = F.col("date").cast("timestamp_ntz") + F.make_dt_interval(secs=-F.col("peak.earliest"))
    return peak.select(F.col("route_type").cast("int"), "date", F.col("peak.vehicles").alias("vehicles"), at.alias("peak_at"))


def timetable_violations(member: Callable[[str, Sequence[str]], DataFrame]) -> dict[str, DataFrame]:
    """Per rule, a row with ``feed_id`` for each violation. ``member`` gives the named columns of a member of all archives."""
    routes, services = member("routes", ["route_id"]), member("calendar", ["service_id"])
    stops, transfers = member("stops", ["stop_id"]), member("transfers", ["from_stop_id", "to_stop_id"])
    trips = member("trips", ["trip_id", "route_id", "service_id"])
    times = member("stop_times", ["trip_id", "stop_id", "stop_sequence", "arrival_time", "departure_time"])

    def unlisted(rows: DataFrame, column: str, known: DataFrame, name: str | None = None) -> DataFrame:
        ids = known.select("feed_id", F.col(name or column).alias(column)).distinct()
        return rows.join(ids, ["feed_id", column], "left_anti")

    known = stops.where("stop_id is not null").select("feed_id", "stop_id").distinct()
    ends = [known.select("feed_id", F.col("stop_id").alias(c), F.lit(True).alias(f"has_{c}")) for c in ("from_stop_id", "to_stop_id")]
    linked = transfers.join(ends[0], ["feed_id", "from_stop_id"], "left").join(ends[1], ["feed_id", "to_stop_id"], "left")
    place = F.col("stop_sequence").try_cast("int")
    visits = times.where("trip_id is not null").groupBy("feed_id", "trip_id").agg(F.count_distinct(place).alias("places"))
    named = trips.where("trip_id is not null").select("feed_id", "trip_id").distinct()
    timed = times.select("feed_id", "trip_id", place.alias("place"), time_seconds(F.col("arrival_time")).alias("arrives"), time_seconds(F.col("departure_time")).alias("departs"))
    before = F.max(F.when(F.col("place").isNotNull(), F.col("departs"))).over(
        Window.partitionBy("feed_id", "trip_id").orderBy("place").rangeBetween(Window.unboundedPreceding, -1))
    back = F.when(F.col("trip_id").isNotNull() & F.col("place").isNotNull(), F.col("arrives") < F.col("before"))
    return {
        "trip_route": unlisted(trips, "route_id", routes), "trip_service": unlisted(trips, "service_id", services),
        "stop_time_trip": unlisted(times, "trip_id", trips), "stop_time_stop": unlisted(times, "stop_id", stops),
        "transfer_stop": linked.where("has_from_stop_id is null or has_to_stop_id is null"),
        "unserved_stop": unlisted(known, "stop_id", times),
        "short_trip": named.join(visits, ["feed_id", "trip_id"], "left").where("coalesce(places, 0) < 2"),
        "time_order": timed.withColumn("before", before).where(F.coalesce(F.col("arrives") > F.col("departs"), F.lit(False)) | F.coalesce(back, F.lit(False))),
    }


def timetable_integrity_check(feeds: DataFrame, member: Callable[[str, Sequence[str]], DataFrame]) -> DataFrame:
    """``feed_id, rule, violations, passed`` for each successful archive and rule."""
    found = timetable_violations(member)
    counts = reduce(DataFrame.unionByName, [rows.select("feed_id", F.lit(rule).alias("rule")) for rule, rows in found.items()])
    counts = counts.groupBy("feed_id", "rule").agg(F.count(F.lit(1)).alias("violations"))
    asked = feeds.where("status = 200").select("feed_id", F.explode(F.array(*map(F.lit, found))).alias("rule"))
    return asked.join(counts, ["feed_id", "rule"], "left").select(
        "feed_id", "rule", F.coalesce("violations", F.lit(0)).alias("violations"), F.col("violations").isNull().alias("passed"))
