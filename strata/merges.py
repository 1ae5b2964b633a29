"""Merges into persisted keyed tables.

Both tables are kept as immutable versions (``v=<n>``) plus a log of what has
been merged. A merge reads the newest version, computes the next one with
aggregations and windows over bounded groups, writes it as a new version and
appends to the log last. Re-merging something already in the log is a no-op,
and a failed merge leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.aggregates import pick_per_group
from strata.operators.joins import bounded_broadcast
from strata.plans.transit import STOP_ATTRS, first_stop_records
from strata.tables import read_optional

UPSERT_SCHEMA = ("country_code string, year int, indicator string, indicator_name string, value double, "
                 "run_id bigint, fetched_at timestamp, run_started_at timestamp")
UPSERT_LOG_SCHEMA = "run_id bigint, version bigint"
HISTORY_SCHEMA = ("stop_id string, valid_from timestamp, valid_to timestamp, stop_name string, stop_lat double, "
                  "stop_lon double, zone_id string")
HISTORY_LOG_SCHEMA = "feed_id bigint, fetched_at timestamp, version bigint"


def _current_version(log: DataFrame | None) -> int:
    if log is None:
        return -1
    row = log.agg(F.max("version").alias("v")).collect()[0]
    return -1 if row.v is None else int(row.v)


def merge_indicator_runs(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Merge the runs of ``rows`` (decoded indicator rows with ``run_id``) into the keyed table at ``root``.

    Runs are ordered by their earliest fetch, then run id; per key the newest
    run holding it wins, and within a run the row with the greatest
    (fetched_at, response_id, value).
    """
    log = read_optional(spark, f"{root}/log", UPSERT_LOG_SCHEMA)
    version = _current_version(log)
    state = read_optional(spark, f"{root}/v={version}", UPSERT_SCHEMA) if version >= 0 else None
    runs = rows.groupBy("run_id").agg(F.min("fetched_at").alias("run_started_at"))
    if log is not None:
        runs = runs.join(log.select("run_id"), "run_id", "left_anti")
    fresh = rows.join(bounded_broadcast(runs), "run_id").select(
        "country_code", "year", "indicator", "indicator_name", "value", "run_id", "fetched_at", "response_id",
        "run_started_at")
    if state is not None:
        fresh = fresh.unionByName(state.withColumn("response_id", F.lit(None).cast("bigint")))
    keys = ["country_code", "year", "indicator"]
    merged = pick_per_group(fresh, keys, ["run_started_at", "run_id", "fetched_at", "response_id", "value"],
                            ["indicator_name", "value", "run_id", "fetched_at", "run_started_at"])
    next_version = version + 1
    target = f"{root}/v={next_version}"
    merged.select(*[c.split()[0] for c in UPSERT_SCHEMA.split(",")]).write.mode("overwrite").parquet(target)
    runs.select("run_id", F.lit(next_version).cast("bigint").alias("version")).write.mode("append").parquet(
        f"{root}/log")
    return spark.read.parquet(target).select("country_code", "year", "indicator", "indicator_name", "value",
                                             "run_id", "fetched_at")


def merge_stop_snapshots(spark: SparkSession, root: str, stops: DataFrame, feeds: DataFrame,
                         feed_bound: int | None = None) -> DataFrame:
    """Merge every not yet merged successful snapshot, in (fetched_at, feed_id) order, into the stop history.

    A stop gets a new version when it first appears or any of its attributes
    changes (NULL equals NULL); a version closes at the first later snapshot
    that lacks the stop or changes it. Snapshots older than the newest merged
    one are not merged (history is only ever appended to).
    """
    log = read_optional(spark, f"{root}/log", HISTORY_LOG_SCHEMA)
    version = _current_version(log)
    history = read_optional(spark, f"{root}/v={version}", HISTORY_SCHEMA) if version >= 0 else None
    snaps = feeds.where(F.col("status") == 200).select("feed_id", "fetched_at")
    if log is not None:
        last = log.select(F.max(F.struct("fetched_at", "feed_id")).alias("m")).scalar()
        snaps = snaps.join(log.select("feed_id"), "feed_id", "left_anti").where(
            F.struct("fetched_at", "feed_id") > last)
    # Position of each new snapshot in merge order (1, 2, ...): one row per archive.
    order = Window.orderBy("fetched_at", "feed_id")
    snaps = snaps.withColumn("idx", F.row_number().over(order))
    snaps = bounded_broadcast(snaps, feed_bound)
    firsts = first_stop_records(stops.join(snaps.select("feed_id"), "feed_id", "left_semi"))
    present = firsts.join(snaps.select("feed_id", "idx"), "feed_id").select(
        "stop_id", "idx", F.col("fetched_at").alias("valid_from"), *STOP_ATTRS)
    if history is not None:
        open_versions = history.where(F.col("valid_to").isNull()).select(
            "stop_id", F.lit(0).alias("idx"), "valid_from", *STOP_ATTRS)
        present = present.unionByName(open_versions)
        closed = history.where(F.col("valid_to").isNotNull())
    else:
        closed = None
    w = Window.partitionBy("stop_id").orderBy("idx")
    same = F.lit(True)
    for a in STOP_ATTRS:
        same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
    starts = F.lag("idx").over(w).isNull() | (F.lag("idx").over(w) != F.col("idx") - 1) | ~same
    marked = present.withColumn("starts", starts.cast("int"))
    marked = marked.withColumn("version", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = marked.groupBy("stop_id", "version").agg(
        F.min(F.struct("idx", "valid_from", *STOP_ATTRS)).alias("first"), F.max("idx").alias("last_idx"))
    ends = snaps.select((F.col("idx") - 1).alias("last_idx"), F.col("fetched_at").alias("valid_to"))
    rebuilt = versions.join(ends, "last_idx", "left").select(
        "stop_id", F.col("first.valid_from").alias("valid_from"), "valid_to",
        *[F.col(f"first.{a}").alias(a) for a in STOP_ATTRS])
    merged = rebuilt if closed is None else rebuilt.unionByName(closed.select(*rebuilt.columns))
    next_version = version + 1
    target = f"{root}/v={next_version}"
    merged.write.mode("overwrite").parquet(target)
    snaps.select("feed_id", "fetched_at", F.lit(next_version).cast("bigint").alias("version")).write.mode(
        "append").parquet(f"{root}/log")
    return spark.read.parquet(target)
