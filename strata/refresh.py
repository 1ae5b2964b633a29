"""Lasting silver and gold tables that each run brings up to date from newly landed data.

A run first lists what landed since the last one and decodes only that. Decoded rows are kept, so that every table follows
from all data seen so far without opening an old file, response or archive again; sales are kept as a pre-aggregate that
sums across runs. A table whose feed brought nothing new stays as it is.

For each table, a run writes the rows that it inserted, updated or deleted. Its report is written last: parts of a run that
was stopped don't count, and the next run has the same number and overwrites them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.plans import economy, sales, transit, weather
from strata.sources import csv_drop, indicators
from strata.sources import transit as transit_src
from strata.sources import weather as weather_src
from strata.sources.tables import LandedTables
from strata.tables import read_optional

# ``version`` is the run that wrote the table last.
REPORT_SCHEMA = "run int, dataset string, inserted bigint, updated bigint, deleted bigint, row_count bigint, version int"
SAME = 1e-9  # doubles no further apart than this, relatively, are equal


class RefreshedTables:
    """The tables kept under the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def runs(self) -> DataFrame:
        found = read_optional(self.spark, f"{self.root}/runs", REPORT_SCHEMA)
        return self.spark.createDataFrame([], REPORT_SCHEMA) if found is None else found

    def report(self) -> DataFrame:
        """``run, dataset, inserted, updated, deleted, row_count`` of every run and table."""
        return self.runs().select("run", "dataset", "inserted", "updated", "deleted", "row_count")

    def last(self) -> tuple[int, dict[str, tuple[int, int]]]:
        """The last run's number (0 before the first), and each table's version and size after it."""
        newest = self.runs().groupBy("dataset").agg(F.max_by(F.struct("run", "version", "row_count"), "run").alias("r")).select("dataset", "r.*").collect()
        return max((r.run for r in newest), default=0), {r.dataset: (r.version, r.row_count) for r in newest}

    def read(self, name: str) -> DataFrame:
        """A table as its last refresh left it."""
        return self._written("tables", name, self.last()[1][name][0])

    def changes(self, name: str, run: int) -> DataFrame:
        """The rows that a run changed in a table, with ``change``: inserted, updated, or deleted (as they were)."""
        return self._written("changes", name, run)

    def _written(self, kind: str, name: str, run: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{kind}/{name}/run={run}")

    def write(self, kind: str, name: str, run: int, rows: DataFrame) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{self.root}/{kind}/{name}/run={run}")
        return self._written(kind, name, run)

    def decoded(self, name: str, run: int) -> DataFrame:
        """What runs up to ``run`` have decoded."""
        return self.spark.read.parquet(f"{self.root}/decoded/{name}").where(F.col("run") <= run).drop("run")

    def claim(self, feed: str, run: int, landed: DataFrame, key: str) -> DataFrame:
        """Write down the rows of ``landed`` whose ``key`` no earlier run has claimed, so that what lands meanwhile is left to the next run."""
        earlier = read_optional(self.spark, f"{self.root}/claimed/{feed}")
        if earlier is not None:
            landed = landed.join(earlier.where(F.col("run") < run).select(key), key, "left_anti")
        return self.write("claimed", feed, run, landed)


def _decode_sales(landed: LandedTables, claimed: DataFrame, size: int, run_ts: datetime) -> dict[str, DataFrame]:
    checked = csv_drop.check_headers(claimed, landed.drop_lines, size)
    rows = csv_drop.loaded_rows(csv_drop.parse_drop_lines(checked, landed.drop_lines, run_ts, size))
    return {"sales": sales.sales_cube(sales.silver_sales(rows))}


def _decode_indicators(landed: LandedTables, claimed: DataFrame, size: int, run_ts: datetime) -> dict[str, DataFrame]:
    pages = landed.indicator_pages.join(bounded_broadcast(claimed, size), "response_id", "left_semi")
    return {"indicators": indicators.decode_indicator_pages(pages, page_bound=size), "indicator_runs": indicators.run_verdicts(pages)}


def _decode_weather(landed: LandedTables, claimed: DataFrame, size: int, run_ts: datetime) -> dict[str, DataFrame]:
    calls = landed.weather_calls.join(bounded_broadcast(claimed, size), "call_id", "left_semi")
    return {"weather": weather_src.decode_weather_calls(calls)}


def _decode_stops(landed: LandedTables, claimed: DataFrame, size: int, run_ts: datetime) -> dict[str, DataFrame]:
    feeds = landed.transit_feeds.join(bounded_broadcast(claimed, size), "feed_id", "left_semi")
    return {"stops": transit.latest_stops_snapshot(feeds, lambda some: transit_src.stops_extract(some, size))}


def _gold_sales(decoded: Callable[[str], DataFrame]) -> DataFrame:
    return sales.gold_sales_analytics(decoded("sales"))


def _economic(decoded: Callable[[str], DataFrame]) -> DataFrame:
    # The responses of one load may land on both sides of a refresh: one that fails takes back the rows of the others.
    good = decoded("indicator_runs").groupBy("run_id").agg(F.bool_and("run_ok").alias("ok")).where("ok").select("run_id")
    return economy.silver_economic_indicators(indicators.latest_snapshot(decoded("indicators").join(bounded_broadcast(good), "run_id", "left_semi")))


def _hubs(decoded: Callable[[str], DataFrame]) -> DataFrame:
    stops = decoded("stops")
    newest = stops.agg(F.max(F.struct("fetched_at", "feed_id")).alias("n")).select("n.feed_id").scalar()
    return transit.gold_transport_hubs(transit.silver_transport_stops(stops.where(F.col("feed_id") == newest)))


@dataclass(frozen=True)
class Feed:
    """A landed table, its key and landing time, and how newly landed rows are decoded."""

    table: str
    key: str
    landed_at: str
    decode: Callable[[LandedTables, DataFrame, int, datetime], dict[str, DataFrame]]


@dataclass(frozen=True)
class Dataset:
    """A refreshed table: its feed, its key, and how it follows from decoded rows, or from the table ``source``."""

    name: str
    feed: str
    keys: tuple[str, ...]
    build: Callable
    source: str | None = None


FEEDS = {
    "sales": Feed("drop_files", "file_name", "dropped_at", _decode_sales),
    "indicators": Feed("indicator_pages", "response_id", "fetched_at", _decode_indicators),
    "weather": Feed("weather_calls", "call_id", "requested_at", _decode_weather),
    "stops": Feed("transit_feeds", "feed_id", "fetched_at", _decode_stops),
}
COUNTRY_YEAR = ("country_code", "year")
DATASETS = (
    Dataset("silver_weather_daily", "weather", ("city", "country", "date"), lambda decoded: weather.silver_weather_daily(decoded("weather"))),
    Dataset("silver_economic_indicators", "indicators", COUNTRY_YEAR, _economic),
    Dataset("gold_cost_of_living", "indicators", COUNTRY_YEAR, economy.gold_cost_of_living, "silver_economic_indicators"),
    Dataset("gold_development_score", "indicators", COUNTRY_YEAR, economy.gold_development_score, "gold_cost_of_living"),
    Dataset("gold_population_growth", "indicators", COUNTRY_YEAR, economy.gold_population_growth, "silver_economic_indicators"),
    Dataset("gold_sales_analytics", "sales", ("city", "country_code", "product_category", "top_product"), _gold_sales),
    Dataset("gold_transport_hubs", "stops", ("region",), _hubs),
)


def _differs(old: Column, new: Column, is_double: bool) -> Column:
    same = old.eqNullSafe(new)
    if is_double:
        same = same | F.coalesce(F.abs(old - new) <= F.greatest(F.abs(old), F.abs(new)) * SAME, F.lit(False))
    return ~same


def changed_rows(before: DataFrame | None, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``after`` that are inserted or updated, and rows of ``before`` that are deleted, with their ``change``.

    Keys are unique in both tables; NULL equals NULL in keys and values.
    """
    values = [f for f in after.schema.fields if f.name not in keys]
    row = F.struct(*[f.name for f in values])
    sides = after.select(*keys, row.alias("new"), F.lit(None).cast(after.select(row).schema[0].dataType).alias("old"))
    if before is not None:
        sides = sides.unionByName(before.select(*keys, row.alias("old")), allowMissingColumns=True)
    paired = sides.groupBy(*keys).agg(F.first("old", ignorenulls=True).alias("old"), F.first("new", ignorenulls=True).alias("new"))
    differs = F.lit(False)
    for f in values:
        differs = differs | _differs(F.col("old")[f.name], F.col("new")[f.name], f.dataType.typeName() == "double")
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(differs, "updated")
    kept = paired.select(*keys, F.coalesce("new", "old").alias("row"), change.alias("change")).where("change is not null")
    return kept.select("change", *[F.col("row")[c].alias(c) if c not in keys else F.col(c) for c in after.columns])


def refresh(tables: RefreshedTables, landed: LandedTables, run_ts: datetime, before: datetime | None = None) -> int:
    """Bring every table up to date with what landed before the moment ``before``; returns the number of this run, from 1."""
    last, versions = tables.last()
    run = last + 1
    fresh = set()
    for name, feed in FEEDS.items():
        arrived = landed.table(feed.table)
        if before is not None:
            arrived = arrived.where(F.col(feed.landed_at) < F.lit(before))
        # Of a sales file, the first arrival counts.
        arrived = csv_drop.taken_drops(arrived) if name == "sales" else arrived.select(feed.key)
        stopped = read_optional(tables.spark, f"{tables.root}/claimed/{name}/run={run}") is not None
        claimed = tables.claim(name, run, arrived, feed.key)
        size = claimed.count()
        if size or stopped or not last:  # a stopped run's rows are overwritten, even by none
            fresh.add(name)
            for part, rows in feed.decode(landed, claimed, size, run_ts).items():
                tables.write("decoded", part, run, rows)
    built, marks = {}, []
    for d in (d for d in DATASETS if d.feed in fresh):
        rows = d.build(built[d.source] if d.source else lambda part: tables.decoded(part, run))
        built[d.name] = tables.write("tables", d.name, run, rows)
        version = versions.get(d.name, (0, 0))[0]
        changes = tables.write("changes", d.name, run, changed_rows(
            tables._written("tables", d.name, version) if version else None, built[d.name], d.keys))
        marks += [changes.select(F.lit(d.name).alias("dataset"), "change"), built[d.name].select(F.lit(d.name).alias("dataset"), F.lit("kept").alias("change"))]
    counts = {}
    if marks:  # all tables are counted in one job
        sizes = [F.count_if(F.col("change") == c) for c in ("inserted", "updated", "deleted", "kept")]
        counts = {name: tuple(found) for name, *found in reduce(DataFrame.unionByName, marks).groupBy("dataset").agg(*sizes).collect()}
    report = [(run, d.name, *counts.get(d.name, (0, 0, 0, 0)), run) if d.name in built else (run, d.name, 0, 0, 0, *reversed(versions[d.name]))
              for d in DATASETS]
    # One row per table, written as one file, so that a run counts as a whole or not at all.
    tables.spark.createDataFrame(report, REPORT_SCHEMA).drop("run").coalesce(1).write.mode("overwrite").parquet(f"{tables.root}/runs/run={run}")
    return run
