"""One run of the layered workload over a landing area.

``Workload`` builds each intermediate dataset lazily and at most once, so a
caller that asks for several datasets gets one logical plan per dataset that
shares scans and pre-aggregates (and Spark can reuse their exchanges).
Nothing here triggers a job except the cheap file count that bounds the
per-file tables.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import economy, sales, transit, weather
from strata.sources import csv_drop, indicators, stats
from strata.sources import transit as transit_src
from strata.sources import weather as weather_src
from strata.sources.tables import LandedTables


class Workload:
    def __init__(self, spark: SparkSession, source_dir: str, run_ts: datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.tables = LandedTables(spark, source_dir)
        self.run_ts = (run_ts or datetime.now(timezone.utc)).replace(microsecond=0)

    # Sales files -----------------------------------------------------------------
    @cached_property
    def file_bound(self) -> int:
        return self.tables.file_count

    @cached_property
    def taken_drops(self) -> DataFrame:
        return csv_drop.taken_drops(self.tables.drop_files)

    @cached_property
    def header_check(self) -> DataFrame:
        return csv_drop.check_headers(self.taken_drops, self.tables.drop_lines, self.file_bound)

    @cached_property
    def parsed_lines(self) -> DataFrame:
        return csv_drop.parse_drop_lines(self.header_check, self.tables.drop_lines, self.run_ts, self.file_bound)

    @cached_property
    def sales_rows_with_lineage(self) -> DataFrame:
        return csv_drop.loaded_rows(self.parsed_lines)

    @cached_property
    def sales_rows(self) -> DataFrame:
        return self.sales_rows_with_lineage.select(*csv_drop.SALES_NAMES)

    @cached_property
    def silver_sales(self) -> DataFrame:
        return sales.silver_sales(self.sales_rows)

    @cached_property
    def sales_cube(self) -> DataFrame:
        return sales.sales_cube(self.silver_sales)

    # Indicators ------------------------------------------------------------------
    @cached_property
    def indicator_rows(self) -> DataFrame:
        return indicators.decode_indicator_pages(self.tables.indicator_pages,
                                                 page_bound=self.tables.page_count)

    @cached_property
    def latest_indicators(self) -> DataFrame:
        return indicators.latest_snapshot(self.indicator_rows, page_bound=self.tables.page_count)

    @cached_property
    def silver_economic_indicators(self) -> DataFrame:
        return economy.silver_economic_indicators(self.latest_indicators)

    @cached_property
    def cost_of_living(self) -> DataFrame:
        return economy.gold_cost_of_living(self.silver_economic_indicators)

    # Weather ---------------------------------------------------------------------
    @cached_property
    def weather_readings(self) -> DataFrame:
        return weather_src.decode_weather_calls(self.tables.weather_calls,
                                                ingested_at=F.lit(self.run_ts).cast("timestamp"))

    @cached_property
    def silver_weather_daily(self) -> DataFrame:
        return weather.silver_weather_daily(self.weather_readings)

    # Statistics ------------------------------------------------------------------
    @cached_property
    def stat_rows(self) -> DataFrame:
        return stats.reshape_stat_lines(self.tables.stat_lines)

    # Transit ---------------------------------------------------------------------
    @cached_property
    def feed_bound(self) -> int:
        return self.tables.transit_feeds.count()

    @cached_property
    def transit_records(self) -> DataFrame:
        return transit_src.unpack_archives(self.tables.transit_feeds, feed_bound=self.feed_bound)

    def transit_member(self, member: str, columns) -> DataFrame:
        return transit_src.member_rows(self.tables.transit_feeds, member, columns, self.feed_bound)

    @cached_property
    def transit_stops(self) -> DataFrame:
        return transit_src.stops_extract(self.tables.transit_feeds, self.feed_bound)

    @cached_property
    def transit_routes(self) -> DataFrame:
        return transit_src.routes_extract(self.tables.transit_feeds, self.feed_bound)

    @cached_property
    def latest_stops(self) -> DataFrame:
        return transit.latest_stops_snapshot(
            self.tables.transit_feeds, lambda feeds: transit_src.stops_extract(feeds, self.feed_bound))

    @cached_property
    def newest_feed(self) -> DataFrame:
        return transit.newest_successful_feed(self.tables.transit_feeds)

    @cached_property
    def silver_transport_stops(self) -> DataFrame:
        return transit.silver_transport_stops(self.latest_stops)
