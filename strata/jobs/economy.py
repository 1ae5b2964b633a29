"""Indicator jobs over a landing area: each takes ``(spark, source_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.constants import INDICATOR_RULES
from strata.operators.quality import conditional_violations
from strata.plans import economy
from strata.sources import indicators
from strata.sources.indicators import INDICATOR_ROW_COLUMNS
from strata.sources.stats import latest_stat_values
from strata.sources.weather import triage_weather
from strata.workload import Workload


def indicator_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long indicator rows decoded from every successful run (no writes)."""
    return Workload(spark, source_dir).indicator_rows.select(*INDICATOR_ROW_COLUMNS)


def response_triage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usable or not, with the reason, for every landed indicator and weather response."""
    t = Workload(spark, source_dir).tables
    ind = t.indicator_pages.select(
        F.lit("worldbank").alias("feed"), F.col("response_id").alias("id"), "status",
        indicators.indicator_outcome(F.col("status"), F.col("body")).alias("outcome"))
    wea = triage_weather(t.weather_calls).select(
        F.lit("weather").alias("feed"), F.col("call_id").alias("id"), "status", "outcome")
    return ind.unionByName(wea)


def missing_indicator_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.request_grid_gaps(Workload(spark, source_dir).tables.indicator_pages)


def latest_indicator_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).latest_indicators.select(*INDICATOR_ROW_COLUMNS)


def indicator_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return indicators.value_revisions(Workload(spark, source_dir).indicator_rows)


def silver_economic_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).silver_economic_indicators


def gold_cost_of_living(spark: SparkSession, source_dir: str) -> DataFrame:
    return Workload(spark, source_dir).cost_of_living


def gold_development_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return economy.gold_development_score(Workload(spark, source_dir).cost_of_living)


def gold_population_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return economy.gold_population_growth(Workload(spark, source_dir).silver_economic_indicators)


def population_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return economy.population_trend_forecast(Workload(spark, source_dir).silver_economic_indicators)


def gold_city_economic_index(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return economy.gold_city_economic_index(w.silver_economic_indicators, w.silver_weather_daily)


def dq_indicator_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = Workload(spark, source_dir).latest_indicators
    bad = conditional_violations(rows, "indicator_name", "value", INDICATOR_RULES)
    return bad.select("rule", "country_code", "year", "indicator_name", "value")


def official_figures_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Population and inflation of the indicator service beside the downloaded statistics."""
    w = Workload(spark, source_dir)
    return economy.official_figures_check(w.silver_economic_indicators, latest_stat_values(w.stat_rows))


def indicator_gap_fill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Economic series without missing years; estimates are marked."""
    return economy.indicator_gap_fill(Workload(spark, source_dir).silver_economic_indicators)
