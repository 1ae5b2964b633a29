"""Sales jobs over a landing area: each takes ``(spark, source_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.constants import SALES_NOT_NULL, SALES_UNIQUE
from strata.operators.aggregates import repeated_keys
from strata.session import materialize
from strata.operators.quality import null_violations
from strata.plans import forecast, sales
from strata.plans.classify import fill_categories
from strata.plans.repair import sales_repair as repaired_sales
from strata.sources import csv_drop
from strata.workload import Workload


def csv_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per taken sales file: its cleaned header, the required names it lacks, and whether it passes."""
    return Workload(spark, source_dir).header_check.select("drop_id", "file_name", "header", "missing", "ok")


def sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data lines of accepted sales files that could not be converted, with the reason."""
    return csv_drop.quarantined_lines(Workload(spark, source_dir).parsed_lines)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive sales lines with local and euro revenue."""
    return Workload(spark, source_dir).silver_sales


def city_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.city_revenue(Workload(spark, source_dir).sales_cube)


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.category_share(Workload(spark, source_dir).sales_cube)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.top_products(Workload(spark, source_dir).sales_cube)


def gold_sales_analytics(spark: SparkSession, source_dir: str) -> DataFrame:
    """City totals × category shares × top products; the shared pre-aggregate is written once."""
    return sales.gold_sales_analytics(materialize(Workload(spark, source_dir).sales_cube))


def sales_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_monthly_growth(Workload(spark, source_dir).sales_cube)


def city_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.city_name_conflicts(Workload(spark, source_dir).silver_sales)


def unknown_currency_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.unknown_currency_report(Workload(spark, source_dir).silver_sales)


def sales_country_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_country_rollup(Workload(spark, source_dir).sales_cube)


def approx_distinct_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.approx_distinct_products(Workload(spark, source_dir).silver_sales)


def approx_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.approx_price_quantiles(Workload(spark, source_dir).silver_sales)


def sales_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.sales_dedup(Workload(spark, source_dir).sales_rows_with_lineage)


def late_arrival_months(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return sales.late_arrival_months(w.sales_rows_with_lineage, w.taken_drops, w.file_bound)


def sales_weather_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    w = Workload(spark, source_dir)
    return sales.sales_weather_daily(w.sales_cube, w.silver_weather_daily)


def category_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return fill_categories(Workload(spark, source_dir).silver_sales)


def daily_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return forecast.daily_revenue_forecast(sales.daily_city_revenue(Workload(spark, source_dir).sales_cube))


def dq_sales_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = Workload(spark, source_dir).sales_rows
    return null_violations(rows, SALES_NOT_NULL).select(*[c for c in csv_drop.SALES_NAMES if c != "_ingested_at"])


def dq_sales_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeated_keys(Workload(spark, source_dir).sales_rows, SALES_UNIQUE)


def sales_price_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly price change per country in our own sales, beside the official inflation."""
    w = Workload(spark, source_dir)
    return sales.sales_price_inflation(w.silver_sales, w.silver_economic_indicators)


def sales_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines that convert once common writing errors in their fields are repaired."""
    w = Workload(spark, source_dir)
    return repaired_sales(csv_drop.bound_fields(w.header_check, w.tables.drop_lines, w.file_bound), w.run_ts)


def rain_sales_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each product category earns on rainy and on dry days of the same city and month."""
    w = Workload(spark, source_dir)
    cube = materialize(w.sales_cube)
    return sales.rain_sales_effect(cube, sales.sales_weather_daily(cube, w.silver_weather_daily))


def sales_line_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many landed lines end up as euro revenue, and where and why the others are lost."""
    w = Workload(spark, source_dir)
    return sales.sales_line_accounting(w.tables.drop_files, w.tables.drop_lines, w.header_check, w.parsed_lines, w.file_bound)
