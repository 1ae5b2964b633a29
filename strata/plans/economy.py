"""Economic indicator datasets: the wide silver table and the gold views over it.

After the pivot there is one row per country and year, so everything below it
works on a table whose size is bounded by countries × years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.constants import INDEX_CITIES, INDICATOR_NAMES
from strata.functions.columns import exact_avg, exact_sum, round_half_away, safe_div
from strata.operators.aggregates import pivot_values
from strata.operators.joins import dimension
from strata.operators.windows import period_growth, scale_by_max

ECONOMIC_COLUMNS = ("country_code", "year", *INDICATOR_NAMES)


def silver_economic_indicators(rows: DataFrame, names: Sequence[str] = INDICATOR_NAMES) -> DataFrame:
    """One row per country and year, each indicator the maximum of its values."""
    wide = pivot_values(rows, ["country_code", "year"], "indicator_name", "value", names)
    return wide.select("country_code", "year", *names)


def gold_cost_of_living(econ: DataFrame, first_year: int = 2020) -> DataFrame:
    """GDP per capita, inflation and unemployment from ``first_year`` on."""
    return econ.where(F.col("year") >= first_year).select(
        "country_code", "year",
        safe_div("gdp_usd", "population").alias("gdp_per_capita"),
        "inflation_pct", "unemployment_pct")


def gold_development_score(cost: DataFrame) -> DataFrame:
    """Composite score: relative GDP per capita (50 points) and two rate terms (25 each)."""
    scaled = scale_by_max(cost, "gdp_per_capita", "_relative")
    infl = F.coalesce(F.greatest(F.lit(100.0) - F.col("inflation_pct"), F.lit(0.0)), F.lit(0.0))
    unemp = F.coalesce(F.greatest(F.lit(100.0) - F.col("unemployment_pct"), F.lit(0.0)), F.lit(0.0))
    score = F.col("_relative") * F.lit(50.0) + infl * F.lit(0.25) + unemp * F.lit(0.25)
    return scaled.select("country_code", "year", "gdp_per_capita", "inflation_pct", "unemployment_pct",
                         round_half_away(score, 2).alias("development_score"))


def gold_population_growth(econ: DataFrame) -> DataFrame:
    """Population with the previous recorded year's figure and the growth percentage."""
    pop = econ.where(F.col("population").isNotNull()).select("country_code", "year", "population")
    out = period_growth(pop, ["country_code"], "year", "population",
                        prev_name="prev_year_population", growth_name="growth_pct")
    return out.orderBy("country_code", "year")


def population_trend_forecast(econ: DataFrame, min_years: int = 3, origin: int = 2000) -> DataFrame:
    """Least-squares line of population on year per country, projected one year past the last.

    The fit needs five sums per country, taken exactly where decimals hold them (so the
    result does not depend on partitioning) in one partial aggregate; years are
    measured from ``origin`` to keep the closed form well conditioned.
    """
    x, y = (F.col("year") - F.lit(origin)).cast("double"), F.col("population").cast("double")
    pts = econ.where(F.col("population").isNotNull())
    s = pts.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), exact_sum(y, 6).alias("sy"),
        exact_sum(x * y, 6).alias("sxy"), F.sum(x * x).alias("sxx"),
        F.max("year").alias("last_year"))
    s = s.where(F.col("n") >= min_years)
    n = F.col("n").cast("double")
    slope = F.try_divide(n * F.col("sxy") - F.col("sx") * F.col("sy"), n * F.col("sxx") - F.col("sx") * F.col("sx"))
    fit = s.select("*", slope.alias("slope"))
    intercept = (F.col("sy") - F.col("slope") * F.col("sx")) / n
    forecast_year = (F.col("last_year") + 1).cast("int")
    return fit.select(
        "country_code", F.col("n").cast("bigint").alias("years"), "slope",
        forecast_year.alias("forecast_year"),
        (intercept + F.col("slope") * (forecast_year - F.lit(origin)).cast("double")).alias("forecast_population"))


def gold_city_economic_index(econ: DataFrame, weather_daily: DataFrame,
                             cities: Sequence[tuple[str, str]] = INDEX_CITIES) -> DataFrame:
    """Each mapped city with its country's latest-year indicators, once per weather day of that year."""
    spark = econ.sparkSession
    latest_year = econ.select(F.max("year")).scalar()
    latest = econ.where(F.col("year") == latest_year)
    city_map = dimension(spark, cities, "city string, country_code string")
    base = city_map.join(latest, "country_code")
    days = weather_daily.select("city", F.year("date").cast("int").alias("year"),
                                "avg_temperature_c", "total_precipitation_mm")
    out = base.join(days, ["city", "year"], "left")
    return out.select("city", "country_code", "year", *INDICATOR_NAMES,
                      "avg_temperature_c", "total_precipitation_mm")


# (measure, statistics dataset, keys before the country, form of its periods)
OFFICIAL_SERIES = (("population", "demo_pjan", "A,NR,TOTAL,T,", r"^\d{4}$"),
                   ("inflation_pct", "prc_hicp_manr", "M,RCH_A,CP00,", r"^\d{4}-(0[1-9]|1[0-2])$"))


def official_figures_check(econ: DataFrame, statistics: DataFrame) -> DataFrame:
    """Population and inflation per country and year from both sources, and how far they lie apart.

    Monthly statistics count with their mean over the year. A figure that only one source has stays, without a difference.
    """
    measure, country = F.lit(None), F.lit(None)
    for name, dataset, keys, period in OFFICIAL_SERIES:
        own = (F.col("dataset") == dataset) & F.col("keys").startswith(keys) & F.col("time").rlike(period)
        measure = F.when(own, name).otherwise(measure)
        country = F.when(own, F.substring("keys", len(keys) + 1, 2**31 - 1)).otherwise(country)
    found = statistics.where(F.col("value").isNotNull()).select(
        country.alias("country_code"), F.substring("time", 1, 4).try_cast("int").alias("year"), measure.alias("measure"), "value")
    yearly = found.where(F.length("country_code") == 2).groupBy("country_code", "year", "measure").agg(
        exact_avg("value").alias("statistics_value"))
    reported = econ.unpivot(["country_code", "year"], [m for m, *_ in OFFICIAL_SERIES], "measure", "indicator_value")
    return reported.where(F.col("indicator_value").isNotNull()).join(yearly, ["country_code", "year", "measure"], "full").select(
        "country_code", "year", "measure", "indicator_value", "statistics_value",
        (F.col("indicator_value") - F.col("statistics_value")).alias("difference"))


def indicator_gap_fill(econ: DataFrame, measures: Sequence[str] = INDICATOR_NAMES) -> DataFrame:
    """Every country's measures without gaps: ``country_code, measure, year, value, source``.

    A series runs from its first reported year to the last year of any country. Between two reported years values lie on the straight
    line (``interpolated``), after the last one it is repeated (``carried``).
    """
    long = econ.select("country_code", "year", F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))))
    series = Window.partitionBy("country_code", "measure").orderBy("year")
    following = F.lead(F.struct("year", "value")).over(series)
    reported = long.where("value is not null").select("*", following["year"].alias("next_year"), following["value"].alias("next_value"))
    last = econ.select(F.max("year")).scalar()
    years = reported.select("*", F.explode(F.sequence("year", F.coalesce(F.col("next_year") - 1, last))).alias("at"))
    step = (F.col("next_value") - F.col("value")) * (F.col("at") - F.col("year")) / (F.col("next_year") - F.col("year"))
    is_reported, between = F.col("at") == F.col("year"), F.col("next_year").isNotNull()
    return years.select("country_code", "measure", F.col("at").cast("int").alias("year"),
                        F.when(is_reported | ~between, F.col("value")).otherwise(F.col("value") + step).alias("value"),
                        F.when(is_reported, "reported").when(between, "interpolated").otherwise("carried").alias("source"))
