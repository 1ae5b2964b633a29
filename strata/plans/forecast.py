"""Daily revenue forecast per city.

Seasonal-naive by weekday: the forecast for a future day is the city's mean
revenue on that weekday over the last ``history_weeks`` weeks before the last
sale date, counting days without sales as zero. It is one aggregation over the
recent window, and the future calendar is generated per city with
``sequence``, so no join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import materialize


def daily_revenue_forecast(daily: DataFrame, horizon_days: int = 28, history_weeks: int = 8) -> DataFrame:
    """``city, country_code, forecast_date, weekday, forecast_revenue_eur, basis_days`` for each city.

    ``daily`` has one row per (city, country_code, sale_date) with ``revenue_eur``.
    """
    # One row per city and day: small, and read three times below, so it is computed once.
    keyed = materialize(daily.where(F.col("city").isNotNull() & F.col("country_code").isNotNull()
                                    & F.col("sale_date").isNotNull()))
    last = keyed.select(F.max("sale_date")).scalar()
    first = F.date_sub(last, 7 * history_weeks - 1)
    recent = keyed.where(F.col("sale_date").between(first, last))
    means = recent.groupBy("city", "country_code", F.dayofweek("sale_date").alias("weekday")).agg(
        (F.sum("revenue_eur") / F.lit(float(history_weeks))).alias("forecast_revenue_eur"),
        F.count(F.lit(1)).alias("basis_days"))
    cities = keyed.select("city", "country_code").distinct()
    future = cities.select("city", "country_code",
                           F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days)))
                           .alias("forecast_date"))
    future = future.withColumn("weekday", F.dayofweek("forecast_date"))
    out = future.join(means, ["city", "country_code", "weekday"], "left")
    return out.select("city", "country_code", "forecast_date", "weekday",
                      F.coalesce("forecast_revenue_eur", F.lit(0.0)).alias("forecast_revenue_eur"),
                      F.coalesce("basis_days", F.lit(0)).cast("bigint").alias("basis_days"))
