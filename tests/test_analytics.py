from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from strata.plans import classify, economy, forecast, sales
from strata.workload import Workload


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return Workload(spark, str(data_dir / "sf0.01")).silver_sales


def test_approx_distinct_products_within_bounds(silver):
    exact = {r.city: r.n for r in silver.groupBy("city").agg(F.count_distinct("product_name").alias("n")).collect()}
    got = {r.city: r.products for r in sales.approx_distinct_products(silver).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        if n < 100:
            assert got[city] == n
        else:
            assert abs(got[city] - n) <= 0.05 * n


def test_price_quantiles_within_rank_error(silver):
    prices = defaultdict(list)
    for r in silver.select("currency", "unit_price").collect():
        prices[r.currency].append(r.unit_price)
    for r in sales.approx_price_quantiles(silver).collect():
        values = sorted(prices[r.currency])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_classifier_agrees_with_majority_label(silver):
    labelled = silver.where(F.col("product_category") != "Unknown").select("product_name", "product_category")
    counts = defaultdict(Counter)
    for r in labelled.collect():
        counts[r.product_name][r.product_category] += 1
    got = {r.product_name: r.predicted_category for r in classify.fill_categories(silver).collect()}
    assert got
    labels = {c for cs in counts.values() for c in cs}
    assert set(got.values()) <= labels
    seen = [n for n in got if n in counts]
    hits = sum(got[n] == counts[n].most_common(1)[0][0] for n in seen)
    assert hits >= 0.9 * len(seen)


def test_classifier_generalises_to_held_out_names(spark, silver):
    names = [r.product_name for r in silver.select("product_name").distinct().orderBy("product_name").collect()]
    held_out = set(names[::5])
    masked = silver.withColumn("product_category", F.when(F.col("product_name").isin(*held_out), "Unknown")
                               .otherwise(F.col("product_category")))
    truth = {}
    for r in silver.where(F.col("product_name").isin(*held_out) & (F.col("product_category") != "Unknown")) \
            .groupBy("product_name", "product_category").count().collect():
        if r["count"] > truth.get(r.product_name, ("", 0))[1]:
            truth[r.product_name] = (r.product_category, r["count"])
    got = {r.product_name: r.predicted_category for r in classify.fill_categories(masked).collect()}
    scored = [n for n in truth if n in got]
    accuracy = sum(got[n] == truth[n][0] for n in scored) / len(scored)
    assert accuracy >= 0.8


def test_forecast_matches_weekday_means(spark):
    # Daily revenue made up for the test: ten weeks with a weekday pattern and no Sunday sales.
    days = [(date(2024, 1, 1) + timedelta(d),) for d in range(70)]
    daily = spark.createDataFrame(
        [("Prague", "CZ", d, float(d.weekday() + 1) * 10, 1) for (d,) in days if d.weekday() != 6],
        "city string, country_code string, sale_date date, revenue_eur double, lines bigint")
    got = forecast.daily_revenue_forecast(daily).collect()
    assert len(got) == 28
    last = max(d for (d,) in days if d.weekday() != 6)
    for r in got:
        assert last < r.forecast_date <= last + timedelta(28)
        expected = 0.0 if r.forecast_date.weekday() == 6 else (r.forecast_date.weekday() + 1) * 10.0
        assert abs(r.forecast_revenue_eur - expected) < 1e-9


def test_population_trend_is_least_squares(spark):
    # Populations made up for the test.
    rows = spark.createDataFrame([("CZ", 2020, 10.0), ("CZ", 2021, 12.0), ("CZ", 2022, 15.0), ("AT", 2022, 5.0)],
                                 "country_code string, year int, population double")
    got = economy.population_trend_forecast(rows).collect()
    assert [(r.country_code, r.years, r.forecast_year) for r in got] == [("CZ", 3, 2023)]
    assert abs(got[0].slope - 2.5) < 1e-9 and abs(got[0].forecast_population - (37.0 / 3 + 5.0)) < 1e-6
