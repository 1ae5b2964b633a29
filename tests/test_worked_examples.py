"""Small inputs whose results are worked out by hand. All rows are made up for the tests."""

from datetime import date, datetime, timezone

import pytest
from landed import landing

from strata.constants import INDICATOR_NAMES
from strata.jobs import loads, weather
from strata.plans import economy, sales
from strata.sources.csv_drop import SALES_SCHEMA
from strata.sources.stats import latest_stat_values, reshape_stat_lines

HEADER = "sale_date,country_code,city,product_category,product_name,quantity,unit_price,currency"
NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def cube_of(spark, lines):
    rows = [(date.fromisoformat(day), *rest, "a.csv", NOON) for day, *rest in lines]
    return sales.sales_cube(sales.silver_sales(spark.createDataFrame(rows, SALES_SCHEMA)))


@pytest.fixture(scope="module")
def cube(spark):
    return cube_of(spark, [
        ("2024-03-01", "CZ", "Prague", "Food", "bread", 10, 25.0, "CZK"),  # 10 euros
        ("2024-03-01", "CZ", "Prague", "Food", "milk", 5, 50.0, "CZK"),  # 10 euros
        ("2024-03-02", "CZ", "Prague", None, "ball", 2, 5.0, "EUR"),
        ("2024-03-02", "AT", "Vienna", "Toys", "ball", 1, 3.5, "EUR"),
        ("2024-03-02", "AT", "Vienna", "Toys", "ball", 0, 3.5, "EUR"),  # nothing sold
        ("2024-04-02", "AT", "Vienna", "Toys", "kite", 1, 7.0, "EUR"),
        ("2024-04-03", "AT", "Vienna", "Toys", "kite", 1, 9.0, "USD"),  # no rate: earns nothing, but the day counts
    ]).cache()


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def test_city_revenue(cube):
    assert sorted(rows_of(sales.city_revenue(cube))) == [("Prague", "CZ", 30.0, 2, 15.0), ("Vienna", "AT", 10.5, 3, 3.5)]


def test_category_share(cube):
    assert sorted(rows_of(sales.category_share(cube))) == [
        ("Prague", "Food", 20.0, 66.7), ("Prague", "Unknown", 10.0, 33.3), ("Vienna", "Toys", 10.5, 100.0)]


def test_top_products_with_ties_and_a_limit(cube):
    assert sorted(rows_of(sales.top_products(cube, 2))) == [
        ("Prague", 1, "ball", 10.0), ("Prague", 2, "bread", 10.0), ("Vienna", 1, "kite", 7.0), ("Vienna", 2, "ball", 3.5)]


def test_gold_sales_analytics(cube):
    prague, vienna = ("Prague", "CZ", 30.0, 2, 15.0), ("Vienna", "AT", 10.5, 3, 3.5)
    products = [("ball", 10.0), ("bread", 10.0), ("milk", 10.0)]
    assert rows_of(sales.gold_sales_analytics(cube)) == [
        *[(*prague, "Food", 20.0, 66.7, *p) for p in products], *[(*prague, "Unknown", 10.0, 33.3, *p) for p in products],
        (*vienna, "Toys", 10.5, 100.0, "kite", 7.0), (*vienna, "Toys", 10.5, 100.0, "ball", 3.5)]


def test_monthly_growth_and_rollup(cube):
    assert sorted(rows_of(sales.sales_monthly_growth(cube)), key=str) == [
        ("Prague", "CZ", date(2024, 3, 1), 30.0, None, None), ("Vienna", "AT", date(2024, 3, 1), 3.5, None, None),
        ("Vienna", "AT", date(2024, 4, 1), 7.0, 3.5, 100.0)]
    assert sorted(r for r in rows_of(sales.sales_country_rollup(cube)) if r[0] < 2) == [
        (0, None, None, None, 40.5, 6), (1, "AT", None, None, 10.5, 3), (1, "CZ", None, None, 30.0, 3)]


def test_huge_and_tiny_amounts_count(spark):
    cube = cube_of(spark, [("2024-03-01", "IT", "Rome", "Art", "statue", 1, 1e39, "EUR"), ("2024-03-01", "IT", "Rome", "Art", "card", 1, 1.0, "EUR"),
                           *[("2024-03-01", "FR", "Paris", "Art", "dot", 1, 4e-7, "EUR")] * 3])
    assert {r[0]: r[2] for r in rows_of(sales.city_revenue(cube))} == {"Rome": 1e39, "Paris": 1.2e-6}


def test_city_index_takes_the_latest_year(spark):
    names = ", ".join(f"{n} double" for n in INDICATOR_NAMES)
    values = tuple(float(i) for i in range(len(INDICATOR_NAMES)))
    econ = spark.createDataFrame([("CZ", 2022, *[0.0] * len(values)), ("CZ", 2023, *values), ("AT", 2023, *values)], f"country_code string, year int, {names}")
    days = spark.createDataFrame([("Prague", date(2023, 1, 1), 2.0, 0.5), ("Prague", date(2023, 1, 2), 3.0, 0.0), ("Prague", date(2022, 1, 1), 9.0, 9.0)],
                                 "city string, date date, avg_temperature_c double, total_precipitation_mm double")
    found = economy.gold_city_economic_index(econ, days, [("Prague", "CZ"), ("Vienna", "AT"), ("Rome", "IT")])
    assert sorted(rows_of(found), key=str) == [
        ("Prague", "CZ", 2023, *values, 2.0, 0.5), ("Prague", "CZ", 2023, *values, 3.0, 0.0), ("Vienna", "AT", 2023, *values, None, None)]


def test_newest_download_holds_the_current_statistics(spark):
    def download(fetch, day, lines):
        return [(fetch, datetime(2024, 1, day, tzinfo=timezone.utc), "prices", i + 1, line) for i, line in enumerate(lines)]

    lines = download(1, 1, ["unit,geo\\TIME\t2021 \t2022 ", "IDX,CZ\t1.5 \t2.5 p", "IDX,AT\t7 \t: "]) + download(
        2, 2, ["unit,geo\\TIME\t2022 ", "IDX,CZ\t2.75 "])
    rows = reshape_stat_lines(spark.createDataFrame(lines, "fetch_id bigint, fetched_at timestamp, dataset string, line_no int, line string"))
    current = latest_stat_values(rows).select("keys", "geo", "time", "value", "flag")
    assert sorted(rows_of(current)) == [("IDX,AT", "AT", "2021", 7.0, None), ("IDX,AT", "AT", "2022", None, None),
                                        ("IDX,CZ", "CZ", "2021", 1.5, None), ("IDX,CZ", "CZ", "2022", 2.75, None)]


def sales_drops(spark, folder, files):
    folder.mkdir()
    listing = [(i, datetime(2024, 5, i, tzinfo=timezone.utc), f"f{i}.csv", 1) for i in files]
    lines = [(i, n + 1, line) for i, rows in files.items() for n, line in enumerate([HEADER, *rows])]
    return landing(spark, folder, drop_files=(listing, "drop_id bigint, dropped_at timestamp, file_name string, size_bytes bigint"),
                   drop_lines=(lines, "drop_id bigint, line_no int, line string"))


def test_jobs_keep_their_tables_between_runs(spark, tmp_path):
    march, april = "2024-03-01,CZ,Prague,Food,bread,1,2.0,EUR", "2024-04-01,CZ,Prague,Food,bread,1,2.0,EUR"
    one = sales_drops(spark, tmp_path / "one", {1: [march]})
    both = sales_drops(spark, tmp_path / "both", {1: [march, march], 2: [april]})
    store = str(tmp_path / "ingest")
    assert loads.csv_drop_ingest(spark, one, store).count() == 1
    assert sorted(r["_filename"] for r in loads.csv_drop_ingest(spark, both, store).collect()) == ["f1.csv", "f2.csv"]  # f1 is taken already
    table = str(tmp_path / "bronze")
    loads.bronze_sales_load(spark, one, date(2024, 3, 1), date(2024, 3, 31), table)
    (name,) = [t.name for t in spark.catalog.listTables() if t.name.startswith("bronze_sales") and spark.sql(
        f"describe formatted {t.name}").where(f"data_type like '%{table}/table'").count()]
    spark.sql(f"drop table {name}")  # as in a new session; the files stay
    loads.bronze_sales_load(spark, both, date(2024, 4, 1), date(2024, 4, 30), table)
    assert sorted(r["sale_date"] for r in spark.table(name).collect()) == [date(2024, 3, 1), date(2024, 4, 1)]


def test_weather_ingest_stores_a_quarantine(spark, tmp_path):
    body = '{"current": {"time": "2024-05-01T10:00", "temperature_2m": 9.5}}'
    calls = [(1, NOON, "Prague", 50.0, 14.4, 200, body), (2, NOON, "Prague", 50.0, 14.4, 500, body), (3, NOON, "Prague", 50.0, 14.4, 200, "oops")]
    source = landing(spark, tmp_path, weather_calls=(calls, "call_id bigint, requested_at timestamp, city string, latitude double, longitude double, status int, body string"))
    target = str(tmp_path / "weather")
    for _ in range(2):  # a rerun replaces the day
        assert [(r["call_id"], r["temperature_c"]) for r in weather.weather_ingest(spark, source, target).collect()] == [(1, 9.5)]
    assert sorted(r["call_id"] for r in spark.read.parquet(f"{target}/quarantine").collect()) == [2, 3]
