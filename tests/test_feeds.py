import json
from datetime import datetime, timezone

from landed import landing

from strata.jobs import economy, weather

PAGES = ("response_id bigint, run_id bigint, country_code string, indicator string, page int, status int, "
         "fetched_at timestamp, body string")
CALLS = ("call_id bigint, city string, latitude double, longitude double, requested_at timestamp, status int, "
         "body string")


def t(month, day=1, hour=0):
    return datetime(2024, month, day, hour, tzinfo=timezone.utc)


def page(items):
    return json.dumps([{"page": 1}, items])


def test_indicator_runs_and_snapshots(spark, tmp_path):
    # Responses made up for the test: run 1 is clean, run 2 has a failed request, run 3 revises a value.
    rows = [
        (1, 1, "CZ", "SP.POP.TOTL", 1, 200, t(1), page([{"date": "2022", "value": 1500.0},
                                                          {"date": "2021", "value": None},
                                                          {"date": "2020", "value": 0}])),
        (2, 1, "CZ", "XX.UNKNOWN", 1, 200, t(1), page([{"date": "2022", "value": 7}])),
        (3, 1, "AT", "NY.GDP.MKTP.CD", 1, 200, t(1), json.dumps([{"message": "no data"}])),
        (4, 1, "AT", "SP.POP.TOTL", 1, 200, t(1), json.dumps([{"page": 1}, None])),
        (5, 2, "CZ", "SP.POP.TOTL", 1, 200, t(2), page([{"date": "2022", "value": 9.0}])),
        (6, 2, "DE", "SP.POP.TOTL", 1, 503, t(2), "<html>busy</html>"),
        (7, 3, "CZ", "SP.POP.TOTL", 1, 200, t(3), page([{"date": "2022", "value": 1600.0}])),
    ]
    src = landing(spark, tmp_path, indicator_pages=(rows, PAGES), weather_calls=([], CALLS))
    ingested = economy.indicator_rows(spark, src).collect()
    assert sorted((r.response_id, r.year, r.value) for r in ingested) == [
        (1, 2020, 0.0), (1, 2022, 1500.0), (2, 2022, 7.0), (7, 2022, 1600.0)]
    assert {r.indicator_name for r in ingested if r.response_id == 2} == {None}
    latest = economy.latest_indicator_snapshot(spark, src).collect()
    assert sorted(r.response_id for r in latest) == [2, 7]
    revisions = economy.indicator_revisions(spark, src).collect()
    assert [(r.old_value, r.new_value) for r in revisions] == [(1500.0, 1600.0)]
    triage = {r.id: r.outcome for r in economy.response_triage(spark, src).where("feed = 'worldbank'").collect()}
    assert triage == {1: "ok", 2: "ok", 3: "no_items", 4: "no_items", 5: "ok", 6: "bad_status", 7: "ok"}
    missing = economy.missing_indicator_requests(spark, src)
    assert missing.where("run_id = 1").count() == 115 - 3
    assert missing.where("run_id = 2 AND country_code = 'DE'").count() == 5


def econ_rows():
    # A hand-worked indicator case made up for the test: one row per filled cell.
    cells = [
        ("CZ", 2019, "population", 1000.0), ("CZ", 2020, "gdp_usd", 20000000.0), ("CZ", 2020, "population", 2000.0),
        ("CZ", 2020, "inflation_pct", 4.0), ("CZ", 2020, "unemployment_pct", 2.0),
        ("CZ", 2022, "gdp_usd", 50000000.0), ("CZ", 2022, "population", 2500.0), ("CZ", 2022, "inflation_pct", -2.0),
        ("AT", 2022, "gdp_usd", 9000000.0), ("AT", 2022, "population", 0.0), ("AT", 2022, "inflation_pct", 120.0),
        ("AT", 2022, "unemployment_pct", 60.0), ("DE", 2019, "gdp_usd", -1.0),
    ]
    return cells


def test_economic_gold(spark):
    from strata.plans import economy as plans
    rows = spark.createDataFrame(econ_rows(), "country_code string, year int, indicator_name string, value double")
    econ = plans.silver_economic_indicators(rows)
    cost = plans.gold_cost_of_living(econ)
    got = {(r.country_code, r.year): r for r in plans.gold_development_score(cost).collect()}
    assert got[("CZ", 2020)].gdp_per_capita == 10000.0 and got[("CZ", 2020)].development_score == 73.5
    assert got[("CZ", 2022)].development_score == 75.5
    assert got[("AT", 2022)].gdp_per_capita is None and got[("AT", 2022)].development_score is None
    growth = [(r.country_code, r.year, r.growth_pct) for r in plans.gold_population_growth(econ).collect()]
    assert growth == [("AT", 2022, None), ("CZ", 2019, None), ("CZ", 2020, 100.0), ("CZ", 2022, 25.0)]


def test_weather_decode(spark, tmp_path):
    # Weather responses made up for the test, covering absent and null times and unusable calls.
    def body(cur):
        return json.dumps({"current": cur})
    calls = [
        (1, "Prague", 50.0, 14.4, t(6, 1, 9), 200, body({"time": "2024-06-01T02:00", "temperature_2m": 10,
                                                        "relative_humidity_2m": 80, "precipitation": 0.5,
                                                        "wind_speed_10m": 5})),
        (2, "Prague", 50.0, 14.4, t(6, 1, 12), 200, body({"time": "2024-06-01T14:00", "temperature_2m": 20,
                                                         "relative_humidity_2m": 60, "wind_speed_10m": 15})),
        (3, "Prague", 50.0, 14.4, t(6, 2, 1), 200, body({"time": None, "temperature_2m": 51})),
        (4, "Brussels", 50.8, 4.3, t(6, 3, 7), 200, body({"temperature_2m": -50})),
        (5, "Lora", 1.0, 1.0, t(6, 3, 7), 500, "error"),
        (6, "Lora", 1.0, 1.0, t(6, 3, 7), 200, '{"current": {"time": "2024-'),
        (7, "Lora", 1.0, 1.0, t(6, 3, 7), 200, json.dumps({"other": 1})),
    ]
    src = landing(spark, tmp_path, weather_calls=(calls, CALLS))
    readings = {r.call_id: r for r in weather.weather_ingest(spark, src).collect()}
    assert set(readings) == {1, 2, 3, 4, 7}
    assert readings[3].timestamp is None
    assert readings[7].timestamp == datetime(2024, 6, 3, 7) and readings[7].temperature_c is None
    assert readings[4].timestamp == datetime(2024, 6, 3, 7) and readings[4].country == "BE"
    assert readings[2].precipitation_mm is None
    daily = {(r.city, r.date): r for r in weather.silver_weather_daily(spark, src).collect()}
    d1 = daily[("Prague", datetime(2024, 6, 1).date())]
    assert (d1.avg_temperature_c, d1.avg_humidity_pct, d1.total_precipitation_mm, d1.avg_wind_speed_kmh) == (
        15.0, 70.0, 0.5, 10.0)
    assert [r.call_id for r in weather.dq_weather_range(spark, src).collect()] == [3]
    reasons = {r.call_id: r.reason for r in weather.weather_quarantine(spark, src).collect()}
    assert reasons == {5: "bad_status", 6: "bad_body"}
