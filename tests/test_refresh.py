"""Lasting tables refreshed from newly landed data."""

from datetime import datetime, timezone

from strata.plans import economy, sales, transit
from strata.refresh import DATASETS, RefreshedTables, changed_rows, refresh
from strata.sources.tables import LANDED_SCHEMAS, LandedTables
from strata.workload import Workload

NOW = datetime(2026, 12, 31, tzinfo=timezone.utc)


def test_changes_are_found_by_key(spark):
    schema = "k string, v double, t string"
    before = spark.createDataFrame([("same", 1.0, None), (None, 2.0, "x"), ("gone", 1.0, "x"), ("near", 1.0, "x"), ("empty", 1.0, "x"), ("nan", float("nan"), "x")], schema)
    after = spark.createDataFrame([("same", 1.0, None), (None, 2.1, "x"), ("near", 1.0 + 1e-12, "x"), ("empty", None, "x"), ("nan", float("nan"), "x"), ("new", None, None)], schema)
    assert {tuple(r) for r in changed_rows(before, after, ["k"]).collect()} == {
        ("updated", None, 2.1, "x"), ("deleted", "gone", 1.0, "x"), ("updated", "empty", None, "x"), ("inserted", "new", None, None)}
    assert changed_rows(None, after, ["k"]).where("change = 'inserted'").count() == 6


def rebuilt(w: Workload):
    """Every table built at once from all data."""
    cost = economy.gold_cost_of_living(w.silver_economic_indicators)
    return {"silver_weather_daily": w.silver_weather_daily, "silver_economic_indicators": w.silver_economic_indicators, "gold_cost_of_living": cost,
            "gold_development_score": economy.gold_development_score(cost), "gold_population_growth": economy.gold_population_growth(w.silver_economic_indicators),
            "gold_sales_analytics": sales.gold_sales_analytics(w.sales_cube), "gold_transport_hubs": transit.gold_transport_hubs(w.silver_transport_stops)}


def test_two_runs_equal_a_rebuild_and_a_third_changes_nothing(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.001")
    tables = RefreshedTables(spark, str(tmp_path))
    landed = LandedTables(spark, src)
    assert refresh(tables, landed, NOW, datetime(2025, 9, 1, tzinfo=timezone.utc)) == 1
    assert refresh(tables, landed, NOW) == 2
    expected = rebuilt(Workload(spark, src))
    for d in DATASETS:
        found = tables.read(d.name)
        assert changed_rows(found, expected[d.name], d.keys).isEmpty(), d.name
        assert found.count() == expected[d.name].count(), d.name
    assert refresh(tables, landed, NOW) == 3
    last = tables.report().where("run = 3").collect()
    assert len(last) == len(DATASETS) and not any(r.inserted or r.updated or r.deleted for r in last)
    assert {r.dataset: r.row_count for r in last} == {r.dataset: r.row_count for r in tables.report().where("run = 2").collect()}


def test_a_load_that_fails_later_takes_back_its_rows(spark, tmp_path):
    def page(number, run, status, day, value):
        return (number, run, "DE", "SP.POP.TOTL", 1, status, datetime(2025, 1, day), f'[{{}}, [{{"date": "2021", "value": {value}}}]]')

    rows = {"indicator_pages": [page(1, 1, 200, 1, 80), page(2, 2, 200, 3, 90), page(3, 2, 500, 5, 0)]}
    for name, schema in LANDED_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{tmp_path}/landed/{name}.parquet")
    tables, landed = RefreshedTables(spark, f"{tmp_path}/tables"), LandedTables(spark, f"{tmp_path}/landed")
    found = []
    for before in (datetime(2025, 1, 2), datetime(2025, 1, 4), None):
        run = refresh(tables, landed, NOW, before)
        found.append(([r.population for r in tables.read("silver_economic_indicators").collect()],
                      [r.change for r in tables.changes("silver_economic_indicators", run).collect()]))
    assert found == [([80.0], ["inserted"]), ([90.0], ["updated"]), ([80.0], ["updated"])]
