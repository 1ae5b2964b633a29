"""Physical plan properties that keep the jobs scalable."""

import pytest

from strata.jobs import economy, sales
from strata.streaming.drops import arriving_lines
from strata.workload import Workload


@pytest.fixture(scope="module")
def src(data_dir):
    return str(data_dir / "sf0.001")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_line_filters_reach_the_scan(spark, src):
    p = plan(sales.silver_sales(spark, src))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)" in p
    assert "PushedFilters: [IsNotNull(line_no), EqualTo(line_no,1)" in p


def test_sales_plans_stay_in_the_jvm(spark, src):
    for df in (sales.silver_sales(spark, src), sales.gold_sales_analytics(spark, src),
               sales.sales_country_rollup(spark, src)):
        p = plan(df)
        assert "Python" not in p and "ArrowEval" not in p and "BatchEval" not in p


def test_dimensions_and_header_table_are_broadcast(spark, src):
    p = plan(Workload(spark, src).silver_sales)
    assert p.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in p


def test_tokeniser_runs_once_per_line(spark, src):
    p = optimized(Workload(spark, src).silver_sales)
    assert p.count("regexp_extract_all") == 1


def test_score_scale_is_a_scalar_subquery(spark, src):
    p = plan(economy.gold_development_score(spark, src))
    assert "Subquery" in p
    assert "Window" not in p


def test_top_products_limit_each_group_before_the_shuffle(spark, src):
    p = plan(sales.top_products(spark, src))
    assert "WindowGroupLimit" in p


def test_arriving_lines_are_joined_with_broadcast_files(spark):
    files = spark.createDataFrame([(1, "a.csv", None), (2, "empty.csv", None), (None, "b.csv", None)],
                                  "drop_id long, file_name string, dropped_at timestamp")
    lines = spark.createDataFrame([(1, 1, "x"), (1, 2, "y"), (1, 2, "y"), (3, 1, "z"), (None, 1, "z")], "drop_id long, line_no int, line string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        arrived = arriving_lines(files, lines)
        assert "BroadcastHashJoin" in plan(arrived)
        rows = sorted(arrived.select("file_name", "line_no", "line").collect(), key=str)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [tuple(r) for r in rows] == [("a.csv", 1, "x"), ("a.csv", 2, "y"), ("a.csv", 2, "y"), ("b.csv", None, None), ("empty.csv", None, None)]
