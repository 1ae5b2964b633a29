"""Sales files that arrive again with other content, on made-up rows worked out by hand."""

from datetime import datetime, timezone

import pytest

from strata.corrections import CorrectedSales, correction_report, merge_arrivals

HEADER = "sale_date,country_code,city,product_category,product_name,quantity,unit_price,currency"
BREAD, MILK, CAKE = (f"2024-02-03,DE,Berlin,Food,{item},2,{price},EUR" for item, price in (("bread", 1.5), ("milk", 1), ("cake", 10)))
NO_CITY = "2024-02-03,DE,,Food,bread,0,1,EUR"
ARRIVALS = [  # drop_id, file_name, day of arrival, lines
    (1, "a.csv", 1, [HEADER, BREAD, BREAD, MILK, NO_CITY]),
    (2, "a.csv", 2, ["sale_date,city", "2024-02-03,Berlin"]),  # rejected: changes nothing
    (9, "a.csv", 3, [HEADER, BREAD, CAKE, NO_CITY, "yesterday,DE,Berlin,Food,bread,1,1,EUR"]),
    (3, "emptied.csv", 1, [HEADER, MILK]),
    (4, "emptied.csv", 2, [HEADER]),
    (5, "late start.csv", 1, []),
    (6, "late start.csv", 2, [HEADER, MILK]),
    (7, "never.csv", 1, []),
    (8, "never.csv", 1, ["no header"]),
    (10, "once.csv", 1, [HEADER, CAKE]),
    (11, "a.CSV", 1, [HEADER, CAKE]),  # not a sales file
]
EXPECTED = {
    ("a.csv", 3, 9, 1, 2, 2, 8.0, 23.0), ("emptied.csv", 2, 4, 0, 1, 0, 2.0, 0.0), ("late start.csv", 2, 6, 1, 0, 0, 0.0, 2.0), ("never.csv", 2, None, 0, 0, 0, 0.0, 0.0)}
NOW = datetime(2024, 6, 1, tzinfo=timezone.utc)


@pytest.fixture
def merge(spark, tmp_path):
    table = CorrectedSales(str(tmp_path / "sales"))

    def run(arrivals):
        files = spark.createDataFrame([(i, name, datetime(2024, 3, day)) for i, name, day, _ in arrivals], "drop_id long, file_name string, dropped_at timestamp")
        lines = spark.createDataFrame([(i, n, line) for i, _, _, text in arrivals for n, line in enumerate(text, 1)], "drop_id long, line_no int, line string")
        return merge_arrivals(spark, table, files, lines, NOW)

    return table, run


def sold(spark, table):
    return sorted((r["_filename"], r.product_name, r.quantity) for r in table.read(spark).collect())


AT_THE_END = [("a.csv", "bread", 0), ("a.csv", "bread", 2), ("a.csv", "cake", 2), ("late start.csv", "milk", 2), ("once.csv", "cake", 2)]


def test_the_newest_accepted_arrival_replaces_its_file(spark, merge):
    table, run = merge
    assert run(ARRIVALS) == 10
    assert {tuple(r) for r in correction_report(spark, table).collect()} == EXPECTED
    assert sold(spark, table) == AT_THE_END
    assert [(r.drop_id, r.line_no, r.reason) for r in table.quarantine(spark).collect()] == [(9, 5, "bad_date")]


def test_runs_in_any_order_end_alike_and_a_rerun_changes_nothing(spark, merge):
    table, run = merge
    assert run([a for a in ARRIVALS if a[2] != 1]) == 4
    assert run(ARRIVALS) == 6
    before = table.arrivals(spark).count()
    assert run(ARRIVALS) == 0 and table.arrivals(spark).count() == before == 10
    assert {tuple(r) for r in correction_report(spark, table).collect()} == EXPECTED
    assert sold(spark, table) == AT_THE_END


def test_without_files_the_table_is_empty(spark, merge):
    table, run = merge
    assert table.read(spark).isEmpty() and correction_report(spark, table).isEmpty()
