from datetime import datetime, timezone

from landed import landing

from strata.jobs import sales as sales_jobs
from strata.jobs import loads

FILES = "drop_id bigint, file_name string, dropped_at timestamp, size_bytes bigint"
LINES = "drop_id bigint, line_no int, line string"
HEADER = "sale_date,country_code,city,product_category,product_name,quantity,unit_price,currency"


def ts(day):
    return datetime(2024, 3, day, tzinfo=timezone.utc)


def drops(spark, tmp_path):
    # Files and lines made up for the test: reordered header with a byte-order mark, an empty file,
    # a header missing a column, a repeated name, an upper-case suffix and odd data lines.
    files = [
        (1, "a.csv", ts(1), 10), (2, "b.csv", ts(2), 10), (3, "empty.csv", ts(3), 0),
        (4, "nocur.csv", ts(4), 10), (5, "a.csv", ts(5), 10), (6, "c.CSV", ts(6), 10), (7, "z.csv", ts(7), 10),
    ]
    lines = [
        (1, 1, HEADER),
        (1, 2, '2024-03-01,CZ,Prague,Food,"Bread, rye",10,25.0,CZK'),
        (1, 3, '2024-03-01,CZ,Prague,Food,"Bread, rye",10,25.0,CZK'),
        (1, 4, '2024-03-02,CZ,Prague,,"The ""best"" lamp",1,750.0,CZK'),
        (1, 5, '16.03.2024,CZ,Prague,Food,milk,1,2.0,CZK'),
        (1, 6, '2024-03-03,CZ,Prague,Food,milk,two,2.0,CZK'),
        (1, 7, '2024-03-03,CZ,Prague,Food,milk,1,"2,50",CZK'),
        (1, 8, '2024-03-03,CZ,Prague,Food,milk,1'),
        (1, 9, '2024-03-04,,Prague ,Food,milk,-1,0.00,czk'),
        (2, 1, "\ufeff  unit_price ,currency,store_id,sale_date,country_code,city,product_category,product_name,quantity"),
        (2, 2, "3.5,EUR,S1,2024-03-05,AT,Vienna,Toys,ball,2"),
        (4, 1, "sale_date,country_code,city,product_category,product_name,quantity,unit_price"),
        (4, 2, "2024-03-06,SE,Stockholm,Food,bread,2,30.0"),
        (5, 1, HEADER), (5, 2, "2024-03-09,CZ,Prague,Food,other,1,1.0,CZK"),
        (6, 1, HEADER), (6, 2, "2024-03-09,FI,Helsinki,Food,x,1,1.0,EUR"),
        (7, 1, "SALE_DATE,COUNTRY_CODE,CITY,PRODUCT_CATEGORY,PRODUCT_NAME,QUANTITY,UNIT_PRICE,CURRENCY"),
    ]
    return landing(spark, tmp_path, drop_files=(files, FILES), drop_lines=(lines, LINES))


def test_header_check(spark, tmp_path):
    src = drops(spark, tmp_path)
    rows = {r.file_name: r for r in sales_jobs.csv_header_check(spark, src).collect()}
    assert set(rows) == {"a.csv", "b.csv", "empty.csv", "nocur.csv", "z.csv"}
    assert rows["a.csv"].drop_id == 1 and rows["a.csv"].ok
    assert rows["b.csv"].ok and rows["b.csv"].header[0] == "unit_price"
    assert rows["empty.csv"].header == [] and not rows["empty.csv"].ok and len(rows["empty.csv"].missing) == 8
    assert rows["nocur.csv"].missing == ["currency"] and not rows["nocur.csv"].ok
    assert len(rows["z.csv"].missing) == 8


def test_parse_and_quarantine(spark, tmp_path):
    src = drops(spark, tmp_path)
    quarantine = {r.line_no: r.reason for r in sales_jobs.sales_quarantine(spark, src).collect() if r.drop_id == 1}
    assert quarantine == {5: "bad_date", 6: "bad_quantity", 7: "bad_price", 8: "field_count"}
    rows = sales_jobs.silver_sales(spark, src).collect()
    names = sorted(r.product_name for r in rows)
    assert names == ["Bread, rye", "Bread, rye", "The \"best\" lamp", "ball"]
    lamp = [r for r in rows if r.product_name.startswith("The")][0]
    assert lamp.product_category == "Unknown" and abs(lamp.revenue_eur - 30.0) < 1e-9
    ball = [r for r in rows if r.product_name == "ball"][0]
    assert (ball.city, ball.quantity, ball.unit_price, ball.revenue_eur) == ("Vienna", 2, 3.5, 7.0)


def test_dirty_rows_kept_verbatim(spark, tmp_path):
    src = drops(spark, tmp_path)
    nulls = sales_jobs.dq_sales_nulls(spark, src).collect()
    assert [(r.country_code, r.city, r.currency) for r in nulls] == [(None, "Prague ", "czk")]


def test_ledger_and_ingest(spark, tmp_path):
    src = drops(spark, tmp_path)
    ledger = {r.file_name: r for r in loads.csv_drop_ledger(spark, src).collect()}
    assert ledger["a.csv"].status == "loaded" and ledger["a.csv"].row_count == 4 and ledger["a.csv"].quarantined == 4
    assert ledger["empty.csv"].reason == "empty file"
    assert ledger["nocur.csv"].reason == "missing columns" and ledger["nocur.csv"].row_count == 0
    assert "c.CSV" not in ledger
    ingested = loads.csv_drop_ingest(spark, src)
    assert ingested.count() == 5
    assert ingested.where("_filename = 'a.csv' AND product_name = 'other'").count() == 0
