"""Batchwise bronze tables, catalog tables and repaired sales lines, on made-up rows worked out by hand."""

from datetime import date, datetime

import pytest
from landed import landing
from strata.jobs import loads, sales

SCHEMA = "day date, item string, n int"


HEADER = "sale_date,country_code,city,product_category,product_name,quantity,unit_price,currency"
FILES = "drop_id long, file_name string, dropped_at timestamp, size_bytes long"
LINES = "drop_id long, line_no int, line string"


def test_each_writing_error_is_repaired(spark, tmp_path):
    lines = [HEADER, "03.02.2024,CZ,Prague,Food,bread,1,25.0,CZK", '2024-02-03,CZ,PRAGUE ,Food,bread,1,"-25,50", czk', "2024-02-03,CZ,Prague,Food,bread,1,1,CZK",
             "2024-02-03,CZ,brno,Food,bread,1,1,CZK", "2024-02-03,CZ,Brno,Food,bread,1,1,CZK", "2024-02-03,CZ, ,Food,bread,1,1,", "31.02.2024,CZ,BRNO,Food,bread,1,1,CZK",
             "2024-02-03,CZ,BRNO,Food,bread,two,1,CZK", "2024-02-03,CZ,BRNO,Food", '3.2.2024,CZ,BRNO,Food,bread,1,1,CZK', '2024-02-03,CZ,Brno,Food,bread,1,"1,2,3",CZK']
    src = landing(spark, tmp_path, drop_files=([(1, "a.csv", datetime(2024, 3, 1), 9)], FILES),
                  drop_lines=([(1, i, line) for i, line in enumerate(lines, 1)], LINES))
    found = {r.line_no: (str(r.sale_date), r.city, r.unit_price, r.currency, r.repairs) for r in sales.sales_repair(spark, src).collect()}
    assert found == {2: ("2024-02-03", "Prague", 25.0, "CZK", ["sale_date"]), 3: ("2024-02-03", "Prague", -25.5, "CZK", ["city", "unit_price", "currency"]),
                     4: ("2024-02-03", "Prague", 1.0, "CZK", []), 5: ("2024-02-03", "Brno", 1.0, "CZK", ["city"]), 6: ("2024-02-03", "Brno", 1.0, "CZK", []),
                     7: ("2024-02-03", None, 1.0, None, ["city"])}


def test_batches_hold_the_ingested_rows(spark, data_dir, tmp_path):
    src = str(data_dir / "sf0.001")
    found = loads.bronze_catch_up(spark, src, target=str(tmp_path))
    rows = found.collect()
    assert len({(r.dataset, r.batch_start) for r in rows}) == len(rows) == 209 + 1461
    assert all(r.row_count == 0 for r in rows if not r.passed)
    assert sum(r.row_count for r in rows) > 0
