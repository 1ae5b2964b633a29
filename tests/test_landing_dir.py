from strata.ingest import DropStore, ingested_rows, read_ledger, run_drop_ingest
from strata.sources.landing_dir import read_landing_dir

HEADER = "sale_date,country_code,city,product_category,product_name,quantity,unit_price,currency"


def test_directory_reads_into_the_same_ingest(spark, tmp_path):
    # Sales files made up for the test: CRLF endings, a byte-order mark, reordered columns and a note.
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_bytes(
        (HEADER + "\r\n2024-03-01,CZ,Prague,Food,bread,10,25.0,CZK\r\n2024-03-02,CZ,Prague,Food,milk,1,2.0,CZK\r\n")
        .encode())
    (landing / "b.csv").write_text(
        "\ufeffcurrency,unit_price,quantity,product_name,product_category,city,country_code,sale_date\n"
        "EUR,3.5,2,ball,Toys,Vienna,AT,2024-03-05\n", encoding="utf-8")
    (landing / "notes.txt").write_text("not sales\n")
    files, lines = read_landing_dir(spark, str(landing))
    assert sorted(r.file_name for r in files.collect()) == ["a.csv", "b.csv", "notes.txt"]
    a_lines = [r.line for r in lines.join(files.where("file_name = 'a.csv'"), "drop_id").orderBy("line_no").collect()]
    assert a_lines == [HEADER, "2024-03-01,CZ,Prague,Food,bread,10,25.0,CZK", "2024-03-02,CZ,Prague,Food,milk,1,2.0,CZK"]
    store = DropStore(str(tmp_path / "store"))
    run_drop_ingest(spark, files, lines, store)
    rows = sorted((r.city, r.product_name, r.quantity, r.unit_price) for r in ingested_rows(spark, store).collect())
    assert rows == [("Prague", "bread", 10, 25.0), ("Prague", "milk", 1, 2.0), ("Vienna", "ball", 2, 3.5)]
    assert sorted(r.file_name for r in read_ledger(spark, store).collect()) == ["a.csv", "b.csv"]
