from datetime import date

from pyspark.sql import functions as F

from strata.jobs import loads
from strata.plans.sales import silver_sales
from strata.sources.csv_drop import SALES_NAMES, SALES_SCHEMA
from strata.tables import PartitionedTarget
from strata.workload import Workload


def bag(df):
    return sorted((tuple(r) for r in df.select(*[c for c in SALES_NAMES if c != "_ingested_at"]).collect()), key=repr)


def target(spark, tmp_path, name):
    return PartitionedTarget(name, str(tmp_path / name), SALES_SCHEMA, "sale_month")


def test_bronze_sales_audits(spark, data_dir):
    audits = {r.rule: r for r in loads.bronze_sales_load(spark, str(data_dir / "sf0.01")).collect()}
    assert set(audits) == {"not_null", "unique_combination"}
    assert all(r.passed == (r.violations == 0) for r in audits.values())


def test_ingest_rerun_takes_nothing_twice(spark, tmp_path, data_dir):
    from strata.ingest import DropStore, ingested_rows, run_drop_ingest
    w = Workload(spark, str(data_dir / "sf0.001"))
    store = DropStore(str(tmp_path / "drops"))
    files = w.tables.drop_files
    middle = files.select(F.percentile_approx("dropped_at", 0.5)).collect()[0][0]
    first = files.where(F.col("dropped_at") <= F.lit(middle))
    run_drop_ingest(spark, first, w.tables.drop_lines, store)
    run_drop_ingest(spark, files, w.tables.drop_lines, store)
    run_drop_ingest(spark, files, w.tables.drop_lines, store)
    got = ingested_rows(spark, store)
    assert got.count() > 0
    # Every ingested row belongs to exactly one taken name; names never repeat across runs.
    ledger = spark.read.parquet(store.ledger)
    assert ledger.count() == ledger.select("file_name").distinct().count()


def test_silver_keeps_unknown_currency_rows(spark):
    # Sales rows made up for the test.
    rows = spark.createDataFrame(
        [(date(2024, 3, 1), "SE", "Stockholm", "Food", "bread", 2, 30.0, "SEK", "f.csv", None),
         (date(2024, 3, 1), "CZ", "Prague", None, "lamp", 1, 750.0, "CZK", "f.csv", None)], SALES_SCHEMA)
    got = {r.city: r for r in silver_sales(rows).collect()}
    assert got["Stockholm"].revenue_eur == 0.0 and got["Prague"].revenue_eur == 30.0
    assert got["Prague"].product_category == "Unknown"


def test_replayed_batch_overwrites_its_own_output(spark, tmp_path, data_dir):
    from datetime import datetime, timezone

    from strata.ingest import DropStore, ingest_batch, ingested_rows
    w = Workload(spark, str(data_dir / "sf0.001"))
    store = DropStore(str(tmp_path / "drops"))
    files, lines = w.tables.drop_files, w.tables.drop_lines
    middle = files.select(F.percentile_approx("dropped_at", 0.5)).collect()[0][0]
    early, late = files.where(F.col("dropped_at") <= F.lit(middle)), files.where(F.col("dropped_at") > F.lit(middle))
    t0 = datetime(2027, 1, 1, tzinfo=timezone.utc)
    ingest_batch(spark, early, lines, store, 0, t0, partitions=("batch_id",))
    ingest_batch(spark, late, lines, store, 1, t0, partitions=("batch_id",))
    once = bag(ingested_rows(spark, store))
    ingest_batch(spark, late, lines, store, 1, t0, partitions=("batch_id",))
    assert bag(ingested_rows(spark, store)) == once
    ledger = spark.read.parquet(store.ledger)
    assert ledger.count() == ledger.select("file_name").distinct().count()
