"""Exactly-once ingest of dropped sales files.

A run takes every file name the ledger has not recorded, writes the loaded
rows as a snapshot partition (``ingest_date``, ``batch_id``) and the
quarantined lines beside them, and only then appends one ledger row per file.

Restarts: before any output, the run appends its (batch_id, run_ts) to a
batch log, and after all of it, the batch_id to a log of finished ones. A run
that finds the last batch unfinished resumes it with the same id and time, so its snapshot partition is simply
overwritten and nothing is lost or repeated. The same batch function serves
the file stream, whose own checkpoint supplies the batch id.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.sources import csv_drop
from strata.tables import read_optional

LEDGER_SCHEMA = ("file_name string, drop_id bigint, status string, reason string, row_count bigint, "
                 "quarantined bigint, batch_id bigint")
BATCH_LOG_SCHEMA = "batch_id bigint, run_ts timestamp"
SNAPSHOT_SCHEMA = f"{csv_drop.SALES_SCHEMA}, ingest_date date, batch_id bigint"


@dataclass(frozen=True)
class DropStore:
    """Where one landing area's ingest keeps its outputs (all under one shared folder)."""

    root: str

    @property
    def snapshot(self) -> str:
        return f"{self.root}/csv_sales"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/csv_sales_quarantine"

    @property
    def ledger(self) -> str:
        return f"{self.root}/csv_ledger"

    @property
    def batch_log(self) -> str:
        return f"{self.root}/csv_batches"

    @property
    def finished(self) -> str:
        return f"{self.root}/csv_batches_finished"


def read_ledger(spark: SparkSession, store: DropStore) -> DataFrame | None:
    return read_optional(spark, store.ledger, LEDGER_SCHEMA)


def settled_files(ledger: DataFrame | None) -> DataFrame | None:
    """Ledger rows of files that are never taken again; a failed one is."""
    return None if ledger is None else ledger.where(F.col("status") != "failed")


def ingest_batch(spark: SparkSession, files: DataFrame, lines: DataFrame, store: DropStore, batch_id: int,
                 run_ts: datetime, file_bound: int | None = None,
                 partitions: tuple[str, ...] = ("ingest_date", "batch_id"), failed: DataFrame | None = None) -> DataFrame:
    """Ingest the files of one batch; returns the batch's ledger rows (already written).

    Ledger rows of this batch or later ones are ignored, so replaying a batch
    takes the same files again and overwrites its own partitions. ``failed`` files
    (``file_name, drop_id, error``) could not be read; they are recorded only.
    """
    ledger = settled_files(read_ledger(spark, store))
    if ledger is not None:
        ledger = ledger.where(F.col("batch_id") < batch_id)
    # The batch's file list is staged as its own table, so the ledger write at
    # the end never reads the ledger it replaces a partition of.
    staged = f"{store.root}/_staging/taken/batch_id={batch_id}"
    csv_drop.taken_drops(files, ledger).write.mode("overwrite").parquet(staged)
    taken = spark.read.parquet(staged)
    # So are the checked headers: finding them takes a pass over all lines, and three steps need them.
    checked = csv_drop.check_headers(taken, lines, file_bound)
    staged = f"{store.root}/_staging/checked/batch_id={batch_id}"
    checked.write.mode("overwrite").parquet(staged)
    checked = spark.read.schema(checked.schema).parquet(staged)
    # Parsed lines are staged too: three outputs read them, whichever executors are lost meanwhile.
    parsed = csv_drop.parse_drop_lines(checked, lines, run_ts, file_bound)
    staged = f"{store.root}/_staging/parsed/batch_id={batch_id}"
    parsed.write.mode("overwrite").parquet(staged)
    parsed = spark.read.schema(parsed.schema).parquet(staged)
    loaded = csv_drop.loaded_rows(parsed).select(*csv_drop.SALES_NAMES).withColumn(
        "batch_id", F.lit(batch_id).cast("bigint"))
    # All rows of a batch belong to one partition, so each task writes what it reads: a shuffle would first bring them together.
    (loaded.withColumn("ingest_date", F.to_date(F.lit(run_ts.strftime("%Y-%m-%d")))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy(*partitions).parquet(store.snapshot))
    (csv_drop.quarantined_lines(parsed).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(store.quarantine))
    # The ledger is written last: a batch is committed once its files are recorded.
    outcomes = csv_drop.drop_ledger(checked, parsed, batch_id)
    if failed is not None:
        none = F.lit(0).cast("bigint")
        outcomes = outcomes.unionByName(failed.select(
            "file_name", "drop_id", F.lit("failed").alias("status"), F.col("error").alias("reason"), none.alias("row_count"),
            none.alias("quarantined"), F.lit(batch_id).cast("bigint").alias("batch_id")))
    (outcomes.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(store.ledger))
    return read_ledger(spark, store).where(F.col("batch_id") == batch_id)


def _next_batch(spark: SparkSession, store: DropStore, now: datetime) -> tuple[int, datetime]:
    log = read_optional(spark, store.batch_log, BATCH_LOG_SCHEMA)
    ledger = read_ledger(spark, store)
    if log is not None:
        last = log.orderBy(F.desc("batch_id")).limit(1).collect()
        if last:
            # A run that found no files leaves no ledger rows, but is finished all the same.
            is_last = F.col("batch_id") == last[0].batch_id
            finished = read_optional(spark, store.finished, "batch_id bigint")
            if all(t is None or t.where(is_last).isEmpty() for t in (ledger, finished)):
                return int(last[0].batch_id), last[0].run_ts
            batch_id = int(last[0].batch_id) + 1
        else:
            batch_id = 0
    else:
        batch_id = 0
    spark.createDataFrame([(batch_id, now)], BATCH_LOG_SCHEMA).write.mode("append").parquet(store.batch_log)
    return batch_id, now


def run_drop_ingest(spark: SparkSession, files: DataFrame, lines: DataFrame, store: DropStore,
                    run_ts: datetime | None = None, file_bound: int | None = None) -> DataFrame:
    """One scheduled ingest run over the landing area (resumes an interrupted batch)."""
    now = (run_ts or datetime.now(timezone.utc)).replace(microsecond=0)
    batch_id, batch_ts = _next_batch(spark, store, now)
    taken = ingest_batch(spark, files, lines, store, batch_id, batch_ts, file_bound)
    spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(store.finished)
    return taken


def ingested_rows(spark: SparkSession, store: DropStore) -> DataFrame:
    """All loaded rows of every committed batch, in the raw sales schema."""
    snap = read_optional(spark, store.snapshot, SNAPSHOT_SCHEMA)
    ledger = read_ledger(spark, store)
    if snap is None or ledger is None:
        return spark.createDataFrame([], csv_drop.SALES_SCHEMA)
    # By file as well: a batch that was stopped and run again may have written a file that it could not read the second time.
    committed = ledger.where(F.col("status") == "loaded").select("batch_id", F.col("file_name").alias("_filename"))
    return snap.join(bounded_broadcast(committed), ["batch_id", "_filename"], "left_semi").select(*csv_drop.SALES_NAMES)
