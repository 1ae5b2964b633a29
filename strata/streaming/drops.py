"""The sales file drop as a Structured Streaming job.

The stream carries the lines of files as they arrive, each with its file's name
and time, so that a batch reads nothing but its own lines. Each micro-batch runs the same ingest as the scheduled job, keyed
by the stream's batch id: a replayed batch rewrites its own partitions, and
the ledger keeps every name taken once. After the files of a batch are in, the
batch's euro revenue per city and day is folded into a running state, and the
days it changed are emitted. Two versions of the state are kept, in turns: a
replayed batch starts from the one before it and overwrites its own.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.ingest import SNAPSHOT_SCHEMA, DropStore, ingest_batch, ingested_rows
from strata.operators.joins import bounded_broadcast
from strata.plans.sales import revenue_parts, silver_sales, summed_parts
from strata.sources import csv_drop
from strata.tables import read_optional

DAILY_STATE_SCHEMA = "city string, country_code string, sale_date date, rev decimal(38,10), beyond double, lines bigint"
STORED_STATE_SCHEMA = f"{DAILY_STATE_SCHEMA}, batch_id bigint, turn int"


@dataclass(frozen=True)
class StreamStore:
    root: str

    @property
    def drops(self) -> DropStore:
        return DropStore(f"{self.root}/drops")

    @property
    def state(self) -> str:
        return f"{self.root}/daily_state"

    @property
    def changes(self) -> str:
        return f"{self.root}/daily_changes"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def _batch_rows(spark: SparkSession, store: StreamStore, batch_id: int) -> DataFrame:
    snap = spark.read.schema(SNAPSHOT_SCHEMA).parquet(store.drops.snapshot)
    return snap.where(F.col("batch_id") == batch_id).select(*csv_drop.SALES_NAMES)


def _previous_state(spark: SparkSession, store: StreamStore, batch_id: int) -> DataFrame | None:
    state = read_optional(spark, store.state, STORED_STATE_SCHEMA)
    return None if state is None else state.where(F.col("turn") == (batch_id + 1) % 2).drop("batch_id", "turn")


def fold_daily_revenue(spark: SparkSession, store: StreamStore, batch_id: int) -> None:
    """state[batch] = state[previous batch] + this batch's revenue per (city, country, day)."""
    rows = silver_sales(_batch_rows(spark, store, batch_id)).where(F.col("sale_date").isNotNull())
    partial = rows.groupBy("city", "country_code", "sale_date").agg(
        *revenue_parts(F.col("revenue_eur")),
        F.count(F.lit(1)).alias("lines"))
    # Staged, since both the state and its changes need it: the batch's rows are read once.
    staged = f"{store.root}/_staging/revenue/batch_id={batch_id}"
    partial.write.mode("overwrite").parquet(staged)
    partial = spark.read.schema(partial.schema).parquet(staged)
    prev = _previous_state(spark, store, batch_id)
    keys = ["city", "country_code", "sale_date"]
    combined = partial if prev is None else prev.unionByName(partial)
    state = combined.groupBy(*keys).agg(*summed_parts(), F.sum("lines").cast("bigint").alias("lines"))
    (state.withColumns({"batch_id": F.lit(batch_id).cast("bigint"), "turn": F.lit(batch_id % 2)}).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("turn").parquet(store.state))
    written = spark.read.schema(STORED_STATE_SCHEMA).parquet(store.state).where(F.col("turn") == batch_id % 2).drop("turn")
    touched = partial.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = [written[k].eqNullSafe(touched[f"_t_{k}"]) for k in keys]
    changed = written.join(touched, cond, "left_semi")
    (changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(store.changes))


def arriving_lines(drop_files: DataFrame, drop_lines: DataFrame) -> DataFrame:
    """One row per line with its file's name and time; a file without lines has one row without a line."""
    files, lines = drop_files.select("drop_id", "file_name", "dropped_at"), drop_lines.select("drop_id", "line_no", "line")
    # Not one outer join, which can't broadcast the files and would shuffle and sort all lines.
    empty = files.join(lines.select("drop_id").distinct(), "drop_id", "left_anti")
    return bounded_broadcast(files).join(lines, "drop_id").unionByName(empty, allowMissingColumns=True)


def start_drop_stream(arrivals: DataFrame, store: StreamStore, daily_revenue: bool = True) -> StreamingQuery:
    """Start the ingest over a stream of ``arriving_lines``; runs until the input is drained.

    All lines of a file must arrive in one batch.
    """
    spark = arrivals.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        run_ts = datetime.now(timezone.utc).replace(microsecond=0)
        lines = batch.where(F.col("line_no").isNotNull())
        ingest_batch(spark, batch, lines, store.drops, batch_id, run_ts, partitions=("batch_id",))
        if daily_revenue:
            fold_daily_revenue(spark, store, batch_id)

    return (arrivals.writeStream.foreachBatch(handle)
            .option("checkpointLocation", store.checkpoint)
            .trigger(availableNow=True).start())


def streamed_rows(spark: SparkSession, store: StreamStore) -> DataFrame:
    """All rows taken by committed batches, in the raw sales schema."""
    return ingested_rows(spark, store.drops)


def daily_revenue(spark: SparkSession, store: StreamStore) -> DataFrame:
    """The running state after the newest batch: euro revenue and lines per city and sale day."""
    state = read_optional(spark, store.state, STORED_STATE_SCHEMA)
    if state is None:
        return spark.createDataFrame([], "city string, country_code string, sale_date date, revenue_eur double, "
                                         "lines bigint")
    last = state.select(F.max("batch_id")).scalar()
    return state.where(F.col("batch_id") == last).select(
        "city", "country_code", "sale_date", (F.col("rev").cast("double") + F.col("beyond")).alias("revenue_eur"), "lines")
