"""Lasting bronze tables that are filled batch by batch.

A table's rows fall into batches of whole days. Each run tries all batches that are not written yet in one pass: rows are sorted
into their batches, all batches are audited together, and the rows of those without violations are written. A batch
that fails is held back, and comes again with the next run; a written one is never tried again.

The list of tries is written last. Rows count only if it has their batch as written by their run, so that a run which was stopped
leaves nothing behind: the next one has the same number and overwrites it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import RowRule, UniqueRule
from strata.tables import read_optional, spread

TRIES_SCHEMA = "batch_start date, violations bigint, rows bigint, run int"


@dataclass(frozen=True)
class BatchedTable:
    """A table of daily or longer batches, from ``first`` to ``last`` day; the last batch may be shorter."""

    root: str
    schema: str
    day: Column
    first: date
    last: date
    days: int
    rules: tuple[RowRule | UniqueRule, ...]

    @property
    def rows_path(self) -> str:
        return f"{self.root}/rows"

    @property
    def tries_path(self) -> str:
        return f"{self.root}/tries"

    def batches(self, spark: SparkSession) -> DataFrame:
        """``batch_start, batch_end`` (its last day) of all batches."""
        starts = F.explode(F.sequence(F.lit(self.first), F.lit(self.last), F.expr(f"interval {self.days} days")))
        return spark.range(1).select(starts.alias("batch_start")).select(
            "batch_start", F.least(F.date_add("batch_start", self.days - 1), F.lit(self.last)).alias("batch_end"))

    def tries(self, spark: SparkSession) -> DataFrame:
        """Every try of a batch; it was written if there were rows and no violations."""
        found = read_optional(spark, self.tries_path, TRIES_SCHEMA)
        return spark.createDataFrame([], TRIES_SCHEMA) if found is None else found

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's rows with their ``batch_start``."""
        rows = read_optional(spark, self.rows_path, f"{self.schema}, run int, batch_start date")
        if rows is None:
            return spark.createDataFrame([], f"{self.schema}, batch_start date")
        return rows.join(F.broadcast(written(self.tries(spark))), ["run", "batch_start"], "left_semi").drop("run")


def written(tries: DataFrame) -> DataFrame:
    return tries.where("violations = 0 and rows > 0").select("run", "batch_start")


def audit_batches(rows: DataFrame, rules: Sequence[RowRule | UniqueRule]) -> DataFrame:
    """``batch_start, violations, rows`` for all batches of ``rows`` together.

    Each row that breaks a row rule and each repeated key of a unique rule is a violation, as in ``audit``.
    """
    broken = sum((F.coalesce(r.offends, F.lit(False)).cast("bigint") for r in rules if isinstance(r, RowRule)), F.lit(0).cast("bigint"))
    unique = [r for r in rules if isinstance(r, UniqueRule)]
    if len(unique) > 1:
        raise ValueError("batches are audited by one unique key at most")
    if not unique:
        return rows.groupBy("batch_start").agg(F.sum(broken).alias("violations"), F.count(F.lit(1)).alias("rows"))
    keys = rows.groupBy("batch_start", *unique[0].keys).agg(F.sum(broken).alias("broken"), F.count(F.lit(1)).alias("copies"))
    return keys.groupBy("batch_start").agg(
        (F.sum("broken") + F.count_if(F.col("copies") > 1)).alias("violations"), F.sum("copies").alias("rows"))


def catch_up(spark: SparkSession, table: BatchedTable, rows: DataFrame, before: date | None = None) -> int:
    """Try every batch that isn't written yet and ends before the day ``before``; returns the number of this run, from 1.

    A further run without new rows writes nothing new. Rows outside all batches are left out.
    """
    tries = table.tries(spark)
    run = (tries.agg(F.max("run")).first()[0] or 0) + 1
    due = table.batches(spark).join(written(tries).select("batch_start"), "batch_start", "left_anti")
    if before is not None:
        due = due.where(F.col("batch_end") < F.lit(before))
    # One small row per batch: the calendar, not the data, bounds this side.
    due = F.broadcast(due.select("batch_start"))
    start = F.date_add(F.lit(table.first), (F.floor(F.datediff(table.day, F.lit(table.first)) / table.days) * table.days).cast("int"))
    names = [c.split()[0] for c in table.schema.split(", ")]
    new = rows.where(table.day.between(F.lit(table.first), F.lit(table.last))).withColumn("batch_start", start).join(due, "batch_start", "left_semi")
    staged = f"{table.root}/staging/run={run}"
    new.select(*names, "batch_start").write.mode("overwrite").parquet(staged)
    new = spark.read.schema(f"{table.schema}, batch_start date").parquet(staged)
    found = due.join(audit_batches(new, table.rules), "batch_start", "left").select(
        "batch_start", F.coalesce("violations", F.lit(0)).alias("violations"), F.coalesce("rows", F.lit(0)).alias("rows"), F.lit(run).alias("run"))
    audited = f"{table.root}/staging/audited={run}"
    found.coalesce(1).write.mode("overwrite").parquet(audited)
    found = spark.read.schema(TRIES_SCHEMA).parquet(audited)
    passed = new.join(F.broadcast(written(found)), "batch_start")
    (spread(passed.select(*names, "run", "batch_start"), ["run", "batch_start"]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run", "batch_start").parquet(table.rows_path))
    (found.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(table.tries_path))
    return run


def batch_report(spark: SparkSession, table: BatchedTable) -> DataFrame:
    """``batch_start, run, violations, passed, row_count`` per batch tried so far: its last try, and the rows the table has now."""
    last = table.tries(spark).groupBy("batch_start").agg(F.max_by(F.struct("run", "violations"), "run").alias("t"))
    counts = table.read(spark).groupBy("batch_start").agg(F.count(F.lit(1)).alias("row_count"))
    return last.join(counts, "batch_start", "left").select(
        "batch_start", "t.run", "t.violations", (F.col("t.violations") == 0).alias("passed"), F.coalesce("row_count", F.lit(0)).alias("row_count"))
