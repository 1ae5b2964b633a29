"""A lasting sales table whose files may arrive again with corrected content.

Every arrival of a sales file is checked, parsed and kept as a version of its file. The table's rows are those of each
file's newest accepted arrival, so that a correction writes its own rows only: other files, however many, are neither
read nor rewritten, and what a correction replaced can still be looked up.

The list of arrivals is written last. Rows count only if it has their arrival, so a run that was stopped leaves nothing
behind: the next one has the same number and overwrites it.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import exact_sum
from strata.operators.joins import bounded_broadcast
from strata.plans.sales import silver_sales
from strata.sources import csv_drop
from strata.tables import read_optional

ARRIVALS_SCHEMA = "file_name string, drop_id bigint, dropped_at timestamp, accepted boolean"
ROWS_SCHEMA = f"{csv_drop.SALES_SCHEMA}, drop_id bigint"
QUARANTINE_SCHEMA = "drop_id bigint, file_name string, line_no int, line string, reason string"
COMPARED = [name for name in csv_drop.SALES_NAMES if not name.startswith("_")]


@dataclass(frozen=True)
class CorrectedSales:
    """The table kept under the folder ``root``."""

    root: str

    def _read(self, spark: SparkSession, part: str, schema: str) -> DataFrame:
        found = read_optional(spark, f"{self.root}/{part}", f"{schema}, run int")
        return spark.createDataFrame([], f"{schema}, run int") if found is None else found

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """Every arrival merged so far, with the ``run`` that merged it."""
        return self._read(spark, "arrivals", ARRIVALS_SCHEMA)

    def files(self, spark: SparkSession) -> DataFrame:
        """Per file name: ``arrivals``, its ``first_drop`` (NULL if that was rejected) and ``last_drop``, the newest accepted one."""
        order = F.struct("dropped_at", "drop_id")
        accepted = F.when(F.col("accepted"), F.col("drop_id"))
        return self.arrivals(spark).groupBy("file_name").agg(
            F.count(F.lit(1)).alias("arrivals"), F.min_by(accepted, order).alias("first_drop"),
            F.max(F.when(F.col("accepted"), order)).getField("drop_id").alias("last_drop"))

    def versions(self, spark: SparkSession) -> DataFrame:
        """The rows of every accepted arrival, with its ``drop_id``."""
        return self._read(spark, "rows", ROWS_SCHEMA)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table: the rows of each file's newest accepted arrival."""
        current = self.files(spark).select(F.col("last_drop").alias("drop_id")).where("drop_id is not null")
        return self.versions(spark).join(bounded_broadcast(current), "drop_id", "left_semi").select(*csv_drop.SALES_NAMES)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        """Lines of merged arrivals that could not be converted."""
        merged = self.arrivals(spark).select("drop_id")
        return self._read(spark, "quarantine", QUARANTINE_SCHEMA).join(bounded_broadcast(merged), "drop_id", "left_semi").drop("run")


def merge_arrivals(spark: SparkSession, table: CorrectedSales, drop_files: DataFrame, drop_lines: DataFrame,
                   run_ts: datetime, file_bound: int | None = None) -> int:
    """Merge the arrivals that the table doesn't know yet; returns how many there were.

    An accepted arrival replaces all rows of its file name, even if it has none; a rejected one changes nothing. Arrivals
    count in the order of ``dropped_at``, then ``drop_id``, also when an earlier one is merged after a later one.
    """
    known = table.arrivals(spark)
    run = (known.agg(F.max("run")).first()[0] or 0) + 1
    fresh = drop_files.where(csv_drop.is_sales_file(F.col("file_name"))).select("drop_id", "file_name", "dropped_at").join(
        known.select("drop_id"), "drop_id", "left_anti")
    # Headers are checked once: the parse below and the list of arrivals both read what is staged here.
    staged = f"{table.root}/staging/run={run}"
    csv_drop.check_headers(fresh, drop_lines, file_bound).write.mode("overwrite").parquet(staged)
    checked = spark.read.parquet(staged)
    count = checked.count()
    if not count:
        return 0
    parsed = csv_drop.parse_drop_lines(checked, drop_lines, run_ts, file_bound)
    rows = csv_drop.loaded_rows(parsed).select(*csv_drop.SALES_NAMES, "drop_id")
    rows.write.mode("overwrite").parquet(f"{table.root}/rows/run={run}")
    csv_drop.quarantined_lines(parsed).write.mode("overwrite").parquet(f"{table.root}/quarantine/run={run}")
    arrivals = checked.select("file_name", "drop_id", "dropped_at", F.col("ok").alias("accepted"))
    arrivals.coalesce(1).write.mode("overwrite").parquet(f"{table.root}/arrivals/run={run}")
    return count


def correction_report(spark: SparkSession, table: CorrectedSales) -> DataFrame:
    """What later arrivals changed, per file name with at least two: rows and euro revenue of the first arrival against those now.

    Rows are compared as bags over the sales columns: a row that is there twice before and once after is one unchanged and one removed.
    """
    files = table.files(spark).where("arrivals > 1")
    is_before = F.col("drop_id").eqNullSafe(F.col("first_drop"))
    is_after = F.col("drop_id").eqNullSafe(F.col("last_drop"))
    ends = bounded_broadcast(files.select(F.col("file_name").alias("_filename"), "first_drop", "last_drop"))
    rows = table.versions(spark).join(ends, "_filename").withColumns({"before": is_before, "after": is_after}).where("before or after")
    bags = rows.groupBy("_filename", *COMPARED).agg(F.count_if("before").alias("before"), F.count_if("after").alias("after"))
    changes = bags.groupBy("_filename").agg(
        F.sum(F.greatest(F.col("after") - F.col("before"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("before") - F.col("after"), F.lit(0))).alias("removed"),
        F.sum(F.least("before", "after")).alias("unchanged"))
    revenue = silver_sales(rows, more=("before", "after")).groupBy("_filename").agg(
        *[exact_sum(F.when(F.col(side), F.col("revenue_eur"))).alias(f"revenue_{side}_eur") for side in ("before", "after")])
    out = files.withColumnRenamed("file_name", "_filename").join(changes, "_filename", "left").join(revenue, "_filename", "left")
    return out.select(
        F.col("_filename").alias("file_name"), "arrivals", F.col("last_drop").alias("drop_id"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "unchanged")],
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("revenue_before_eur", "revenue_after_eur")])
