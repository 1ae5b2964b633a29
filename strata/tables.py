"""Writing and publishing tables.

* Snapshots: Snappy Parquet partitioned by ``ingest_date`` with dynamic
  partition overwrite, so a same-day rerun replaces that day and an empty
  input writes no partition at all.
* Range loads: new rows are staged, audited, and only then written over the
  partitions the range touches; partitions the range leaves empty are cleared
  with a static ``INSERT OVERWRITE`` of no rows. Reruns are idempotent.
* Publishing: raw tables and datasets are exposed to SQL by name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import utc_date
from strata.operators.quality import RowRule, UniqueRule, audit

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def read_optional(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was ever written there.

    Only a missing path counts as empty; any other read error propagates.
    """
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        df = reader.parquet(path)
        df.schema  # resolves the file listing now
        return df
    except AnalysisException as e:
        if (e.getCondition() or "") == "PATH_NOT_FOUND":
            return None
        raise


def spread(df: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Cluster rows by their output partition before a partitioned write.

    The ``rebalance`` hint lets adaptive execution split a hot partition (a
    busy month) over several writers and merge small ones, so each partition
    gets a few well-sized files instead of one file per task or one giant task.
    """
    return df.hint("rebalance", *parts)


def write_snapshot(df: DataFrame, path: str, stamp: str | Column, extra_partitions: Sequence[str] = ()) -> None:
    """Write ``df`` under ``ingest_date`` = the UTC date of ``stamp``; rewritten dates are replaced."""
    stamped = df.withColumn("ingest_date", utc_date(stamp))
    parts = ["ingest_date", *extra_partitions]
    (spread(stamped, parts).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy(*parts).parquet(path))


def read_snapshots(df: DataFrame, path: str) -> DataFrame:
    """The snapshots at ``path`` in the columns of ``df``, which was written there; none when it had no rows."""
    return df.sparkSession.read.schema(df.withColumn("ingest_date", F.current_date()).schema).parquet(path)


def publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Expose ``df`` as the temporary view ``name`` (idempotent)."""
    if not _NAME.match(name):
        raise ValueError(f"not a table name: {name!r}")
    df.createOrReplaceTempView(name)
    return spark.table(name)


def publish_table(name: str, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and make it the catalog table ``schema.table`` for this and later sessions.

    A table of that name is pointed to the new files; those it had before stay where they are.
    """
    spark, schema = df.sparkSession, name.partition(".")[0]
    if not all(_NAME.match(part) for part in name.split(".")) or name.count(".") != 1:
        raise ValueError(f"not a table name within a schema: {name!r}")
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


@dataclass(frozen=True)
class PartitionedTarget:
    """A partitioned Parquet table registered in the session catalog."""

    name: str
    path: str
    schema: str  # data columns, DDL
    partition: str  # partition column name
    partition_type: str = "date"

    def ensure(self, spark: SparkSession) -> None:
        if not _NAME.match(self.name):
            raise ValueError(f"not a table name: {self.name!r}")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({self.schema}, {self.partition} {self.partition_type}) "
                  f"USING parquet PARTITIONED BY ({self.partition}) LOCATION '{self.path}'")
        # A catalog that has just met the table doesn't know the partitions of earlier runs.
        if read_optional(spark, self.path, self.schema) is not None:
            spark.sql(f"ALTER TABLE {self.name} RECOVER PARTITIONS")

    def read(self, spark: SparkSession) -> DataFrame:
        self.ensure(spark)
        spark.catalog.refreshTable(self.name)
        return spark.table(self.name)


@dataclass
class LoadResult:
    audits: list[tuple[str, int, bool]]
    written: bool


def _month_starts(start: date, end: date) -> list[date]:
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def replace_range(spark: SparkSession, target: PartitionedTarget, rows: DataFrame, in_range: Column,
                  partition_value: Column, touched: Sequence, rules: Sequence[RowRule | UniqueRule],
                  staging_path: str, gate: bool = True) -> LoadResult:
    """Replace the rows of a range in ``target`` with ``rows`` of that range; keep the rest.

    ``in_range`` selects the range; ``partition_value`` computes a row's
    partition; ``touched`` lists every partition value the range overlaps.
    Audits run on the new rows only; with ``gate`` a failed audit writes
    nothing. Rows of touched partitions outside the range are carried over, so
    overwriting whole partitions loses nothing, and touched partitions left
    without rows are cleared.
    """
    target.ensure(spark)
    data_cols = [c.split()[0] for c in target.schema.split(",")]
    part = target.partition
    # Staged first, so that the input is parsed once for both the audits and the write.
    new = rows.where(in_range).withColumn(part, partition_value).select(*data_cols, part)
    new.write.mode("overwrite").parquet(f"{staging_path}/new")
    new = spark.read.schema(new.schema).parquet(f"{staging_path}/new")
    results = [(r.rule, int(r.violations), bool(r.passed)) for r in audit(new, rules).collect()]
    if gate and not all(p for _, _, p in results):
        return LoadResult(results, False)
    current = target.read(spark)
    kept = current.where(F.col(part).isin(list(touched)) & ~F.coalesce(in_range, F.lit(False)))
    kept = kept.select(*data_cols, part)
    kept.write.mode("overwrite").parquet(f"{staging_path}/kept")
    staged = new.unionByName(spark.read.schema(kept.schema).parquet(f"{staging_path}/kept"))
    _overwrite_partitions(staged, target)
    filled = {r[0] for r in staged.select(part).distinct().collect()}
    empty_view = f"{target.name}_no_rows"
    spark.createDataFrame([], target.schema).createOrReplaceTempView(empty_view)
    for value in touched:
        if value not in filled:
            spark.sql(f"INSERT OVERWRITE TABLE {target.name} PARTITION ({part} = "
                      f"{_literal(value)}) SELECT {', '.join(data_cols)} FROM {empty_view}")
    spark.catalog.refreshTable(target.name)
    return LoadResult(results, True)


def _overwrite_partitions(staged: DataFrame, target: PartitionedTarget) -> None:
    """Replace exactly the partitions ``staged`` holds, whatever the session's overwrite mode.

    The write goes to the table's location with the per-write dynamic mode
    (a catalog ``insertInto`` would follow the session setting and could
    replace the whole table).
    """
    (spread(staged, [target.partition]).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").option("compression", "snappy")
     .partitionBy(target.partition).parquet(target.path))
    staged.sparkSession.sql(f"ALTER TABLE {target.name} RECOVER PARTITIONS")


def load_all(spark: SparkSession, target: PartitionedTarget, rows: DataFrame, partition_value: Column) -> None:
    """Initial load: write every row into its partition (replacing partitions it holds)."""
    target.ensure(spark)
    data_cols = [c.split()[0] for c in target.schema.split(",")]
    staged = rows.withColumn(target.partition, partition_value).select(*data_cols, target.partition)
    _overwrite_partitions(staged, target)
    spark.catalog.refreshTable(target.name)


def _literal(value) -> str:
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    return "'" + str(value).replace("'", "''") + "'"


def month_partitions(start: date, end: date) -> list[date]:
    """First days of every month overlapping [start, end]."""
    return _month_starts(start, end)


def audit_frame(spark: SparkSession, result: LoadResult) -> DataFrame:
    return spark.createDataFrame(result.audits, "rule string, violations bigint, passed boolean")
