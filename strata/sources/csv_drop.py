"""Sales CSV files dropped into a landing directory.

The landing directory arrives as two tables: one row per file arrival
(``drop_files``) and one row per text line of a file (``drop_lines``). Each
file name is taken once, at its first arrival; its header is checked for the
required names; every data line is parsed by the header's own column order and
either loaded or quarantined with a reason.

Everything here is plain DataFrame work: lines are tokenised with a regular
expression on the executors, bound to the header by position lookups, and
converted with ``try_cast``. The per-file header table is the only side that
is broadcast, and only when the file count proves it small.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.constants import REQUIRED_SALES_COLUMNS
from strata.functions.columns import (
    csv_values,
    field,
    is_decimal_text,
    is_int_text,
    is_iso_date_text,
    strip_bom,
    strip_white,
    with_computed_once,
)
from strata.operators.joins import bounded_broadcast

SALES_COLUMNS = (
    ("sale_date", "date"),
    ("country_code", "string"),
    ("city", "string"),
    ("product_category", "string"),
    ("product_name", "string"),
    ("quantity", "int"),
    ("unit_price", "double"),
    ("currency", "string"),
    ("_filename", "string"),
    ("_ingested_at", "timestamp"),
)
SALES_SCHEMA = ", ".join(f"{n} {t}" for n, t in SALES_COLUMNS)
SALES_NAMES = [n for n, _ in SALES_COLUMNS]


def is_sales_file(file_name: Column, suffix: str = ".csv") -> Column:
    """Names the drop takes: ending in the suffix, case-sensitive."""
    return file_name.endswith(suffix)


def taken_drops(drop_files: DataFrame, ledger: DataFrame | None = None, suffix: str = ".csv") -> DataFrame:
    """First arrival (by ``dropped_at``, then ``drop_id``) of each sales file name.

    Names already recorded in ``ledger`` are skipped, so a changed file under a
    known name is never read again.
    """
    files = drop_files.where(is_sales_file(F.col("file_name"), suffix))
    first = files.groupBy("file_name").agg(F.min(F.struct("dropped_at", "drop_id")).alias("first"))
    taken = first.select(F.col("first.drop_id").alias("drop_id"), "file_name",
                         F.col("first.dropped_at").alias("dropped_at"))
    if ledger is not None:
        taken = taken.join(ledger.select("file_name"), "file_name", "left_anti")
    return taken


def header_names(first_line: Column) -> Column:
    """Cleaned header: byte-order mark removed, split on commas, names trimmed."""
    names = F.split(strip_bom(first_line), ",", -1)
    return F.transform(names, lambda n: strip_white(n))


def check_headers(taken: DataFrame, drop_lines: DataFrame, file_bound: int | None = None,
                  required: Sequence[str] = REQUIRED_SALES_COLUMNS) -> DataFrame:
    """One row per taken drop: ``drop_id, file_name, dropped_at, header, missing, has_lines, ok``."""
    first_lines = drop_lines.where(F.col("line_no") == 1).select("drop_id", "line")
    # Any line at all: a header-only file is not empty, a file without rows is.
    joined = first_lines.join(bounded_broadcast(taken, file_bound), "drop_id", "right")
    header = F.when(F.col("line").isNull(), F.array().cast("array<string>")).otherwise(header_names(F.col("line")))
    req = F.array(*[F.lit(c) for c in required])
    out = joined.select("drop_id", "file_name", "dropped_at", header.alias("header"),
                        F.col("line").isNotNull().alias("has_lines"))
    out = out.withColumn("missing", F.filter(req, lambda c: ~F.array_contains(F.col("header"), c)))
    return out.withColumn("ok", (F.size("missing") == 0) & F.col("has_lines"))


def bound_fields(checked: DataFrame, drop_lines: DataFrame, file_bound: int | None = None,
                 required: Sequence[str] = REQUIRED_SALES_COLUMNS) -> DataFrame:
    """Every data line of an accepted drop with its fields as text (``raw_<name>``), bound by the drop's header."""
    positions = [F.array_position("header", c).cast("int").alias(f"pos_{c}") for c in required]
    accepted = checked.where("ok").select("drop_id", "file_name", F.size("header").alias("n_fields"), *positions)
    data = drop_lines.where(F.col("line_no") > 1).select("drop_id", "line_no", "line")
    joined = data.join(bounded_broadcast(accepted, file_bound), "drop_id")
    tokens = with_computed_once(joined, "values", csv_values("line"))
    return tokens.select("drop_id", "line_no", "line", "file_name",
                         (F.size("values") != F.col("n_fields")).alias("bad_count"),
                         *[field("values", f"pos_{c}").alias(f"raw_{c}") for c in required])


def converted_fields(bound: DataFrame, run_ts: datetime, *more: str) -> DataFrame:
    """``bound_fields`` rows as typed sales columns, with ``reason`` and the columns in ``more``."""
    sd, qty, price = F.col("raw_sale_date"), F.col("raw_quantity"), F.col("raw_unit_price")
    quantity = qty.try_cast("int")
    bad_date = sd.isNotNull() & ~is_iso_date_text(sd)
    bad_qty = qty.isNotNull() & (~is_int_text(qty) | quantity.isNull())
    bad_price = price.isNotNull() & ~is_decimal_text(price)
    reason = (F.when(F.col("bad_count"), "field_count")
              .when(bad_date, "bad_date")
              .when(bad_qty, "bad_quantity")
              .when(bad_price, "bad_price"))
    return bound.select(
        F.try_to_date(sd, "yyyy-MM-dd").alias("sale_date"),
        F.col("raw_country_code").alias("country_code"),
        F.col("raw_city").alias("city"),
        F.col("raw_product_category").alias("product_category"),
        F.col("raw_product_name").alias("product_name"),
        quantity.alias("quantity"),
        price.try_cast("double").alias("unit_price"),
        F.col("raw_currency").alias("currency"),
        F.col("file_name").alias("_filename"),
        F.lit(run_ts).cast("timestamp").alias("_ingested_at"),
        "drop_id", "line_no", "line",
        reason.alias("reason"), *more)


def parse_drop_lines(checked: DataFrame, drop_lines: DataFrame, run_ts: datetime,
                     file_bound: int | None = None,
                     required: Sequence[str] = REQUIRED_SALES_COLUMNS) -> DataFrame:
    """Every data line of an accepted drop, parsed by its header.

    Returns the sales columns plus ``drop_id``, ``line_no``, ``line`` and
    ``reason`` (NULL for a loaded line, otherwise the first failed check:
    ``field_count``, ``bad_date``, ``bad_quantity``, ``bad_price``).
    """
    return converted_fields(bound_fields(checked, drop_lines, file_bound, required), run_ts)


def loaded_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "drop_id", F.col("_filename").alias("file_name"), "line_no", "line", "reason")


def drop_ledger(checked: DataFrame, parsed: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Outcome per taken file: ``file_name, drop_id, status, reason, row_count, quarantined``."""
    counts = parsed.groupBy("drop_id").agg(
        F.count_if(F.col("reason").isNull()).alias("row_count"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
    out = checked.join(counts, "drop_id", "left").select(
        "file_name", "drop_id",
        F.when(F.col("ok"), "loaded").otherwise("rejected").alias("status"),
        F.when(F.col("ok"), F.lit(None).cast("string"))
         .when(~F.col("has_lines"), "empty file").otherwise("missing columns").alias("reason"),
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined"))
    if batch_id is not None:
        out = out.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    return out


def sales_rows(drop_files: DataFrame, drop_lines: DataFrame, run_ts: datetime,
               file_bound: int | None = None) -> DataFrame:
    """Loaded sales rows of every taken drop, in the raw sales schema (no writes)."""
    checked = check_headers(taken_drops(drop_files), drop_lines, file_bound)
    return loaded_rows(parse_drop_lines(checked, drop_lines, run_ts, file_bound)).select(*SALES_NAMES)
