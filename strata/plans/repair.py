"""Repair of common writing errors in sales lines, before their fields are converted."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import empty_to_null, strip_white
from strata.operators.joins import bounded_broadcast
from strata.session import materialize
from strata.sources.csv_drop import converted_fields, loaded_rows

REPAIRED = ("sale_date", "city", "unit_price", "currency")


def repaired_date(text: Column) -> Column:
    """``dd.MM.yyyy`` as ``yyyy-MM-dd``."""
    return F.regexp_replace(text, r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$", "$3-$2-$1")


def repaired_price(text: Column) -> Column:
    """A decimal comma as a point."""
    return F.regexp_replace(text, "^([+-]?[0-9]+),([0-9]+)$", "$1.$2")


def usual_spellings(cities: DataFrame) -> DataFrame:
    """``folded, usual``: the most frequent of the spellings in ``city`` that differ in case only; of equally frequent ones the smallest."""
    counts = cities.where("city is not null").groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.lower("city").alias("folded")).agg(F.min(F.struct((-F.col("n")).alias("rank"), "city"))["city"].alias("usual"))


def sales_repair(bound: DataFrame, run_ts: datetime) -> DataFrame:
    """The lines that convert once their fields are repaired, with ``repairs``, the names of the fields whose text changed.

    Takes lines with their fields as text. Dates may be written ``dd.MM.yyyy`` and prices with a decimal comma; currencies are
    trimmed and put in upper case; each city is trimmed and takes the usual spelling among all lines that convert.
    """
    before = F.struct(*(F.col(f"raw_{c}").alias(c) for c in REPAIRED)).alias("before")
    repaired = bound.select("*", before).withColumns({
        "raw_sale_date": repaired_date(F.col("raw_sale_date")), "raw_unit_price": repaired_price(F.col("raw_unit_price")),
        "raw_currency": empty_to_null(F.upper(strip_white("raw_currency"))), "raw_city": empty_to_null(strip_white("raw_city"))})
    after = F.struct(*(F.col(f"raw_{c}").alias(c) for c in REPAIRED)).alias("after")
    # Written once: the spellings are counted over the same lines that take them.
    rows = materialize(loaded_rows(converted_fields(repaired.select("*", after), run_ts, "before", "after")).drop("line", "reason", "_filename", "_ingested_at"))
    rows = rows.withColumn("folded", F.lower("city")).join(bounded_broadcast(usual_spellings(rows)), "folded", "left")
    new = {c: F.col("usual") if c == "city" else F.col("after")[c] for c in REPAIRED}
    repairs = F.array_compact(F.array(*(F.when(~new[c].eqNullSafe(F.col("before")[c]), c) for c in REPAIRED)))
    return rows.select("drop_id", "line_no", "sale_date", "country_code", F.col("usual").alias("city"), "product_category", "product_name",
                       "quantity", "unit_price", "currency", repairs.alias("repairs"))
