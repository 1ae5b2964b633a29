"""Indicator API responses landed as one row per (country, indicator, page) request.

A 200 body is ``[metadata, items]``. Bodies are parsed on the executors with
``json_value`` into a variant, so malformed text is classified rather than
failing the job. A run (all responses of one ``run_id``) with any failed
response contributes nothing: the run verdict is a per-run aggregate, joined
back to the responses as a bounded broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.constants import COUNTRIES, INDICATORS
from strata.functions.columns import json_value
from strata.operators.joins import bounded_broadcast

INDICATOR_ROW_COLUMNS = ("country_code", "year", "indicator", "indicator_name", "value", "fetched_at", "response_id")


def _json(body: Column) -> Column:
    return json_value(body)


def _second_element(v: Column) -> Column:
    return F.variant_get(v, "$[1]", "variant")


def indicator_outcome(status: Column, body: Column) -> Column:
    """``bad_status``, ``bad_body``, ``no_items`` or ``ok`` for one indicator response."""
    v = _json(body)
    second = _second_element(v)
    no_items = second.isNull() | F.is_variant_null(second)
    return (F.when(status != 200, "bad_status")
            .when(v.isNull(), "bad_body")
            .when(no_items, "no_items")
            .otherwise("ok"))


def run_verdicts(pages: DataFrame) -> DataFrame:
    """One row per run: ``run_id, run_ok, run_started_at``; a run fails on any non-200 or non-JSON response."""
    good = (F.col("status") == 200) & _json(F.col("body")).isNotNull()
    return pages.groupBy("run_id").agg(
        F.bool_and(F.coalesce(good, F.lit(False))).alias("run_ok"),
        F.min("fetched_at").alias("run_started_at"))


def indicator_name(code: Column, indicators: Sequence[tuple[str, str]] = INDICATORS) -> Column:
    mapping = F.create_map(*[F.lit(x) for pair in indicators for x in pair])
    return F.try_element_at(mapping, code)


def decode_indicator_pages(pages: DataFrame, indicators: Sequence[tuple[str, str]] = INDICATORS,
                           page_bound: int | None = None) -> DataFrame:
    """Long indicator rows from the responses of successful runs.

    Columns: ``INDICATOR_ROW_COLUMNS`` plus ``run_id`` and ``page``. Items with a
    null value are dropped, zero is kept, repeated items stay repeated.
    """
    verdicts = run_verdicts(pages).where("run_ok").select("run_id")
    # There are at most as many runs as landed responses.
    ok_pages = pages.join(bounded_broadcast(verdicts, page_bound), "run_id", "left_semi")
    items = ok_pages.select(
        "run_id", "response_id", "country_code", "indicator", "page", "fetched_at",
        F.explode(F.try_variant_get(_json(F.col("body")), "$[1]", "array<variant>")).alias("item"))
    rows = items.select(
        "country_code",
        F.try_variant_get("item", "$.date", "string").try_cast("int").alias("year"),
        "indicator",
        indicator_name(F.col("indicator"), indicators).alias("indicator_name"),
        F.try_variant_get("item", "$.value", "double").alias("value"),
        "fetched_at", "response_id", "run_id", "page")
    return rows.where(F.col("value").isNotNull())


def latest_snapshot(rows: DataFrame, scope: Sequence[str] = ("country_code", "indicator", "page"),
                    page_bound: int | None = None) -> DataFrame:
    """Rows of the newest contributing response per request scope (fetched_at, then response_id).

    One winner per scope, so the landed response count bounds the broadcast side.
    """
    newest = rows.groupBy(*scope).agg(F.max(F.struct("fetched_at", "response_id")).alias("n"))
    winners = newest.select(F.col("n.response_id").alias("response_id"))
    return rows.join(bounded_broadcast(winners, page_bound), "response_id", "left_semi")


def request_grid_gaps(pages: DataFrame, countries: Sequence[str] = COUNTRIES,
                      indicators: Sequence[tuple[str, str]] = INDICATORS) -> DataFrame:
    """Per run, the (country, indicator) pairs of the full grid that no 200 response delivered.

    The grid is generated per run row with ``explode`` of a literal array (115
    pairs), then matched against what was delivered with an anti-join.
    """
    grid = F.array(*[F.struct(F.lit(c).alias("country_code"), F.lit(i).alias("indicator"))
                     for c in countries for i, _ in indicators])
    runs = pages.groupBy("run_id").agg(F.min("fetched_at").alias("run_started_at"))
    expected = runs.select("run_id", "run_started_at", F.inline(grid))
    delivered = pages.where(F.col("status") == 200).select("run_id", "country_code", "indicator")
    missing = expected.join(delivered, ["run_id", "country_code", "indicator"], "left_anti")
    return missing.select("run_id", "run_started_at", "country_code", "indicator")


def value_revisions(rows: DataFrame) -> DataFrame:
    """Values that changed between consecutive fetches of the same country, indicator and year."""
    per_response = rows.groupBy("country_code", "indicator", "year", "response_id").agg(
        F.max("value").alias("value"), F.max("fetched_at").alias("fetched_at"))
    w = Window.partitionBy("country_code", "indicator", "year").orderBy("fetched_at", "response_id")
    seq = per_response.select(
        "*", F.lag("value").over(w).alias("old_value"), F.lag("fetched_at").over(w).alias("prev_fetched_at"))
    changed = seq.where(F.col("prev_fetched_at").isNotNull() & ~F.col("value").eqNullSafe(F.col("old_value")))
    return changed.select("country_code", "indicator", "year", "prev_fetched_at", "fetched_at",
                          "old_value", F.col("value").alias("new_value"))
