"""Aggregate operators.

All of them are partial aggregates that Spark combines on the map side before
the shuffle, so a hot key costs one partial row per task, not one row per input
row. Choosing one row per group (newest, first, last) is a ``max``/``min`` over
a struct whose leading fields are the ordering, never a window over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import exact_avg, exact_sum


def pick_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                   newest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order`` tuple.

    ``order`` must make rows of a key distinct, or ties resolve by the
    remaining columns.
    """
    payload = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                       *[F.col(c).alias(c) for c in cols if c not in keys])
    agg = F.max(payload) if newest else F.min(payload)
    out = df.groupBy(*keys).agg(agg.alias("_pick"))
    return out.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in cols if c not in keys])


def repeated_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Keys occurring more than once, with their counts; NULL is an ordinary key value."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def pivot_values(df: DataFrame, keys: Sequence[str], name: str, value: str, names: Sequence[str]) -> DataFrame:
    """Long to wide with the maximum per cell; a key with only unknown names still gets a row.

    Conditional aggregates over the fixed names avoid a discovery job and keep
    a single partial aggregate.
    """
    cells = [F.max(F.when(F.col(name) == n, F.col(value))).cast("double").alias(n) for n in names]
    return df.groupBy(*keys).agg(*cells)


def daily_rollup(df: DataFrame, keys: Sequence[str], day: str, avgs: dict[str, str], sums: dict[str, str]) -> DataFrame:
    """Means and sums per key and day; NULLs ignored, all-NULL gives NULL."""
    aggs = [exact_avg(src).alias(dst) for dst, src in avgs.items()]
    aggs += [exact_sum(src).alias(dst) for dst, src in sums.items()]
    return df.groupBy(*keys, day).agg(*aggs)
