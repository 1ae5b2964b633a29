"""Window-style operators.

Each runs on already aggregated rows (one per group member), so a partition of
a window holds at most the members of one group, never raw input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.columns import round_half_away, safe_div


def period_growth(df: DataFrame, keys: Sequence[str], order: str, value: str, places: int = 2,
                  prev_name: str | None = None, growth_name: str = "growth_pct") -> DataFrame:
    """Previous present row's value and the percentage change from it.

    "Previous" is the nearest earlier row of the same keys, so gaps are
    skipped. Growth is NULL on the first row or after a 0.
    """
    prev_name = prev_name or f"prev_{value}"
    w = Window.partitionBy(*keys).orderBy(order)
    out = df.withColumn(prev_name, F.lag(value).over(w))
    change = safe_div((F.col(value) - F.col(prev_name)) * F.lit(100.0), F.col(prev_name))
    return out.withColumn(growth_name, round_half_away(change, places))


def share_of_group(df: DataFrame, keys: Sequence[str], value: str, places: int = 1,
                   name: str = "share_pct") -> DataFrame:
    """Percentage of the group total; NULL when that total is 0."""
    total = F.sum(value).over(Window.partitionBy(*keys))
    return df.withColumn(name, round_half_away(safe_div(F.col(value) * F.lit(100.0), total), places))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 5,
                    rank_name: str = "rank") -> DataFrame:
    """At most ``k`` rows per group by a total order.

    Filtering directly on the row number lets Spark plan a group limit that
    keeps only k rows per group before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def scale_by_max(df: DataFrame, value: str, name: str) -> DataFrame:
    """Divide by the maximum over all rows, NULL when it is NULL or 0.

    The maximum is a scalar subquery, evaluated once, instead of an
    unpartitioned window that would pull every row into one task.
    """
    m = df.select(F.max(value)).scalar()
    return df.withColumn(name, safe_div(F.col(value), m))
