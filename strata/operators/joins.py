"""Join helpers.

Broadcasting is only used behind a proven size bound: either the side is a
fixed dimension, or its row count is checked (cheaply, from a table whose
count bounds it) before the plan is built. Beyond the bound the join is left
to Spark's shuffle join with adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a derived per-file or per-request table may have to be broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def dimension(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A small literal table (rates, city maps, rules); always safe to broadcast."""
    return F.broadcast(spark.createDataFrame(list(rows), schema))


def row_bound(df: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> int:
    """Number of rows of ``df``, counting at most ``limit + 1``."""
    return df.limit(limit + 1).count()


def bounded_broadcast(small: DataFrame, bound: int | None = None, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``small`` when its row count (or a known upper ``bound``) is within ``limit``."""
    n = bound if bound is not None else row_bound(small, limit)
    return F.broadcast(small) if n <= limit else small


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str] | Column, how: str = "inner",
               bound: int | None = None, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    return big.join(bounded_broadcast(small, bound, limit), on, how)
