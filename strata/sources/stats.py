"""Wide tab-separated statistics downloads, landed one text line per row.

Line 1 of a download is the header: its first cell names the key dimensions
and later cells are the periods. Each data cell becomes one long row of
(dataset, keys, geo, time, value, flag). The header table has one row per
download and is broadcast behind a size check; cells are exploded with their
positions, so no cell is matched by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.columns import strip_white
from strata.operators.joins import bounded_broadcast

STAT_COLUMNS = ("fetch_id", "fetched_at", "dataset", "keys", "geo", "time", "value", "flag")
_NUMBER = r"^([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))(.*)$"


def reshape_stat_lines(stat_lines: DataFrame) -> DataFrame:
    """Long rows (``STAT_COLUMNS`` plus ``line_no``) from every download with data lines.

    A cell beyond the header's last period has no ``time``.
    """
    headers = stat_lines.where(F.col("line_no") == 1).select(
        "fetch_id", F.split("line", "\t", -1).alias("_h"))
    headers = headers.select("fetch_id", F.transform(F.slice("_h", 2, F.size("_h")), strip_white).alias("periods"))
    data = stat_lines.where(F.col("line_no") > 1).select(
        "fetch_id", "fetched_at", "dataset", "line_no", F.split("line", "\t", -1).alias("cells"))
    joined = data.join(bounded_broadcast(headers), "fetch_id")
    cells = joined.select(
        "fetch_id", "fetched_at", "dataset", "line_no", "periods",
        F.col("cells")[0].alias("keys"),
        F.posexplode(F.slice("cells", 2, F.size("cells"))).alias("pos", "cell"))
    trimmed = strip_white("cell")
    number = F.regexp_extract(trimmed, _NUMBER, 1)
    rest = strip_white(F.regexp_extract(trimmed, _NUMBER, 2))
    is_number = trimmed.rlike(_NUMBER)
    value = F.when(is_number, number.try_cast("double"))
    flag = (F.when(trimmed == ":", F.lit(None).cast("string"))
            .when(is_number, F.when(rest != "", rest))
            .otherwise(trimmed))
    return cells.select(
        "fetch_id", "fetched_at", "dataset", "keys",
        F.element_at(F.split("keys", ",", -1), -1).alias("geo"),
        F.get("periods", F.col("pos")).alias("time"),
        value.alias("value"), flag.alias("flag"), "line_no")


def latest_stat_values(rows: DataFrame) -> DataFrame:
    """Current value of every (dataset, keys, time) from the newest download holding it."""
    ranked = rows.select("*", (-F.col("line_no")).alias("_first_line"))
    payload = F.struct("fetched_at", "fetch_id", "_first_line", "geo", "value", "flag")
    best = ranked.groupBy("dataset", "keys", "time").agg(F.max(payload).alias("b"))
    return best.select("dataset", "keys", "time", F.col("b.geo").alias("geo"), F.col("b.value").alias("value"),
                       F.col("b.flag").alias("flag"), F.col("b.fetched_at").alias("fetched_at"))
