import math

import duckdb
import pytest

from strata.jobs import economy, loads, sales, stats, weather
from strata.reference_sql import reference_sql, stable_column_sql

JOBS = {n: getattr(m, n) for m in (sales, economy, weather, stats, loads) for n in dir(m)}
LANDED = ("drop_files", "drop_lines", "indicator_pages", "weather_calls", "stat_lines", "transit_feeds")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows(result):
    return sorted((tuple(norm(x) for x in r) for r in result), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_plans_match_reference_sql(spark, data_dir, folder):
    src = data_dir / folder
    if not src.exists():
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{src}/{t}.parquet'")
    failures = []
    for name, sql in reference_sql().items():
        expected = rows(con.execute(sql).fetchall())
        got = rows(JOBS[name](spark, str(src)).collect())
        if expected != got:
            failures.append(name)
    for name, sql in stable_column_sql().items():
        expected = rows(con.execute(sql).fetchall())
        df = JOBS[name](spark, str(src))
        got = rows(df.select(*con.sql(sql).columns).collect())
        if expected != got:
            failures.append(name)
    assert failures == []
