"""Reference SQL (DuckDB dialect) for the datasets it can state, used to check the Spark plans.

Each ``plans/sql/<dataset>.sql`` file is the final SELECT of one dataset; the
shared parsing steps (``sales_rows``, ``indicator_rows``, ``weather_rows``)
are common table expressions prepended to the queries that use them. The SQL
runs over the landed tables registered as views under their own names.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
_PRELUDES = {
    "sales_rows": ("taken", "checked", "parsed", "sales", "silver"),
    "indicator_rows": ("ind", "latest", "econ", "cost"),
    "weather_rows": ("readings", "weather_daily"),
    "stat_rows": ("stat_rows",),
}


def _uses(sql: str, names: tuple[str, ...]) -> bool:
    return any(re.search(rf"\b(FROM|JOIN)\s+{n}\b", sql) for n in names)


def compose(body: str) -> str:
    ctes = [(SQL_DIR / f"{p}.sql").read_text() for p, names in _PRELUDES.items() if _uses(body, names)]
    ctes = [re.sub(r"^--.*\n", "", c, flags=re.M).strip() for c in ctes]
    return (f"WITH {', '.join(ctes)}\n{body}" if ctes else body).strip()


def reference_sql() -> dict[str, str]:
    """Dataset name → complete DuckDB query."""
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem in _PRELUDES:
            continue
        out[path.stem] = compose(path.read_text())
    return out


def stable_column_sql() -> dict[str, str]:
    """Dataset name → DuckDB query for the columns that do not carry the run's own time.

    Datasets stamped with the time of the run (``_ingested_at``) cannot be
    stated whole; these queries state every other column.
    """
    folder = SQL_DIR / "stable_columns"
    return {path.stem: compose(path.read_text()) for path in sorted(folder.glob("*.sql"))}
