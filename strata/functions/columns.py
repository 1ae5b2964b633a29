"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# One CSV field after a separating comma: a quoted field (with "" for a quote) and what follows it, or a bare run.
# Possessive repeats never backtrack, so a long field costs no stack.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)"'
_CSV_FIELD = f",({_QUOTED}[^,]*|[^,]*)"
_WHITE = r"^\s+|\s+$"


def with_computed_once(df, name: str, expr: Column):
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Filters on columns derived from an aliased expression are normally pushed
    below the projection by substituting the expression into every predicate,
    which would re-run an expensive parse (regex tokenising, JSON) once per
    reference. Producing the value from a one-element generator keeps it a
    plain attribute that predicates can only reference.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(x: str | Column, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals.

    Scaling first rounds the binary value rather than its shortest decimal
    rendering, so 1.005 becomes 1.0, as in most SQL engines; a negative zero
    comes back as 0.0.
    """
    scale = float(10**places)
    r = F.round(col(x) * F.lit(scale), 0) / F.lit(scale)
    return F.when(r == 0, F.lit(0.0)).otherwise(r)


def safe_div(a: str | Column, b: str | Column) -> Column:
    """a / b, NULL when b is NULL or 0 (never raises under ANSI mode)."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def exact_sum(x: str | Column, scale: int = 10) -> Column:
    """Sum of doubles as an exact decimal, returned as a double.

    The result does not depend on the order in which partitions are combined,
    so reruns and repartitioned plans give identical values. A group with a
    value that no such decimal holds is summed as doubles instead.
    """
    value = col(x).cast("double")
    exact = value.try_cast(f"decimal(28,{scale})")
    return F.when(F.count(exact) == F.count(value), F.sum(exact).cast("double")).otherwise(F.sum(value))


def exact_avg(x: str | Column, scale: int = 10) -> Column:
    """Mean of the non-NULL values, order independent (see ``exact_sum``)."""
    return F.try_divide(exact_sum(x, scale), F.count(col(x)).cast("double"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date in UTC of a ``timestamp`` column, whatever the session zone."""
    wall = F.to_utc_timestamp(col(ts), F.current_timezone()).cast("timestamp_ntz")
    return F.to_date(wall)


def utc_wall_clock(ts: str | Column) -> Column:
    """UTC wall-clock time (``timestamp_ntz``) of a ``timestamp`` column."""
    return F.to_utc_timestamp(col(ts), F.current_timezone()).cast("timestamp_ntz")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def strip_white(s: str | Column) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    return F.regexp_replace(col(s), _WHITE, "")


def strip_bom(s: str | Column) -> Column:
    return F.regexp_replace(col(s), "^\ufeff", "")


def csv_tokens(line: str | Column) -> Column:
    """Split one CSV record into its raw fields, quotes still in place.

    A comma is put in front so that every field is matched together with the
    comma before it; this keeps leading empty fields.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), col(line)), F.lit(_CSV_FIELD), 1)


def csv_unquote(token: str | Column) -> Column:
    """Value of a raw CSV field: surrounding quotes removed, "" turned into ", text after the closing quote kept."""
    t, whole = col(token), f"(?s)^{_QUOTED}(.*)$"
    inner = F.replace(F.regexp_extract(t, whole, 1), F.lit('""'), F.lit('"'))
    return F.when(t.startswith('"') & t.rlike(whole), F.concat(inner, F.regexp_extract(t, whole, 2))).otherwise(t)


def csv_values(line: str | Column) -> Column:
    """All fields of a CSV record as values: unquoted, and an empty field as NULL.

    Works on the whole array with ``transform`` so each field is unquoted once,
    however many columns are later picked from it.
    """
    unquoted = F.transform(csv_tokens(line), csv_unquote)
    return F.transform(unquoted, lambda v: F.when(v != "", v))


def json_value(body: str | Column) -> Column:
    """The one JSON value that a text holds, as a variant; NULL for any other text.

    Inside an array, text after the value is an error or one more element. Objects may repeat a key, and the last value
    counts; Spark refuses such objects unless the session allows them, so that this is set here.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), col(body), F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(elements) == 1, F.get(elements, 0))


def empty_to_null(s: str | Column) -> Column:
    c = col(s)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def field(fields: str | Column, position: str | Column) -> Column:
    """Field at a 1-based position (0 or NULL means absent → NULL)."""
    p = col(position)
    return F.when(p > 0, F.try_element_at(col(fields), p))


def is_int_text(s: str | Column) -> Column:
    return col(s).rlike(r"^[+-]?[0-9]+$")


def is_decimal_text(s: str | Column) -> Column:
    return col(s).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def is_iso_date_text(s: str | Column) -> Column:
    return col(s).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(col(s), "yyyy-MM-dd").isNotNull()


def null_safe_differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)
