"""Text cleaning and number reading as JVM-side column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never round-trips through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole field values that a text source uses for "missing". These are the
# default missing-value markers of the common CSV readers, in their usual order.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# A decimal number: optional sign, digits with at most one decimal point among
# or around them, optional exponent. Anything else (thousands separators,
# words, "..", "1d", "Infinity") is not a number.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Leading or trailing white space, Unicode included (tabs, no-break spaces,
# ideographic spaces) plus the ASCII separator controls that text tools treat
# as white space.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

_INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove all white space from both ends; inner characters stay."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def zero_pad(c: Column | str, width: int = 3) -> Column:
    """Left-pad with zeros to ``width`` characters; longer text is never cut."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def sql_text(value: str) -> str:
    """A SQL string literal of ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


NULL_TOKENS_SQL = ", ".join(sql_text(t) for t in NULL_TOKENS)


def null_tokens_sql(expr: str) -> str:
    """SQL form of :func:`null_tokens` over a SQL expression."""
    return f"CASE WHEN {expr} IN ({NULL_TOKENS_SQL}) THEN CAST(NULL AS STRING) ELSE {expr} END"


def null_tokens(c: Column | str) -> Column:
    """Null out whole values that mean "missing" in text sources."""
    if isinstance(c, str):
        return F.expr(null_tokens_sql("`" + c.replace("`", "``") + "`"))
    return F.when(c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def in_list(c: Column | str, values) -> Column:
    """Membership in a literal list, built as one expression.

    For a column name this is ``name IN (...)``, which reaches a Parquet scan
    as a pushed filter; for a computed column it is an array lookup.
    """
    items = ", ".join(sql_text(v) if isinstance(v, str) else repr(int(v)) for v in values)
    if isinstance(c, str):
        return F.expr(f"`{c.replace('`', '``')}` IN ({items})")
    return F.array_contains(F.expr(f"array({items})"), c)


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating-point NaN into SQL NULL so aggregates skip it."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def read_number(c: Column | str) -> Column:
    """Read text as a DOUBLE when it is a plain decimal number, else NULL.

    Surrounding white space is removed first. The pattern check runs before the
    cast, so ANSI mode never sees malformed input.
    """
    s = strip_space(_col(c).cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.cast("double"))


def read_whole_int(c: Column | str) -> Column:
    """Read text as an INT when it is a whole number in INT range, else NULL.

    ``"2015.0"`` and ``" 2016 "`` give 2015 and 2016; ``"2015.5"``,
    ``"unknown"`` and the empty string give NULL.
    """
    d = read_number(c)
    whole = (F.abs(d) <= F.lit(float(_INT_MAX))) & ((d % F.lit(1.0)) == F.lit(0.0))
    return F.when(whole, d.try_cast("int"))
