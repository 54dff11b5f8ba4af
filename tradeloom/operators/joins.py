"""Join helpers: size-checked broadcasts and order-keeping left merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions import quoted
from tradeloom.session import settle

# Largest dimension, in estimated bytes, that is shipped whole to every task.
# The dimensions of a trade panel are keyed by country, country-year or
# country pair, so they stay far below this however large the facts grow.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024

# Rows in memory may take this many times the bytes of their compressed files.
EXPANSION = 10

# Largest derived table, in rows, that is broadcast after counting it.
BROADCAST_MAX_ROWS = 2_000_000


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or ``None`` if unavailable.

    Without column statistics the estimate starts from the sizes of the files
    scanned, which are compressed; :data:`EXPANSION` allows for that.
    """
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark a dimension for broadcast when its estimated size is at most ``max_bytes``.

    The check costs no job. A dimension above the bound is returned unhinted,
    and the planner falls back to a shuffle join (with adaptive skew handling)
    instead of shipping it whole. Where no estimate is available the rows are
    counted instead.
    """
    size = estimated_bytes(df)
    if size is None:
        return counted_broadcast(df)
    return F.broadcast(df) if size * EXPANSION <= max_bytes else df


def counted_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Write a small derived table once and broadcast it if it has at most ``max_rows`` rows.

    For tables whose estimate says nothing (a few rows summarising a large
    input). The join that follows reads the written rows without recomputing;
    the count stops reading once it passes ``max_rows``.
    """
    df = settle(df)
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def left_merge(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    drop_right_keys: bool = True,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Left outer equi-join that keeps the left columns where they are.

    The output is every left column in its place, then the right non-key
    columns. Non-key names present on both sides get ``suffixes`` (compared
    case-insensitively, as Spark resolves names). Keys match by plain
    equality; dimension keys are never NULL. A broadcast mark on ``right``
    is kept.
    """
    right_keys = set(right_on) if drop_right_keys else set()
    right_vals = [c for c in right.columns if c not in right_keys]
    left_lower = {c.lower() for c in left.columns}
    right_lower = {c.lower() for c in right_vals}

    tag = "__r"
    r = right.toDF(*[f"{tag}{i}" for i in range(len(right.columns))])
    rname = dict(zip(right.columns, r.columns))
    cond = None
    for lk, rk in zip(left_on, right_on):
        term = left[quoted(lk)] == r[rname[rk]]
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, "left")

    # Left names and the tagged right names are distinct, so the output can be
    # selected by name in one projection.
    out = []
    for c in left.columns:
        alias = c + suffixes[0] if c.lower() in right_lower else c
        out.append(f"{quoted(c)} AS {quoted(alias)}")
    for c in right_vals:
        alias = c + suffixes[1] if c.lower() in left_lower else c
        out.append(f"{quoted(rname[c])} AS {quoted(alias)}")
    return joined.selectExpr(*out)
