"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.session import settle

#: A key with more than the number of all rows divided by this is frequent; there are fewer than this many.
FREQUENT = 10_000


def join_counted(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with what ``table`` holds for their ``key``; rows whose key it lacks are left out.

    ``table`` has one row for each key, not null, and in column ``n`` how many of ``rows`` have it.
    The few frequent keys are sent to all tasks, so that their rows stay where they are; only the
    others are dealt by key. ``table`` is computed once; ``rows`` are read twice.
    """
    table = settle(table)
    frequent = F.col("n") > (table.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    often = F.broadcast(table.where(frequent).drop("n"))
    rest = rows.join(often.select(key), key, "left_anti").join(table.where(~frequent).drop("n"), key)
    return rows.join(often, key).unionByName(rest)
