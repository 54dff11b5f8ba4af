"""Revisions of trade records: the current row of each record, and what was known earlier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.trade import derive_year

# What identifies a trade record, whatever values it was reported with.
RECORD_KEY = (
    "year", "typeCode", "freqCode", "reporterCode", "flowCode", "partnerCode",
    "partner2Code", "clCode", "cmdCode", "customsCode", "motCode",
)

# What a revision may change. Among rows landed at the same time the greatest of
# these, compared in this order with NULL as least, is the current one.
REVISED = ("trade_value", "quantity", "netWgt", "reporterISO", "partnerISO")


def current_trade(records: DataFrame) -> DataFrame:
    """One row per trade record, taken whole from its latest landed row.

    ``records`` has the columns of a consolidated extract, ``fetched_at`` among
    them; rows without a readable year are left out. ``versions`` counts the
    times at which the record was landed. Repeats are combined before the one
    shuffle, which is by the whole record key, so a record landed over and over
    costs no more than any other. A condition on key columns can be put before
    this function: it keeps or drops all rows of a record alike.
    """
    newest = F.max(F.struct("fetched_at", *REVISED)).alias("newest")
    versions = F.array_size(F.collect_set("fetched_at")).cast("long").alias("versions")
    rows = derive_year(records).where(F.col("year").isNotNull())
    found = rows.groupBy(*RECORD_KEY).agg(newest, versions)
    values = [F.col(f"newest.{c}").alias(c) for c in ("reporterISO", "partnerISO", "quantity", "netWgt", "trade_value", "fetched_at")]
    return found.select(*RECORD_KEY, *values, "versions")


def trade_vintages(records: DataFrame, vintages: Sequence[int]) -> DataFrame:
    """Records and imports per year and reporter, as known at the end of each vintage year.

    Each record keeps its latest value per vintage through one aggregation, so the
    landed rows are shuffled once however many vintages are asked for. The
    trade value alone decides here, being the first to be compared among rows
    landed at the same time.
    """
    landed = F.struct("fetched_at", "trade_value")
    known = [F.max(F.when(F.year("fetched_at") <= v, landed)).alias(f"v{v}") for v in vintages]
    by_record = derive_year(records).where(F.col("year").isNotNull()).groupBy(*RECORD_KEY).agg(*known)
    each = F.array(*[F.struct(F.lit(v).alias("vintage"), F.col(f"v{v}").alias("row")) for v in vintages])
    rows = by_record.select("year", "reporterCode", F.inline(each)).where(F.col("row").isNotNull())
    return rows.groupBy("vintage", "year", "reporterCode").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("row.trade_value"), F.lit(0.0)).alias("imports"),
    )
