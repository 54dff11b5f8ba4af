"""Measures over current trade records: mirrored flows, specialisation and margins.

All take the rows of :func:`tradeloom.operators.revisions.current_trade` for one
request, so that there is one row per year, reporter, flow, partner and product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IMPORT, EXPORT = "M", "X"

# Partner codes that are no country: the world as a whole, and areas not specified.
WORLD, UNSPECIFIED = "0", "899"


def between_countries(trade: DataFrame) -> DataFrame:
    """Rows whose reporter and partner are both known countries."""
    return trade.where(F.col("reporterCode").isNotNull() & ~F.col("partnerCode").isin(WORLD, UNSPECIFIED))


def mirror_trade(trade: DataFrame) -> DataFrame:
    """What importers report beside what their partners report as exports to them.

    Both reports of a flow are brought to one key and meet in one aggregation,
    which gives what a full outer join of the two sides would with half the
    shuffles. ``reported_by`` tells a missing report from one without a value.
    """
    bought = F.col("flowCode") == IMPORT
    sides = between_countries(trade).where(F.col("flowCode").isin(IMPORT, EXPORT)).select(
        "year",
        F.when(bought, F.col("reporterCode")).otherwise(F.col("partnerCode")).alias("importerCode"),
        F.when(bought, F.col("partnerCode")).otherwise(F.col("reporterCode")).alias("exporterCode"),
        "cmdCode",
        bought.alias("bought"),
        "trade_value",
    )
    flows = sides.groupBy("year", "importerCode", "exporterCode", "cmdCode").agg(
        F.max(F.when(F.col("bought"), F.col("trade_value"))).alias("import_value"),
        F.max(F.when(~F.col("bought"), F.col("trade_value"))).alias("export_value"),
        F.bool_or("bought").alias("by_importer"),
        F.bool_or(~F.col("bought")).alias("by_exporter"),
    )
    reported_by = F.when(F.col("by_importer") & F.col("by_exporter"), "both").when(F.col("by_importer"), "importer").otherwise("exporter")
    return flows.withColumn("reported_by", reported_by).withColumn("gap", F.col("import_value") - F.col("export_value")).drop("by_importer", "by_exporter")


def export_specialisation(trade: DataFrame) -> DataFrame:
    """Exports and revealed comparative advantage per year, reporter and product.

    The advantage is the product's share in the reporter's exports over its share
    in everyone's exports that year, NULL when either can't be taken. Totals are
    summed from one row per reporter and product, never from records.
    """
    sold = trade.where((F.col("flowCode") == EXPORT) & F.col("reporterCode").isNotNull() & ~F.col("partnerCode").eqNullSafe(WORLD))
    cells = sold.groupBy("year", "reporterCode", "cmdCode").agg(F.coalesce(F.sum("trade_value"), F.lit(0.0)).alias("exports"))

    def total(*keys: str):
        return F.nullif(F.sum("exports").over(Window.partitionBy(*keys)), F.lit(0.0))

    own_share = F.col("exports") / total("year", "reporterCode")
    world_share = total("year", "cmdCode") / total("year")
    return cells.withColumn("advantage", own_share / world_share)


def trade_margins(trade: DataFrame) -> DataFrame:
    """Each reporter's yearly change in imports, split by new, ended and kept links.

    A link is a partner and product that the reporter buys. Every link is counted
    in its own year and, as the earlier value, in the next, so one aggregation
    by link compares both years; years without links in both have no row.
    """
    bought = between_countries(trade).where((F.col("flowCode") == IMPORT) & (F.col("trade_value") > 0))
    nothing = F.lit(None).cast("double")
    both_years = F.array(
        F.struct(F.col("year").alias("year"), F.col("trade_value").alias("now"), nothing.alias("before")),
        F.struct((F.col("year") + 1).alias("year"), nothing.alias("now"), F.col("trade_value").alias("before")),
    )
    links = bought.select("reporterCode", "partnerCode", "cmdCode", F.inline(both_years))
    links = links.groupBy("year", "reporterCode", "partnerCode", "cmdCode").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    new, ended = F.col("before").isNull(), F.col("now").isNull()
    kept = ~new & ~ended

    def summed(which, value):
        return F.sum(F.when(which, value).otherwise(0.0))

    changes = links.groupBy("year", "reporterCode").agg(
        F.count_if(new).alias("new_links"),
        F.count_if(ended).alias("ended_links"),
        F.count_if(kept).alias("kept_links"),
        summed(new, F.col("now")).alias("new_value"),
        summed(ended, F.col("before")).alias("ended_value"),
        summed(kept, F.col("now") - F.col("before")).alias("kept_change"),
    )
    return changes.where("new_links + kept_links > 0 AND ended_links + kept_links > 0")
