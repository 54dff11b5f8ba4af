"""The enriched panel: indicators for both countries and direction-free pair attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions import canonical_pair, pair_key
from tradeloom.operators.joins import bounded_broadcast, left_merge
from tradeloom.operators.trade import derive_year

ROLES = {"reporter": "reporterISO", "partner": "partnerISO"}


def suffix_role(indicators: DataFrame, role: str) -> DataFrame:
    """Indicator table in one role: keys renamed to match the facts, values suffixed.

    ``countryISO`` becomes ``reporterISO`` or ``partnerISO``, ``Year`` becomes
    ``year``, and every other column gets ``_reporter`` or ``_partner``.
    """
    names = []
    for c in indicators.columns:
        if c == "countryISO":
            names.append(ROLES[role])
        elif c == "Year":
            names.append("year")
        else:
            names.append(f"{c}_{role}")
    return indicators.toDF(*names)


def attach_indicators(trade: DataFrame, indicators: DataFrame, role: str) -> DataFrame:
    """Add one role's indicators for the record's year; unmatched rows get NULLs.

    The indicator table has one row per country-year, so it is broadcast
    (after its size check) and the join adds no rows and never shuffles the
    facts.
    """
    dim = bounded_broadcast(suffix_role(indicators, role))
    key = ROLES[role]
    return left_merge(trade, dim, [key, "year"], [key, "year"])


def attach_gravity(trade: DataFrame, gravity: DataFrame | None) -> DataFrame:
    """Add pair attributes whichever way the trade flows, ignoring year.

    The record's key is ``lesser-greater`` of its two codes (NULL when either is
    missing), matched to ``cepii_key`` of the collapsed pair table. The pair
    table has one row per unordered pair and is broadcast; no helper key is
    left behind. A ``None`` table (gravity disabled) returns ``trade`` as is.
    """
    if gravity is None or "reporterISO" not in trade.columns or "partnerISO" not in trade.columns:
        return trade
    key = "__pair_key"
    keyed = trade.withColumn(key, pair_key("reporterISO", "partnerISO"))
    dim = bounded_broadcast(gravity)
    return left_merge(keyed, dim, [key], ["cepii_key"]).drop(key)


def build_panel(trade: DataFrame, indicators: DataFrame | None, gravity: DataFrame | None) -> DataFrame:
    """Trade records with both countries' indicators and the pair attributes.

    ``period`` is replaced in place by an INT ``year``. The panel has exactly
    one row per trade row: every dimension is unique on its join key. The
    whole enrichment is one pipelined stage of broadcast hash joins over the
    facts.
    """
    panel = derive_year(trade)
    if indicators is not None:
        panel = attach_indicators(panel, indicators, "reporter")
        panel = attach_indicators(panel, indicators, "partner")
    return attach_gravity(panel, gravity)


def indicator_gaps(panel: DataFrame, indicators: DataFrame) -> DataFrame:
    """Country-years that panel rows need but the indicator table lacks, per role.

    Both roles come from one scan of the panel: each row yields a
    ``(role, code)`` pair per role, counted per ``(role, code, year)`` with
    map-side combining. The small counts are then anti-joined to the indicator
    keys. An indicator row that exists with NULL values is not a gap.
    """
    roles = F.array(
        *[F.struct(F.lit(r).alias("role"), F.col(c).alias("countryISO")) for r, c in ROLES.items()]
    )
    need = (
        panel.select("year", F.inline(roles))
        .where(F.col("countryISO").isNotNull() & F.col("year").isNotNull())
        .groupBy("role", "countryISO", "year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    have = bounded_broadcast(
        indicators.select("countryISO", F.col("Year").cast("int").alias("year")).distinct()
    )
    return need.join(have, ["countryISO", "year"], "left_anti").select(
        "role", "countryISO", F.col("year").cast("int").alias("year"), "rows"
    )


def gravity_gaps(panel: DataFrame, gravity: DataFrame) -> DataFrame:
    """Unordered pairs in the panel with no pair-attribute row, with rows affected.

    Rows are counted per pair (map-side combined) before the anti-join, so the
    facts are reduced to one row per pair before anything is shuffled.
    """
    key_a, key_b = canonical_pair("reporterISO", "partnerISO")
    pairs = (
        panel.select(key_a.alias("key_a"), key_b.alias("key_b"))
        .where(F.col("key_a").isNotNull())
        .groupBy("key_a", "key_b")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("cepii_key", F.concat("key_a", F.lit("-"), "key_b"))
    )
    keys = bounded_broadcast(gravity.select("cepii_key").distinct())
    return pairs.join(keys, "cepii_key", "left_anti").select("key_a", "key_b", "rows")


def determined_columns(indicators: DataFrame | None, gravity: DataFrame | None) -> dict[tuple[str, ...], list[str]]:
    """Panel columns that do not vary by record, by the columns that fix them.

    They are known by the tables that were attached, not by their names, as a trade
    record may have columns of its own that end in ``_reporter`` or ``_partner``.
    """
    out = {}
    if indicators is not None:
        for role, code in ROLES.items():
            out[(code, "year")] = [c for c in suffix_role(indicators, role).columns if c not in (code, "year")]
    if gravity is not None:
        out[tuple(ROLES.values())] = [c for c in gravity.columns if c != "cepii_key"]
    return out
