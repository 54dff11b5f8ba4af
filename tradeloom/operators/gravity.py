"""Country-pair attributes: selection, number reading and the symmetric collapse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions import canonical_pair, pair_key, quoted, read_number
from tradeloom.functions.text import null_tokens_sql

# The directed pair attributes a gravity source may carry, in catalog order.
# These names must match the source's column names.
GRAVITY_ATTRIBUTES = (
    "distw_harmonic", "distw_arithmetic", "distw_harmonic_jh", "distw_arithmetic_jh", "dist",
    "main_city_source_o", "main_city_source_d", "distcap",
    "contig", "diplo_disagreement", "scaled_sci_2021",
    "comlang_off", "comlang_ethno",
    "comcol", "col45",
    "legal_old_o", "legal_old_d", "legal_new_o", "legal_new_d",
    "comleg_pretrans", "comleg_posttrans", "transition_legalchange",
    "comrelig",
    "heg_o", "heg_d",
    "col_dep_ever", "col_dep", "col_dep_end_year", "col_dep_end_conflict",
    "empire",
    "sibling_ever", "sibling", "sever_year", "sib_conflict",
)

# The attributes attached to a trade panel unless others are requested.
DEFAULT_GRAVITY_VARIABLES = ("distw_harmonic", "contig", "comlang_off")

ORIGIN, DESTINATION = "iso3_o", "iso3_d"


def gravity_columns(available: Sequence[str], variables: Sequence[str] | str | None) -> list[str]:
    """The attributes to keep, in order.

    ``"all"`` (or ``["all"]``, or ``None``) keeps every catalogued attribute
    present, in catalog order. A list keeps the requested names present, in
    request order; names the source lacks are ignored.
    """
    have = set(available)
    if variables is None or variables == "all" or list(variables) == ["all"]:
        return [c for c in GRAVITY_ATTRIBUTES if c in have]
    return [c for c in variables if c in have and c not in (ORIGIN, DESTINATION)]


def null_text_tokens(raw: DataFrame, keep: Sequence[str] = ("row_id",)) -> DataFrame:
    """Null the whole-value missing markers in every text column."""
    exprs = []
    for f in raw.schema.fields:
        q = quoted(f.name)
        if f.name in keep or f.dataType.typeName() != "string":
            exprs.append(q)
        else:
            exprs.append(f"{null_tokens_sql(q)} AS {q}")
    return raw.selectExpr(*exprs)


def select_gravity_variables(
    raw: DataFrame, variables: Sequence[str] | str | None, order: str = "row_id"
) -> DataFrame | None:
    """Keep the order column, both country codes and the chosen attributes.

    Returns ``None`` when the source lacks either country code or none of the
    requested attributes, which disables gravity enrichment downstream.
    """
    if ORIGIN not in raw.columns or DESTINATION not in raw.columns:
        return None
    keep = gravity_columns(raw.columns, variables)
    if not keep:
        return None
    lead = [order] if order in raw.columns else []
    return raw.select(*lead, ORIGIN, DESTINATION, *keep)


def coerce_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Read catalogued attributes as DOUBLE; text that is not a number becomes NULL.

    ``columns`` defaults to every catalogued attribute present. Columns outside
    the catalog stay text, in place.
    """
    targets = set(GRAVITY_ATTRIBUTES if columns is None else columns) & set(GRAVITY_ATTRIBUTES)
    return df.select(
        *[read_number(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def with_canonical_pair(df: DataFrame, left: str = ORIGIN, right: str = DESTINATION) -> DataFrame:
    """Add ``key_a`` and ``key_b``, the direction-free ends of each pair."""
    key_a, key_b = canonical_pair(left, right)
    return df.withColumns({"key_a": key_a, "key_b": key_b})


def collapse_symmetric(df: DataFrame, attributes: Sequence[str], order: str = "row_id") -> DataFrame:
    """One row per unordered pair; each attribute takes its first non-NULL value.

    "First" is the lowest ``order`` among rows where that attribute is present,
    chosen independently per attribute across both directions, all years and
    repeats. Rows without both keys are dropped. ``min_by`` with the order
    nulled where the value is missing skips missing values and combines
    map-side; groups are country pairs, so none can grow with the facts.
    """
    aggs = [
        F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c)
        for c in attributes
    ]
    return (
        df.where(F.col("key_a").isNotNull() & F.col("key_b").isNotNull())
        .groupBy("key_a", "key_b")
        .agg(*aggs)
    )


def symmetric_gravity(collapsed: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """The collapsed pairs keyed by ``cepii_key`` (``key_a-key_b``)."""
    return collapsed.select(
        F.concat(F.col("key_a"), F.lit("-"), F.col("key_b")).alias("cepii_key"),
        *[F.col(c) for c in attributes],
    )


def with_pair_key(df: DataFrame, left: str, right: str, name: str = "pair_key") -> DataFrame:
    """Add the direction-free text key of two code columns."""
    return df.withColumn(name, pair_key(left, right))
