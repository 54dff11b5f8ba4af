"""Country-code tables: cleaning, last-wins lookup, overlay and reporter lookups."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions import strip_space, zero_pad
from tradeloom.operators.joins import bounded_broadcast
from tradeloom.operators.ranking import global_positions

Codes = DataFrame | Iterable[str] | None


def is_all(selection) -> bool:
    """``None`` and the exact list ``["all"]`` both mean "every country"."""
    if selection is None:
        return True
    if isinstance(selection, DataFrame):
        return False
    if isinstance(selection, str):
        return selection == "all"
    items = list(selection)
    return items == ["all"]


def _as_frame(spark: SparkSession, codes: DataFrame | Iterable[str], name: str) -> DataFrame:
    """A one-column DataFrame of codes from a list or a DataFrame."""
    if isinstance(codes, DataFrame):
        return codes.select(F.col(codes.columns[0]).cast("string").alias(name))
    return spark.createDataFrame([(c,) for c in codes], f"{name} string")


def normalize_country_codes(codes: DataFrame) -> DataFrame:
    """Trim and upper-case ISO3; trim and zero-pad the numeric code.

    White space of any kind (tabs and no-break spaces included) is removed
    from both ends only. Codes shorter than three characters are left-padded
    with zeros; longer ones are never cut. Other columns pass through.
    """
    cols = []
    for c in codes.columns:
        if c == "ISO3":
            cols.append(F.upper(strip_space("ISO3")).alias("ISO3"))
        elif c == "CountryCode":
            cols.append(zero_pad(strip_space("CountryCode"), 3).alias("CountryCode"))
        else:
            cols.append(F.col(c))
    return codes.select(*cols)


def last_wins_lookup(df: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """One ``value`` per ``key``: the one on the row with the greatest ``order``.

    Rows whose key or value is NULL or empty are dropped first, so a blank cell
    never becomes a mapping. ``max_by`` is a partial aggregate, so the map side
    combines before the shuffle.
    """
    usable = (
        F.col(key).isNotNull()
        & (F.col(key) != "")
        & F.col(value).isNotNull()
        & (F.col(value) != "")
    )
    return (
        df.where(usable)
        .groupBy(key)
        .agg(F.max_by(F.col(value), F.col(order)).alias(value))
    )


def overlay_country_codes(user_map: DataFrame | None, overrides: DataFrame) -> DataFrame:
    """Unite a user code map with the built-in codes; the built-in code wins.

    Output columns ``ISO3``, ``CountryCode`` and ``source`` (``builtin`` or
    ``user``). Without a user map the built-in codes stand alone. Both tables
    are stacked with a priority and reduced per ISO3, which takes one small
    aggregation and no join.
    """
    b = overrides.select("ISO3", "CountryCode", F.lit(1).alias("_prio"))
    rows = b if user_map is None else user_map.select("ISO3", "CountryCode", F.lit(0).alias("_prio")).unionByName(b)
    return rows.groupBy("ISO3").agg(
        F.max_by("CountryCode", F.struct("_prio", "CountryCode")).alias("CountryCode"),
        F.when(F.max("_prio") == 1, F.lit("builtin")).otherwise(F.lit("user")).alias("source"),
    )


def prepare_country_codes(user_codes: DataFrame | None, overrides: DataFrame) -> DataFrame:
    """The ISO3 to numeric-code table: cleaned user rows, last wins, built-ins on top."""
    user_map = None
    if user_codes is not None:
        user_map = last_wins_lookup(
            normalize_country_codes(user_codes), "ISO3", "CountryCode", "row_id"
        )
    return overlay_country_codes(user_map, overrides).select("ISO3", "CountryCode")


def country_universe(codes: DataFrame, reporters: Codes = None, partners: Codes = None) -> DataFrame:
    """Distinct upper-cased countries of the reporter and partner requests.

    ``None`` (or ``["all"]``) stands for every ISO3 of ``codes``. A stray
    ``ALL`` is dropped, and listed codes are not checked against the table.
    """
    spark = codes.sparkSession
    parts = []
    for sel in (reporters, partners):
        if is_all(sel):
            parts.append(codes.select(F.col("ISO3").alias("ISO3")))
        else:
            parts.append(_as_frame(spark, sel, "ISO3"))
    u = parts[0].unionByName(parts[1]).select(F.upper("ISO3").alias("ISO3"))
    return u.where(F.col("ISO3").isNotNull() & (F.col("ISO3") != "ALL")).distinct()


def resolve_reporters(codes: DataFrame, reporters: Codes = None) -> DataFrame:
    """Requested reporter ISO3 codes with their numeric codes.

    One row per distinct upper-cased request; ``CountryCode`` is NULL for a
    code the table lacks (see :func:`unresolved_reporters`). With ``None`` or
    ``["all"]`` every row of the code table is returned.
    """
    if is_all(reporters):
        return codes.select("ISO3", "CountryCode")
    req = _as_frame(codes.sparkSession, reporters, "ISO3").select(F.upper("ISO3").alias("ISO3"))
    req = req.where(F.col("ISO3").isNotNull()).distinct()
    return req.join(bounded_broadcast(codes.select("ISO3", "CountryCode")), "ISO3", "left")


def unresolved_reporters(resolved: DataFrame) -> DataFrame:
    """The requested reporters that got no numeric code; they get no trade."""
    return resolved.where(F.col("CountryCode").isNull()).select("ISO3")


def reporter_code_set(resolved: DataFrame) -> DataFrame:
    """Distinct numeric reporter codes, as the column ``reporterCode``."""
    return (
        resolved.where(F.col("CountryCode").isNotNull())
        .select(F.col("CountryCode").alias("reporterCode"))
        .distinct()
    )


def sorted_keys(codes: DataFrame, column: str = "CountryCode", name: str = "reporterCode") -> DataFrame:
    """Distinct codes with their 1-based position in ascending code-point order."""
    d = codes.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()
    return global_positions(d, name, "position")


def unknown_reporter_codes(trade: DataFrame, codes: DataFrame) -> DataFrame:
    """Trade rows whose reporter code the code table lacks, counted per code.

    Such rows are dropped by a run; this lists them so the code table can be
    fixed. The anti-join against the broadcast code set keeps the facts in
    place, and the count is combined map-side before its small shuffle.
    """
    known = bounded_broadcast(
        codes.select(F.col("CountryCode").alias("reporterCode")).where(F.col("reporterCode").isNotNull()).distinct()
    )
    return (
        trade.select("reporterCode", "reporterISO")
        .join(known, "reporterCode", "left_anti")
        .groupBy("reporterCode", "reporterISO")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
