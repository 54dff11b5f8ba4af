"""Coverage, missing-data and descriptive-statistics tables over a panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradeloom.functions import nan_to_null, quoted
from tradeloom.operators.joins import counted_broadcast
from tradeloom.operators.quantiles import (
    APPROX_ACCURACY,
    QUARTILES,
    approx_percentile_columns,
    ranked_quantiles,
)
from tradeloom.session import settle

STAT_COLUMNS = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Every numeric column, identifiers and ``year`` included, in table order.

    Text, boolean and timestamp columns are left out.
    """
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC)]


def numeric_column_table(df: DataFrame) -> DataFrame:
    """``(column_name, position)`` of each numeric column; position is 1-based among all columns."""
    rows = [
        (f.name, i + 1)
        for i, f in enumerate(df.schema.fields)
        if isinstance(f.dataType, _NUMERIC)
    ]
    return df.sparkSession.createDataFrame(rows, "column_name string, position int")


def _q(name: str) -> Column:
    return F.col(quoted(name))


def yearly_reporters(panel: DataFrame) -> DataFrame:
    """Distinct non-NULL reporters per non-NULL year."""
    return (
        panel.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.count_distinct("reporterISO").alias("UniqueReporters"))
    )


def country_year_matrix(panel: DataFrame) -> DataFrame:
    """Row counts with reporters down and observed years across, zero-filled.

    The facts are first reduced to one row per (reporter, year) with map-side
    combining; the year list (one entry per observed year) is read from that
    small table and the pivot runs over it.
    """
    # One pass over the panel fills the small table; the year list and the
    # pivot both read it.
    counts = settle(
        panel.where(F.col("reporterISO").isNotNull() & F.col("year").isNotNull())
        .groupBy("reporterISO", "year")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    years = sorted(r["year"] for r in counts.select("year").distinct().collect())
    wide = counts.groupBy("reporterISO").pivot("year", years).agg(F.sum("n"))
    return wide.select(
        "reporterISO", *[F.coalesce(_q(str(y)), F.lit(0)).cast("long").alias(str(y)) for y in years]
    )


def missing_by_year(panel: DataFrame) -> DataFrame:
    """Missing cells per year for every column other than ``year``; NaN counts as missing."""
    aggs = []
    for f in panel.schema.fields:
        if f.name == "year":
            continue
        c = _q(f.name)
        miss = c.isNull() | F.isnan(c) if isinstance(f.dataType, (T.FloatType, T.DoubleType)) else c.isNull()
        aggs.append(F.count_if(miss).cast("long").alias(f.name))
    return panel.where(F.col("year").isNotNull()).groupBy("year").agg(*aggs)


def product_summary(panel: DataFrame) -> DataFrame:
    """Rows per (year, product code)."""
    return (
        panel.where(F.col("year").isNotNull() & F.col("cmdCode").isNotNull())
        .groupBy("year", "cmdCode")
        .agg(F.count(F.lit(1)).alias("ObsCount"))
    )


TRIPLE = ("reporterISO", "partnerISO", "cmdCode")


def unique_combos_by_year(panel: DataFrame) -> DataFrame:
    """Distinct (reporter, partner, product) triples per year; a NULL part is a value.

    Triples are made distinct by grouping on the full (year, triple) key, which
    spreads a hot year over many shuffle partitions, then counted per year.
    """
    return (
        panel.where(F.col("year").isNotNull())
        .select("year", *TRIPLE)
        .distinct()
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("Unique_ReporterPartnerCmd_Combos"))
    )


def unique_combos_by_year_approx(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct triples per year with a HyperLogLog++ sketch.

    Each part is paired with its NULL flag so that triples differing only in
    where a NULL sits hash differently. ``rsd=0.01`` keeps the error well
    inside 5 percent.
    """
    parts = []
    for c in TRIPLE:
        parts += [F.col(c), F.col(c).isNull()]
    return (
        panel.where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.approx_count_distinct(F.struct(*parts), rsd).alias("Unique_ReporterPartnerCmd_Combos"))
    )


def long_values(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``(key, variable, value)`` for every row and listed column; NaN becomes NULL.

    Rows with a NULL key are dropped. Built with one generator inside the scan
    stage, no shuffle.
    """
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("variable"), nan_to_null(_q(c).cast("double")).alias("value"))
            for c in columns
        ]
    )
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias(key), F.inline(entries))


def value_counts(
    panel: DataFrame, key: str, columns: Sequence[str], determined: Mapping[tuple[str, ...], Sequence[str]]
) -> DataFrame:
    """``(key, variable, value, _n)``: how often each value occurs in a group, NULL included.

    ``determined`` names columns that other columns fix, such as a country's
    indicators by country and year. Those are counted once per combination
    before they are melted, so only columns that vary by record are melted
    row by row.
    """

    def melt(df: DataFrame, names: Sequence[str], count: Column) -> DataFrame:
        entries = [F.struct(F.lit(c).alias("variable"), nan_to_null(_q(c).cast("double")).alias("value")) for c in names]
        return df.select(F.col(key), count.alias("_n"), F.inline(F.array(*entries)))

    rows = panel.where(F.col(key).isNotNull())
    parts, rest = [], list(columns)
    for by, names in determined.items():
        names = [c for c in names if c in rest and c != key and c not in by]
        if names:
            rest = [c for c in rest if c not in names]
            fixed = rows.groupBy(*dict.fromkeys([key, *by])).agg(F.count(F.lit(1)).alias("_rows"), *[F.first(_q(c)).alias(c) for c in names])
            parts.append(melt(fixed, names, F.col("_rows")))
    if rest:
        parts.append(melt(rows, rest, F.lit(1).cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy(key, "variable", "value").agg(F.sum("_n").alias("_n"))


def describe_by(
    panel: DataFrame,
    key: str,
    columns: Sequence[str] | None = None,
    approx: bool = False,
    accuracy: int = APPROX_ACCURACY,
    determined: Mapping[tuple[str, ...], Sequence[str]] | None = None,
) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max of each numeric column per key.

    Long layout: one row per ``(key, variable)``. Values are the column's
    non-NULL values in the group (NaN counts as NULL); ``std`` is NULL below two
    values and a variable with no values keeps its row with count 0.
    Quartiles are interpolated at position ``(n - 1) p``. Exact statistics all
    come from one table of counts per value (see :func:`value_counts` for
    ``determined``); ``approx=True`` uses a quantile sketch with rank error at
    most ``n / accuracy``.
    """
    cols = list(columns) if columns is not None else numeric_columns(panel)
    names = ("p25", "p50", "p75")
    if approx:
        v = F.col("value")
        stats = long_values(panel, key, cols).groupBy(key, "variable").agg(
            F.count(v).alias("count"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            *approx_percentile_columns(v, QUARTILES, names, accuracy),
        )
    else:
        stats = _exact_stats(settle(value_counts(panel, key, cols, determined or {})), key, names)
    # A group of identical values has deviation exactly 0; summing can leave
    # rounding noise there.
    std = F.when((F.col("count") >= 2) & (F.col("min") == F.col("max")), F.lit(0.0)).otherwise(F.col("std"))
    return stats.select(
        key,
        "variable",
        F.col("count").cast("long").alias("count"),
        F.col("mean").cast("double").alias("mean"),
        std.cast("double").alias("std"),
        *[F.col(c).cast("double").alias(c) for c in ("min", "p25", "p50", "p75", "max")],
    )


def _exact_stats(counts: DataFrame, key: str, names: Sequence[str]) -> DataFrame:
    """Exact statistics from counts per value; squares are summed around the mean."""
    keys = [key, "variable"]
    v, n = F.col("value"), F.when(F.col("value").isNotNull(), F.col("_n")).otherwise(0)
    # One row per group and variable: small, so no group's values meet in one task for it.
    base = counted_broadcast(counts.groupBy(*keys).agg(
        F.sum(n).alias("count"),
        (F.sum(v * n) / F.nullif(F.sum(n), F.lit(0))).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ))
    apart = counts.where(v.isNotNull()).join(base.select(*keys, "mean"), keys).groupBy(*keys)
    squares = apart.agg(F.sum(F.col("_n") * F.pow(v - F.col("mean"), F.lit(2))).alias("squares"))
    quartiles = ranked_quantiles(counts, keys, "value", QUARTILES, names, weight="_n")
    std = F.when(F.col("count") >= 2, F.sqrt(F.col("squares") / (F.col("count") - 1)))
    return base.join(squares, keys, "left").join(quartiles, keys, "left").withColumn("std", std)


def stats_wide(stats: DataFrame, key: str, variables: Sequence[str]) -> DataFrame:
    """One row per key and one column per (variable, statistic): ``<variable>_<statistic>``."""
    aggs = [F.first(F.col(s), ignorenulls=True).alias(s) for s in STAT_COLUMNS]
    return stats.groupBy(key).pivot("variable", list(variables)).agg(*aggs)
