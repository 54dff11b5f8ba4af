"""Country-year indicators: scan, key normalisation, pivot and labelling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions import nan_to_null
from tradeloom.functions import quoted
from tradeloom.functions.text import in_list, sql_text
from tradeloom.operators.joins import bounded_broadcast

# The indicator series attached to a panel unless others are requested.
DEFAULT_SERIES = (
    "NY.GDP.MKTP.CD",
    "NY.GDP.MKTP.KD",
    "NY.GDP.PCAP.KD",
    "FP.CPI.TOTL.ZG",
    "SP.POP.TOTL",
    "NV.IND.MANF.ZS",
    "AG.LND.AGRI.ZS",
    "NE.EXP.GNFS.ZS",
    "NE.IMP.GNFS.ZS",
)

DEFAULT_CODE_LABEL = "(Default Code Used)"
FAILED_CODE_LABEL = "(Mapping Failed/Code Used)"


def coded_name(series: str) -> str:
    """Column name for a series kept as its code: dots become underscores."""
    return series.replace(".", "_")


def time_key(year: int) -> str:
    """The indicator source's period key for a year, such as ``YR2015``."""
    return f"YR{int(year)}"


def scan_indicators(
    obs: DataFrame,
    series: Sequence[str] = DEFAULT_SERIES,
    countries: DataFrame | None = None,
    years: Iterable[int] | None = None,
) -> DataFrame:
    """Observations for the chosen series, countries and years, compared exactly.

    ``countries`` is a one-column DataFrame of ISO3 codes (``None`` keeps every
    economy). Series and period filters are plain ``IN`` lists that reach the
    Parquet scan; the country list is a broadcast semi-join. NaN becomes NULL.
    """
    df = obs.where(in_list("series", series))
    if years is not None:
        df = df.where(in_list("time", [time_key(y) for y in years]))
    if countries is not None:
        keys = countries.select(F.col(countries.columns[0]).alias("economy")).distinct()
        df = df.join(bounded_broadcast(keys), "economy", "left_semi")
    return df.select("economy", "time", "series", nan_to_null("value").alias("value"))


def normalize_indicator_keys(obs: DataFrame) -> DataFrame:
    """Rename ``economy``/``time`` to ``countryISO``/``Year`` and type the year.

    ``Year`` is ``time`` with every ``YR`` removed, as INT. A time that is not
    ``YR`` followed by digits fails the job with a clear error rather than
    turning into a silent NULL.
    """
    time = F.col("time")
    year = F.when(
        time.rlike(r"^YR[0-9]+$"), F.replace(time, F.lit("YR"), F.lit("")).cast("int")
    ).otherwise(F.raise_error(F.concat(F.lit("indicator time is not YR<digits>: "), F.coalesce(time, F.lit("NULL")))))
    rest = [F.col(c) for c in obs.columns if c not in ("economy", "time")]
    out = obs.select(F.col("economy").alias("countryISO"), year.cast("int").alias("Year"), *rest)
    if "value" in out.columns:
        out = out.withColumn("value", nan_to_null("value"))
    return out


def pivot_indicators(
    obs: DataFrame,
    series: Sequence[str] = DEFAULT_SERIES,
    keys: Sequence[str] = ("economy", "time"),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key, one DOUBLE column per series.

    Repeated observations must agree: two different values (a value and a
    NULL included) for one key and series fail the job. This is one grouped
    aggregation with partial aggregation on the map side; the per-series
    columns are conditional aggregates, which is what a pivot compiles to.
    """
    names = list(names) if names is not None else [coded_name(s) for s in series]
    v = "nanvl(value, CAST(NULL AS DOUBLE))"
    where = ", ".join(quoted(k) for k in keys)
    aggs = []
    for s, name in zip(series, names):
        hit = f"series = {sql_text(s)}"
        hi, lo = f"max(CASE WHEN {hit} THEN {v} END)", f"min(CASE WHEN {hit} THEN {v} END)"
        rows, filled = f"count(CASE WHEN {hit} THEN 1 END)", f"count(CASE WHEN {hit} THEN {v} END)"
        conflict = f"({hi} <> {lo} OR ({filled} > 0 AND {filled} < {rows}))"
        msg = f"concat({sql_text('conflicting values for series ' + s + ' at ')}, concat_ws('/', {where}))"
        aggs.append(F.expr(f"CAST(CASE WHEN {conflict} THEN raise_error({msg}) ELSE {hi} END AS DOUBLE)").alias(name))
    return obs.groupBy(*keys).agg(*aggs)


def usable_catalog(catalog: DataFrame | None) -> bool:
    """Whether there is a catalog with both of the columns that describe a series."""
    return catalog is not None and {"ID", "Description"} <= set(catalog.columns)


def label_table(
    catalog: DataFrame | None,
    series: Sequence[str] = DEFAULT_SERIES,
    keep_codes: bool = False,
) -> DataFrame | list[tuple[str, str]]:
    """Series and the label each gets: its catalog description, else its code.

    The description comes from the catalog row with the highest ``row_id``
    whose ``ID`` equals the code exactly. With ``keep_codes``, no catalog or one that
    lacks a column, every label is the code. Only the catalog rows of the requested series
    (a handful) are ever brought to the driver.
    """
    if keep_codes or not usable_catalog(catalog):
        return [(s, s) for s in series]
    order = F.col("row_id") if "row_id" in catalog.columns else F.lit(0)
    # Only the catalog rows of the requested series are read back.
    rows = catalog.where(F.col("ID").isin(*series)).select("ID", "Description", order.alias("_o")).collect()
    found: dict[str, tuple] = {}
    for r in rows:
        if r["ID"] not in found or r["_o"] >= found[r["ID"]][0]:
            found[r["ID"]] = (r["_o"], r["Description"])
    return [(s, found.get(s, (None, None))[1] or s) for s in series]


def indicator_labels(
    catalog: DataFrame | None,
    series: Sequence[str] = DEFAULT_SERIES,
    keep_codes: bool = False,
) -> list[str]:
    """Column names for the requested series; two series with one name fail."""
    labels = [label for _, label in label_table(catalog, series, keep_codes)]
    if keep_codes or not usable_catalog(catalog):
        labels = [coded_name(s) for s in series]
    _check_unique(series, labels)
    return labels


def label_indicators(
    catalog: DataFrame | None,
    series: Sequence[str] = DEFAULT_SERIES,
    keep_codes: bool = False,
) -> DataFrame:
    """The ``(series, label)`` table; two series with one label fail the job."""
    pairs = label_table(catalog, series, keep_codes)
    _check_unique([s for s, _ in pairs], [label for _, label in pairs])
    spark = catalog.sparkSession if catalog is not None else _active()
    return spark.createDataFrame(pairs, "series string, label string")


def _check_unique(series: Sequence[str], labels: Sequence[str]) -> None:
    seen: dict[str, str] = {}
    for s, label in zip(series, labels):
        key = label.lower()
        if key in seen:
            raise ValueError(
                f"indicator series {seen[key]!r} and {s!r} would both be named {label!r}"
            )
        seen[key] = s


def _active():
    from pyspark.sql import SparkSession

    return SparkSession.getActiveSession()


def indicator_variable_map(
    catalog: DataFrame | None,
    series: Sequence[str] = DEFAULT_SERIES,
    keep_codes: bool = False,
) -> DataFrame:
    """Catalog entries of the requested series as ``WB_Code``, ``WB_Description``.

    Repeated catalog rows stay and unlisted series are left out. With
    ``keep_codes`` or no catalog each series gets ``(Default Code Used)``; a
    catalog without ``ID`` and ``Description`` gives
    ``(Mapping Failed/Code Used)``.
    """
    if keep_codes or catalog is None:
        return _fallback_map(series, DEFAULT_CODE_LABEL)
    if not usable_catalog(catalog):
        return _fallback_map(series, FAILED_CODE_LABEL, catalog)
    return catalog.where(F.col("ID").isin(*series)).select(
        F.col("ID").alias("WB_Code"), F.col("Description").alias("WB_Description")
    )


def _fallback_map(series: Sequence[str], label: str, like: DataFrame | None = None) -> DataFrame:
    spark = like.sparkSession if like is not None else _active()
    return spark.createDataFrame([(s, label) for s in series], "WB_Code string, WB_Description string")


def label_columns(indicators: DataFrame, names: Sequence[str], keys: Sequence[str] = ("countryISO", "Year")) -> DataFrame:
    """Rename the series columns after the keys, by position."""
    return indicators.toDF(*keys, *names)
