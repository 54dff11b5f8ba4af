"""The nine-table coverage, missing-data and statistics report."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions import quoted
from tradeloom.operators import indicators, report


def summary_report(
    panel: DataFrame,
    catalog: DataFrame | None = None,
    series: Sequence[str] = indicators.DEFAULT_SERIES,
    keep_codes: bool = False,
    approx: bool = False,
    determined: Mapping[tuple[str, ...], Sequence[str]] | None = None,
) -> dict[str, DataFrame]:
    """The report tables by sheet name, omitting those whose columns are absent.

    Statistics tables are in long form (one row per key and variable). Each
    table is one grouped aggregation over the panel with map-side combining;
    the panel should be written and re-read so that the tables share it.
    ``determined`` names columns that other columns fix, such as a country's indicators
    by country and year; they are counted once per combination.
    """
    cols = set(panel.columns)
    numeric = report.numeric_columns(panel)
    out: dict[str, DataFrame] = {}
    if {"year", "reporterISO"} <= cols:
        out["Yearly_Reporters"] = report.yearly_reporters(panel)
        out["CountryYearMatrix"] = report.country_year_matrix(panel)
    if "year" in cols:
        out["MissingData"] = report.missing_by_year(panel)
    if {"year", "cmdCode"} <= cols:
        out["ProductSummary"] = report.product_summary(panel)
    out["WB_Variable_Map"] = indicators.indicator_variable_map(catalog, series, keep_codes)
    if {"year", "reporterISO", "partnerISO", "cmdCode"} <= cols:
        combos = report.unique_combos_by_year_approx if approx else report.unique_combos_by_year
        out["Unique_Combos_Year"] = combos(panel)
    for sheet, key in (("Stats_by_Reporter", "reporterISO"), ("Stats_by_Year", "year"), ("Stats_by_Product", "cmdCode")):
        if key in cols and numeric:
            out[sheet] = report.describe_by(panel, key, numeric, approx=approx, determined=determined)
    return out


SHEET_KEYS = ("reporterISO", "year", "cmdCode", "WB_Code", "variable")


def report_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """The content of all report tables: one row per cell, as text, with sheet, key and column.

    The key joins the table's leading columns, such as year and product code, by ``|``.
    """
    out = None
    for sheet, df in tables.items():
        keys = [c for c in df.columns if c in SHEET_KEYS] or df.columns[:1]
        cells = [F.struct(F.lit(c).alias("column"), F.col(quoted(c)).cast("string").alias("value")) for c in df.columns if c not in keys]
        key = F.concat_ws("|", *[F.coalesce(F.col(quoted(c)).cast("string"), F.lit("")) for c in keys])
        part = df.select(F.lit(sheet).alias("sheet"), key.alias("key"), F.inline(F.array(*cells)))
        out = part if out is None else out.unionByName(part)
    return out
