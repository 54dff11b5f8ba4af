"""The three inputs of a panel: country codes, pair attributes, indicators and trade."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradeloom.functions import read_whole_int
from tradeloom.operators import countries, gravity, indicators, trade
from tradeloom.plans.inputs import TradeTables
from tradeloom.plans.options import PanelOptions


def prepare_country_codes(tables: TradeTables) -> DataFrame:
    """ISO3 to numeric code: cleaned user mapping, last row wins, built-in codes on top.

    A mapping without either code column counts as missing.
    """
    user = tables.country_codes
    if user is not None and not {"ISO3", "CountryCode"} <= set(user.columns):
        user = None
    return countries.prepare_country_codes(user, tables.code_overrides)


def prepare_gravity(tables: TradeTables, variables=gravity.DEFAULT_GRAVITY_VARIABLES) -> DataFrame | None:
    """One row per unordered country pair, keyed by ``cepii_key``.

    Returns ``None`` when there is no pair source, or it lacks either country
    code or every requested attribute: gravity enrichment is then skipped.
    """
    raw = tables.gravity_pairs
    if raw is None:
        return None
    picked = gravity.select_gravity_variables(raw, variables)
    if picked is None:
        return None
    attrs = [c for c in picked.columns if c not in ("row_id", gravity.ORIGIN, gravity.DESTINATION)]
    numeric = gravity.coerce_numeric(picked, attrs)
    keyed = gravity.with_canonical_pair(numeric)
    collapsed = gravity.collapse_symmetric(keyed, attrs, "row_id")
    return gravity.symmetric_gravity(collapsed, attrs)


def prepare_indicators(tables: TradeTables, codes: DataFrame, options: PanelOptions) -> DataFrame | None:
    """The country-year indicator table, one column per requested series.

    Columns are named by catalog description unless ``keep_codes`` is set (or
    there is no catalog), in which case the code with dots as underscores.
    """
    if tables.indicator_obs is None:
        return None
    universe = countries.country_universe(codes, options.reporter_list(), options.partner_list())
    obs = indicators.scan_indicators(tables.indicator_obs, options.series, universe, options.years)
    wide = indicators.pivot_indicators(obs, options.series)
    keyed = indicators.normalize_indicator_keys(wide)
    names = indicators.indicator_labels(tables.indicator_catalog, options.series, options.keep_codes)
    return keyed.toDF("countryISO", "Year", *names)


@dataclass
class TradeSelection:
    """Selected trade rows before and after the partner filter, with the slice grid."""

    selected: DataFrame
    filtered: DataFrame
    grid: DataFrame
    reporters: DataFrame


def extracts(tables: TradeTables, years: Iterable[int] | None = None, every_column: bool = False) -> DataFrame:
    """Landed records, if asked only those that may be of ``years``, and all records from raw responses.

    With ``every_column`` columns that no one declared are kept, whichever file brings them.
    """
    parts = [tables.flows_of(years, every_column)]
    if tables.trade_responses is not None:
        parts.append(trade.flatten_payloads(tables.trade_responses).drop("response_id", "record_index"))
    parts = [p for p in parts if p is not None]
    if every_column:
        return trade.merge_extracts(*parts, known=trade.EXTRACT_FIELDS)
    return trade.union_extracts(*parts)


def dated_extracts(tables: TradeTables, years: Iterable[int] | None = None) -> DataFrame:
    """As :func:`extracts`, records from responses dated by their request as ``fetched_at``."""
    parts = [tables.flows_of(years)]
    if tables.trade_responses is not None:
        parts.append(trade.flatten_payloads(tables.trade_responses, keep=("requested_at",)).withColumnRenamed("requested_at", "fetched_at"))
    return trade.union_extracts(*[p for p in parts if p is not None])


def prepare_trade(
    tables: TradeTables,
    codes: DataFrame,
    options: PanelOptions,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> TradeSelection:
    """Select and consolidate trade records for the configured request.

    With ``keep``, which writes the selection and gives it back as read, everything is
    derived from what was written, so the landed records are read once for many outputs.
    """
    resolved = countries.resolve_reporters(codes, options.reporter_list())
    reporter_codes = countries.reporter_code_set(resolved)
    selected = trade.select_trade(
        extracts(tables, options.years, options.every_column), reporter_codes, options.years, options.trade_filters, options.product_level
    )
    if keep is not None:
        selected = keep(selected)
    filtered = trade.filter_partners(selected, options.partner_list())
    years = options.years
    if years is None:
        years = [
            r["y"]
            for r in selected.select(read_whole_int("period").alias("y")).where("y IS NOT NULL").distinct().collect()
        ]
    grid = trade.slice_grid(reporter_codes, years)
    return TradeSelection(selected=selected, filtered=filtered, grid=grid, reporters=resolved)
