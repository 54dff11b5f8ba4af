"""Jobs over current trade records: revisions, mirrored flows and structural gravity.

As in :mod:`tradeloom.plans.jobs`, every function takes ``(spark, tables_dir)`` and runs
the standard request over the landed tables in that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import countries, flows, revisions, structural, trade
from tradeloom.operators.indicators import coded_name
from tradeloom.plans import prepare, refresh
from tradeloom.plans.inputs import TradeTables, load_tables
from tradeloom.plans.options import ALL_YEARS, PanelOptions
from tradeloom.session import run_dir

STANDARD = PanelOptions(years=ALL_YEARS)
GDP = PanelOptions(years=ALL_YEARS, series=("NY.GDP.MKTP.CD",), keep_codes=True)

# The end-of-year states of the landed data that are kept apart.
VINTAGES = tuple(range(2019, 2025))


def _reporter_codes(codes: DataFrame) -> DataFrame:
    return countries.reporter_code_set(countries.resolve_reporters(codes, None))


def _goods(t: TradeTables) -> DataFrame:
    """Dated records of yearly goods trade by two-digit product, whichever way they flow.

    All conditions are on columns that identify a record, so they are put before its
    revisions are resolved and reach the scan.
    """
    either_way = {name: value for name, value in trade.DEFAULT_TRADE_FILTERS.items() if name != "flowCode"}
    return prepare.dated_extracts(t, ALL_YEARS).where(trade.trade_selection(ALL_YEARS, either_way))


def current_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per trade record, repeats and revisions resolved."""
    return revisions.current_trade(prepare.dated_extracts(load_tables(spark, tables_dir)))


def mirror_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importers' reports beside their partners' reports of the same flows."""
    return flows.mirror_trade(revisions.current_trade(_goods(load_tables(spark, tables_dir))))


def export_specialisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revealed comparative advantage per year, reporter and product."""
    return flows.export_specialisation(revisions.current_trade(_goods(load_tables(spark, tables_dir))))


def trade_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly changes of imports by new, ended and kept trade links."""
    return flows.trade_margins(revisions.current_trade(_goods(load_tables(spark, tables_dir))))


def trade_vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and imports per year and reporter as known at the end of each year since 2019."""
    imports = _goods(load_tables(spark, tables_dir)).where(
        (F.col("flowCode") == flows.IMPORT) & F.col("reporterCode").isNotNull() & ~F.col("partnerCode").eqNullSafe(flows.WORLD)
    )
    return revisions.trade_vintages(imports, VINTAGES)


def _dataset(spark: SparkSession, tables_dir: str, with_gdp: bool) -> DataFrame:
    t = load_tables(spark, tables_dir)
    codes = prepare.prepare_country_codes(t)
    selected = trade.select_trade(prepare.dated_extracts(t, ALL_YEARS), _reporter_codes(codes), ALL_YEARS)
    imports = structural.balanced_imports(revisions.current_trade(selected), codes)
    gdp = prepare.prepare_indicators(t, codes, GDP).select("countryISO", "Year", coded_name(GDP.series[0])) if with_gdp else None
    return structural.gravity_dataset(imports, gdp, prepare.prepare_gravity(t))


def gravity_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly imports of every country pair, zeros included, with GDPs and pair attributes."""
    return _dataset(spark, tables_dir, with_gdp=True)


def structural_gravity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the gravity model with importer-year and exporter-year effects."""
    return structural.structural_gravity(_dataset(spark, tables_dir, with_gdp=False))


def gravity_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same coefficients with standard errors clustered by country pair."""
    return structural.gravity_inference(_dataset(spark, tables_dir, with_gdp=False))


def trade_cost_counterfactual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows after a fall in trade costs, every country's totals unchanged."""
    return structural.trade_cost_counterfactual(_dataset(spark, tables_dir, with_gdp=False))


def refresh_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outputs of the landed records, brought up to date with all raw responses."""
    t = load_tables(spark, tables_dir)
    codes = _reporter_codes(prepare.prepare_country_codes(t))
    out = run_dir(spark, "refresh_trade")
    earlier = trade.select_trade(trade.union_extracts(t.flows_of(ALL_YEARS)), codes, ALL_YEARS)
    refresh.write_trade_outputs(earlier, out, STANDARD.level_name)
    answer = ("response_id", "requested_at")
    landed = trade.flatten_payloads(t.trade_responses, keep=answer)
    records = trade.conform(landed, (("response_id", "bigint"), ("requested_at", "timestamp_ntz"), *trade.EXTRACT_FIELDS))
    return refresh.refresh_trade(spark, out, trade.select_trade(records, codes, ALL_YEARS), STANDARD.level_name)
