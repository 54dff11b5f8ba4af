"""One job per table the library produces, each run over a folder of landed tables.

Every function takes ``(spark, tables_dir)`` and returns the DataFrame of one
step of a run with the standard request: years 2000 to 2023, every reporter
and partner of the code table, the nine default indicator series labelled by
the catalog, goods imports at the two-digit product level, and the default
pair attributes. Jobs that write (outputs, streams) put their files in a new
folder under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom import functions as fn
from tradeloom.operators import countries as C
from tradeloom.operators import estimation as E
from tradeloom.operators import gravity as G
from tradeloom.operators import indicators as I
from tradeloom.operators import panel as P
from tradeloom.operators import report as R
from tradeloom.operators import trade as T
from tradeloom.plans import prepare
from tradeloom.plans.inputs import TradeTables, load_tables
from tradeloom.plans.options import ALL_YEARS, PanelOptions
from tradeloom.plans.report import report_cells
from tradeloom.plans.report import summary_report as build_report
from tradeloom.plans.run import run_trade_panel as run_all
from tradeloom.session import run_dir
from tradeloom.sources import sinks
from tradeloom.sources.tables import table_path
from tradeloom.streaming import payloads as S

STANDARD = PanelOptions(years=ALL_YEARS)
CODED = PanelOptions(years=ALL_YEARS, keep_codes=True)


def _tables(spark: SparkSession, tables_dir: str) -> TradeTables:
    return load_tables(spark, tables_dir)


def _codes(t: TradeTables) -> DataFrame:
    return prepare.prepare_country_codes(t)


def _panel_parts(spark: SparkSession, tables_dir: str, options: PanelOptions = STANDARD) -> tuple[DataFrame, dict]:
    """The panel, and its columns that other columns fix."""
    t = _tables(spark, tables_dir)
    codes = _codes(t)
    ind = prepare.prepare_indicators(t, codes, options)
    grav = prepare.prepare_gravity(t, options.gravity_variables)
    sel = prepare.prepare_trade(t, codes, options)
    return P.build_panel(sel.filtered, ind, grav), P.determined_columns(ind, grav)


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _panel_parts(spark, tables_dir)[0]


def _written_panel(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, dict]:
    """The panel written to shared storage and read back for the aggregations over it."""
    path = f"{run_dir(spark, 'panel')}/panel"
    panel, determined = _panel_parts(spark, tables_dir)
    panel.write.parquet(path)
    return spark.read.schema(panel.schema).parquet(path), determined


def _selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel's records before enrichment, with their year: enough to count them."""
    t = _tables(spark, tables_dir)
    return T.derive_year(prepare.prepare_trade(t, _codes(t), STANDARD).filtered)


# Sources --------------------------------------------------------------------


def read_gravity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directed pair attributes as text, missing markers nulled, file order as row_id."""
    return _tables(spark, tables_dir).gravity_pairs


def read_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user's code mapping exactly as stored."""
    return _tables(spark, tables_dir).country_codes


def read_indicator_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The indicator series list exactly as stored."""
    return _tables(spark, tables_dir).indicator_catalog


def scan_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations of the default series, years and mapped countries."""
    t = _tables(spark, tables_dir)
    codes = _codes(t)
    universe = C.country_universe(codes, None, None)
    return I.scan_indicators(t.indicator_obs, STANDARD.series, universe, STANDARD.years)


def scan_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records of the standard request, all partners, repeats kept."""
    t = _tables(spark, tables_dir)
    reporter_codes = C.reporter_code_set(C.resolve_reporters(_codes(t), None))
    landed = T.conform(t.trade_flows, T.TRADE_FIELDS)
    return T.select_trade(landed, reporter_codes, STANDARD.years, STANDARD.trade_filters, STANDARD.product_level)


def flatten_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of every raw response."""
    return T.flatten_payloads(_tables(spark, tables_dir).trade_responses)


def payload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw responses that give no records, with the reason."""
    return T.payload_quarantine(_tables(spark, tables_dir).trade_responses)


# Country codes ---------------------------------------------------------------


def normalize_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The user's codes trimmed, upper-cased and zero-padded."""
    codes = _tables(spark, tables_dir).country_codes
    return C.normalize_country_codes(codes).select("row_id", "ISO3", "CountryCode")


def last_wins_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One code per user ISO3, the last row winning."""
    codes = C.normalize_country_codes(_tables(spark, tables_dir).country_codes)
    return C.last_wins_lookup(codes, "ISO3", "CountryCode", "row_id")


def overlay_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User codes overlaid by the built-in ones, with the source of each."""
    t = _tables(spark, tables_dir)
    user = C.last_wins_lookup(C.normalize_country_codes(t.country_codes), "ISO3", "CountryCode", "row_id")
    return C.overlay_country_codes(user, t.code_overrides)


def prepare_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ISO3 to numeric-code table of a run."""
    return _codes(_tables(spark, tables_dir))


def country_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries to fetch indicators for: every mapped reporter and every landed partner."""
    t = _tables(spark, tables_dir)
    partners = t.trade_flows.select("partnerISO").where(F.col("partnerISO").isNotNull()).distinct()
    return C.country_universe(_codes(t), None, partners)


def resolve_reporters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of every landed reporter ISO3; NULL where the table lacks one."""
    t = _tables(spark, tables_dir)
    requested = t.trade_flows.select("reporterISO").distinct()
    return C.resolve_reporters(_codes(t), requested)


def unresolved_reporters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed reporter ISO3 codes the code table lacks; a run gets no trade for them."""
    t = _tables(spark, tables_dir)
    return C.unresolved_reporters(C.resolve_reporters(_codes(t), t.trade_flows.select("reporterISO").distinct()))


def sorted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct numeric reporter codes in ascending order, with their position."""
    return C.sorted_keys(_codes(_tables(spark, tables_dir)))


def unknown_reporter_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records whose reporter code the code table lacks, per code."""
    t = _tables(spark, tables_dir)
    return C.unknown_reporter_codes(t.trade_flows, _codes(t))


# Gravity ---------------------------------------------------------------------


def select_gravity_variables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested attributes present in the source, in request order."""
    raw = _tables(spark, tables_dir).gravity_pairs
    return G.select_gravity_variables(raw, ["comlang_off", "distw_harmonic", "contig", "gdp_o"])


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogued attribute read as a number."""
    raw = _tables(spark, tables_dir).gravity_pairs
    keep = ["row_id", G.ORIGIN, G.DESTINATION, "year"] + G.gravity_columns(raw.columns, "all")
    return G.coerce_numeric(raw.select(*keep))


def canonical_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction-free ends of every directed pair row."""
    raw = _tables(spark, tables_dir).gravity_pairs
    key_a, key_b = fn.canonical_pair(G.ORIGIN, G.DESTINATION)
    return raw.select("row_id", key_a.alias("key_a"), key_b.alias("key_b"))


def collapse_symmetric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per unordered pair of the default attributes, first non-NULL value each."""
    raw = _tables(spark, tables_dir).gravity_pairs
    attrs = list(G.DEFAULT_GRAVITY_VARIABLES)
    keyed = G.with_canonical_pair(G.coerce_numeric(raw.select("row_id", G.ORIGIN, G.DESTINATION, *attrs)))
    return G.collapse_symmetric(keyed, attrs, "row_id")


def prepare_gravity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric pair table of the default attributes, keyed by cepii_key."""
    return prepare.prepare_gravity(_tables(spark, tables_dir), G.DEFAULT_GRAVITY_VARIABLES)


def prepare_gravity_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric pair table of every catalogued attribute present."""
    return prepare.prepare_gravity(_tables(spark, tables_dir), "all")


def pair_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direction-free text key of every landed record's two countries."""
    tf = _tables(spark, tables_dir).trade_flows
    return tf.select("reporterISO", "partnerISO", fn.pair_key("reporterISO", "partnerISO").alias("pair_key"))


# Indicators ------------------------------------------------------------------


def normalize_indicator_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator observations with countryISO and an INT Year."""
    obs = _tables(spark, tables_dir).indicator_obs
    return I.normalize_indicator_keys(obs).select("countryISO", "Year", "series", "value")


def pivot_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned observations laid out one row per economy and time."""
    return I.pivot_indicators(scan_indicators(spark, tables_dir), STANDARD.series)


def label_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column label each default series gets from the catalog."""
    return I.label_indicators(_tables(spark, tables_dir).indicator_catalog, STANDARD.series)


def indicator_variable_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog entries of the default series (report table WB_Variable_Map)."""
    return I.indicator_variable_map(_tables(spark, tables_dir).indicator_catalog, STANDARD.series)


def prepare_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-year table of the default series, columns labelled by the catalog."""
    t = _tables(spark, tables_dir)
    return prepare.prepare_indicators(t, _codes(t), STANDARD)


def prepare_indicators_coded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-year table of the default series, columns named by code."""
    t = _tables(spark, tables_dir)
    return prepare.prepare_indicators(t, _codes(t), CODED)


# Trade -----------------------------------------------------------------------


def union_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed records and records from raw responses in one schema."""
    return prepare.extracts(_tables(spark, tables_dir))


def prepare_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected and consolidated records of the standard request."""
    t = _tables(spark, tables_dir)
    return prepare.prepare_trade(t, _codes(t), STANDARD).filtered


def filter_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected records whose partner is one of the built-in ISO3 codes."""
    t = _tables(spark, tables_dir)
    selected = prepare.prepare_trade(t, _codes(t), STANDARD).selected
    return T.filter_partners(selected, t.code_overrides.select("ISO3"))


def derive_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each landed record's period and the INT year read from it."""
    tf = _tables(spark, tables_dir).trade_flows
    return tf.select("period", fn.read_whole_int("period").alias("year"))


def slice_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (year, reporter code) slice of the standard request."""
    t = _tables(spark, tables_dir)
    reporter_codes = C.reporter_code_set(C.resolve_reporters(_codes(t), None))
    return T.slice_grid(reporter_codes, STANDARD.years)


def slice_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per slice of the standard request, empty slices named."""
    t = _tables(spark, tables_dir)
    sel = prepare.prepare_trade(t, _codes(t), STANDARD)
    return T.slice_coverage(sel.grid, sel.selected)


# Panel -----------------------------------------------------------------------


def attach_gravity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected records with the default pair attributes, year in place of period."""
    t = _tables(spark, tables_dir)
    sel = prepare.prepare_trade(t, _codes(t), STANDARD)
    grav = prepare.prepare_gravity(t, G.DEFAULT_GRAVITY_VARIABLES)
    return P.attach_gravity(T.derive_year(sel.filtered), grav)


def build_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched panel: records, both countries' indicators and pair attributes."""
    return _panel(spark, tables_dir)


def indicator_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country-years the panel needs but the indicator table lacks, per role."""
    t = _tables(spark, tables_dir)
    codes = _codes(t)
    ind = prepare.prepare_indicators(t, codes, STANDARD)
    sel = prepare.prepare_trade(t, codes, STANDARD)
    return P.indicator_gaps(T.derive_year(sel.filtered), ind)


def gravity_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered pairs in the panel without a pair-attribute row."""
    t = _tables(spark, tables_dir)
    sel = prepare.prepare_trade(t, _codes(t), STANDARD)
    grav = prepare.prepare_gravity(t, G.DEFAULT_GRAVITY_VARIABLES)
    return P.gravity_gaps(sel.filtered, grav)


# Report ----------------------------------------------------------------------


def numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Panel columns that get statistics, with their 1-based position."""
    return R.numeric_column_table(_panel(spark, tables_dir))


def yearly_reporters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.yearly_reporters(_selected(spark, tables_dir))


def country_year_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.country_year_matrix(_selected(spark, tables_dir))


def missing_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.missing_by_year(_panel(spark, tables_dir))


def product_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.product_summary(_selected(spark, tables_dir))


def unique_combos_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.unique_combos_by_year(_selected(spark, tables_dir))


def unique_combos_by_year_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.unique_combos_by_year_approx(_selected(spark, tables_dir))


def _stats(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    panel, determined = _written_panel(spark, tables_dir)
    return R.describe_by(panel, key, determined=determined)


def stats_by_reporter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stats(spark, tables_dir, "reporterISO")


def stats_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stats(spark, tables_dir, "year")


def stats_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _stats(spark, tables_dir, "cmdCode")


def stats_by_year_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.describe_by(_panel(spark, tables_dir), "year", approx=True)


def stats_by_year_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stats_by_Year widened to one column per variable and statistic."""
    panel, determined = _written_panel(spark, tables_dir)
    variables = R.numeric_columns(panel)
    return R.stats_wide(R.describe_by(panel, "year", variables, determined=determined), "year", variables)


def _sheet_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("sheet"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of the report's nine tables."""
    t = _tables(spark, tables_dir)
    panel, determined = _written_panel(spark, tables_dir)
    return report_cells(build_report(panel, t.indicator_catalog, STANDARD.series, determined=determined))


# Estimation ------------------------------------------------------------------


def _gdp_columns(t: TradeTables) -> tuple[str, str]:
    labels = dict(zip(STANDARD.series, I.indicator_labels(t.indicator_catalog, STANDARD.series)))
    gdp = labels["NY.GDP.MKTP.CD"]
    return f"{gdp}_reporter", f"{gdp}_partner"


def gravity_ols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-linear gravity fit over the panel."""
    r, p = _gdp_columns(_tables(spark, tables_dir))
    return E.gravity_ols(_panel(spark, tables_dir), r, p)


def gravity_ppml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Poisson pseudo-maximum-likelihood gravity fit over the panel."""
    r, p = _gdp_columns(_tables(spark, tables_dir))
    return E.gravity_ppml(_panel(spark, tables_dir), r, p)


# Outputs ---------------------------------------------------------------------


def write_trade_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected records written as one output per year, read back with file_year."""
    t = _tables(spark, tables_dir)
    sel = prepare.prepare_trade(t, _codes(t), STANDARD)
    out = run_dir(spark, "write_trade_by_year")
    return sinks.read_trade_by_year(spark, sinks.write_trade_by_year(sel.selected, out, STANDARD.level_name))


def write_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected records after the partner filter, written and read back."""
    t = _tables(spark, tables_dir)
    sel = prepare.prepare_trade(t, _codes(t), STANDARD)
    out = run_dir(spark, "write_trade")
    return sinks.write_trade(sel.filtered, out, STANDARD.level_name).drop(sinks.YEAR)


def write_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report written one table per sheet; its sheets and row counts read back."""
    t = _tables(spark, tables_dir)
    panel, determined = _written_panel(spark, tables_dir)
    tables = build_report(panel, t.indicator_catalog, STANDARD.series, determined=determined)
    paths = sinks.write_report(tables, run_dir(spark, "write_report"))
    return _sheet_sizes({name: spark.read.parquet(path) for name, path in paths.items()})


def write_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched panel written as Merged_Trade_WB_CEPII and read back."""
    out = run_dir(spark, "write_panel")
    return spark.read.parquet(sinks.write_panel(_panel(spark, tables_dir), out))


def run_trade_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole run written to a new folder; each output with its row count read back."""
    out = run_dir(spark, "run_trade_panel")
    run_all(spark, tables_dir, out, STANDARD)
    names = ["Source_Problems", "WorldBank_Data", "UNComtrade_AG2_[0-9]*", "UNComtrade_AG2_Merged", "Slice_Coverage", "Payload_Quarantine",
             "Unresolved_Reporters", "Merged_Trade_WB_CEPII"]
    written = {n: spark.read.parquet(f"{out}/{n}") for n in names}
    report_dir = f"{out}/Summary_Report"
    for sheet in ("Yearly_Reporters", "CountryYearMatrix", "MissingData", "ProductSummary", "WB_Variable_Map",
                  "Unique_Combos_Year", "Stats_by_Reporter", "Stats_by_Year", "Stats_by_Product"):
        written[f"Summary_Report/{sheet}"] = spark.read.parquet(f"{report_dir}/{sheet}")
    return _sheet_sizes(written).withColumnRenamed("sheet", "output")


# Streams ---------------------------------------------------------------------


def stream_flatten_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw responses flattened as a stream; the appended records read back."""
    out = run_dir(spark, "stream_flatten_payloads")
    q = S.start_flatten_payloads(spark, table_path(tables_dir, "trade_responses"), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return S.read_stream_output(spark, f"{out}/records")


def stream_slice_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running response and record counts per requested slice, from a stream."""
    out = run_dir(spark, "stream_slice_coverage")
    q = S.start_slice_coverage(spark, table_path(tables_dir, "trade_responses"), out, f"{out}/_checkpoint")
    q.awaitTermination()
    return S.read_slice_counts(spark, out)
