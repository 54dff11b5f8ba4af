"""The whole trade-panel run: inputs, panel, report and every output written."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators import countries, trade
from tradeloom.operators.panel import build_panel, determined_columns
from tradeloom.plans import prepare
from tradeloom.plans.inputs import TradeTables, load_tables, source_problems
from tradeloom.plans.options import PanelOptions
from tradeloom.plans.refresh import write_trade_outputs
from tradeloom.plans.report import summary_report
from tradeloom.session import run_dir
from tradeloom.sources import sinks

log = logging.getLogger(__name__)


@dataclass
class RunOutputs:
    codes: DataFrame
    gravity: DataFrame | None
    indicators: DataFrame | None
    trade: prepare.TradeSelection
    panel: DataFrame | None
    report: dict[str, DataFrame]


def run_trade_panel(
    spark: SparkSession,
    tables: str | TradeTables,
    out_dir: str | None,
    options: PanelOptions = PanelOptions(),
    fmt: str = "parquet",
) -> RunOutputs:
    """Build every output of a run and, given ``out_dir``, write them.

    ``tables`` is the folder of landed tables, or those tables themselves. Written are:
    ``Source_Problems`` (sources that are missing or broken, also logged),
    ``WorldBank_Data``, ``UNComtrade_<level>_<year>`` (one per
    year, before the partner filter), ``UNComtrade_<level>_Merged``,
    ``Slice_Coverage`` (records per requested slice, empty ones named),
    ``Payload_Quarantine`` (responses without records and why),
    ``Unresolved_Reporters`` (requested reporters the code table lacks),
    ``Merged_Trade_WB_CEPII`` and one table per report sheet. With
    ``options.merge`` off the panel and report are skipped. Every write
    replaces its earlier version, so a rerun after a stop gives the same
    outputs; without any selected record the earlier trade outputs and panel stay.
    """
    if isinstance(tables, str):
        tables = load_tables(spark, tables)
    problems = source_problems(tables)
    for source, problem in problems:
        log.warning("source %s: %s", source, problem)
    codes = prepare.prepare_country_codes(tables)
    gravity = prepare.prepare_gravity(tables, options.gravity_variables)
    indicators = prepare.prepare_indicators(tables, codes, options)

    def keep(selected: DataFrame) -> DataFrame:
        if out_dir is None:
            return sinks.write_by_year(selected, f"{run_dir(spark, 'selected')}/records").drop(sinks.YEAR)
        return write_trade_outputs(selected, out_dir, options.level_name, options.partner_list(), fmt)

    selection = prepare.prepare_trade(tables, codes, options, keep)

    def write(df: DataFrame, name: str) -> None:
        sinks.write_table(df, f"{out_dir.rstrip('/')}/{name}", fmt)

    if out_dir is not None:
        write(spark.createDataFrame(problems, "source string, problem string"), "Source_Problems")
        if indicators is not None:
            sinks.write_indicators(indicators, out_dir, fmt)
        # What the inputs lack: slices without records and unusable responses,
        # so they can be requested again.
        write(trade.slice_coverage(selection.grid, selection.selected), "Slice_Coverage")
        if tables.trade_responses is not None:
            write(trade.payload_quarantine(tables.trade_responses), "Payload_Quarantine")
        write(countries.unresolved_reporters(selection.reporters), "Unresolved_Reporters")
    panel, report = None, {}
    if options.merge:
        # The report reads the written panel back: the panel is computed once
        # and the report's lineage starts at durable files.
        built, empty = build_panel(selection.filtered, indicators, gravity), selection.filtered.isEmpty()
        lasting = out_dir is not None and not empty
        path = sinks.write_panel(built, out_dir if lasting and fmt == "parquet" else run_dir(spark, "panel"))
        panel = spark.read.schema(built.schema).parquet(path)
        determined = determined_columns(indicators, gravity)
        report = summary_report(panel, tables.indicator_catalog, options.series, options.keep_codes, determined=determined)
        if lasting:
            if fmt != "parquet":
                sinks.write_panel(panel, out_dir, fmt)
            sinks.write_report(report, f"{out_dir.rstrip('/')}/Summary_Report", fmt)
    return RunOutputs(codes, gravity, indicators, selection, panel, report)
