"""Odd inputs: mixed response lists, fits that cannot converge, widened statistics, empty selections."""

import os

import pytest
from pyspark.sql import functions as F

from tradeloom.operators import estimation, report, trade
from tradeloom.plans.options import PanelOptions
from tradeloom.plans.report import report_cells, summary_report
from tradeloom.plans.run import run_trade_panel


def test_payloads_lose_no_record_and_reject_trailing_text(spark):
    # Made-up response bodies, some deliberately broken.
    rows = [
        (1, '[{"period":"2015","trade_value":"12.5","isReported":"true"},5]'),
        (2, '{"dataset":[{"period":"2016","trade_value":7},5]}'),
        (3, '[{"period":"2017"}]] {'),
        (4, "[{'period':'2018'}]"),
        (5, '{"dataset":[{"period":"2019"}]}} x'),
    ]
    df = spark.createDataFrame(rows, "response_id long, payload string").withColumn("period", F.lit("2015")).withColumn("reporterCode", F.lit("004"))
    got = sorted((r.response_id, r.record_index, r.period or "", r.trade_value, r.isReported) for r in trade.flatten_payloads(df).collect())
    assert got == [(1, 0, "2015", 12.5, True), (1, 1, "", None, None), (2, 0, "2016", 7.0, None), (2, 1, "", None, None)]
    assert {r.response_id: r.reason for r in trade.payload_quarantine(df).collect()} == {3: "not_json", 4: "not_json", 5: "not_json"}


def test_a_fit_that_does_not_converge_is_an_error(spark):
    rows = [(float(i), float(i % 3), float(i % 5), 0.0, 1.0, float(i * i)) for i in range(20)]
    design = spark.createDataFrame(rows, "x1 double, x2 double, x3 double, x4 double, x5 double, y double")
    with pytest.raises(RuntimeError, match="converged"):
        estimation.fit_ppml(design, max_iter=1)


def test_report_holds_statistics_and_widens_them(spark):
    panel = spark.createDataFrame([(2015, "AAA", "BBB", "01", 1.0), (2015, "AAA", "CCC", "01", 3.0), (2016, "AAA", "BBB", "02", 5.0)], "year int, reporterISO string, partnerISO string, cmdCode string, trade_value double")
    stats = report.describe_by(panel, "year", ["trade_value"])
    wide = {r.year: r for r in report.stats_wide(stats, "year", ["trade_value"]).collect()}
    assert (wide[2015].trade_value_mean, wide[2015].trade_value_p50, wide[2015].trade_value_count) == (2.0, 2.0, 2)
    assert wide[2015].trade_value_std == pytest.approx(2**0.5) and wide[2016].trade_value_std is None
    cells = {(r.sheet, r.key, r.column): r.value for r in report_cells(summary_report(panel)).collect()}
    assert cells["Stats_by_Year", "2015|trade_value", "max"] == "3.0"
    assert cells["Yearly_Reporters", "2015", "UniqueReporters"] == "1"


def test_an_empty_selection_leaves_earlier_outputs(spark, data_dir, scratch):
    tables, out = os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "run")
    run_trade_panel(spark, tables, out, PanelOptions(years=[2015], merge=False))
    before = spark.read.parquet(f"{out}/UNComtrade_AG2_Merged").count()
    run_trade_panel(spark, tables, out, PanelOptions(years=[1901], merge=False))
    assert before > 0 and spark.read.parquet(f"{out}/UNComtrade_AG2_Merged").count() == before
