"""Writers round-trip their rows; the panel plan keeps the facts in place."""

import os

from pyspark.sql import functions as F

from tests.compare import same_rows
from tradeloom.plans import jobs, prepare
from tradeloom.plans.inputs import load_tables
from tradeloom.plans.run import run_trade_panel
from tradeloom.plans.options import ALL_YEARS, PanelOptions
from tradeloom.sources import sinks


def test_trade_by_year_rewrites_only_its_years(spark, scratch):
    # Made-up selected records; leading zeros and spaces must survive.
    a = spark.createDataFrame([("2015", "004", " x "), ("2016", "040", "y")], "period string, reporterCode string, note string")
    paths = sinks.write_trade_by_year(a, scratch, "AG2")
    assert sorted(os.listdir(scratch)) == ["UNComtrade_AG2_2015", "UNComtrade_AG2_2016"]
    b = spark.createDataFrame([("2016.0", "041", "z")], "period string, reporterCode string, note string")
    sinks.write_trade_by_year(b, scratch, "AG2")
    got = sorted(tuple(r) for r in sinks.read_trade_by_year(spark, paths).collect())
    assert got == [("2015", "004", " x ", 2015), ("2016.0", "041", "z", 2016)]


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up text values with padding, quotes and empty strings.
    df = spark.createDataFrame([("007", ' a "q" ', ""), ("010", None, "x")], "code string, txt string, e string")
    path = sinks.write_table(df, os.path.join(scratch, "t"), "csv")
    back = spark.read.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    assert sorted((r.code, r.txt) for r in back.collect()) == sorted([("007", ' a "q" '), ("010", None)])


def test_panel_has_one_row_per_trade_row_and_no_fact_shuffle(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    t = load_tables(spark, d)
    codes = prepare.prepare_country_codes(t)
    sel = prepare.prepare_trade(t, codes, jobs.STANDARD)
    panel = jobs.build_panel(spark, d)
    assert panel.count() == sel.filtered.count()
    plan = panel._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" not in plan


def test_swapping_reporter_and_partner_keeps_pair_values(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    panel = jobs.attach_gravity(spark, d)
    swapped = panel.select(
        F.col("partnerISO").alias("reporterISO"), F.col("reporterISO").alias("partnerISO"), "distw_harmonic", "contig", "comlang_off"
    )
    from tradeloom.operators.panel import attach_gravity

    again = attach_gravity(swapped.drop("distw_harmonic", "contig", "comlang_off"), prepare.prepare_gravity(load_tables(spark, d)))
    assert same_rows(swapped.collect(), again.collect())


def test_full_run_writes_every_output(spark, data_dir, scratch):
    out = os.path.join(scratch, "run")
    res = run_trade_panel(spark, os.path.join(data_dir, "sf0.001"), out, PanelOptions(years=ALL_YEARS))
    names = set(os.listdir(out))
    assert {"WorldBank_Data", "UNComtrade_AG2_2015", "UNComtrade_AG2_Merged", "Merged_Trade_WB_CEPII", "Summary_Report"} <= names
    assert len(os.listdir(os.path.join(out, "Summary_Report"))) == 9
    assert spark.read.parquet(os.path.join(out, "Merged_Trade_WB_CEPII")).count() == res.trade.filtered.count()
