"""Runs whose sources are broken, CSV, of differing columns or landed by year."""

import os

from pyspark.sql import functions as F

from tests.compare import same_rows
from tradeloom.operators import indicators, report, trade
from tradeloom.plans import prepare
from tradeloom.plans.inputs import TradeTables, land_by_year, load_tables
from tradeloom.plans.options import ALL_YEARS, PanelOptions
from tradeloom.plans.run import run_trade_panel
from tradeloom.sources import sinks
from tradeloom.sources.sinks import write_table
from tradeloom.sources.tables import read_csv_table


def test_broken_catalog_gives_codes_and_says_so(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    catalog = load_tables(spark, folder).indicator_catalog.drop("Description")
    tables = TradeTables(spark, folder, country_codes=None, gravity_pairs=None, indicator_catalog=catalog)
    out = run_trade_panel(spark, tables, scratch, PanelOptions(years=[2015]))
    coded = [f"{s.replace('.', '_')}_{role}" for role in ("reporter", "partner") for s in indicators.DEFAULT_SERIES]
    assert out.panel.columns[-18:] == coded and out.panel.count() == out.trade.filtered.count() > 0
    described = spark.read.parquet(f"{scratch}/Summary_Report/WB_Variable_Map").collect()
    assert sorted(tuple(r) for r in described) == sorted((s, "(Mapping Failed/Code Used)") for s in indicators.DEFAULT_SERIES)
    problems = {tuple(r) for r in spark.read.parquet(f"{scratch}/Source_Problems").collect()}
    assert problems == {("country_codes", "missing"), ("gravity_pairs", "missing"), ("indicator_catalog", "lacks Description")}


def test_csv_sources_are_found(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    given = load_tables(spark, folder)
    write_table(given.gravity_pairs.orderBy("row_id").drop("row_id").coalesce(1), f"{scratch}/gravity_pairs.csv", "csv")
    write_table(given.trade_flows, f"{scratch}/trade_flows.csv", "csv")
    tables = load_tables(spark, scratch)
    assert same_rows(given.trade_flows.collect(), tables.trade_flows.collect())
    assert same_rows(prepare.prepare_gravity(given).collect(), prepare.prepare_gravity(tables).collect())


def test_csv_keeps_every_text(spark, scratch):
    # Made-up texts with everything that CSV files tend to damage.
    texts = [' outer "quoted", comma ', "two\nlines\r\n", "", None, "\\", 'end\\"', "é☃", "007", "#x", "\t", "NULL"]
    df = spark.createDataFrame([(t, u, i / 7) for i, t in enumerate(texts) for u in texts], "a string, b string, n double")
    write_table(df.repartition(3), f"{scratch}/t.csv", "csv")
    assert same_rows(df.collect(), read_csv_table(spark, f"{scratch}/t.csv", "a string, b string, n double").collect())


def test_csv_files_do_not_grow_with_the_table(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "CSV_ROWS", 10)
    df = spark.range(95).selectExpr("id", "concat('two\nlines ', id) AS note").coalesce(1)
    write_table(df, f"{scratch}/t.csv", "csv")
    found = read_csv_table(spark, f"{scratch}/t.csv", "id long, note string")
    assert same_rows(df.collect(), found.collect())
    assert max(r["count"] for r in found.groupBy("_metadata.file_path").count().collect()) == 10


def test_one_year_reads_one_partition(spark, data_dir, scratch):
    flows = load_tables(spark, os.path.join(data_dir, "sf0.001")).trade_flows
    write_table(flows, f"{scratch}/trade_flows.parquet")
    whole = load_tables(spark, scratch)
    codes = prepare.prepare_country_codes(whole)
    options = PanelOptions(years=[2015])
    expected = prepare.prepare_trade(whole, codes, options).selected.collect()
    land_by_year(spark, scratch)
    selected = prepare.prepare_trade(load_tables(spark, scratch), codes, options).selected
    plan = selected._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(file_year" in plan and "= 2015" in plan
    assert expected and same_rows(expected, selected.collect())
    everything = prepare.prepare_trade(load_tables(spark, scratch), codes, PanelOptions()).selected
    assert everything.count() == prepare.prepare_trade(whole, codes, PanelOptions()).selected.count()


def test_unknown_columns_reach_panel_and_statistics(spark, data_dir, scratch):
    # The added columns are invented; one is named like an indicator of the reporter.
    folder = os.path.join(data_dir, "sf0.001")
    flows = load_tables(spark, folder).trade_flows
    value = F.col("trade_value")
    first = flows.where("flowCode = 'M' AND reporterCode < '400'").drop("netWgt").withColumn("tariff_reporter", value * 2)
    second = flows.where("flowCode = 'M' AND reporterCode >= '400'").select(*reversed(flows.columns)).withColumn("note", F.lit("n"))
    merged = trade.merge_extracts(first, second)
    assert merged.columns == [*flows.columns, "note", "tariff_reporter"] == trade.merge_extracts(second, first).columns
    for i, part in enumerate((first, second)):
        part.write.parquet(f"{scratch}/trade_flows.parquet/extract={i}")
    tables = TradeTables(spark, scratch, indicator_obs=load_tables(spark, folder).indicator_obs)
    out = run_trade_panel(spark, tables, None, PanelOptions(years=ALL_YEARS, every_column=True))
    assert {"note", "tariff_reporter"} <= set(out.panel.columns)
    stats = {r.year: r for r in out.report["Stats_by_Year"].where("variable = 'tariff_reporter'").collect()}
    plain = out.panel.groupBy("year").agg(F.count("tariff_reporter").alias("n"), F.avg(F.col("tariff_reporter")).alias("mean")).collect()
    assert sum(r.n for r in plain) > 0
    for r in plain:
        assert stats[r.year]["count"] == r.n and (r.mean is None or abs(stats[r.year].mean / r.mean - 1) < 1e-9)


def test_statistics_of_one_dominant_group(spark):
    # Nine of ten rows belong to one year and nearly all values differ.
    panel = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, 2016).otherwise(2015).alias("year"), (F.col("id") * 0.5).alias("v"))
    found = report.describe_by(panel, "year", ["v"])
    got = {r.year: r for r in found.collect()}
    want = panel.toPandas().groupby("year")["v"].describe()
    for year, row in want.iterrows():
        assert abs(got[year]["std"] / row["std"] - 1) < 1e-9 and got[year].p25 == row["25%"]


