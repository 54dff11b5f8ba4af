"""Text sources keep file order and values; optional tables may be absent."""

import os

from tradeloom.operators import gravity
from tradeloom.plans.options import ALL_YEARS, PanelOptions
from tradeloom.plans.run import run_trade_panel
from tradeloom.sources.sinks import write_table
from tradeloom.sources.tables import read_country_codes, read_gravity, read_indicator_catalog


def test_gravity_csv_keeps_file_order_and_text(spark, scratch):
    path = os.path.join(scratch, "pairs.csv")
    # Made-up pair rows; the first non-missing value in file order must win.
    lines = ["iso3_o,iso3_d,distw_harmonic,contig", "USA,THA,NA,0", "THA,USA,13000,1", "USA,THA,14000,", " usa,THA,01,1"]
    lines += [f"A{i:02d},B{i:02d},{i},0" for i in range(500)]
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    raw = read_gravity(spark, path)
    first = raw.orderBy("row_id").limit(4).collect()
    assert [(r.iso3_o, r.distw_harmonic, r.contig) for r in first] == [("USA", None, "0"), ("THA", "13000", "1"), ("USA", "14000", None), (" usa", "01", "1")]
    attrs = ["distw_harmonic", "contig"]
    keyed = gravity.with_canonical_pair(gravity.coerce_numeric(gravity.select_gravity_variables(raw, attrs)))
    got = {(r.key_a, r.key_b): (r.distw_harmonic, r.contig) for r in gravity.collapse_symmetric(keyed, attrs).collect()}
    assert got[("THA", "USA")] == (13000.0, 0.0)
    assert got[(" usa", "THA")] == (1.0, 1.0)
    assert len(got) == 502


def test_country_codes_csv_keeps_leading_zeros(spark, scratch):
    path = os.path.join(scratch, "codes.csv")
    # Made-up mapping rows with padding and unpadded codes.
    with open(path, "w") as f:
        f.write("ISO3,CountryCode\n aaa ,004\nBBB,4 \n")
    rows = read_country_codes(spark, path).orderBy("row_id").collect()
    assert [(r.ISO3, r.CountryCode) for r in rows] == [(" aaa ", "004"), ("BBB", "4 ")]


def test_written_csv_reads_back_unchanged(spark, scratch):
    # Made-up descriptions with quotes, commas, line breaks, a backslash and padding.
    rows = [("A", 'Rate, "net", of all'), ("B", "two\nlines, here"), ("C", ' "x" '), ("D", "back\\slash"), ("E", None)]
    path = write_table(spark.createDataFrame(rows, "ID string, Description string").coalesce(1), os.path.join(scratch, "catalog.csv"), "csv")
    back = read_indicator_catalog(spark, path).orderBy("row_id").collect()
    assert [(r.ID, r.Description) for r in back] == rows


def test_rerun_gives_the_same_outputs(spark, data_dir, scratch):
    d = os.path.join(data_dir, "sf0.001")
    out = os.path.join(scratch, "run")
    opts = PanelOptions(years=ALL_YEARS)
    run_trade_panel(spark, d, out, opts)
    first = {n: sorted(map(tuple, spark.read.parquet(os.path.join(out, n)).collect()), key=repr) for n in ("UNComtrade_AG2_[0-9]*", "UNComtrade_AG2_Merged")}
    run_trade_panel(spark, d, out, opts)
    again = {n: sorted(map(tuple, spark.read.parquet(os.path.join(out, n)).collect()), key=repr) for n in first}
    assert first == again
