"""Small hand-worked cases: each expected value was worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tradeloom.functions import read_number, read_whole_int, strip_space, zero_pad
from tradeloom.operators import countries, gravity, indicators, panel, report, trade

NAN = float("nan")


def test_country_codes_last_row_then_builtin_wins(spark):
    user = spark.createDataFrame(
        [(1, " aaa ", "4"), (2, "BBB", "20"), (3, "BBB", "21 "), (4, "USA", "840"), (5, "CCC", "1234"), (6, "DDD", None), (7, " eee\t", "　7")],
        "row_id long, ISO3 string, CountryCode string",
    )
    overrides = spark.createDataFrame([("USA", "842"), ("THA", "764"), ("THA", "764")], "ISO3 string, CountryCode string")
    got = {r.ISO3: r.CountryCode for r in countries.prepare_country_codes(user, overrides).collect()}
    assert got == {"AAA": "004", "BBB": "021", "CCC": "1234", "EEE": "007", "THA": "764", "USA": "842"}
    alone = {r.ISO3: r.CountryCode for r in countries.prepare_country_codes(None, overrides).collect()}
    assert alone == {"THA": "764", "USA": "842"}


def test_text_expressions(spark):
    rows = [(" 2015 ",), ("2015.0",), ("2015.5",), ("unknown",), ("",), (None,), ("1,234.5",), ("+7",), (".5",), ("5.",), ("1e3",), ("..",), ("1d",)]
    df = spark.createDataFrame(rows, "s string")
    got = df.select(read_number("s").alias("n"), read_whole_int("s").alias("y")).collect()
    assert [r.y for r in got] == [2015, 2015, None, None, None, None, None, 7, None, 5, 1000, None, None]
    assert [r.n for r in got][:3] == [2015.0, 2015.0, 2015.5]
    pads = spark.createDataFrame([("4",), ("1234",), (" 12\t",)], "c string").select(zero_pad(strip_space("c")).alias("c"))
    assert [r.c for r in pads.collect()] == ["004", "1234", "012"]


@pytest.fixture()
def gravity_rows(spark):
    # Made-up directed pair rows.
    return spark.createDataFrame(
        [(1, "USA", "THA", None, "0"), (2, "THA", "USA", "13000", "1"), (3, "USA", "THA", "14000", None),
         (4, "THA", "THA", "abc", "0"), (5, None, "USA", "5", "1")],
        "row_id long, iso3_o string, iso3_d string, distw_harmonic string, contig string",
    )


def test_gravity_collapse_mixes_rows_and_keeps_self_pairs(gravity_rows):
    attrs = ["distw_harmonic", "contig"]
    keyed = gravity.with_canonical_pair(gravity.coerce_numeric(gravity_rows))
    out = gravity.symmetric_gravity(gravity.collapse_symmetric(keyed, attrs), attrs)
    got = {r.cepii_key: (r.distw_harmonic, r.contig) for r in out.collect()}
    assert got == {"THA-THA": (None, 0.0), "THA-USA": (13000.0, 0.0)}
    again = gravity.collapse_symmetric(
        gravity.with_canonical_pair(out.select(F.lit(0).alias("row_id"), F.split("cepii_key", "-")[0].alias("iso3_o"), F.split("cepii_key", "-")[1].alias("iso3_d"), *attrs)),
        attrs,
    )
    assert sorted(tuple(r) for r in again.select(F.concat("key_a", F.lit("-"), "key_b"), *attrs).collect()) == sorted((k, *v) for k, v in got.items())


def test_lone_code_is_not_a_self_pair(spark):
    df = spark.createDataFrame([("A", None), (None, "B"), ("b", "B")], "o string, d string")
    got = gravity.with_canonical_pair(df, "o", "d").select("key_a", "key_b").collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), ("B", "b")]


def _panel_inputs(spark, gravity_rows):
    # Made-up trade records, indicators and codes of the hand-worked panel.
    t = spark.createDataFrame(
        [("2015", "THA", "USA", "01", 1.0), ("2015", "THA", "USA", "01", 2.0), ("2015", "THA", None, "02", 4.0),
         ("2016", "THA", "USA", "01", 10.0), ("2015", "USA", "THA", "01", 7.0), ("bad", "USA", "USA", "02", 5.0)],
        "period string, reporterISO string, partnerISO string, cmdCode string, trade_value double",
    )
    obs = spark.createDataFrame(
        [("THA", "YR2015", "NY.GDP.MKTP.CD", 400.0), ("USA", "YR2015", "NY.GDP.MKTP.CD", 18000.0), ("THA", "YR2016", "NY.GDP.MKTP.CD", 410.0)],
        "economy string, time string, series string, value double",
    )
    ind = indicators.normalize_indicator_keys(indicators.pivot_indicators(obs, ["NY.GDP.MKTP.CD"], names=["gdp"]))
    attrs = ["distw_harmonic", "contig"]
    keyed = gravity.with_canonical_pair(gravity.coerce_numeric(gravity_rows))
    grav = gravity.symmetric_gravity(gravity.collapse_symmetric(keyed, attrs), attrs)
    return t, ind, grav


def test_hand_worked_panel(spark, gravity_rows):
    t, ind, grav = _panel_inputs(spark, gravity_rows)
    p = panel.build_panel(t, ind, grav)
    assert p.columns == ["year", "reporterISO", "partnerISO", "cmdCode", "trade_value", "gdp_reporter", "gdp_partner", "distw_harmonic", "contig"]
    got = sorted((tuple(r) for r in p.collect()), key=lambda r: r[4])
    assert got == [
        (2015, "THA", "USA", "01", 1.0, 400.0, 18000.0, 13000.0, 0.0),
        (2015, "THA", "USA", "01", 2.0, 400.0, 18000.0, 13000.0, 0.0),
        (2015, "THA", None, "02", 4.0, 400.0, None, None, None),
        (None, "USA", "USA", "02", 5.0, None, None, None, None),
        (2015, "USA", "THA", "01", 7.0, 18000.0, 400.0, 13000.0, 0.0),
        (2016, "THA", "USA", "01", 10.0, 410.0, None, 13000.0, 0.0),
    ]


def test_hand_worked_report(spark, gravity_rows):
    t, ind, grav = _panel_inputs(spark, gravity_rows)
    p = panel.build_panel(t, ind, grav)
    assert {r.year: r.UniqueReporters for r in report.yearly_reporters(p).collect()} == {2015: 2, 2016: 1}
    m = {r.reporterISO: (r["2015"], r["2016"]) for r in report.country_year_matrix(p).collect()}
    assert m == {"THA": (3, 1), "USA": (1, 0)}
    assert {(r.year, r.cmdCode): r.ObsCount for r in report.product_summary(p).collect()} == {(2015, "01"): 3, (2015, "02"): 1, (2016, "01"): 1}
    assert {r.year: r.Unique_ReporterPartnerCmd_Combos for r in report.unique_combos_by_year(p).collect()} == {2015: 3, 2016: 1}
    miss = {r.year: r.asDict() for r in report.missing_by_year(p).collect()}
    assert miss[2015]["partnerISO"] == 1 and miss[2015]["gdp_partner"] == 1 and miss[2015]["contig"] == 1
    assert miss[2016]["gdp_partner"] == 1 and miss[2016]["trade_value"] == 0
    for approx_rows in (report.describe_by(p, "reporterISO"),):
        s = {(r.reporterISO, r.variable): r for r in approx_rows.collect()}
        tha = s[("THA", "trade_value")]
        assert (tha["count"], tha.mean, tha["min"], tha.p25, tha.p50, tha.p75, tha["max"]) == (4, 4.25, 1.0, 1.75, 3.0, 5.5, 10.0)
        assert tha.std == pytest.approx(4.0311, abs=1e-4)
        usa = s[("USA", "trade_value")]
        assert (usa["count"], usa.mean, usa.p25, usa.p50, usa.p75) == (2, 6.0, 5.5, 6.0, 6.5)
        assert usa.std == pytest.approx(1.4142, abs=1e-4)
    y = {(r.year, r.variable): r for r in report.describe_by(p, "year").collect()}
    one = y[(2016, "trade_value")]
    assert one["count"] == 1 and one.std is None and one.mean == one.p25 == one["max"] == 10.0
    empty = y[(2016, "gdp_partner")]
    assert empty["count"] == 0 and all(empty[c] is None for c in ("mean", "std", "min", "p25", "p50", "p75", "max"))


def test_payload_envelopes(spark):
    # Made-up raw responses, including broken and error bodies.
    rows = [
        (1, '{"dataset":[{"a":"1","m":{"x":2}}]}'),
        (2, '[{"a":"2"},{"a":"3"}]'),
        (3, '{"error":"x"}'),
        (4, '{"dataset":[]}'),
        (5, "junk"),
        (6, None),
        (7, '{"dataset":[{"a":"1"}'),
        (8, '{"a":1} trailing'),
        (9, "[]"),
        (10, '{"dataset": 5}'),
        (11, "<html><body>503</body></html>"),
    ]
    df = spark.createDataFrame(rows, "response_id long, payload string").withColumn("period", F.lit("2015")).withColumn("reporterCode", F.lit("004"))
    fields = (("a", "$.a", "string"), ("m_x", "$.m.x", "string"))
    got = sorted(tuple(r) for r in trade.flatten_payloads(df, fields).collect())
    assert got == [(1, 0, "1", "2"), (2, 0, "2", None), (2, 1, "3", None)]
    reasons = {r.response_id: r.reason for r in trade.payload_quarantine(df).collect()}
    assert reasons == {3: "no_dataset", 4: "empty", 5: "not_json", 6: "null_payload", 7: "not_json", 8: "not_json", 9: "empty", 10: "no_dataset", 11: "not_json"}


def test_pivot_rejects_conflicting_duplicates(spark):
    obs = spark.createDataFrame(
        [("A", "YR2015", "S", 1.0), ("A", "YR2015", "S", 1.0), ("A", "YR2015", "S", 2.0)],
        "economy string, time string, series string, value double",
    )
    ok = indicators.pivot_indicators(obs.limit(2), ["S"], names=["s"]).collect()
    assert [tuple(r) for r in ok] == [("A", "YR2015", 1.0)]
    with pytest.raises(Exception, match="conflicting values"):
        indicators.pivot_indicators(obs, ["S"], names=["s"]).collect()


def test_bad_indicator_time_fails(spark):
    obs = spark.createDataFrame([("A", "2015", "S", 1.0)], "economy string, time string, series string, value double")
    with pytest.raises(Exception, match="YR"):
        indicators.normalize_indicator_keys(obs).collect()


def test_duplicate_labels_fail(spark):
    cat = spark.createDataFrame([(1, "A", "Same"), (2, "B", "Same")], "row_id long, ID string, Description string")
    with pytest.raises(ValueError, match="both be named"):
        indicators.indicator_labels(cat, ["A", "B"])
    table = {r.series: r.label for r in indicators.label_indicators(cat, ["A", "C"]).collect()}
    assert table == {"A": "Same", "C": "C"}


def test_variable_map_fallbacks(spark):
    cat = spark.createDataFrame([(1, "A", "Alpha"), (2, "A", "Alpha again"), (3, "Z", "Zed")], "row_id long, ID string, Description string")
    rows = sorted(tuple(r) for r in indicators.indicator_variable_map(cat, ["A", "B"]).collect())
    assert rows == [("A", "Alpha"), ("A", "Alpha again")]
    coded = sorted(tuple(r) for r in indicators.indicator_variable_map(cat, ["A", "B"], keep_codes=True).collect())
    assert coded == [("A", "(Default Code Used)"), ("B", "(Default Code Used)")]
    broken = spark.createDataFrame([(1, "x")], "row_id long, other string")
    failed = sorted(tuple(r) for r in indicators.indicator_variable_map(broken, ["A"]).collect())
    assert failed == [("A", "(Mapping Failed/Code Used)")]


def test_slice_grid_and_coverage(spark):
    codes = spark.createDataFrame([("004",), ("842",)], "reporterCode string")
    grid = trade.slice_grid(codes, [2015, 2016, 2015])
    assert grid.count() == 4
    # Made-up selected records.
    t = spark.createDataFrame([("2015", "004"), (" 2015 ", "004"), ("2016", "999")], "period string, reporterCode string")
    cov = {(r.year, r.reporterCode): (r.records, r.status) for r in trade.slice_coverage(grid, t).collect()}
    assert cov == {(2015, "004"): (2, "ok"), (2016, "004"): (0, "empty"), (2015, "842"): (0, "empty"), (2016, "842"): (0, "empty")}
