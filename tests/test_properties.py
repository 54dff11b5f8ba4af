"""Laws of the expressions and tables, checked on generated inputs."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tradeloom.functions import pair_key, read_number, read_whole_int, strip_space, zero_pad
from tradeloom.operators import gravity, report

ALPHABET = [" ", "\t", "\n", "\xa0", "　", " ", "\x1c", "a", "B", "z", "1", "0", "-", ".", "e", "+"]
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=8)), min_size=1, max_size=40)
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _strip(s):
    return None if s is None else s.strip()


def _number(s):
    if s is None:
        return None
    t = s.strip()
    return float(t) if NUMBER.fullmatch(t) else None


@settings(max_examples=15, deadline=None)
@given(texts)
def test_text_expressions_match_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    rows = df.select(
        "i",
        strip_space("s").alias("t"),
        F.upper(strip_space("s")).alias("u"),
        zero_pad(strip_space("s")).alias("z"),
        read_number("s").alias("n"),
        read_whole_int("s").alias("y"),
    ).orderBy("i").collect()
    for v, r in zip(values, rows):
        assert r.t == _strip(v)
        assert r.u == (None if v is None else v.strip().upper())
        if v is not None:
            t = v.strip()
            assert r.z == (t.rjust(3, "0") if len(t) < 3 else t)
        n = _number(v)
        assert r.n == n
        assert r.y == (int(n) if n is not None and n == int(n) and abs(n) <= 2147483647 else None)


codes = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["USA", "THA", "usa", "A-B", "B", ""])),
                           st.one_of(st.none(), st.sampled_from(["USA", "THA", "usa", "A-B", "B", ""]))), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None)
@given(codes)
def test_pair_key_is_direction_free(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    rows = df.select(pair_key("a", "b").alias("k1"), pair_key("b", "a").alias("k2"), "a", "b").collect()
    for r in rows:
        assert r.k1 == r.k2
        if r.a is None or r.b is None:
            assert r.k1 is None
        else:
            assert r.k1 == f"{min(r.a, r.b)}-{max(r.a, r.b)}"


def test_collapse_does_not_depend_on_partitioning(spark, data_dir):
    import os

    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "gravity_pairs.parquet"))
    attrs = ["distw_harmonic", "contig", "comlang_off", "dist"]
    base = gravity.with_canonical_pair(gravity.coerce_numeric(raw.select("row_id", "iso3_o", "iso3_d", *attrs)))
    one = sorted(map(tuple, gravity.collapse_symmetric(base.repartition(1), attrs).collect()), key=repr)
    many = sorted(map(tuple, gravity.collapse_symmetric(base.repartition(13, "row_id"), attrs).collect()), key=repr)
    assert one == many


def test_coverage_tables_add_up(spark):
    # Made-up panel rows with missing keys.
    rows = [(2015, "A", "01"), (2015, "A", "02"), (2016, "B", "01"), (None, "A", "01"), (2016, None, "02"), (2016, "B", None)]
    p = spark.createDataFrame(rows, "year int, reporterISO string, cmdCode string")
    matrix = report.country_year_matrix(p)
    total = sum(sum(v for k, v in r.asDict().items() if k != "reporterISO") for r in matrix.collect())
    assert total == sum(1 for y, r, _ in rows if y is not None and r is not None)
    products = sum(r.ObsCount for r in report.product_summary(p).collect())
    assert products == sum(1 for y, _, c in rows if y is not None and c is not None)
