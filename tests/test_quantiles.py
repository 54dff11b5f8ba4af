"""The distributed exact quartiles agree with a brute-force computation."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeloom.operators.quantiles import ranked_quantiles
from tradeloom.operators.report import describe_by, unique_combos_by_year, unique_combos_by_year_approx


def _brute(values, p):
    v = sorted(values)
    h = (len(v) - 1) * p
    lo, hi = int(np.floor(h)), int(np.ceil(h))
    return v[lo] + (h - lo) * (v[hi] - v[lo])


def test_ranked_quantiles_match_brute_force_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = []
    # Made-up grouped values: one hot group holding most rows, ties, one-value groups.
    for i in range(6000):
        rows.append(("hot", float(rng.randint(0, 500))))
    for g in range(30):
        for _ in range(rng.randint(1, 40)):
            rows.append((f"g{g}", rng.uniform(-1e6, 1e6)))
    rows.append(("nulls", None))
    df = spark.createDataFrame(rows, "k string, value double").repartition(5)
    got = {r.k: (r.p25, r.p50, r.p75) for r in ranked_quantiles(df, ["k"], partitions=7).collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, vals in groups.items():
        for p, q in zip((0.25, 0.5, 0.75), got[k]):
            assert q == pytest.approx(_brute(vals, p), rel=1e-12, abs=1e-9)


def test_describe_paths_agree(spark):
    rng = random.Random(3)
    # Made-up panel rows with NaN and NULL values.
    rows = [(rng.choice(["A", "B", None]), rng.choice([float("nan"), None, rng.uniform(0, 100)]), rng.randint(0, 9)) for _ in range(400)]
    df = spark.createDataFrame(rows, "reporterISO string, x double, n int")
    a = {(r.reporterISO, r.variable): r for r in describe_by(df, "reporterISO").collect()}
    b = {(r.reporterISO, r.variable): r for r in describe_by(df.withColumn("row", F.monotonically_increasing_id().cast("string")), "reporterISO", determined={("row",): ["x"]}).collect()}
    c = {(r.reporterISO, r.variable): r for r in describe_by(df, "reporterISO", approx=True).collect()}
    assert set(a) == set(b) == set(c) == {("A", "x"), ("A", "n"), ("B", "x"), ("B", "n")}
    for k in a:
        for col in ("count", "mean", "std", "min", "p25", "p50", "p75", "max"):
            assert a[k][col] == pytest.approx(b[k][col], rel=1e-12)
        assert a[k]["count"] == c[k]["count"] and a[k]["min"] == c[k]["min"] and a[k]["max"] == c[k]["max"]
        vals = sorted(v for r, v, _ in [(r[0], r[1] if k[1] == "x" else r[2], 0) for r in rows] if r == k[0] and v is not None and v == v)
        n = len(vals)
        for p, col in zip((0.25, 0.5, 0.75), ("p25", "p50", "p75")):
            h = (n - 1) * p
            rank = vals.index(c[k][col])
            assert abs(rank - h) <= max(1, 0.01 * n) or vals[int(np.floor(h))] == c[k][col] or vals[int(np.ceil(h))] == c[k][col]


def test_approx_distinct_triples_within_five_percent(spark):
    rng = random.Random(11)
    # Made-up triples with NULL parts placed differently.
    rows = [(2000 + rng.randint(0, 2), rng.choice(["A", "B", "C", None]), rng.choice([f"P{i}" for i in range(60)] + [None]), rng.choice(["01", "02", None])) for _ in range(20000)]
    rows += [(2000, "A", None, "01"), (2000, "A", "01", None)]
    df = spark.createDataFrame(rows, "year int, reporterISO string, partnerISO string, cmdCode string")
    exact = {r.year: r.Unique_ReporterPartnerCmd_Combos for r in unique_combos_by_year(df).collect()}
    approx = {r.year: r.Unique_ReporterPartnerCmd_Combos for r in unique_combos_by_year_approx(df).collect()}
    assert set(exact) == set(approx)
    for y in exact:
        assert abs(approx[y] - exact[y]) <= 0.05 * exact[y]
    brute = {}
    for y, a, b, c in rows:
        brute.setdefault(y, set()).add((a, b, c))
    assert exact == {y: len(s) for y, s in brute.items()}


def test_global_positions_follow_code_point_order(spark):
    from tradeloom.operators.ranking import global_positions

    rng = random.Random(5)
    # Made-up codes: padded, unpadded and long ones.
    codes = sorted({f"{rng.randint(0, 2000):0{rng.choice([1, 3, 4])}d}" for _ in range(800)})
    df = spark.createDataFrame([(c,) for c in codes], "code string").repartition(6)
    got = [(r.position, r.code) for r in global_positions(df, "code", partitions=5).orderBy("position").collect()]
    assert got == list(enumerate(sorted(codes), start=1))
