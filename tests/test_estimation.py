"""Gravity fits agree with a brute-force solution on a generated panel."""

import numpy as np
import pytest

from tradeloom.operators.estimation import TERMS, fit_ols, fit_ppml, gravity_design


def _panel(spark, n=3000, seed=5):
    rng = np.random.default_rng(seed)
    # Made-up panel: sizes, distances, dummies and a Poisson outcome with zeros.
    gr = np.exp(rng.normal(24, 1.5, n))
    gp = np.exp(rng.normal(24, 1.5, n))
    dist = np.exp(rng.normal(8.5, 0.6, n))
    contig = (rng.random(n) < 0.1).astype(float)
    lang = (rng.random(n) < 0.2).astype(float)
    eta = -30 + 0.8 * np.log(gr) + 0.7 * np.log(gp) - 0.9 * np.log(dist) + 0.5 * contig + 0.3 * lang
    y = rng.poisson(np.exp(eta)).astype(float)
    rows = list(zip(gr.tolist(), gp.tolist(), dist.tolist(), contig.tolist(), lang.tolist(), y.tolist()))
    rows += [(-1.0, 5.0, 5.0, 0.0, 0.0, 3.0), (5.0, 5.0, 5.0, None, 0.0, 3.0), (5.0, 5.0, 5.0, 0.0, 0.0, None)]
    df = spark.createDataFrame(rows, "`g r` double, gp double, distw_harmonic double, contig double, comlang_off double, trade_value double")
    x = np.column_stack([np.ones(n), np.log(gr), np.log(gp), np.log(dist), contig, lang])
    return df, x, y


def test_ols_matches_least_squares(spark):
    df, x, y = _panel(spark)
    coef, n = fit_ols(gravity_design(df, "g r", "gp"))
    keep = y > 0
    ref = np.linalg.lstsq(x[keep], np.log(y[keep]), rcond=None)[0]
    assert n == int(keep.sum())
    assert coef == pytest.approx(ref, rel=1e-8, abs=1e-8)


def test_ppml_solves_the_score_equation(spark):
    df, x, y = _panel(spark)
    coef, n = fit_ppml(gravity_design(df, "g r", "gp"))
    assert n == len(y) and len(coef) == len(TERMS)
    score = x.T @ (y - np.exp(x @ coef))
    scale = x.T @ np.maximum(y, 1.0)
    assert np.all(np.abs(score) <= 1e-6 * np.abs(scale))
    assert coef[1] == pytest.approx(0.8, abs=0.1) and coef[3] == pytest.approx(-0.9, abs=0.15)
