"""Gravity-equation estimation on the enriched panel.

Both estimators reduce the data to the normal equations of a six-term linear
model: each pass is one aggregation of the cross-products ``X'WX`` and
``X'Wz`` (21 + 6 sums, combined map-side), and only those few numbers reach
the driver, where a 6 x 6 system is solved.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.functions import quoted
from tradeloom.session import settle

TERMS = ("intercept", "ln_gdp_reporter", "ln_gdp_partner", "ln_distw_harmonic", "contig", "comlang_off")


def _q(name: str) -> Column:
    return F.col(quoted(name))


def gravity_design(
    panel: DataFrame,
    gdp_reporter: str,
    gdp_partner: str,
    distance: str = "distw_harmonic",
    dummies: Sequence[str] = ("contig", "comlang_off"),
    outcome: str = "trade_value",
) -> DataFrame:
    """Regressors ``x1..x5`` and outcome ``y`` of the rows usable in a gravity fit.

    Usable rows have positive GDPs and distance, non-NULL dummies and a
    non-NULL outcome; ``x1, x2, x3`` are natural logs of the GDPs and distance.
    """
    usable = (
        (_q(gdp_reporter) > 0)
        & (_q(gdp_partner) > 0)
        & (_q(distance) > 0)
        & _q(outcome).isNotNull()
        & ~F.isnan(_q(outcome))
    )
    for d in dummies:
        usable = usable & _q(d).isNotNull() & ~F.isnan(_q(d))
    return panel.where(usable).select(
        F.ln(_q(gdp_reporter)).alias("x1"),
        F.ln(_q(gdp_partner)).alias("x2"),
        F.ln(_q(distance)).alias("x3"),
        *[_q(d).cast("double").alias(f"x{4 + i}") for i, d in enumerate(dummies)],
        _q(outcome).cast("double").alias("y"),
    )


def _regressors(k: int) -> list[Column]:
    return [F.lit(1.0)] + [F.col(f"x{i}") for i in range(1, k)]


def grouped_design(design: DataFrame) -> DataFrame:
    """One row per distinct set of regressors: its records ``n`` and the sum of ``y``.

    Records of one reporter, partner and year share their regressors, so the
    passes of a fit read one row for each instead of every record.
    """
    return design.groupBy("x1", "x2", "x3", "x4", "x5").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y"))


def normal_equations(grouped: DataFrame, z: Column, w: Column, k: int = 6):
    """``(X'WX, X'Wz, n)`` in one aggregation pass; ``w`` and ``z`` are per group."""
    xs = _regressors(k)
    aggs = [F.sum("n").alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(w * xs[i] * xs[j]).alias(f"a{i}_{j}"))
        aggs.append(F.sum(w * xs[i] * z).alias(f"b{i}"))
    row = grouped.agg(*aggs).collect()[0]
    a = np.zeros((k, k))
    b = np.zeros(k)
    for i in range(k):
        for j in range(i, k):
            a[i, j] = a[j, i] = row[f"a{i}_{j}"] or 0.0
        b[i] = row[f"b{i}"] or 0.0
    return a, b, int(row["n"] or 0)


def _solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(a, b, rcond=None)[0]


def linear_index(coef: Sequence[float], k: int = 6) -> Column:
    """``X b`` as a column expression, with the coefficients as literals."""
    xs = _regressors(k)
    expr = F.lit(float(coef[0])) * xs[0]
    for c, x in zip(coef[1:], xs[1:]):
        expr = expr + F.lit(float(c)) * x
    return expr


def fit_ols(design: DataFrame) -> tuple[np.ndarray, int]:
    """Least squares of ``ln y`` on the regressors, over rows with positive ``y``."""
    grouped = grouped_design(design.where(F.col("y") > 0).withColumn("y", F.ln("y")))
    a, b, n = normal_equations(grouped, F.col("y") / F.col("n"), F.col("n"))
    if n == 0:
        return np.full(len(TERMS), np.nan), 0
    return _solve(a, b), n


def fit_ppml(design: DataFrame, tol: float = 1e-10, max_iter: int = 100) -> tuple[np.ndarray, int]:
    """Poisson pseudo-maximum likelihood by iteratively reweighted least squares.

    Solves ``sum (y - exp(x b)) x = 0`` over rows with non-negative ``y``,
    zeros included. Each iteration is one aggregation over the grouped design,
    written once; it stops when no coefficient moves by more than ``tol``
    relative to its size, and raises an error if that takes more than
    ``max_iter`` iterations.
    """
    d = settle(grouped_design(design.where(F.col("y") >= 0)))
    total = d.agg(F.sum("n").alias("n"), F.sum("y").alias("y")).collect()[0]
    if not total["n"]:
        return np.full(len(TERMS), np.nan), 0
    y, n = F.col("y") / F.col("n"), F.col("n")
    mu = (y + F.lit(float(total["y"]) / total["n"])) / 2.0
    eta = F.ln(mu)
    coef = None
    for _ in range(max_iter):
        a, b, _ = normal_equations(d, eta + (y - mu) / mu, mu * n)
        new = _solve(a, b)
        if coef is not None and np.all(np.abs(new - coef) <= tol * np.maximum(1.0, np.abs(new))):
            return new, int(total["n"])
        coef = new
        eta = linear_index(coef)
        mu = F.exp(eta)
    raise RuntimeError(f"the fit has not converged after {max_iter} iterations")


def coefficient_table(spark, coef: np.ndarray, n: int) -> DataFrame:
    """``(term, coefficient, n_obs)`` rows in term order."""
    rows = [(t, float(c) if np.isfinite(c) else None, int(n)) for t, c in zip(TERMS, coef)]
    return spark.createDataFrame(rows, "term string, coefficient double, n_obs bigint")


def gravity_ols(panel: DataFrame, gdp_reporter: str, gdp_partner: str) -> DataFrame:
    """Log-linear gravity fit: ln trade value on log GDPs, log distance and pair dummies."""
    coef, n = fit_ols(gravity_design(panel, gdp_reporter, gdp_partner))
    return coefficient_table(panel.sparkSession, coef, n)


def gravity_ppml(panel: DataFrame, gdp_reporter: str, gdp_partner: str) -> DataFrame:
    """Poisson pseudo-maximum-likelihood gravity fit, keeping zero trade values."""
    coef, n = fit_ppml(gravity_design(panel, gdp_reporter, gdp_partner))
    return coefficient_table(panel.sparkSession, coef, n)
