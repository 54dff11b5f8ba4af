"""The structural gravity fit solves its equations, and its laws hold."""

import itertools

import numpy as np
import pandas as pd
import pytest

from tradeloom.operators import structural

YEARS, CODES = (2015, 2016), [f"C{i:02d}" for i in range(12)]


def made_up_dataset(spark, scale=1.0):
    """Balanced rows with invented pair attributes; a third of the imports are zero, and C11 buys nothing in 2016."""
    rng = np.random.default_rng(4)
    pairs = {frozenset(p): (float(rng.uniform(500, 15000)), float(rng.random() < 0.3), float(rng.random() < 0.4)) for p in itertools.combinations(CODES, 2)}
    rows = []
    for year, (a, b) in itertools.product(YEARS, itertools.permutations(CODES, 2)):
        distance, contig, language = pairs[frozenset((a, b))]
        size = (1 + CODES.index(a)) ** 2 * (1 + CODES.index(b)) ** 1.5
        value = 1e6 * size * distance**-0.8 * np.exp(0.5 * contig - 0.2 * language) * rng.exponential()
        zero = rng.random() < 0.33 or (year, a) == (2016, "C11")
        rows.append((year, a, b, 0.0 if zero else float(value) * scale, distance, contig, language))
    rows.append((2015, "C00", "ZZZ", 5.0, None, 0.0, 1.0))
    return spark.createDataFrame(rows, "year int, importer string, exporter string, imports double, distw_harmonic double, contig double, comlang_off double")


def plain_fit(rows: pd.DataFrame):
    """Weighted least squares with a dummy for every effect, repeated; slow but plain."""
    effects = pd.get_dummies(pd.DataFrame({"i": rows["importer"] + rows["year"].astype(str), "e": rows["exporter"] + rows["year"].astype(str)})).to_numpy(float)
    x, y = np.c_[rows[list(structural.REGRESSORS)].to_numpy(float), effects], rows["imports"].to_numpy()
    eta = np.log((y + y.mean()) / 2)
    for _ in range(200):
        m = np.exp(eta)
        root = np.sqrt(m)
        b = np.linalg.lstsq(root[:, None] * x, root * (eta + (y - m) / m), rcond=None)[0]
        eta = x @ b
    m = np.exp(eta)
    return b[:3], x, y, m


def test_fit_and_errors_equal_a_plain_one(spark):
    data = made_up_dataset(spark)
    rows = structural.estimation_rows(data).toPandas()
    assert len(rows) == 2 * 12 * 11 - 11
    b, x, y, m = plain_fit(rows)
    found = structural.gravity_inference(data).toPandas()
    assert list(found["term"]) == list(structural.REGRESSORS)
    assert np.allclose(found["coefficient"], b, rtol=1e-6)
    # Standard errors from the whole design, effects included.
    scores = pd.DataFrame(x * (y - m)[:, None]).groupby([frozenset(p) for p in zip(rows["importer"], rows["exporter"], strict=True)]).sum().to_numpy()
    bread = np.linalg.pinv(x.T @ (m[:, None] * x), rcond=1e-12)
    assert np.allclose(found["std_error"], np.sqrt(np.diag(bread @ scores.T @ scores @ bread))[:3], rtol=1e-5)
    assert set(found["n_pairs"]) == {66}


def test_scaling_imports_changes_no_coefficient(spark):
    one = structural.structural_gravity(made_up_dataset(spark)).toPandas()
    thousand = structural.structural_gravity(made_up_dataset(spark, 1000.0)).toPandas()
    assert np.allclose(one["coefficient"], thousand["coefficient"], rtol=1e-8) and set(one["n_obs"]) == {253}


def test_fits_without_a_solution_fail(spark):
    data = made_up_dataset(spark)
    with pytest.raises(RuntimeError, match="converged"):
        structural.fit_structural(structural.estimation_rows(data), max_rounds=1)
    with pytest.raises(RuntimeError, match="told apart"):
        structural.structural_gravity(data.withColumn("contig", data.comlang_off * 0))
    with pytest.raises(RuntimeError, match="no rows"):
        structural.structural_gravity(data.limit(0))


def test_cheaper_trade_keeps_every_total(spark):
    # One importer buys from a single country, which must change nothing for it.
    data = made_up_dataset(spark).where("importer <> 'C05' OR exporter = 'C06'").dropna().toPandas()
    data.loc[(data["importer"] == "C05"), "imports"] = 77.0
    df = spark.createDataFrame(data)
    found = structural.trade_cost_counterfactual(df.withColumn("year", df.year.cast("int"))).toPandas()
    assert len(found) == ((data["imports"] > 0) & (data["distw_harmonic"] > 0)).sum()
    for role in ("importer", "exporter"):
        totals = found.groupby(["year", role])[["imports", "counterfactual"]].sum()
        assert np.allclose(totals["imports"], totals["counterfactual"], rtol=1e-8)
    assert np.allclose(found.loc[found["importer"] == "C05", "counterfactual"], 77.0)
    # The ratio to the pull splits into one factor a side: mixed differences vanish.
    rows = found.merge(data, on=["year", "importer", "exporter", "imports"]).query("year == 2015")
    left = np.log(rows["counterfactual"] / rows["imports"] / rows["distw_harmonic"] ** 0.1)
    effects = pd.get_dummies(rows[["importer", "exporter"]]).to_numpy(float)
    assert np.abs(left - effects @ np.linalg.lstsq(effects, left, rcond=None)[0]).max() < 1e-8
