"""Structural gravity: the balanced dataset, its estimation and simulated trade costs.

The model explains imports by pair attributes and one effect per importer and year and
per exporter and year. Given the coefficients, every year can be solved by itself, and
a year has at most as many rows as there are pairs of countries, however many trade
records stand behind them. So each pass is one grouped job with a task per year, and
only sums of three terms reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions import pair_key
from tradeloom.operators.joins import bounded_broadcast, left_merge
from tradeloom.session import settle

REGRESSORS = ("ln_distw_harmonic", "contig", "comlang_off")


def balanced_imports(trade: DataFrame, codes: DataFrame) -> DataFrame:
    """Imports of every reporting country from every other country, zeros included.

    Importers are those that reported anything in a year: what others bought then is
    unknown, not zero. The result is by its nature every importer-year with every
    country of the code table; records are summed before that.
    """
    flows = settle(
        trade.where(F.col("reporterISO").isNotNull())
        .groupBy("year", F.col("reporterISO").alias("importer"), F.col("partnerISO").alias("exporter"))
        .agg(F.sum("trade_value").alias("imports"))
    )
    exporters = bounded_broadcast(codes.select(F.col("ISO3").alias("exporter")).distinct())
    grid = flows.select("year", "importer").distinct().join(exporters, F.col("importer") != F.col("exporter"))
    keys = ["year", "importer", "exporter"]
    return grid.join(flows, keys, "left").select(*keys, F.coalesce("imports", F.lit(0.0)).alias("imports"))


def gravity_dataset(imports: DataFrame, gdp: DataFrame | None, pairs: DataFrame) -> DataFrame:
    """Balanced imports with both countries' GDP and the pair attributes, NULL when not found.

    ``gdp`` has countryISO, Year and one value column; without it there are no GDP columns.
    """
    out = imports
    if gdp is not None:
        for role in ("importer", "exporter"):
            out = left_merge(out, bounded_broadcast(gdp.toDF(role, "year", f"gdp_{role}")), [role, "year"], [role, "year"])
    keyed = out.withColumn("pair", pair_key("importer", "exporter"))
    return left_merge(keyed, bounded_broadcast(pairs), ["pair"], ["cepii_key"]).drop("pair")


def estimation_rows(dataset: DataFrame) -> DataFrame:
    """The rows that can tell something about the coefficients, with their regressors.

    Left out are rows without attributes and countries that traded nothing in a year on
    one side. Dropping a group of zeros changes no other group's total, so looking at
    every total once is enough.
    """
    usable = dataset.where("distw_harmonic > 0 AND contig IS NOT NULL AND comlang_off IS NOT NULL").select(
        "year", "importer", "exporter", "imports", F.ln("distw_harmonic").alias(REGRESSORS[0]), *REGRESSORS[1:]
    )
    for role in ("importer", "exporter"):
        usable = usable.withColumn(f"of_{role}", F.sum("imports").over(Window.partitionBy("year", role)))
    return usable.where("of_importer > 0 AND of_exporter > 0").drop("of_importer", "of_exporter")


class YearFlows:
    """The flows of one year, with sums by importer and by exporter."""

    def __init__(self, rows: pd.DataFrame):
        self.importer, importers = pd.factorize(rows["importer"])
        self.exporter, exporters = pd.factorize(rows["exporter"])
        self.shape = len(importers), len(exporters)

    def sums(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.bincount(of, values, n) for of, n in zip((self.importer, self.exporter), self.shape, strict=True))

    def effects(self, flows: np.ndarray, by_importer: np.ndarray, by_exporter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Effects u and v whose sums of flows * (u + v) are the given ones.

        Exporter effects are eliminated first. The rest is scaled by the importers'
        totals, as countries differ in size by many powers of ten.
        """
        matrix = np.zeros(self.shape)
        np.add.at(matrix, (self.importer, self.exporter), flows)
        imports, exports = matrix.sum(1), matrix.sum(0)
        scale = 1 / np.sqrt(imports)
        left = np.eye(len(imports)) - (scale[:, None] * matrix / exports) @ (matrix.T * scale)
        u = scale * np.linalg.lstsq(left, scale * (by_importer - matrix @ (by_exporter / exports)), rcond=1e-12)[0]
        return u, (by_exporter - u @ matrix) / exports

    def balance(self, pull: np.ndarray, flows: np.ndarray, tolerance: float = 1e-11, max_rounds: int = 500) -> np.ndarray:
        """``pull`` times a factor per importer and one per exporter, with the totals of ``flows``.

        Newton steps for the importers' factors, each shortened until it brings the
        importers' totals closer; exporters' factors follow from them.
        """
        imports, exports = self.sums(flows)

        def fitted(u: np.ndarray) -> tuple[np.ndarray, float]:
            """Balanced for exporters, and how much of the potential is left."""
            drawn = pull * np.exp(u)[self.importer]
            by_exporter = self.sums(drawn)[1]
            return drawn * (exports / by_exporter)[self.exporter], float(exports @ np.log(by_exporter) - imports @ u)

        u = np.log(imports / self.sums(pull)[0])
        now, potential = fitted(u)
        for _ in range(max_rounds):
            off = imports - self.sums(now)[0]
            if np.abs(off / imports).max() <= tolerance:
                return now
            step, part = self.effects(now, off, np.zeros(self.shape[1]))[0], 1.0
            step *= min(1.0, 5 / max(np.abs(step).max(), 1e-300))
            while True:
                tried, lower = fitted(u + part * step)
                if lower <= potential + 1e-13 * abs(potential) or part < 1e-6:
                    break
                part /= 2
            u, now, potential = u + part * step, tried, lower
        raise RuntimeError(f"flows have not been balanced after {max_rounds} rounds")

    def without_effects(self, x: np.ndarray, flows: np.ndarray) -> np.ndarray:
        """What remains of each column after a fit on both effects, weighted by ``flows``."""
        left = np.empty_like(x)
        for k in range(x.shape[1]):
            u, v = self.effects(flows, *self.sums(flows * x[:, k]))
            left[:, k] = x[:, k] - u[self.importer] - v[self.exporter]
        return left


def by_year(rows: DataFrame, solve: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    return rows.groupBy("year").applyInPandas(solve, schema)


def fitted_year(rows: pd.DataFrame, coefficients: Sequence[float]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Imports, fitted imports, regressors and what the effects leave of those, for one year."""
    x, y, year = rows[list(REGRESSORS)].to_numpy(float), rows["imports"].to_numpy(float), YearFlows(rows)
    fit = year.balance(np.exp((x - x.mean(0)) @ np.asarray(coefficients)), y)
    return y, fit, x, year.without_effects(x, fit)


def fit_structural(rows: DataFrame, tolerance: float = 1e-10, max_rounds: int = 50) -> tuple[np.ndarray, int]:
    """Poisson pseudo-maximum likelihood of :func:`estimation_rows`; coefficients and rows used.

    Each round is one job: every year is balanced at the present coefficients and adds its
    part to the likelihood, to its slope and to its curvature, from which the driver takes the
    next step, halved while it makes things worse. An error is raised when the regressors
    can't be told apart from the effects, or after ``max_rounds``.
    """
    k = len(REGRESSORS)
    names = ["n", "likelihood", *[f"slope{a}" for a in range(k)], *[f"curve{a}{b}" for a in range(k) for b in range(k)]]

    def sums_at(coefficients: np.ndarray) -> tuple[int, float, np.ndarray, np.ndarray]:
        at = coefficients.tolist()

        def solve(part: pd.DataFrame) -> pd.DataFrame:
            y, fit, x, left = fitted_year(part, at)
            sold = y > 0
            likelihood = (y[sold] * np.log(fit[sold] / y[sold])).sum()
            return pd.DataFrame([[len(y), likelihood, *((y - fit) @ left), *(left.T @ (fit[:, None] * left)).ravel()]], columns=names)

        found = by_year(rows, solve, ", ".join(f"{c} double" for c in names)).agg(*[F.sum(c).alias(c) for c in names]).first()
        if found["n"] is None:
            raise RuntimeError("there are no rows to fit")
        values = np.array(found[1:], float)
        return int(found["n"]), values[0], values[1 : 1 + k], values[1 + k :].reshape(k, k)

    coefficients = np.zeros(k)
    n, likelihood, slope, curve = sums_at(coefficients)
    for _ in range(max_rounds):
        size = np.sqrt(np.diag(curve))
        if not (size > 0).all() or np.linalg.cond(curve / np.outer(size, size)) > 1e10:
            raise RuntimeError("the pair attributes can't be told apart from the countries' effects")
        step = np.linalg.solve(curve, slope)
        if (np.abs(step) <= tolerance * np.maximum(1, np.abs(coefficients))).all():
            return coefficients + step, n
        while True:
            _, new, slope, curve = sums_at(coefficients + step)
            if new >= likelihood - 1e-12 * abs(likelihood) or np.abs(step).max() < tolerance:
                break
            step = step / 2
        coefficients, likelihood = coefficients + step, new
    raise RuntimeError(f"the fit has not converged after {max_rounds} rounds")


def structural_gravity(dataset: DataFrame) -> DataFrame:
    """``(term, coefficient, n_obs)`` of the structural gravity model."""
    coefficients, n = fit_structural(settle(estimation_rows(dataset)))
    return dataset.sparkSession.createDataFrame([(t, float(c), n) for t, c in zip(REGRESSORS, coefficients, strict=True)], "term string, coefficient double, n_obs bigint")


def gravity_inference(dataset: DataFrame) -> DataFrame:
    """Coefficients with standard errors clustered by country pair, both directions and all years together."""
    rows = settle(estimation_rows(dataset))
    coefficients, _ = fit_structural(rows)
    at, k = coefficients.tolist(), len(REGRESSORS)

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        y, fit, _, left = fitted_year(part, at)
        return pd.DataFrame({"importer": part["importer"], "exporter": part["exporter"], "fit": fit, "off": y - fit, **{f"z{a}": left[:, a] for a in range(k)}})

    found = settle(by_year(rows, solve, "importer string, exporter string, fit double, off double, " + ", ".join(f"z{a} double" for a in range(k))))

    def products(df: DataFrame, weight) -> np.ndarray:
        row = df.agg(*[F.sum(weight * F.col(f"z{a}") * F.col(f"z{b}")) for a in range(k) for b in range(k)]).first()
        return np.array(row, float).reshape(k, k)

    clusters = found.groupBy(pair_key("importer", "exporter").alias("pair")).agg(*[F.sum(F.col("off") * F.col(f"z{a}")).alias(f"z{a}") for a in range(k)])
    inverse = np.linalg.inv(products(found, F.col("fit")))
    errors, pairs = np.sqrt(np.diag(inverse @ products(clusters, F.lit(1.0)) @ inverse)), clusters.count()
    table = [(t, float(c), float(e), pairs) for t, c, e in zip(REGRESSORS, coefficients, errors, strict=True)]
    return dataset.sparkSession.createDataFrame(table, "term string, coefficient double, std_error double, n_pairs bigint")


def trade_cost_counterfactual(dataset: DataFrame, elasticity_change: float = 0.1) -> DataFrame:
    """Flows as they would be if distance mattered less, each country's totals unchanged.

    Every positive flow is pulled by its distance to the power ``elasticity_change`` and
    then balanced, so that each importer's and each exporter's total of the year is as before.
    """
    flows = dataset.where("imports > 0 AND distw_harmonic > 0").select("year", "importer", "exporter", "imports", "distw_harmonic")

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        distance, imports = rows["distw_harmonic"].to_numpy(float), rows["imports"].to_numpy(float)
        pull = imports * (distance / distance.mean()) ** elasticity_change
        return rows.drop(columns="distw_harmonic").assign(counterfactual=YearFlows(rows).balance(pull, imports))

    return by_year(flows, solve, "year int, importer string, exporter string, imports double, counterfactual double")
