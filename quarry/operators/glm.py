"""Poisson regression with a square-root link, fitted by safeguarded Newton steps.

Model: mean = eta ** 2 with eta = intercept + x . beta.  Per row the log-likelihood is
2 y log(eta) - eta ** 2: concave on eta > 0 for a positive count (whose log term keeps eta
positive) and concave everywhere for a zero count, so the penalized objective is concave in
beta on a convex region and Newton's method converges in few steps.  A step is halved until eta
stays positive on every row with a positive count and the objective does not fall, so the fit never
diverges (plain iteratively reweighted least squares can, for this link).

A model over all rows takes one pass over the distributed rows per evaluation: tasks multiply whole
batches of rows in NumPy, Spark adds up their sums (objective, gradient and Hessian), and the driver
solves a (k+1) x (k+1) system.  Models of many groups are fitted where their group's rows are, one
task per group, so their number of jobs doesn't depend on the groups or on the steps.

The L2 penalty ``regParam`` applies to the coefficients of standardized features, the
intercept unpenalized, against the mean log-likelihood per row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import (HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol,
                                     HasRegParam, HasTol)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_HALVINGS = 12
# Relative slack when comparing objectives: distributed sums are added in varying order, so
# equal objectives can differ in the last bits.
SLACK = 1e-9


class _Params(HasFeaturesCol, HasLabelCol, HasPredictionCol):
    pass


def _root_start(n: float, mean: np.ndarray, scale: np.ndarray, cov: np.ndarray,
                root_sums: np.ndarray, lam: float) -> np.ndarray:
    """Starting coefficients: ridge least squares of sqrt(y) on the standardized features
    (eta estimates sqrt of the mean), from the moment sums alone."""
    k = len(mean)
    gram = np.zeros((k + 1, k + 1))
    gram[0, 0] = 1.0
    gram[1:, 1:] = cov / np.outer(scale, scale)
    rhs = np.zeros(k + 1)
    rhs[0] = root_sums[0] / n
    rhs[1:] = (root_sums[1:] / n - mean * root_sums[0] / n) / scale
    return np.linalg.solve(gram + np.diag([0.0] + [lam] * k), rhs)


class SqrtPoissonRegression(Estimator, _Params, HasMaxIter, HasRegParam, HasTol):
    """Estimator for the square-root-link Poisson model; features are an array column."""

    @keyword_only
    def __init__(self, *, featuresCol: str = "pca", labelCol: str = "label",
                 predictionCol: str = "prediction", maxIter: int = 10, regParam: float = 0.0,
                 tol: float = 1e-8):
        super().__init__()
        self._setDefault(featuresCol="pca", labelCol="label", predictionCol="prediction",
                         maxIter=10, regParam=0.0, tol=1e-8)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "SqrtPoissonRegressionModel":
        features = self.getFeaturesCol()
        rows = dataset.select(F.col(features).alias("x"), F.col(self.getLabelCol()).cast("double").alias("y")).persist()
        try:
            k = rows.select(F.size("x")).first()[0]
            fit = _start(-1, self.getRegParam(), _moments(rows, k), k)
            _climb([fit], {fit.penalty: self.getMaxIter()}, self.getTol(), lambda fit: _summed(rows, fit, k))
        finally:
            rows.unpersist()
        return SqrtPoissonRegressionModel(*fit.result(self.getMaxIter()))._set(
            featuresCol=features, predictionCol=self.getPredictionCol())


class SqrtPoissonRegressionModel(Model, _Params):
    """Fitted model: prediction = eta ** 2 for eta = intercept + x . coefficients."""

    def __init__(self, intercept: float = 0.0, coefficients: list[float] | None = None,
                 iterations: int = 0, objective: float = 0.0):
        super().__init__()
        self._setDefault(featuresCol="pca", labelCol="label", predictionCol="prediction")
        self.intercept = intercept
        self.coefficients = list(coefficients or [])
        self.iterations = iterations
        self.objective = objective

    def linear_predictor(self) -> Column:
        x = F.col(self.getFeaturesCol())
        eta = F.lit(self.intercept)
        for j, c in enumerate(self.coefficients):
            eta = eta + F.lit(c) * x[j]
        return eta

    def _transform(self, dataset: DataFrame) -> DataFrame:
        eta = self.linear_predictor()
        return dataset.withColumn(self.getPredictionCol(), eta * eta)


@dataclass
class ManyFits:
    """Fitted models and mean held-out errors, both by (group, index of the grid point), and the
    intercept and coefficients of the models that had a fold left out, by (group, fold, index of
    the grid point)."""

    models: dict
    heldout_mae: dict
    heldout: dict


@dataclass
class _Fit:
    """One model on its way: the rows it learns from, its penalty and its Newton state."""

    out: int            # fold left out, -1 for none
    penalty: float
    n: float
    mean: np.ndarray
    scale: np.ndarray
    beta: np.ndarray
    flat: np.ndarray    # coefficients of a constant, for a start that no row rules out
    state: tuple | None = None
    path: list = field(default_factory=list)  # (coefficients, objective) at the start and after each step
    step: float = 1.0
    halvings: int = 0
    done: bool = False

    def judge(self, row: np.ndarray) -> tuple | None:
        """Penalized mean log-likelihood, its gradient and its negated Hessian from the sums of
        one evaluation; None when a row with a positive count has eta <= 0."""
        if row[0]:
            return None
        beta, size = self.candidate, len(self.beta)
        ridge = np.diag([0.0] + [self.penalty] * (size - 1))
        slopes, curves = row[2:2 + size], row[2 + size:]
        hessian = np.zeros((size, size))
        hessian[np.triu_indices(size)] = curves / self.n
        hessian = hessian + np.triu(hessian, 1).T + ridge
        return float(row[1]) / self.n - 0.5 * float(beta @ ridge @ beta), slopes / self.n - ridge @ beta, hessian

    @property
    def candidate(self) -> np.ndarray:
        """The coefficients to evaluate next: one (shortened) Newton step on, or the start."""
        if self.state is None:
            return self.beta
        return self.beta + self.step * np.linalg.solve(self.state[2], self.state[1])

    def advance(self, row: np.ndarray, max_iter: int, tol: float) -> None:
        """Take the step if the evaluation at ``candidate`` allows it, else halve it."""
        trial, objective = self.judge(row), self.state[0]
        if trial is None or trial[0] < objective - SLACK * (1.0 + abs(objective)):
            self.step, self.halvings = self.step / 2, self.halvings + 1
            self.done = self.halvings >= MAX_HALVINGS
            return
        self.beta, self.state, self.step, self.halvings = self.candidate, trial, 1.0, 0
        self.path.append((self.beta, trial[0]))
        self.done = len(self.path) > max_iter or abs(trial[0] - objective) <= tol * (1.0 + abs(objective))

    def result(self, max_iter: int) -> tuple[float, list[float], int, float]:
        """Intercept and coefficients for features as they come, steps taken and objective, after
        at most ``max_iter`` steps."""
        steps = min(max_iter, len(self.path) - 1)
        beta, objective = self.path[steps]
        raw = beta[1:] / self.scale
        return float(beta[0] - raw @ self.mean), raw.tolist(), steps, float(objective)


def _moments(rows: DataFrame, k: int) -> np.ndarray:
    """Count, sums of y, x, x * x, sqrt(y) and sqrt(y) * x."""
    root = "sqrt(greatest(y, 0D))"
    sums = (["count(1)", "sum(y)"] + [f"sum(x[{j}])" for j in range(k)]
            + [f"sum(x[{i}] * x[{j}])" for i in range(k) for j in range(i, k)]
            + [f"sum({root})"] + [f"sum({root} * x[{j}])" for j in range(k)])
    return np.array(rows.agg(*map(F.expr, sums)).first(), dtype=float)


def _local_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The sums of :func:`_moments` over rows in memory; a missing count adds nothing to them."""
    known = np.nan_to_num(y)
    root = np.sqrt(np.maximum(known, 0))
    return np.r_[len(y), known.sum(), x.sum(0), (x.T @ x)[np.triu_indices(x.shape[1])], root.sum(), root @ x]


def _start(out: int, penalty: float, m: np.ndarray, k: int) -> _Fit:
    """A fit at its starting point, standardized by the moments ``m`` of its own rows."""
    n, mean = m[0], m[2:2 + k] / m[0]
    cross = np.zeros((k, k))
    cross[np.triu_indices(k)] = m[2 + k:-(k + 1)]
    cov = (cross + np.triu(cross, 1).T) / n - np.outer(mean, mean)
    scale = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    scale[scale == 0] = 1.0
    return _Fit(out, penalty, n, mean, scale, _root_start(n, mean, scale, cov, m[-(k + 1):], penalty),
                np.r_[np.sqrt(max(m[1] / n, 0.1)), np.zeros(k)])


def fit_many(data: DataFrame, group_col: str, grid: list[dict], folds: int,
             features: str = "pca", label: str = "label", fold_col: str = "fold") -> ManyFits:
    """Fit the square-root Poisson model for every group, grid point and held-out fold at once.

    For each group, grid point (``maxIter``, ``regParam``) and fold, one model learns from the
    group's rows outside the fold, and one from all its rows.  Grid points that differ only in
    ``maxIter`` stop at different steps of the same fit.  A group's models are fitted in one task,
    so its rows have to fit in a task's memory, as a city's weekly history does.  Small results per
    model reach the driver, so this suits thousands of groups, not millions.

    Returns the models learned from all rows and the held-out errors averaged over the folds
    that have rows.
    """
    steps: dict[float, int] = {}
    for point in grid:
        steps[point["regParam"]] = max(point["maxIter"], steps.get(point["regParam"], 0))

    def fit_group(key, rows):
        x, y, fold = np.array(rows["x"].tolist(), dtype=float), rows["y"].to_numpy(float), rows["f"].to_numpy()
        seen = {-1: np.ones(len(y), dtype=bool)} | {out: fold != out for out in range(folds) if (fold == out).any()}
        fits = [_start(out, penalty, _local_moments(x[rest], y[rest]), x.shape[1])
                for out, rest in seen.items() if rest.any() for penalty in steps]
        _climb(fits, steps, 1e-8, lambda fit: _row_sums(x[seen[fit.out]], y[seen[fit.out]], fit))
        found = []
        for fit in fits:
            for p, point in enumerate(grid):
                if point["regParam"] == fit.penalty:
                    model, held = fit.result(point["maxIter"]), ~seen[fit.out]
                    errors = np.abs((model[0] + x[held] @ model[1]) ** 2 - y[held])
                    errors = errors[~np.isnan(errors)]
                    found.append((key[0], fit.out, p, *model, errors.mean() if len(errors) else None))
        return pd.DataFrame(found, columns=["g", "out", "point", "intercept", "coefficients", "iterations", "objective", "mae"])

    rows = data.select(F.col(group_col).alias("g"), F.col(fold_col).alias("f"),
                       F.col(features).alias("x"), F.col(label).cast("double").alias("y"))
    # Spread over all tasks: fits take long for the size of their rows.
    spread = rows.repartition(int(data.sparkSession.conf.get("spark.sql.shuffle.partitions")), "g")
    fits = ManyFits({}, {}, {})
    errors: dict = {}
    for g, out, p, *model, mae in sorted(spread.groupBy("g").applyInPandas(
            fit_group, "g string, out int, point int, intercept double, coefficients array<double>, iterations int, "
                       "objective double, mae double").collect(), key=lambda r: r[:3]):
        if out < 0:
            fits.models[g, p] = SqrtPoissonRegressionModel(*model)._set(featuresCol=features)
        else:
            fits.heldout[g, out, p] = tuple(model[:2])
            if mae is not None:
                errors.setdefault((g, p), []).append(mae)
    fits.heldout_mae.update((key, float(np.mean(maes))) for key, maes in errors.items())
    return fits


def _row_sums(x: np.ndarray, y: np.ndarray, fit: _Fit) -> np.ndarray:
    """Sums over rows for one model: rows that rule its coefficients out (a positive count with
    eta <= 0), log-likelihood, gradient, and upper half of the negated Hessian."""
    beta = fit.candidate
    design = np.hstack([np.ones((len(x), 1)), (x - fit.mean) / fit.scale])
    eta = design @ beta
    known = ~np.isnan(eta)  # rows that lack a feature add nothing
    design, eta, y = design[known], eta[known], y[known]
    cases = y > 0
    out = np.count_nonzero(eta[cases] <= 0)
    if out:
        return np.r_[float(out), np.zeros(1 + len(beta) + len(beta) * (len(beta) + 1) // 2)]
    rate = np.divide(2 * y, eta, out=np.zeros(len(y)), where=cases)
    curve = np.divide(rate, eta, out=np.zeros(len(y)), where=cases) + 2
    value = 2 * y[cases] @ np.log(eta[cases]) - eta @ eta
    hessian = design.T @ (design * curve[:, None])
    return np.r_[0.0, value, (rate - 2 * eta) @ design, hessian[np.triu_indices(len(beta))]]


def _summed(rows: DataFrame, fit: _Fit, k: int) -> np.ndarray:
    """:func:`_row_sums` over all distributed rows (x, y)."""

    def run(batches):
        total = 0.0
        for batch in batches:
            y, *x = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            total = total + _row_sums(np.stack(x, axis=1), y, fit)
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["at", "value"])

    sums = (rows.selectExpr("y", *[f"x[{j}]" for j in range(k)]).mapInArrow(run, "at int, value double")
            .groupBy("at").agg(F.sum("value").alias("value")).collect())
    return np.array([value for _, value in sorted(sums)])


def _climb(fits: list[_Fit], steps: dict[float, int], tol: float, evaluate: Callable[[_Fit], np.ndarray]) -> None:
    """Newton steps for every fit until it is done; ``evaluate`` gives the sums at its candidate."""
    for fit in fits:
        for start in (fit.beta, fit.flat):  # where a positive count rules out the first, a constant is the second
            fit.beta = start
            state = fit.judge(evaluate(fit))
            if state is not None:
                fit.path.append((start, state[0]))
                fit.state = state
                break
        while not fit.done:
            fit.advance(evaluate(fit), steps[fit.penalty], tol)
