"""Square-root-link Poisson regression: recovers planted coefficients, never diverges, and
beats the mean on the weekly panels."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import forecast as ops
from quarry.operators.glm import SqrtPoissonRegression
from quarry.plans import forecast as plans
from tests.conftest import scale_dir


def test_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(4000, 3)) * np.array([1.0, 50.0, 1e6]) + np.array([0.0, 10.0, 1e9])
    true_raw = np.array([0.3, -0.004, 2e-7])
    eta = 3.0 + (x - np.array([0.0, 10.0, 1e9])) @ true_raw
    y = rng.poisson(np.maximum(eta, 0) ** 2)
    df = spark.createDataFrame([([float(v) for v in row], float(t)) for row, t in zip(x, y)],
                               "pca array<double>, label double")
    model = SqrtPoissonRegression(maxIter=50, regParam=0.0).fit(df)
    scale = x.std(axis=0)
    assert np.allclose(np.array(model.coefficients) * scale, true_raw * scale, atol=0.05)
    assert np.allclose(model.coefficients, brute_force_fit(x, y), rtol=1e-5)
    pred = np.array([r.prediction for r in model.transform(df).select("prediction").collect()])
    assert np.all(pred >= 0)


def brute_force_fit(x, y, iterations=200):
    """Unpenalized maximum likelihood by plain Newton steps with halving, on one machine."""
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    a = np.hstack([np.ones((len(z), 1)), z])
    beta = np.zeros(a.shape[1])
    beta[0] = np.sqrt(y.mean())

    def loglik(b):
        eta = a @ b
        if np.any((eta <= 0) & (y > 0)):
            return -np.inf
        pos = y > 0
        return np.sum(2 * y[pos] * np.log(eta[pos])) - np.sum(eta ** 2)

    for _ in range(iterations):
        eta = a @ beta
        slope = np.where(y > 0, 2 * y / np.where(y > 0, eta, 1), 0) - 2 * eta
        curve = np.where(y > 0, 2 * y / np.where(y > 0, eta, 1) ** 2, 0) + 2
        step = np.linalg.solve(a.T @ (a * curve[:, None]), a.T @ slope)
        t = 1.0
        while loglik(beta + t * step) < loglik(beta) and t > 1e-9:
            t /= 2
        beta = beta + t * step
    return beta[1:] / x.std(axis=0)


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_beats_the_mean_on_training_rows(spark, scale):
    train, _ = plans.model_frames(spark, scale_dir(scale))
    model = SqrtPoissonRegression(maxIter=10, regParam=0.6).fit(train)
    rows = model.transform(train).select("prediction", "label").collect()
    p = np.array([r.prediction for r in rows])
    y = np.array([r.label for r in rows])
    assert np.abs(p - y).mean() <= np.abs(y.mean() - y).mean()


def test_more_penalty_never_raises_the_optimum(spark):
    train, _ = plans.model_frames(spark, scale_dir("sf0.01"))
    objectives = [SqrtPoissonRegression(maxIter=100, regParam=lam).fit(train).objective
                  for lam in (0.0, 0.4, 0.8)]
    assert objectives[0] >= objectives[1] >= objectives[2]


def test_batched_fits_equal_single_fits(spark):
    from quarry.operators.glm import fit_many
    train, _ = plans.model_frames(spark, scale_dir("sf0.01"))
    data = ops.with_folds(train, 5, ops.SEED)
    grid = [{"maxIter": 10, "regParam": 0.6}, {"maxIter": 10, "regParam": 0.0}]
    fits = fit_many(data, "city", grid, 5)
    for (city, p), model in fits.models.items():
        single = SqrtPoissonRegression(**grid[p]).fit(train.where(F.col("city") == city))
        assert np.allclose(model.coefficients, single.coefficients, rtol=1e-6, atol=1e-12)
        assert abs(model.intercept - single.intercept) <= 1e-6 * (1 + abs(single.intercept))


def test_short_histories_are_tuned(spark):
    train, _ = plans.model_frames(spark, scale_dir("sf0.01"))
    cities = [r[0] for r in train.select("city").distinct().orderBy("city").collect()]
    ranked = train.withColumn("n", F.row_number().over(Window.partitionBy("city").orderBy("week_start_epoch")))
    for weeks in (8, 2, 1):
        short = ranked.where((F.col("city") != cities[0]) | (F.col("n") <= weeks)).drop("n")
        folds = {r[0]: r[1] for r in ops.with_folds(short, 5, ops.SEED).groupBy("city").agg(
            F.count_distinct("fold")).collect()}
        assert folds[cities[0]] == min(5, max(2, weeks)) and folds[cities[1]] == 5
        grid = {"maxIter": [8], "regParam": [0.1, 0.3]}
        tuned = ops.tune_glm_all_groups(short, grid=grid)
        assert [t.group for t in tuned] == cities
        assert all(np.isfinite(t.cv_mae).all() for t in tuned)
        one = ops.tune(short.where(F.col("city") == cities[0]), "forest", grid={"maxDepth": [2], "maxBins": [8]})
        assert np.isfinite(one.cv_mae).all()


def test_fits_of_many_groups_take_one_job(spark):
    from quarry.operators.glm import fit_many
    rng = np.random.default_rng(3)
    rows = [(f"g{g}", n % 3, x.tolist(), float(round((5 + x[0]) ** 2))) for g in range(6) for n, x in enumerate(rng.normal(size=(40, 2)))]
    data = spark.createDataFrame(rows, "city string, fold int, pca array<double>, label double")
    spark.sparkContext.setJobGroup("regressions", "")
    fits = fit_many(data, "city", [{"maxIter": 12, "regParam": 0.1}, {"maxIter": 12, "regParam": 0.0}], 3)
    assert len(fits.models) == len(fits.heldout_mae) == 12 and len(fits.heldout) == 36
    assert max(fits.heldout_mae.values()) < 3
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("regressions")) <= 2  # a shuffle and its result
