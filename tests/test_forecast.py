"""Forecasting: PCA against NumPy, model quality against the mean, repeatability, splits."""

from __future__ import annotations

from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import forecast as ops
from quarry.operators.glm import fit_many
from quarry.plans import forecast as plans
from tests.conftest import scale_dir

BASE = scale_dir("sf0.01")


@pytest.fixture(scope="module")
def frames(spark):
    train, test = plans.model_frames(spark, BASE)
    return train.cache(), test.cache()


def test_pca_matches_numpy_up_to_sign(spark, frames):
    train, test = frames
    x = np.array([r.features for r in train.select("features").collect()])
    cov = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:14]]
    want = x @ top
    got = np.array([r.pca for r in train.select("pca").collect()])
    for j in range(14):
        a, b = got[:, j], want[:, j]
        assert min(np.abs(a - b).max(), np.abs(a + b).max()) <= 1e-6 * np.abs(b).max()


def test_same_features_give_same_projection(spark, frames):
    train, test = frames
    both = (train.select("features", "pca").unionByName(test.select("features", "pca"))
            .groupBy("features").agg(F.countDistinct("pca").alias("k")))
    assert both.where("k > 1").count() == 0


def _mae(pred, label):
    return float(np.mean(np.abs(np.asarray(pred) - np.asarray(label))))


def test_glm_beats_the_mean_and_is_non_negative(spark, frames):
    train, test = frames
    model = ops.poisson_sqrt_glm(maxIter=10, regParam=0.6).fit(ops.stable_layout(train))
    scored = model.transform(train).select("prediction", "label").collect()
    labels = [r.label for r in scored]
    assert _mae([r.prediction for r in scored], labels) <= _mae([np.mean(labels)] * len(labels), labels)
    assert model.transform(test).where("prediction < 0").count() == 0


def test_forest_is_repeatable_and_in_label_range(spark):
    a = plans.fit_forest(spark, BASE).orderBy("city", "year", "weekofyear", "prediction").collect()
    b = plans.fit_forest(spark, BASE).orderBy("city", "year", "weekofyear", "prediction").collect()
    assert a == b
    train, _ = plans.model_frames(spark, BASE)
    lo, hi = train.agg(F.min("label"), F.max("label")).first()
    assert all(lo <= r.prediction <= hi for r in a)
    model = ops.regression_forest(maxDepth=20, maxBins=32).fit(ops.stable_layout(train))
    rows = model.transform(train).select("prediction", "label").collect()
    labels = [r.label for r in rows]
    assert _mae([r.prediction for r in rows], labels) < _mae([np.mean(labels)] * len(labels), labels)


def test_split_is_stable_and_near_80_percent(spark):
    df = spark.createDataFrame([(f"c{i % 7}", 1990 + i // 53, i % 53 + 1) for i in range(5000)],
                               "city string, year int, weekofyear int")
    a = ops.split_by_key(df)
    b = ops.split_by_key(df.repartition(11).orderBy(F.rand(5)))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("split = 'train'").count() / a.count()
    assert abs(share - 0.8) <= 0.02


def test_tuning_picks_lowest_cv_error(spark, frames):
    train, _ = frames
    tuned = ops.tune_per_group(train, ["glm"], grids={"glm": {"maxIter": [5], "regParam": [0.1, 10.0]}})
    assert len(tuned) == train.select("city").distinct().count()
    for t in tuned:
        assert t.chosen == min(range(len(t.cv_mae)), key=lambda i: (t.cv_mae[i], i))
        assert len(t.cv_mae) == 2


def test_families_are_tuned_side_by_side(monkeypatch):
    both = Barrier(2, timeout=20)  # passed only if the two tunings run at the same time

    def tuner(family):
        return lambda *_: both.wait() is not None and [ops.Tuned(city, family, [], [], None) for city in "ba"]

    monkeypatch.setattr(ops, "tune_glm_all_groups", tuner("glm"))
    monkeypatch.setattr(ops, "tune_forest_all_groups", tuner("forest"))
    assert [(t.group, t.family) for t in ops.tune_per_group(None, ["glm", "forest"])] == [
        ("a", "glm"), ("a", "forest"), ("b", "glm"), ("b", "forest")]


def test_peak_week_ties_take_earliest(spark):
    df = spark.createDataFrame([("a", 2000, 5, 9), ("a", 2000, 3, 9), ("a", 2000, 1, 2)],
                               "city string, year int, weekofyear int, total_cases int")
    r = ops.peak_weeks(df).first()
    assert (r.total, r.peak_weekofyear, r.peak_cases) == (20, 3, 9)


def test_epoch_seconds_of_a_date(spark):
    df = spark.createDataFrame([("2020-01-01",)], "d string").select(F.to_date("d").alias("week_start_date"))
    assert df.select(ops.epoch_seconds()).first()[0] == 1577836800


@pytest.fixture(scope="module")
def tuned(frames):
    return ops.tune_per_group(frames[0], ["glm", "forest"])


def test_full_pipeline_shapes(spark, frames, tuned):
    train, test = frames
    cities = {r.city for r in train.select("city").distinct().collect()}
    assert {(t.group, t.family) for t in tuned} == {(c, f) for c in cities for f in ("glm", "forest")}
    for t in tuned:
        assert len(t.cv_mae) == (9 if t.family == "glm" else 4)
        assert t.chosen == min(range(len(t.cv_mae)), key=lambda i: (t.cv_mae[i], i))
    scored = ops.predict_all(tuned, test).select("model", "city", ops.whole_count(F.col("prediction")).alias("n"))
    per_family = {r.model: r["count"] for r in scored.groupBy("model").count().collect()}
    expected = test.where(F.col("city").isin(*cities)).count()
    assert per_family == {"glm": expected, "forest": expected}
    assert scored.where("n < 0 or n is null").count() == 0


@pytest.fixture
def tuned_once(monkeypatch, tuned):
    """Lets the jobs below share one tuning, which takes most of their time."""
    monkeypatch.setattr(ops, "tune_per_group", lambda train, families: [t for t in tuned if t.family in families])


@pytest.mark.parametrize("job, points", [(plans.tune_glm_cv, 9), (plans.tune_forest_cv, 4)])
def test_every_grid_point_is_listed_and_the_best_chosen(spark, tuned_once, job, points):
    by_city = {}
    for r in job(spark, BASE).collect():
        by_city.setdefault(r.city, []).append(r)
    assert len(by_city) == 2
    for rows in by_city.values():
        assert len({r[1:3] for r in rows}) == len(rows) == points
        (chosen,) = [r for r in rows if r.chosen]
        assert (chosen.cv_mae, *chosen[1:3]) == min((r.cv_mae, *r[1:3]) for r in rows)


def test_forecasts_and_training_errors_per_city(spark, frames, tuned_once, scratch):
    weeks = sorted(tuple(r) for r in frames[1].select("city", "year", "weekofyear").collect())
    assert {(r.city, r.model) for r in plans.fit_per_city(spark, BASE).collect()} == {
        (c, f) for c in {w[0] for w in weeks} for f in ("glm", "forest")}
    raw = plans.predict_per_city(spark, BASE).collect()
    counts = plans.forecast_weekly_cases(spark, BASE, f"{scratch}/forecast").collect()
    for family in ("glm", "forest"):
        mine = sorted(tuple(r)[1:] for r in counts if r.model == family)
        assert [r[:3] for r in mine] == weeks
        assert sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/forecast/{family}").collect()) == mine
        assert [r[3] for r in mine] == [int(np.floor(p + 0.5)) for *_, p in sorted(tuple(r)[1:] for r in raw if r.model == family)]
    errors = plans.forecast_training_mae(spark, BASE).collect()
    assert len(errors) == 4 and all(r.split == "train" and 0 <= r.mae < 100 for r in errors)


def test_pooled_regression_and_components_cover_every_week(spark, frames):
    train, test = frames
    rows = plans.fit_poisson_glm(spark, BASE).collect()
    assert len(rows) == test.count() and min(r.prediction for r in rows) >= 0
    parts = {r.split: r["count"] for r in plans.pca_features(spark, BASE).where(F.size("pca") == 14).groupBy("split").count().collect()}
    assert parts == {"train": train.count(), "test": test.count()}


def test_steps_of_one_fit_equal_separate_fits(spark, frames):
    data = ops.with_folds(frames[0], 2, ops.SEED)
    grid = [{"maxIter": 1, "regParam": 0.4}, {"maxIter": 3, "regParam": 0.4}]
    together = fit_many(data, "city", grid, 2)
    for p, point in enumerate(grid):
        alone = fit_many(data, "city", [point], 2)
        for (city, _), model in alone.models.items():
            assert np.allclose(model.coefficients, together.models[city, p].coefficients, rtol=1e-9)
            assert np.isclose(alone.heldout_mae[city, 0], together.heldout_mae[city, p])


def test_joined_regression_scoring_equals_per_model_transform(spark, frames):
    train, test = frames
    tuned = ops.tune_per_group(train, ["glm"], grids={"glm": {"maxIter": [6], "regParam": [0.5]}})
    joined = {(r.city, r.year, r.weekofyear, tuple(r.pca)): r.prediction
              for r in ops.predict_glm_groups(tuned, test).collect()}
    for t in tuned:
        for r in t.model.transform(test.where(F.col("city") == t.group)).collect():
            assert abs(joined[(r.city, r.year, r.weekofyear, tuple(r.pca))] - r.prediction) <= 1e-9 * (1 + r.prediction)
