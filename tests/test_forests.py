"""Forests for many groups: quality, depth limits and a number of jobs that groups don't change."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import forecast, forests


def made_up_rows(groups: int, n: int = 60) -> list[tuple]:
    rng = np.random.default_rng(2)
    return [(f"c{g:02}", 2000 + w // 52, w % 52 + 1, w * 604_800, x.tolist(), float(round(20 + 10 * x[0] * (1 + g % 2))))
            for g in range(groups) for w, x in enumerate(rng.standard_normal((n, 4)))]


def panel(spark, groups: int):
    return spark.createDataFrame(
        made_up_rows(groups), "city string, year int, weekofyear int, week_start_epoch bigint, pca array<double>, label double")


def test_a_forest_follows_the_labels_whatever_the_order_of_rows():
    rng = np.random.default_rng(1)
    x, new = rng.standard_normal((400, 6)), rng.standard_normal((100, 6))
    y, wanted = (np.round((6 + 4 * v[:, 0]) ** 2) for v in (x, new))
    forest = forests.grow(x, y, 20, 32, 7)
    found = forests.predict(forest, new, 20)
    assert np.abs(found - wanted).mean() < 0.4 * np.abs(y.mean() - wanted).mean()
    assert y.min() <= found.min() and found.max() <= y.max()
    order = rng.permutation(400)
    assert np.array_equal(forests.predict(forests.grow(x[order], y[order], 20, 32, 7), new, 20), found)
    assert np.array_equal(forests.predict(forests.grow(x, y, 3, 32, 7), new, 3), forests.predict(forest, new, 3))


def test_jobs_do_not_grow_with_the_groups(spark):
    def jobs(groups: int) -> int:
        spark.sparkContext.setJobGroup(f"forests-{groups}", "")
        tuned = forecast.tune_per_group(panel(spark, groups), ["forest"])
        assert len(tuned) == groups and all(len(t.cv_mae) == 4 for t in tuned)
        scored = forecast.predict_all(tuned, panel(spark, groups + 1))
        errors = {r.city: r.mae for r in scored.groupBy("city").agg(F.avg(F.abs(F.col("prediction") - F.col("label"))).alias("mae")).collect()}
        assert set(errors) == {t.group for t in tuned} and max(errors.values()) < 6
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"forests-{groups}"))

    assert jobs(12) <= jobs(2) + 3
