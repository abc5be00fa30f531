"""Backtests: past years are predicted from earlier weeks alone."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from quarry.operators import forecast
from quarry.plans import forecast as jobs

PANEL = ("city string, year int, weekofyear int, week_start_date date, week_start_epoch bigint, "
         "features array<double>, label double")


def made_up_weeks(changed_from: int | None = None):
    """Three years of weeks whose cases follow one measure; from one year on, they can be changed."""
    rng = np.random.default_rng(4)
    rows = []
    for city in ("a", "b|c"):
        for week in range(150 if city == "a" else 60):
            day = datetime.date(2001, 1, 1) + datetime.timedelta(weeks=week)
            measures = rng.standard_normal(5)
            cases = float(round((6 + 4 * measures[0]) ** 2 / 4))
            if changed_from and day.year >= changed_from:
                measures, cases = measures * 50, cases * 9 + 1
            epoch = (day - datetime.date(1970, 1, 1)).days * 86_400
            rows.append((city, day.year, day.isocalendar().week, day, epoch, [epoch / 1e9, *measures.tolist()], cases))
    return rows


@pytest.fixture(scope="module")
def backtested(spark, tmp_path_factory):
    def run(rows):
        folder = str(tmp_path_factory.mktemp("frames"))
        frames = forecast.yearly_frames(spark.createDataFrame(rows, PANEL), k=4)
        frames.write.parquet(f"{folder}/frames")
        found = forecast.backtest(spark.read.parquet(f"{folder}/frames")).collect()
        return {(r.city, r.test_year, r.model): (r.weeks, r.mae, r.baseline_mae) for r in found}

    return run


def test_later_years_change_nothing(backtested):
    plain, changed = backtested(made_up_weeks()), backtested(made_up_weeks(changed_from=2003))
    assert set(plain) == {("a", y, m) for y in (2002, 2003) for m in ("glm", "forest")} | {("b|c", 2002, m) for m in ("glm", "forest")}
    for key, figures in plain.items():
        if key[1] == 2002:
            assert changed[key] == pytest.approx(figures)
        else:
            assert changed[key] != pytest.approx(figures)


def test_cases_that_follow_the_measures_are_predicted(backtested):
    found = backtested(made_up_weeks())
    forest = [(mae, mean) for (_, _, model), (_, mae, mean) in found.items() if model == "forest"]
    assert sum(mae for mae, _ in forest) < sum(mean for _, mean in forest)
    history = [r[6] for r in made_up_weeks() if r[0] == "b|c"]
    weeks, _, mean = found["b|c", 2002, "glm"]
    assert weeks == 7 and mean == pytest.approx(np.abs(np.array(history[53:]) - np.mean(history[:53])).mean())


def test_short_histories_give_no_year(spark):
    assert forecast.yearly_frames(spark.createDataFrame(made_up_weeks()[:40], PANEL)) is None
    assert "test_year int" in jobs.BACKTEST_SCHEMA
