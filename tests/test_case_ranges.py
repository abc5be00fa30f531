"""Ranges of coming case counts on made-up cities whose cases follow the temperature."""

from __future__ import annotations

import datetime

import numpy as np

from quarry.operators.ranges import case_ranges
from quarry.sources.csv import CLIMATE_MEASURES

SCHEMA = ("city string, year int, weekofyear int, week_start_date date, "
          + ", ".join(f"{m} double" for m in CLIMATE_MEASURES) + ", total_cases int")


def made_up_weeks(city: str, n: int, first: datetime.date, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    rows = []
    for week in range(n):
        day, warm = first + datetime.timedelta(weeks=week), bool(rng.integers(2))
        measures = [(30.0 if warm else 20.0) if m == "station_avg_temp_c" else 1.0 for m in CLIMATE_MEASURES]
        rows.append((city, day.year, day.isocalendar().week, day, *measures, int(rng.poisson(100 if warm else 20))))
    return rows


def test_ranges_hold_most_counts_and_follow_the_measures(spark):
    past = made_up_weeks("a", 500, datetime.date(1995, 1, 2), 1) + made_up_weeks("single", 1, datetime.date(1995, 1, 2), 2)
    coming = made_up_weeks("a", 200, datetime.date(2005, 1, 3), 3)
    gaps = [("a", 2010, 1, datetime.date(2010, 1, 4), *[None] * 10, *[float("nan")] * 10, 0),
            ("single", 2010, 1, datetime.date(2010, 1, 4), *[None] * 20, 0), ("new", 2010, 1, datetime.date(2010, 1, 4), *[1.0] * 20, 0)]
    found = case_ranges(spark.createDataFrame(past, SCHEMA), spark.createDataFrame(coming + coming[:9] + gaps, SCHEMA))
    got = {(r.city, r.week_start_date): (r.low, r.high) for r in found.ranges.collect()}
    assert found.ranges.count() == len(got) == 202
    assert all(0 <= low <= high for low, high in got.values())
    temperature = 4 + CLIMATE_MEASURES.index("station_avg_temp_c")
    cool = [got["a", r[3]] for r in coming if r[temperature] == 20]
    warm = [got["a", r[3]] for r in coming if r[temperature] == 30]
    assert np.mean([got["a", r[3]][0] <= r[-1] <= got["a", r[3]][1] for r in coming]) >= 0.8
    assert np.mean([high < 60 for _, high in cool]) >= 0.9 and np.mean([low > 60 for low, _ in warm]) >= 0.9
    coverage = {r.city: (r.weeks, r.share_in_range) for r in found.coverage.collect()}
    assert coverage["a"][0] == 500 and 0.85 <= coverage["a"][1] <= 0.97


def test_no_past_gives_no_ranges(spark):
    empty = spark.createDataFrame([], SCHEMA)
    found = case_ranges(empty, spark.createDataFrame(made_up_weeks("a", 2, datetime.date(2005, 1, 3), 3), SCHEMA))
    assert found.ranges.isEmpty() and found.coverage.isEmpty()
