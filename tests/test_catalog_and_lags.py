"""The business catalog's side tables, and correlations of constant or unusable measures."""

from __future__ import annotations

import datetime

from quarry.operators.forecast import lag_correlations
from quarry.plans import reviews


def test_catalog_sets_lines_aside(spark, scratch):
    tables = {  # made-up lines, most of them deliberately malformed
        "business_lines": ["b1^1 Old Rd^Bars", "b1^2 New Rd^Cafes, Bars, Cafes\r", "b2^3 Low Rd", "^4 Up Rd^x", "b3^^x", "b4^a^b^c"],
        "review_lines": ["r1^u^b1^4", "r1^u^b1^4", "r2^u^b1^5.0", "r3^u^b1^n/a", "r4^u^b9^3", "r5^u"]}
    for name, lines in tables.items():
        spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string").write.parquet(f"{scratch}/{name}.parquet")
    rows = reviews.publish_business_catalog(spark, scratch, f"{scratch}/out").orderBy("business_id").collect()
    assert [tuple(r) for r in rows] == [("b1", "2 New Rd", ["Cafes", "Bars"], 2, 4.5), ("b2", "3 Low Rd", [], 0, None)]
    rejected = spark.read.parquet(f"{scratch}/out/rejected_lines").collect()
    assert {(r.table, r.line_id) for r in rejected} == {
        ("business_lines", 3), ("business_lines", 4), ("business_lines", 5), ("review_lines", 3), ("review_lines", 5)}
    assert [r.line_id for r in spark.read.parquet(f"{scratch}/out/unknown_businesses").collect()] == [4]


def test_constant_and_unusable_measures(spark):
    start = datetime.date(2001, 1, 1)
    weeks = [("x", 2001, w, start + datetime.timedelta(days=7 * (w - 1)), 1.5, float(w) if w != 3 else float("nan"))
             for w in range(1, 7)]
    counts = [("x", 2001, w, 2 * w) for w in range(1, 7)]
    rows = lag_correlations(
        spark.createDataFrame(weeks * 2, "city string, year int, weekofyear int, week_start_date date, flat double, rising double"),
        spark.createDataFrame(counts, "city string, year int, weekofyear int, total_cases int"), ["flat", "rising"], 5).collect()
    got = {(r.measure, r.lag_weeks): (r.pairs, r.correlation and round(r.correlation, 9)) for r in rows}
    assert got["flat", 0] == (6, None) and got["flat", 5] == (1, None)
    assert got["rising", 0] == (5, 1.0) and got["rising", 2] == (3, 1.0) and got["rising", 5] == (1, None)
