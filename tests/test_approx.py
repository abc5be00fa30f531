"""Approximate aggregates stay inside their error bounds against exact answers."""

from __future__ import annotations

import pytest

from quarry.operators.text import word_count
from quarry.plans import reviews, text
from quarry.sources.delimited import parse_review_lines
from quarry.session import table
from tests.conftest import scale_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_reviewers_within_bounds(spark, scale):
    base = scale_dir(scale)
    est = {r.business_id: r.users for r in reviews.approx_distinct_reviewers(spark, base).collect()}
    rows = parse_review_lines(table(spark, base, "review_lines")).rows.select("business_id", "user_id")
    exact = {r[0]: r[1] for r in rows.distinct().groupBy("business_id").count().collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[b] - exact[b]) <= 0.15 * exact[b] for b in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rating_median_rank_within_bounds(spark, scale):
    base = scale_dir(scale)
    est = {r.business_id: r.median for r in reviews.approx_rating_median(spark, base).collect()}
    rows = parse_review_lines(table(spark, base, "review_lines")).rows.where("stars is not null")
    ratings = {}
    for r in rows.select("business_id", "stars").collect():
        ratings.setdefault(r.business_id, []).append(r.stars)
    assert est.keys() == ratings.keys()
    for b, values in ratings.items():
        values.sort()
        n = len(values)
        lo = sum(v < est[b] for v in values) + 1
        hi = sum(v <= est[b] for v in values)
        assert est[b] in values
        assert min(abs(k - n / 2) for k in range(lo, hi + 1)) <= 0.01 * n + 1


def test_approx_top_words_within_bounds(spark):
    base = scale_dir("sf0.01")
    got = {r.word: r.n for r in text.approx_top_words(spark, base).collect()}
    counts = {r.word: r.n for r in word_count(table(spark, base, "book_lines"), "line", "clean").collect()}
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[99]
    assert len(got) == 100
    assert all(abs(got[w] - counts[w]) <= 0.001 * total for w in got)
    assert all(w in got for w, c in counts.items() if c > kth + 0.002 * total)
    assert all(counts[w] >= kth - 0.002 * total for w in got)
