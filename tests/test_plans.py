"""Physical plan shapes: broadcast side tables, top-k without a full sort, no Python in the
text and review paths, pruned scans, hash-set lexicon lookups."""

from __future__ import annotations

import pytest

from quarry.plans import records, reviews, streams, text
from tests.conftest import scale_dir

BASE = scale_dir("sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [text.lexicon_hits, text.sentiment_totals, text.pos_by_length,
                                 text.word_count_stopwords])
def test_side_tables_are_broadcast(spark, job):
    p = plan(job(spark, BASE))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


@pytest.mark.parametrize("job", [text.top_words, reviews.top_postal_codes, reviews.top_rated_businesses,
                                 reviews.bottom_rated_truncated, reviews.top_reviewers])
def test_top_k_uses_take_ordered(spark, job):
    df = job(spark, BASE)
    df.collect()
    assert "TakeOrderedAndProject" in plan(df)


@pytest.mark.parametrize("job", [text.word_count_boundary, text.top_words, text.lexicon_hits,
                                 reviews.mean_rating, reviews.category_review_counts,
                                 records.join_reviews_businesses, streams.score_posts])
def test_no_python_evaluation(spark, job):
    p = plan(job(spark, BASE))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "MapInPandas" not in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(text.word_count_whitespace(spark, BASE))
    assert "ReadSchema: struct<line:string>" in p


def test_per_business_rollup_aggregates_before_join(spark):
    p = plan(reviews.mean_rating_by_postal_code(spark, BASE))
    assert p.count("HashAggregate") >= 3


def test_lexicon_lookup_is_a_hash_set(spark):
    assert "INSET" in optimized(streams.score_posts(spark, BASE)).upper()
