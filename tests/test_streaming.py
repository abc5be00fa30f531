"""Streaming jobs: resume from a checkpoint without loss or double counting, equal the batch
answer, and respect the watermark's bounds."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import streams as plans
from quarry.session import table
from quarry.streaming import jobs
from quarry.streaming import sentiment as sent
from tests.conftest import rows_of, scale_dir

BASE = scale_dir("sf0.01")


@pytest.fixture(scope="module")
def posts(spark):
    return table(spark, BASE, "posts").withColumn("_row", F.monotonically_increasing_id())


@pytest.fixture(scope="module")
def lexicon(spark):
    return sent.read_lexicon(table(spark, BASE, "word_lists"))


def _stage(posts, folder, part, parts=3):
    """Write the part-th slice of the messages, in arrival order, as one new file."""
    n = posts.count()
    lo, hi = n * part // parts, n * (part + 1) // parts
    chunk = posts.orderBy("_row").limit(hi).subtract(posts.orderBy("_row").limit(lo)) if lo else \
        posts.orderBy("_row").limit(hi)
    chunk.drop("_row").coalesce(1).write.parquet(os.path.join(folder, f"batch{part}"))


def _stream(spark, folder):
    return jobs.read_posts_stream(spark, folder + "/*", max_files_per_trigger=1)


def test_keyword_windows_resume_and_equal_batch(spark, scratch, posts, lexicon):
    src = os.path.join(scratch, "in")
    out, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    _stage(posts, src, 0)
    jobs.keyword_windows(_stream(spark, src), lexicon, "quorvex", out, ck)
    _stage(posts, src, 1)
    _stage(posts, src, 2)
    _, path = jobs.keyword_windows(_stream(spark, src), lexicon, "quorvex", out, ck)
    assert path.endswith("/quorvex")
    got = spark.read.schema(jobs.WINDOW_SCHEMA).parquet(path).select(
        "window_start", "window_end", "total", "positive", "negative", "neutral")
    scored = sent.score_messages(sent.on_topic(table(spark, BASE, "posts"), "quorvex"), lexicon)
    want = sent.windowed_sentiment(scored, "10 minutes")
    assert rows_of(got.collect()) == rows_of(want.collect())
    assert all(r.total == r.positive + r.negative + r.neutral for r in got.collect())


def test_totals_and_topic_filter_resume_without_repeats(spark, scratch, posts, lexicon):
    src = os.path.join(scratch, "in")
    _stage(posts, src, 0)
    jobs.running_totals(_stream(spark, src), lexicon, "quorvex", f"{scratch}/tot", f"{scratch}/ck1")
    jobs.topic_filter(_stream(spark, src), "quorvex", f"{scratch}/top", f"{scratch}/ck2")
    _stage(posts, src, 1)
    _stage(posts, src, 2)
    jobs.running_totals(_stream(spark, src), lexicon, "quorvex", f"{scratch}/tot", f"{scratch}/ck1")
    jobs.topic_filter(_stream(spark, src), "quorvex", f"{scratch}/top", f"{scratch}/ck2")
    batch = sent.score_messages(sent.on_topic(table(spark, BASE, "posts"), "quorvex"), lexicon)
    assert rows_of(spark.read.parquet(f"{scratch}/tot").collect()) == rows_of(
        sent.sentiment_totals(batch).collect())
    kept = spark.read.parquet(f"{scratch}/top")
    assert rows_of(kept.collect()) == rows_of(sent.on_topic(table(spark, BASE, "posts"), "quorvex").collect())


def test_watermark_windows_within_bounds(spark, scratch, posts, lexicon):
    src = os.path.join(scratch, "in")
    for part in range(3):
        _stage(posts, src, part)
    jobs.finished_windows(_stream(spark, src), lexicon, "quorvex", f"{scratch}/out", f"{scratch}/ck")
    got = {r.window_start: r for r in spark.read.parquet(f"{scratch}/out").collect()}
    scored = sent.score_messages(sent.on_topic(table(spark, BASE, "posts"), "quorvex"), lexicon)
    full = {r.window_start: r for r in sent.windowed_sentiment(scored, "10 minutes").collect()}
    assert got and set(got) <= set(full)
    assert len(got) == len({r.window_start for r in spark.read.parquet(f"{scratch}/out").collect()})
    for start, r in got.items():
        for c in ("total", "positive", "negative", "neutral"):
            assert 0 <= r[c] <= full[start][c]
        assert r.total == r.positive + r.negative + r.neutral


def test_watermark_job_on_tables(spark):
    got = plans.windowed_sentiment_watermark(spark, BASE).collect()
    assert got and all(r.total == r.positive + r.negative + r.neutral for r in got)


def test_scores_ignore_case_and_null_text(spark, lexicon):
    # Messages below are made up for the test.
    df = spark.createDataFrame([(1, "GOOD good, BAD"), (2, None), (3, "")], "id long, text string")
    got = {r.id: (r.score, r.sentiment) for r in sent.score_messages(df, sent.Lexicon(["good"], ["bad"])).collect()}
    assert got == {1: (1, "positive"), 2: (0, "neutral"), 3: (0, "neutral")}


def test_watermark_windows_resume_without_repeats(spark, scratch, posts, lexicon):
    src = os.path.join(scratch, "in")
    _stage(posts, src, 0)
    _stage(posts, src, 1)
    jobs.finished_windows(_stream(spark, src), lexicon, "quorvex", f"{scratch}/out", f"{scratch}/ck")
    first = spark.read.parquet(f"{scratch}/out").count()
    _stage(posts, src, 2)
    jobs.finished_windows(_stream(spark, src), lexicon, "quorvex", f"{scratch}/out", f"{scratch}/ck")
    rows = spark.read.parquet(f"{scratch}/out").collect()
    starts = [r.window_start for r in rows]
    assert len(starts) == len(set(starts)) >= first
    scored = sent.score_messages(sent.on_topic(table(spark, BASE, "posts"), "quorvex"), lexicon)
    full = {r.window_start: r for r in sent.windowed_sentiment(scored, "10 minutes").collect()}
    for r in rows:
        assert r.total <= full[r.window_start].total
        assert r.total == r.positive + r.negative + r.neutral


def test_large_lexicons_score_alike(spark, scratch, posts):
    """A lexicon beyond the limit for literals is looked up by the executors, in batches and streams."""
    words = table(spark, BASE, "word_lists")
    more = spark.range(1_000_100).selectExpr("'negative' AS list_name", "int(id) AS line_no", "'made-up' || id AS line")
    large = sent.read_lexicon(words.unionByName(more))
    assert large.shared is not None
    messages = table(spark, BASE, "posts").unionByName(spark.sql(
        "SELECT 1L AS message_id, timestamp'2020-01-01 00:00:00' AS ts, 'u' AS user_name, 'en' AS lang, CAST(NULL AS string) AS text"))
    small = sent.score_messages(messages, sent.read_lexicon(words))
    assert rows_of(sent.score_messages(messages, large).collect()) == rows_of(small.collect())
    _stage(posts, f"{scratch}/in", 0, parts=1)
    jobs.running_totals(_stream(spark, f"{scratch}/in"), large, "quorvex", f"{scratch}/out", f"{scratch}/ck")
    assert rows_of(spark.read.parquet(f"{scratch}/out").collect()) == rows_of(
        sent.sentiment_totals(sent.on_topic(small, "quorvex")).collect())


def test_user_totals_store_changed_users_only(spark, scratch):
    # Messages below are made up for the test.
    def arrive(*messages):
        rows = [(i, user, text) for i, (user, text) in enumerate(messages)]
        (spark.createDataFrame(rows, "message_id bigint, user_name string, text string").coalesce(1)
         .selectExpr("message_id", "timestamp'2020-01-01 00:00:00' AS ts", "user_name", "'en' AS lang", "text")
         .write.parquet(f"{scratch}/in/{len(os.listdir(f'{scratch}/in'))}"))
        jobs.keyed_totals(_stream(spark, f"{scratch}/in"), sent.Lexicon(["good"], ["bad"]), "tea", f"{scratch}/out",
                          f"{scratch}/ck", by=("user_name",))

    os.mkdir(f"{scratch}/in")
    arrive(("ann", "good tea"), ("ann", "bad tea"), ("bob", "tea"))
    before = {name for name in os.listdir(f"{scratch}/out")}
    arrive(("ann", "good good tea"), ("ann", "coffee"))
    added = [name for name in os.listdir(f"{scratch}/out") if name not in before]
    assert before < set(os.listdir(f"{scratch}/out"))
    changed = spark.read.parquet(*[f"{scratch}/out/{name}" for name in added]).collect()
    assert [(r.user_name, r.sentiment, r.n) for r in changed] == [("ann", "positive", 2)]
    assert rows_of(jobs.read_keyed_totals(spark, f"{scratch}/out", ("user_name",)).collect()) == [
        ("ann", "negative", 1), ("ann", "positive", 2), ("bob", "neutral", 1)]


def test_keywords_are_no_paths(spark, scratch, posts):
    _stage(posts, f"{scratch}/in", 0, parts=1)
    _, path = jobs.keyword_windows(_stream(spark, f"{scratch}/in"), sent.Lexicon([], []), "../e", f"{scratch}/out", f"{scratch}/ck")
    assert path == f"{scratch}/out/%2E%2E%2Fe" and sorted(os.listdir(scratch)) in (["ck", "in"], ["ck", "in", "out"])
