"""Ratings and word counts kept from a stream: stops, later versions and repeats."""

from __future__ import annotations

import datetime

from quarry.streaming import jobs, ratings, trends


def test_a_newer_line_replaces_the_review_whichever_comes_first(spark, scratch):
    batches = [
        [(1, "r1^u^shop^4.0"), (2, "r2^u^shop^2"), (9, "r3^u^cafe^5.0\r"), (3, "r4^u^shop")],
        [(4, "r1^u^cafe^1.5"), (5, "r3^u^shop^1.0"), (6, "r2^u^shop^n/a")],
        [(7, "r2^u^cafe^3.0"), (8, "r1^u^CAFE^2.0")],
    ]
    expected = [{"shop": (2, 3.0), "cafe": (1, 5.0)}, {"shop": (1, 2.0), "cafe": (2, 3.25)},
                {"cafe": (2, 4.0), "CAFE": (1, 2.0)}]
    for i, lines in enumerate(batches):  # every run stops after its input and resumes from the checkpoint
        spark.createDataFrame(lines, ratings.REVIEW_LINES_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/part={i}")
        stream = ratings.read_review_stream(spark, f"{scratch}/in/part=*")
        ratings.keep_ratings(stream, f"{scratch}/out", f"{scratch}/checkpoint")
        got = {r.business_id: (r.reviews, r.avg_rating) for r in ratings.read_ratings(spark, f"{scratch}/out").collect()}
        assert got == expected[i]
    assert {r.line_id for r in ratings.read_rejected(spark, f"{scratch}/out").collect()} == {3, 6}


def test_a_repeated_batch_changes_nothing(spark, scratch):
    apply = ratings._apply_batch(scratch)
    first = spark.createDataFrame([(1, "r1^u^shop^4.0")], ratings.REVIEW_LINES_SCHEMA)
    second = spark.createDataFrame([(2, "r1^u^cafe^2.0")], ratings.REVIEW_LINES_SCHEMA)
    for batch, epoch in ((first, 0), (second, 1), (second, 1)):
        apply(batch, epoch)
    assert [tuple(r) for r in ratings.read_ratings(spark, scratch).collect()] == [("cafe", 1, 2.0)]


def test_words_are_counted_once_per_message_across_restarts(spark, scratch):
    # Messages made up for this test.
    day = datetime.datetime(2020, 5, 1)
    posts = [[(1, day, "u", None, "rain rain tea"), (2, day, "u", None, None)],
             [(1, day, "u", None, "rain rain tea"), (3, day + datetime.timedelta(hours=2), "u", None, "Rain, the rain")]]
    for i, rows in enumerate(posts):
        spark.createDataFrame(rows, jobs.POSTS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/part={i}")
        trends.count_words_by_hour(jobs.read_posts_stream(spark, f"{scratch}/in/part=*"), f"{scratch}/out", f"{scratch}/checkpoint")
    counts = trends.read_hourly_counts(spark, f"{scratch}/out")
    assert {(r.hour.hour, r.word): r.n for r in counts.collect()} == {
        (0, None): 2, (0, "rain"): 1, (0, "tea"): 1, (2, None): 1, (2, "rain"): 1, (2, "the"): 1}
    report = trends.trending_words(counts, spark.createDataFrame([("the",)], "word string"))
    assert [(r.hour.hour, r["rank"], r.word, r.n, r.excess) for r in report.collect()] == [(2, 1, "rain", 1, 0.5)]


def test_only_what_is_counted_is_searched_for_repeats(spark, scratch, monkeypatch):
    """Users and languages stay out of the shuffle; messages without an id are one message.  All are made up."""
    seen, count = [], trends.hourly_counts

    def recorded(messages):
        seen.append(messages.columns)
        return count(messages)

    monkeypatch.setattr(trends, "hourly_counts", recorded)
    day = datetime.datetime(2020, 5, 1)
    rows = [(None, day, "u", "en", "tea"), (None, day, "v", None, "tea"), (1, day, None, None, "tea tea"), (2, day, "u", "en", "")]
    spark.createDataFrame(rows, jobs.POSTS_SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/part=0")
    trends.count_words_by_hour(jobs.read_posts_stream(spark, f"{scratch}/in/part=*"), f"{scratch}/out", f"{scratch}/checkpoint")
    assert {r.word: r.n for r in trends.read_hourly_counts(spark, f"{scratch}/out").collect()} == {None: 3, "tea": 2}
    assert seen and all(columns == ["message_id", "ts", "text"] for columns in seen)
