"""Learned sentiment: single telling words, blank texts, letter case and missing ratings."""

from __future__ import annotations

import random

from quarry.operators.learned import label_texts, learn_sentiment
from quarry.plans import streams
from quarry.session import table
from tests.conftest import scale_dir


def test_one_telling_word_decides(spark):
    rng = random.Random(3)  # made-up texts: one word marks each kind, the rest is noise
    rated = [(" ".join([word, *rng.choices(["tea", "desk", "rain", "road", "lamp"], k=6)]), label)
             for word, label in (("splendid", 1), ("dreadful", 0)) for _ in range(100)]
    model = learn_sentiment(spark.createDataFrame(rated, "text string, label int"))
    texts = ["splendid", "SPLENDID!", "dreadful", None, "", " \t\n"]
    rows = label_texts(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [r.sentiment for r in rows] == ["positive", "positive", "negative", "neutral", "neutral", "neutral"]
    assert rows[0].probability == rows[1].probability and rows[3].probability is None


def test_without_both_kinds_nothing_is_learned(spark):
    one_kind = spark.createDataFrame([("fine", 1)], "text string, label int")
    assert learn_sentiment(one_kind) is None and learn_sentiment(one_kind.limit(0)) is None
    assert label_texts(one_kind, None).first().probability == 0.5


def test_every_message_is_labelled(spark):
    for scale in ("sf0.01", "odd"):
        rows = streams.learned_post_sentiment(spark, scale_dir(scale)).collect()
        assert len(rows) == table(spark, scale_dir(scale), "posts").count()
        assert all((r.probability is None) == (r.sentiment == "neutral") for r in rows)
