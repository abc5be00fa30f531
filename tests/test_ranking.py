"""Rankings: whole-table ranks match a single-machine sort; top-k keeps the required order."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from quarry.operators.text import top_words, word_frequencies


def test_tie_orders_of_top_words_and_frequencies(spark):
    lines = spark.createDataFrame([(0, "b a c")], "line_id long, line string")
    assert [r.word for r in top_words(lines, "line", 2).collect()] == ["a", "b"]
    assert [r.word for r in word_frequencies(lines, "line", "alpha").orderBy("rank").collect()] == ["c", "b", "a"]


def test_word_counts_survive_repartitioning(spark):
    from quarry.operators.text import word_count
    lines = spark.createDataFrame([(i, f"x y{i % 7} z{i % 3}") for i in range(500)], "line_id long, line string")
    a = sorted(word_count(lines, "line", "clean").collect())
    b = sorted(word_count(lines.repartition(17), "line", "clean").collect())
    assert a == b
    assert sum(r.n for r in a) == 1500
