"""Neighbouring words that stand together far more often than by chance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokens_clean
from quarry.session import work_dir
from quarry.sources.delimited import evaluate_once


def neighbour_counts(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """(first_word, second_word, n) of all adjacent cleaned tokens; pairs never span rows."""
    tokens = evaluate_once(lines, [], [tokens_clean(text_col).alias("t")])
    pairs = tokens.select(F.inline(F.arrays_zip(F.col("t").alias("first_word"),
                                                F.slice("t", 2, F.size("t")).alias("second_word"))))
    return pairs.where("second_word IS NOT NULL").groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))


def _surprise(seen: Column, row: Column, column: Column, total: float) -> Column:
    """Observed count times the logarithm of observed over expected; nothing for a count of zero."""
    return F.when(seen > 0, seen * F.log(seen * total / (row * column))).otherwise(0.0)


def set_pairs(lines: DataFrame, text_col: str = "line", min_count: int = 3, min_score: float = 10.83) -> DataFrame:
    """(first_word, second_word, n, score) of pairs whose log-likelihood ratio exceeds ``min_score``.

    The default score is the 0.1% point of chance for one pair.  All pairs are counted once and
    stored; the totals per first and per second word come from that table, and only pairs seen
    ``min_count`` times meet them.
    """
    spark = lines.sparkSession
    folder = work_dir(spark, "neighbours")
    neighbour_counts(lines, text_col).write.parquet(folder)
    counts = spark.read.parquet(folder)
    total = float(counts.agg(F.sum("n")).first()[0] or 0)
    starts = counts.groupBy("first_word").agg(F.sum("n").cast("double").alias("r"))
    ends = counts.groupBy("second_word").agg(F.sum("n").cast("double").alias("c"))
    n, r, c = F.col("n").cast("double"), F.col("r"), F.col("c")
    score = 2 * (_surprise(n, r, c, total) + _surprise(r - n, r, total - c, total)
                 + _surprise(c - n, total - r, c, total) + _surprise(total - r - c + n, total - r, total - c, total))
    return (counts.where(F.col("n") >= min_count).join(starts, "first_word").join(ends, "second_word")
            .where(n * total > r * c).select("first_word", "second_word", "n", score.alias("score"))
            .where(F.col("score") > min_score))
