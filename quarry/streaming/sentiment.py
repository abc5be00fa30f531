"""Message scoring and windowed sentiment counts, for batch and streaming DataFrames alike.

Scoring is stateless and map-only: the cleaned tokens of each message are looked up among the
lexicon's entries, so it needs no join or per-message regrouping and runs unchanged inside a
streaming query.  The entries of a usual lexicon are literals of the expression, which Catalyst
turns into a hash-set lookup.  A lexicon too large to be part of a query plan is sent to each
executor once, and tokens are looked up there in Arrow batches.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import tokens_clean
from quarry.sources.text import lexicon as lexicon_entries

SENTIMENTS = ("positive", "negative", "neutral")
LITERAL_LIMIT = 100_000
# Entries that every Python worker can hold, at some 100 bytes each.
LEXICON_BYTES = 256 << 20


@dataclass(frozen=True)
class Lexicon:
    """The entries of an opinion lexicon: in two lists, or in one dictionary held by the executors."""

    positive: list[str]
    negative: list[str]
    shared: Broadcast | None = None


def read_lexicon(word_lists: DataFrame, literal_limit: int = LITERAL_LIMIT) -> Lexicon:
    """The positive and negative entries of the word lists.

    Their text may take up ``LEXICON_BYTES`` in total, which is checked before they are read.
    """
    entries = lexicon_entries(word_lists)
    n, size = entries.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("word")), F.lit(0))).first()
    if size > LEXICON_BYTES:
        raise ValueError(f"the lexicon has {size} bytes of entries, more than the {LEXICON_BYTES} that executors hold")
    rows = entries.collect()
    if n <= literal_limit:
        return Lexicon(*(sorted({r["word"] for r in rows if r["polarity"] == p}) for p in ("positive", "negative")))
    weights: dict[str, int] = {}
    for word, polarity in {(r["word"], r["polarity"]) for r in rows}:
        weights[word] = weights.get(word, 0) + (1 if polarity == "positive" else -1)
    return Lexicon([], [], word_lists.sparkSession.sparkContext.broadcast(weights))


def on_topic(df: DataFrame, keyword: str, text_col: str = "text") -> DataFrame:
    """Messages whose lower-cased text contains ``keyword`` (null text never does)."""
    return df.where(F.lower(F.col(text_col)).contains(keyword.lower()))


def score(text: Column, lexicon: Lexicon) -> Column:
    """Positive minus negative lexicon hits among the cleaned tokens (0 for null text).

    Tokens are cut once and added up in one pass over them.
    """
    if lexicon.shared is not None:
        return _looked_up(lexicon.shared)(tokens_clean(text))

    def add(total, token):
        return total + token.isin(lexicon.positive).cast("int") - token.isin(lexicon.negative).cast("int")

    return F.coalesce(F.aggregate(tokens_clean(text), F.lit(0), add), F.lit(0))


def _looked_up(shared: Broadcast):
    @F.pandas_udf("int")
    def total(tokens: pd.Series) -> pd.Series:
        weights = shared.value
        return pd.Series([0 if t is None else sum(weights.get(word, 0) for word in t) for t in tokens], dtype="int32")

    return total


def sentiment(score_col: Column) -> Column:
    return (F.when(score_col > 0, "positive").when(score_col < 0, "negative").otherwise("neutral"))


def score_messages(df: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``score`` and ``sentiment`` to every message."""
    scored = df.withColumn("score", score(F.col(text_col), lexicon))
    return scored.withColumn("sentiment", sentiment(F.col("score")))


def sentiment_counts() -> list[Column]:
    return [F.count(F.lit(1)).alias("total")] + [
        F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS]


def windowed_sentiment(scored: DataFrame, length: str = "10 minutes", slide: str | None = None,
                       watermark: str | None = None, ts_col: str = "ts") -> DataFrame:
    """Total, positive, negative and neutral messages per event-time window.

    Windows are aligned to UTC midnight.  With ``watermark``, state for windows older than
    the allowance is dropped and late rows for them are ignored (append output emits each
    window once, when it closes); without it every row counts, however late.
    """
    if watermark:
        scored = scored.withWatermark(ts_col, watermark)
    win = F.window(ts_col, length, slide) if slide else F.window(ts_col, length)
    return (scored.groupBy(win.alias("window")).agg(*sentiment_counts())
            .select(F.col("window.start").alias("window_start"),
                    F.col("window.end").alias("window_end"),
                    "total", *SENTIMENTS))


def sentiment_totals(scored: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Messages per sentiment value (and per ``by`` group)."""
    return scored.groupBy(*by, "sentiment").agg(F.count(F.lit(1)).alias("n"))
