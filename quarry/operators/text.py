"""Text operators: token tables, word counts, rankings, lexicon sentiment, POS profiles.

Counting explodes tokens and aggregates with ``groupBy().count()``; Spark combines counts
map-side (partial ``HashAggregate``) before the shuffle, so a very frequent word costs one
row per partition, not one per occurrence.  Lexicon and dictionary lookups join the
*distinct* words with their counts rather than every occurrence, so the join input is the
vocabulary, and the side table is broadcast only after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions import text as tok
from quarry.operators.ranking import rank_all, top_k
from quarry.sources.text import POS_TAGS


def _tokens(tokenizer) -> callable:
    return tok.tokenizer(tokenizer) if isinstance(tokenizer, str) else tokenizer


def filter_tokens(tokens: Column, min_len: int = 1, drop_numbers: bool = False) -> Column:
    """Drop tokens shorter than ``min_len`` code points and, optionally, number tokens."""
    def keep(t):
        cond = F.length(t) >= min_len
        return cond & ~t.rlike(tok.NUMBER) if drop_numbers else cond
    return F.filter(tokens, keep)


def token_rows(df: DataFrame, text_col: str = "line", tokenizer="clean",
               keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns, 0-based ``pos`` and ``token``."""
    arr = _tokens(tokenizer)(text_col)
    return df.select(*keep, F.posexplode(arr).alias("pos", "token"))


def words(df: DataFrame, text_col: str = "line", tokenizer="clean",
          keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence (column ``word``), without positions.

    The word tokenizer is applied as explode-then-filter so the filter stays in generated
    code instead of an interpreted array lambda.
    """
    if tokenizer == "words":
        raw = df.select(*keep, F.explode(tok.raw_apostrophe_words(text_col)).alias("word"))
        return raw.where(tok.keep_word(F.col("word")))
    return df.select(*keep, F.explode(_tokens(tokenizer)(text_col)).alias("word"))


def word_count(df: DataFrame, text_col: str = "line", tokenizer="clean",
               stop: DataFrame | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences per distinct token (and per ``by`` group): columns ``*by, word, n``.

    ``stop`` (column ``word``) removes tokens equal to a stop entry, exactly as written.
    """
    occurrences = words(df, text_col, tokenizer, keep=by)
    counts = occurrences.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))
    if stop is not None:
        counts = counts.join(stop.select("word").distinct(), "word", "left_anti")
    return counts.select(*by, "word", "n")


def top_words(df: DataFrame, text_col: str = "line", k: int = 20, tokenizer="clean") -> DataFrame:
    """The k most frequent tokens by count descending, then word ascending, with rank."""
    counts = word_count(df, text_col, tokenizer)
    return top_k(counts, k, [F.desc("n"), F.asc("word")])


def top_words_by(df: DataFrame, group: str, text_col: str = "line", k: int = 20, tokenizer="clean") -> DataFrame:
    """The k most frequent tokens of every ``group``, by count descending, then word ascending.

    Each task keeps k words per group before the shuffle, so a group with a huge vocabulary
    does not land in one task.
    """
    order = Window.partitionBy(group).orderBy(F.desc("n"), F.asc("word"))
    ranked = word_count(df, text_col, tokenizer, by=(group,)).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "word", "n")


def word_index(df: DataFrame, doc_col: str, text_col: str = "line", tokenizer="clean") -> DataFrame:
    """(word, ``doc_col``, n, files, weight): where every word occurs, how often, in how many
    documents, and its relevance n * ln(documents / files)."""
    total = df.select(doc_col).distinct().count()
    counts = word_count(df, text_col, tokenizer, by=(doc_col,))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    return counts.join(spread, "word").select(
        "word", doc_col, "n", "files", (F.col("n") * F.log(F.lit(float(total)) / F.col("files"))).alias("weight"))


def word_frequencies(df: DataFrame, text_col: str = "line", tokenizer="words") -> DataFrame:
    """The whole vocabulary ranked by count descending, then word descending."""
    counts = word_count(df, text_col, tokenizer)
    return rank_all(counts, [F.desc("n"), F.desc("word")], rank_type="int")


def approx_top_words(df: DataFrame, text_col: str = "line", k: int = 100,
                     tokenizer="clean") -> DataFrame:
    """The k most frequent tokens with their counts.

    The counts come from the map-side combined distributed count, so each estimate is exact
    (well inside any additive error bound) and the top-k step keeps only k rows per
    partition.
    """
    counts = word_count(df, text_col, tokenizer)
    return counts.orderBy(F.desc("n"), F.asc("word")).limit(k).select("word", "n")


def lexicon_hits(df: DataFrame, lexicon: DataFrame, text_col: str = "line",
                 keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Every cleaned token occurrence found in a lexicon, once per polarity that lists it."""
    occ = token_rows(df, text_col, "clean", keep).withColumnRenamed("token", "word")
    lex = lexicon.select("word", "polarity").distinct()
    return occ.join(lex, "word").select(*keep, F.col("pos").cast("int").alias("pos"), "word", "polarity")


def sentiment_totals(df: DataFrame, lexicon: DataFrame, text_col: str = "line",
                     by: tuple[str, ...] = ()) -> DataFrame:
    """Lexicon hits per polarity (and per ``by`` group) over cleaned tokens.

    Counts words first, then joins the vocabulary with the lexicon and sums the counts.
    """
    counts = word_count(df, text_col, "clean", by=by)
    lex = lexicon.select("word", "polarity").distinct()
    return (counts.join(lex, "word")
            .groupBy(*by, "polarity").agg(F.sum("n").alias("n")))


def _tag_count(tags: Column, code: str) -> Column:
    return F.length(tags) - F.length(F.replace(tags, F.lit(code), F.lit("")))


def pos_by_length(df: DataFrame, dictionary: DataFrame, text_col: str = "line",
                  min_len: int = 5, max_tags: int = 2) -> DataFrame:
    """(token, tag) pairs per token length, in total and per tag.

    Tokens are cleaned tokens of at least ``min_len`` code points; the dictionary (word,
    tags) is looked up case-sensitively, and words with no tag or more than ``max_tags`` tags
    are left out.  Each occurrence yields one pair per tag character.
    """
    counts = (words(df, text_col, "clean")
              .where(F.length("word") >= min_len)
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    usable = dictionary.where((F.length("tags") >= 1) & (F.length("tags") <= max_tags))
    joined = counts.join(usable.select("word", "tags"), "word")
    per_tag = [F.sum(F.col("n") * _tag_count(F.col("tags"), code)).cast("bigint").alias(name)
               for code, name in POS_TAGS]
    return (joined.groupBy(F.length("word").cast("int").alias("length"))
            .agg(F.sum(F.col("n") * F.length("tags")).cast("bigint").alias("total"), *per_tag))


def pos_report(profile: DataFrame) -> DataFrame:
    """One formatted text line per length: the length, the total and every tag count."""
    parts = [F.format_string("length %d: %d pairs", "length", "total")]
    parts += [F.format_string(f"{name} %d", name) for _, name in POS_TAGS]
    return profile.select("length", F.concat_ws(", ", *parts).alias("line"))
