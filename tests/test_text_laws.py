"""Laws between the text jobs, and lexicon and dictionary edge cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.plans import text
from quarry.sources.text import pos_dictionary
from tests.conftest import scale_dir


def test_sentiment_totals_equal_lexicon_hits_and_per_file_sums(spark):
    base = scale_dir("sf0.01")
    totals = {r.polarity: r.n for r in text.sentiment_totals(spark, base).collect()}
    hits = {r.polarity: r["count"] for r in text.lexicon_hits(spark, base).groupBy("polarity").count().collect()}
    per_file = {r.polarity: r.n for r in
                text.sentiment_by_file(spark, base).groupBy("polarity").agg(F.sum("n").alias("n")).collect()}
    assert totals == hits == per_file


def test_stop_words_only_remove_listed_tokens(spark):
    base = scale_dir("sf0.01")
    full = {r.word: r.n for r in text.word_count_boundary(spark, base).collect()}
    kept = {r.word: r.n for r in text.word_count_stopwords(spark, base).collect()}
    stop = {r.entry for r in text.read_word_list(spark, base).where("list_name = 'stop'").collect()}
    assert all(full[w] == n for w, n in kept.items())
    assert set(full) - set(kept) == set(full) & stop


def test_word_in_both_lexicons_counts_for_both(spark):
    lines = spark.createDataFrame([(0, "Good bad good")], "line_id long, line string")
    lex = spark.createDataFrame([("good", "positive"), ("good", "positive"), ("good", "negative"),
                                 ("bad", "negative")], "word string, polarity string")
    got = {r.polarity: r.n for r in ops.sentiment_totals(lines, lex).collect()}
    assert got == {"positive": 2, "negative": 3}


def test_pos_profile_counts_pairs_per_tag(spark):
    lines = spark.createDataFrame([(0, "hammer hammer round cat Paris")], "line_id long, line string")
    entries = spark.createDataFrame([("hammer", "Nt"), ("round", "NVA"), ("cat", "N"), ("Paris", "N"),
                                     ("hammer", "Aq")], "word string, tags string")
    rows = ops.pos_by_length(lines, pos_dictionary(entries)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.length, r.total, r.noun, r.verb_transitive, r.adjective) == (6, 4, 2, 2, 0)
    counts = [r[c] for c in r.asDict() if c not in ("length", "total")]
    assert sum(counts) == r.total


def test_pos_totals_equal_tag_sums_on_tables(spark):
    for r in text.pos_by_length(spark, scale_dir("sf0.01")).collect():
        d = r.asDict()
        assert sum(v for k, v in d.items() if k not in ("length", "total")) == d["total"]
