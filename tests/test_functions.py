"""Edge cases of the tokenizers, field cutting and rating parsing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions import records as rec
from quarry.functions import text as tok
from quarry.operators import reviews as rv
from quarry.sources.delimited import parse_review_lines

SENTENCE = "It's a well-known_fact, 42 3d café!"


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("x")).first()["x"]


@pytest.mark.parametrize("name, expected", [
    ("whitespace", ["It's", "a", "well-known_fact,", "42", "3d", "café!"]),
    ("clean", ["it", "s", "a", "well", "known", "fact", "42", "3d", "café"]),
    ("boundary", ["it", "'", "s", "a", "well", "-", "known_fact", ",", "42", "3d", "café", "!"]),
    ("words", ["it's", "a", "well", "knownfact", "caf"]),
    ("alpha", ["it", "s", "a", "well", "known", "fact", "d", "caf"]),
])
def test_tokenizers_on_one_sentence(spark, name, expected):
    assert one(spark, tok.tokenizer(name), SENTENCE) == expected


def test_boundary_keeps_inner_spaces_of_punctuation_runs(spark):
    assert one(spark, tok.tokens_boundary, "Hi, (you) !") == ["hi", ", (", "you", ") !"]


def test_word_tokens_drop_numbers_only(spark):
    assert one(spark, tok.tokens_words, "7 1e5 3d nan infinity b2b 0x1fp3 12f") == ["nan", "infinity", "b2b"]


@pytest.mark.parametrize("name", sorted(tok.TOKENIZERS))
def test_empty_and_blank_text_give_no_tokens(spark, name):
    assert one(spark, tok.tokenizer(name), "  \t ") == []
    assert one(spark, tok.tokenizer(name), "") == []


def test_clean_tokens_hold_no_removed_character_or_capital(spark):
    text = 'A_b|c$d#e<f>g^h=i[j]k*l/m\\n,o;p.q-r:s(t)u?v!w"x\'y & % @ + { } ~ Ünï'
    tokens = one(spark, tok.tokens_clean, text)
    assert all(not (set(t) & set(tok.CLEAN_PUNCTUATION)) and t == t.lower() for t in tokens)
    assert {"&", "%", "@", "+", "{", "}", "~", "ünï"} <= set(tokens)


def test_caret_cut_merges_empty_fields(spark):
    assert one(spark, rec.cut_caret_line, "a^^b^c^") == ["a", "b", "c"]
    assert one(spark, rec.cut_caret_line, "a^b\r") == ["a", "b"]
    assert one(spark, lambda c: rec.cut_fields(c, "/^"), "r/1^u^b^4") == ["r", "1", "u", "b", "4"]


def test_separator_cut_drops_trailing_empty_fields_only(spark):
    assert one(spark, rec.cut_separator, "a::::b::::") == ["a", "", "b"]
    assert one(spark, rec.cut_separator, "a:::") == ["a", ":"]
    assert one(spark, rec.cut_separator, "::::") == []


@pytest.mark.parametrize("text, value", [
    ("4.5", 4.5), (" 4.0", 4.0), ("5", 5.0), ("x", None), ("n/a", None), ("4,5", None),
    ("NaN", None), ("4.", None), (".5", None), ("-1", None),
])
def test_plain_decimal_ratings(spark, text, value):
    assert one(spark, rec.plain_decimal, text) == value


def test_last_token_is_unvalidated(spark):
    assert one(spark, rec.last_token, "1 Main St Toronto, ON M5V 3L9") == "3L9"
    assert one(spark, rec.last_token, "1 Main St Austin, TX ") == "TX"
    assert one(spark, rec.last_token, "   ") is None


def test_two_decimals_round_half_up(spark):
    rows = spark.createDataFrame([(4.125,), (2.675,), (4.0,)], "x double").select(
        rec.two_decimals("x").alias("t")).collect()
    assert [r.t for r in rows] == ["4.13", "2.68", "4.00"]


def _reviews(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    return parse_review_lines(df)


def test_truncated_and_exact_means_differ(spark):
    parsed = _reviews(spark, ["r1^u1^b^4.5", "r2^u2^b^4.5"]).rows
    assert rv.mean_rating(parsed).first().avg_rating == 4.5
    assert rv.mean_rating_truncated(parsed).first().avg_rating == 4.0


def test_bad_rating_policies(spark):
    lines = ["r1^u1^b^4", "r2^u2^b^x"]
    assert rv.mean_rating(_reviews(spark, lines).rows).first().avg_rating == 4.0
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    with_default = parse_review_lines(df, rating_default=0.0).rows
    assert rv.rank_by_rating(with_default).first().avg_rating == 2.0


def test_wrong_arity_lines_are_set_aside(spark):
    parsed = _reviews(spark, ["r^u^b^4", "r/1^u^b", "a^b^c^d^e", "", "r^^u^b^3^"])
    assert sorted(r.line_id for r in parsed.rows.collect()) == [0, 4]
    assert sorted(r.line_id for r in parsed.rejected.collect()) == [1, 2, 3]


def test_substring_place_filter_is_case_sensitive(spark):
    df = spark.createDataFrame([("b1", "1 Main St SUNNYVALE, CA 94085"), ("b2", "2 Elm St Albany, ny 12201")],
                               "business_id string, full_address string")
    assert [r.business_id for r in rv.businesses_in_place(df, "NY").collect()] == ["b1"]


def test_plain_number_text(spark):
    df = spark.createDataFrame([(9.0,), (36000.5,), (12345678.0,), (1.5e7,), (0.5,)], "x double")
    assert [r.t for r in df.select(rec.plain_number("x").alias("t")).collect()] == [
        "9.0", "36000.5", "12345678.0", "15000000.0", "0.5"]
