"""Property tests: Column expressions agree with plain-Python implementations on
random strings built from the characters that matter (separators, white space, punctuation,
digits, accented letters)."""

from __future__ import annotations

import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions import records as rec
from quarry.functions import text as tok

ALPHABET = "ab Z9_'^:-.,!?\t\r\n\f\"\\/()é ÜxX0e"
lines = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=25)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r.x for r in df.select("i", expr(F.col("s")).alias("x")).orderBy("i").collect()]


def ref_caret(s):
    s = s[:-1] if s.endswith("\r") else s
    return [p for p in s.split("^") if p]


def ref_separator(s):
    parts = s.split("::")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


WS = re.compile("[ \t\n\r\f]+")


def ref_whitespace(s):
    return [t for t in WS.split(s) if t]


def ref_clean(s):
    table = str.maketrans({c: " " for c in tok.CLEAN_PUNCTUATION})
    return ref_whitespace(s.lower().translate(table))


BOUNDARY = regex.compile(tok.BOUNDARY_TOKEN.replace(r"\s", r" \t\n\x0b\f\r"))


def ref_boundary(s):
    return BOUNDARY.findall(s.lower())


NUMBER = re.compile(tok.NUMBER)


def ref_words(s):
    out = [t.lower().replace("_", "") for t in re.findall("[A-Za-z0-9_']+", s)]
    return [t for t in out if t and not NUMBER.match(t)]


def ref_alpha(s):
    return [t.lower() for t in re.findall("[A-Za-z]+", s)]


@SETTINGS
@given(values=lines)
def test_field_cutting(spark, values):
    values = [v.replace(":", "::") for v in values]
    assert spark_values(spark, values, rec.cut_caret_line) == [ref_caret(v) for v in values]
    assert spark_values(spark, values, rec.cut_separator) == [ref_separator(v) for v in values]


@SETTINGS
@given(values=lines)
def test_tokenizers(spark, values):
    assert spark_values(spark, values, tok.tokens_whitespace) == [ref_whitespace(v) for v in values]
    assert spark_values(spark, values, tok.tokens_clean) == [ref_clean(v) for v in values]
    assert spark_values(spark, values, tok.tokens_boundary) == [ref_boundary(v) for v in values]
    assert spark_values(spark, values, tok.tokens_words) == [ref_words(v) for v in values]
    assert spark_values(spark, values, tok.tokens_alpha) == [ref_alpha(v) for v in values]


DECIMAL = re.compile(r"^[ \t\n\x0b\f\r]*([0-9]+(\.[0-9]+)?)[ \t\n\x0b\f\r]*$")


@SETTINGS
@given(values=st.lists(st.text(alphabet=" 0123456789.,xN\t-", max_size=8), min_size=1, max_size=25))
def test_rating_parse(spark, values):
    want = [float(m.group(1)) if (m := DECIMAL.match(v)) else None for v in values]
    assert spark_values(spark, values, rec.plain_decimal) == want
