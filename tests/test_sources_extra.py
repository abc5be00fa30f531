"""Path-based readers and small operators: delimited files, word files, compressed files,
arity and token filters, unions, tag decoding."""

from __future__ import annotations

import bz2
import os

from pyspark.sql import functions as F

from quarry.operators.reviews import filter_equals, union_all
from quarry.operators.text import filter_tokens
from quarry.sources.archives import ingest_compressed_files
from quarry.sources.delimited import keep_arity, read_delimited, read_mixed_records
from quarry.sources.text import decode_pos_tags, read_word_file


def _write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, **({} if "b" in mode else {"newline": ""})) as fh:
        fh.write(text)


def test_read_delimited_files(spark, scratch):
    _write(os.path.join(scratch, "r", "a.txt"), "r1^u1^b1^4.5\r\nr2^^u2^b2^3\nshort^line\n")
    parsed = read_delimited(spark, os.path.join(scratch, "r"), ["review_id", "user_id", "business_id", "stars"])
    assert sorted((r.review_id, r.business_id, r.stars) for r in parsed.rows.collect()) == [
        ("r1", "b1", "4.5"), ("r2", "b2", "3")]
    assert [r.reason for r in parsed.rejected.collect()] == ["expected 4 fields, found 2"]
    slash = read_delimited(spark, os.path.join(scratch, "r"), ["a", "b", "c", "d"], delims="/^")
    assert slash.rows.count() == 2


def test_read_mixed_record_files(spark, scratch):
    fields = ["x"] * 22 + ["review", "v2"]
    _write(os.path.join(scratch, "m", "d.txt"), "::".join(fields) + "::::\n" + "a::b\n")
    parsed = read_mixed_records(spark, os.path.join(scratch, "m"))
    assert [len(r.fields) for r in parsed.rows.collect()] == [24]
    assert parsed.rejected.count() == 1


def test_word_files_with_and_without_comments(spark, scratch):
    path = os.path.join(scratch, "w.txt")
    _write(path, "; header\n\ngood\ngood\nfine \n;\n")
    assert sorted(r.word for r in read_word_file(spark, path).collect()) == ["fine ", "good"]
    assert sorted(r.word for r in read_word_file(spark, path, comment=None).collect()) == [
        ";", "; header", "fine ", "good"]


def test_compressed_files_are_stored_per_file(spark, scratch):
    # File contents below are made up for the test.
    src = os.path.join(scratch, "src")
    _write(os.path.join(src, "b.txt.bz2"), bz2.compress(b"x\ny\n"), "wb")
    _write(os.path.join(src, "a.txt"), "plain\n")
    _write(os.path.join(src, "c.tar"), "ignored\n")
    index = ingest_compressed_files(spark, src, os.path.join(scratch, "dst"))
    files = {r.file: os.path.basename(r.path) for r in index.collect()}
    assert files == {1: "a.txt", 2: "b.txt.bz2"}
    stored = spark.read.text(os.path.join(scratch, "dst", "text"))
    assert sorted((r.file, r.value) for r in stored.collect()) == [(1, "plain"), (2, "x"), (2, "y")]


def test_small_operators(spark):
    df = spark.createDataFrame([(0, ["a", "b", "c"]), (1, ["a"])], "line_id long, fields array<string>")
    assert [r.line_id for r in keep_arity(df, 3).collect()] == [0]
    assert [r.line_id for r in keep_arity(df, 1, at_least=True).orderBy("line_id").collect()] == [0, 1]
    assert filter_equals(df, "line_id", 1).count() == 1
    assert union_all(df, df, df).count() == 6
    toks = spark.createDataFrame([(["ab", "abcde", "12", "1e5x"],)], "t array<string>")
    assert toks.select(filter_tokens(F.col("t"), 3)).first()[0] == ["abcde", "1e5x"]
    assert toks.select(filter_tokens(F.col("t"), 1, drop_numbers=True)).first()[0] == ["ab", "abcde", "1e5x"]
    tags = spark.createDataFrame([("NtQ",)], "tags string").select(F.inline(decode_pos_tags("tags")))
    assert [(r.code, r.name) for r in tags.collect()] == [("N", "noun"), ("t", "verb_transitive")]
