"""Set phrases against a count of every phrase of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import phrases

DOCS = "doc_id bigint, text string, lang string, n int, phrase string"  # with names that the result uses too


def brute_force(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        plain = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", plain):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        frequent = {p for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {part for p in frequent if len(p) == 3 for part in (p[:2], p[1:]) if 100 * f[p] >= 50 * f[part]}
        ranked = []
        for p in frequent - inside:
            score, k = min((1_000_000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                  for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts over few words, so that pairs and triples repeat, with odd rows among them."""
    rng = random.Random(5)
    words = ["New", "york", "City", "the", "of", "île", "a\x01", "a", "it's", "straße", "x-y"]
    made = ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(60))
            for _ in range(120)]
    rows = [(text, rng.choice(["en", "en", "de", None, "und"])) for text in made]
    return rows + [rows[0]] * 3 + [(None, "en"), ("", "en"), (" .,\t\n", None), ("new york " * 300, "fr"), ("same " * 50, "fr")]


@pytest.mark.parametrize(("min_count", "top"), [(10, 2000), (3, 7)])
def test_phrases_match_brute_force(spark, texts, min_count, top):
    docs = spark.createDataFrame([(i, text, lang, 0, "") for i, (text, lang) in enumerate(texts)], DOCS)
    found = phrases.mine_phrases(docs, min_count=min_count, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(texts, min_count, top)


def test_no_documents(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], DOCS)).count() == 0
    assert phrases.mine_phrases(spark.createDataFrame([(None, None, None, None, None)], DOCS)).count() == 0


def test_phrases_across_chunks_are_counted_once(monkeypatch, texts):
    """Cutting the words into chunks changes no count."""
    def counted(size, slice_bytes, filters):
        monkeypatch.setattr(phrases, "CHUNK_WORDS", size)
        monkeypatch.setattr(phrases, "SLICE_BYTES", slice_bytes)
        batch = pa.record_batch([pa.array([lang or "und" for _, lang in texts]),
                                 pa.array([(text or "").encode() for text, _ in texts])], names=["lang", "text"])
        total = Counter()
        for found in phrases._hashed_phrases([batch], filters):
            total.update(dict(zip(*(c.to_pylist() for c in found.columns))))
        return total

    for filters in ([], [np.full(64, 255, np.uint8)]):  # pairs, then triples of any pairs
        assert counted(7, 5, filters) == counted(100, 64, filters) == counted(1 << 20, 1 << 20, filters)


def test_phrases_are_shuffled_as_one_value(spark, tmp_path):
    """Counting sends every phrase as a single value, which takes less room than a column for each word."""
    docs = spark.createDataFrame([("new york city " * 10, "en")], "text string, lang string")
    counts = phrases.count_phrases(docs, 10, str(tmp_path / "counts"))
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[lang#\d+, phrase#\d+\]", plan)
    assert {tuple(row) for row in counts.where("n = 10").collect()} == {
        ("en", "new", None, None, 10), ("en", "york", None, None, 10), ("en", "city", None, None, 10),
        ("en", "new", "york", None, 10), ("en", "york", "city", None, 10), ("en", "new", "york", "city", 10)}


def test_bytes_that_are_no_text_stay_as_they_are(spark):
    """The made-up text holds one byte that is not UTF-8."""
    text = (b"caf\xe9 caf\xe9 noir. " * 12).hex()
    docs = spark.range(1).select(phrases.F.expr(f"CAST(unhex('{text}') AS string) AS text"), phrases.F.lit("fr").alias("lang"))
    found = phrases.mine_phrases(docs).selectExpr("hex(CAST(phrase AS binary)) AS phrase", "a", "l", "r")
    assert [tuple(row) for row in found.collect()] == [(b"caf\xe9 caf\xe9 noir".hex().upper(), 12, 24, 12)]


def test_scores_beyond_64_bits(spark):
    row = spark.sql("SELECT 90000000001L a, 90000000007L l, 90000000011L r").select(
        phrases._score(*map(phrases.F.col, "alr")).alias("score")).first()
    assert row.score == 10**6 * 90000000001**2 // (90000000007 * 90000000011)
