"""The corpus jobs on whole tables, compared with plain Python over the same rows."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from quarry.llm import jobs
from quarry.session import table
from tests.conftest import scale_dir

BLANKS = "\x20\t\n\x0b\x0c\r"
SCALES = ["sf0.001", "odd"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda c: c[0].lower(), text)


def texts(spark, scale):
    return [(r.doc_id, r.text or "") for r in table(spark, scale_dir(scale), "documents").collect()]


def rows(found, *columns):
    return sorted((tuple(r) for r in found.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_common_lines(spark, scale):
    docs, holders = texts(spark, scale), defaultdict(set)
    for doc in set(docs):
        for line in doc[1].split("\n"):
            holders[lower(line.strip(BLANKS))].add(doc)
    want = []
    for doc_id, text in docs:
        lines = text.split("\n")
        kept = [x for x in lines if not (key := lower(x.strip(BLANKS))) or len(holders[key]) < 10]
        want.append((doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept))))
    assert rows(jobs.common_lines_dropped(spark, scale_dir(scale)), "doc_id", "n_lines", "n_dropped", "kept_sha256") == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_secret_spans(spark, scale):
    kinds = {"assign": r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
             "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 12, "access": 18, "hex": 16}
    want = []
    for doc_id, text in texts(spark, scale):
        spans = sorted((m.start(), list(kinds).index(k), m.end(), k) for k, pattern in kinds.items()
                       for m in re.finditer(pattern, text) if len(m[1]) >= least[k])
        counts = Counter(k for *_, k in spans)
        want.append((doc_id, *(counts[k] for k in kinds), sha256(",".join(f"{k}:{a}:{b}" for a, _, b, k in spans))))
    found = jobs.secret_spans(spark, scale_dir(scale))
    assert rows(found, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == sorted(want, key=repr)
    spans = {r.doc_id: r.spans for r in found.collect()}
    for doc_id, text in texts(spark, scale):
        assert all(0 <= int(a) < int(b) <= len(text) for _, a, b in (s.split(":") for s in spans[doc_id].split(",") if s))


@pytest.mark.parametrize("scale", SCALES)
def test_archived_pages(spark, scale):
    pages = [(r.page_id, (r.html or "").encode()) for r in table(spark, scale_dir(scale), "pages").collect()]
    latest: dict[bytes, int] = {}
    for page_id, payload in pages:
        latest[payload] = max(page_id, latest.get(payload, page_id))
    want = [(i, len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), "response" if latest[p] == i else "revisit",
             None if latest[p] == i else latest[p]) for i, p in pages]
    found = jobs.archived_pages(spark, scale_dir(scale))
    assert rows(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == sorted(want, key=repr)


@pytest.mark.parametrize("scale", SCALES)
def test_repetition_report(spark, scale):
    want = []
    for doc_id, text in texts(spark, scale):
        words = re.findall(f"[^{BLANKS}]+", text)
        lines = [x for x in text.split("\n") if x.strip(BLANKS)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        want.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                     len(repeated), len(words) < 10 or 100 * len(repeated) > 20 * len(words)))
    found = jobs.repetition_report(spark, scale_dir(scale))
    assert rows(found, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == sorted(want, key=repr)
    assert found.where("base_failed AND kept").count() == 0


def test_quality_on_held_out_labels(spark):
    base = scale_dir("sf0.01")
    quality = {r.doc_id: r.quality for r in table(spark, base, "labels").collect()}
    found = jobs.quality_scores(spark, base).collect()
    assert len(found) == table(spark, base, "documents").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in found)
    judged = [r.predicted == quality[r.doc_id] for r in found if r.held_out and quality.get(r.doc_id) is not None]
    assert len(judged) > 30 and sum(judged) > 0.9 * len(judged)


def test_language_mix_reaches_its_shares(spark):
    found = jobs.language_mix(spark, scale_dir("sf0.01")).collect()
    use = {lang: sum(r.n_tokens * r.rate * r.shares[lang] for r in found) for lang in jobs.LANGUAGE_TARGETS}
    assert {lang: n / sum(use.values()) for lang, n in use.items()} == pytest.approx(jobs.LANGUAGE_TARGETS, abs=0.001)
    assert sum(use.values()) == pytest.approx(sum(r.n_tokens for r in found))


@pytest.mark.parametrize("scale", SCALES)
def test_new_jobs_return_every_row(spark, scale):
    base = scale_dir(scale)
    articles = jobs.page_articles(spark, base)
    assert rows(articles, "page_id") == rows(table(spark, base, "pages"), "page_id")
    assert articles.where("n_chars <> length(text)").count() == 0 and articles.where("n_chars > 0").count() > 40
    whitened = jobs.whitened_embeddings(spark, base)
    assert whitened.where("identity_error > 0.0001").count() == 0 and whitened.count() % 16 == 0 < whitened.count()
    assert jobs.set_phrases(spark, base).where("rank > 2000 OR a < 10 OR a > l OR a > r").count() == 0
