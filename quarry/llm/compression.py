"""Text quality from compressed sizes.

Two compression dictionaries are built, one from text labelled good and one from text
labelled bad.  A text that shares its wording with one of them compresses better with that
dictionary; the difference of the two sizes, normalised by the text's length, is turned into
a probability by logistic calibration on labelled texts that are not in the dictionaries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL = 6
PIECE = 1024      # texts are compressed in pieces of this many bytes, so all of a text counts alike
SNIPPET = 256     # bytes that one labelled text gives to a dictionary
SOFTENING = 64    # bytes added to a text's length, so that very short texts stay near the base rate


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of both classes and the calibration; small, and the same for all tasks."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self):
        """A function from UTF-8 texts to probabilities of the good class."""
        if not (self.good and self.bad):
            return lambda texts: np.full(len(texts), self.weights[0])
        sizes = _sizes(self.good, self.bad)
        weights = np.array(self.weights)
        return lambda texts: _sigmoid(_features([sizes(t) for t in texts]) @ weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sizes(good: bytes, bad: bytes):
    """A function giving a text's (length, size with the good, size with the bad dictionary)."""

    def compressor(content: bytes) -> zstandard.ZstdCompressor:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(dict_data=words, level=LEVEL, write_checksum=False,
                                        write_content_size=False, write_dict_id=False)

    with_good, with_bad = compressor(good), compressor(bad)

    def sizes(text: bytes) -> tuple[int, int, int]:
        pieces = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
        return len(text), sum(len(with_good.compress(p)) for p in pieces), sum(len(with_bad.compress(p)) for p in pieces)

    return sizes


def _features(sizes: list[tuple[int, int, int]]) -> np.ndarray:
    """Constant, size difference, compressibility and length, the last three relative to length."""
    n, good, bad = np.array(sizes, dtype=float).reshape(-1, 3).T
    return np.stack([np.ones(len(n)), (bad - good) / (n + SOFTENING), good / (n + SOFTENING),
                     n / (n + SOFTENING)], axis=1)


def _calibrate(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton steps; the small penalty keeps separable classes finite."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)),
                               x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _dictionary(texts: list[bytes], shared: set[bytes]) -> bytes:
    """One snippet per text, taken at varying places, without lines that both classes use."""
    snippets = []
    for k, text in enumerate(texts):
        own = b"\n".join(line for line in text.split(b"\n") if line not in shared)
        at = (k * 7919) % max(1, len(own) - SNIPPET + 1)
        snippets.append(own[at:at + SNIPPET])
    return b"\n".join(snippets)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 3000, text_bytes: int = 32_768) -> QualityModel:
    """Fit a model on ``docs`` (doc_id, text) whose ``labels`` (doc_id, quality) are 0 or 1.

    ``per_class`` bounds the sample: that many labelled documents of each class, chosen by a
    hash of doc_id over the whole label table.  A longer text than ``text_bytes`` gives a part of
    that size, from a place that its doc_id decides.  A third of the sample fills the
    dictionaries and the rest calibrates.  Labels other than 0 and 1 and null ids are ignored, and a document
    labelled twice counts with its smaller label.  Without usable texts of both classes every
    text scores the share of good labels (0.5 without labels).
    """
    known = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
             .where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality")))
    shares = {r["quality"]: r["count"] for r in known.groupBy("quality").count().collect()}
    picked = None
    for label in (0, 1):
        part = known.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    places = F.greatest(F.lit(1), F.length("text") - text_bytes + 1)
    part = F.substring("text", (1 + F.pmod(F.xxhash64("doc_id"), places)).cast("int"), F.lit(text_bytes))
    # At most 2 * per_class ids: safe to broadcast.
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(picked), "doc_id").where("text IS NOT NULL AND length(text) > 0")
            .select("quality", part.alias("text"), F.xxhash64("doc_id").alias("place")).collect())
    rows.sort(key=lambda r: (r["place"], bytes(r["text"])))
    by_class = {c: [bytes(r["text"]) for r in rows if r["quality"] == c] for c in (0, 1)}
    total = sum(shares.values())
    if min(map(len, by_class.values())) < 3:
        return QualityModel(b"", b"", (shares.get(1, 0) / total if total else 0.5,))
    cut = {c: len(texts) // 3 for c, texts in by_class.items()}
    lines = [{line for text in by_class[c] for line in text.split(b"\n")} for c in (0, 1)]
    shared = (lines[0] & lines[1]) - {b""}
    bad, good = (_dictionary(by_class[c][:cut[c]], shared) for c in (0, 1))
    if not (good and bad):
        return QualityModel(b"", b"", (shares.get(1, 0) / total,))
    sizes = _sizes(good, bad)
    x = _features([sizes(t) for c in (0, 1) for t in by_class[c][cut[c]:]])
    y = np.repeat([0.0, 1.0], [len(by_class[c]) - cut[c] for c in (0, 1)])
    weights = _calibrate(x, y)
    # The sample is balanced by class; the labels' own odds make the scores probabilities.
    sampled = (len(by_class[1]) - cut[1]) / (len(by_class[0]) - cut[0])
    weights[0] += np.log(shares[1] / shares[0] / sampled)
    return QualityModel(good, bad, tuple(weights.tolist()))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good, replacing a column of that name.

    Whole texts are scored, and nothing but the text is looked at.  Null and empty texts get
    a score too, that of a text without evidence.  Rows and other columns are unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries under 1 MB each
    loaded: list = []

    @F.pandas_udf("double")
    def probability(text):
        if not loaded:
            loaded.append(shared.value.scorer())
        return pd.Series(loaded[0]([t or b"" for t in text]))

    return docs.withColumn("score", probability(F.col("text").cast("binary")))
