"""Quality rules on repetition: how much of a text sits inside repeated n-grams and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
# Largest accepted share of word characters inside n-grams that repeat an earlier one, by n-gram length.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Largest accepted share of word characters on lines that repeat an earlier line.
LINE_LIMIT = 0.20
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5

SCHEMA = ("doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, ngram_coverage double, line_coverage double, base_failed boolean, kept boolean")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread small integers over 64 bits, so that rolling sums of them rarely collide."""
    x = (x + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _cover(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Mask of the n words that lie in a window of ``size`` words at one of ``starts``."""
    edges = np.zeros(n + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return np.cumsum(edges[:n]) > 0


def _windows(codes: np.ndarray, size: int) -> np.ndarray:
    """Rolling polynomial hash of every window of ``size`` words."""
    n = len(codes) - size + 1
    out = np.zeros(max(0, n), dtype=np.uint64)
    for j in range(size if n > 0 else 0):
        out = out * np.uint64(0x100000001B3) + codes[j:j + n]
    return out


def measure(text: bytes, limits: dict[int, float], line_limit: float) -> tuple:
    """All measures and both verdicts of one UTF-8 text, in the order of ``SCHEMA`` after doc_id."""
    words = text.split()
    n = len(words)
    packed = b"".join(words)
    word_chars = len(packed.decode("utf-8", "replace"))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))

    seen, dup_lines, dup_line_bytes = set(), 0, 0
    for line in text.split(b"\n"):
        size = len(b"".join(line.split()))
        if size:
            if line in seen:
                dup_lines += 1
                dup_line_bytes += size
            seen.add(line)

    repeat_words, worst, over = 0, 0.0, False
    if n > WINDOW:
        ids: dict[bytes, int] = {}
        codes = _mix(np.fromiter((ids.setdefault(w, len(ids)) for w in words), dtype=np.uint64, count=n))
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=n)
        for length in sorted({WINDOW, *limits}):
            _, first, inverse, counts = np.unique(_windows(codes, length), return_index=True,
                                                  return_inverse=True, return_counts=True)
            repeated = np.flatnonzero(counts[inverse] > 1)
            if length == WINDOW:
                repeat_words = int(_cover(repeated, WINDOW, n).sum())
            if not len(repeated):
                break  # longer n-grams repeat only where shorter ones do
            if length in limits:
                later = repeated[first[inverse[repeated]] != repeated]
                share = float(sizes[_cover(later, length, n)].sum() / len(packed))
                worst, over = max(worst, share), over or share > limits[length]
    line_share = dup_line_bytes / len(packed) if packed else 0.0
    base_failed = n < MIN_WORDS or 100 * repeat_words > MAX_REPEAT_PERCENT * n
    kept = not (base_failed or over or line_share > line_limit)
    return n, word_chars, n_symbols, dup_lines, repeat_words, worst, line_share, base_failed, kept


def repetition_rules(docs: DataFrame, limits: dict[int, float] | None = None,
                     line_limit: float = LINE_LIMIT) -> DataFrame:
    """Measures of repetition and the resulting verdict for every row of ``docs`` (doc_id, text).

    Words are runs without ASCII white space.  ``n_repeat_words`` counts words in five-word
    windows found twice or more.  ``ngram_coverage`` is the largest share of word characters
    inside n-grams that repeat an earlier one, over the lengths in ``limits``, and
    ``line_coverage`` the share on repeated lines.  ``base_failed`` marks texts of fewer than
    ten words or with over a fifth of their words in repeated windows; ``kept`` also asks
    that every coverage is within its limit.

    Null and empty texts have no words and fail; repeated rows and null ids are judged like
    any other; other columns are ignored; an empty table gives an empty result.
    """
    limits = dict(NGRAM_LIMITS if limits is None else limits)

    def run(batches):
        for batch in batches:
            rows = [measure(t or b"", limits, line_limit) for t in batch.column(1).to_pylist()]
            if rows:
                yield pa.record_batch([batch.column(0), *map(pa.array, zip(*rows))], names=names)

    names = [part.split()[0] for part in SCHEMA.split(", ")]
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(run, SCHEMA)
