"""Search for credentials in texts: fixed patterns, widened by a small character network.

The patterns find credentials of known shape.  A convolutional network over characters then
judges every other token that could be a credential, together with its surroundings; it
learns from labelled findings, and its threshold is the strictest one that still finds the
wanted share of labelled credentials it was not trained on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kind, pattern, group whose length counts, least length of that group.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
KINDS = [kind for kind, *_ in PATTERNS] + ["learned"]
NAMES = ("passw", "secret", "token", "api")  # one of them is in every name of an assigned credential
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
NOT_ASCII = re.compile(r"[^\x00-\x7f]")

BEFORE, INSIDE, AFTER = 20, 32, 12
WIDTH, FILTERS = 5, 16
WINDOW = BEFORE + INSIDE + AFTER
STEP = INSIDE // 4
LEAST = 12  # findings of each class, to learn anything


def _classes() -> bytes:
    """Character classes by code: 1 anything else, then digits by value, letters by position
    and case, and each ASCII mark and blank by itself.  Class 0 is for places outside the text."""
    table = np.ones(256, dtype=np.uint8)
    for n, code in enumerate(range(32, 127)):
        table[code] = 2 + n
    table[[9, 10, 13]] = 2
    return table.tobytes()


CLASSES = _classes()
N_CLASSES = max(CLASSES) + 1


def credential_runs(text: str) -> list[tuple[int, int]]:
    """(start, end) of every run of 12 or more credential characters, ordinary words included."""
    return [m.span() for m in CANDIDATE.finditer(text)]


def pattern_spans(text: str, runs: list[tuple[int, int]] | None = None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all pattern matches: leftmost and not overlapping within a kind,
    and dropped when their measured part is too short.  ``runs`` are the text's credential runs, if known."""
    spans = []
    lower, runs = text.lower(), credential_runs(text) if runs is None else runs
    for kind, pattern, group, least in PATTERNS:
        # Names are rare, and the other kinds lie within runs of credential characters.
        places = [(0, len(text))] if kind == "assign" and any(n in lower for n in NAMES) else runs if kind != "assign" else []
        for place in places:
            spans += [(*m.span(), kind) for m in pattern.finditer(text, *place) if len(m[group]) >= least]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def candidates(text: str, known: list[tuple[int, int, str]],
               runs: list[tuple[int, int]] | None = None) -> Iterator[tuple[int, int, bool]]:
    """(start, end, touches one of the ``known`` spans) of every credential run.

    ``known`` is sorted by start; ``runs`` are the text's credential runs, if known."""
    at, reach = 0, 0  # spans that start before the candidate's end, and the furthest of their ends
    for start, end in credential_runs(text) if runs is None else runs:
        while at < len(known) and known[at][0] < end:
            reach = max(reach, known[at][1])
            at += 1
        yield start, end, reach > start


def parts(start: int, end: int) -> list[tuple[int, int]]:
    """(start, end) of pieces of up to 32 characters along a candidate, each at most 8 after the one before."""
    last = max(start, end - INSIDE)
    return [(at, min(end, at + INSIDE)) for at in (*range(start, last, STEP), last)]


def window(text: str, start: int, end: int) -> np.ndarray:
    """Character classes around a part of a candidate: 20 before it, its first 32, and 12 after it."""
    before, inside, after = (
        (piece if piece.isascii() else NOT_ASCII.sub("\x7f", piece)).encode("ascii").translate(CLASSES)
        for piece in (text[max(0, start - BEFORE):start], text[start:min(end, start + INSIDE)], text[end:end + AFTER]))
    return np.frombuffer(before.rjust(BEFORE, b"\0") + inside.ljust(INSIDE, b"\0") + after.ljust(AFTER, b"\0"), np.uint8)


@dataclass
class CharacterNetwork:
    """One convolution over character classes, the maximum over places, and a logistic layer."""

    filters: np.ndarray   # (WIDTH, N_CLASSES, FILTERS)
    bias: np.ndarray      # (FILTERS,)
    output: np.ndarray    # (FILTERS + 1,)
    calibration: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """(window, place, filter): what each filter makes of each place."""
        places = WINDOW - WIDTH + 1
        total = np.take(self.filters[0], windows[:, :places], axis=0)
        for k in range(1, WIDTH):
            total += np.take(self.filters[k], windows[:, k:k + places], axis=0)
        return total

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        response = self._responses(windows)
        best = response.argmax(1)
        return np.take_along_axis(response, best[:, None], 1)[:, 0] + self.bias, best

    def logits(self, windows: np.ndarray) -> np.ndarray:
        parts = [np.maximum(self._responses(windows[i:i + 256]).max(1) + self.bias, 0) @ self.output[:-1] + self.output[-1]
                 for i in range(0, len(windows), 256)]  # few enough at a time for the processor's cache
        return np.concatenate(parts) if parts else np.zeros(0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return self.probability(self.logits(windows))

    def probability(self, logits: np.ndarray) -> np.ndarray:
        slope, shift = self.calibration
        return 1 / (1 + np.exp(-np.clip(slope * logits + shift, -30, 30)))

    def fit(self, windows: np.ndarray, labels: np.ndarray, rng: np.random.Generator, epochs: int = 12,
            rate: float = 0.01) -> None:
        """Minimise the logistic loss by mini-batch steps with per-weight step sizes (Adam)."""
        weights = [self.filters, self.bias, self.output]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for batch in np.array_split(order, max(1, len(order) // 64)):
                x, y = windows[batch], labels[batch]
                pooled, best = self._pooled(x)
                hidden = np.maximum(pooled, 0)
                error = (1 / (1 + np.exp(-np.clip(hidden @ self.output[:-1] + self.output[-1], -30, 30))) - y) / len(x)
                back = error[:, None] * self.output[:-1] * (pooled > 0)
                slopes = [np.zeros_like(self.filters), back.sum(0), np.append(error @ hidden, error.sum())]
                for k in range(WIDTH):
                    np.add.at(slopes[0][k], (x[np.arange(len(x))[:, None], best + k], np.arange(FILTERS)), back)
                step += 1
                for w, g, (mean, square) in zip(weights, slopes, moments):
                    mean += 0.1 * (g - mean)
                    square += 0.001 * (g * g - square)
                    w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray | float = 1.0) -> tuple[float, float]:
    """Slope and shift that turn logits, each seen ``n`` times, into probabilities (Newton steps,
    lightly penalised).

    A step is halved until it lowers the loss, as full steps run away when one class is rare.
    """
    design, w = np.stack([x, np.ones(len(x))], 1), np.array([1.0, 0.0])

    def loss(w: np.ndarray) -> float:
        return (n * np.logaddexp(0, design @ w)).sum() - (n * y) @ design @ w + 0.005 * ((w - [1.0, 0.0]) ** 2).sum()

    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve((design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2),
                               design.T @ (n * (y - p)) - 0.01 * (w - [1.0, 0.0]))
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w + step
    return float(w[0]), float(w[1])


def _inside_a_run(secret: np.ndarray, plain: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The credential of one window as it looks somewhere in a longer run of ordinary characters."""
    key, run = (w[BEFORE:BEFORE + INSIDE] for w in (secret, plain))
    key, run = key[key > 0], run[run > 0]
    ahead = BEFORE + rng.integers(0, max(STEP, INSIDE - len(key) + 1))
    return np.concatenate([np.resize(run, ahead), key, np.resize(run, WINDOW)])[:WINDOW]


def _late(keys: np.ndarray, others: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    return np.stack([_inside_a_run(key, others[rng.integers(len(others))], rng) for key in keys])


def _lesson(secret: np.ndarray, plain: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Windows to learn from, and their labels.

    Each credential is also shown in the surroundings of an ordinary token, so that its own
    characters decide, and inside a longer run, where it has to be found as well.
    """
    moved = plain[rng.integers(0, len(plain), len(secret))].copy()
    moved[:, BEFORE:BEFORE + INSIDE] = secret[:, BEFORE:BEFORE + INSIDE]
    shown = np.concatenate([secret, moved, _late(secret, plain, rng), plain])
    return shown, np.repeat([1.0, 0.0], [3 * len(secret), len(plain)])


def _untrained(rng: np.random.Generator) -> CharacterNetwork:
    return CharacterNetwork(rng.normal(0, 0.1, (WIDTH, N_CLASSES, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.3, FILTERS + 1))


def _windows(found: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(found), dtype=np.uint8).reshape(-1, WINDOW)


def train(findings: list[tuple[bytes, int]], least_recall: float = 0.95, seed: int = 7) -> CharacterNetwork | None:
    """Fit, calibrate and set the threshold on labelled findings (window bytes, 0 or 1).

    A third of the findings is kept from training; on it the logits are calibrated and the
    threshold is the highest probability that still finds ``least_recall`` of the credentials,
    however low that is.  None with fewer than 12 of a class.
    """
    findings = sorted(set(findings))
    rng = np.random.default_rng(seed)
    rng.shuffle(findings)
    x, y = _windows([w for w, _ in findings]), np.array([label for _, label in findings], dtype=float)
    if min((y == 1).sum(), (y == 0).sum()) < LEAST:
        return None
    held = np.zeros(len(y), dtype=bool)
    for label in (0, 1):
        held[np.flatnonzero(y == label)[::3]] = True
    lesson = _lesson(x[~held & (y == 1)], x[~held & (y == 0)], rng)
    network = _untrained(rng)
    network.fit(*lesson, rng)
    secret, plain = x[held & (y == 1)], x[held & (y == 0)]
    inside = _late(secret, plain, rng)
    network.calibration = _logistic(network.logits(np.concatenate([secret, inside, plain])),
                                    np.repeat([1.0, 0.0], [2 * len(secret), len(plain)]))
    found = [np.sort(network.probabilities(form)) for form in (secret, inside)]
    network.threshold = min(float(odds[int((1 - least_recall) * len(odds))]) for odds in found)
    return network


def train_on_all(findings: DataFrame, least_recall: float = 0.95, seed: int = 7, share: int = 50_000,
                 passes: int = 3) -> CharacterNetwork | None:
    """:func:`train` for any number of distinct findings (window, label).

    Findings beyond one ``share`` are dealt out by a hash.  In every pass each share trains the
    network in a task of its own, and the weights are averaged.  A rare class goes to several
    shares, so that none lacks it.  Calibration and threshold come from the kept third of all
    findings, whose logits are counted by thousandths.
    """
    sizes = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
    if sum(sizes.values()) <= share or min(sizes.get(0, 0), sizes.get(1, 0)) < LEAST:
        return train([(bytes(w), label) for w, label in findings.collect()], least_recall, seed) if len(sizes) == 2 else None
    shares = -(-sum(sizes.values()) // share)
    copies = {label: min(shares, -(-4 * LEAST * shares // n)) for label, n in sizes.items()}
    times = F.when(F.col("label") == 1, copies[1]).otherwise(copies[0])
    dealt = (findings.withColumn("copy", F.explode(F.sequence(F.lit(0), times - 1)))
             .select("window", "label", F.pmod(F.xxhash64("window") + F.col("copy"), F.lit(shares)).alias("share"),
                     (F.pmod(F.crc32("window"), F.lit(3)) == 0).alias("held"))
             .repartition(shares, "share").persist())

    def of_class(rows, label, held):
        return _windows(rows["window"][(rows["label"] == label) & (rows["held"] == held)].sort_values().tolist())

    network = _untrained(np.random.default_rng(seed))
    try:
        for turn in range(passes):
            def learn(key, rows):
                rng, own = np.random.default_rng([seed, turn, key[0]]), deepcopy(network)
                own.fit(*_lesson(of_class(rows, 1, False), of_class(rows, 0, False), rng), rng, epochs=1)
                return pd.DataFrame({"filters": [own.filters.ravel()], "bias": [own.bias], "output": [own.output]})

            # A few thousand weights for each share.
            learned = dealt.groupBy("share").applyInPandas(
                learn, "filters array<double>, bias array<double>, output array<double>").toPandas()
            filters, bias, output = (np.mean(np.sort(np.stack(learned[c]), axis=0), axis=0) for c in learned)
            network = CharacterNetwork(filters.reshape(WIDTH, N_CLASSES, FILTERS), bias, output)

        def judge(key, rows):
            secret, plain = of_class(rows, 1, True), of_class(rows, 0, True)
            forms = {"secret": secret, "plain": plain}
            if len(secret) and len(plain):
                forms["inside"] = _late(secret, plain, np.random.default_rng([seed, passes, key[0]]))
            return pd.concat([pd.DataFrame({"form": form, "logit": np.floor(network.logits(x) * 1000) / 1000}) for form, x in forms.items()])

        odds = (dealt.groupBy("share").applyInPandas(judge, "form string, logit double")
                .groupBy("form", "logit").count().orderBy("form", "logit").toPandas())
    finally:
        dealt.unpersist()
    plain = odds["form"] == "plain"
    network.calibration = _logistic(odds["logit"].to_numpy(), 1.0 - plain.to_numpy(),
                                    (odds["count"] / np.where(plain, copies[0], copies[1])).to_numpy())
    # The logit below which the share of credentials that may be missed lies, in each form.
    reached = [form["logit"].to_numpy()[np.searchsorted(form["count"].cumsum(), int((1 - least_recall) * form["count"].sum()), "right")]
               for _, form in odds[~plain].groupby("form")]
    network.threshold = float(network.probability(min(reached)))
    return network


def _labelled_windows(text: str) -> Iterator[tuple[bytes, int]]:
    """(window, label) of every part of ordinary candidates, and of the part of each known
    credential that shows most of it."""
    runs = credential_runs(text)
    spans = pattern_spans(text, runs)
    matched = bytearray(len(text))
    for start, end, _ in spans:
        matched[start:end] = b"\1" * (end - start)
    for start, end, known in candidates(text, spans, runs):
        shown = parts(start, end)
        if known:
            shown = [max(shown, key=lambda part: matched.count(1, *part))]
        for part in shown:
            yield window(text, *part).tobytes(), int(known)


def labelled_findings(docs: DataFrame) -> DataFrame:
    """Distinct findings (window, label) of all documents to learn from: pattern matches as
    credentials (1), all other candidates as ordinary (0)."""

    def run(batches):
        for batch in batches:
            rows = {found for text in batch.column(0).to_pylist() for found in _labelled_windows(text or "")}
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["window", "label"])

    return docs.select("text").mapInArrow(run, "window binary, label bigint").distinct()


def find_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """(doc_id, spans) for every row of ``docs`` (doc_id, text).

    ``spans`` is an array of (start, end, kind) in code points, end exclusive, by start and
    then by kind.  All pattern matches are in it; candidates that touch none of them are
    added as ``learned`` when the network's probability for any of their parts reaches its
    threshold.  Null and empty texts have no spans; repeated rows and null ids are scanned like any other; other columns
    are ignored; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)  # a few thousand weights

    def run(batches):
        model = shared.value
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            found = []

            def unmatched():
                """(row, start, end, window) for every part of the candidates that touch no match; fills ``found``."""
                for row, text in enumerate(texts):
                    runs = credential_runs(text)
                    found.append(pattern_spans(text, runs))
                    for a, b, known in candidates(text, found[row], runs):
                        if not known:
                            yield from ((row, a, b, window(text, *part)) for part in parts(a, b))

            if model is None:
                found = [pattern_spans(text) for text in texts]
            else:
                accepted = set()
                for some in batched(unmatched(), 4096):  # a long text has many parts
                    reached = model.probabilities(np.stack([w for *_, w in some])) >= model.threshold
                    accepted.update((row, a, b) for (row, a, b, _), ok in zip(some, reached) if ok)
                for row, a, b in accepted:
                    found[row].append((a, b, "learned"))
            spans = [[{"start": a, "end": b, "kind": kind} for a, b, kind in
                      sorted(s, key=lambda x: (x[0], KINDS.index(x[2])))] for s in found]
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(
        run, "doc_id bigint, spans array<struct<start:int,end:int,kind:string>>")
