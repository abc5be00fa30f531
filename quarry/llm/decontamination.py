"""Search for benchmark passages inside documents, tolerating small edits.

If a passage of m characters occurs with at most k edits, at least m + 1 - q - k * q of its
q-grams survive, and they all lie within k + 1 neighbouring diagonals of the passage-by-text
grid.  So the search counts shared q-grams per passage in diagonal bands of 2 * (k + 1)
diagonals that overlap by half, keeps the bands that reach the bound, and verifies only those
by an alignment confined to the band.  Q-grams have eight characters, and fewer for passages so
short that no q-gram of eight might survive.

Q-grams that very many places of the benchmark share, such as runs of blanks, say little and cost
most.  A passage does without its own if they are few: its bound then falls by their number, so no
occurrence is lost.  Shared q-grams are counted in slices of the text, so that memory stays bounded
for texts and passages that repeat a few characters over and over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
ERROR_RATE = 0.1
BLOCK_CHARS = 2_000_000
FILTER_BITS = 20
COMMON = 64             # places in a block of the benchmark from which on a q-gram is common
SLICE_HITS = 2_000_000  # pairs of equal q-grams held at a time
SCHEMA = "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint"


def characters(text: str) -> np.ndarray:
    """Lower-cased characters as code points, white space and control characters as blanks.

    One element per character of ``text``, so positions are those of the text itself.
    """
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower()[0] for c in text)
    codes = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.where(codes <= 32, np.uint32(32), codes)


def _grams(codes: np.ndarray, q: int) -> np.ndarray:
    """All q-grams of up to eight characters, each packed into 64 bits; distinct q-grams rarely share a value, and
    sharing one only costs a needless verification."""
    folded = (codes ^ (codes >> np.uint32(8))).astype(np.uint8)
    padded = np.append(folded, np.zeros(Q - q, dtype=np.uint8))
    grams = np.lib.stride_tricks.sliding_window_view(padded, Q).copy().view("<u8").ravel()
    return grams & np.uint64((1 << 8 * q) - 1) if q < Q else grams


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


def align(item: np.ndarray, text: np.ndarray, first: int, last: int) -> tuple[int, int, int]:
    """(edits, start, end) of the best alignment of ``item`` within diagonals first..last of ``text``.

    A diagonal is text position minus item position; cells outside ``text`` are closed.  Every
    cost carries the diagonal where its alignment began in its lowest digits, so among equal
    costs the latest start wins.
    """
    steps = np.arange(last - first + 1)
    edit = len(steps)
    closed = edit * (len(item) + len(text) + 1)
    padded = np.full(edit + len(item), 0xFFFFFFFF, dtype=np.uint32)
    low, high = max(0, first), min(len(text), first + len(padded))
    padded[low - first:max(low, high) - first] = text[low:high]
    cost = np.where((steps + first >= 0) & (steps + first <= len(text)), edit - 1 - steps, closed)
    for i, char in enumerate(item):
        step = cost + edit * (padded[i:i + edit] != char)
        step[:-1] = np.minimum(step[:-1], cost[1:] + edit)
        column = steps + (first + i + 1)
        step[(column < 0) | (column > len(text))] = closed
        cost = np.minimum.accumulate(step - steps * edit) + steps * edit
    best = int(np.argmin(cost))
    edits, began = divmod(int(cost[best]), edit)
    return edits, first + edit - 1 - began, first + best + len(item)


@dataclass(frozen=True)
class PassageIndex:
    """The q-grams of one block of benchmark passages."""

    ids: list[int]
    items: list[np.ndarray]
    grams: np.ndarray       # sorted
    owner: np.ndarray       # passage of each q-gram
    place: np.ndarray       # its position in the passage
    present: np.ndarray     # quick filter over hashed q-grams
    budget: np.ndarray      # edits allowed for each passage
    needed: np.ndarray      # q-grams that survive that many edits
    longest: int            # characters of the longest passage
    lengths: list[int]      # of the q-grams in use

    @staticmethod
    def of(passages: list[tuple[int, str]], error_rate: float) -> PassageIndex:
        items = [characters(text) for _, text in passages]
        sizes = np.array([len(x) for x in items])
        budget = (error_rate * sizes).astype(int)
        q = np.minimum(Q, sizes // (budget + 1))  # at least one q-gram survives all edits
        grams = np.concatenate([_grams(x, n) for x, n in zip(items, q.tolist())])
        owner = np.repeat(np.arange(len(items)), sizes - q + 1)
        place = np.concatenate([np.arange(n) for n in sizes - q + 1])
        needed = sizes + 1 - q - budget * q
        _, which, times = np.unique(grams, return_inverse=True, return_counts=True)
        common = times[which] > COMMON
        left_out = np.bincount(owner[common], minlength=len(items))
        left_out[2 * left_out > needed] = 0
        used = ~(common & (left_out[owner] > 0))
        grams, owner, place, needed = grams[used], owner[used], place[used], needed - left_out
        order = np.argsort(grams, kind="stable")
        present = np.zeros(1 << FILTER_BITS, dtype=bool)
        present[_slot(grams)] = True
        return PassageIndex([i for i, _ in passages], items, grams[order], owner[order], place[order],
                            present, budget, needed, int(sizes.max()), np.unique(q).tolist())

    def bands(self, text: np.ndarray) -> list[tuple[int, int, int]]:
        """(passage, first diagonal, last diagonal) of every region with enough shared q-grams."""
        places, known = [np.zeros(0, dtype=int)], [np.zeros(0, dtype=np.uint64)]
        for q in self.lengths:
            if len(text) >= q:
                grams = _grams(text, q)
                places.append(np.flatnonzero(self.present[_slot(grams)]))
                known.append(grams[places[-1]])
        at, grams = np.concatenate(places), np.concatenate(known)
        low = np.searchsorted(self.grams, grams, "left")
        count = np.searchsorted(self.grams, grams, "right") - low
        if count.sum() < self.needed.min():
            return []
        if len(self.lengths) > 1:
            order = np.argsort(at, kind="stable")
            at, low, count = at[order], low[order], count[order]
        # Diagonals are shifted to start at 0 for the latest possible q-gram of any passage.
        shift = self.longest
        most = len(text) + shift + 2
        sums = np.cumsum(count)
        cuts = np.searchsorted(sums, np.arange(SLICE_HITS, sums[-1], SLICE_HITS)).tolist()
        open_keys, open_total, done = np.zeros(0, dtype=int), np.zeros(0, dtype=int), []
        for start, end in zip([0, *cuts], [*cuts, len(at)]):
            if start == end:
                continue
            here, first = count[start:end], low[start:end]
            hits = np.repeat(first - np.cumsum(here) + here, here) + np.arange(here.sum())
            owner = self.owner[hits]
            band = (np.repeat(at[start:end], here) - self.place[hits] + shift) // (self.budget[owner] + 1)
            # A hit counts for its band and for the left overlap of the next.
            keys, total = np.unique(np.concatenate([owner * most + band + 1, owner * most + band]), return_counts=True)
            if len(open_keys):
                keys, which = np.unique(np.concatenate([open_keys, keys]), return_inverse=True)
                total = np.bincount(which, np.concatenate([open_total, total])).astype(int)
            # Later q-grams of the text can't reach bands that end this far to the left.
            item = keys // most
            past = (keys % most + 1) * (self.budget[item] + 1) < (at[end] if end < len(at) else len(text) + most)
            done.append(keys[past & (total >= self.needed[item])])
            open_keys, open_total = keys[~past], total[~past]
        found = np.unique(np.concatenate([*done, open_keys[open_total >= self.needed[open_keys // most]]]))
        regions: list[tuple[int, int, int]] = []
        for key in found.tolist():
            item, number = divmod(key, most)
            size = int(self.budget[item]) + 1
            first = (number - 1) * size - shift
            if regions and regions[-1][0] == item and regions[-1][2] >= first - 1:
                regions[-1] = (item, regions[-1][1], first + 2 * size - 1)
            else:
                regions.append((item, first, first + 2 * size - 1))
        return regions

    def matches(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, start, end, edits) of the best occurrence in every region that holds one."""
        codes = characters(text)
        for item, first, last in self.bands(codes):
            edits, start, end = align(self.items[item], codes, first, last)
            if edits <= self.budget[item]:
                yield self.ids[item], start, end, edits


def passage_blocks(benchmark: DataFrame, error_rate: float = ERROR_RATE,
                   block_chars: int = BLOCK_CHARS, min_chars: int = Q) -> Iterator[PassageIndex]:
    """Indexes over ``benchmark`` (item_id, text), each of about ``block_chars`` characters.

    Passages arrive block by block, so the whole benchmark is never held at once.  Passages
    of fewer than ``min_chars`` characters (or null) cannot be told from chance and are not searched.
    """
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where(F.length("text") >= max(min_chars, 1)).toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= block_chars:
            yield PassageIndex.of(block, error_rate)
            block, size = [], 0
    if block:
        yield PassageIndex.of(block, error_rate)


def find_passages(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """(doc_id, item_id, start, end, edits) for benchmark passages found in ``docs``.

    ``start`` and ``end`` are character positions in the document's text; ``edits`` counts
    inserted, deleted and replaced characters, at most ``error_rate`` of the passage, ignoring
    letter case and kinds of white space.  Each block of passages is sent to the documents and
    searched in one pass over them, so documents are never shuffled.

    Null and empty texts hold nothing.  Equal documents and equal passages are all reported.
    Other columns are ignored.  Without passages or documents the result is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text"))
    found = spark.createDataFrame([], SCHEMA)
    for block in passage_blocks(benchmark, error_rate):
        shared = spark.sparkContext.broadcast(block)  # bounded by the block size

        def run(batches, shared=shared):
            for batch in batches:
                rows = [(doc_id, *match) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)) if text
                        for match in shared.value.matches(text)]
                if rows:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)],
                                          names=["doc_id", "item_id", "start", "end", "edits"])

        found = found.unionByName(texts.mapInArrow(run, SCHEMA))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage; all columns are kept."""
    for block in passage_blocks(benchmark, error_rate):
        docs = docs.where(_free_of(docs.sparkSession.sparkContext.broadcast(block))("text"))
    return docs


def _free_of(shared):
    """A Spark function telling whether a text holds none of the passages of a broadcast block."""

    @F.pandas_udf("boolean")
    def free(text: pd.Series) -> pd.Series:
        return pd.Series([not t or next(shared.value.matches(t), None) is None for t in text], dtype=bool)

    return free
