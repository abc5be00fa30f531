"""Removal of long byte strings that also occur earlier in a corpus.

Windows of ``length`` bytes are compared in three steps:

1. Every window has an anchor, its short string with the smallest hash, so equal windows have
   equal anchors.  Neighbouring windows mostly share one and form a run.
2. Runs with the same anchor are compared as a whole.  A run equal to an earlier one repeats
   entirely; a run whose anchor occurs nowhere else repeats nowhere.
3. What is left are runs that are equal only in part, at the edges of repeated passages.
   Their Burrows-Wheeler transforms are merged by refining the interleave of their suffixes
   two bytes per round; places that no round tells apart form the repeated intervals.

An anchor can stand in a large share of all documents, each time in other surroundings.  The
windows of such a crowded anchor are compared one by one instead, by 128-bit hashes, so they
spread over many tasks and none of them is held in memory.

Texts are only moved to meet the places found in them, and are compressed on the way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import work_dir

RUNS = "anchor bigint, content bigint, doc_id bigint, start int, windows int"
PIECES = "anchor bigint, doc_id bigint, start int, piece binary, single boolean"
PLACES = "doc_id bigint, start int, windows int"
CLEANED = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
BATCH_BYTES = 1 << 16  # small enough for the merge to stay in a processor's cache
CROWDED = 20_000  # runs of one anchor beyond which its windows are compared one by one
SEED = np.uint64(0x9E3779B97F4A7C15)
PLACE_BITS = 32  # of a place within a text, more than Spark's texts can need


def _spread(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _rolling(codes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all windows of ``size`` bytes, from hashes of windows half as long."""
    out, have = _spread((codes.astype(np.uint64) + np.uint64(1)) * SEED), 1
    while have < size:
        step = min(have, size - have)
        out = _spread(out[:len(out) - step] * SEED + out[step:])
        have += step
    return out


def anchors(text: bytes, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first window, number of windows) of the runs of windows sharing an anchor.

    The anchor of a window of ``length`` bytes is its ``gram``-byte string with the smallest
    hash, the leftmost of equal ones, so equal windows have equal anchors at equal places.
    """
    codes = np.frombuffer(text, dtype=np.uint8)
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = _rolling(codes, gram)
    span = length - gram + 1
    # Hash in the upper bits, place in the lower ones: the minimum is the leftmost smallest hash.
    least = (hashes & ~np.uint64((1 << PLACE_BITS) - 1)) | np.arange(len(hashes), dtype=np.uint64)
    have = 1
    while have < span:
        step = min(have, span - have)
        least = np.minimum(least[:len(least) - step], least[step:])
        have += step
    place = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    return hashes[place[starts]], starts, np.diff(starts, append=n)


def refine_interleave(text: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes, interval) of the merged transforms of the strings that ``text`` concatenates.

    Suffixes come sorted by their first ``length`` bytes (an even number; each string is read
    as a ring), and suffixes with equal beginnings share an interval number.  One round puts
    the current order through the stable sort by the two bytes before each suffix, which
    sorts the suffixes two bytes further to the left, and splits intervals that differ there.
    A suffix alone in its interval repeats nothing, nor does any that continues into it, so it
    is dropped: what comes back are the repeated intervals.
    """
    kind = np.int32 if len(text) < 1 << 31 else np.int64
    ends = np.cumsum(sizes)
    at = np.arange(len(text), dtype=kind)
    one = at - kind(1)
    one[ends - sizes] = ends - 1
    two = one[one]
    before = (text[two].astype(np.uint16) << np.uint16(8)) | text[one]
    order, interval = at, np.zeros(len(text), dtype=kind)
    for _ in range(length // 2):
        pair = before[order]
        move = np.argsort(pair, kind="stable")
        pair, interval, order = pair[move], interval[move], two[order[move]]
        new = np.ones(len(order) + 1, dtype=bool)
        new[1:-1] = (pair[1:] != pair[:-1]) | (interval[1:] != interval[:-1])
        shared = ~(new[:-1] & new[1:])
        order, interval = order[shared], np.cumsum(new[:-1], dtype=kind)[shared]
    return order, interval


def repeated_places(pieces: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(piece, first window, number of windows) of the windows that also start earlier.

    Earlier means in an earlier piece; ``pieces`` are in corpus order.
    """
    sizes = np.array([len(p) for p in pieces])
    order, interval = refine_interleave(np.frombuffer(b"".join(pieces), dtype=np.uint8), sizes, length)
    begins = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(pieces)), sizes)
    whole = order - begins[owner[order]] <= sizes[owner[order]] - length  # windows, not rings
    order, interval = order[whole], interval[whole]
    if not len(order):
        return []
    heads = np.flatnonzero(np.diff(interval, prepend=-1))
    first = np.repeat(np.minimum.reduceat(order, heads), np.diff(heads, append=len(order)))
    repeats = np.sort(order[order != first])
    cuts = np.flatnonzero((np.diff(repeats, prepend=-2) != 1) | (np.diff(owner[repeats], prepend=-1) != 0))
    counts = np.diff(cuts, append=len(repeats))
    heads = repeats[cuts]
    return list(zip(owner[heads].tolist(), (heads - begins[owner[heads]]).tolist(), counts.tolist()))


def _batches(rows: list[tuple], schema: str):
    """One record batch of rows in the order of a schema string; nothing for no rows."""
    kinds = {"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [f.split() for f in schema.split(", ")]
    if rows:
        yield pa.record_batch([pa.array(c, kinds[k]) for c, (_, k) in zip(zip(*rows), fields)],
                              names=[name for name, _ in fields])


def _rows(batches):
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def find_runs(docs: DataFrame, length: int, gram: int) -> DataFrame:
    """Every run of windows with its anchor and a hash of its whole content."""

    def run(batches):
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                found, starts, windows = anchors(text or b"", length, gram)
                if len(found):
                    content = np.array([xxhash.xxh3_64_intdigest(text[a:a + n + length - 1])
                                        for a, n in zip(starts.tolist(), windows.tolist())], dtype="<u8")
                    yield pa.record_batch(
                        [pa.array(found.view("<i8")), pa.array(content.view("<i8")), pa.array([doc_id] * len(found), pa.int64()),
                         pa.array(starts.astype(np.int32)), pa.array(windows.astype(np.int32))],
                        names=[f.split()[0] for f in RUNS.split(", ")])

    return docs.mapInArrow(run, RUNS)


def _packed(docs: DataFrame) -> DataFrame:
    """(doc_id, packed): texts compressed for the way to another task."""

    def run(batches):
        packer = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([packer.compress(t or b"") for t in batch.column(1).to_pylist()],
                                                             pa.binary())], names=["doc_id", "packed"])

    return docs.mapInArrow(run, "doc_id bigint, packed binary")


def _with_places(docs: DataFrame, places: DataFrame, how: str) -> DataFrame:
    """Compressed texts next to the list of places of their document."""
    lists = places.groupBy(F.col("doc_id").alias("place_id")).agg(
        F.collect_list(F.struct(*[c for c in places.columns if c != "doc_id"])).alias("places"))
    return _packed(docs).join(lists, F.col("doc_id").eqNullSafe(F.col("place_id")), how).select("doc_id", "packed", "places")


def _single_windows(doc_id: int, start: int, piece: bytes, length: int) -> list[tuple]:
    """One row per window of a run, holding a hash of the window instead of its bytes."""
    hashes = [xxhash.xxh3_128_digest(piece[i:i + length]) for i in range(len(piece) - length + 1)]
    return [(int.from_bytes(h[:8], "little", signed=True), doc_id, start + i, h, True) for i, h in enumerate(hashes)]


def partly_repeated(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Places of repeated windows among ``runs`` (doc_id, anchor, start, windows, crowded)."""

    def cut(batches):
        opener = zstandard.ZstdDecompressor()
        for doc_id, packed, places in _rows(batches):
            text, rows = opener.decompress(packed), []
            for p in places:
                piece = text[p["start"]:p["start"] + p["windows"] + length - 1]
                rows += (_single_windows(doc_id, p["start"], piece, length) if p["crowded"]
                         else [(p["anchor"], doc_id, p["start"], piece, False)])
            yield from _batches(rows, PIECES)

    def merge(batches):
        held, size, last, seen, again = [], 0, None, set(), []
        for row in _rows(batches):
            # Windows are equal only under one anchor, so a batch may end wherever an anchor does.
            if row[0] != last:
                last, seen = row[0], set()
                if size >= BATCH_BYTES:
                    yield from _batches(places(held), PLACES)
                    held, size = [], 0
            if not row[4]:
                held.append(row)
                size += len(row[3])
            elif row[3] in seen:
                again.append((row[1], row[2], 1))
                if len(again) == 10_000:
                    yield from _batches(again, PLACES)
                    again = []
            else:
                seen.add(row[3])
        yield from _batches(again, PLACES)
        if held:
            yield from _batches(places(held), PLACES)

    def places(held):
        return [(held[i][1], held[i][2] + first, n) for i, first, n in repeated_places([r[3] for r in held], length)]

    pieces = _with_places(docs, runs, "inner").mapInArrow(cut, PIECES)
    return (pieces.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start").mapInArrow(merge, PLACES))


def remove_repeats(docs: DataFrame, length: int = 100, gram: int = 20, crowded: int = CROWDED) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of ``docs`` (doc_id, text).

    Removes each byte covered by a string of ``length`` bytes that also starts earlier: in a
    document of smaller doc_id, or further left in the same one.  Strings are judged on the
    texts as given and never cross documents.  ``kept`` is the rest as UTF-8 bytes (a cut may
    fall inside a character), ``n_spans`` the number of maximal removed runs.

    A null text is empty.  Rows that repeat doc_id and text are one document and are treated
    alike; rows that share only the doc_id are cut wherever one of them repeats something.
    A null doc_id comes before all others.  Other columns are ignored; an empty table gives
    an empty result.  ``crowded`` only changes how the work spreads, never the result.
    """
    if length % 2 or not 0 < gram <= length:
        raise ValueError("length must be even and not shorter than gram")
    spark = docs.sparkSession
    root = work_dir(spark, "repeats")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    same_anchor = Window.partitionBy("anchor")
    same_content = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    judged = (find_runs(docs, length, gram)
              .withColumns({"copy": F.rank().over(same_content) > 1,
                            "mixed": F.min("content").over(same_anchor) != F.max("content").over(same_anchor),
                            "crowded": F.count(F.lit(1)).over(same_anchor) > crowded})
              .where("copy OR mixed"))
    judged.select("anchor", "doc_id", "start", "windows", "copy", "crowded").write.parquet(f"{root}/runs")
    runs = spark.read.parquet(f"{root}/runs")
    partly_repeated(docs, runs.where("NOT copy").drop("copy"), length).write.parquet(f"{root}/places")
    places = runs.where("copy").select("doc_id", "start", "windows").unionByName(spark.read.parquet(f"{root}/places"))

    def clean(batches):
        opener = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for doc_id, packed, found in zip(*(c.to_pylist() for c in batch.columns)):
                text = np.frombuffer(opener.decompress(packed), dtype=np.uint8)
                edges = np.zeros(len(text) + 1, dtype=np.int64)
                starts = np.array([p["start"] for p in found or ()], dtype=np.int64)
                stops = starts + np.array([p["windows"] + length - 1 for p in found or ()], dtype=np.int64)
                np.add.at(edges, np.minimum(starts, len(text)), 1)
                np.add.at(edges, np.minimum(stops, len(text)), -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(len(gone) > 0 and gone[0])
                rows.append((doc_id, len(text), int(gone.sum()), spans, text[~gone].tobytes()))
            yield from _batches(rows, CLEANED)

    return _with_places(docs, places, "left").mapInArrow(clean, CLEANED)
