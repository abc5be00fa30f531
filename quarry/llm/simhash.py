"""SimHash near-duplicate detection.

Every text gets a 64-bit fingerprint: each bit is the majority vote of that bit over the
hashes of the text's word shingles.  Fingerprints that differ in few bits are linked, and a
group is everything reachable over such links.

Close fingerprints are found without comparing all pairs.  A fingerprint is cut into so few
segments that two fingerprints within ``max_bits`` differ by at most one bit in one of them.
Each segment is indexed as it is and once per bit with that bit deleted, equal index entries
are joined, and each candidate pair is verified on all 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.graph import connected_components
from quarry.session import work_dir

SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of UTF-8 text as an unsigned 64-bit integer (0 without any word).

    A-Z is lower-cased, words are runs without ASCII white space, and repeated shingles vote
    repeatedly; a text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    size = min(shingle_words, len(words))
    starts = [0, *ends[:len(words) - size].tolist()]
    stops = (ends[size - 1:] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in zip(starts, stops)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):  # bits of one block at a time: 4 MB
        block = hashes[at:at + 65536]
        votes += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed bigint, text_hash) for every row; a null text has no words."""

    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()], dtype="<u8")
            yield pa.record_batch([batch.column(0), pa.array(prints.view("<i8")), batch.column(2)],
                                  names=["doc_id", "fingerprint", "text_hash"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"), F.xxhash64("text")).mapInArrow(
        run, "doc_id bigint, fingerprint bigint, text_hash bigint")


def _index(prints: DataFrame, max_bits: int, bit: int) -> DataFrame:
    """Index entries of every fingerprint: each whole segment, and each segment with one bit
    deleted where that bit equals ``bit``.

    Joining the entries of ``bit`` 0 with those of ``bit`` 1 meets a pair that differs in one
    bit of a segment exactly once, and a pair with equal segments at the whole segment only.
    """
    segments = max(2, max_bits // 2 + 1)
    bounds = [round(64 * i / segments) for i in range(segments + 1)]
    entries = []
    for s, (low, high) in enumerate(zip(bounds, bounds[1:])):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << (high - low)) - 1))
        entries.append(F.lit(s << 32).bitwiseOR(value))
        for p in range(high - low):
            mask = 1 << p
            deleted = F.lit((segments + low + p) << 32).bitwiseOR(value.bitwiseAND(F.lit(~mask)))
            entries.append(F.when(value.bitwiseAND(F.lit(mask)) == mask * bit, deleted))
    return prints.select(F.explode(F.array(*entries)).alias("entry"), "fingerprint").where("entry IS NOT NULL")


def close_pairs(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` holds each fingerprint once, so exact copies add nothing here.  The far side
    of a crowded index entry is split at run time like any skewed join.  The index has dozens of
    entries per fingerprint, which size estimates don't foresee, so it is never broadcast.
    """
    segments = max(2, max_bits // 2 + 1)
    zeros = _index(prints, max_bits, 0).withColumnRenamed("fingerprint", "a")
    ones = _index(prints, max_bits, 1).withColumnRenamed("fingerprint", "b").withColumnRenamed("entry", "other")
    return zeros.join(ones.hint("merge"), (F.col("entry") == F.col("other"))
                      & ((F.col("entry") >= segments << 32) | (F.col("a") < F.col("b")))
                      & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id, text_hash) for every row of ``docs`` (doc_id, text).

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest doc_id of
    the row's group; ``text_hash`` (``xxhash64``) tells texts with the same doc_id apart.
    Empty and null texts share fingerprint zero and are linked like any other.  Repeated rows come back repeated.  Rows without a doc_id are grouped with the
    documents of the same fingerprint, and have no group if there are none.  Columns other
    than doc_id and text are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    root = work_dir(spark, "simhash")
    fingerprints(docs, shingle_words).write.parquet(f"{root}/fingerprints")
    rows = spark.read.parquet(f"{root}/fingerprints")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).write.parquet(f"{root}/distinct")
    distinct = spark.read.parquet(f"{root}/distinct")
    pairs = close_pairs(distinct.where("first_id IS NOT NULL").select("fingerprint"), max_bits)
    # A fingerprint stands for its smallest document, so components are labelled by the smallest one.
    # These tables grow with the documents: hints keep them from being broadcast through the driver.
    links = (pairs.join(distinct.select(F.col("fingerprint").alias("a"), F.col("first_id").alias("src")).hint("merge"), "a")
             .join(distinct.select(F.col("fingerprint").alias("b"), F.col("first_id").alias("dst")).hint("merge"), "b"))
    groups = connected_components(links).select(F.col("id").alias("first_id"), "component")
    labels = distinct.join(groups.hint("merge"), "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id"))
    return rows.join(labels.hint("merge"), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "text_hash")


def keep_first(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest doc_id.

    Columns are unchanged.  Different texts under one doc_id are judged one by one, and repeated
    rows of a document that stays all stay.  Rows without a doc_id are kept, as they cannot be
    told apart.
    """
    groups = near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits)
    repeats = groups.where("doc_id <> component_id").select(
        F.col("doc_id").alias("__repeat"), F.col("text_hash").alias("__text"))
    return docs.join(repeats.hint("merge"), (docs["doc_id"] == repeats["__repeat"])
                     & (F.xxhash64(docs["text"]) == repeats["__text"]), "left_anti")
