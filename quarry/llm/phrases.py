"""Mining of set phrases: neighbouring words that stand together more often than their parts suggest.

Counting goes by length, as a phrase is never more frequent than its parts.  One pass over the texts
counts hashed word pairs and marks the frequent ones in a bitmap of bounded size, a second does the
same for triples made of marked pairs, and a third counts words and marked phrases by their exact
spelling.  Sort-merge joins then bring pairs together with the counts of their extensions, triples with
those of the pairs in them, and all that is left, in the order of first and of last words, with those of these words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import work_dir

UPPER, LOWER, PIECE_ENDS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(UPPER + PIECE_ENDS + b"\t", LOWER + b"\n" * len(PIECE_ENDS) + b" ")
# Word numbers with a meaning of their own: nothing between two blanks, and the end of a piece.
EMPTY, END = 0, 1
CHUNK_WORDS = 2_000_000
SLICE_BYTES = 1 << 20
MAX_FILTER_BITS = 1 << 28
_BUCKET_BITS = 1 << 15  # bits in one value of bitmap_construct_agg

Chunk = tuple[str, list[bytes], np.ndarray, int]


class Vocabulary(dict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.update({b"": EMPTY, b"\n": END})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def numbers(self, text: bytes) -> Iterator[np.ndarray]:
        """The words of a text and the ends of its pieces as numbers, slice by slice."""
        text = text.translate(_PLAIN)
        start = 0
        while start < len(text):
            end = text.find(b" ", start + SLICE_BYTES)
            end = len(text) if end < 0 else end
            found = text[start:end].replace(b"\n", b" \n ").split(b" ")
            numbers = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
            yield numbers[numbers != EMPTY]
            start = end
        yield np.array([END])


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    """(language, words, word numbers, numbers carried over) for about ``CHUNK_WORDS`` words at a time.

    Each chunk starts with the last two words of the language's chunk before, so that phrases
    across the cut are seen; whatever ends in those carried words was counted before.
    """
    waiting: dict[str, tuple[Vocabulary, list[np.ndarray], int]] = {}
    size = 0

    def flush() -> Iterator[Chunk]:
        for lang, (vocabulary, parts, carried) in list(waiting.items()):
            words, numbers = list(vocabulary), np.concatenate(parts)
            if len(numbers) > carried:
                yield lang, words, numbers, carried
                vocabulary.restart()  # in place, as a long text may be in the middle of being numbered
                last = np.array([vocabulary[words[n]] for n in numbers[-2:]])
                waiting[lang] = vocabulary, [last], len(last)

    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            if lang not in waiting:
                waiting[lang] = Vocabulary(), [np.zeros(0, np.int64)], 0
            for numbers in waiting[lang][0].numbers(text):
                waiting[lang][1].append(numbers)
                size += len(numbers)
                if size >= CHUNK_WORDS:
                    yield from flush()
                    size = 0
    yield from flush()


def _starts(lang: str, words: list[bytes], numbers: np.ndarray, filters: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every place, whether a phrase of ``length`` words that may be frequent starts there, and the phrase's hash.

    ``filters`` holds a bitmap over hashed phrases for two words, three words and so on.
    """
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))[numbers]
    hashes = word_hashes ^ np.uint64(xxhash.xxh3_64_intdigest(lang))
    possible = numbers != END
    for size in range(2, length + 1):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[size - 1:]
        hashes ^= hashes >> np.uint64(32)
        possible = possible[:-1] & possible[1:]
        if size - 2 < len(filters):
            marks = filters[size - 2]
            slots = hashes & np.uint64(len(marks) * 8 - 1)
            possible &= (marks[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return possible, hashes


def _hashed_phrases(batches: Iterable[pa.RecordBatch], filters: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Counts of hashed phrases that are one word longer than those of the last filter."""
    length = len(filters) + 2
    for lang, words, numbers, carried in _chunks(batches):
        possible, hashes = _starts(lang, words, numbers, filters, length)
        new = max(carried - length + 1, 0)
        found, n = np.unique(hashes[new:][possible[new:]].view(np.int64), return_counts=True)
        yield pa.record_batch([pa.array(found), pa.array(n)], names=["phrase", "n"])


def _next_filter(texts: DataFrame, filters: list[np.ndarray], min_count: int, folder: str) -> np.ndarray:
    """A bitmap over hashed phrases, one word longer than in the last of ``filters``, set for all frequent ones.

    It has about sixteen bits for each of them, up to ``MAX_FILTER_BITS``; a phrase that shares a bit with
    a frequent one is merely counted in vain.
    """
    spark = texts.sparkSession
    known = spark.sparkContext.broadcast(filters)  # of bounded size
    (texts.mapInArrow(lambda batches: _hashed_phrases(batches, known.value), "phrase bigint, n bigint")
     .groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count).select("phrase").write.parquet(folder))
    frequent = spark.read.parquet(folder)
    bits = _BUCKET_BITS
    while bits < min(16 * frequent.count(), MAX_FILTER_BITS):
        bits *= 2
    slot = F.col("phrase").bitwiseAND(F.lit(bits - 1)) + 1
    filled = (frequent.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    marks = np.zeros((bits // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for row in filled:
        marks[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return marks.ravel()


def count_phrases(docs: DataFrame, min_count: int, folder: str) -> DataFrame:
    """(lang, first, second, third, n): counts of all words, and of pairs and triples found ``min_count`` times or more.

    ``docs`` has (text, lang), both without nulls.  Words fill the columns from the left, the rest are null.
    """
    texts = docs.select("lang", F.col("text").cast("binary"))
    filters: list[np.ndarray] = []
    for name in ("pairs", "triples"):
        filters.append(_next_filter(texts, filters, min_count, f"{folder}/{name}"))
    known = texts.sparkSession.sparkContext.broadcast(filters)

    def run(batches):
        for lang, words, numbers, carried in _chunks(batches):
            spelled = pa.array(words, pa.binary())
            for length in (1, 2, 3):
                starts = np.flatnonzero(_starts(lang, words, numbers, known.value, length)[0])
                starts = starts[starts > carried - length]
                keys = numbers[starts]
                for step in range(1, length):
                    if step > 1:  # numbered anew, as three word numbers do not fit into one integer
                        keys = np.unique(keys, return_inverse=True)[1]
                    keys = keys * len(words) + numbers[starts + step]
                _, at, n = np.unique(keys, return_index=True, return_counts=True)
                parts = [spelled.take(pa.array(numbers[starts[at] + step])) for step in range(length)]
                yield pa.record_batch([pa.repeat(lang, len(at)), pc.binary_join_element_wise(*parts, b" "), pa.array(n)],
                                      names=["lang", "phrase", "n"])

    # Phrases travel as one value each and are cut into words once they are counted, as no word holds a blank.
    counts = texts.mapInArrow(run, "lang string, phrase binary, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    phrase = F.col("phrase").cast("string")
    one, two = F.substring_index(phrase, " ", 1), F.substring_index(phrase, " ", 2)
    return counts.select(
        "lang", one.alias("first"), F.when(two != one, F.substring_index(two, " ", -1)).alias("second"),
        F.when(phrase != two, F.substring_index(phrase, " ", -1)).alias("third"), "n",
    ).where(F.col("second").isNull() | (F.col("n") >= min_count))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * a * a / (left * right)), exact beyond 64 bits."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def mine_phrases(docs: DataFrame, min_count: int = 10, absorb_percent: int = 50, top: int | None = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the phrases of two or three words that stick together most.

    ``docs`` has (text, lang).  A-Z are lower-cased, texts are cut into pieces at ``.,;:!?`` and line
    ends, and pieces into words at blanks and tabs.  Everything is counted per language, all overlapping
    occurrences included: ``a`` counts the phrase, ``n`` all words.  A phrase is cut where it sticks together least
    (the first such cut): ``l`` and ``r`` count the parts and ``score`` is 1,000,000 * a * a / (l * r), rounded down.

    Phrases found fewer than ``min_count`` times are left out, and so are those inside a longer phrase that is
    found at least ``absorb_percent`` as often.  Each language's first ``top`` phrases are kept (None: all),
    by score, count and spelling.

    Null texts are empty and a null language is ``und``.  Repeated rows count every time.  Other columns are
    ignored; without phrases, as in an empty table, the result is empty.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "phrases")
    plain = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    count_phrases(plain, min_count, folder).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    totals = counts.where("second IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))

    # Parts of a frequent phrase are as frequent, so nothing below min_count is needed from here on.
    frequent = counts.where(F.col("n") >= min_count)
    words = frequent.where("second IS NULL").select("lang", F.col("first").alias("word"), "n")
    pairs = frequent.where("second IS NOT NULL AND third IS NULL").select("lang", "first", "second", "n")
    triples = frequent.where("third IS NOT NULL").select("lang", "first", "second", "third", "n")

    def merged(stream: DataFrame, part: DataFrame, keys: dict[str, str], name: str) -> DataFrame:
        """``stream`` with the count of one part of each phrase, null for phrases without that part."""
        part = part.withColumnsRenamed({"lang": "__lang", "n": name} | {k: f"__{k}" for k in keys})
        same = F.col("lang") == F.col("__lang")
        for theirs, ours in keys.items():
            same &= F.col(ours) == F.col(f"__{theirs}")
        return stream.join(part.hint("merge"), same, "left").drop("__lang", *[f"__{k}" for k in keys])

    # Only pairs can be inside a longer phrase, and only triples have parts of two words.
    longer = (triples.select("lang", F.col("first").alias("x"), F.col("second").alias("y"), "n")
              .unionByName(triples.select("lang", F.col("second").alias("x"), F.col("third").alias("y"), "n"))
              .groupBy("lang", "x", "y").agg(F.max("n").alias("n")))
    alone = merged(pairs, longer, {"x": "first", "y": "second"}, "longer").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorb_percent * F.col("n"))).drop("longer")
    halved = merged(merged(triples, pairs, {"first": "first", "second": "second"}, "l2"),
                    pairs, {"first": "second", "second": "third"}, "r2")
    phrases = alone.unionByName(halved, allowMissingColumns=True).withColumn("last", F.coalesce("third", "second"))
    # In the order of first words, then in the order of last words.
    whole = merged(merged(phrases, words, {"word": "first"}, "l1"), words, {"word": "last"}, "r1")

    # A triple can be cut after its first or its second word, a pair after its first only.
    early = F.struct(_score(F.col("n"), F.col("l1"), F.coalesce("r2", "r1")).alias("score"),
                     F.col("l1").alias("l"), F.coalesce("r2", "r1").alias("r"))
    late = F.struct(_score(F.col("n"), F.coalesce("l2", "l1"), F.col("r1")).alias("score"),
                    F.coalesce("l2", "l1").alias("l"), F.col("r1").alias("r"))
    scored = whole.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), F.col("n").alias("a"),
                          F.when(late["score"] < early["score"], late).otherwise(early).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint"))
    kept = ranked if top is None else ranked.where(F.col("rank") <= top)
    # One row per language, far fewer than phrases.
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
