"""Compressed corpus ingestion: bz2, plain text and zip archives held as binary rows.

Decoding runs in ``mapInPandas`` tasks with Python's ``bz2`` and ``zipfile``.  A bz2 file is cut into its
independent streams (parallel compressors write one per 900 kB of text), plain text into pieces of equal
size and a zip archive into its members; these parts, still compressed, are spread over all tasks.
Lines that run over the end of a part are put together afterwards.
Lines leave a task in bounded batches while a part is decoded; if it turns out to be damaged,
a row with the reason follows, and all lines of that archive are dropped afterwards (it is rejected
whole).  Member names inside archives are data only: nothing is
read from or written to a path named inside an archive.

For bz2 files that sit in a file system rather than in a table, ``spark.read.text`` over
the files reads them directly, with Hadoop's splittable bz2 codec.
"""

from __future__ import annotations

import bz2
import codecs
import io
import re
import struct
import zipfile
import zlib
from typing import Iterator, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.delimited import Parsed

# Rows per batch handed back to Spark from a decoding task.
LINE_BATCH = 20_000
_CHUNK = 1 << 20
TEXT_PART = 8 << 20  # bytes of plain text that one task decodes at a time

# The header of a bz2 stream with the mark of its first block, or of its end if it is empty.
_STREAM = re.compile(rb"BZh[1-9](?:\x31\x41\x59\x26\x53\x59|\x17\x72\x45\x38\x50\x90)")

PART_SCHEMA = "archive_id bigint, path string, part int, content binary"
# A line inside a part is text; what stands at a part's edges stays bytes until it is joined.
# ``feeds``, the number of line feeds in the part, stands in one row per part.
PIECE_SCHEMA = ("archive_id bigint, path string, part int, at int, line string, edge binary, ended boolean, feeds int, "
                "reason string")
ZIP_SCHEMA = "archive_id bigint, member_no int, member string, line_no int, line string, reason string"


MEMBER_SCHEMA = ("archive_id bigint, member_no int, member string, method int, crc bigint, size bigint, packed binary, "
                 "reason string")


class DamagedArchive(Exception):
    pass


def _bz2_chunks(data: bytes) -> Iterator[bytes]:
    """Decompressed chunks of a (possibly multi-stream) bz2 payload; raises if damaged."""
    view = memoryview(data)
    pos = 0
    while True:
        dec = bz2.BZ2Decompressor()
        while not dec.eof:
            if dec.needs_input and pos >= len(view):
                raise DamagedArchive("bz2 stream ends before its end marker")
            piece = view[pos:pos + _CHUNK] if dec.needs_input else b""
            pos += len(piece)
            try:
                out = dec.decompress(piece, _CHUNK)  # a small piece can hold gigabytes of text
            except OSError as exc:
                raise DamagedArchive(f"bz2 data is damaged: {exc}") from None
            if out:
                yield out
        pos -= len(dec.unused_data)
        if pos >= len(view):
            return


def _plain_chunks(data: bytes) -> Iterator[bytes]:
    view = memoryview(data)
    for i in range(0, len(view), _CHUNK):
        yield bytes(view[i:i + _CHUNK])


def _text_lines(chunks: Iterator[bytes]) -> Iterator[str]:
    """UTF-8 lines split at line feeds; no line after a final line feed."""
    decoder = codecs.getincrementaldecoder("utf-8")("strict")
    pending: list[str] = []
    try:
        for chunk in chunks:
            parts = decoder.decode(chunk).split("\n")
            if len(parts) > 1:
                yield "".join(pending) + parts[0]
                yield from parts[1:-1]
                pending = []
            pending.append(parts[-1])
        pending.append(decoder.decode(b"", final=True))
    except UnicodeDecodeError as exc:
        raise DamagedArchive(f"not UTF-8 text: {exc.reason}") from None
    if last := "".join(pending):
        yield last


def _batched(rows: Iterator, columns: list[str]) -> Iterator[pd.DataFrame]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) >= LINE_BATCH:
            yield pd.DataFrame(batch, columns=columns)
            batch = []
    if batch:
        yield pd.DataFrame(batch, columns=columns)


def _parts(path: str, content: bytes, text_part: int) -> Iterator[bytes]:
    """Parts of a file that can be decoded by themselves: bz2 streams, or pieces of plain text."""
    if path.endswith(".bz2"):
        cuts = [0, *(m.start() for m in _STREAM.finditer(content) if m.start()), len(content)]
    else:
        cuts = [*range(0, max(1, len(content)), text_part), len(content)]
    for start, end in zip(cuts, cuts[1:]):
        yield content[start:end]


def _list_parts(text_part: int):
    """One row per part, a few megabytes at a time."""
    columns = [part.split()[0] for part in PART_SCHEMA.split(", ")]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, size = [], 0
        for frame in frames:
            for aid, path, content in zip(frame["archive_id"], frame["path"], frame["content"]):
                for number, part in enumerate(_parts(path, content, text_part)):
                    rows.append((aid, path, number, part))
                    size += len(part)
                    if size >= 8 * _CHUNK or len(rows) >= LINE_BATCH:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return run


def _cut_lines(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, bool]]:
    """(bytes, whether a line feed follows) of every line; the last one, which may be empty, has none."""
    pending: list[bytes] = []
    for chunk in chunks:
        *whole, rest = chunk.split(b"\n")
        for piece in whole:
            yield b"".join([*pending, piece]), True
            pending = []
        pending.append(rest)
    yield b"".join(pending), False


def _decode_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [part.split()[0] for part in PIECE_SCHEMA.split(", ")]

    def rows():
        for frame in frames:
            for aid, path, part, content in zip(*(frame[c] for c in ("archive_id", "path", "part", "content"))):
                chunks = _bz2_chunks if path.endswith(".bz2") else _plain_chunks
                try:
                    for at, (piece, ended) in enumerate(_cut_lines(chunks(content))):
                        if at and ended:
                            yield aid, path, part, at, piece.decode("utf-8"), None, None, None, None
                        else:
                            yield aid, path, part, at, None, piece, ended, None if ended else at, None
                except DamagedArchive as exc:
                    yield aid, path, part, None, None, None, None, None, str(exc)
                except UnicodeDecodeError as exc:
                    yield aid, path, part, None, None, None, None, None, f"not UTF-8 text: {exc.reason}"

    for batch in _batched(rows(), columns):
        yield batch.astype({"at": "Int32", "feeds": "Int32", "ended": "boolean"})


def _joined_lines(pieces: DataFrame) -> DataFrame:
    """(archive_id, path, line_no, line, reason) from the decoded parts of all files.

    A line's number is its place in its part plus the line feeds of all parts before.
    """
    file = ["archive_id", "path"]
    earlier = Window.partitionBy(*file).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = pieces.where("feeds IS NOT NULL").select(
        *file, "part", F.coalesce(F.sum("feeds").over(earlier), F.lit(0)).alias("before"))
    numbered = (pieces.where("reason IS NULL").join(before, [*file, "part"])
                .withColumn("line_no", (F.col("before") + F.col("at") + 1).cast("int")))
    inside = numbered.where("line IS NOT NULL").select(*file, "line_no", "line", F.lit(None).cast("string").alias("reason"))
    across = (numbered.where("edge IS NOT NULL").groupBy(*file, "line_no")
              .agg(F.expr("listagg(edge) WITHIN GROUP (ORDER BY part)").cast("string").alias("line"),
                   F.max("ended").alias("ended"))
              .where("ended OR line != ''")  # nothing after the last line feed is no line
              .select(*file, "line_no", F.try_validate_utf8("line").alias("line"))
              .withColumn("reason", F.when(F.col("line").isNull(), "not UTF-8 text: a line ends or starts within a character")))
    damaged = (pieces.where("reason IS NOT NULL").groupBy(*file).agg(F.min_by("reason", "part").alias("reason"))
               .select(*file, F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("line"), "reason"))
    return inside.unionByName(across).unionByName(damaged)


_ZIP_ERRORS = (DamagedArchive, zipfile.BadZipFile, OSError, EOFError, NotImplementedError, RuntimeError, ValueError)


def _packed_members(content: bytes) -> Iterator[tuple[int, zipfile.ZipInfo, bytes]]:
    """(number, directory entry, compressed bytes) of every file member of a zip archive."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        infos = [info for info in archive.infolist() if not info.is_dir()]
    for number, info in enumerate(infos, start=1):
        header = content[info.header_offset:info.header_offset + 30]
        if len(header) < 30 or not header.startswith(b"PK\x03\x04"):
            raise DamagedArchive("a member's header is missing")
        if info.flag_bits & 1:
            raise DamagedArchive("a member is encrypted")
        start = info.header_offset + 30 + sum(struct.unpack("<HH", header[26:]))  # after its name and extra field
        yield number, info, content[start:start + info.compress_size]


def _list_members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per member, a few megabytes at a time."""
    columns = [part.split()[0] for part in MEMBER_SCHEMA.split(", ")]
    rows, size = [], 0
    for frame in frames:
        for aid, content in zip(frame["archive_id"], frame["content"]):
            try:
                for number, info, packed in _packed_members(content):
                    rows.append((aid, number, info.filename, info.compress_type, info.CRC, info.file_size, packed, None))
                    size += len(packed)
                    if size >= 8 * _CHUNK or len(rows) >= LINE_BATCH:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, size = [], 0
            except _ZIP_ERRORS as exc:
                rows.append((aid, 0, None, 0, 0, 0, None, f"unreadable zip archive: {exc}"))
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def _unpack_members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["archive_id", "member_no", "member", "line_no", "line", "reason"]

    def lines(member) -> Iterator[str]:
        info = zipfile.ZipInfo("member")
        info.compress_type, info.CRC, info.file_size = int(member.method), int(member.crc), int(member.size)
        info.compress_size = len(member.packed)
        with zipfile.ZipExtFile(io.BytesIO(member.packed), "r", info) as unpacked:
            yield from _text_lines(iter(lambda: unpacked.read(_CHUNK), b""))

    def rows():
        for frame in frames:
            for member in frame.itertuples():
                found = {"archive_id": member.archive_id, "member_no": member.member_no, "member": member.member}
                if member.reason is not None:
                    yield found | {"line_no": None, "line": None, "reason": member.reason}
                    continue
                try:
                    for number, line in enumerate(lines(member), start=1):
                        yield found | {"line_no": number, "line": line, "reason": None}
                except (*_ZIP_ERRORS, zlib.error) as exc:
                    yield found | {"line_no": None, "line": None, "reason": f"unreadable zip archive: {exc}"}

    yield from _batched(rows(), columns)


class Decoded(NamedTuple):
    """Stored lines and the list of rejected archives, both read back from the output."""

    lines: DataFrame
    rejected: DataFrame


def _whole_archives(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines of the archives that decoded completely, one row per archive that did not)."""
    damaged = decoded.where("reason IS NOT NULL")
    lines = decoded.where("reason IS NULL").drop("reason")
    return lines.join(damaged.select("archive_id"), "archive_id", "left_anti"), damaged


def _stored(decoded: DataFrame, folder: str | None) -> DataFrame:
    """``decoded`` written to ``folder`` and read back, so that archives are decoded only once."""
    if folder is None:
        return decoded
    decoded.write.mode("errorifexists").parquet(folder)
    return decoded.sparkSession.read.parquet(folder)


def decode_text_archives(archives: DataFrame, folder: str | None = None, text_part: int = TEXT_PART) -> Parsed:
    """Lines of ``.bz2`` and ``.txt`` archives: (archive_id, path, line_no, line).

    ``.zip`` archives are left to :func:`unpack_zip_archives`; any other suffix is rejected,
    as is a file that does not decode completely.  Rejections: (archive_id, path, reason).
    Id and path together name a file.  The streams of a bz2 file, and pieces of ``text_part`` bytes
    of a plain one, are decoded by many tasks.  With ``folder``, what they decoded is kept there, so
    that files are decoded only once.
    """
    path = F.col("path")
    known = path.endswith(".bz2") | path.endswith(".txt")
    # A fixed number of partitions, as small parts can unpack to much text.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = (archives.where(known).select("archive_id", "path", "content")
             .mapInPandas(_list_parts(text_part), PART_SCHEMA).repartition(tasks, "archive_id", "path", "part"))
    lines, damaged = _whole_archives(_joined_lines(_stored(parts.mapInPandas(_decode_parts, PIECE_SCHEMA), folder)))
    unknown = archives.where(~known & ~path.endswith(".zip")).select(
        "archive_id", "path", F.lit("unknown format").alias("reason"))
    rejected = damaged.groupBy("archive_id", "path").agg(F.min("reason").alias("reason"))
    return Parsed(lines, unknown.unionByName(rejected))


def unpack_zip_archives(archives: DataFrame, folder: str | None = None) -> Parsed:
    """Lines of every file member of the ``.zip`` archives:
    (archive_id, member_no, member, line_no, line), member_no counting file members from 1
    in archive order; unreadable archives are rejected whole.  With ``folder``, the unpacked
    lines are kept there and serve both results.  The members of an archive are unpacked by many tasks."""
    zips = archives.where(F.col("path").endswith(".zip")).select("archive_id", "content")
    # A fixed number of partitions, as small members can unpack to much text.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = zips.mapInPandas(_list_members, MEMBER_SCHEMA).repartition(tasks, "archive_id", "member_no")
    lines, damaged = _whole_archives(_stored(members.mapInPandas(_unpack_members, ZIP_SCHEMA), folder))
    return Parsed(lines, damaged.groupBy("archive_id").agg(F.min("reason").alias("reason")))


def store_text(lines: DataFrame, dst: str, keys: list[str]) -> str:
    """Store lines as plain text, one folder per key combination, in line order.

    A long file is written by several tasks, as several part files whose names follow its order.
    Folder names come from the numeric keys only, never from names found in the data.
    """
    (lines.repartitionByRange(*keys, "line_no").sortWithinPartitions(*keys, "line_no")
     .select(*keys, "line").write.mode("errorifexists").partitionBy(*keys).text(dst))
    return dst


def ingest_bz2(spark: SparkSession, archives: DataFrame, dst: str) -> Decoded:
    """Decode bz2 and plain-text archives into ``dst``.

    Writes ``dst/lines`` (Parquet with archive_id, path, line_no, line), ``dst/text`` (plain
    text per archive) and ``dst/rejected`` (JSON list of rejected files with a reason);
    ``dst/decoded`` holds what decoding gave, damaged files included.
    The input is only read.
    """
    parsed = decode_text_archives(archives, f"{dst}/decoded")
    parsed.rows.write.mode("errorifexists").parquet(f"{dst}/lines")
    stored = spark.read.parquet(f"{dst}/lines")
    store_text(stored, f"{dst}/text", ["archive_id"])
    parsed.rejected.write.mode("errorifexists").json(f"{dst}/rejected")
    return Decoded(stored, spark.read.json(f"{dst}/rejected", schema="archive_id bigint, path string, reason string"))


def ingest_zip(spark: SparkSession, archives: DataFrame, dst: str) -> Decoded:
    """Unpack zip archives into ``dst``: ``lines`` (Parquet), ``text`` (one folder per archive
    and member number) and ``rejected`` (JSON).  Member names are stored as a column only."""
    parsed = unpack_zip_archives(archives, f"{dst}/decoded")
    parsed.rows.write.mode("errorifexists").parquet(f"{dst}/lines")
    stored = spark.read.parquet(f"{dst}/lines")
    store_text(stored, f"{dst}/text", ["archive_id", "member_no"])
    parsed.rejected.write.mode("errorifexists").json(f"{dst}/rejected")
    return Decoded(stored, spark.read.json(f"{dst}/rejected", schema="archive_id bigint, reason string"))


def ingest_compressed_files(spark: SparkSession, src: str, dst: str) -> DataFrame:
    """Store the lines of plain or bz2-compressed text files as plain text under ``dst``.

    Spark's text source picks the codec by file suffix; bz2 files are splittable, so one
    large file is read by many tasks.  Output goes to ``dst/text/file=<n>`` (one folder per
    input file, numbered in path order, never named after the input) and the numbered file
    list to ``dst/files``; the input is only read.  Only ``.txt`` and ``.bz2`` files are read.
    """
    from quarry.operators.ranking import rank_all
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{txt,bz2}").text(src)
             .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line")))
    files = rank_all(lines.select("path").distinct(), [F.asc("path")], rank_col="file", rank_type="int")
    files.write.mode("errorifexists").parquet(f"{dst}/files")
    index = spark.read.parquet(f"{dst}/files")
    (lines.join(index, "path").select("file", "line")
     .write.mode("errorifexists").partitionBy("file").text(f"{dst}/text"))
    return index
