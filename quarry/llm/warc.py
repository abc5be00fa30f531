"""WARC archives of web pages: writing with deduplication, and sequential reading.

An archive is a series of gzip members, one per record, so a reader can start at any record.
Pages with equal payloads are stored once; the others are ``revisit`` records that name it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BREAK = b"\r\n\r\n"
CHUNK = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Spark's text writer puts a separator after each row; an empty gzip member is a valid one.
EMPTY_MEMBER = gzip.compress(b"", mtime=0)
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload binary, "
           "payload_bytes bigint, payload_digest string, problem string")


def base32_sha1(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One gzip member holding the record of one page.

    A revisit keeps the response's headers, so its full length stays known, but no payload.
    """
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}").encode() + BREAK
    block = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or ""),
        "WARC-Payload-Digest": "sha1:" + base32_sha1(hashlib.sha1(payload).digest()),
        "WARC-Block-Digest": "sha1:" + base32_sha1(hashlib.sha1(block).digest()),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in fields.items() if v)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + BREAK + block + BREAK) + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = 256 << 20,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id, url, html) as archives into the new folder ``folder``.

    Among equal payloads of at least ``least_bytes`` bytes, the page with the largest page_id
    is a response and the others are revisits of it; shorter payloads are always responses.
    A null html is an empty payload; pages without page_id are responses; repeated rows give
    repeated records.  A file ends with the record that takes it to ``file_bytes``.  ``date`` is the date of every record.  Spark writes the files, so the
    folder may be in any store; its names end in .txt but hold gzip members.
    """
    body = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    body = body.withColumn("sha", F.sha1("payload"))
    latest = (body.where(F.length("payload") >= least_bytes).groupBy("sha")
              .agg(F.max("page_id").alias("latest")).withColumnRenamed("sha", "latest_sha"))
    rows = body.join(latest, F.col("sha") == F.col("latest_sha"), "left").select(
        "page_id", "url", "payload", F.when(F.col("latest") != F.col("page_id"), F.col("latest")).alias("refers_to"))

    def run(batches):
        size = 0
        for batch in batches:
            packed, volumes = [], []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                packed.append(record(*row, date))
                volumes.append(size // file_bytes)
                size += len(packed[-1])
            yield pa.record_batch([pa.array(packed, pa.binary()), pa.array(volumes, pa.int64())], names=["member", "volume"])

    (rows.mapInArrow(run, "member binary, volume bigint").select(F.col("member").cast("string").alias("value"), "volume")
     .write.partitionBy("volume").option("encoding", "ISO-8859-1").option("lineSep", EMPTY_MEMBER.decode("latin-1"))
     .text(folder))


class Damaged(ValueError):
    """An archive that breaks the format; what was read before the damage stays valid."""


@dataclass
class Record:
    """One record: its named fields, its HTTP headers and its payload."""

    fields: dict[str, str]
    http: dict[str, str]
    payload: bytes


class _Member:
    """Bytes of one gzip member, decompressed a chunk at a time as they are asked for."""

    def __init__(self, archive: memoryview, at: int):
        self.archive, self.at, self.packer, self.ready = archive, at, zlib.decompressobj(31), b""

    def more(self) -> bool:
        if self.packer.eof:
            return False
        if self.packer.unconsumed_tail:
            piece = self.packer.unconsumed_tail
        else:
            piece = self.archive[self.at:self.at + CHUNK]
            self.at += len(piece)
            if not piece:
                raise Damaged("the archive ends inside a record")
        try:
            self.ready += self.packer.decompress(piece, CHUNK)
        except zlib.error as error:
            raise Damaged(f"not a gzip member: {error}") from None
        return True

    def head(self) -> dict[str, str]:
        """Header fields up to and without the blank line; names in lower case."""
        while BREAK not in self.ready:
            if not self.more():
                raise Damaged("headers without an end")
        head, _, self.ready = self.ready.partition(BREAK)
        lines = head.decode("utf-8", "surrogatepass").split("\r\n")
        return {"": lines[0]} | {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes, in pieces."""
        while size:
            if not self.ready and not self.more():
                raise Damaged("a record is shorter than its Content-Length")
            piece, self.ready = self.ready[:size], self.ready[size:]
            size -= len(piece)
            yield piece

    def end(self) -> int:
        """Check that only the closing blank lines are left; the place after the member."""
        while self.more():
            pass
        if self.ready != BREAK:
            raise Damaged("a record is longer than its Content-Length")
        return self.at - len(self.packer.unused_data)


def read_records(archive: bytes) -> Iterator[Record]:
    """The records of one archive in order, each framed by its length and checked by its digests."""
    view, at = memoryview(archive), 0
    while at < len(view):
        member = _Member(view, at)
        while not member.ready and member.more():
            pass
        if not member.ready:  # an empty member between records
            at = member.at - len(member.packer.unused_data)
            continue
        fields = member.head()
        if not fields[""].startswith("WARC/") or not fields.get("content-length", "").isdigit():
            raise Damaged("not a WARC record")
        block = b"".join(member.take(int(fields["content-length"])))
        at = member.end()
        http, payload = {}, block
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(BREAK)
            http = {k.strip().lower(): v.strip() for k, _, v in
                    (x.partition(":") for x in head.decode("latin-1").split("\r\n")[1:])}
        checks = [("warc-block-digest", block)]
        if fields.get("warc-type") != "revisit":
            checks.append(("warc-payload-digest", payload))
        for name, data in checks:
            if name in fields and fields[name] != "sha1:" + base32_sha1(hashlib.sha1(data).digest()):
                raise Damaged(f"{name} does not match")
        yield Record(fields, http, payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives under ``path``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for revisits,
    whose ``payload`` is null.  A damaged archive gives its readable records and then one row
    with only ``problem``.  Each archive is read by one task, record by record.
    """
    names = [part.split()[0] for part in RECORDS.split(", ")]
    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string()]

    def rows(archive: bytes) -> Iterator[tuple]:
        try:
            for r in read_records(archive):
                revisit = r.fields.get("warc-type") == "revisit"
                yield (r.fields.get("warc-record-id", "").strip("<>"), r.fields.get("warc-type"),
                       r.fields.get("warc-target-uri"), r.fields["warc-refers-to"].strip("<>") if "warc-refers-to" in r.fields else None,
                       None if revisit else r.payload,
                       int(r.http.get("content-length", 0)) if revisit else len(r.payload),
                       r.fields.get("warc-payload-digest", "").removeprefix("sha1:"), None)
        except Damaged as damage:
            yield (*[None] * (len(names) - 1), str(damage))

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                waiting, size = [], 0
                for row in rows(content.as_py()):
                    waiting.append(row)
                    size += len(row[4] or b"")
                    if size > 64 * CHUNK or len(waiting) == 1000:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*waiting), types)], names=names)
                        waiting, size = [], 0
                if waiting:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*waiting), types)], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, RECORDS)
