"""Sources and sinks: archives, corpus files, CSV, dictionary files and key/value output."""

from __future__ import annotations

import bz2
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import io as io_jobs
from quarry.session import table
from quarry.sources import archives
from quarry.sources.archives import decode_text_archives, ingest_bz2, ingest_zip, unpack_zip_archives
from quarry.sources.csv import WEEKLY_PANEL_SCHEMA, read_weekly_panel
from quarry.sources.sinks import read_text_lines, write_key_values
from quarry.sources.text import pos_dictionary, read_lines, read_pos_file
from tests.conftest import scale_dir


def _zip_bytes(members: dict[str, bytes], dirs=()) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for d in dirs:
            zf.writestr(zipfile.ZipInfo(d), b"")
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def _archives(spark):
    # Archive contents below are made up for the test.
    text = "first line\nsecond line\n\nlast line without newline"
    packed = bz2.compress(text.encode())
    multi = bz2.compress(b"a\nb\n") + bz2.compress(b"c\n")
    zipped = _zip_bytes({"book/part0.txt": b"x\ny\n", "../escape.txt": "été\n".encode()}, dirs=["book/empty/"])
    rows = [
        (0, "a/one.txt.bz2", packed),
        (1, "a/two.txt.bz2", packed[: len(packed) // 2]),
        (2, "a/three.txt", b"plain\ntext\n"),
        (3, "a/four.zip", zipped),
        (4, "a/five.tar", os.urandom(64)),
        (5, "a/six.txt.bz2", multi),
        (6, "a/seven.zip", b"PK\x03\x04 damaged"),
        (7, "a/eight.txt", b"\xff\xfe not utf-8\n"),
    ]
    return spark.createDataFrame(rows, "archive_id long, path string, content binary")


def test_bz2_and_text_decoding(spark):
    parsed = decode_text_archives(_archives(spark))
    lines = sorted((r.archive_id, r.line_no, r.line) for r in parsed.rows.collect())
    assert lines == [(0, 1, "first line"), (0, 2, "second line"), (0, 3, ""),
                     (0, 4, "last line without newline"), (2, 1, "plain"), (2, 2, "text"),
                     (5, 1, "a"), (5, 2, "b"), (5, 3, "c")]
    rejected = {r.archive_id: r.reason for r in parsed.rejected.collect()}
    assert set(rejected) == {1, 4, 7}
    assert rejected[4] == "unknown format"


def test_zip_unpacking_keeps_member_names_as_data(spark, scratch):
    parsed = unpack_zip_archives(_archives(spark))
    lines = sorted((r.archive_id, r.member, r.line_no, r.line) for r in parsed.rows.collect())
    assert lines == [(3, "../escape.txt", 1, "été"), (3, "book/part0.txt", 1, "x"),
                     (3, "book/part0.txt", 2, "y")]
    assert [r.archive_id for r in parsed.rejected.collect()] == [6]
    out = os.path.join(scratch, "zip-out")
    ingest_zip(spark, _archives(spark), out)
    assert not os.path.exists(os.path.join(scratch, "escape.txt"))
    for root, _, files in os.walk(out):
        assert os.path.commonpath([root, out]) == out
        assert "escape.txt" not in files


def test_bz2_ingest_stores_text_and_rejections_without_touching_input(spark, scratch):
    archives = _archives(spark)
    before = sorted(archives.select("archive_id", F.sha2("content", 256)).collect())
    out = os.path.join(scratch, "bz2-out")
    result = ingest_bz2(spark, archives, out)
    assert result.lines.count() == 9
    assert {r.archive_id for r in result.rejected.collect()} == {1, 4, 7}
    stored = spark.read.text(f"{out}/text").where("archive_id = 0").collect()
    assert [r.value for r in stored] == ["first line", "second line", "", "last line without newline"]
    assert sorted(archives.select("archive_id", F.sha2("content", 256)).collect()) == before


def test_bz2_job_on_tables(spark):
    lines = io_jobs.ingest_bz2_corpus(spark, scale_dir("sf0.01"))
    assert lines.count() > 0
    assert lines.where("path like '%.zip'").count() == 0


def test_key_values_refuse_to_overwrite(spark, scratch):
    df = spark.createDataFrame([("a", 3), ("bé", 10)], "word string, n long")
    path = os.path.join(scratch, "kv")
    write_key_values(df, path, "word", "n")
    assert sorted(r.line for r in read_text_lines(spark, path).collect()) == ["a\t3", "bé\t10"]
    with pytest.raises(Exception):
        write_key_values(df, path, "word", "n")


def test_recursive_line_reader(spark, scratch):
    root = os.path.join(scratch, "books")
    os.makedirs(os.path.join(root, "shelf", "inner"))
    with open(os.path.join(root, "top.txt"), "w", newline="") as fh:
        fh.write("one\r\n\ntwo\n")
    with open(os.path.join(root, "shelf", "inner", "deep.txt"), "w", newline="") as fh:
        fh.write("mid\rline\n")
    got = sorted((r.file_name, r.line) for r in read_lines(spark, root, recursive=True).collect())
    assert got == [("shelf/inner/deep.txt", "mid\rline"), ("top.txt", ""), ("top.txt", "one"), ("top.txt", "two")]


def _csv(path, header, rows):
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write(header + "\n" + "\n".join(rows) + "\n")


def test_weekly_csv_checks_header_and_types(spark, scratch):
    names = [f.name for f in WEEKLY_PANEL_SCHEMA.fields]
    good = "sj,1990,18,1990-04-30," + ",".join(["1.5"] * 19) + ","
    _csv(os.path.join(scratch, "ok"), ",".join(names), [good])
    row = read_weekly_panel(spark, os.path.join(scratch, "ok")).first()
    assert row.city == "sj" and row.station_precip_mm is None and row.ndvi_ne == 1.5
    _csv(os.path.join(scratch, "bad_header"), ",".join(["town"] + names[1:]), [good])
    with pytest.raises(Exception):
        read_weekly_panel(spark, os.path.join(scratch, "bad_header")).collect()
    _csv(os.path.join(scratch, "bad_value"), ",".join(names), [good.replace("1990-04-30", "not-a-date")])
    with pytest.raises(Exception):
        read_weekly_panel(spark, os.path.join(scratch, "bad_value")).collect()


def test_single_byte_dictionary_file(spark, scratch):
    path = os.path.join(scratch, "pos")
    os.makedirs(path)
    data = "café×N\r\nrun×Vt\r\nrun×Vx?\r\nodd×\r\n".encode("iso-8859-1")
    with open(os.path.join(path, "dict.txt"), "wb") as fh:
        fh.write(data)
    got = {r.word: r.tags for r in pos_dictionary(read_pos_file(spark, path)).collect()}
    assert got == {"café": "N", "run": "V", "odd": ""}


def test_word_lists_table_round_trip(spark):
    entries = table(spark, scale_dir("sf0.01"), "word_lists")
    assert entries.count() > 0


def test_line_reader_keeps_unusual_file_names(spark, scratch):
    root = os.path.join(scratch, "names")
    os.makedirs(os.path.join(root, "sub dir"))
    name = "a+b c%20é.txt"
    with open(os.path.join(root, "sub dir", name), "w") as fh:
        fh.write("x\n")
    assert [(r.file_name, r.line) for r in read_lines(spark, root, recursive=True).collect()] == [(f"sub dir/{name}", "x")]


def test_zip_members_are_unpacked_by_many_tasks(spark):
    methods = [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2, zipfile.ZIP_LZMA]
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        for i in range(1000):
            archive.writestr(zipfile.ZipInfo(f"m{i}"), f"first {i}\nsecond é".encode(), compress_type=methods[i % 4])
    broken = bytearray(packed.getvalue())
    broken[40] ^= 1  # inside the first member's text
    rows = [(1, "a.zip", packed.getvalue()), (2, "b.zip", bytes(broken))]
    parsed = unpack_zip_archives(spark.createDataFrame(rows, "archive_id bigint, path string, content binary"))
    lines = parsed.rows.withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.member_no, r.member, r.line_no, r.line) for r in lines) == sorted(
        (i + 1, f"m{i}", n, line) for i in range(1000) for n, line in ((1, f"first {i}"), (2, "second é")))
    assert [r.archive_id for r in parsed.rejected.collect()] == [2]
    assert unpack_zip_archives(spark.createDataFrame(rows[:1], "archive_id bigint, path string, content binary")
                               ).rows.select(F.spark_partition_id()).distinct().count() > 1


def test_highly_compressed_files_are_decoded_in_small_steps():
    text = b"same line\n" * 500_000
    sizes = [len(chunk) for chunk in archives._bz2_chunks(bz2.compress(text))]
    assert sum(sizes) == len(text) and max(sizes) <= 1 << 20


def test_streams_of_one_file_are_decoded_by_many_tasks(spark):
    # Made-up text; the cuts fall inside lines and inside the two bytes of é.
    text = ("".join(f"line {i} é\n" * (i % 3) + "\n" for i in range(2000)) + "é" * 500 + "\n\nend").encode()
    cuts = [0, 1, 1, *range(7, len(text), 97), len(text)]
    multi = b"".join(bz2.compress(text[a:b]) for a, b in zip(cuts, cuts[1:]))
    rows = [(1, "a.bz2", multi), (2, "b.txt", text), (3, "c.bz2", multi + b"rest"), (4, "d.bz2", multi[:-9]),
            (5, "e.bz2", b""), (6, "f.txt", b""), (7, "g.bz2", bz2.compress(b"\xc3") + bz2.compress(b"x\n")),
            (8, "h.txt", b"\n"), (9, "i.bz2", bz2.compress(b""))]
    parsed = decode_text_archives(spark.createDataFrame(rows, "archive_id bigint, path string, content binary"), text_part=101)
    got = {}
    for r in sorted(parsed.rows.collect(), key=lambda r: (r.archive_id, r.line_no)):
        got.setdefault(r.archive_id, []).append((r.line_no, r.line))
    whole = list(enumerate(text.decode().split("\n"), start=1))
    assert got == {1: whole, 2: whole, 8: [(1, "")]}
    assert sorted(r.archive_id for r in parsed.rejected.collect()) == [3, 4, 5, 7]
    parts = spark.createDataFrame(rows[:1], "archive_id bigint, path string, content binary")
    tasks = decode_text_archives(parts).rows.select(F.spark_partition_id()).distinct().count()
    assert tasks > 1


def test_long_files_are_stored_in_line_order(spark, scratch):
    lines = spark.range(50_000).select(F.lit(1).alias("archive_id"), (F.col("id") + 1).cast("int").alias("line_no"),
                                       F.col("id").cast("string").alias("line"))
    out = archives.store_text(lines.orderBy(F.hash("line")), os.path.join(scratch, "text"), ["archive_id"])
    files = sorted(f for f in os.listdir(os.path.join(out, "archive_id=1")) if f.startswith("part-"))
    stored = []
    for name in files:
        with open(os.path.join(out, "archive_id=1", name)) as fh:
            stored += fh.read().split()
    assert stored == [str(i) for i in range(50_000)]
