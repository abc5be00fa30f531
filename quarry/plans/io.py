"""Ingestion and output jobs: compressed corpora and key/value text output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.text import word_count
from quarry.session import table, work_dir
from quarry.sources.archives import ingest_bz2, ingest_zip
from quarry.sources.sinks import read_text_lines, write_key_values


def ingest_bz2_corpus(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decode the bz2 and plain-text files of ``corpus_archives`` and store their lines.

    Output goes to ``out_dir`` (a new folder under the shared checkpoint folder by default):
    the lines, a plain-text copy per file and the rejected files with their reason.  Returns
    (archive_id, path, line_no, line) read back from the stored lines.
    """
    dst = out_dir or work_dir(spark, "bz2-corpus")
    return ingest_bz2(spark, table(spark, base_dir, "corpus_archives"), dst).lines


def ingest_zip_corpus(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unpack the zip archives of ``corpus_archives`` into lines per member and store them.

    Returns (archive_id, member, line_no, line); member names are never used as paths.
    """
    dst = out_dir or work_dir(spark, "zip-corpus")
    lines = ingest_zip(spark, table(spark, base_dir, "corpus_archives"), dst).lines
    return lines.select("archive_id", "member", "line_no", "line")


def write_word_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the whitespace word count of the book corpus as ``word<TAB>n`` lines into a new
    folder (failing if it exists) and return the written lines read back."""
    dst = out_dir or work_dir(spark, "word-counts")
    counts = word_count(table(spark, base_dir, "book_lines"), "line", "whitespace")
    write_key_values(counts, dst, "word", "n")
    return read_text_lines(spark, dst)


WRITTEN_WORD_COUNT_LINES_SQL = (
    r"SELECT word || chr(9) || CAST(n AS VARCHAR) AS line FROM (SELECT word, count(*) AS n FROM "
    r"(SELECT unnest(list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda t: t <> '')) "
    r"AS word FROM book_lines) GROUP BY word)")
