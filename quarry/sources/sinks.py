"""Text sinks: key/value lines and key-grouped output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_value_lines(df: DataFrame, key: str, value: str, sep: str = "\t") -> DataFrame:
    """One text line per row: the key, ``sep`` and the value (numbers in plain decimal)."""
    return df.select(F.concat_ws(sep, F.col(key).cast("string"), F.col(value).cast("string")).alias("line"))


def write_key_values(df: DataFrame, path: str, key: str, value: str, sep: str = "\t",
                     sort_within: bool = False) -> str:
    """Write ``key<sep>value`` lines as UTF-8 text into a new folder; fails if it exists.

    Each task writes its own part file, so the write is parallel; ``sort_within`` orders the
    lines of each part file by key without a global sort.
    """
    out = df.sortWithinPartitions(key) if sort_within else df
    key_value_lines(out, key, value, sep).write.mode("errorifexists").text(path)
    return path


def write_lines(df: DataFrame, path: str, line_col: str = "line") -> str:
    """Write one text line per row into a new folder, keeping the frame's row order."""
    df.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)
    return path


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` (line feed separated)."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def write_grouped(df: DataFrame, path: str, key: str, fmt: str = "json") -> str:
    """Write rows grouped and sorted by ``key``: part files in order hold the rows sorted by
    key, then by the remaining columns.

    A global range-partitioned sort on the key and the other columns: a key with very many
    rows is split across consecutive part files (and tasks) instead of landing in one.
    """
    rest = [c for c in df.columns if c != key]
    df.orderBy(key, *rest).write.mode("errorifexists").format(fmt).save(path)
    return path
