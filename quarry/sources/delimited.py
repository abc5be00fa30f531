"""Delimited record sources: caret-separated reviews and businesses, '::'-separated dumps.

Every parser returns a :class:`Parsed` pair: the typed rows and the set-aside lines
(``line_id``, ``reason``).  Both are lazy projections of one scan with no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.records import cut_caret_line, cut_separator, parse_rating

MIXED_MIN_FIELDS = 24


class Parsed(NamedTuple):
    rows: DataFrame
    rejected: DataFrame


def _field(arr: str, i: int):
    return F.get(F.col(arr), i)


def evaluate_once(df: DataFrame, keep: list, exprs: list) -> DataFrame:
    """Select ``keep`` and ``exprs``, evaluating ``exprs`` exactly once per row.

    Catalyst substitutes a projected expression into every filter placed above it, so a
    field array tested by a filter and read by a projection would be cut (and its rating
    matched) several times per row.  Producing the values from a one-row generator keeps
    them computed once: filters cannot be pushed beneath a generator's output.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def caret_fields(lines: DataFrame, line_col: str = "line", id_col: str = "line_id") -> DataFrame:
    """(line_id, fields) with each line stripped of a trailing CR and cut at '^'."""
    return evaluate_once(lines, [F.col(id_col).alias("line_id")], [cut_caret_line(line_col).alias("fields")])


def _split_by_arity(cut: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    good = cut.where(F.size("fields") == n)
    bad = cut.where(F.size("fields") != n).select(
        "line_id", F.format_string(f"expected {n} fields, found %d", F.size("fields")).alias("reason"))
    return good, bad


def parse_review_lines(lines: DataFrame, rating_default: float | None = None) -> Parsed:
    """Reviews ``review_id^user_id^business_id^stars``: exactly 4 fields after cutting.

    Fields are kept as cut (not trimmed).  ``stars`` is the rating as a double when its
    trimmed text is a plain decimal number; otherwise null, or ``rating_default`` if given.
    """
    good, bad = _split_by_arity(caret_fields(lines), 4)
    rows = evaluate_once(good, ["line_id"], [
        _field("fields", 0).alias("review_id"),
        _field("fields", 1).alias("user_id"),
        _field("fields", 2).alias("business_id"),
        parse_rating(_field("fields", 3), rating_default).alias("stars"),
    ])
    return Parsed(rows, bad)


def parse_business_lines(lines: DataFrame) -> Parsed:
    """Businesses ``business_id^full_address^categories``: exactly 3 fields after cutting."""
    good, bad = _split_by_arity(caret_fields(lines), 3)
    rows = good.select(
        "line_id",
        _field("fields", 0).alias("business_id"),
        _field("fields", 1).alias("full_address"),
        _field("fields", 2).alias("categories"),
    )
    return Parsed(rows, bad)


def parse_mixed_records(lines: DataFrame, sep: str = "::", min_fields: int = MIXED_MIN_FIELDS,
                        line_col: str = "line", id_col: str = "line_id") -> Parsed:
    """Dump lines cut at every ``sep`` with trailing empty fields dropped; records with at
    least ``min_fields`` fields are kept as (line_id, fields)."""
    cut = evaluate_once(lines, [F.col(id_col).alias("line_id")], [cut_separator(line_col, sep).alias("fields")])
    rows = cut.where(F.size("fields") >= min_fields)
    rejected = cut.where(F.size("fields") < min_fields).select(
        "line_id", F.format_string(f"fewer than {min_fields} fields: %d", F.size("fields")).alias("reason"))
    return Parsed(rows, rejected)


def keep_arity(fields: DataFrame, n: int, at_least: bool = False, col: str = "fields") -> DataFrame:
    """Rows whose field array has exactly ``n`` fields (or at least ``n``)."""
    size = F.size(col)
    return fields.where(size >= n if at_least else size == n)


def read_delimited(spark, path: str, names: list[str], delims: str = "^",
                   recursive: bool = False) -> Parsed:
    """Text files of delimited records: each line stripped of a trailing CR, cut at any of
    the ``delims`` characters with empty pieces dropped, and kept when it has exactly
    ``len(names)`` fields, which are named ``names``.  Other lines are set aside.

    Rows carry ``file_name`` and a ``line_id`` unique within the read (not contiguous).
    """
    from quarry.functions.records import cut_fields, strip_trailing_cr
    from quarry.sources.text import read_lines
    lines = read_lines(spark, path, recursive).withColumn("line_id", F.monotonically_increasing_id())
    cut = evaluate_once(lines, ["line_id", "file_name"],
                        [cut_fields(strip_trailing_cr("line"), delims).alias("fields")])
    good = keep_arity(cut, len(names))
    rows = good.select("line_id", "file_name", *[_field("fields", i).alias(n) for i, n in enumerate(names)])
    bad = cut.where(F.size("fields") != len(names)).select(
        "line_id", "file_name",
        F.format_string(f"expected {len(names)} fields, found %d", F.size("fields")).alias("reason"))
    return Parsed(rows, bad)


def read_mixed_records(spark, path: str, sep: str = "::", min_fields: int = MIXED_MIN_FIELDS,
                       recursive: bool = False) -> Parsed:
    """Text files of '::'-separated dump lines, parsed as by :func:`parse_mixed_records`."""
    from quarry.sources.text import read_lines
    lines = read_lines(spark, path, recursive).withColumn("line_id", F.monotonically_increasing_id())
    return parse_mixed_records(lines, sep, min_fields)
