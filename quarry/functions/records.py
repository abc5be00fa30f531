"""Column expressions for delimited records: field cutting, rating parsing, address pieces."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating is a plain decimal number (digits, optionally a point and digits), possibly
# surrounded by white space.
PLAIN_DECIMAL = r"^\s*([0-9]+(\.[0-9]+)?)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c) -> Column:
    """Drop one carriage return at the very end of a line."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def cut_fields(c, delims: str = "^") -> Column:
    """Cut at every delimiter character and drop empty pieces.

    ``delims`` is a set of characters; adjacent, leading and trailing delimiters merge, so an
    empty field shifts the later ones (``a^^b^c^`` gives three fields).
    """
    cls = "".join("\\" + ch for ch in delims)
    return F.array_remove(F.split(_col(c), f"[{cls}]"), "")


def cut_caret_line(c) -> Column:
    """Strip a trailing carriage return, then cut at ``^`` dropping empty pieces."""
    return cut_fields(strip_trailing_cr(c), "^")


def drop_trailing_empty(arr: Column) -> Column:
    """Remove the run of empty strings at the end of an array, keeping inner ones."""
    flags = F.transform(F.reverse(arr), lambda x: x != "")
    first_kept_from_end = F.array_position(flags, True)
    return F.when(first_kept_from_end == 0, F.array().cast("array<string>")).otherwise(
        F.slice(arr, 1, F.size(arr) - first_kept_from_end + 1))


def cut_separator(c, sep: str = "::") -> Column:
    """Cut at every occurrence of a literal separator, left to right without overlap, and drop
    trailing empty fields (inner empty fields stay)."""
    return drop_trailing_empty(F.split(_col(c), re.escape(sep)))


def plain_decimal(c) -> Column:
    """The value of a plain decimal number as a double, or null for anything else."""
    digits = F.regexp_extract(_col(c), PLAIN_DECIMAL, 1)
    return F.when(_col(c).rlike(PLAIN_DECIMAL), digits.cast("double"))


def parse_rating(c, default: float | None = None) -> Column:
    """A rating as a double; invalid text becomes ``default`` (null when no default)."""
    value = plain_decimal(c)
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def last_token(c) -> Column:
    """The last space-separated piece of a string (empty pieces dropped), unvalidated."""
    return F.try_element_at(F.array_remove(F.split(_col(c), " "), ""), F.lit(-1))


def trim_space(c) -> Column:
    """Remove leading and trailing white space (tabs included)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+\z", "")


def split_categories(c) -> Column:
    """Cut a category list at ``', '``, trim the pieces and drop empty ones."""
    return F.array_remove(F.transform(F.split(_col(c), ", "), trim_space), "")


def half_up(c, scale: int = 0) -> Column:
    """Round half away from zero (half-up for non-negative values)."""
    return F.round(_col(c), scale)


def two_decimals(c) -> Column:
    """Text of a number rounded half-up to exactly two digits after the point."""
    return F.format_string("%.2f", F.round(_col(c), 2))


def plain_number(c) -> Column:
    """Text of a double in plain decimal notation (``9.0``, ``36000.5``, ``12345678.0``).

    Spark's own text form switches to an exponent from 1e7 on; those values are written out
    in full instead, with trailing zeros after the point dropped (one kept).
    """
    c = _col(c)
    text = c.cast("string")
    full = F.regexp_replace(F.regexp_replace(c.try_cast("decimal(38,9)").cast("string"), "0+$", ""),
                            "\\.$", ".0")
    return F.when(text.contains("E"), F.coalesce(full, text)).otherwise(text)
