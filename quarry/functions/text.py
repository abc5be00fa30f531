"""Tokenizers as Column expressions.

Each tokenizer maps a string column to an array of tokens, entirely in JVM-side built-in
functions, so it runs inside whole-stage code generation next to the scan.  Positional
variants keep the token order, so ``posexplode`` yields 0-based token positions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space for the plain tokenizers: space, tab, newline, carriage return, form feed.
WHITESPACE_RUN = "[ \t\n\r\f]+"

# Punctuation that the cleaning tokenizer turns into spaces, in this order:
# _ | $ # < > ^ = [ ] * / \ , ; . - : ( ) ? ! " '
CLEAN_PUNCTUATION = "_|$#<>^=[]*/\\,;.-:()?!\"'"

# Word and punctuation-run tokens: a run of Unicode letters, decimal digits and underscore,
# or a stretch of other characters that starts and ends with a non-space character.
BOUNDARY_TOKEN = (
    r"[\p{L}\p{Nd}_]+"
    r"|[^\p{L}\p{Nd}_\s](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\s])?"
)

# ASCII words with apostrophes and underscores.
APOSTROPHE_WORD = "[A-Za-z0-9_']+"

# Tokens that read as numbers: integers, exponents, hexadecimal floats, with an optional
# f or d suffix.
NUMBER = "^([0-9]+(e[0-9]+)?|0x[0-9a-f]+p[0-9]+)[fd]?$"

# Runs of ASCII letters.
ASCII_LETTERS = "[A-Za-z]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_whitespace(c) -> Column:
    """Maximal runs of non-white-space characters, as written (case and punctuation kept)."""
    return F.array_remove(F.split(_col(c), WHITESPACE_RUN), "")


def clean_text(c) -> Column:
    """Lower-case and turn the cleaning punctuation into spaces (a character map, no regex)."""
    return F.translate(F.lower(_col(c)), CLEAN_PUNCTUATION, " " * len(CLEAN_PUNCTUATION))


def tokens_whitespace(c) -> Column:
    """Whitespace tokens, keeping case and punctuation."""
    return split_whitespace(c)


def tokens_clean(c) -> Column:
    """Lower-cased tokens with the cleaning punctuation removed, split at white space."""
    return split_whitespace(clean_text(c))


def tokens_boundary(c) -> Column:
    """Lower-cased word runs and the trimmed punctuation stretches between them."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(BOUNDARY_TOKEN), 0)


def raw_apostrophe_words(c) -> Column:
    """Lower-cased ASCII word runs (apostrophes kept) with underscores deleted, unfiltered."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(APOSTROPHE_WORD), 0),
                       lambda t: F.translate(F.lower(t), "_", ""))


def keep_word(t: Column) -> Column:
    """True for a word token that is neither empty nor a number."""
    return (t != "") & ~t.rlike(NUMBER)


def tokens_words(c) -> Column:
    """Apostrophe words, lower-cased, underscores deleted, empty tokens and numbers dropped."""
    return F.filter(raw_apostrophe_words(c), keep_word)


def tokens_alpha(c) -> Column:
    """Lower-cased runs of ASCII letters."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(ASCII_LETTERS), 0), F.lower)


TOKENIZERS = {
    "whitespace": tokens_whitespace,
    "clean": tokens_clean,
    "boundary": tokens_boundary,
    "words": tokens_words,
    "alpha": tokens_alpha,
}


def tokenizer(name: str):
    """Look up a tokenizer by name."""
    try:
        return TOKENIZERS[name]
    except KeyError:
        raise ValueError(f"unknown tokenizer {name!r}; choose from {sorted(TOKENIZERS)}") from None
