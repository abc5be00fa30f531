"""Text sources: corpus files, opinion lexicons, stop lists and the part-of-speech dictionary."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.records import strip_trailing_cr

# The fifteen part-of-speech tag characters, case-sensitive, with their names.
POS_TAGS = [
    ("N", "noun"),
    ("p", "plural"),
    ("h", "noun_phrase"),
    ("V", "verb_participle"),
    ("t", "verb_transitive"),
    ("i", "verb_intransitive"),
    ("A", "adjective"),
    ("v", "adverb"),
    ("C", "conjunction"),
    ("P", "preposition"),
    ("!", "interjection"),
    ("r", "pronoun"),
    ("D", "definite_article"),
    ("I", "indefinite_article"),
    ("o", "nominative"),
]
POS_TAG_CHARS = "".join(code for code, _ in POS_TAGS)

LEXICON_LISTS = ("positive", "negative")


def read_lines(spark: SparkSession, root: str, recursive: bool = False) -> DataFrame:
    """One row per line of every text file under ``root``: file_name (relative to root), line.

    Lines end at a line feed only; one carriage return before it is dropped, and empty lines
    are rows.  Files are split across tasks by Spark's text source, so large files scale.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(root)
    # The metadata path is a percent-encoded URI ('+' stays literal, so it is protected from
    # form decoding); keep what follows the root folder's path.
    root_path = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", root).rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = path.substr(F.instr(path, root_path) + len(root_path), F.length(path))
    return df.select(rel.alias("file_name"), strip_trailing_cr("value").alias("line"))


def word_list_entries(word_lists: DataFrame) -> DataFrame:
    """Distinct (list_name, entry) of the opinion lexicons and stop lists.

    Lexicon lines that are empty or start with ``;`` are header or comment lines; in a stop
    list every non-empty line is an entry, since ``;`` is a valid token there.  Entries are
    kept exactly as written.
    """
    line = F.col("line")
    is_lexicon = F.col("list_name").isin(*LEXICON_LISTS)
    keep = (line != "") & (~is_lexicon | ~line.startswith(";"))
    return (word_lists.where(keep)
            .select("list_name", line.alias("entry"))
            .distinct())


def read_word_file(spark: SparkSession, path: str, comment: str | None = ";") -> DataFrame:
    """Distinct entries (column ``word``) of a word-list text file, one entry per line.

    Empty lines are skipped, and so are lines starting with ``comment`` when one is given
    (pass ``None`` for stop lists, where ``;`` is a valid entry).  Entries are kept exactly
    as written.  A missing file fails the read.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(strip_trailing_cr("value").alias("word"))
    keep = F.col("word") != ""
    if comment:
        keep = keep & ~F.col("word").startswith(comment)
    return lines.where(keep).distinct()


def lexicon(word_lists: DataFrame) -> DataFrame:
    """Distinct (word, polarity) pairs of the positive and negative lexicons."""
    entries = word_list_entries(word_lists.where(F.col("list_name").isin(*LEXICON_LISTS)))
    return entries.select(F.col("entry").alias("word"), F.col("list_name").alias("polarity"))


def stop_words(word_lists: DataFrame, list_name: str = "stop") -> DataFrame:
    """Distinct literal stop tokens (no trimming, no case change)."""
    entries = word_list_entries(word_lists.where(F.col("list_name") == list_name))
    return entries.select(F.col("entry").alias("word"))


def read_pos_file(spark: SparkSession, path: str) -> DataFrame:
    """Raw (word, tags) entries of a dictionary file in single-byte text.

    Each line is a word, byte 0xD7, then the tag characters; line ends may be CRLF.  Decoding
    as ISO-8859-1 maps every byte to one character, so accented words keep their letters.
    """
    raw = (spark.read.option("encoding", "ISO-8859-1").option("sep", "×")
           .option("quote", "").option("escape", "").option("header", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .schema("word string, tags string").csv(path))
    return raw.select(F.col("word"), strip_trailing_cr(F.coalesce("tags", F.lit(""))).alias("tags")
                      ).where(F.col("word").isNotNull())


def pos_dictionary(entries: DataFrame) -> DataFrame:
    """One row per distinct word: the greatest of its tag strings, unknown tag characters
    removed (the result may be empty)."""
    cleaned = F.regexp_replace(F.max("tags"), f"[^{_class(POS_TAG_CHARS)}]", "")
    return entries.groupBy("word").agg(cleaned.alias("tags"))


def _class(chars: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in chars)


def decode_pos_tags(tags) -> Column:
    """One (code, name) struct per tag character of a tag string, unknown codes dropped;
    use with ``inline`` to get one row per tag."""
    names = F.create_map(*[x for code, name in POS_TAGS for x in (F.lit(code), F.lit(name))])
    chars = F.split(F.col(tags) if isinstance(tags, str) else tags, "")
    pairs = F.transform(chars, lambda c: F.struct(c.alias("code"), F.try_element_at(names, c).alias("name")))
    return F.filter(pairs, lambda p: p["name"].isNotNull())
