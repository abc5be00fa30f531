"""Text jobs over the book corpus (``book_lines``) and the word lists (``word_lists``).

Each job takes ``(spark, base_dir)``, reads the Parquet tables under ``base_dir`` and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in DuckDB SQL over views
named after the tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.operators.phrases import set_pairs
from quarry.session import table, work_dir
from quarry.sources.sinks import write_key_values, write_lines
from quarry.sources.text import lexicon, stop_words, word_list_entries


def _book_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "book_lines")


def _word_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "word_lists")


# --- token tables -------------------------------------------------------------------------

def _token_table(spark, base_dir, tokenizer) -> DataFrame:
    lines = _book_lines(spark, base_dir).select("line_id", "line")
    return ops.token_rows(lines, "line", tokenizer).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "token")


def tokens_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace tokens of every book line with their 0-based positions."""
    return _token_table(spark, base_dir, "whitespace")


def tokens_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased tokens with the cleaning punctuation removed, with positions."""
    return _token_table(spark, base_dir, "clean")


def tokens_boundary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased word and punctuation-run tokens split at word boundaries, with positions."""
    return _token_table(spark, base_dir, "boundary")


def tokens_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased apostrophe words without underscores or numbers, with positions."""
    return _token_table(spark, base_dir, "words")


def tokens_alpha(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased runs of ASCII letters, with positions."""
    return _token_table(spark, base_dir, "alpha")


# Shared DuckDB fragments: the token arrays of each tokenizer for a column ``line``.
_WS = r"list_filter(regexp_split_to_array({x}, '[ \t\n\r\f]+'), lambda t: t <> '')"
_CLEAN = _WS.format(x=r"""translate(lower(line), '_|$#<>^=[]*/\,;.-:()?!"''', '                        ')""")
_BOUNDARY = (r"regexp_extract_all(lower(line), "
             r"'[\p{L}\p{Nd}_]+|[^\p{L}\p{Nd}_\s](?:[^\p{L}\p{Nd}_]*[^\p{L}\p{Nd}_\s])?')")
_WORDS = (r"list_filter(list_transform(regexp_extract_all(line, '[A-Za-z0-9_'']+'), "
          r"lambda t: replace(lower(t), '_', '')), lambda t: t <> '' AND NOT regexp_matches(t, "
          r"'^([0-9]+(e[0-9]+)?|0x[0-9a-f]+p[0-9]+)[fd]?$'))")
_ALPHA = r"list_transform(regexp_extract_all(line, '[A-Za-z]+'), lambda t: lower(t))"


def _token_table_sql(arr: str) -> str:
    return (f"SELECT line_id, CAST(p - 1 AS INTEGER) AS pos, arr[p] AS token FROM "
            f"(SELECT line_id, {arr} AS arr FROM book_lines) AS s, "
            f"LATERAL (SELECT unnest(range(1, len(arr) + 1)) AS p) AS r")


TOKENS_WHITESPACE_SQL = _token_table_sql(_WS.format(x="line"))
TOKENS_CLEAN_SQL = _token_table_sql(_CLEAN)
TOKENS_BOUNDARY_SQL = _token_table_sql(_BOUNDARY)
TOKENS_WORDS_SQL = _token_table_sql(_WORDS)
TOKENS_ALPHA_SQL = _token_table_sql(_ALPHA)


# --- word counts --------------------------------------------------------------------------

def word_count_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every whitespace token, case and punctuation kept."""
    return ops.word_count(_book_lines(spark, base_dir), "line", "whitespace")


def word_count_boundary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every lower-cased word-boundary token."""
    return ops.word_count(_book_lines(spark, base_dir), "line", "boundary")


def word_count_stopwords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word-boundary count with the literal stop tokens removed."""
    stop = stop_words(_word_lists(spark, base_dir))
    return ops.word_count(_book_lines(spark, base_dir), "line", "boundary", stop=stop)


def _count_sql(arr: str) -> str:
    return f"SELECT word, count(*) AS n FROM (SELECT unnest({arr}) AS word FROM book_lines) GROUP BY word"


WORD_COUNT_WHITESPACE_SQL = _count_sql(_WS.format(x="line"))
WORD_COUNT_BOUNDARY_SQL = _count_sql(_BOUNDARY)
WORD_COUNT_STOPWORDS_SQL = (
    f"SELECT word, n FROM ({WORD_COUNT_BOUNDARY_SQL}) AS c "
    "WHERE word NOT IN (SELECT line FROM word_lists WHERE list_name = 'stop' AND line <> '')")


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent cleaned tokens (ties by word ascending) with their rank."""
    return ops.top_words(_book_lines(spark, base_dir), "line", 20, "clean")


TOP_WORDS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n "
    f"FROM ({_count_sql(_CLEAN)}) AS c ORDER BY n DESC, word LIMIT 20")


def top_words_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent cleaned tokens of every book file with their rank."""
    return ops.top_words_by(_book_lines(spark, base_dir), "file_name", "line", 20, "clean")


_FILE_COUNTS = (f"(SELECT file_name, word, count(*) AS n FROM "
                f"(SELECT file_name, unnest({_CLEAN}) AS word FROM book_lines) GROUP BY file_name, word)")
TOP_WORDS_PER_FILE_SQL = (
    f"SELECT file_name, CAST(row_number() OVER (PARTITION BY file_name ORDER BY n DESC, word) AS INTEGER) AS rank, "
    f"word, n FROM {_FILE_COUNTS} QUALIFY rank <= 20")


def search_index(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The word index of the book corpus, stored sorted by word.

    A filter on ``word`` reads only the files and row groups whose range holds it; order the
    result by ``weight`` descending to list the most relevant books first.
    """
    path = f"{out_dir or work_dir(spark, 'word-index')}/index"
    index = ops.word_index(_book_lines(spark, base_dir), "file_name")
    index.orderBy("word", "file_name").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


WORD_INDEX_SQL = (
    f"SELECT word, file_name, n, files, n * ln(CAST((SELECT count(DISTINCT file_name) FROM book_lines) AS DOUBLE) "
    f"/ files) AS weight FROM (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM {_FILE_COUNTS})")


def word_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole apostrophe-word vocabulary ranked by count, ties by word descending."""
    return ops.word_frequencies(_book_lines(spark, base_dir), "line", "words")


def word_frequencies_alpha(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ASCII-letter vocabulary ranked by count, ties by word descending."""
    return ops.word_frequencies(_book_lines(spark, base_dir), "line", "alpha")


def _rank_all_sql(arr: str) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY n DESC, word DESC) AS INTEGER) AS rank, "
            f"word, n FROM ({_count_sql(arr)}) AS c")


WORD_FREQUENCIES_SQL = _rank_all_sql(_WORDS)
WORD_FREQUENCIES_ALPHA_SQL = _rank_all_sql(_ALPHA)


def approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 most frequent cleaned tokens with their counts."""
    return ops.approx_top_words(_book_lines(spark, base_dir), "line", 100, "clean")


# --- lexicons and sentiment ---------------------------------------------------------------

def read_word_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct entries of the opinion lexicons and the stop list."""
    return word_list_entries(_word_lists(spark, base_dir))


READ_WORD_LIST_SQL = (
    "SELECT DISTINCT list_name, line AS entry FROM word_lists WHERE line <> '' AND "
    "(list_name NOT IN ('positive', 'negative') OR NOT starts_with(line, ';'))")

_LEXICON_SQL = (
    "SELECT DISTINCT line AS word, list_name AS polarity FROM word_lists "
    "WHERE list_name IN ('positive', 'negative') AND line <> '' AND NOT starts_with(line, ';')")


def lexicon_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cleaned token occurrence of a lexicon word, once per polarity listing it."""
    lex = lexicon(_word_lists(spark, base_dir))
    return ops.lexicon_hits(_book_lines(spark, base_dir).select("line_id", "line"), lex)


LEXICON_HITS_SQL = (
    f"SELECT t.line_id, t.pos, t.token AS word, l.polarity FROM ({TOKENS_CLEAN_SQL}) AS t "
    f"JOIN ({_LEXICON_SQL}) AS l ON t.token = l.word")


def sentiment_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Positive and negative lexicon hits over all cleaned tokens.

    With ``out_dir``, also written there as text, one tab-separated polarity and count per
    line; the folder must not exist yet.
    """
    lex = lexicon(_word_lists(spark, base_dir))
    totals = ops.sentiment_totals(_book_lines(spark, base_dir), lex)
    if out_dir:
        write_key_values(totals, out_dir, "polarity", "n")
    return totals


SENTIMENT_TOTALS_SQL = (
    f"SELECT polarity, count(*) AS n FROM ({LEXICON_HITS_SQL}) AS h GROUP BY polarity")


def sentiment_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive and negative lexicon hits per book file."""
    lex = lexicon(_word_lists(spark, base_dir))
    return ops.sentiment_totals(_book_lines(spark, base_dir), lex, by=("file_name",))


SENTIMENT_BY_FILE_SQL = (
    f"SELECT b.file_name, l.polarity, count(*) AS n FROM "
    f"(SELECT file_name, unnest({_CLEAN}) AS word FROM book_lines) AS b "
    f"JOIN ({_LEXICON_SQL}) AS l USING (word) GROUP BY b.file_name, l.polarity")


# --- part of speech -----------------------------------------------------------------------

def pos_by_length(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Part-of-speech tag distribution per token length over dictionary words of 5+ letters.

    With ``out_dir``, the report is also written there, one formatted line per length; the
    folder must not exist yet.
    """
    from quarry.sources.text import pos_dictionary
    dictionary = pos_dictionary(table(spark, base_dir, "pos_entries"))
    profile = ops.pos_by_length(_book_lines(spark, base_dir), dictionary)
    if out_dir:
        write_lines(ops.pos_report(profile), out_dir)
    return profile


_POS_COLUMNS = [("N", "noun"), ("p", "plural"), ("h", "noun_phrase"), ("V", "verb_participle"),
                ("t", "verb_transitive"), ("i", "verb_intransitive"), ("A", "adjective"),
                ("v", "adverb"), ("C", "conjunction"), ("P", "preposition"),
                ("!", "interjection"), ("r", "pronoun"), ("D", "definite_article"),
                ("I", "indefinite_article"), ("o", "nominative")]

POS_BY_LENGTH_SQL = (
    "WITH d AS (SELECT word, regexp_replace(max(tags), '[^NphVtiAvCP!rDIo]', '', 'g') AS tags "
    "FROM pos_entries GROUP BY word), "
    f"w AS (SELECT unnest({_CLEAN}) AS word FROM book_lines), "
    "j AS (SELECT w.word, d.tags FROM w JOIN d USING (word) "
    "WHERE length(w.word) >= 5 AND length(d.tags) BETWEEN 1 AND 2) "
    "SELECT CAST(length(word) AS INTEGER) AS length, CAST(sum(length(tags)) AS BIGINT) AS total, "
    + ", ".join(f"CAST(sum(length(tags) - length(replace(tags, '{c}', ''))) AS BIGINT) AS {n}"
                for c, n in _POS_COLUMNS)
    + " FROM j GROUP BY length(word)")


def pos_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The part-of-speech profile as one formatted report line per word length."""
    return ops.pos_report(pos_by_length(spark, base_dir))


def book_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbouring words of the book corpus that stand together far more often than by chance."""
    return set_pairs(_book_lines(spark, base_dir))


BOOK_PHRASES_SQL = (
    f"WITH t AS (SELECT {_CLEAN} AS t FROM book_lines), p AS (SELECT t[i] AS a, t[i + 1] AS b, count(*) AS n FROM "
    f"(SELECT t, unnest(range(1, len(t))) AS i FROM t) GROUP BY 1, 2), m AS (SELECT a, b, n, CAST(sum(n) OVER "
    f"(PARTITION BY a) AS DOUBLE) AS r, CAST(sum(n) OVER (PARTITION BY b) AS DOUBLE) AS c, CAST(sum(n) OVER () AS DOUBLE) "
    f"AS s FROM p), o AS (SELECT a, b, n, r * c / s AS e, 2 * list_sum(list_transform([[n, r * c], [r - n, r * (s - c)], "
    f"[c - n, (s - r) * c], [s - r - c + n, (s - r) * (s - c)]], lambda x: CASE WHEN x[1] > 0 THEN x[1] * ln(x[1] * s / x[2]) "
    f"ELSE 0 END)) AS score FROM m) SELECT a AS first_word, b AS second_word, n, score FROM o "
    f"WHERE n >= 3 AND n > e AND score > 10.83")
