"""Message-stream jobs over ``posts`` (messages in arrival order) and ``word_lists``.

Streaming jobs read ``posts`` as a file stream, run until all available input is processed
(progress kept in a checkpoint under the shared checkpoint folder) and return their output
table read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.records import plain_decimal
from quarry.operators.learned import label_texts, learn_sentiment
from quarry.session import table, work_dir
from quarry.sources.delimited import parse_mixed_records
from quarry.sources.text import stop_words
from quarry.streaming import jobs, ratings, trends
from quarry.streaming import sentiment as sent

TOPIC = "quorvex"


def _lexicon(spark, base_dir):
    return sent.read_lexicon(table(spark, base_dir, "word_lists"))


def _posts_stream(spark, base_dir) -> DataFrame:
    # As a pattern, the path works for a single file and for a folder of part files alike.
    return jobs.read_posts_stream(spark, f"{base_dir}/posts.parque[t]")


def score_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message with its lexicon score and sentiment label."""
    lexicon = _lexicon(spark, base_dir)
    scored = sent.score_messages(table(spark, base_dir, "posts"), lexicon)
    return scored.select("message_id", "ts", "score", "sentiment")


def learned_post_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message labelled by a model learned from review texts and their star ratings.

    Reviews of four stars or more are positive examples, those of two or less negative ones.
    """
    fields = parse_mixed_records(table(spark, base_dir, "mixed_records")).rows.select("fields")
    stars = plain_decimal(F.get("fields", F.lit(20)))
    rated = (fields.where(F.get("fields", F.lit(22)) == "review")
             .select(F.get("fields", F.lit(12)).alias("text"),
                     F.when(stars >= 4, 1).when(stars <= 2, 0).alias("label")).where("label IS NOT NULL"))
    return label_texts(table(spark, base_dir, "posts"), learn_sentiment(rated)).select(
        "message_id", "ts", "probability", "sentiment")


def windowed_sentiment_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentiment counts of all messages over one-hour windows starting every 10 minutes."""
    lexicon = _lexicon(spark, base_dir)
    scored = sent.score_messages(table(spark, base_dir, "posts"), lexicon)
    return sent.windowed_sentiment(scored, "1 hour", "10 minutes")


def stream_keyword_sentiment_windows(spark: SparkSession, base_dir: str,
                                     out_dir: str | None = None) -> DataFrame:
    """Per 10-minute window counts of on-topic messages from the message stream, each window
    stored under its own folder below a folder named after the keyword."""
    root = out_dir or work_dir(spark, "keyword-windows")
    lexicon = _lexicon(spark, base_dir)
    _, path = jobs.keyword_windows(_posts_stream(spark, base_dir), lexicon, TOPIC,
                                   f"{root}/out", f"{root}/checkpoint")
    return spark.read.schema(jobs.WINDOW_SCHEMA).parquet(path).select(
        "window_start", "window_end", "total", "positive", "negative", "neutral")


def windowed_sentiment_watermark(spark: SparkSession, base_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Per 10-minute window counts of on-topic messages with a one-hour lateness allowance,
    appended once each window is finished."""
    root = out_dir or work_dir(spark, "watermark-windows")
    lexicon = _lexicon(spark, base_dir)
    jobs.finished_windows(_posts_stream(spark, base_dir), lexicon, TOPIC,
                          f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def stream_sentiment_totals(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running totals of on-topic messages per sentiment over the whole stream."""
    root = out_dir or work_dir(spark, "sentiment-totals")
    lexicon = _lexicon(spark, base_dir)
    jobs.running_totals(_posts_stream(spark, base_dir), lexicon, TOPIC,
                        f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def sentiment_by_user(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running totals of on-topic messages per user and sentiment over the whole stream."""
    root = out_dir or work_dir(spark, "user-sentiment")
    lexicon = _lexicon(spark, base_dir)
    jobs.keyed_totals(_posts_stream(spark, base_dir), lexicon, TOPIC, f"{root}/out", f"{root}/checkpoint", by=("user_name",))
    return jobs.read_keyed_totals(spark, f"{root}/out", by=("user_name",))


def stream_topic_filter(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """On-topic messages appended from the stream to a table, columns unchanged."""
    root = out_dir or work_dir(spark, "topic-filter")
    jobs.topic_filter(_posts_stream(spark, base_dir), TOPIC, f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def trending_words(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per hour, the 10 words that rose most above their share of the messages of the day before."""
    root = out_dir or work_dir(spark, "trends")
    trends.count_words_by_hour(_posts_stream(spark, base_dir), f"{root}/out", f"{root}/checkpoint")
    return trends.trending_words(trends.read_hourly_counts(spark, f"{root}/out"),
                                 stop_words(table(spark, base_dir, "word_lists")))


def live_business_ratings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reviews and mean rating per business after the whole stream of review lines, newer versions replacing older."""
    root = out_dir or work_dir(spark, "live-ratings")
    lines = ratings.read_review_stream(spark, f"{base_dir}/review_lines.parque[t]")
    ratings.keep_ratings(lines, f"{root}/out", f"{root}/checkpoint")
    return ratings.read_ratings(spark, f"{root}/out")


# --- The same results in DuckDB SQL ------------------------------------------------------

_LEX = ("(SELECT DISTINCT line AS word, list_name AS polarity FROM word_lists WHERE list_name IN "
        "('positive', 'negative') AND line <> '' AND NOT starts_with(line, ';'))")
_TOKENS = (r"""list_filter(regexp_split_to_array(translate(lower(coalesce(text, '')), """
           r"""'_|$#<>^=[]*/\,;.-:()?!"''', '                        '), '[ \t\n\r\f]+'), """
           r"""lambda t: t <> '')""")
_SCORED = (
    f"(SELECT p.*, CAST(coalesce((SELECT sum(CASE l.polarity WHEN 'positive' THEN 1 ELSE -1 END) "
    f"FROM (SELECT unnest({_TOKENS}) AS word) AS t JOIN {_LEX} AS l USING (word)), 0) AS INTEGER) "
    f"AS score FROM posts AS p)")
_LABELLED = ("(SELECT *, CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' "
             f"ELSE 'neutral' END AS sentiment FROM {_SCORED})")
_TOPIC = f"(SELECT * FROM {_LABELLED} WHERE contains(lower(text), '{TOPIC}'))"
_COUNTS = ("count(*) AS total, count(*) FILTER (WHERE sentiment = 'positive') AS positive, "
           "count(*) FILTER (WHERE sentiment = 'negative') AS negative, "
           "count(*) FILTER (WHERE sentiment = 'neutral') AS neutral")

SCORED_POSTS_SQL = f"SELECT message_id, ts, score, sentiment FROM {_LABELLED}"
TOPIC_WINDOW_COUNTS_SQL = (
    f"SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, "
    f"time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end, {_COUNTS} "
    f"FROM {_TOPIC} GROUP BY 1")
SLIDING_WINDOW_COUNTS_SQL = (
    f"SELECT w AS window_start, w + INTERVAL 1 HOUR AS window_end, {_COUNTS} FROM "
    f"(SELECT *, unnest([time_bucket(INTERVAL 10 MINUTE, ts) - INTERVAL (10 * k) MINUTE "
    f"FOR k IN range(6)]) AS w FROM {_LABELLED}) GROUP BY w")
TOPIC_SENTIMENT_TOTALS_SQL = f"SELECT sentiment, count(*) AS n FROM {_TOPIC} GROUP BY sentiment"
USER_SENTIMENT_SQL = f"SELECT user_name, sentiment, count(*) AS n FROM {_TOPIC} GROUP BY user_name, sentiment"
TOPIC_MESSAGES_SQL = (f"SELECT message_id, ts, user_name, lang, text FROM posts "
                      f"WHERE contains(lower(text), '{TOPIC}')")
TRENDING_WORDS_SQL = (
    f"WITH m AS (SELECT DISTINCT message_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour, text FROM posts), "
    f"h AS (SELECT hour, count(*) AS n FROM m GROUP BY hour), w AS (SELECT hour, word, count(*) AS n FROM "
    f"(SELECT hour, unnest(list_distinct({_TOKENS})) AS word FROM m) GROUP BY ALL), "
    f"t AS (SELECT h.hour, h.n, sum(p.n) AS past FROM h JOIN h AS p ON p.hour < h.hour "
    f"AND p.hour >= h.hour - INTERVAL 24 HOUR GROUP BY 1, 2), "
    f"e AS (SELECT w.hour, w.word, w.n, round(w.n - t.n * coalesce(sum(p.n), 0) / t.past, 6) AS excess FROM w "
    f"JOIN t USING (hour) LEFT JOIN w AS p ON p.word = w.word AND p.hour < w.hour AND p.hour >= w.hour - INTERVAL 24 HOUR "
    f"WHERE w.word NOT IN (SELECT line FROM word_lists WHERE list_name = 'stop') GROUP BY w.hour, w.word, w.n, t.n, t.past) "
    f"SELECT hour, row_number() OVER (PARTITION BY hour ORDER BY excess DESC, word) AS rank, word, n, excess FROM e "
    f"WHERE excess > 0 QUALIFY rank <= 10")
LIVE_RATINGS_SQL = (
    r"WITH r AS (SELECT line_id, list_filter(string_split(regexp_replace(line, '\r$', ''), '^'), lambda s: s <> '') AS f "
    r"FROM review_lines), v AS (SELECT line_id, f[1] AS review_id, f[3] AS business_id, "
    r"CAST(regexp_extract(f[4], '[0-9.]+') AS DOUBLE) AS stars FROM r WHERE len(f) = 4 "
    r"AND regexp_full_match(f[4], '\s*[0-9]+(\.[0-9]+)?\s*')) SELECT business_id, count(*) AS reviews, avg(stars) AS avg_rating "
    r"FROM (FROM v QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_id DESC) = 1) GROUP BY business_id")
