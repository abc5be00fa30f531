"""Streaming jobs: sources, sinks and runners with checkpointed progress.

Every runner keeps its progress in a checkpoint folder, so a stopped or failed query
resumes where it left off.  Sinks are exactly-once: the file sink commits each batch
through its metadata log, and ``foreachBatch`` sinks overwrite exactly the rows (window
folders or the whole small result) that the batch recomputed, so replaying a batch after a
failure writes the same data again instead of adding to it.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.streaming import sentiment as sent

POSTS_SCHEMA = "message_id bigint, ts timestamp, user_name string, lang string, text string"
WINDOW_SCHEMA = ("window_end timestamp, total bigint, positive bigint, negative bigint, "
                 "neutral bigint, window_start timestamp")


def read_posts_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages arriving as Parquet files in ``folder`` (a folder, or a pattern of files and
    folders), read as a stream in file arrival order."""
    reader = spark.readStream.schema(POSTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_stream(writer, trigger_once: bool) -> StreamingQuery:
    """Start a query; with ``trigger_once``, wait until all available input is processed."""
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if trigger_once:
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def _overwrite_windows(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_start").parquet(path))
    return write


def keyword_windows(stream: DataFrame, lexicon: sent.Lexicon, keyword: str,
                    out_root: str, checkpoint: str, length: str = "10 minutes",
                    trigger_once: bool = True) -> tuple[StreamingQuery, str]:
    """Sentiment counts of on-topic messages per tumbling window, every row counting.

    Output: ``<out_root>/<keyword>/window_start=.../`` holding that window's latest counts; signs
    with a meaning in paths are percent-encoded in the keyword's folder name.
    Each batch rewrites only the windows it updated.
    """
    scored = sent.score_messages(sent.on_topic(stream, keyword), lexicon)
    counts = sent.windowed_sentiment(scored, length)
    path = f"{out_root}/{quote(keyword, safe='').replace('.', '%2E')}"
    writer = (counts.writeStream.outputMode("update").foreachBatch(_overwrite_windows(path))
              .option("checkpointLocation", checkpoint))
    return run_stream(writer, trigger_once), path


def finished_windows(stream: DataFrame, lexicon: sent.Lexicon, keyword: str,
                     out_path: str, checkpoint: str, length: str = "10 minutes",
                     lateness: str = "1 hour", trigger_once: bool = True) -> StreamingQuery:
    """Sentiment counts of on-topic messages per window, appended once per window after the
    watermark (latest event time minus ``lateness``) passes its end."""
    scored = sent.score_messages(sent.on_topic(stream, keyword), lexicon)
    counts = sent.windowed_sentiment(scored, length, watermark=lateness)
    writer = (counts.writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return run_stream(writer, trigger_once)


def _overwrite_table(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def running_totals(stream: DataFrame, lexicon: sent.Lexicon, keyword: str,
                   out_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running count of on-topic messages per sentiment; each batch replaces the small table."""
    scored = sent.score_messages(sent.on_topic(stream, keyword), lexicon)
    totals = sent.sentiment_totals(scored)
    writer = (totals.writeStream.outputMode("complete").foreachBatch(_overwrite_table(out_path))
              .option("checkpointLocation", checkpoint))
    return run_stream(writer, trigger_once)


def store_batches(path: str, reduce=lambda batch: batch):
    """A writer that stores every batch, reduced, in a folder of its own; a repeated batch replaces it."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        reduce(batch).write.mode("overwrite").parquet(f"{path}/batch={epoch_id}")
    return write


def keyed_totals(stream: DataFrame, lexicon: sent.Lexicon, keyword: str, out_path: str, checkpoint: str,
                 by: tuple[str, ...], trigger_once: bool = True) -> StreamingQuery:
    """Running count of on-topic messages per ``by`` group and sentiment, for many groups.

    Each batch stores only the counts that it changed, in a folder of its own; a repeated batch
    replaces its own folder.  :func:`read_keyed_totals` gives the latest counts.
    """
    scored = sent.score_messages(sent.on_topic(stream, keyword), lexicon)
    writer = (sent.sentiment_totals(scored, by).writeStream.outputMode("update").foreachBatch(store_batches(out_path))
              .option("checkpointLocation", checkpoint))
    return run_stream(writer, trigger_once)


def read_keyed_totals(spark: SparkSession, path: str, by: tuple[str, ...]) -> DataFrame:
    """The latest counts stored by :func:`keyed_totals`: as counts only grow, the largest ones."""
    schema = ", ".join(f"{column} string" for column in (*by, "sentiment")) + ", n bigint"
    return spark.read.schema(schema).parquet(path).groupBy(*by, "sentiment").agg(F.max("n").alias("n"))


def topic_filter(stream: DataFrame, keyword: str, out_path: str, checkpoint: str,
                 trigger_once: bool = True) -> StreamingQuery:
    """Append every on-topic message, unchanged, to a Parquet table."""
    writer = (sent.on_topic(stream, keyword).writeStream.outputMode("append").format("parquet")
              .option("path", out_path).option("checkpointLocation", checkpoint))
    return run_stream(writer, trigger_once)
