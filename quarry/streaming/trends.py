"""Words of a message stream that rise above their usual share of messages.

The stream is reduced to counts per hour and word, stored batch by batch; the report is a query
over those counts, so the number of words, the history and the stop list can change without
reading the stream again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import tokens_clean
from quarry.streaming.jobs import run_stream, store_batches

HOUR = 3600
HOURLY_SCHEMA = "hour timestamp, word string, n bigint, batch bigint"


def hourly_counts(messages: DataFrame) -> DataFrame:
    """(hour, word, n): messages per hour with the word, and all the hour's messages where word is null."""
    seconds = F.unix_seconds("ts")
    words = F.coalesce(F.array_distinct(tokens_clean("text")), F.array().cast("array<string>"))
    return (messages.select(F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(HOUR))).alias("hour"),
                            F.explode(F.concat(F.array(F.lit(None).cast("string")), words)).alias("word"))
            .groupBy("hour", "word").agg(F.count(F.lit(1)).alias("n")))


def count_words_by_hour(stream: DataFrame, out_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Store the hourly word counts of every batch; a message delivered again is not counted again.

    The ids of all messages are kept as stream state, since a repeat may come at any time.
    """
    needed = stream.select("message_id", "ts", "text")  # finding repeats shuffles whole messages
    writer = (needed.dropDuplicates(["message_id"]).writeStream.outputMode("append")
              .foreachBatch(store_batches(out_path, hourly_counts)).option("checkpointLocation", checkpoint))
    return run_stream(writer, trigger_once)


def read_hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts stored by :func:`count_words_by_hour`, added up over its batches."""
    return spark.read.schema(HOURLY_SCHEMA).parquet(path).groupBy("hour", "word").agg(F.sum("n").alias("n"))


def trending_words(counts: DataFrame, stop_words: DataFrame, k: int = 10, hours: int = 24) -> DataFrame:
    """(hour, rank, word, n, excess): the k words that rose most above their share in the ``hours`` before.

    ``excess`` is the number of messages with the word beyond what that share of the hour's
    messages would be.  Hours without any message in the hours before have no rows.
    """
    before = Window.partitionBy("word").orderBy(F.unix_seconds("hour")).rangeBetween(-hours * HOUR, -1)
    scored = counts.withColumn("past", F.coalesce(F.sum("n").over(before), F.lit(0)))
    totals = scored.where("word IS NULL AND past > 0").select(
        "hour", F.col("n").alias("messages"), F.col("past").alias("past_messages"))
    excess = F.round(F.col("n") - F.col("messages") * F.col("past") / F.col("past_messages"), 6)
    order = Window.partitionBy("hour").orderBy(F.desc("excess"), F.asc("word"))
    return (scored.where("word IS NOT NULL").join(stop_words.select("word").distinct(), "word", "left_anti")
            .join(totals, "hour").select("hour", "word", "n", excess.alias("excess")).where("excess > 0")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("hour", "rank", "word", "n", "excess"))
