"""Business ratings kept current from a stream of review lines.

A later line replaces the earlier version of the same review, whichever of them arrives first.
Three tables grow by one folder a batch: ``versions`` (the newest version that a batch brought of
each review), ``changes`` (what the batch added to and took from every business) and ``rejected``.
A batch that is repeated after a failure replaces its own folders and only looks at earlier ones,
so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.sources.delimited import parse_review_lines
from quarry.streaming.jobs import run_stream

REVIEW_LINES_SCHEMA = "line_id bigint, line string"
# Stars are decimals: adding a rating and taking it away again leaves exactly nothing.
STARS = "decimal(38,15)"
VERSION = f"struct<line_id:bigint,business_id:string,stars:{STARS}>"


def read_review_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Review lines arriving as Parquet files in ``folder`` (or a pattern), in file arrival order."""
    reader = spark.readStream.schema(REVIEW_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _apply_batch(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows, bad_shape = parse_review_lines(batch)
        rated = rows.withColumn("stars", F.col("stars").try_cast(STARS))
        bad_stars = rated.where("stars IS NULL").select("line_id", F.lit("unreadable rating").alias("reason"))
        bad_shape.unionByName(bad_stars).write.mode("overwrite").parquet(f"{path}/rejected/batch={epoch_id}")
        (rated.where("stars IS NOT NULL").groupBy("review_id")
         .agg(F.max(F.struct("line_id", "business_id", "stars")).alias("version"))
         .write.mode("overwrite").parquet(f"{path}/versions/batch={epoch_id}"))
        versions = spark.read.schema(f"review_id string, version {VERSION}, batch bigint").parquet(f"{path}/versions")
        new = versions.where(F.col("batch") == epoch_id).select("review_id", F.col("version").alias("new"))
        old = (versions.where(F.col("batch") < epoch_id).join(new, "review_id", "left_semi")
               .groupBy("review_id").agg(F.max("version").alias("old")))
        replaced = new.join(old, "review_id", "left").where("old IS NULL OR new.line_id > old.line_id")
        (replaced.select(F.inline(F.array(
            F.struct(F.col("new.business_id").alias("business_id"), F.lit(1).alias("reviews"), F.col("new.stars").alias("stars")),
            F.struct(F.col("old.business_id").alias("business_id"), F.lit(-1).alias("reviews"),
                     (-F.col("old.stars")).alias("stars")))))
         .where("business_id IS NOT NULL").groupBy("business_id")
         .agg(F.sum("reviews").alias("reviews"), F.sum("stars").cast(STARS).alias("stars"))
         .write.mode("overwrite").parquet(f"{path}/changes/batch={epoch_id}"))
    return write


def keep_ratings(stream: DataFrame, out_path: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Update the stored ratings under ``out_path`` with every batch of review lines."""
    writer = stream.writeStream.foreachBatch(_apply_batch(out_path)).option("checkpointLocation", checkpoint)
    return run_stream(writer, trigger_once)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """(business_id, reviews, avg_rating) as of the last batch; businesses without a review are left out."""
    changes = spark.read.schema(f"business_id string, reviews bigint, stars {STARS}").parquet(f"{path}/changes")
    totals = changes.groupBy("business_id").agg(F.sum("reviews").alias("reviews"), F.sum("stars").alias("stars"))
    return totals.where("reviews > 0").select(
        "business_id", "reviews", (F.col("stars").cast("double") / F.col("reviews")).alias("avg_rating"))


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """(line_id, reason) of every line that was set aside."""
    return spark.read.schema("line_id bigint, reason string").parquet(f"{path}/rejected")
