"""Removal of lines that many documents share, such as licence texts and page furniture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir
from quarry.sources.delimited import evaluate_once

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def drop_common_lines(docs: DataFrame, min_documents: int = 10, min_length: int = 1) -> DataFrame:
    """``docs`` (doc_id, text, ...) with the lines found in ``min_documents`` or more removed.

    Lines end at line feeds.  Two lines are the same if they match after stripping ASCII
    white space and lower-casing A-Z; keys shorter than ``min_length`` code points are never
    dropped.  The remaining lines keep their order and wording.  All columns of ``docs`` are
    kept, ``text`` holds the new text, and ``n_lines`` (before) and ``n_dropped`` are added,
    replacing columns of those names.

    A null or empty text is one empty line and comes back as an empty text.  Rows that agree
    in doc_id and text are one document when counting, and are all cleaned alike; a null
    doc_id is an id like any other.  An empty table gives an empty result.

    Every text is cut and hashed once; the 128-bit line hashes are stored in the shared folder, for
    counting and for finding the places of common lines.  Texts travel once, to meet the places to drop.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "lines")
    keys = F.transform(F.split(F.translate(F.coalesce(F.col("text"), F.lit("")), UPPER, LOWER), "\n", -1),
                       lambda line: F.btrim(line, F.lit(BLANKS)))
    # Hashing each text before its lines are spread out keeps it to once per text.
    (docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"), keys.alias("keys"))
     .select("id", "text", F.posexplode("keys").alias("at", "key")).where(F.length("key") >= min_length)
     .select("id", "text", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
     .write.parquet(f"{folder}/places"))
    places = spark.read.parquet(f"{folder}/places")
    (places.select("h1", "h2", "id", "text").distinct().groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("documents"))
     .where(F.col("documents") >= min_documents).select("h1", "h2").write.parquet(f"{folder}/common"))
    # As a stored table, the common lines have a known size: Spark sends them to the places if they are few.
    drops = (places.join(spark.read.parquet(f"{folder}/common"), ["h1", "h2"]).groupBy("id", "text")
             .agg(F.collect_set("at").alias("__drops")).withColumnsRenamed({"id": "__drop_id", "text": "__drop_text"}))
    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops["__drop_id"])
                       & (F.xxhash64(docs["text"]) == drops["__drop_text"]), "left")
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = evaluate_once(joined, ["*"], [F.split(text, "\n", -1).alias("__lines"),
                                        F.coalesce("__drops", F.array().cast("array<int>")).alias("__dropped")])
    places_kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("__dropped"))
    kept = F.array_join(F.transform(places_kept, lambda at: F.get(F.col("__lines"), at)), "\n")
    return cut.withColumns({
        "text": F.when(F.size("__dropped") == 0, text).otherwise(kept),
        "n_lines": F.size("__lines").cast("bigint"),
        "n_dropped": F.size("__dropped").cast("bigint"),
    }).drop("__drop_id", "__drop_text", "__drops", "__lines", "__dropped")
