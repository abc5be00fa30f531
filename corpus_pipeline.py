"""The corpus pipeline: from raw documents to a weighted training set.

Stages, in order: drop documents that the quality classifier rejects, remove lines that many
documents share, keep one document of each near-duplicate group, drop documents that hold
benchmark passages, and give every remaining document a rate at which to use it.

Each stage is a function of (spark, docs, base_dir): ``docs`` is what the previous stage kept,
``base_dir`` holds the other tables.  Null texts count as empty; empty documents, repeated rows and
columns beyond (doc_id, text, lang, n_chars) pass through every stage like any others, and an empty
table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import compression, decontamination, lines, mixing, simhash
from quarry.llm.jobs import ACCEPTED_SCORE, HELD_OUT, LANGUAGE_TARGETS
from quarry.session import table, work_dir


def _beside(docs: DataFrame, added: list[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operator(docs)`` with the columns of ``docs`` alone: those it adds go, and the documents' own
    columns of these names come back as they were."""
    own = {name: f"__own_{name}" for name in added if name in docs.columns}
    result = operator(docs.withColumnsRenamed(own)).drop(*added)
    return result.withColumnsRenamed({aside: name for name, aside in own.items()}).select(*docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = compression.train(docs, table(spark, base_dir, "labels").where(f"NOT {HELD_OUT}"))
    return _beside(docs, ["score"], lambda d: compression.score(d, model).where(F.col("score") >= ACCEPTED_SCORE))


def remove_common_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; ``n_chars`` follows the text."""
    cleaned = _beside(docs, ["n_lines", "n_dropped"], lambda d: lines.drop_common_lines(d, min_documents=10, min_length=1))
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    return simhash.keep_first(docs, shingle_words=4, max_bits=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontamination.drop_contaminated(docs, table(spark, base_dir, "benchmark"))


def weight_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with the ``rate`` at which each is used, so that languages reach their shares.

    A column of that name is replaced, and documents with rate 0 are left out.
    """
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    return mixing.mix(docs, labelled, LANGUAGE_TARGETS)


STAGES = [
    ("quality", keep_good_quality),
    ("common_lines", remove_common_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("language_mix", weight_languages),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored before the next."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
