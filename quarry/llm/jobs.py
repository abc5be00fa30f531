"""The corpus operators applied to the tables under ``base_dir``, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (articles, compression, decontamination, lines, mixing, phrases, repeats, repetition, secrets,
                        simhash, warc, whitening)
from quarry.session import table, work_dir

HELD_OUT = "coalesce(crc32(cast(cast(doc_id AS string) AS binary)) % 4 = 2, false)"
ACCEPTED_SCORE = 0.7
# Wanted shares of the training tokens by language.
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, base_dir, "documents"), shingle_words=4, max_bits=4)


def common_lines_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts and a digest of every document after dropping lines of ten or more documents."""
    cleaned = lines.drop_common_lines(table(spark, base_dir, "documents"), min_documents=10, min_length=1)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels.

    The quarter of documents marked ``held_out`` is never learned from, so it can measure
    how good the scores are.
    """
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    model = compression.train(docs, table(spark, base_dir, "labels").where(f"NOT {HELD_OUT}"))
    return compression.score(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))


def repetition_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it passes the rules."""
    return repetition.repetition_rules(table(spark, base_dir, "documents"))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every occurrence of a benchmark passage in the documents, up to a tenth of it edited."""
    return decontamination.find_passages(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts per pattern, a digest of the pattern matches, and
    all spans as text (kind:start:end), learned ones included."""
    docs = table(spark, base_dir, "documents")
    findings = secrets.labelled_findings(docs).persist()
    network = secrets.train_on_all(findings)
    findings.unpersist()

    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "learned")
    return secrets.find_secrets(docs, network).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(text(fixed).cast("binary"), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives, equal payloads once, and list what the archives hold."""
    folder = work_dir(spark, "warc")
    warc.write_archives(table(spark, base_dir, "pages"), folder)

    def page(column):
        return F.regexp_extract(column, r"^page:(-?\d+)$", 1).try_cast("bigint")

    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def language_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that the languages reach their shares of the tokens."""
    docs = table(spark, base_dir, "documents")
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    return mixing.mixing_rates(docs, labelled, LANGUAGE_TARGETS).drop("text_hash")


def repeated_strings_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Byte counts and a digest of every document after removing 100-byte strings seen earlier."""
    return repeats.remove_repeats(table(spark, base_dir, "documents"), length=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page as plain text, without what its site puts around it."""
    return articles.extract_articles(table(spark, base_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 16 leading whitened coordinates of every embedding."""
    return whitening.whiten(table(spark, base_dir, "embeddings"), components=16)


def set_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stick together most."""
    return phrases.mine_phrases(table(spark, base_dir, "documents"), min_count=10, absorb_percent=50, top=2000)
