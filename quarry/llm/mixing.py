"""Mixing documents so that their domains reach target shares of the tokens.

Documents belong to domains softly: a word model learned from a labelled table gives every
document a probability for each domain.  Nonnegative rates, one per document, are then fitted
so that the expected tokens of every domain match its target.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir

logger = logging.getLogger(__name__)
PATIENCE = 10  # steps without progress before the targets count as out of reach


def words(text: Column) -> Column:
    """Lower-cased words of a text, split at white space; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def word_model(labelled: DataFrame, domains: list[str], vocabulary: int = 2000, sample_rows: int = 3_000) -> DataFrame:
    """(word, weights): for the most frequent words, their log-probability in each of ``domains``.

    Learned from about ``sample_rows`` rows of ``labelled`` (doc_id, text, domain): those with
    the smallest hashes of doc_id in the whole table.  At most ``vocabulary`` rows come back.
    """
    usable = labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
    place = F.xxhash64("doc_id")
    last = usable.select(place.alias("place")).orderBy("place").limit(sample_rows).agg(F.max("place")).first()[0]
    sample = usable.where(place <= F.lit(last))
    counts = (sample.select("domain", words(F.col("text")).alias("words")).select("domain", F.explode("words").alias("word"))
              .groupBy("word").agg(*[F.count_if(F.col("domain") == d).cast("double").alias(f"n{i}")
                                     for i, d in enumerate(domains)], F.count(F.lit(1)).alias("n"))
              .orderBy(F.desc("n"), "word").limit(vocabulary))
    totals = counts.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0.0)) for i in range(len(domains))]).first()
    return counts.select("word", F.array(*[
        F.log((F.col(f"n{i}") + 0.5) / (total + 0.5 * vocabulary)) for i, total in enumerate(totals)]).alias("weights"))


def memberships(docs: DataFrame, model: DataFrame, n_domains: int, evidence: float = 5.0) -> DataFrame:
    """(doc_id, text_hash, n_tokens, shares) per distinct document of ``docs`` (doc_id, text).

    ``shares`` holds the probability of each domain.  The known words of a text count like
    ``evidence`` words altogether, however many there are, so mixed texts stay mixed; a text
    without known words belongs to all domains alike.  Repeated rows add up their tokens.
    """
    # Hashing each text before its words are spread out keeps it to once per text.
    rows = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
            .select("doc_id", "text_hash", F.explode_outer("words").alias("word")))
    # The model has a bounded number of words: safe to broadcast.
    known = rows.join(F.broadcast(model), "word", "left").groupBy("doc_id", "text_hash").agg(
        F.count("word").alias("n_tokens"),
        *[F.coalesce(F.avg(F.get("weights", F.lit(i))), F.lit(0.0)).alias(f"w{i}") for i in range(n_domains)])
    best = F.greatest(*[F.col(f"w{i}") for i in range(n_domains)], F.lit(float("-inf")))
    odds = [F.exp(evidence * (F.col(f"w{i}") - best)) for i in range(n_domains)]
    total = sum(odds[1:], odds[0])
    return known.select("doc_id", "text_hash", "n_tokens", F.array(*[o / total for o in odds]).alias("shares"))


def _dot(shares: Column, values: Column, n: int) -> Column:
    terms = [F.get(shares, F.lit(i)) * F.get(values, F.lit(i)) for i in range(n)]
    return sum(terms[1:], terms[0])


def fit_rates(members: DataFrame, targets: list[float], tolerance: float = 1e-4) -> DataFrame:
    """``members`` (n_tokens, shares, ...) with ``rate``: how often to use each document.

    Projected-gradient least squares: from all rates at 1, each step measures every domain's
    expected tokens over all documents, moves each rate against its domains' relative errors
    and cuts it off at 0.  One step needs one number per domain, and a document's rate follows
    from the errors of the steps so far, so nothing but those errors is carried between steps.
    Ends when every domain is within ``tolerance`` of the corpus's tokens from its target, or when the
    errors no longer fall: documents that all belong to several domains can't be mixed to any
    shares.  The shares reached are then logged as a warning.  Either way, the expected total stays the same.
    """
    n = len(targets)
    sizes = [x or 0.0 for x in members.agg(*[F.sum(F.col("n_tokens") * F.get("shares", F.lit(i))) for i in range(n)]).first()]
    tokens = sum(sizes)
    reachable = sum(t for t, size in zip(targets, sizes) if size > 0)
    goals = [tokens * t / reachable if size > 0 and reachable else 0.0 for t, size in zip(targets, sizes)]
    errors: list[list[float]] = []

    def rate() -> Column:
        if not errors:
            return F.lit(1.0)
        history = F.array(*[F.array(*map(F.lit, e)) for e in errors])
        return F.aggregate(history, F.lit(1.0), lambda r, e: F.greatest(F.lit(0.0), r - _dot(F.col("shares"), e, n)))

    def furthest() -> float:
        return max(abs(e - g) for e, g in zip(expected, goals))

    expected, best, stalled = sizes, float("inf"), 0
    while furthest() > tolerance * tokens and stalled < PATIENCE:
        # Relative errors keep the step at 1 stable: shares of a document add up to 1.
        errors.append([(e - g) / size if size > 0 else 0.0 for e, g, size in zip(expected, goals, sizes)])
        use = F.col("n_tokens") * F.col("rate")
        expected = [x or 0.0 for x in members.withColumn("rate", rate()).agg(
            *[F.sum(use * F.get("shares", F.lit(i))) for i in range(n)]).first()]
        stalled = 0 if furthest() < 0.99 * best else stalled + 1
        best = min(best, furthest())
    total = sum(expected)
    if stalled == PATIENCE:
        logger.warning("the wanted shares can't be reached; the nearest found are %s",
                       [round(e / total, 4) for e in expected] if total else expected)
    return members.withColumn("rate", rate() * F.lit(tokens / total if total else 1.0))


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """(doc_id, text_hash, n_tokens, shares, rate) per distinct document of ``docs`` (doc_id, text).

    ``labelled`` (doc_id, text, domain) teaches the domains named in ``targets``, whose values are
    wanted shares of all tokens and are scaled to add up to 1.  ``rate`` is the expected
    number of times to use a document; the expected total stays that of ``docs``.  ``shares``
    maps each domain to its probability.

    Null and empty texts have no tokens and get a rate like any other.  Rows that agree in
    doc_id and text are one document.  Domains without any tokens cannot be filled, and the
    others share their part.  Shares that no rates reach are approached as far as possible, with a
    warning in the log.  Other columns are ignored; an empty table gives an empty result.
    """
    domains = sorted(targets)
    root = work_dir(docs.sparkSession, "mixing")
    word_model(labelled, domains).write.parquet(f"{root}/words")
    model = docs.sparkSession.read.parquet(f"{root}/words")
    memberships(docs, model, len(domains)).write.parquet(f"{root}/members")
    members = docs.sparkSession.read.parquet(f"{root}/members")
    names = F.array(*map(F.lit, domains))
    return fit_rates(members, [targets[d] for d in domains]).withColumn(
        "shares", F.map_from_arrays(names, F.col("shares")))


def mix(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with ``rate``, replacing a column of that name; documents of rate 0 are left out."""
    rates = mixing_rates(docs, labelled, targets).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__text"), F.col("rate").alias("__rate"))
    return (docs.join(rates, docs["doc_id"].eqNullSafe(rates["__id"]) & (F.xxhash64(docs["text"]) == rates["__text"]))
            .where("__rate > 0").withColumn("rate", F.col("__rate")).drop("__id", "__text", "__rate"))
