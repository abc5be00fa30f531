"""Review and business operators: filters, per-business ratings, rankings, rollups.

Per-business aggregates are plain ``groupBy`` aggregations; Spark computes partial sums and
counts before the shuffle, so a business holding a large share of all reviews costs one
partial row per task.  Rollups that need business attributes (postal code, category) first
reduce reviews to one (sum, count) row per business and only then join, so the join never
sees the hot business's reviews one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.records import (last_token, parse_rating, plain_number, split_categories, strip_trailing_cr,
                                      two_decimals)
from quarry.operators.ranking import rank_all, top_k
from quarry.sources.delimited import Parsed, caret_fields, evaluate_once


def valid(reviews: DataFrame) -> DataFrame:
    """Reviews with a readable rating."""
    return reviews.where(F.col("stars").isNotNull())


def filter_contains(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Rows whose ``column`` contains ``needle`` (case-sensitive substring)."""
    return df.where(F.col(column).contains(needle))


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate frames by column name, keeping duplicates."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def count_by_address(businesses: DataFrame, needle: str = "Palo Alto") -> DataFrame:
    """Business lines per exact full address, among addresses containing ``needle``."""
    return (filter_contains(businesses, "full_address", needle)
            .groupBy("full_address").agg(F.count(F.lit(1)).alias("n")))


def businesses_in_place(businesses: DataFrame, needle: str = "NY") -> DataFrame:
    """Id and address of every business line whose address contains ``needle``."""
    return filter_contains(businesses, "full_address", needle).select("business_id", "full_address")


def postal_code_counts(fields: DataFrame) -> DataFrame:
    """Lines per postal code, the code being the last space-separated piece of field 2.

    Takes cut lines (``fields`` arrays); every line with at least two fields counts.
    """
    code = last_token(F.get(F.col("fields"), 1))
    return (fields.where(F.size("fields") >= 2)
            .select(code.alias("postal_code"))
            .where(F.col("postal_code").isNotNull())
            .groupBy("postal_code").agg(F.count(F.lit(1)).alias("n")))


def top_postal_codes(fields: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent postal codes, by count descending then code ascending."""
    return top_k(postal_code_counts(fields), k, [F.desc("n"), F.asc("postal_code")])


def mean_rating(reviews: DataFrame) -> DataFrame:
    """Exact mean rating per business over readable ratings."""
    return valid(reviews).groupBy("business_id").agg(F.avg("stars").alias("avg_rating"))


def mean_rating_truncated(reviews: DataFrame) -> DataFrame:
    """Per business, the mean of the whole-number parts of its ratings (an integer running
    sum divided by the count)."""
    return valid(reviews).groupBy("business_id").agg(
        (F.sum(F.floor("stars")) / F.count(F.lit(1))).cast("double").alias("avg_rating"))


def _means(reviews: DataFrame, truncate: bool) -> DataFrame:
    return mean_rating_truncated(reviews) if truncate else mean_rating(reviews)


def top_rated(reviews: DataFrame, k: int = 10, truncate: bool = False) -> DataFrame:
    """The k businesses with the highest mean rating (ties by business id ascending)."""
    return top_k(_means(reviews, truncate), k, [F.desc("avg_rating"), F.asc("business_id")])


def bottom_rated(reviews: DataFrame, k: int = 10, truncate: bool = False) -> DataFrame:
    """The k businesses with the lowest mean rating, worst first (ties by business id)."""
    return top_k(_means(reviews, truncate), k, [F.asc("avg_rating"), F.asc("business_id")])


def rank_by_rating(reviews: DataFrame) -> DataFrame:
    """Every business ranked by mean rating descending, then business id ascending.

    Pass reviews parsed with a rating default (unreadable ratings then count as that value).
    """
    means = reviews.groupBy("business_id").agg(F.avg("stars").alias("avg_rating"))
    return rank_all(means, [F.desc("avg_rating"), F.asc("business_id")])


def rating_summary(reviews: DataFrame) -> DataFrame:
    """Sum, count and mean of readable ratings per business, plus a tab-separated report."""
    agg = valid(reviews).groupBy("business_id").agg(
        F.sum("stars").alias("total"), F.count(F.lit(1)).alias("n"))
    agg = agg.withColumn("avg_rating", F.col("total") / F.col("n"))
    report = F.concat_ws("\t", plain_number("total"), F.col("n").cast("string"),
                         two_decimals("avg_rating"))
    return agg.select("business_id", "total", "n", "avg_rating", report.alias("report"))


def top_reviewers(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most review lines (ties by user id ascending)."""
    counts = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, k, [F.desc("n"), F.asc("user_id")])


def approx_distinct_reviewers(reviews: DataFrame, log2_buckets: int = 12) -> DataFrame:
    """Estimated distinct users per business (HyperLogLog sketch; exact for a few users, and
    within a few percent for many)."""
    return reviews.groupBy("business_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_buckets)).cast("bigint").alias("users"))


def approx_rating_median(reviews: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median readable rating per business (rank error at most n/accuracy; the
    default keeps it at 0.1% of a business's reviews with small per-group buffers)."""
    return valid(reviews).groupBy("business_id").agg(
        F.percentile_approx("stars", 0.5, accuracy).alias("median"))


def _per_business(reviews: DataFrame) -> DataFrame:
    return valid(reviews).groupBy("business_id").agg(
        F.sum("stars").alias("total"), F.count(F.lit(1)).alias("n"))


def _rollup(per_business: DataFrame, attrs: DataFrame, attr: str) -> DataFrame:
    joined = per_business.join(attrs, "business_id")
    return (joined.groupBy(attr)
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
            .select(attr, F.col("n").cast("bigint").alias("n"),
                    (F.col("total") / F.col("n")).alias("avg_rating")))


def mean_rating_by_postal_code(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review count and mean rating per postal code of the reviewed business.

    A review counts once for each distinct postal code its business id carries; reviews of
    unknown businesses drop out.
    """
    codes = (businesses.select("business_id", last_token("full_address").alias("postal_code"))
             .where(F.col("postal_code").isNotNull()).distinct())
    return _rollup(_per_business(reviews), codes, "postal_code")


def category_review_counts(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review count and mean rating per business category (each distinct category of a
    business id counts its reviews once)."""
    cats = (businesses.select("business_id", F.explode(split_categories("categories")).alias("category"))
            .distinct())
    return _rollup(_per_business(reviews), cats, "category")


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """Readable ratings per business and half star (each rating counts at the half star at or below it)."""
    half_star = F.col("stars") - F.col("stars") % F.lit(0.5)
    return valid(reviews).groupBy("business_id", half_star.alias("half_star")).agg(F.count(F.lit(1)).alias("n"))


def catalog_lines(lines: DataFrame) -> Parsed:
    """Businesses whose id and address are given; categories may be empty or left out, and
    nothing but empty fields may follow them.  Other lines are set aside with a reason."""
    cut = evaluate_once(lines, ["line_id"], [F.split(strip_trailing_cr("line"), r"\^").alias("f")])
    extra = F.exists(F.slice("f", 4, F.greatest(F.size("f") - 3, F.lit(0))), lambda x: x != "")
    checked = evaluate_once(cut, ["line_id"], [
        F.get("f", F.lit(0)).alias("business_id"), F.get("f", F.lit(1)).alias("full_address"),
        F.coalesce(F.get("f", F.lit(2)), F.lit("")).alias("categories"),
        F.when(F.get("f", F.lit(0)) == "", "no business id")
        .when(F.coalesce(F.get("f", F.lit(1)), F.lit("")) == "", "no address")
        .when(extra, "text after the categories").alias("reason")])
    return Parsed(checked.where("reason IS NULL").drop("reason"),
                  checked.where("reason IS NOT NULL").select("line_id", "reason"))


def rated_lines(lines: DataFrame) -> Parsed:
    """Review lines of four fields with a readable rating: (line_id, fields, business_id, stars)."""
    cut = evaluate_once(caret_fields(lines), ["line_id", "fields"], [
        F.get("fields", F.lit(2)).alias("business_id"), parse_rating(F.get("fields", F.lit(3))).alias("stars")])
    four = F.size("fields") == 4
    good = four & F.col("stars").isNotNull()
    reason = F.when(four, "unreadable rating").otherwise(
        F.format_string("expected 4 fields, found %d", F.size("fields")))
    return Parsed(cut.where(good), cut.where(~good).select("line_id", reason.alias("reason")))


def business_catalog(businesses: DataFrame, rated: DataFrame) -> DataFrame:
    """One row per business id: its latest address and categories, and its distinct reviews.

    Repeated review lines are dropped by all their fields, so a business with very many
    reviews spreads over all tasks, and its counts are combined before they meet again.
    """
    latest = businesses.groupBy("business_id").agg(
        F.max_by(F.struct("full_address", "categories"), "line_id").alias("last"))
    ratings = (rated.select("fields", "business_id", "stars").distinct()
               .groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("avg_rating")))
    return latest.join(ratings, "business_id", "left").select(
        "business_id", "last.full_address", F.array_distinct(split_categories("last.categories")).alias("categories"),
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"), "avg_rating")
