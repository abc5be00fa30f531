"""Review and business jobs over ``review_lines`` and ``business_lines``.

Each job takes ``(spark, base_dir)`` and returns a lazy DataFrame; jobs whose report is
meant to be stored also take ``out_dir`` and write it there.  The ``*_SQL`` constants
state the same results in DuckDB SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import recommend
from quarry.operators import reviews as ops
from quarry.session import table, work_dir
from quarry.sources.delimited import caret_fields, parse_business_lines, parse_review_lines
from quarry.sources.sinks import write_key_values, write_lines


def _reviews(spark, base_dir, rating_default=None) -> DataFrame:
    return parse_review_lines(table(spark, base_dir, "review_lines"), rating_default).rows


def _businesses(spark, base_dir) -> DataFrame:
    return parse_business_lines(table(spark, base_dir, "business_lines")).rows


def review_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed review rows of the 4-field review lines (others are set aside)."""
    return _reviews(spark, base_dir)


def business_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed business rows of the 3-field business lines (others are set aside)."""
    return _businesses(spark, base_dir)


def rejected_review_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review lines set aside by the parser, with the reason."""
    return parse_review_lines(table(spark, base_dir, "review_lines")).rejected


def rejected_business_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Business lines set aside by the parser, with the reason."""
    return parse_business_lines(table(spark, base_dir, "business_lines")).rejected


def count_by_address(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Business lines per full address containing 'Palo Alto'; optionally written as
    tab-separated address and count lines."""
    result = ops.count_by_address(_businesses(spark, base_dir), "Palo Alto")
    if out_dir:
        write_key_values(result, out_dir, "full_address", "n")
    return result


def businesses_in_place(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id and address of every business line whose address contains 'NY'."""
    return ops.businesses_in_place(_businesses(spark, base_dir), "NY")


def top_postal_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 most frequent last address tokens over lines with at least 2 fields."""
    return ops.top_postal_codes(caret_fields(table(spark, base_dir, "business_lines")), 10)


def mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact mean readable rating per business."""
    return ops.mean_rating(_reviews(spark, base_dir))


def mean_rating_truncated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business, the mean of the whole-number parts of its readable ratings."""
    return ops.mean_rating_truncated(_reviews(spark, base_dir))


def top_rated_truncated(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 10 businesses with the highest truncated mean; optionally written as
    tab-separated business id and mean lines."""
    result = ops.top_rated(_reviews(spark, base_dir), 10, truncate=True)
    if out_dir:
        write_key_values(result.coalesce(1), out_dir, "business_id", "avg_rating")
    return result


def bottom_rated_truncated(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 businesses with the lowest truncated mean, worst first."""
    return ops.bottom_rated(_reviews(spark, base_dir), 10, truncate=True)


def top_rated_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 businesses with the highest exact mean rating."""
    return ops.top_rated(_reviews(spark, base_dir), 10)


def bottom_rated_businesses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 businesses with the lowest exact mean rating, worst first."""
    return ops.bottom_rated(_reviews(spark, base_dir), 10)


def rank_by_rating(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every business ranked by exact mean rating, unreadable ratings counting as 0.0;
    optionally written in rank order."""
    result = ops.rank_by_rating(_reviews(spark, base_dir, rating_default=0.0))
    if out_dir:
        lines = result.select(F.concat_ws("\t", F.col("rank").cast("string"), "business_id",
                                          F.col("avg_rating").cast("string")).alias("line"))
        write_lines(lines, out_dir)
    return result


def rating_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, count and mean rating per business with a tab-separated report line."""
    return ops.rating_summary(_reviews(spark, base_dir))


def top_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 users with the most review lines."""
    return ops.top_reviewers(_reviews(spark, base_dir), 10)


def approx_distinct_reviewers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated number of distinct reviewers per business."""
    return ops.approx_distinct_reviewers(_reviews(spark, base_dir))


def approx_rating_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median readable rating per business."""
    return ops.approx_rating_median(_reviews(spark, base_dir))


def mean_rating_by_postal_code(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean rating per postal code of the reviewed business."""
    return ops.mean_rating_by_postal_code(_reviews(spark, base_dir), _businesses(spark, base_dir))


def category_review_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Review count and mean rating per business category."""
    return ops.category_review_counts(_reviews(spark, base_dir), _businesses(spark, base_dir))


def review_rating_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable ratings of every business per half star."""
    return ops.rating_histogram(_reviews(spark, base_dir))


def publish_business_catalog(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean record per business with its latest address, categories and rating summary.

    Writes three tables into a new folder: ``catalog``, ``rejected_lines`` (table, line_id,
    reason) and ``unknown_businesses`` (line_id of readable reviews without a business).
    """
    root = out_dir or work_dir(spark, "business-catalog")
    businesses = ops.catalog_lines(table(spark, base_dir, "business_lines"))
    rated = ops.rated_lines(table(spark, base_dir, "review_lines"))
    ops.business_catalog(businesses.rows, rated.rows).write.mode("errorifexists").parquet(f"{root}/catalog")
    catalog = spark.read.parquet(f"{root}/catalog")
    rejected = ops.union_all(*[part.select(F.lit(name).alias("table"), "line_id", "reason") for name, part in (
        ("business_lines", businesses.rejected), ("review_lines", rated.rejected))])
    rejected.write.mode("errorifexists").parquet(f"{root}/rejected_lines")
    (rated.rows.join(catalog.select("business_id"), "business_id", "left_anti").select("line_id")
     .write.mode("errorifexists").parquet(f"{root}/unknown_businesses"))
    return catalog


def recommend_businesses(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The 10 businesses that every reviewer would probably rate highest among those they have not rated.

    ``out_dir`` (a new folder under the shared checkpoint folder by default) receives the
    recommendations and, as ``held_out_error``, how far predictions are off on held-out ratings.
    """
    dst = out_dir or work_dir(spark, "recommendations")
    ratings = recommend.number_ratings(_reviews(spark, base_dir))
    recommend.held_out_error(ratings.rows).write.mode("errorifexists").json(f"{dst}/held_out_error")
    recommend.recommend(ratings).write.mode("errorifexists").parquet(f"{dst}/businesses")
    return spark.read.parquet(f"{dst}/businesses")


def recommendation_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute error of predicted ratings on a held-out tenth, beside that of always predicting the mean."""
    return recommend.held_out_error(recommend.number_ratings(_reviews(spark, base_dir)).rows)


# --- The same results in DuckDB SQL ------------------------------------------------------

_CUT = r"list_filter(string_split(regexp_replace(line, '\r$', ''), '^'), lambda s: s <> '')"
_DECIMAL = r"'^\s*([0-9]+(\.[0-9]+)?)\s*$'"
_RATING = (f"CASE WHEN regexp_matches(f[4], {_DECIMAL}) "
           f"THEN CAST(regexp_extract(f[4], {_DECIMAL}, 1) AS DOUBLE) END")
_REVIEWS = (f"(SELECT line_id, f[1] AS review_id, f[2] AS user_id, f[3] AS business_id, "
            f"{_RATING} AS stars FROM (SELECT line_id, {_CUT} AS f FROM review_lines) "
            f"WHERE len(f) = 4)")
_VALID = f"(SELECT * FROM {_REVIEWS} WHERE stars IS NOT NULL)"
_BUSINESSES = (f"(SELECT line_id, f[1] AS business_id, f[2] AS full_address, f[3] AS categories "
               f"FROM (SELECT line_id, {_CUT} AS f FROM business_lines) WHERE len(f) = 3)")
_LAST = "list_filter(string_split({x}, ' '), lambda s: s <> '')[-1]"

PARSED_REVIEWS_SQL = f"SELECT * FROM {_REVIEWS}"
PARSED_BUSINESSES_SQL = f"SELECT * FROM {_BUSINESSES}"
PALO_ALTO_ADDRESS_COUNTS_SQL = (
    f"SELECT full_address, count(*) AS n FROM {_BUSINESSES} "
    f"WHERE contains(full_address, 'Palo Alto') GROUP BY full_address")
NY_BUSINESSES_SQL = (f"SELECT business_id, full_address FROM {_BUSINESSES} "
                     f"WHERE contains(full_address, 'NY')")
TOP_POSTAL_CODES_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY n DESC, postal_code) AS INTEGER) AS rank, "
    f"postal_code, n FROM (SELECT {_LAST.format(x='f[2]')} AS postal_code, count(*) AS n "
    f"FROM (SELECT {_CUT} AS f FROM business_lines) WHERE len(f) >= 2 "
    f"GROUP BY 1 HAVING postal_code IS NOT NULL) ORDER BY n DESC, postal_code LIMIT 10")
MEAN_RATING_SQL = f"SELECT business_id, avg(stars) AS avg_rating FROM {_VALID} GROUP BY business_id"
TRUNCATED_MEAN_RATING_SQL = (
    f"SELECT business_id, CAST(sum(floor(stars)) AS DOUBLE) / count(*) AS avg_rating "
    f"FROM {_VALID} GROUP BY business_id")


def _top(means: str, direction: str) -> str:
    return (f"SELECT CAST(row_number() OVER (ORDER BY avg_rating {direction}, business_id) AS INTEGER) "
            f"AS rank, business_id, avg_rating FROM ({means}) "
            f"ORDER BY avg_rating {direction}, business_id LIMIT 10")


TOP_TRUNCATED_SQL = _top(TRUNCATED_MEAN_RATING_SQL, "DESC")
BOTTOM_TRUNCATED_SQL = _top(TRUNCATED_MEAN_RATING_SQL, "ASC")
TOP_MEAN_SQL = _top(MEAN_RATING_SQL, "DESC")
BOTTOM_MEAN_SQL = _top(MEAN_RATING_SQL, "ASC")
RANK_BY_RATING_SQL = (
    f"SELECT row_number() OVER (ORDER BY avg_rating DESC, business_id) AS rank, business_id, "
    f"avg_rating FROM (SELECT business_id, avg(coalesce(stars, 0.0)) AS avg_rating "
    f"FROM {_REVIEWS} GROUP BY business_id)")
RATING_SUMMARY_SQL = (
    f"SELECT business_id, total, n, total / n AS avg_rating, "
    f"CAST(total AS VARCHAR) || chr(9) || CAST(n AS VARCHAR) || chr(9) || "
    f"printf('%.2f', floor(total * 100 / n + 0.5) / 100) AS report "
    f"FROM (SELECT business_id, sum(stars) AS total, count(*) AS n FROM {_VALID} GROUP BY business_id)")
TOP_REVIEWERS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n "
    f"FROM (SELECT user_id, count(*) AS n FROM {_REVIEWS} GROUP BY user_id) "
    f"ORDER BY n DESC, user_id LIMIT 10")
POSTAL_CODE_RATINGS_SQL = (
    f"SELECT postal_code, count(*) AS n, avg(stars) AS avg_rating FROM {_VALID} AS r JOIN "
    f"(SELECT DISTINCT business_id, {_LAST.format(x='full_address')} AS postal_code "
    f"FROM {_BUSINESSES}) AS b USING (business_id) WHERE postal_code IS NOT NULL GROUP BY postal_code")
CATEGORY_RATINGS_SQL = (
    f"SELECT category, count(*) AS n, avg(stars) AS avg_rating FROM {_VALID} AS r JOIN "
    f"(SELECT DISTINCT business_id, category FROM (SELECT business_id, unnest(list_filter("
    f"list_transform(string_split(categories, ', '), lambda s: regexp_replace(s, '^\\s+|\\s+$', '', 'g')), "
    f"lambda s: s <> '')) AS category FROM {_BUSINESSES})) AS b USING (business_id) GROUP BY category")
REJECTED_REVIEW_LINES_SQL = (
    f"SELECT line_id, printf('expected 4 fields, found %d', len(f)) AS reason "
    f"FROM (SELECT line_id, {_CUT} AS f FROM review_lines) WHERE len(f) <> 4")
REJECTED_BUSINESS_LINES_SQL = (
    f"SELECT line_id, printf('expected 3 fields, found %d', len(f)) AS reason "
    f"FROM (SELECT line_id, {_CUT} AS f FROM business_lines) WHERE len(f) <> 3")
RATING_HISTOGRAM_SQL = (f"SELECT business_id, floor(stars * 2) / 2 AS half_star, count(*) AS n "
                        f"FROM {_VALID} GROUP BY 1, 2")
_LATEST_BUSINESSES = (
    r"(SELECT f[1] AS business_id, arg_max(f[2], line_id) AS full_address, arg_max(coalesce(f[3], ''), line_id) "
    r"AS categories FROM (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '^') AS f FROM business_lines) "
    r"WHERE f[1] <> '' AND coalesce(f[2], '') <> '' AND len(list_filter(f[4:], lambda s: s <> '')) = 0 GROUP BY 1)")
BUSINESS_CATALOG_SQL = (
    f"SELECT b.business_id, full_address, list_filter(c, lambda s, i: s <> '' AND list_position(c, s) = i) "
    f"AS categories, coalesce(n, 0) AS reviews, avg_rating FROM (SELECT *, list_transform(string_split(categories, "
    f"', '), lambda s: regexp_replace(s, '^\\s+|\\s+$', '', 'g')) AS c FROM {_LATEST_BUSINESSES}) AS b LEFT JOIN "
    f"(SELECT f[3] AS business_id, count(*) AS n, avg({_RATING}) AS avg_rating FROM "
    f"(SELECT DISTINCT {_CUT} AS f FROM review_lines) WHERE len(f) = 4 AND {_RATING} IS NOT NULL GROUP BY 1) AS r "
    f"ON b.business_id = r.business_id")
