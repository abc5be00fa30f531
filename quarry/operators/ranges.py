"""Ranges that hold a coming week's case count with a chosen probability.

A square-root Poisson regression per city gives the expected count.  How far counts stray from it
is read from past weeks that the model had not seen: a range spans the middle of those errors.
On the scale of square roots, counts stray about equally far in quiet and in busy weeks.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.forecast import SEED, epoch_seconds, with_folds
from quarry.operators.glm import fit_many
from quarry.session import work_dir
from quarry.sources.csv import CLIMATE_MEASURES, WEEK_KEYS

LARGEST = 2 ** 31 - 1


class CaseRanges(NamedTuple):
    ranges: DataFrame    # city, week_start_date, low, high
    coverage: DataFrame  # city, weeks, share_in_range


def _known(measure: str) -> Column:
    """The measure, or null where it is missing, NaN or infinite."""
    return F.when(F.abs(measure) < float("inf"), F.col(measure))


def _prepared(weeks: DataFrame, usual: DataFrame, keep: list[str]) -> DataFrame:
    """Measures, gaps filled with the city's past mean, and the time of year, for cities with a past."""
    angle = F.dayofyear("week_start_date") * (2 * math.pi / 365.25)
    values = [F.coalesce(_known(m), F.col(f"usual_{m}"), F.lit(0.0)) for m in CLIMATE_MEASURES]
    return weeks.join(usual, "city").select(*keep, array_to_vector(F.array(*values, F.sin(angle), F.cos(angle))).alias("raw"))


def _expected(rows: DataFrame, models: DataFrame, on: list[str]) -> DataFrame:
    """Add ``root``, the square root of the expected count, kept within what the city has seen."""
    products = F.zip_with("pca", "weights", lambda x, w: x * w)
    root = F.col("intercept") + F.aggregate(products, F.lit(0.0), lambda a, b: a + b)
    return rows.join(models, on).withColumn("root", F.greatest("least_root", F.least("most_root", root)))


def _middle(errors: DataFrame, by: list[str], probability: float) -> DataFrame:
    """The errors between which a new one lies with ``probability``; a city's history fits one row."""
    n, tail = F.size("errors"), (1 - probability) / 2
    first = F.greatest(F.lit(1), F.floor((n + 1) * tail)).cast("int")
    last = F.least(n, F.ceil((n + 1) * (1 - tail))).cast("int")
    return errors.groupBy(*by).agg(F.sort_array(F.collect_list("error")).alias("errors")).select(
        *by, F.element_at("errors", first).alias("below"), F.element_at("errors", last).alias("above"))


def _bounds() -> list[Column]:
    low, high = (F.pow(F.greatest(F.lit(0.0), F.col("root") + F.col(side)), 2) for side in ("below", "above"))
    return [F.least(F.lit(LARGEST), F.floor(low)).cast("int").alias("low"),
            F.least(F.lit(LARGEST), F.ceil(high)).cast("int").alias("high")]


def case_ranges(past: DataFrame, coming: DataFrame, probability: float = 0.9, folds: int = 5,
                components: int = 14) -> CaseRanges:
    """Ranges for the ``coming`` weeks of every city with ``past`` weeks (with ``total_cases``).

    ``coverage`` tells which share of each city's past weeks lay in a range made without them and
    without the errors of the weeks held out with them.  Repeated rows count once.
    """
    spark = past.sparkSession
    root = work_dir(spark, "case-ranges")
    past = past.select(*WEEK_KEYS, "week_start_date", *CLIMATE_MEASURES, "total_cases").where("total_cases IS NOT NULL").distinct()
    usual = past.groupBy("city").agg(*[F.avg(_known(m)).alias(f"usual_{m}") for m in CLIMATE_MEASURES],
                                     F.sqrt(F.min("total_cases")).alias("least_root"),
                                     F.sqrt(F.max("total_cases")).alias("most_root"))
    seen = ["least_root", "most_root"]
    _prepared(past, usual, [*WEEK_KEYS, epoch_seconds(), F.col("total_cases").cast("double").alias("label"), *seen]
              ).write.parquet(f"{root}/past")
    past = spark.read.parquet(f"{root}/past")
    if past.isEmpty():
        return CaseRanges(spark.createDataFrame([], "city string, week_start_date date, low int, high int"),
                          spark.createDataFrame([], "city string, weeks bigint, share_in_range double"))
    reduce = Pipeline(stages=[StandardScaler(withMean=True, inputCol="raw", outputCol="even"),
                              PCA(k=components, inputCol="even", outputCol="main")]).fit(past)

    def reduced(df: DataFrame) -> DataFrame:
        return reduce.transform(df).withColumn("pca", vector_to_array("main")).drop("raw", "even", "main")

    with_folds(reduced(past), folds, SEED).write.parquet(f"{root}/folds")
    data = spark.read.parquet(f"{root}/folds")
    fits = fit_many(data, "city", [{"maxIter": 20, "regParam": 0.01}], folds)
    schema = "city string, fold int, intercept double, weights array<double>"
    held = spark.createDataFrame([(g, out, *model) for (g, out, _), model in fits.heldout.items()], schema)
    final = spark.createDataFrame([(g, -1, m.intercept, m.coefficients) for (g, _), m in fits.models.items()], schema)
    _expected(data, held, ["city", "fold"]).select(
        "city", "fold", "label", "root", (F.sqrt("label") - F.col("root")).alias("error")).write.parquet(f"{root}/errors")
    errors = spark.read.parquet(f"{root}/errors")
    weeks = _prepared(coming.select("city", "week_start_date", *CLIMATE_MEASURES).dropDuplicates(["city", "week_start_date"]),
                      usual, ["city", "week_start_date", *seen])
    ranges = (_expected(reduced(weeks), final.drop("fold"), ["city"]).join(_middle(errors, ["city"], probability), "city")
              .select("city", "week_start_date", *_bounds()))
    others = errors.select("city", F.col("fold").alias("own"), "error", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("fold"))
    judged = errors.join(_middle(others.where("own <> fold"), ["city", "fold"], probability), ["city", "fold"])
    coverage = (judged.select("city", "label", *_bounds()).groupBy("city").agg(
        F.count(F.lit(1)).alias("weeks"), F.avg(F.col("label").between(F.col("low"), F.col("high")).cast("double")).alias("share_in_range")))
    return CaseRanges(ranges, coverage)
