"""Outbreaks: runs of weeks with far more cases than the same weeks of earlier years."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.csv import WEEK_KEYS

# Smallest excess over the threshold that counts, so that rounding never makes an outbreak.
MARGIN = 1e-6


def outbreaks(weeks: DataFrame, counts: DataFrame, min_years: int = 3, deviations: float = 2.0) -> DataFrame:
    """(city, first_week, last_week, weeks, cases, excess) of every outbreak.

    A week belongs to an outbreak when its cases exceed the mean of the same calendar week in at
    least ``min_years`` earlier years by ``deviations`` sample standard deviations.  Weeks that
    follow each other without a gap form one outbreak.  Later weeks never change earlier ones.
    Repeated weeks count once; weeks without a case count are left out.
    """
    known = (weeks.select(*WEEK_KEYS, "week_start_date").distinct()
             .join(counts.select(*WEEK_KEYS, "total_cases"), WEEK_KEYS).where("total_cases IS NOT NULL"))
    earlier = (Window.partitionBy("city", "weekofyear").orderBy("week_start_date")
               .rowsBetween(Window.unboundedPreceding, -1))
    judged = known.select("city", "week_start_date", "total_cases", F.count("total_cases").over(earlier).alias("years"),
                          F.avg("total_cases").over(earlier).alias("usual"),
                          F.stddev_samp("total_cases").over(earlier).alias("spread"))
    high = judged.where((F.col("years") >= min_years)
                        & (F.col("total_cases") - F.col("usual") - deviations * F.col("spread") > MARGIN))
    by_city = Window.partitionBy("city").orderBy("week_start_date")
    follows = F.lag("week_start_date").over(by_city) == F.date_sub("week_start_date", 7)
    starts = high.withColumn("starts", F.when(follows, 0).otherwise(1))
    return (starts.withColumn("run", F.sum("starts").over(by_city)).groupBy("city", "run")
            .agg(F.min("week_start_date").alias("first_week"), F.max("week_start_date").alias("last_week"),
                 F.count(F.lit(1)).cast("int").alias("weeks"), F.sum("total_cases").cast("bigint").alias("cases"),
                 F.sum(F.col("total_cases") - F.col("usual")).alias("excess")).drop("run"))
