"""CSV sources with a declared schema, checked header and strict value parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, DoubleType, IntegerType, StringType, StructField,
                               StructType)

# The 20 weekly climate measures, in table order.
CLIMATE_MEASURES = [
    "ndvi_ne", "ndvi_nw", "ndvi_se", "ndvi_sw", "precipitation_amt_mm",
    "reanalysis_air_temp_k", "reanalysis_avg_temp_k", "reanalysis_dew_point_temp_k",
    "reanalysis_max_air_temp_k", "reanalysis_min_air_temp_k", "reanalysis_precip_amt_kg_per_m2",
    "reanalysis_relative_humidity_percent", "reanalysis_sat_precip_amt_mm",
    "reanalysis_specific_humidity_g_per_kg", "reanalysis_tdtr_k", "station_avg_temp_c",
    "station_diur_temp_rng_c", "station_max_temp_c", "station_min_temp_c", "station_precip_mm",
]
WEEK_KEYS = ["city", "year", "weekofyear"]

WEEKLY_PANEL_SCHEMA = StructType(
    [StructField("city", StringType()), StructField("year", IntegerType()),
     StructField("weekofyear", IntegerType()), StructField("week_start_date", DateType())]
    + [StructField(m, DoubleType()) for m in CLIMATE_MEASURES])


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read CSV files with a header line.

    With a schema, the header must name the schema's columns in order (a mismatch fails the
    read) and any value that does not parse as its column type fails the job; empty fields
    are nulls.  Without a schema, types are inferred (an extra pass over the data).
    """
    reader = spark.read.option("header", "true").option("dateFormat", date_format)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return (reader.schema(schema).option("enforceSchema", "false").option("mode", "FAILFAST")
            .csv(path))


def read_weekly_panel(spark: SparkSession, path: str) -> DataFrame:
    """Weekly climate rows (city, year, weekofyear, week_start_date, 20 measures) from CSV."""
    return read_csv(spark, path, WEEKLY_PANEL_SCHEMA)
