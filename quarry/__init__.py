"""quarry: text, record, forecasting, stream and graph analytics on Spark DataFrames.

Every operator is a plain function from DataFrames (or Columns) to a DataFrame (or Column),
so plans stay lazy and Catalyst sees the whole query. ``quarry.plans`` binds the operators
to named jobs that take ``(spark, base_dir)`` and read the Parquet tables found there.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
