"""Weekly case forecasting jobs over ``climate_train``, ``climate_test`` and ``case_counts``.

Training rows are the climate weeks inner-joined with their case counts; features are the
week start in epoch seconds plus the 20 measures (gaps as 0), reduced by a PCA fitted once
on the training rows and reused unchanged for test rows.  Models: a Poisson regression with
a square-root link and a 50-tree regression forest, each tuned per city by 5-fold
cross-validated mean absolute error.
"""

from __future__ import annotations

from pyspark.ml.feature import PCAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import forecast as ops
from quarry.operators.outbreaks import outbreaks
from quarry.operators.ranges import case_ranges
from quarry.session import ensure_checkpoint_dir, table, work_dir
from quarry.sources.csv import CLIMATE_MEASURES, WEEK_KEYS

BACKTEST_SCHEMA = "city string, test_year int, model string, weeks bigint, mae double, baseline_mae double"
_CLIMATE_COLUMNS = [*WEEK_KEYS, "week_start_date", *CLIMATE_MEASURES]


def _panel(spark, base_dir) -> DataFrame:
    return ops.attach_labels(table(spark, base_dir, "climate_train").select(*_CLIMATE_COLUMNS),
                             table(spark, base_dir, "case_counts"))


def _features(df: DataFrame, label: bool) -> DataFrame:
    extra = ["total_cases"] if label else []
    return df.select(*WEEK_KEYS, ops.epoch_seconds(), ops.feature_array(df).alias("features"), *extra)


def training_frame(spark: SparkSession, base_dir: str, k: int = 14) -> tuple[DataFrame, PCAModel]:
    """Training rows with ``label`` and the PCA features ``pca``/``pvec``, and the PCA model.

    The rows are stored by city, as the PCA and every later fit scan them again.
    """
    ensure_checkpoint_dir(spark)
    folder = work_dir(spark, "forecast")
    _features(_panel(spark, base_dir), label=True).orderBy("city").write.parquet(f"{folder}/train")
    train = spark.read.parquet(f"{folder}/train")
    pca = ops.fit_pca(train, k)
    return ops.labelled(ops.project(pca, train)), pca


def model_frames(spark: SparkSession, base_dir: str, k: int = 14) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows), the test rows on the components of the training rows."""
    train, pca = training_frame(spark, base_dir, k)
    test = table(spark, base_dir, "climate_test").select(*_CLIMATE_COLUMNS)
    return train, ops.project(pca, _features(test, label=False))


def attach_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Climate weeks joined with their case counts (every matching pair)."""
    return _panel(spark, base_dir)


def fill_weekly_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training panel with the week start in epoch seconds and gaps set to zero."""
    return ops.fill_features(_panel(spark, base_dir))


def drop_incomplete_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training panel rows without any missing measure."""
    return ops.drop_incomplete(_panel(spark, base_dir))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows with their 21 features packed into one array."""
    return ops.assemble_features(_panel(spark, base_dir))


def pca_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """14 principal components of training and test rows, from one training-set PCA."""
    train, test = model_frames(spark, base_dir)
    cols = [*WEEK_KEYS, "pca"]
    return (train.select(F.lit("train").alias("split"), *cols)
            .unionByName(test.select(F.lit("test").alias("split"), *cols)))


def split_train_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeatable 80/20 split of the training panel by week key (seed 0)."""
    panel = _panel(spark, base_dir).select(*WEEK_KEYS, "total_cases")
    return ops.split_by_key(panel, WEEK_KEYS, 0.8, seed=0)


def peak_week_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city and year: the yearly total and the week with the most cases."""
    return ops.peak_weeks(table(spark, base_dir, "case_counts"))


def climate_lag_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, how each measure goes with the case counts of 0 to 12 weeks later."""
    return ops.lag_correlations(table(spark, base_dir, "climate_train"), table(spark, base_dir, "case_counts"))


def find_outbreaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of weeks with far more cases than the same weeks of earlier years, per city."""
    return outbreaks(table(spark, base_dir, "climate_train"), table(spark, base_dir, "case_counts"))


def _predictions(model, test: DataFrame) -> DataFrame:
    return model.transform(test).select(*WEEK_KEYS, F.col("prediction").cast("double"))


def fit_poisson_glm(spark: SparkSession, base_dir: str) -> DataFrame:
    """One square-root Poisson regression (maxIter 10, regParam 0.6) on all training weeks,
    predicting every test week."""
    train, test = model_frames(spark, base_dir)
    model = ops.poisson_sqrt_glm(maxIter=10, regParam=0.6).fit(ops.stable_layout(train))
    return _predictions(model, test)


def fit_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One 50-tree regression forest (maxDepth 20, maxBins 32) on all training weeks,
    predicting every test week."""
    train, test = model_frames(spark, base_dir)
    model = ops.regression_forest(maxDepth=20, maxBins=32).fit(ops.stable_layout(train))
    return _predictions(model, test)


def _grid_table(spark, tuned: list, names: dict, schema: str) -> DataFrame:
    rows = []
    for t in tuned:
        for i, (point, mae) in enumerate(zip(t.grid, t.cv_mae)):
            rows.append((t.group, *[point[p] for p in names], float(mae), i == t.chosen))
    return spark.createDataFrame(rows, schema)


def tune_glm_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated MAE of every (maxIter, regParam) per city, the best one chosen."""
    train, _ = training_frame(spark, base_dir)
    tuned = ops.tune_per_group(train, ["glm"])
    return _grid_table(spark, tuned, {"maxIter": int, "regParam": float},
                       "city string, max_iter int, reg_param double, cv_mae double, chosen boolean")


def tune_forest_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validated MAE of every (maxDepth, maxBins) per city, the best one chosen."""
    train, _ = training_frame(spark, base_dir)
    tuned = ops.tune_per_group(train, ["forest"])
    return _grid_table(spark, tuned, {"maxDepth": int, "maxBins": int},
                       "city string, max_depth int, max_bins int, cv_mae double, chosen boolean")


def fit_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tuned model of each family for every city: chosen parameters and their CV MAE."""
    train, _ = training_frame(spark, base_dir)
    tuned = ops.tune_per_group(train, ["glm", "forest"])
    rows = []
    for t in tuned:
        point = t.grid[t.chosen]
        rows.append((t.group, t.family, point.get("maxIter"), point.get("regParam"),
                     point.get("maxDepth"), point.get("maxBins"), float(t.cv_mae[t.chosen])))
    return spark.createDataFrame(rows, "city string, model string, max_iter int, reg_param double, "
                                       "max_depth int, max_bins int, cv_mae double")


def predict_per_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every test week scored by its own city's tuned model of each family."""
    train, test = model_frames(spark, base_dir)
    scored = ops.predict_all(ops.tune_per_group(train, ["glm", "forest"]), test)
    return scored.select("model", *WEEK_KEYS, F.col("prediction").cast("double"))


def forecast_weekly_cases(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole-number case forecasts for every test week, per city, by both tuned families;
    optionally written as one table per family."""
    train, test = model_frames(spark, base_dir)
    scored = ops.predict_all(ops.tune_per_group(train, ["glm", "forest"]), test)
    result = scored.select("model", *WEEK_KEYS, ops.whole_count(F.col("prediction")).alias("total_cases"))
    if out_dir:
        for family in ops.FAMILIES:
            (result.where(F.col("model") == family).drop("model")
             .write.mode("errorifexists").parquet(f"{out_dir}/{family}"))
    return result


def forecast_training_mae(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-sample mean absolute error of rounded predictions per city and family."""
    train, _ = training_frame(spark, base_dir)
    scored = ops.predict_all(ops.tune_per_group(train, ["glm", "forest"]), train)
    return (ops.mean_absolute_error(scored, ["city", "model"])
            .select("city", "model", F.lit("train").alias("split"), "mae"))


def backtest_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well each past year of each city would have been predicted from earlier weeks alone.

    Every year has its own components and models, so nothing later affects its figures;
    ``baseline_mae`` is the error of predicting the city's earlier average.
    """
    ensure_checkpoint_dir(spark)
    folder = work_dir(spark, "backtest")
    panel = _panel(spark, base_dir)
    ops.labelled(panel.select(*WEEK_KEYS, "week_start_date", ops.epoch_seconds(), ops.feature_array(panel).alias("features"),
                              "total_cases")).drop("total_cases").write.parquet(f"{folder}/panel")
    frames = ops.yearly_frames(spark.read.parquet(f"{folder}/panel"))
    if frames is None:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    frames.drop("features").write.partitionBy("test_year").parquet(f"{folder}/frames")
    return ops.backtest(spark.read.parquet(f"{folder}/frames"))


def forecast_case_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every coming week and city, a range that holds the case count with 90% probability."""
    return case_ranges(_panel(spark, base_dir), table(spark, base_dir, "climate_test")).ranges


def case_range_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, the share of held-out past weeks whose case count fell in its range."""
    return case_ranges(_panel(spark, base_dir), table(spark, base_dir, "climate_test")).coverage


# --- The same results in DuckDB SQL ------------------------------------------------------

_COLS = ", ".join(f"c.{c}" for c in _CLIMATE_COLUMNS)
_PANEL = (f"(SELECT {_COLS}, l.total_cases FROM climate_train AS c JOIN case_counts AS l "
          f"ON c.city = l.city AND c.year = l.year AND c.weekofyear = l.weekofyear)")
_EPOCH = "CAST(date_diff('day', DATE '1970-01-01', week_start_date) AS BIGINT) * 86400"


def _fill(m: str) -> str:
    return f"CASE WHEN {m} IS NULL OR isnan({m}) THEN 0.0 ELSE {m} END"


LABELLED_WEEKS_SQL = f"SELECT * FROM {_PANEL}"
FILLED_WEEKS_SQL = (f"SELECT city, year, weekofyear, {_EPOCH} AS week_start_epoch, "
                    + ", ".join(f"{_fill(m)} AS {m}" for m in CLIMATE_MEASURES)
                    + f", total_cases FROM {_PANEL}")
COMPLETE_WEEKS_SQL = (f"SELECT * FROM {_PANEL} WHERE "
                      + " AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in CLIMATE_MEASURES))
FEATURE_ARRAYS_SQL = (f"SELECT city, year, weekofyear, [CAST({_EPOCH} AS DOUBLE), "
                      + ", ".join(_fill(m) for m in CLIMATE_MEASURES)
                      + f"] AS features, total_cases FROM {_PANEL}")
KEY_SPLIT_SQL = (
    "SELECT city, year, weekofyear, total_cases, CASE WHEN CAST(('0x' || substr(md5(concat_ws('|', "
    "city, CAST(year AS VARCHAR), CAST(weekofyear AS VARCHAR), '0')), 1, 8)) AS BIGINT) % 100 < 80 "
    f"THEN 'train' ELSE 'test' END AS split FROM {_PANEL}")
PEAK_WEEKS_SQL = (
    "SELECT city, year, CAST(sum(total_cases) AS BIGINT) AS total, "
    "CAST(arg_max(weekofyear, total_cases * 1000 - weekofyear) AS INTEGER) AS peak_weekofyear, "
    "CAST(max(total_cases) AS INTEGER) AS peak_cases FROM case_counts GROUP BY city, year")
LAG_CORRELATIONS_SQL = (
    "WITH w AS (SELECT DISTINCT * FROM climate_train), c AS (SELECT city, week_start_date, total_cases FROM w "
    "JOIN case_counts USING (city, year, weekofyear)), v AS (SELECT city, week_start_date, unnest(["
    + ", ".join(f"'{m}'" for m in CLIMATE_MEASURES) + "]) AS measure, unnest([" + ", ".join(CLIMATE_MEASURES)
    + "]) AS value FROM w) SELECT c.city, measure, CAST(lag AS INTEGER) AS lag_weeks, count(*) AS pairs, "
    "CASE WHEN min(value) < max(value) AND min(total_cases) < max(total_cases) THEN corr(value, total_cases) END "
    "AS correlation FROM c, range(13) AS r(lag), v WHERE v.city = c.city AND isfinite(value) "
    "AND v.week_start_date = c.week_start_date - CAST(7 * lag AS INTEGER) GROUP BY 1, 2, 3")
OUTBREAKS_SQL = (
    "WITH w AS (SELECT DISTINCT city, weekofyear, week_start_date AS d, total_cases AS n FROM climate_train "
    "JOIN case_counts USING (city, year, weekofyear)), h AS (SELECT w.city, w.d, w.n, avg(e.n) AS usual FROM w JOIN w AS e "
    "ON e.city = w.city AND e.weekofyear = w.weekofyear AND e.d < w.d GROUP BY 1, 2, 3 HAVING count(*) >= 3 "
    "AND w.n - avg(e.n) - 2 * stddev_samp(e.n) > 0.000001), s AS (SELECT *, (SELECT max(b.d) FROM h AS b WHERE b.city = h.city "
    "AND b.d <= h.d AND NOT EXISTS (FROM h AS p WHERE p.city = b.city AND p.d = b.d - 7)) AS first_week FROM h) "
    "SELECT city, first_week, max(d) AS last_week, count(*) AS weeks, sum(n) AS cases, sum(n - usual) AS excess "
    "FROM s GROUP BY city, first_week")
