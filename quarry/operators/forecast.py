"""Weekly count forecasting: panel assembly, features, PCA, and per-group tuned models.

Feature work is plain DataFrame expressions.  Models over all rows are Spark ML estimators:
PCA's covariance and the models' gradient or tree statistics are aggregated on executors, and
only small model parameters reach the driver.  Per-group tuning (one model family per city)
handles all groups together, the models of each in their own task, so the number of jobs doesn't
grow with the number of groups.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Window, Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import forests
from quarry.operators.glm import SqrtPoissonRegression, fit_many
from quarry.session import work_dir
from quarry.sources.csv import CLIMATE_MEASURES, WEEK_KEYS

SECONDS_PER_DAY = 86_400

GLM_GRID = {"maxIter": [8, 10, 12], "regParam": [0.4, 0.6, 0.8]}
FOREST_GRID = {"maxDepth": [20, 25], "maxBins": [32, 48]}
FOREST_TREES = 50
SEED = 7


def attach_labels(features: DataFrame, labels: DataFrame, keys: list[str] = WEEK_KEYS,
                  label: str = "total_cases") -> DataFrame:
    """Inner equi-join of weekly measures with weekly labels on the week key."""
    return features.join(labels.select(*keys, label), keys, "inner").select(*features.columns, label)


def missing(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(c)


def filled(c: str, value: float = 0.0) -> Column:
    """The measure with null and NaN replaced by ``value``."""
    return F.when(missing(c), F.lit(value)).otherwise(F.col(c)).alias(c)


def drop_incomplete(df: DataFrame, measures: list[str] = CLIMATE_MEASURES) -> DataFrame:
    """Rows without a null or NaN measure."""
    cond = None
    for m in measures:
        cond = missing(m) if cond is None else cond | missing(m)
    return df.where(~cond)


def epoch_seconds(c: str = "week_start_date") -> Column:
    """Seconds from 1970-01-01 00:00 UTC to the date's midnight UTC (time-zone independent)."""
    return (F.unix_date(F.col(c)).cast("bigint") * SECONDS_PER_DAY).alias("week_start_epoch")


def fill_features(df: DataFrame, measures: list[str] = CLIMATE_MEASURES,
                  extra: tuple[str, ...] = ("total_cases",)) -> DataFrame:
    """Week keys, the week start as epoch seconds and the measures with gaps set to 0."""
    cols = [c for c in extra if c in df.columns]
    return df.select(*WEEK_KEYS, epoch_seconds(), *[filled(m) for m in measures], *cols)


def feature_array(df: DataFrame, measures: list[str] = CLIMATE_MEASURES) -> Column:
    """The epoch-seconds week start and the filled measures as one array of doubles."""
    return F.array(epoch_seconds().cast("double"),
                   *[F.when(missing(m), F.lit(0.0)).otherwise(F.col(m)) for m in measures])


def assemble_features(df: DataFrame, extra: tuple[str, ...] = ("total_cases",)) -> DataFrame:
    """Week keys, ``features`` (array of 21 doubles) and the extra columns present."""
    cols = [c for c in extra if c in df.columns]
    return df.select(*WEEK_KEYS, feature_array(df).alias("features"), *cols)


def fit_pca(train: DataFrame, k: int = 14):
    """PCA model (k leading eigenvectors of the training covariance) on ``features``."""
    vec = train.select(array_to_vector("features").alias("fvec"))
    return PCA(k=k, inputCol="fvec", outputCol="pvec").fit(vec)


def project(model, df: DataFrame) -> DataFrame:
    """Add ``pca`` (array) and ``pvec`` (vector): the uncentered features projected on the
    model's components."""
    with_vec = df.withColumn("fvec", array_to_vector("features"))
    out = model.transform(with_vec).drop("fvec")
    return out.withColumn("pca", vector_to_array("pvec"))


def key_bucket(keys: list[str], seed: int, buckets: int = 100) -> Column:
    """A bucket in [0, buckets) from the MD5 of the key values and the seed; depends only on
    the key and the seed, never on row order or partitioning."""
    text = F.concat_ws("|", *[F.col(k).cast("string") for k in keys], F.lit(str(seed)))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") % buckets).cast("int")


def split_by_key(df: DataFrame, keys: list[str] = WEEK_KEYS, train_fraction: float = 0.8,
                 seed: int = 0) -> DataFrame:
    """Add ``split`` ('train' or 'test'); rows with equal keys fall on the same side."""
    cut = int(round(train_fraction * 100))
    return df.withColumn("split", F.when(key_bucket(keys, seed) < cut, "train").otherwise("test"))


def peak_weeks(counts: DataFrame) -> DataFrame:
    """Per (city, year): the total count and the week with the largest count (ties: the
    earliest week), in one aggregation."""
    best = F.max(F.struct(F.col("total_cases"), (-F.col("weekofyear")).alias("neg_week")))
    agg = counts.groupBy("city", "year").agg(F.sum("total_cases").cast("bigint").alias("total"),
                                             best.alias("best"))
    return agg.select("city", "year", "total",
                      (-F.col("best.neg_week")).cast("int").alias("peak_weekofyear"),
                      F.col("best.total_cases").cast("int").alias("peak_cases"))


def lag_correlations(weeks: DataFrame, counts: DataFrame, measures: list[str] = CLIMATE_MEASURES,
                     max_lag: int = 12) -> DataFrame:
    """(city, measure, lag_weeks, pairs, correlation) of weekly measures with later case counts.

    Repeated weeks count once.  Missing, NaN and infinite measures form no pair.  The
    correlation is null where either side is constant.
    """
    weeks = weeks.select(*WEEK_KEYS, "week_start_date", *measures).distinct()
    later = (weeks.join(counts, WEEK_KEYS).where("total_cases IS NOT NULL")
             .select("city", "week_start_date", F.col("total_cases").cast("double").alias("cases"),
                     F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_weeks")))
    earlier = later.select("city", "cases", "lag_weeks", F.date_sub("week_start_date", F.col("lag_weeks") * 7)
                           .alias("week_start_date"))
    pairs = (earlier.join(weeks.drop("year", "weekofyear"), ["city", "week_start_date"])
             .unpivot(["city", "lag_weeks", "cases"], measures, "measure", "value")
             .where(F.abs("value") < float("inf")))  # also drops null and NaN
    varied = (F.min("value") < F.max("value")) & (F.min("cases") < F.max("cases"))
    # Spark's own correlation fails on constant values, as it divides by their deviation of zero.
    correlation = F.try_divide(F.covar_pop("value", "cases"), F.stddev_pop("value") * F.stddev_pop("cases"))
    return pairs.groupBy("city", "measure", "lag_weeks").agg(
        F.count(F.lit(1)).alias("pairs"), F.when(varied, correlation).alias("correlation"))


# --- models -------------------------------------------------------------------------------

def poisson_sqrt_glm(**params) -> SqrtPoissonRegression:
    """Poisson regression with a square-root link (mean = square of the linear predictor),
    with an intercept, fitted by safeguarded Newton steps (see ``quarry.operators.glm``)."""
    return SqrtPoissonRegression(featuresCol="pca", labelCol="label", **params)


def regression_forest(seed: int = SEED, **params) -> RandomForestRegressor:
    """Regression forest of 50 trees with variance impurity and a fixed seed.

    Deep trees are grown level by level, one pass over the data per level; caching each
    row's node ids (checkpointed every 10 levels) avoids re-walking the trees on every pass,
    and a larger statistics budget lets one pass cover all nodes of a level.
    """
    settings = {"cacheNodeIds": True, "checkpointInterval": 10, "maxMemoryInMB": 512}
    settings.update(params)
    return RandomForestRegressor(numTrees=FOREST_TREES, impurity="variance", seed=seed,
                                 featuresCol="pvec", labelCol="label", **settings)


FAMILIES = {
    "glm": (poisson_sqrt_glm, GLM_GRID),
    "forest": (regression_forest, FOREST_GRID),
}


def labelled(df: DataFrame, label: str = "total_cases") -> DataFrame:
    return df.withColumn("label", F.col(label).cast("double"))


def stable_layout(df: DataFrame, partitions: int | None = None, partition_rows: int = 50_000) -> DataFrame:
    """Fix the partitioning and row order by content, so seeded fits repeat exactly.

    The number of partitions follows the number of rows (four at least) unless it is given.
    """
    partitions = partitions or max(4, -(-df.count() // partition_rows))
    order = [*WEEK_KEYS, "week_start_epoch", "label"]
    return df.repartition(partitions, *WEEK_KEYS).sortWithinPartitions(*order)


def with_folds(df: DataFrame, folds: int, seed: int, group_col: str = "city") -> DataFrame:
    """``df`` with ``fold``: each group's weeks dealt out in turn, in the order of their key hash.

    Repeatable and independent of the layout, and every fold of a group has weeks as long as
    the group has that many.  A group of fewer weeks than ``folds`` has one fold per week; the
    only week of a group is in two folds, so it is judged by a model trained on itself.
    """
    week = WEEK_KEYS + ["week_start_epoch"]
    group = Window.partitionBy(group_col)
    placed = df.withColumn("place", F.dense_rank().over(group.orderBy(key_bucket(week, seed, 1_000_003), *week)) - 1)
    counted = placed.withColumn("last_place", F.max("place").over(group))
    return counted.withColumn("fold", F.explode(
        F.when(F.col("last_place") == 0, F.array(F.lit(0), F.lit(1)))
        .otherwise(F.array(F.col("place") % folds)))).drop("place", "last_place")


@dataclass
class Tuned:
    """Cross-validation result of one family for one group.

    ``model`` is the group's regression, or the stored table with the forests of all groups.
    """
    group: str
    family: str
    grid: list[dict]
    cv_mae: list[float]
    model: object = field(repr=False)

    @property
    def chosen(self) -> int:
        return min(range(len(self.cv_mae)), key=lambda i: (self.cv_mae[i], i))


def _grid(estimator, grid: dict) -> tuple[list, list[dict]]:
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(estimator.getParam(name), values)
    maps = builder.build()
    plain = [{p.name: v for p, v in m.items()} for m in maps]
    return maps, plain


def tune(train: DataFrame, family: str, folds: int = 5, seed: int = SEED, grid: dict | None = None) -> Tuned:
    """:func:`tune_per_group` for the weeks of a single city."""
    return tune_per_group(train, [family], folds=folds, seed=seed, grids={family: grid} if grid else None)[0]


def tune_glm_all_groups(train: DataFrame, group_col: str = "city", folds: int = 5,
                        seed: int = SEED, grid: dict | None = None) -> list[Tuned]:
    """Tune the square-root Poisson model for every group in one batched fit.

    All (group, held-out fold, grid point) models and the per-group refits are fitted in one
    job (``quarry.operators.glm.fit_many``), each group's in the task that holds its rows.
    """
    estimator = poisson_sqrt_glm()
    _, plain = _grid(estimator, grid or GLM_GRID)
    data = with_folds(train, folds, seed, group_col)
    fits = fit_many(data, group_col, plain, folds)
    groups = sorted({g for g, _ in fits.models})
    tuned = []
    for g in groups:
        maes = [fits.heldout_mae.get((g, p), float("inf")) for p in range(len(plain))]
        best = min(range(len(maes)), key=lambda i: (maes[i], i))
        tuned.append(Tuned(g, "glm", plain, maes, fits.models[(g, best)]))
    return tuned


def _stored_forests(rows: DataFrame, group_col: str, seed: int = SEED) -> DataFrame:
    """One forest per group, kept in the shared folder so that it is grown once."""
    folder = work_dir(rows.sparkSession, "forests")
    forests.grow_all(rows, group_col, seed).write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def tune_forest_all_groups(train: DataFrame, group_col: str = "city", folds: int = 5,
                           seed: int = SEED, grid: dict | None = None) -> list[Tuned]:
    """Tune a forest for every group: pick the settings with the lowest mean held-out MAE over
    seeded key folds (ties go to the earlier grid point) and grow it again from all its rows.

    Only the errors and the settings reach the driver.
    """
    _, plain = _grid(regression_forest(), grid or FOREST_GRID)
    errors: dict[str, list[float]] = {}
    for group, point, mae in forests.held_out_errors(with_folds(train, folds, seed, group_col), group_col, plain, seed).collect():
        errors.setdefault(group, [float("inf")] * len(plain))[point] = mae
    if not errors:
        return []
    tuned = [Tuned(g, "forest", plain, errors[g], None) for g in sorted(errors)]
    settings = train.sparkSession.createDataFrame(
        [(t.group, *[t.grid[t.chosen][p] for p in ("maxDepth", "maxBins")]) for t in tuned],
        f"`{group_col}` string, max_depth int, max_bins int")
    table = _stored_forests(train.join(F.broadcast(settings), group_col), group_col, seed)
    for t in tuned:
        t.model = table
    return tuned


def tune_per_group(train: DataFrame, families: list[str], group_col: str = "city",
                   folds: int = 5, seed: int = SEED, grids: dict | None = None) -> list[Tuned]:
    """Tune every family separately for every group of ``train``, all groups together.

    The families are tuned side by side, so that one uses the cores that the other leaves idle.
    """
    tuners = {"glm": tune_glm_all_groups, "forest": tune_forest_all_groups}
    with ThreadPool(len(families)) as pool:
        parts = pool.map(lambda f: tuners[f](train, group_col, folds, seed, (grids or {}).get(f)), families)
    tuned = [t for part in parts for t in part]
    return sorted(tuned, key=lambda t: (t.group, families.index(t.family)))


def predict_glm_groups(tuned: list[Tuned], rows: DataFrame, group_col: str = "city",
                       features: str = "pca") -> DataFrame:
    """Score every row with its group's regression model in one pass: the per-group
    coefficients form a small table (one row per group, built on the driver) that is
    broadcast and joined on the group."""
    models = [t for t in tuned if t.family == "glm"]
    k = len(models[0].model.coefficients)
    table = rows.sparkSession.createDataFrame(
        [(t.group, float(t.model.intercept), *[float(c) for c in t.model.coefficients]) for t in models],
        f"{group_col} string, _a double, " + ", ".join(f"_w{j} double" for j in range(k)))
    eta = F.col("_a")
    for j in range(k):
        eta = eta + F.col(f"_w{j}") * F.col(features)[j]
    scored = rows.join(F.broadcast(table), group_col).withColumn("prediction", eta * eta)
    return scored.drop("_a", *[f"_w{j}" for j in range(k)]).withColumn("model", F.lit("glm"))


def predict_all(tuned: list[Tuned], rows: DataFrame, group_col: str = "city") -> DataFrame:
    """Every row scored by its own group's model of each family, combined by union.

    Each family scores all groups in one pass.
    """
    rows = rows.drop("pvec")  # the same components as ``pca``
    parts = []
    if any(t.family == "glm" for t in tuned):
        parts.append(predict_glm_groups(tuned, rows, group_col))
    grown = [t for t in tuned if t.family == "forest"]
    if grown:
        mine = grown[0].model.where(F.col(group_col).isin([t.group for t in grown]))
        parts.append(forests.predict_all(mine, rows, group_col).withColumn("model", F.lit("forest")))
    return reduce(DataFrame.unionByName, parts)


def whole_count(prediction: Column) -> Column:
    """A prediction rounded half-up to a whole, non-negative count."""
    return F.greatest(F.round(prediction), F.lit(0.0)).cast("int")


def mean_absolute_error(scored: DataFrame, by: list[str], label: str = "label",
                        prediction: str = "prediction", rounded: bool = True) -> DataFrame:
    """Mean absolute error per ``by`` group, of predictions rounded half-up to whole,
    non-negative counts (or of the raw predictions with ``rounded=False``)."""
    pred = whole_count(F.col(prediction)) if rounded else F.col(prediction)
    return scored.groupBy(*by).agg(F.avg(F.abs(pred - F.col(label))).alias("mae"))


# --- backtest -----------------------------------------------------------------------------

MIN_HISTORY = 52
CONCURRENT_FITS = 6


def yearly_frames(panel: DataFrame, k: int = 14, min_history: int = MIN_HISTORY) -> DataFrame | None:
    """The rows needed to predict every past year of every city from earlier rows only.

    ``panel`` has (city, week_start_date, week_start_epoch, the other week keys, features,
    label) and should be stored, as it is read once per year.  The result adds ``test_year``,
    ``past`` (whether the row is from before that year) and the row's components, learned from
    the rows of all cities before that year.  Cities take part in a year in which they have
    rows, after at least ``min_history`` earlier ones.  None if there is no such year.
    """
    year = F.year("week_start_date")
    # One small row per city and year.
    sizes = sorted(tuple(r) for r in panel.groupBy("city", year.alias("y")).count().collect())
    cities: dict[int, list[str]] = {}
    earlier: dict[str, int] = {}
    for city, test_year, n in sizes:
        if earlier.get(city, 0) >= min_history:
            cities.setdefault(test_year, []).append(city)
        earlier[city] = earlier.get(city, 0) + n
    frames = None
    with ThreadPool(CONCURRENT_FITS) as pool:  # small fits that leave most tasks idle
        fitted = dict(zip(cities, pool.map(lambda test_year: fit_pca(panel.where(year < test_year), k), cities)))
    for test_year, members in sorted(cities.items()):
        pca = fitted[test_year]
        rows = panel.where((year <= test_year) & F.col("city").isin(members))
        frame = project(pca, rows).withColumns({"test_year": F.lit(test_year), "past": year < test_year})
        frames = frame if frames is None else frames.unionByName(frame)
    return frames


def backtest(frames: DataFrame) -> DataFrame:
    """(city, test_year, model, weeks, mae, baseline_mae) from stored :func:`yearly_frames`.

    Every city and year has its own regression and forest, with the middle or first settings of
    their grids.  All regressions are fitted in one batch, and all forests in one job.
    """
    keyed = frames.withColumn("series", F.concat_ws("|", F.col("test_year").cast("string"), "city"))
    past, future = keyed.where("past"), keyed.where("NOT past")
    series = [r[0] for r in past.select("series").distinct().orderBy("series").collect()]
    point = {"maxIter": GLM_GRID["maxIter"][1], "regParam": GLM_GRID["regParam"][1]}
    fits = fit_many(past.withColumn("fold", F.lit(0)), "series", [point], folds=0)
    linear = predict_glm_groups([Tuned(s, "glm", [point], [], fits.models[s, 0]) for s in series], future, "series")

    depth, bins = (FOREST_GRID[name][0] for name in ("maxDepth", "maxBins"))
    grown = _stored_forests(past.withColumns({"max_depth": F.lit(depth), "max_bins": F.lit(bins)}), "series")
    columns = ["series", "city", "test_year", "label"]
    trees = forests.predict_all(grown, future.select(*columns, "pca"), "series").withColumn("model", F.lit("forest"))
    scored = linear.select(*columns, "model", "prediction").unionByName(trees.drop("pca"))
    means = past.groupBy("series").agg(F.avg("label").alias("mean"))
    rounded = F.greatest(F.round("prediction"), F.lit(0.0))
    return scored.join(means, "series").groupBy("city", "test_year", "model").agg(
        F.count(F.lit(1)).alias("weeks"), F.avg(F.abs(rounded - F.col("label"))).alias("mae"),
        F.avg(F.abs(F.col("mean") - F.col("label"))).alias("baseline_mae"))
