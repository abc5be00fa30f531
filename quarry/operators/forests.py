"""Regression forests for many groups of rows at once, such as one forest per city.

Spark deals the groups out, and each group's forest is grown in one task, so the number of
jobs doesn't depend on the number of groups.  A group has to fit in a task's memory, as a
city's weekly history does.  Forests are rows of a table and never pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 50
NODES = {"feature": "array<int>", "threshold": "array<double>", "child": "array<int>", "value": "array<double>"}


def _cuts(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Thresholds that cut a feature into at most ``max_bins`` bins of about equal numbers of rows."""
    distinct, counts = np.unique(values[~np.isnan(values)], return_counts=True)
    middles = (distinct[:-1] + distinct[1:]) / 2
    if len(middles) < max_bins:
        return middles
    wanted = np.searchsorted(np.cumsum(counts), np.arange(1, max_bins) * counts.sum() / max_bins)
    return middles[np.unique(np.minimum(wanted, len(middles) - 1))]


def _firsts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def _best_cuts(key: np.ndarray, weight: np.ndarray, labels: np.ndarray, size: np.ndarray, total: np.ndarray,
               max_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Every node's best gain from a cut of one feature, and the bin after which to cut.

    ``key`` is a row's node times ``max_bins`` plus its bin.  Only bins with rows are looked at;
    sums up to the end of a bin, less those of earlier nodes, are what lies left of a cut.
    """
    in_bin = np.bincount(key, weight, len(size) * max_bins)
    filled = np.flatnonzero(in_bin)
    owner = filled // max_bins
    starts = _firsts(owner)
    n_left = np.cumsum(in_bin.take(filled)) - (np.cumsum(size) - size).take(owner)
    left = np.cumsum(np.bincount(key, labels, len(size) * max_bins).take(filled)) - (np.cumsum(total) - total).take(owner)
    n_right, right = size.take(owner) - n_left, total.take(owner) - left
    gain = left ** 2 / n_left + right ** 2 / np.maximum(n_right, 1)
    gain[np.append(starts[1:], len(owner)) - 1] = 0.0  # nothing is right of a node's last bin
    best = np.maximum.reduceat(gain, starts)
    tops = np.flatnonzero(gain == best.take(owner))
    return best, filled.take(tops.take(_firsts(owner.take(tops)))) % max_bins


def grow(x: np.ndarray, y: np.ndarray, max_depth: int, max_bins: int, seed: int) -> dict[str, np.ndarray]:
    """A forest's nodes, level by level; the roots come first, and a node's right child follows its left one.

    Every tree sees a bootstrap sample, and every node tries a third of the features for the
    split that lowers the variance most.  The order of the rows has no influence.  A forest cut
    off at a smaller depth is the one that would have been grown to that depth.
    """
    order = np.lexsort([*x.T, y])
    x, y = x[order], y[order]
    rng = np.random.default_rng(seed)
    cuts = [_cuts(column, max_bins) for column in x.T]
    bins = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1).ravel()
    thresholds = np.stack([np.pad(c, (0, max_bins - len(c))) for c in cuts])
    drawn = rng.poisson(1.0, (TREES, len(y)))
    drawn[drawn.sum(axis=1) == 0] = 1
    node, row = np.nonzero(drawn)
    weight = drawn[node, row].astype(float)
    labels = weight * y[row]
    width = x.shape[1]
    tried, count, first, levels = -(-width // 3), TREES, 0, []
    for depth in range(max_depth + 1):
        size, total = np.bincount(node, weight, count), np.bincount(node, labels, count)
        feature, cut = np.full(count, -1), np.zeros(count, dtype=int)
        if depth < max_depth:
            choice = rng.random((count, width)).argsort(axis=1)[:, :tried]
            # Only nodes whose labels differ can be split.
            own, some, mixed = y.take(row), np.zeros(count), np.zeros(count, dtype=bool)
            some[node] = own
            mixed[node[own != some.take(node)]] = True
            used = np.flatnonzero(mixed.take(node))
            node, row, weight, labels = (v.take(used) for v in (node, row, weight, labels))
            inner, places = (np.cumsum(mixed) - 1).take(node), np.flatnonzero(mixed)
            sums = size[mixed], total[mixed]
            best = sums[1] ** 2 / sums[0] * (1 + 1e-12)
            for option in choice[mixed].T if len(places) else ():
                gain, place = _best_cuts(inner * max_bins + bins.take(row * width + option.take(inner)), weight, labels, *sums, max_bins)
                better = np.flatnonzero(gain > best)
                at = places[better]
                best[better], feature[at], cut[at] = gain[better], option[better], place[better]
        splits = feature >= 0
        rank = np.cumsum(splits) - 1
        levels.append((feature, np.where(splits, thresholds[feature, cut], 0.0), np.where(splits, first + count + 2 * rank, 0), total / size))
        stays = np.flatnonzero(splits.take(node))
        node, row, weight, labels = (v.take(stays) for v in (node, row, weight, labels))
        node = 2 * rank.take(node) + (bins.take(row * width + feature.take(node)) > cut.take(node))
        first, count = first + count, 2 * int(splits.sum())
        if not count:
            break
    return dict(zip(NODES, map(np.concatenate, zip(*levels))))


def predict(forest: dict[str, np.ndarray], x: np.ndarray, max_depth: int) -> np.ndarray:
    """The mean of all trees' values for each row, no deeper than ``max_depth``."""
    at = np.repeat(np.arange(TREES)[:, None], len(x), axis=1)
    for _ in range(max_depth):
        feature = forest["feature"][at]
        if (feature < 0).all():
            break
        right = ~(x[np.arange(len(x)), feature] <= forest["threshold"][at])
        at = np.where(feature < 0, at, forest["child"][at] + right)
    return forest["value"][at].mean(axis=0)


def _matrix(rows: pd.DataFrame, features: str) -> np.ndarray:
    return np.array(rows[features].tolist(), dtype=float)


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows spread by key over all tasks: forests take long to grow for the size of their rows."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def held_out_errors(data: DataFrame, group_col: str, grid: list[dict], seed: int, features: str = "pca") -> DataFrame:
    """(group, point, mae) of every place in ``grid`` (maxDepth, maxBins), averaged over the folds of ``data``.

    Each fold is predicted by forests grown from the group's other folds.  Settings that only
    differ in depth share one forest.
    """
    by_bins: dict[int, list[tuple[int, int]]] = {}
    for point, settings in enumerate(grid):
        by_bins.setdefault(settings["maxBins"], []).append((point, settings["maxDepth"]))

    def judge(key, rows):
        group, out, max_bins = key
        x, y, held = _matrix(rows, features), rows["label"].to_numpy(float), (rows["fold"] == out).to_numpy()
        points = by_bins[max_bins]
        forest = grow(x[~held], y[~held], max(depth for _, depth in points), max_bins, seed)
        return pd.DataFrame([(group, point, np.abs(predict(forest, x[held], depth) - y[held]).mean()) for point, depth in points],
                            columns=["group", "point", "mae"])

    rows = data.select(F.col(group_col).alias("group"), "fold", features, "label")
    folds = rows.groupBy("group").agg(F.collect_set("fold").alias("folds"))
    tasks = (rows.join(folds, "group").withColumn("out", F.explode("folds")).drop("folds")
             .withColumn("max_bins", F.explode(F.array(*map(F.lit, by_bins)))))
    keys = ["group", "out", "max_bins"]
    return (_dealt(tasks, *keys).groupBy(*keys).applyInPandas(judge, "group string, point int, mae double")
            .groupBy("group", "point").agg(F.avg("mae").alias("mae")))


def grow_all(rows: DataFrame, group_col: str, seed: int, features: str = "pca") -> DataFrame:
    """One forest for each group of ``rows`` (features, label, max_depth, max_bins): a row with its nodes."""

    def fit(key, rows):
        max_depth, max_bins = (int(rows[c].iloc[0]) for c in ("max_depth", "max_bins"))
        forest = grow(_matrix(rows, features), rows["label"].to_numpy(float), max_depth, max_bins, seed)
        return pd.DataFrame([(key[0], *forest.values())], columns=[group_col, *NODES])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in {group_col: "string", **NODES}.items())
    return (_dealt(rows.select(group_col, features, "label", "max_depth", "max_bins"), group_col)
            .groupBy(group_col).applyInPandas(fit, schema))


def predict_all(forests: DataFrame, rows: DataFrame, group_col: str, features: str = "pca") -> DataFrame:
    """``rows`` with ``prediction``, each by its own group's forest; rows of other groups are left out."""
    columns = [*rows.columns, "prediction"]

    def score(rows, forests):
        if rows.empty or forests.empty:
            return pd.DataFrame(columns=columns)
        forest = {name: np.asarray(forests[name].iloc[0]) for name in NODES}
        return rows.assign(prediction=predict(forest, _matrix(rows, features), len(forest["value"])))

    schema = rows.withColumn("prediction", F.lit(0.0)).schema
    return rows.groupBy(group_col).cogroup(forests.groupBy(group_col)).applyInPandas(score, schema)
