"""Exact Shapley contributions to the predictions of a saved forest.

Uses the TreeSHAP value function of Lundberg, Erion and Lee (2018): when a feature is unknown, a
tree averages both branches by their training weights. Each leaf is then weighted by the product,
over the features on its path, of ``inside`` (0 or 1) for a known feature and ``cover`` (its share
of the weight) for an unknown one. The Shapley value of feature i in this product game is

    (inside_i - cover_i) * integral over t in [0, 1] of prod_{j != i} (cover_j (1-t) + inside_j t)

which Gauss-Legendre quadrature evaluates exactly. It depends on a row only through the ``inside``
bits, so each task precomputes a lookup table per leaf and indexes it by each row's bitmask.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhash.models.trees import TreeModel

# These limit the broadcast size (about 100 MB) and the size of each tree's lookup table.
MAX_NODES = 500_000
MAX_DEPTH = 10

# A tree's (leaf values, leaf paths). A path has one (feature, low, high, cover) entry per feature.
TreeLeaves = tuple[np.ndarray, np.ndarray]
_UNCONSTRAINED = (-np.inf, np.inf, 1.0)


def explain(forest: TreeModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction``, ``base_value`` and ``contributions``, an array in feature order."""
    predictions_df = forest.predict(rows, "prediction")
    if forest.model is None:
        null_array = F.lit(None).cast("array<double>")
        return predictions_df.withColumns(
            {"base_value": F.col("prediction"), "contributions": null_array}
        )

    trees = read_trees(rows.sparkSession, forest)
    base_value = np.mean(
        [values @ paths[:, :, 3].prod(axis=1) for values, paths in trees]
    )
    broadcast_trees = rows.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("array<double>")
    def compute_contributions(inputs: pd.DataFrame) -> pd.Series:
        return pd.Series(
            list(forest_contributions(broadcast_trees.value, inputs.to_numpy(float)))
        )

    columns = {
        "base_value": F.lit(float(base_value) + forest.offset),
        "contributions": compute_contributions(F.struct(*forest.inputs)),
    }
    return predictions_df.withColumns(columns)


def explode_contributions(
    explained_df: DataFrame, inputs: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode the contributions into one row per explained row and feature."""
    entries = F.arrays_zip(
        F.lit(list(inputs)).alias("feature"),
        F.array(*inputs).cast("array<double>").alias("feature_value"),
        F.col("contributions").alias("contribution"),
    )
    return explained_df.select(
        *keep_cols, F.inline(entries), "base_value", "prediction"
    )


def importance(contributions: DataFrame) -> DataFrame:
    """Rank each series' features by their mean absolute contribution."""
    means = contributions.groupBy("series", "feature").agg(
        F.avg(F.abs("contribution")).alias("importance"),
        F.count("*").alias("rows_explained"),
    )
    window = Window.partitionBy("series").orderBy(F.desc("importance"), "feature")
    rank = F.row_number().over(window).alias("importance_rank")
    return means.select("series", "feature", "importance", rank, "rows_explained")


def with_extreme_contributors(
    explained_df: DataFrame, inputs: Sequence[str]
) -> DataFrame:
    """Add the features with the smallest and largest contributions, breaking ties by name."""

    def find_feature(impact: Column) -> Column:
        matches = F.filter(
            F.lit(list(inputs)), lambda _, i: F.col("contributions")[i] == impact
        )
        return F.array_min(matches)

    lowest = F.array_min("contributions")
    highest = F.array_max("contributions")
    return explained_df.withColumns(
        {
            "lowering_feature": find_feature(lowest),
            "lowering_impact": lowest,
            "raising_feature": find_feature(highest),
            "raising_impact": highest,
        }
    )


def read_trees(spark: SparkSession, forest: TreeModel) -> list[TreeLeaves]:
    """Load a saved forest's leaves. Their size is bounded by the model settings, not the data."""
    if forest.saved_at is None:
        raise ValueError("Save the forest before explaining it.")
    if forest.model.totalNumNodes > MAX_NODES or forest.model.getMaxDepth() > MAX_DEPTH:
        raise ValueError(
            f"Forests beyond depth {MAX_DEPTH} or {MAX_NODES} nodes are too large."
        )
    nodes_df = spark.read.parquet(f"{forest.saved_at}/data").select(
        F.col("treeID").alias("tree"),
        "nodeData.id",
        "nodeData.prediction",
        F.col("nodeData.impurityStats")[0].alias("weight"),
        F.col("nodeData.leftChild").alias("left"),
        F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("input"),
        F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
    )
    nodes_by_tree = defaultdict(dict)
    for node in nodes_df.toArrow().to_pandas().itertuples():
        nodes_by_tree[node.tree][node.id] = node
    trees = []
    for tree_id in sorted(nodes_by_tree):
        values, constraints = zip(*_iter_leaves(nodes_by_tree[tree_id], 0, {}))
        width = max(1, *map(len, constraints))
        paths = [
            [(feature, *constraint) for feature, constraint in path.items()]
            for path in constraints
        ]
        padded = [path + [(0, *_UNCONSTRAINED)] * (width - len(path)) for path in paths]
        trees.append((np.array(values), np.array(padded)))
    return trees


def forest_contributions(trees: Sequence[TreeLeaves], rows: np.ndarray) -> np.ndarray:
    """Return the contributions to the forest's predictions as a (rows, features) array."""
    total = np.zeros(rows.shape)
    columns = np.ascontiguousarray(rows.T)
    for values, paths in trees:
        features, (low, high, cover) = paths[:, :, 0].astype(int), np.moveaxis(
            paths[:, :, 1:], 2, 0
        )
        one_hot = np.eye(rows.shape[1])[features]
        tables = values[:, None, None] * _leaf_shapley_tables(cover) @ one_hot
        bitmasks = np.zeros((len(values), len(rows)), np.uint16)
        for step in range(features.shape[1]):
            feature_values = columns[features[:, step]]
            inside = (feature_values > low[:, step, None]) & (
                feature_values <= high[:, step, None]
            )
            bitmasks |= inside.astype(np.uint16) << step
        for table, bitmask in zip(tables, bitmasks):
            total += table.take(bitmask, axis=0)
    return total / len(trees)


def _iter_leaves(
    nodes: dict, node_id: int, constraints: dict
) -> Iterator[tuple[float, dict]]:
    """Yield each leaf's value, with the interval and cover of each feature on its path."""
    node = nodes[node_id]
    if node.left < 0:
        yield node.prediction, constraints
        return
    low, high, cover = constraints.get(node.input, _UNCONSTRAINED)
    child_intervals = {
        node.left: (low, min(high, node.threshold)),
        node.right: (max(low, node.threshold), high),
    }
    for child, interval in child_intervals.items():
        child_cover = cover * nodes[child].weight / node.weight
        yield from _iter_leaves(
            nodes, child, {**constraints, node.input: (*interval, child_cover)}
        )


def _leaf_shapley_tables(cover: np.ndarray) -> np.ndarray:
    """Compute Shapley values of unit-valued leaves, by leaf, ``inside`` bitmask and path step."""
    width = cover.shape[1]
    inside = (np.arange(2**width)[:, None] >> np.arange(width)) & 1
    cover = cover[:, None, :]
    integral = 0.0
    for point, weight in zip(*np.polynomial.legendre.leggauss((width + 1) // 2)):
        factors = cover + (inside - cover) * (point + 1) / 2
        integral += weight / 2 * factors.prod(axis=2, keepdims=True) / factors
    return (inside - cover) * integral
