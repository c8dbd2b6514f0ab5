"""Anomaly scores from an isolation forest (Liu, Ting and Zhou, 2008).

Anomalous rows take fewer random splits to isolate. Spark samples the rows for each tree and builds
the trees in parallel. The forest, a few kilobytes per tree, is then broadcast to score every row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhash.config import ModelSettings
from starhash.functions import exact
from starhash.operators import ordering
from starhash.sources.storage import materialise

# Limits the broadcast forest to about 50 MB.
MAX_SAMPLED_ROWS = 1_000_000

# A tree is stored as a complete binary heap: node i has the children 2i and 2i + 1.
_TREE_SCHEMA = (
    "tree int, inputs array<int>, thresholds array<double>, lengths array<double>"
)


def standardise(
    df: DataFrame, columns: Mapping[str, str], keep_cols: Sequence[str]
) -> DataFrame:
    """Compute z-scores using the sample standard deviation; constant columns yield null.

    ``columns`` maps each output name to its source column.
    """
    stats = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_samp(name)))
        for name in columns.values()
    ]
    z_scores = [
        ((F.col(name) - F.lit(mean)) / F.lit(stddev)).cast("double").alias(output_name)
        for (output_name, name), (mean, stddev) in zip(
            columns.items(), df.agg(*stats).first()
        )
    ]
    return df.select(*keep_cols, *z_scores)


def flag_anomalies(
    df: DataFrame, key: str, feature_cols: Sequence[str], settings: ModelSettings
) -> DataFrame:
    """Add ``isolation_score``, ``is_anomaly`` and ``anomaly_margin`` (threshold minus score).

    The threshold is the exact ``1 - anomaly_share`` quantile of the scores.
    """
    scored = materialise(isolation_scores(df, key, feature_cols, settings))
    normal_share = 1 - Fraction(str(settings.anomaly_share))
    threshold = F.lit(ordering.quantile(scored, "isolation_score", normal_share)).cast(
        "double"
    )
    score = F.col("isolation_score")
    return scored.withColumns(
        {
            "anomaly_margin": exact.round_half_even(threshold - score, 3),
            "is_anomaly": (score > threshold).cast("int"),
        }
    )


def isolation_scores(
    df: DataFrame, key: str, feature_cols: Sequence[str], settings: ModelSettings
) -> DataFrame:
    """Add an ``isolation_score`` from 0 to 1, higher for anomalies. Null features count as 0.

    Rows are sampled by a hash of ``key``, so the scores do not depend on partitioning.
    """
    if settings.isolation_trees * settings.isolation_sample > MAX_SAMPLED_ROWS:
        raise ValueError(
            f"An isolation forest may sample {MAX_SAMPLED_ROWS} rows at most."
        )
    row_count = df.count()
    sample_size = min(settings.isolation_sample, row_count)
    if sample_size < 2:
        return df.withColumn("isolation_score", F.lit(0.5))

    features = [
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)
        for name in feature_cols
    ]
    seed = settings.seed
    feature_names = list(feature_cols)

    def fit_tree(candidates: pd.DataFrame) -> pd.DataFrame:
        tree_id = int(candidates["tree"].iloc[0])
        sample = candidates.sort_values(["distance", key])[feature_names].to_numpy()[
            :sample_size
        ]
        return pd.DataFrame(
            [(tree_id, *grow_tree(sample, np.random.default_rng([seed, tree_id])))]
        )

    candidates = sample_candidates(df.select(key, *features), key, row_count, settings)
    trees = sorted(
        candidates.groupBy("tree").applyInPandas(fit_tree, _TREE_SCHEMA).collect()
    )
    forest = df.sparkSession.sparkContext.broadcast(
        [tuple(map(np.array, t[1:])) for t in trees]
    )

    @F.pandas_udf("double")
    def score(batch: pd.DataFrame) -> pd.Series:
        points = np.ascontiguousarray(batch.to_numpy(float))
        mean_length = sum(path_lengths(tree, points) for tree in forest.value) / len(
            forest.value
        )
        return pd.Series(2.0 ** (-mean_length / expected_path_length(sample_size)))

    return df.withColumn("isolation_score", score(F.struct(*features)))


def sample_candidates(
    df: DataFrame, key: str, row_count: int, settings: ModelSettings
) -> DataFrame:
    """Assign a few hundred random candidate rows to each tree, avoiding a cross join.

    Rows are placed on a hash ring with the trees evenly spaced around it, and each tree samples
    the nearest rows after its position. ``max_distance`` spans an arc expected to contain well
    over twice the sample size.
    """
    num_trees = settings.isolation_trees
    max_distance = num_trees * min(
        1.0, (2 * settings.isolation_sample + 100) / row_count
    )
    position = F.shiftrightunsigned(F.xxhash64(F.lit(settings.seed), key), 12) * (
        num_trees / 2**52
    )
    steps = F.sequence(F.lit(0), F.lit(math.ceil(max_distance) - 1))
    tree_id = F.pmod(F.floor("position") - F.col("step"), F.lit(num_trees))
    return (
        df.withColumn("position", position)
        .withColumn("step", F.explode(steps))
        .withColumns(
            {"tree": tree_id, "distance": F.col("position") % 1 + F.col("step")}
        )
        .where(F.col("distance") < max_distance)
    )


def expected_path_length(size: int) -> float:
    """Return the mean number of random splits needed to isolate one of ``size`` rows."""
    if size <= 2:
        return size - 1.0
    return 2 * (math.log(size - 1) + np.euler_gamma) - 2 * (size - 1) / size


def grow_tree(sample: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Split a sample at random until its rows are isolated, identical or at the depth limit.

    Thresholds at and below a leaf are infinite, so traversal continues left to the bottom level,
    which stores the path lengths.
    """
    height = math.ceil(math.log2(len(sample)))
    width = 2**height
    features = np.zeros(width, np.int32)
    thresholds = np.full(width, np.inf)
    lengths = np.zeros(width)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, points = stack.pop()
        low, high = points.min(axis=0), points.max(axis=0)
        splittable = np.flatnonzero(low < high)
        if depth == height or not len(splittable):
            lengths[(node << (height - depth)) - width] = depth + expected_path_length(
                len(points)
            )
            continue
        feature = splittable[rng.integers(len(splittable))]
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        features[node], thresholds[node] = feature, threshold
        is_right = points[:, feature] > threshold
        stack += [
            (2 * node, depth + 1, points[~is_right]),
            (2 * node + 1, depth + 1, points[is_right]),
        ]
    return features, thresholds, lengths


def path_lengths(tree: tuple[np.ndarray, ...], points: np.ndarray) -> np.ndarray:
    """Return each point's path length in one tree, using a vectorised traversal."""
    features, thresholds, lengths = tree
    row_offsets = np.arange(len(points)) * points.shape[1]
    node = np.ones(len(points), np.intp)
    for _ in range(len(lengths).bit_length() - 1):
        node = 2 * node + (
            points.take(row_offsets + features.take(node)) > thresholds.take(node)
        )
    return lengths.take(node - len(lengths))
