"""Quality scoring: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training uses
every labelled row but needs only aggregates whose size is independent of the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhash.llm.frames import arrow_batch_udf, to_matrix, stored
from starhash.llm.text_statistics import STATISTIC_NAMES

# Number of calibration bins between 0 and 1. Ridge scores are clipped to [-1, 2] before binning.
CALIBRATION_STEPS = 500
_ROW_BATCH_SIZE = 2048
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """Random features whose inner products approximate a Gaussian kernel on the statistics."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, centre: np.ndarray, length_scales: np.ndarray, size: int, seed: int
    ) -> FourierFeatures:
        samples = np.random.default_rng(seed).standard_normal((len(centre), size // 2))
        return cls(centre, samples / length_scales[:, None])

    @property
    def size(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.centre) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights, with the base rate as intercept, and a calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    base_rate: float
    knots: np.ndarray
    probabilities: np.ndarray


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column, the probability of label 1, to the output of ``with_statistics``.

    The score depends only on the text. Null and empty texts are scored from all-zero statistics.
    """

    def score_batch(batch: pa.Array) -> pa.Array:
        ridge_scores = [
            model.features(to_matrix(chunk)) @ model.weights
            for chunk in _split_batch(batch)
        ]
        raw_scores = np.concatenate([[], *ridge_scores]) + model.base_rate
        return pa.array(
            np.interp(raw_scores, model.knots, model.probabilities).clip(0, 1)
        )

    return stats_df.withColumn(
        "score", arrow_batch_udf(lambda: score_batch, "double")("statistics")
    )


def fit_quality(
    stats_df: DataFrame,
    labels: DataFrame,
    n_features: int = 384,
    bandwidth: float = 4.0,
    penalty: float = 0.05,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on materialised ``with_statistics`` output.

    ``labels`` comes from ``to_binary_labels`` and may cover only some of the rows. ``bandwidth`` is
    the kernel width in standard deviations, computed over all rows. The calibration curve is fitted
    on leave-one-out scores to avoid in-sample bias. Duplicate rows each count. With no labels every
    score is 0.5, and with a single class every score equals that class.
    """
    columns = [F.col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    moments = stats_df.agg(
        *(F.array(*map(agg_fn, columns)) for agg_fn in (F.avg, F.stddev_pop))
    )
    mean, stddev = np.nan_to_num(np.array(moments.first(), dtype=float))
    length_scales = bandwidth * np.maximum(stddev, _MIN_STDDEV)
    features = FourierFeatures.draw(mean, length_scales, n_features, seed)

    examples = stored(stats_df.select("doc_id", "statistics").join(labels, "doc_id"))
    base_rate = examples.agg(F.avg("label")).first()[0]
    if base_rate is None:
        return QualityModel(
            features, np.zeros(features.size), 0.5, np.zeros(1), np.full(1, 0.5)
        )
    gram, rhs = _normal_equations(examples, features, base_rate)
    inverse = np.linalg.inv(gram + penalty * np.eye(features.size))
    weights = inverse @ rhs

    def bin_leave_one_out_scores(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for feature_matrix, label in _featurize_batches(batches, features):
            leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
            loo_scores = (feature_matrix @ weights - leverage * (label - base_rate)) / (
                1 - leverage
            )
            bin_ids = np.rint(
                np.clip(loo_scores + base_rate, -1, 2) * CALIBRATION_STEPS
            ).astype(np.int64)
            yield pa.record_batch([bin_ids, label], names=["step", "label"])

    bins = examples.mapInArrow(
        bin_leave_one_out_scores, "step long, label double"
    ).groupBy("step")
    bin_ids, counts, positive_rates = np.array(
        sorted(bins.agg(F.count("*"), F.avg("label")).collect())
    ).T
    knots = bin_ids / CALIBRATION_STEPS
    return QualityModel(
        features, weights, base_rate, knots, isotonic_regression(positive_rates, counts)
    )


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit, using pool adjacent violators."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        total, size = value * weight, 1
        while pools and pools[-1][0] * weight > total * pools[-1][1]:
            last_total, last_weight, last_size = pools.pop()
            total, weight, size = (
                total + last_total,
                weight + last_weight,
                size + last_size,
            )
        pools.append((total, weight, size))
    return np.array(
        [total / weight for total, weight, size in pools for _ in range(size)]
    )


def _normal_equations(
    examples: DataFrame, features: FourierFeatures, base_rate: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z^T Z and Z^T y by adding per-partition sums element-wise across the cluster."""
    size = features.size + 1

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for feature_matrix, label in _featurize_batches(batches, features):
            augmented = np.column_stack([feature_matrix, label - base_rate])
            sums += augmented.T @ augmented
        if sums.any():
            upper = sums[np.triu_indices(size)]
            yield pa.record_batch(
                [np.arange(len(upper)), upper], names=["cell", "value"]
            )

    cells = examples.mapInArrow(sum_partition, "cell long, value double").groupBy(
        "cell"
    )
    totals = cells.agg(F.sum("value").alias("value")).toArrow().sort_by("cell")
    sums = np.zeros((size, size))
    sums[np.triu_indices(size)] = totals["value"].to_numpy()
    sums += np.triu(sums, 1).T
    return sums[:-1, :-1], sums[:-1, -1]


def _featurize_batches(
    batches: Iterable[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for chunk in _split_batch(batch):
            yield features(to_matrix(chunk["statistics"])), chunk[
                "label"
            ].to_numpy().astype(float)


def _split_batch(batch: pa.Array | pa.RecordBatch) -> list:
    return [
        batch.slice(start, _ROW_BATCH_SIZE)
        for start in range(0, len(batch), _ROW_BATCH_SIZE)
    ]
