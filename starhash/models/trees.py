"""Spark ML random forests and gradient-boosted trees with deterministic training."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.config import ModelSettings
from starhash.sources.tables import VersionedStore

TRAINING_ROWS_PER_TASK = 25_000
MIN_FOREST_TASKS = 4

# Label quantization step, finer than the precision of any series. Its multiples sum exactly in
# floating point, so aggregation order cannot change which of two equally good splits is chosen.
LABEL_STEP = 2.0**-14


class _LazyForestModel(RandomForestRegressionModel):
    """Create Python tree wrappers lazily. PySpark creates them eagerly, which takes a second."""

    @property
    def trees(self) -> list:
        return super().trees


class _LazyForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model: object) -> RandomForestRegressionModel:
        return _LazyForestModel(java_model)


@dataclass(frozen=True)
class TreeModel:
    """A fitted ensemble with its feature columns and its training row count and time range.

    The ensemble predicts the residual from ``offset``, the median label. If the training set was
    empty, ``model`` is None and ``predict`` returns an empty DataFrame.
    """

    model: RandomForestRegressionModel | GBTRegressionModel | None
    inputs: tuple[str, ...]
    training: dict
    saved_at: str | None = None
    offset: float = 0.0

    def predict(self, rows: DataFrame, output: str) -> DataFrame:
        """Add the prediction as column ``output``."""
        if self.model is None:
            return rows.filter(F.lit(False)).withColumn(
                output, F.lit(None).cast("double")
            )
        scored_df = self.model.transform(
            rows.withColumn("features", _feature_vector(self.inputs))
        )
        predictions_df = scored_df.withColumn(
            "prediction", F.col("prediction") + self.offset
        )
        return predictions_df.withColumnRenamed("prediction", output).drop("features")


def fit_forest(
    rows: DataFrame,
    inputs: Sequence[str],
    target: str,
    settings: ModelSettings,
    key: Sequence[str] = ("slot",),
) -> TreeModel:
    """Fit a random forest on rows uniquely identified by ``key``."""
    estimator = _LazyForestRegressor(
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    return _fit_ensemble(estimator, rows, inputs, target, key, MIN_FOREST_TASKS)


def fit_boosted(
    rows: DataFrame,
    inputs: Sequence[str],
    target: str,
    settings: ModelSettings,
    key: Sequence[str] = ("slot",),
) -> TreeModel:
    """Fit gradient-boosted trees with squared error loss on rows uniquely identified by ``key``."""
    estimator = GBTRegressor(
        maxIter=settings.boosting_rounds,
        maxDepth=settings.boosting_depth,
        stepSize=settings.boosting_step,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    )
    return _fit_ensemble(estimator, rows, inputs, target, key, min_tasks=1)


def save_forest(forest: TreeModel, store: VersionedStore) -> TreeModel:
    """Save the forest in Spark ML's native format as the store's next version."""
    version = store.next_version()
    if forest.model is not None:
        forest.model.save(store.version_path(version))
    store.commit(
        version, inputs=forest.inputs, training=forest.training, offset=forest.offset
    )
    return replace(forest, saved_at=store.version_path(version))


def load_forest(store: VersionedStore) -> TreeModel:
    """Load the latest version of the forest from the store."""
    manifest = store.manifest()
    if manifest is None:
        raise FileNotFoundError(f"There is no model at {store.path}")
    path = store.version_path(manifest["version"])
    model = (
        RandomForestRegressionModel.load(path) if manifest["training"]["rows"] else None
    )
    offset = manifest.get("offset", 0.0)
    return TreeModel(
        model, tuple(manifest["inputs"]), manifest["training"], path, offset
    )


def _feature_vector(inputs: Sequence[str]) -> Column:
    return array_to_vector(F.array(*inputs).cast("array<double>"))


def _fit_ensemble(
    estimator: RandomForestRegressor | GBTRegressor,
    rows: DataFrame,
    inputs: Sequence[str],
    target: str,
    key: Sequence[str],
    min_tasks: int,
) -> TreeModel:
    """Fit the estimator on deterministically partitioned rows with median-centred labels.

    Spark's bootstrap sampling depends on partitioning and row order, so both are derived from the
    data. On a small dataset a sample can be empty, and its tree predicts 0. Labels are therefore
    centred on their median, which unlike the mean is robust to price outliers.
    """
    slot_bounds = [agg_fn("slot").cast("string") for agg_fn in (F.min, F.max)]
    median_label = F.least(
        F.greatest(F.median(F.round(target, 2)), F.min(target)), F.max(target)
    )
    row_count, offset, min_slot, max_slot = rows.agg(
        F.count("*"), _quantize_label(median_label), *slot_bounds
    ).first()
    training_stats = {"rows": row_count, "from": min_slot, "to": max_slot}
    if row_count == 0:
        return TreeModel(None, tuple(inputs), training_stats)
    num_partitions = max(min_tasks, math.ceil(row_count / TRAINING_ROWS_PER_TASK))
    label = (_quantize_label(F.col(target)) - offset).alias("label")
    partitioned_df = rows.repartition(num_partitions, *key).sortWithinPartitions(*key)
    training_df = partitioned_df.select(
        _feature_vector(inputs).alias("features"), label
    )
    return TreeModel(
        estimator.fit(training_df), tuple(inputs), training_stats, offset=offset
    )


def _quantize_label(value: Column) -> Column:
    return F.rint(value / LABEL_STEP) * LABEL_STEP
