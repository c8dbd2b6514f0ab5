"""Tests that random forests are reproducible and their Shapley values match brute-force results."""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starhash.config import ModelSettings
from starhash.models import shapley, trees
from starhash.sources.tables import VersionedStore
from tests.support import make_df, collect_sorted_rows

FEATURE_COLUMNS = ["a", "b", "c", "d", "flat"]
SETTINGS = ModelSettings(forest_trees=6, forest_depth=7, min_leaf_rows=1)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(300, 4)).round(1), columns=FEATURE_COLUMNS[:4])
    pdf["y"] = pdf.a * pdf.b + 2 * (pdf.c > 0) * pdf.d.abs() + pdf.a**2
    return spark.createDataFrame(pdf.assign(flat=1.0, slot=range(300)))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return VersionedStore(spark, str(tmp_path_factory.mktemp("model")))


@pytest.fixture(scope="module")
def forest(rows, folder):
    return trees.save_forest(
        trees.fit_forest(rows, FEATURE_COLUMNS, "y", SETTINGS), folder
    )


def brute_force_shapley(
    model_path: str, features: list[float]
) -> tuple[float, np.ndarray]:
    """Return the base value and each feature's mean marginal contribution over all permutations."""
    node_rows = pq.read_table(f"{model_path}/data").to_pylist()
    nodes = {
        (row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in node_rows
    }

    def predict_subtree(tree_id: int, node_id: int, coalition: frozenset) -> float:
        node = nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            return node["prediction"]
        split = node["split"]
        children = [node["leftChild"], node["rightChild"]]
        if split["featureIndex"] in coalition:
            goes_right = (
                features[split["featureIndex"]] > split["leftCategoriesOrThreshold"][0]
            )
            return predict_subtree(tree_id, children[goes_right], coalition)
        weights = [nodes[tree_id, child]["impurityStats"][0] for child in children]
        predictions = [predict_subtree(tree_id, child, coalition) for child in children]
        return (weights[0] * predictions[0] + weights[1] * predictions[1]) / sum(
            weights
        )

    @cache
    def predict_forest(coalition: frozenset) -> float:
        return np.mean(
            [
                predict_subtree(tree_id, 0, coalition)
                for tree_id in range(SETTINGS.forest_trees)
            ]
        )

    orderings = list(permutations(range(len(features))))
    contributions = np.zeros(len(features))
    for order in orderings:
        for i, feature_idx in enumerate(order):
            contributions[feature_idx] += predict_forest(
                frozenset(order[: i + 1])
            ) - predict_forest(frozenset(order[:i]))
    return predict_forest(frozenset()), contributions / len(orderings)


def test_contributions_match_exact_shapley_values(spark, rows, forest):
    first_path = shapley.read_trees(spark, forest)[0][1][0]
    split_threshold = float(first_path[0, 2])
    samples = [
        (split_threshold,) * 5,
        (-1e9, 1e9, 0.0, 0.0, 7.0),
        *collect_sorted_rows(rows, *FEATURE_COLUMNS)[::60],
    ]
    df = make_df(
        spark, samples, ", ".join(f"{name} double" for name in FEATURE_COLUMNS)
    )
    for row in shapley.explain(forest, df).collect():
        base_value, shapley_values = brute_force_shapley(
            forest.saved_at, [row[n] for n in FEATURE_COLUMNS]
        )
        assert row.contributions == pytest.approx(shapley_values, abs=1e-12)
        assert row.base_value == pytest.approx(base_value + forest.offset)
        assert row.base_value + sum(row.contributions) == pytest.approx(row.prediction)
        assert row.contributions[FEATURE_COLUMNS.index("flat")] == 0


def test_forest_without_splits_has_zero_contributions(spark, rows, tmp_path):
    constant_forest = trees.fit_forest(rows, FEATURE_COLUMNS, "flat", SETTINGS)
    constant_forest = trees.save_forest(
        constant_forest, VersionedStore(spark, str(tmp_path))
    )
    row = shapley.with_extreme_contributors(
        shapley.explain(constant_forest, rows), FEATURE_COLUMNS[::-1]
    ).first()
    assert (row.prediction, row.base_value, row.contributions) == (1.0, 1.0, [0.0] * 5)
    assert row.lowering_feature == row.raising_feature == "a"


def test_forest_is_independent_of_row_order_and_partitioning(rows, forest):
    shuffled_df = rows.orderBy(F.desc("a")).repartition(7)
    refitted_forest = trees.fit_forest(shuffled_df, FEATURE_COLUMNS, "y", SETTINGS)
    assert collect_sorted_rows(
        refitted_forest.predict(rows, "p")
    ) == collect_sorted_rows(forest.predict(rows, "p"))


def test_label_rounding_preserves_accuracy_with_extreme_outlier(rows, monkeypatch):
    with_outlier_df = rows.withColumn(
        "y", F.when(F.col("slot") == 0, 1e12).otherwise(F.col("y"))
    )

    def compute_median_abs_error() -> float:
        predictions_df = trees.fit_forest(
            with_outlier_df, FEATURE_COLUMNS, "y", SETTINGS
        ).predict(rows, "p")
        return predictions_df.agg(F.median(F.abs(F.col("p") - F.col("y")))).first()[0]

    error_with_rounding = compute_median_abs_error()
    monkeypatch.setattr(trees, "LABEL_STEP", 2.0**-80)
    assert error_with_rounding == pytest.approx(compute_median_abs_error(), rel=0.05)


def test_tiny_training_set_still_uses_bootstrap_sampling(rows):
    train_df = rows.where("slot < 3").withColumn("y", F.col("slot") + 100.0)
    fitted_forest = trees.fit_forest(
        train_df, FEATURE_COLUMNS, "y", ModelSettings(min_leaf_rows=1)
    )
    assert fitted_forest.model.getBootstrap()
    assert all(
        100 <= value <= 102
        for (value,) in collect_sorted_rows(fitted_forest.predict(rows, "p"), "p")
    )


def test_save_load_round_trip_preserves_predictions(rows, forest, folder):
    loaded_forest = trees.load_forest(folder)
    assert loaded_forest.training == {"rows": 300, "from": "0", "to": "299"}
    assert collect_sorted_rows(loaded_forest.predict(rows, "p")) == collect_sorted_rows(
        forest.predict(rows, "p")
    )


def test_explain_rejects_forest_too_large_to_broadcast(rows, forest, monkeypatch):
    monkeypatch.setattr(shapley, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="too large"):
        shapley.explain(forest, rows)
