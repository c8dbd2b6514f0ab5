"""Test that the isolation forest detects injected outliers and matches analytical path lengths."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from starhash.config import ModelSettings
from starhash.models import isolation
from tests.support import assert_same_rows, make_df, collect_sorted_rows, to_pandas

SETTINGS = ModelSettings()


def mean_path_length(values: tuple, point: float, remaining_depth: int) -> float:
    """Return the expected path length over all splits of sorted values, weighted by gap width."""
    if remaining_depth == 0 or values[0] == values[-1]:
        return isolation.expected_path_length(len(values))
    total = 0.0
    for split in range(1, len(values)):
        child_values = values[:split] if point < values[split] else values[split:]
        probability = (values[split] - values[split - 1]) / (values[-1] - values[0])
        total += probability * (
            1 + mean_path_length(child_values, point, remaining_depth - 1)
        )
    return total


def test_path_lengths_converge_to_expected_value():
    values = (0.0, 1.0, 1.0, 1.0, 2.0, 2.5, 4.0, 30.0)
    points = np.column_stack([np.ones(8), values])
    rng = np.random.default_rng(0)
    forest = [isolation.grow_tree(points, rng) for _ in range(4000)]
    actual = np.mean([isolation.path_lengths(tree, points) for tree in forest], axis=0)
    assert actual == pytest.approx(
        [mean_path_length(values, x, 3) for x in values], abs=0.05
    )


def test_injected_outliers_score_highest_regardless_of_partitioning(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(1).normal(size=(3000, 2)), columns=["x", "y"]
    )
    pdf.iloc[:1000] = 0.0
    pdf.iloc[-2:] = [[25.0, -25.0], [-30.0, 20.0]]
    df = spark.createDataFrame(pdf.assign(id=range(3000)))
    scored = to_pandas(isolation.flag_anomalies(df, "id", ["x", "y"], SETTINGS))

    scores = scored["isolation_score"]
    assert set(scored.nlargest(2, "isolation_score")["id"]) == {2998, 2999}
    assert scores.between(0, 1).all() and scores[scored["id"] < 1000].nunique() == 1
    assert (scored["is_anomaly"] == (scores > scores.quantile(0.85))).all()
    assert np.allclose(
        scored["anomaly_margin"], scores.quantile(0.85) - scores, atol=0.00051
    )
    rescored_df = isolation.flag_anomalies(
        df.repartition(3), "id", ["x", "y"], SETTINGS
    )
    assert_same_rows(rescored_df, scored)


@pytest.mark.parametrize("population", [2, 256, 700, 200_000])
def test_per_tree_sample_size_is_within_bounds(spark, population):
    candidates_df = isolation.sample_candidates(
        spark.range(population), "id", population, SETTINGS
    )
    per_tree = to_pandas(candidates_df).groupby("tree")["id"].agg(["size", "nunique"])
    assert len(per_tree) == 100 and (per_tree["size"] == per_tree["nunique"]).all()
    assert per_tree["size"].between(min(population, 256), 800).all()


@pytest.mark.parametrize("values", [[3.0], [None, 0.0, 0.0, 0.0]])
def test_indistinguishable_rows_are_not_anomalies(spark, values):
    df = make_df(spark, list(enumerate(values)), "id long, x double")
    scored = to_pandas(isolation.flag_anomalies(df, "id", ["x"], SETTINGS))
    assert list(scored["isolation_score"]) == pytest.approx([0.5] * len(values))
    assert not scored["is_anomaly"].any()


def test_constant_column_has_null_z_score(spark):
    df = make_df(spark, [(1, 0.1), (2, 0.1), (3, 0.1)], "x long, flat double")
    z_scores_df = isolation.standardise(df, {"z": "x", "none": "flat"}, [])
    assert collect_sorted_rows(z_scores_df) == [(-1.0, None), (0.0, None), (1.0, None)]
