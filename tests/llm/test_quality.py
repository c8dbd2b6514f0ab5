"""Tests for random Fourier features, distributed ridge regression and score calibration."""

import random
import shutil
import zlib

import numpy as np
import pandas as pd
import pytest

from starhash.llm import queries
from starhash.llm.quality import (
    FourierFeatures,
    fit_quality,
    isotonic_regression,
    score_quality,
)
from starhash.llm.text_statistics import STATISTIC_NAMES, with_statistics
from tests.llm.corpus import documents, held_out_f1, generate_text
from tests.support import assert_same_rows, data_dir, make_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, label int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=0)(
        points
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 8), atol=0.03
    )


def test_isotonic_regression_matches_max_min_formula():
    values, weights = np.random.default_rng(2).random((2, 25))

    def weighted_mean(start: int, end: int) -> float:
        return np.average(values[start : end + 1], weights=weights[start : end + 1])

    expected = [
        max(min(weighted_mean(a, b) for b in range(i, 25)) for a in range(i + 1))
        for i in range(25)
    ]
    np.testing.assert_allclose(isotonic_regression(values, weights), expected)


def test_distributed_fit_matches_closed_form_ridge_and_is_calibrated(spark, scattered):
    rng = np.random.default_rng(3)
    points = np.pad(rng.normal(size=(3000, 1)), [(0, 0), (0, len(STATISTIC_NAMES) - 1)])
    true_probabilities = np.exp(-points[:, 0] ** 2)
    labels = (rng.random(3000) < true_probabilities).astype(int)
    statistics_df = make_df(
        spark, list(enumerate(points.tolist())), "doc_id long, statistics array<double>"
    )
    model = fit_quality(
        statistics_df,
        make_df(spark, list(enumerate(labels.tolist())), LABELS_SCHEMA),
        penalty=0.1,
    )
    features = model.features(points)
    centred_labels = labels - labels.mean()
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(384), features.T @ centred_labels
    )
    np.testing.assert_allclose(model.weights, expected_weights, atol=1e-7)
    scores = np.array(
        collect_sorted_rows(score_quality(statistics_df, model), "doc_id", "score")
    )[:, 1]
    assert np.abs(scores - true_probabilities).mean() < 0.05


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (4, 1)], 1.0)])
def test_scores_edge_case_rows_with_fewer_than_two_classes(spark, labels, score):
    long_text = generate_text(random.Random(4), 200_000)
    rows = [
        (None, "x"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "é😀"),
        (4, "é😀"),
        (5, long_text),
    ]
    statistics_df = with_statistics(documents(spark, rows))
    model = fit_quality(statistics_df, make_df(spark, labels, LABELS_SCHEMA))
    assert collect_sorted_rows(score_quality(statistics_df, model), "score") == [
        (score,)
    ] * len(rows)


def test_empty_input_returns_no_scores(spark):
    statistics_df = with_statistics(documents(spark, []))
    model = fit_quality(statistics_df, make_df(spark, [], LABELS_SCHEMA))
    assert score_quality(statistics_df, model).collect() == []


def test_held_out_f1_is_high_without_label_leakage(spark, tmp_path):
    predictions_df = queries.quality_scores(spark, data_dir("sf0.01"))
    assert held_out_f1(predictions_df, "sf0.01", "quality", rare=0) > 0.95

    shutil.copy(f"{data_dir('sf0.01')}/documents.parquet", tmp_path)
    labels = pd.read_parquet(f"{data_dir('sf0.01')}/labels.parquet")
    labels.loc[
        [zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels.doc_id], "quality"
    ] = 0
    labels.to_parquet(tmp_path / "labels.parquet")
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), predictions_df)
