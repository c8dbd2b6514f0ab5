"""Tests for holdout accuracy on the sample tables and consistency between model queries."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from starhash import Run, Settings
from starhash.config import ModelSettings
from starhash.models import trees
from starhash.operators import features
from starhash.plans import forecasting, model_selection, offer_forecasting, offers
from starhash.queries import clients, models
from starhash.vocabulary import SERIES
from tests.support import assert_same_rows, data_dir, get_expected_pandas, to_pandas


@pytest.fixture(scope="module")
def folder() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def run(spark, folder) -> Run:
    return Run.start(spark, folder)


@pytest.fixture(scope="module")
def dataset(folder) -> dict[str, pd.DataFrame]:
    pdf = get_expected_pandas("forecast_dataset", folder).sort_values("slot")
    return dict(list(pdf.groupby("period_type")))


@pytest.fixture(scope="module")
def comparison(run) -> pd.DataFrame:
    return to_pandas(model_selection.compare_models(run)).set_index(["model", "series"])


def mean_baseline_mae(dataset: dict, series: str) -> float:
    target_col = f"{series}_target"
    return (
        (
            dataset["test_aveugle"][target_col]
            - dataset["calibration"][target_col].mean()
        )
        .abs()
        .mean()
    )


@pytest.mark.parametrize("series", SERIES)
@pytest.mark.parametrize("model", ["forest", "boosted", "smoothing"])
def test_model_mae_is_bounded_relative_to_mean_baseline(
    comparison, dataset, model, series
):
    metrics = comparison.loc[model, series]
    max_mae_ratio = 1.25 if series == "failure_rate" else 0.8
    assert metrics.test_rows == len(dataset["test_aveugle"])
    assert metrics.mae <= min(
        metrics.rmse, max_mae_ratio * mean_baseline_mae(dataset, series)
    )


def test_comparison_metrics_match_forecast_errors(run, comparison):
    forest_forecasts = to_pandas(forecasting.forecast_slots(run)).query(
        "period_type == 'test_aveugle'"
    )
    smoothing_forecasts = to_pandas(model_selection.smoothing_forecast(run))
    for series, group in smoothing_forecasts.groupby("series"):
        errors = group.actual - group.forecast
        r2 = 1 - (errors**2).sum() / ((group.actual - group.actual.mean()) ** 2).sum()
        expected = [len(group), errors.abs().mean(), (errors**2).mean() ** 0.5, r2]
        assert list(comparison.loc["smoothing", series]) == pytest.approx(
            expected, abs=5.1e-5
        )
        mae = (
            (
                forest_forecasts[f"{series}_actual"]
                - forest_forecasts[f"{series}_forecast"]
            )
            .abs()
            .mean()
        )
        assert comparison.loc["forest", series].mae == pytest.approx(mae, abs=0.005)


def test_selected_feature_set_metrics_match_model_comparison(run, comparison):
    variants = to_pandas(model_selection.compare_feature_sets(run)).set_index(
        ["series", "variant"]
    )
    assert sorted(variants.feature_count) == [12] * 3 + [18] * 3
    for series, variant in features.SELECTED_FEATURE_SET.items():
        selected_metrics = variants.loc[series, variant]
        forest_metrics = comparison.loc["forest", series]
        assert (selected_metrics.mae, selected_metrics.rmse) == (
            forest_metrics.mae,
            forest_metrics.rmse,
        )


def test_forecasts_stay_in_training_range_and_match_shap_outputs(run, dataset):
    forecasts = to_pandas(forecasting.forecast_slots(run)).set_index("slot")
    shap_values = to_pandas(forecasting.shap_values(run))
    assert len(shap_values) == 42 * sum(map(len, dataset.values()))
    for series, group in shap_values.groupby("series"):
        by_slot = group.groupby("slot")
        forecast = forecasts[f"{series}_forecast"]
        prediction = by_slot.prediction.first()
        train_targets = dataset["calibration"][f"{series}_target"]
        assert group.base_value.nunique() == 1
        assert np.allclose(
            by_slot.contribution.sum() + group.base_value.iloc[0], prediction, 1e-9
        )
        assert np.allclose(prediction[forecast.index], forecast, rtol=0, atol=0.0050001)
        assert forecast.between(train_targets.min(), train_targets.max()).all()

    calibration = shap_values[shap_values.period_type == "calibration"].set_index(
        ["series", "feature"]
    )
    expected = calibration.contribution.abs().groupby(["series", "feature"]).mean()
    importance_df = forecasting.shap_importance(run).select(
        "series", "feature", "importance"
    )
    assert_same_rows(importance_df, expected.reset_index(name="importance"))

    revenue_shap = shap_values[shap_values.series == "revenue"].pivot(
        index="slot", columns="feature"
    )
    contributions = revenue_shap["contribution"].loc[forecasts.index]
    extremes = (
        to_pandas(forecasting.shap_slot_extremes(run))
        .set_index("slot")
        .loc[forecasts.index]
    )
    assert (extremes.lowering_feature == contributions.idxmin(axis=1)).all()
    assert (extremes.raising_feature == contributions.idxmax(axis=1)).all()
    assert np.allclose(extremes.raising_impact, contributions.max(axis=1).round(1))


def test_backtest_uses_expanding_folds_and_models_exceed_min_r2(run, folder):
    metrics = to_pandas(model_selection.backtest_models(run))
    baseline = get_expected_pandas("baseline_drop_detection", folder)
    folds = (
        get_expected_pandas("backtest_folds", folder)
        .query("scheme == 'expanding'")
        .merge(baseline)
    )
    fold_cols = ["fold", "test_start", "test_end", "test_rows", "real_drops"]
    for model in ("forest", "smoothing"):
        assert_same_rows(
            metrics.loc[metrics.model == model, fold_cols], folds[fold_cols]
        )
        assert metrics[metrics.model == model].r2.mean() > 0.25

    expected = pd.concat([metrics, baseline.assign(model="baseline")]).groupby(
        "model", as_index=False
    )
    expected = expected.agg(
        folds=("fold", "size"),
        real_drops=("real_drops", "sum"),
        mae_mean=("mae", "mean"),
        mae_std=("mae", "std"),
        precision_mean=("drop_precision", "mean"),
        recall_mean=("drop_recall", "mean"),
    )
    assert_same_rows(model_selection.backtest_summary(run), expected)


def test_threshold_calibration_uses_holdout_slots(spark, run, folder, dataset):
    calibration = dataset["calibration"]
    train_idx, holdout_idx = np.split(calibration.index, [len(calibration) * 4 // 5])
    gaps = to_pandas(model_selection.calibrate_alert_threshold(run))
    residuals = gaps.revenue_actual - gaps.revenue_forecast
    baseline_residuals = (
        gaps.revenue_actual - calibration.revenue_target[train_idx].mean()
    )
    assert set(gaps.slot) <= set(calibration.slot[holdout_idx])
    assert residuals.abs().mean() < baseline_residuals.abs().mean()
    assert np.allclose(
        gaps.gap_pct, 100 * residuals / gaps.revenue_forecast, rtol=0, atol=0.0050001
    )

    statistics = dict(models.forest_gap_distribution(spark, folder).collect())
    assert statistics["abs_p90"] == pytest.approx(gaps.gap_pct.abs().quantile(0.9))
    reported = {
        row["statistic"]: row["stat_value"] for row in run.reports["holdout_gaps"]
    }
    assert reported == pytest.approx(statistics)


def test_offer_forest_beats_previous_day_baseline(run):
    offer_features = to_pandas(offer_forecasting.offer_forecast_features(run))
    test_forecasts = to_pandas(offer_forecasting.offer_forecasts(run)).query(
        "period_type == 'test_aveugle'"
    )
    test_forecasts = test_forecasts.merge(offer_features)
    baseline_residuals = (
        test_forecasts.revenue_actual - test_forecasts.revenue_day_earlier
    )
    assert (test_forecasts.revenue_gap**2).mean() < (baseline_residuals**2).mean()


def test_every_offer_is_forecast_and_explained_even_without_calibration_data(
    spark, odd_dir
):
    run = Run.start(spark, odd_dir)
    forecasts = to_pandas(offer_forecasting.offer_forecasts(run))
    expected = get_expected_pandas("offer_forecast_confidence", odd_dir)[
        ["offer_code", "slot", "period_type"]
    ]
    assert {"late launch", "free", "refunds"} <= set(expected.offer_code)
    assert_same_rows(forecasts[expected.columns], expected)

    explanations = to_pandas(offer_forecasting.offer_forecast_contributions(run)).merge(
        forecasts
    )
    contributions = pd.DataFrame(
        list(explanations.contributions), columns=features.feature_columns("revenue")
    )
    assert len(explanations) == len(forecasts)
    assert np.allclose(
        explanations.prediction, explanations.revenue_forecast, rtol=0, atol=0.0050001
    )
    assert np.allclose(
        explanations.base_value + contributions.sum(axis=1),
        explanations.prediction,
        rtol=1e-9,
    )
    assert (explanations.groupby("offer_code").base_value.nunique() == 1).all()
    assert (
        explanations.lowering_feature == contributions.sort_index(axis=1).idxmin(axis=1)
    ).all()


@pytest.mark.parametrize(
    "job", [forecasting.forecast_slots, offer_forecasting.offer_forecasts]
)
def test_later_run_reuses_saved_models(spark, run, folder, monkeypatch, job):
    expected_df = job(run)
    monkeypatch.delattr(trees, "fit_forest")
    settings = Settings(models=ModelSettings(reuse_from=run.output))
    assert_same_rows(job(Run.start(spark, folder, settings=settings)), expected_df)


def test_outlier_offers_and_clients_are_flagged_as_anomalies(spark, run, folder):
    offer_scores = to_pandas(offers.offer_anomaly_scores(run)).merge(
        get_expected_pandas("offer_zscores", folder)
    )
    distance = (offer_scores.filter(like="z_") ** 2).sum(axis=1) ** 0.5
    assert (
        distance[offer_scores.is_anomaly == 1].mean()
        > distance[offer_scores.is_anomaly == 0].mean()
    )

    client_scores = to_pandas(clients.client_anomaly_scores(spark, folder))
    assert_same_rows(
        client_scores.iloc[:, :4],
        get_expected_pandas("client_percentile_ranks", folder).iloc[:, :4],
    )
    assert 0.10 <= client_scores.is_anomaly.mean() <= 0.16
    assert client_scores.is_anomaly[client_scores.transactions.idxmax()] == 1
