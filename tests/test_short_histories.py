"""Tests for models on short histories, including those with no calibration or blind test period."""

from __future__ import annotations

import pytest

from starhash import Run, Settings
from starhash.config import ModelSettings
from starhash.plans import forecasting, model_selection, offer_forecasting, offers
from starhash.queries import catalog
from tests.support import (
    assert_same_rows,
    get_expected_pandas,
    make_half_hour_slots,
    record,
    collect_sorted_rows,
    write_inputs,
)

SETTINGS = Settings(models=ModelSettings(forest_trees=3, boosting_rounds=2))

# Case name -> (first slot, number of slots). July 25 is the last day of the calibration period.
HISTORY_CASES = {
    "no calibration": ("2026-07-25 00:00:00", 500),
    "one calibration row": ("2026-07-24 23:30:00", 60),
    "one calibration day": ("2026-07-24 00:00:00", 200),
    "no blind test": ("2026-07-01 00:00:00", 170),
}


@pytest.fixture
def run(request, spark, tmp_path) -> Run:
    start, num_slots = HISTORY_CASES[request.param]
    records = [
        record(slot, price=str(2 + i % 7), subscriber=str(subscriber_id))
        for i, slot in enumerate(make_half_hour_slots(num_slots, start))
        for subscriber_id in range(2)
    ]
    return Run.start(
        spark, write_inputs(tmp_path, cdr_records=records), settings=SETTINGS
    )


@pytest.mark.parametrize(
    "run", ["no calibration", "one calibration row"], indirect=True
)
@pytest.mark.parametrize(
    "name", ["forecast_confidence", "backtest_folds", "baseline_gap_distribution"]
)
def test_bounds_and_folds_match_sql(spark, run, name):
    assert_same_rows(
        catalog()[name](spark, run.inputs.folder),
        get_expected_pandas(name, run.inputs.folder),
    )


@pytest.mark.parametrize("run", ["no calibration"], indirect=True)
def test_forecasts_are_empty_without_calibration_data(run):
    assert forecasting.forecast_slots(run).isEmpty()
    assert forecasting.shap_values(run).isEmpty()
    assert model_selection.compare_models(run).isEmpty()
    assert not offer_forecasting.offer_forecast_features(run).isEmpty()
    assert offer_forecasting.offer_forecasts(run).isEmpty()


@pytest.mark.parametrize("run", ["no calibration"], indirect=True)
def test_single_offer_ranks_first_and_is_not_anomalous(run):
    assert collect_sorted_rows(offers.offer_anomaly_scores(run)) == [("A", 0.5, 0.0, 0)]
    assert offers.offer_performance_index(
        run
    ).first().performance_index == pytest.approx(100)


@pytest.mark.parametrize("run", ["one calibration row"], indirect=True)
def test_single_training_row_yields_constant_forecast(spark, run):
    run = Run.start(spark, run.inputs.folder)
    assert set(
        collect_sorted_rows(forecasting.forecast_slots(run), "revenue_forecast")
    ) == {(4.0,)}
    contributions_df = forecasting.contributions(run, "revenue")
    assert set(collect_sorted_rows(contributions_df, "contribution", "base_value")) == {
        (0.0, 4.0)
    }


@pytest.mark.parametrize("run", ["one calibration day"], indirect=True)
def test_smoothing_is_skipped_when_history_is_too_short(run):
    assert model_selection.boosted_forecast(run).count() == 3 * 103
    assert model_selection.compare_models(run).isEmpty()
    scores_df = model_selection.backtest_models(run)
    assert scores_df.count() == 10
    unscored_folds = collect_sorted_rows(
        scores_df.where("mae IS NULL AND drop_recall IS NULL"), "model", "fold"
    )
    assert unscored_folds == [("smoothing", 1), ("smoothing", 2), ("smoothing", 3)]


@pytest.mark.parametrize("run", ["no blind test"], indirect=True)
def test_comparisons_are_empty_without_blind_test_period(run):
    assert model_selection.compare_feature_sets(run).isEmpty()
    assert model_selection.smoothing_forecast(run).isEmpty()


@pytest.mark.parametrize("run", ["one calibration day"], indirect=True)
def test_backtest_folds_do_not_train_on_test_rows(run, monkeypatch):
    original_fit = model_selection.fit_series_forest
    train_ends = []

    def spy_fit(*args):
        forest = original_fit(*args)
        train_ends.append(forest.training["to"])
        return forest

    monkeypatch.setattr(model_selection, "fit_series_forest", spy_fit)
    folds_df = model_selection.backtest_scores(run).where("model = 'forest'")
    for train_end, (test_start,) in zip(
        sorted(train_ends), collect_sorted_rows(folds_df, "test_start"), strict=True
    ):
        assert train_end < str(test_start)
