"""Model selection, feature selection and alert threshold tuning against a previous-day baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhash.operators import evaluation, forecasts
from starhash.plans import model_selection as jobs
from starhash.plans.forecasting import forecast_dataset
from starhash.plans.run import Run


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the blind period with gradient-boosted trees."""
    return jobs.boosted_forecast(Run.start(spark, data_dir))


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the blind period with seasonal smoothing, updating its state without refitting."""
    return jobs.smoothing_forecast(Run.start(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare blind-period errors of random forest, boosted trees and smoothing, per series."""
    return jobs.compare_models(Run.start(spark, data_dir))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest errors for the full and reduced feature sets, per series."""
    return jobs.compare_feature_sets(Run.start(spark, data_dir))


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sizes and time ranges of the expanding-window backtest folds and the holdout."""
    run = Run.start(spark, data_dir)
    schemes = (evaluation.EXPANDING, evaluation.HOLDOUT)
    folds_df = evaluation.assign_folds(
        forecast_dataset.rows(run), run.settings.models, *schemes
    )
    return evaluation.fold_boundaries(folds_df)


def backtest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate random forest and smoothing on accuracy and revenue drop detection, per fold."""
    return jobs.backtest_models(Run.start(spark, data_dir))


def backtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and spread of backtest scores with the baseline's, for model selection."""
    return jobs.backtest_summary(Run.start(spark, data_dir))


def baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for the previous-day baseline, per series and period."""
    baseline = _baseline_forecasts(Run.start(spark, data_dir))
    series = forecasts.unpivot_series(
        baseline, ["period_type"], actual="actual", forecast="forecast"
    )
    return evaluation.compute_accuracy(series, ["series", "period_type"], count="slots")


def baseline_drop_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the previous-day baseline predicts revenue drops, per fold."""
    return jobs.baseline_drop_detection(Run.start(spark, data_dir))


def baseline_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the previous-day baseline's revenue percentage errors during normal operation."""
    run = Run.start(spark, data_dir)
    split_df = evaluation.assign_folds(
        _baseline_forecasts(run), run.settings.models, evaluation.HOLDOUT
    )
    errors_df = evaluation.revenue_percentage_errors(
        split_df.filter("is_test"), run.settings.alerts
    )
    return evaluation.summarise_percentage_errors(errors_df)


def alert_threshold_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue random forest's errors on held-out calibration slots.

    These errors represent normal variation, which should not trigger an alert.
    """
    return jobs.calibrate_alert_threshold(Run.start(spark, data_dir))


def forest_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ``alert_threshold_calibration``; its percentiles are candidate alert thresholds."""
    return evaluation.summarise_percentage_errors(
        jobs.holdout_gaps.rows(Run.start(spark, data_dir))
    )


def _baseline_forecasts(run: Run) -> DataFrame:
    return forecasts.baseline(forecast_dataset.rows(run))
