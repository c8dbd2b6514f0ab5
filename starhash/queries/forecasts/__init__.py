"""Next-slot revenue, transaction and failure-rate forecasts, with confidence and SHAP values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhash.operators import features, forecasts
from starhash.plans import forecasting as stages
from starhash.plans.run import Run


def forecast_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-slot lags, rolling means and targets for calibration, incident and blind test."""
    return stages.forecast_dataset(Run.start(spark, data_dir)).select(
        *features.DATASET_COLUMNS
    )


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training range of each model's features."""
    return features.feature_bounds(
        stages.forecast_dataset.rows(Run.start(spark, data_dir))
    )


def forecast_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a random forest per series, then forecast the incident and blind periods."""
    return stages.forecast_slots(Run.start(spark, data_dir))


def forecast_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecasts with features outside the training range, listing those features."""
    return stages.forecast_confidence(Run.start(spark, data_dir))


def baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal naive baseline: the value of the same slot on the previous day."""
    dataset = stages.forecast_dataset.rows(Run.start(spark, data_dir))
    return forecasts.baseline(dataset).select(*forecasts.FORECAST_COLUMNS)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact per-feature SHAP values for each random forest prediction."""
    return stages.shap_values(Run.start(spark, data_dir)).drop("period_type")


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each model's features by mean absolute SHAP value over the calibration period."""
    return stages.shap_importance(Run.start(spark, data_dir))


def shap_slot_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features that most lowered and most raised the revenue forecast in each slot."""
    return stages.shap_slot_extremes(Run.start(spark, data_dir))
