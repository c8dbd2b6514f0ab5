"""Per-offer time series, forecasts and alerts for reliable offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhash.operators import features, monitoring
from starhash.plans import offer_forecasting as stages
from starhash.plans.run import Run
from starhash.vocabulary import TRANSACTION_EVENT_TYPES


def offer_slot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled half-hourly time series for each reliable offer."""
    return stages.offer_slot_series.rows(Run.start(spark, data_dir))


def offer_forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return time-based lags, rolling means and targets for each offer's series."""
    features_df = stages.offer_forecast_features(Run.start(spark, data_dir))
    return features_df.select("offer_code", *features.DATASET_COLUMNS)


def offer_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one random forest on all reliable offers, then forecast revenue per offer."""
    return stages.offer_forecasts(Run.start(spark, data_dir))


def offer_forecast_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offer forecasts with features outside that offer's calibration range."""
    return stages.offer_forecast_confidence(Run.start(spark, data_dir))


def offer_forecast_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-feature contributions to each offer forecast, in currency units."""
    return stages.offer_forecast_contributions(Run.start(spark, data_dir))


def offer_smoothing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit smoothing parameters per offer on calibration data and report out-of-sample errors."""
    return stages.offer_smoothing_fit(Run.start(spark, data_dir))


def offer_slot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the half-hour slots in which an offer has a large day-over-day deviation."""
    run = Run.start(spark, data_dir)
    events = run.events(
        "offer",
        "price",
        "subscriber",
        "error_description",
        only=TRANSACTION_EVENT_TYPES,
    )
    return monitoring.offer_alerts(events, run.settings.offers, run.settings.alerts)


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate day-over-day revenue deviation percentiles for tuning the offer alert threshold."""
    run = Run.start(spark, data_dir)
    return monitoring.gap_quantiles(
        stages.offer_slot_series.rows(run), run.settings.alerts
    )
