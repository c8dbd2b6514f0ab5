"""Stages that forecast each reliable offer's revenue, with one random forest for all offers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhash.models import offer_scaling, shapley, smoothing, trees
from starhash.models.trees import TreeModel
from starhash.operators import features, forecasts, monitoring
from starhash.operators.monitoring import OFFER_SLOT_KEY
from starhash.plans.forecasting import BY_PERIOD, DATASET_SCHEMA, load_or_fit_forest
from starhash.plans.run import Run
from starhash.plans.stage import stage
from starhash.sources.tables import Table
from starhash.vocabulary import CALIBRATION, TRANSACTION_EVENT_TYPES


@stage("""offer_code string, slot timestamp, transactions bigint, failures bigint,
    failure_rate double, revenue double""")
def offer_slot_series(run: Run) -> DataFrame:
    """Build a gap-filled half-hourly time series for every reliable offer."""
    events = run.events("offer", "price", only=TRANSACTION_EVENT_TYPES)
    return monitoring.offer_series(events, run.settings.offers)


@stage(f"offer_code string, {DATASET_SCHEMA}", partition_by=BY_PERIOD)
def offer_forecast_features(run: Run) -> DataFrame:
    """Build model features and targets from each offer's time series."""
    series = offer_slot_series.rows(run)
    return features.build_forecast_features(
        series, run.settings.periods, ["offer_code"], gap_free=True
    )


@stage("offer_code string, revenue_scale double, transactions_scale double")
def offer_scales(run: Run) -> DataFrame:
    """Load or fit the per-offer scale factors, which are needed to score with the saved forest."""
    if reuse_path := run.settings.models.reuse_from:
        return Table(run.spark, f"{reuse_path}/{offer_scales.name}").read()
    return offer_scaling.fit_scales(offer_forecast_features(run))


def offer_forest(run: Run) -> TreeModel:
    """Load or fit the random forest trained on the scaled calibration rows of all offers."""

    def fit() -> TreeModel:
        model_settings = run.settings.models
        calibration = features.filter_by_period(_scaled_rows(run), CALIBRATION)
        forest_settings = replace(
            model_settings, forest_trees=model_settings.offer_forest_trees
        )
        feature_cols = features.feature_columns("revenue")
        return trees.fit_forest(
            calibration, feature_cols, "scaled_target", forest_settings, OFFER_SLOT_KEY
        )

    return load_or_fit_forest(run, "offer_revenue", fit)


@stage(
    """offer_code string, slot timestamp, period_type string, revenue_actual double,
    revenue_forecast double, revenue_gap double""",
    partition_by=BY_PERIOD,
)
def offer_forecasts(run: Run) -> DataFrame:
    """Forecast each offer's next-slot revenue outside the calibration period."""
    scored = offer_forest(run).predict(
        features.exclude_calibration(_scaled_rows(run)), "scaled"
    )
    predictions = scored.withColumn(
        "revenue_prediction", offer_scaling.in_money(F.col("scaled"))
    )
    return forecasts.with_forecast_gaps(predictions, series=["revenue"])


def offer_forecast_confidence(run: Run) -> DataFrame:
    """Flag features outside each offer's calibration range; null for uncalibrated offers."""
    flagged = features.flag_out_of_range(
        offer_forecast_features(run), ["revenue"], ["offer_code"]
    )
    out_of_range_cols = [
        F.when(F.col("calibrated"), F.col(name)).alias(name)
        for name in ("revenue_outside", "revenue_outside_features")
    ]
    return flagged.select(*OFFER_SLOT_KEY, "period_type", *out_of_range_cols)


def offer_forecast_contributions(run: Run) -> DataFrame:
    """Return each offer forecast with the Shapley values of its features, in currency units."""
    forest = offer_forest(run)
    explained = shapley.explain(
        forest, features.exclude_calibration(_scaled_rows(run))
    ).select(
        *OFFER_SLOT_KEY,
        F.col("revenue_target").alias("revenue_actual"),
        offer_scaling.in_money(F.col("prediction")).alias("prediction"),
        offer_scaling.in_money(F.col("base_value")).alias("base_value"),
        F.transform("contributions", offer_scaling.in_money).alias("contributions"),
    )
    return shapley.with_extreme_contributors(explained, forest.inputs).drop(
        "lowering_impact", "raising_impact"
    )


def offer_smoothing_fit(run: Run) -> DataFrame:
    """Fit seasonal smoothing to each offer's revenue and evaluate it after the cutoff."""
    events = run.events("offer", "price", only=TRANSACTION_EVENT_TYPES)
    sales = monitoring.offer_series(events, run.settings.offers, fill_gaps=False)
    return smoothing.fit_offer_models(sales, run.settings.periods.calibration_end)


def _scaled_rows(run: Run) -> DataFrame:
    return offer_scaling.apply_scales(offer_forecast_features(run), offer_scales(run))
