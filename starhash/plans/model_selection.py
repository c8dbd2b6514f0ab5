"""Jobs for selecting the model, its feature set and the alert threshold."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhash.models import smoothing, trees
from starhash.models.trees import TreeModel
from starhash.operators import evaluation, features, forecasts, merging
from starhash.plans.forecasting import (
    fit_series_forest,
    for_each_series,
    forecast_dataset,
    revenue_forecasts,
)
from starhash.plans.run import Run
from starhash.plans.stage import stage
from starhash.sources.storage import materialise
from starhash.vocabulary import BLIND_TEST, CALIBRATION

PREDICTION_COLUMNS = ("series", "slot", "target_slot", "actual", "forecast")


def forest_forecast(run: Run, variant: str | None = None) -> DataFrame:
    """Return unrounded random forest forecasts for the blind test period, per series and slot."""

    def forecast(run: Run, series: str) -> DataFrame:
        forest = fit_series_forest(run, _calibration_rows(run), series, variant)
        predictions = _predict_blind_period(run, forest, series)
        return predictions.withColumn("feature_count", F.lit(len(forest.inputs)))

    return merging.union_with_label(for_each_series(run, forecast), "series")


def boosted_forecast(run: Run) -> DataFrame:
    """Return boosted-tree forecasts for the blind test period, per series and slot."""

    def forecast(run: Run, series: str) -> DataFrame:
        feature_cols = features.feature_columns(series)
        target_col = f"{series}_target"
        model = trees.fit_boosted(
            _calibration_rows(run), feature_cols, target_col, run.settings.models
        )
        return _predict_blind_period(run, model, series)

    return merging.union_with_label(for_each_series(run, forecast), "series")


def smoothing_forecast(run: Run) -> DataFrame:
    """Return smoothing forecasts for the blind test period, per series and slot."""
    dataset = forecast_dataset.rows(run)
    series = forecasts.unpivot_series(
        dataset, features.ROW_COLUMNS, value="now", actual="target"
    )
    flagged = series.withColumn("is_training", F.col("period_type") == CALIBRATION)
    predictions = features.filter_by_period(
        smoothing.forecast_next(flagged, ["series"]), BLIND_TEST
    )
    return predictions.dropna(subset="forecast").select(*PREDICTION_COLUMNS)


@stage(
    "series string, variant string, feature_count int, test_rows bigint, mae double, rmse double"
)
def compare_feature_sets(run: Run) -> DataFrame:
    """Compare blind test errors of random forests trained on the full and reduced feature sets."""
    jobs = [
        partial(forest_forecast, variant=variant) for variant in features.FEATURE_SETS
    ]
    predictions = merging.union_with_label(
        dict(zip(features.FEATURE_SETS, run.side_by_side(*jobs))), "variant"
    )
    scores = evaluation.compute_accuracy(
        predictions, ["series", "variant", "feature_count"]
    )
    return evaluation.round_columns(scores, mae=4, rmse=4)


@stage(
    "series string, model string, test_rows bigint, mae double, rmse double, r2 double"
)
def compare_models(run: Run) -> DataFrame:
    """Compare blind test errors of the three models, on the series that all of them could fit."""
    forecast_dataset(run)
    jobs = {
        "forest": forest_forecast,
        "boosted": boosted_forecast,
        "smoothing": smoothing_forecast,
    }
    predictions = merging.union_with_label(
        dict(zip(jobs, run.side_by_side(*jobs.values()))), "model"
    )
    scores = evaluation.compute_accuracy(predictions, ["series", "model"])
    with_model_count = scores.withColumn(
        "models", F.count("*").over(Window.partitionBy("series"))
    )
    complete_scores = with_model_count.filter(F.col("models") == len(jobs))
    return evaluation.round_columns(complete_scores, mae=4, rmse=4, r2=4)


@stage(
    """fold int, model string, test_start timestamp, test_end timestamp, test_rows bigint,
    real_drops bigint, mae double, rmse double, r2 double, drop_precision double,
    drop_recall double, drop_f1 double"""
)
def backtest_scores(run: Run) -> DataFrame:
    """Backtest the forest and smoothing revenue models, refitting on each expanding-window fold."""
    dataset = forecast_dataset(run)
    fold_rows = evaluation.assign_folds(
        dataset, run.settings.models, evaluation.EXPANDING
    )
    feature_cols = features.feature_columns("revenue")
    fold_rows = materialise(
        fold_rows.select("fold", "is_test", "slot", "revenue_target", *feature_cols)
    )
    test_rows = fold_rows.filter("is_test").withColumnRenamed(
        "revenue_target", "actual"
    )

    def predict_smoothing_folds(run: Run) -> DataFrame:
        return materialise(
            test_rows.join(_smoothing_by_fold(run, fold_rows), ["fold", "slot"])
        )

    def predict_forest_fold(run: Run, fold: int) -> DataFrame:
        in_fold = F.col("fold") == fold
        forest = fit_series_forest(
            run, fold_rows.filter(in_fold & ~F.col("is_test")), "revenue"
        )
        return forest.predict(test_rows.filter(in_fold), "forecast")

    folds = range(1, run.settings.models.backtest_folds + 1)
    forest_jobs = [partial(predict_forest_fold, fold=fold) for fold in folds]
    smoothing_preds, *forest_preds = run.side_by_side(
        predict_smoothing_folds, *forest_jobs
    )
    preds_by_model = {
        "forest": reduce(DataFrame.unionByName, forest_preds),
        "smoothing": smoothing_preds,
    }
    predictions = merging.union_with_label(preds_by_model, "model")
    return evaluation.backtest_scores(predictions, run.settings.models.drop_share)


def backtest_models(run: Run) -> DataFrame:
    """Write the backtest scores and report each model's performance across folds."""
    scores = backtest_scores(run)
    run.report("backtest_models", evaluation.summarise_folds(scores))
    return scores


def baseline_drop_detection(run: Run) -> DataFrame:
    """Score the previous-day baseline forecast on the backtest folds."""
    baseline = forecasts.baseline(forecast_dataset.rows(run))
    return evaluation.baseline_drop_detection(baseline, run.settings.models)


def backtest_summary(run: Run) -> DataFrame:
    """Return the mean and spread of the fold scores for both models and the baseline."""
    scores = backtest_scores(run)
    baseline = baseline_drop_detection(run).withColumn("model", F.lit("baseline"))
    return evaluation.summarise_folds(
        scores.unionByName(baseline, allowMissingColumns=True)
    )


@stage("slot timestamp, revenue_actual double, revenue_forecast double, gap_pct double")
def holdout_gaps(run: Run) -> DataFrame:
    """Compute the percentage errors of a revenue forest on held-out calibration rows."""
    split = evaluation.assign_folds(
        forecast_dataset(run), run.settings.models, evaluation.HOLDOUT
    )
    forest = fit_series_forest(run, split.filter(~F.col("is_test")), "revenue")
    predictions = revenue_forecasts(forest, split.filter("is_test"))
    return evaluation.revenue_percentage_errors(predictions, run.settings.alerts)


def calibrate_alert_threshold(run: Run) -> DataFrame:
    """Write the holdout errors and report their percentiles for choosing an alert threshold."""
    errors = holdout_gaps(run)
    run.report("holdout_gaps", evaluation.summarise_percentage_errors(errors))
    return errors


def _calibration_rows(run: Run) -> DataFrame:
    return features.filter_by_period(forecast_dataset(run), CALIBRATION)


def _predict_blind_period(run: Run, model: TreeModel, series: str) -> DataFrame:
    predictions = model.predict(
        features.filter_by_period(forecast_dataset(run), BLIND_TEST), "forecast"
    )
    labels = {"series": F.lit(series), "actual": F.col(f"{series}_target")}
    return predictions.withColumns(labels).select(*PREDICTION_COLUMNS)


def _smoothing_by_fold(run: Run, fold_rows: DataFrame) -> DataFrame:
    """Return smoothing forecasts for each fold.

    Smoothing needs a contiguous series, so its input includes the incident rows that folds exclude.
    """
    folds = F.sequence(F.lit(1), F.lit(run.settings.models.backtest_folds))
    series = forecast_dataset(run).select(
        F.explode(folds).alias("fold"), "slot", F.col("revenue_now").alias("value")
    )
    training_flags = fold_rows.select(
        "fold", "slot", (~F.col("is_test")).alias("is_training")
    )
    flagged = series.join(training_flags, ["fold", "slot"], "left").fillna(
        False, ["is_training"]
    )
    return smoothing.forecast_next(flagged, ["fold"]).select("fold", "slot", "forecast")
