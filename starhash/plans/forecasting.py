"""Stages that forecast the service-wide series and explain the forecasts.

One forest per series is fitted and saved once per run, then reused for forecasts and explanations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhash.models import shapley, trees
from starhash.models.trees import TreeModel
from starhash.operators import evaluation, features, forecasts, merging
from starhash.plans.indicators import slot_series
from starhash.plans.run import Run
from starhash.plans.stage import enforce_schema, stage
from starhash.sources.tables import Table, VersionedStore
from starhash.vocabulary import CALIBRATION, SERIES


def _per_series_ddl(*fields: str) -> str:
    return ", ".join(f"{series}_{field}" for series in SERIES for field in fields)


BY_PERIOD = ("period_type",)
_ROW_FIELDS = "slot timestamp, target_slot timestamp, period_type string"
_VALUE_FIELDS = [
    f"{name} double"
    for name in (*features.HISTORY_FEATURES, "target", "now", "day_earlier")
]
DATASET_SCHEMA = (
    f"{_ROW_FIELDS}, hour_of_day int, day_of_week int, is_weekend int, "
    f"{_per_series_ddl(*_VALUE_FIELDS)}"
)
FORECAST_SCHEMA = f"{_ROW_FIELDS}, {_per_series_ddl('actual double', 'forecast double', 'gap double')}"
OUT_OF_RANGE_FIELDS = _per_series_ddl("outside int", "outside_features string")
IMPORTANCE_SCHEMA = "series string, feature string, importance double, importance_rank int, rows_explained bigint"


@stage(DATASET_SCHEMA, partition_by=BY_PERIOD, figures=features.period_extents)
def forecast_dataset(run: Run) -> DataFrame:
    """Build model features and targets, and report each period's row count and time range."""
    periods = run.settings.periods
    return features.build_forecast_features(
        slot_series.rows(run), periods, gap_free=periods.fill_gaps
    )


def load_or_fit_forest(run: Run, name: str, fit: Callable[[], TreeModel]) -> TreeModel:
    """Load the forest at ``models/<name>`` if it can be reused; otherwise fit and save it."""
    model_store = VersionedStore(run.spark, f"{run.output}/models/{name}", run.run_id)

    def load_or_fit() -> TreeModel:
        if reuse_path := run.settings.models.reuse_from:
            return trees.load_forest(
                VersionedStore(run.spark, f"{reuse_path}/models/{name}")
            )
        if not run.may_write(f"models/{name}") or model_store.written_by_this_run():
            return trees.load_forest(model_store)
        forest = trees.save_forest(fit(), model_store)
        run.report(f"models/{name}", forest.training)
        return forest

    return run.once(f"models/{name}", load_or_fit)


def fit_series_forest(
    run: Run, rows: DataFrame, series: str, variant: str | None = None
) -> TreeModel:
    feature_cols = features.feature_columns(series, variant)
    return trees.fit_forest(rows, feature_cols, f"{series}_target", run.settings.models)


def series_forest(run: Run, series: str) -> TreeModel:
    """Return the forest for a series, trained on the calibration period only."""
    calibration_df = features.filter_by_period(forecast_dataset(run), CALIBRATION)
    return load_or_fit_forest(
        run, series, partial(fit_series_forest, run, calibration_df, series)
    )


def for_each_series(run: Run, job: Callable[..., object]) -> dict:
    """Run ``job(run, series)`` concurrently for each of the three series."""
    return dict(
        zip(SERIES, run.side_by_side(*[partial(job, series=name) for name in SERIES]))
    )


@stage(FORECAST_SCHEMA, partition_by=BY_PERIOD)
def forecast_slots(run: Run) -> DataFrame:
    """Return forecasts and actuals for the incident and blind-test periods."""
    rows = features.exclude_calibration(forecast_dataset(run))
    for series, forest in for_each_series(run, series_forest).items():
        rows = forest.predict(rows, f"{series}_prediction")
    return forecasts.with_forecast_gaps(rows)


def revenue_forecasts(forest: TreeModel, rows: DataFrame) -> DataFrame:
    """Add ``revenue_actual``, ``revenue_forecast`` and ``revenue_gap`` to the dataset rows."""
    return forecasts.with_forecast_gaps(
        forest.predict(rows, "revenue_prediction"), series=["revenue"]
    )


@stage(
    f"slot timestamp, period_type string, {OUT_OF_RANGE_FIELDS}", partition_by=BY_PERIOD
)
def forecast_confidence(run: Run) -> DataFrame:
    """Flag the features of each forecast that fall outside the training range."""
    return features.flag_out_of_range(forecast_dataset.rows(run))


def contributions(run: Run, series: str) -> DataFrame:
    """Compute the SHAP value of each feature for every prediction of one series."""
    forest = series_forest(run, series)
    shap_df = shapley.explain(forest, forecast_dataset(run)).withColumn(
        "series", F.lit(series)
    )
    return shapley.explode_contributions(
        shap_df, forest.inputs, ["series", "slot", "period_type"]
    )


def shap_values(run: Run) -> DataFrame:
    return merging.union_with_label(for_each_series(run, contributions), "series")


def series_importance(run: Run, series: str) -> DataFrame:
    """Write the feature importances of one series' model in descending order."""

    def write(table: Table) -> DataFrame:
        importance_df = shapley.importance(
            features.filter_by_period(contributions(run, series), CALIBRATION)
        )
        sorted_df = importance_df.coalesce(1).sortWithinPartitions("importance_rank")
        return table.replace(enforce_schema(sorted_df, IMPORTANCE_SCHEMA))

    return run.write_once(f"shap_importance/{series}", write)


def shap_importance(run: Run) -> DataFrame:
    return merging.union_with_label(for_each_series(run, series_importance), "series")


@stage(
    """slot timestamp, period_type string, revenue_actual double, lowering_feature string,
    lowering_impact double, raising_feature string, raising_impact double""",
    partition_by=BY_PERIOD,
)
def shap_slot_extremes(run: Run) -> DataFrame:
    """Return the features with the lowest and highest SHAP values for each revenue forecast."""
    forest = series_forest(run, "revenue")
    shap_df = shapley.explain(
        forest, features.exclude_calibration(forecast_dataset(run))
    )
    extremes_df = shapley.with_extreme_contributors(shap_df, forest.inputs)
    rounded_df = evaluation.round_columns(
        extremes_df, lowering_impact=1, raising_impact=1
    )
    return rounded_df.withColumnRenamed("revenue_target", "revenue_actual")
