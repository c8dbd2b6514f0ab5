"""Streaming forecasts: score the half-hourly series with saved forest models as records arrive."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhash.config import Periods
from starhash.functions import times
from starhash.models import trees
from starhash.models.trees import TreeModel
from starhash.operators import features, forecasts, indicators
from starhash.plans.forecasting import for_each_series, forecast_dataset, series_forest
from starhash.plans.run import Run
from starhash.sources.tables import Table, VersionedStore
from starhash.streaming.events import build_unique_events
from starhash.streaming.sinks import LiveTable, StreamOptions, start_upsert_sink
from starhash.vocabulary import SERIES


def slot_forecasts(
    run: Run, records: DataFrame, options: StreamOptions = StreamOptions()
) -> LiveTable:
    """Maintain a forecast of the next half hour for every slot after the calibration cutoff.

    The latest slot is included, with null actuals. A late record updates the row that targets its
    slot and the rows whose lag features depend on it. The models and their feature bounds are
    saved under ``live/models`` on the first start and reused from then on, so neither a restart
    nor a batch run changes them. Without calibration rows the table is empty.
    """
    forests = for_each_series(run, _load_pinned_forest)
    score = partial(
        _score_slots, forests, _is_out_of_range(run, "revenue"), run.settings.periods
    )
    with_history = partial(_upsert_and_load_history, run.table("live/slot_tallies"))
    updates = indicators.slot_tallies(build_unique_events(records, ["price"], options))
    return start_upsert_sink(
        run, "forecasts", updates, ["slot"], options, score, with_history
    )


def _load_pinned_forest(run: Run, series: str) -> TreeModel:
    model_store = VersionedStore(run.spark, f"{run.output}/live/models/{series}")
    if not model_store.exists():
        trees.save_forest(series_forest(run, series), model_store)
    return trees.load_forest(model_store)


def _is_out_of_range(run: Run, series: str) -> Column:
    """Return a 0/1 flag for whether any feature of the series' model is outside its saved bounds."""
    bounds_table = run.table("live/models/input_ranges")
    if not bounds_table.exists():
        bounds_table.replace(features.feature_bounds(forecast_dataset(run)))
    bounds = bounds_table.read().filter(F.col("series") == series).collect()
    in_range = [
        F.col(row.feature).between(row.min_value, row.max_value) for row in bounds
    ]
    return (
        F.array_contains(F.array(*in_range), False)
        .cast("int")
        .alias(f"{series}_outside")
    )


def _upsert_and_load_history(tallies: Table, changes: DataFrame) -> DataFrame:
    """Upsert the changed slot aggregates and return the history needed to rescore them.

    The result starts one day's worth of rows before the row that precedes the earliest change.
    """
    slots = tallies.upsert(changes, ["slot"])
    slot_number = times.slot_number("slot")
    first_changed = F.lit(tallies.last_changes().agg(F.min(slot_number)).first()[0])
    last_dependent = F.lead(slot_number, times.SLOTS_PER_DAY + 1).over(
        Window.orderBy("slot")
    )
    flagged_df = slots.withColumn(
        "needed", F.coalesce(last_dependent, first_changed) >= first_changed
    )
    return flagged_df.filter("needed").drop("needed")


def _score_slots(
    forests: Mapping[str, TreeModel],
    outside: Column,
    periods: Periods,
    tallies: DataFrame,
) -> DataFrame:
    slots = indicators.slot_series(tallies, periods.fill_gaps)
    df = features.build_forecast_features(
        slots, periods, gap_free=periods.fill_gaps, with_newest=True
    )
    df = df.filter(F.col("slot") > times.timestamp_literal(periods.calibration_end))
    for series, forest in forests.items():
        df = forest.predict(df, f"{series}_prediction")
    value_cols = [
        f"{series}_{suffix}" for series in SERIES for suffix in ("actual", "forecast")
    ]
    return forecasts.with_forecast_gaps(df).select(
        "slot", "target_slot", *value_cols, outside
    )
