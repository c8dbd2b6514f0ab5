"""Features and targets for forecasting the next half-hour slot.

``keys`` identifies a series: empty for the whole service, or for example the offer. A series has
at most 48 rows per day with traffic. A gap-filled series can span centuries, so its windows are
partitioned by time block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhash.config import Periods
from starhash.functions import times
from starhash.sources.storage import materialise
from starhash.vocabulary import BLIND_TEST, CALIBRATION, KNOWN_INCIDENT, SERIES

# Feature name to lookback length in rows.
LAGS = {"lag_1h": 2, "lag_2h": 4, "lag_24h": 48}
ROLLING_MEANS = {"mean_3h": 6, "mean_6h": 12}
HISTORY_FEATURES = (*LAGS, *ROLLING_MEANS)
CALENDAR_FEATURES = ("hour_of_day", "day_of_week", "is_weekend")

# The features a model takes from each other series in the full and reduced variants, and the
# variant selected for each series.
FEATURE_SETS = {"complet": HISTORY_FEATURES, "reduit": ("lag_1h", "mean_3h")}
SELECTED_FEATURE_SET = {
    "revenue": "reduit",
    "transactions": "reduit",
    "failure_rate": "complet",
}

# Series values have at most four decimal places.
_FIXED_POINT_SCALE = 10_000
_BLOCK_SLOTS = 4096

ROW_COLUMNS = ("slot", "target_slot", "period_type")
DATASET_COLUMNS = (
    *ROW_COLUMNS,
    *CALENDAR_FEATURES,
    *[
        f"{series}_{name}"
        for series in SERIES
        for name in (*HISTORY_FEATURES, "target")
    ],
)


def feature_columns(series: str, variant: str | None = None) -> list[str]:
    """Return the ordered feature columns for the model of a series."""
    cross_series_features = FEATURE_SETS[variant or SELECTED_FEATURE_SET[series]]
    return [
        *[f"{series}_{name}" for name in HISTORY_FEATURES],
        *[
            f"{other}_{name}"
            for other in SERIES
            if other != series
            for name in cross_series_features
        ],
        *CALENDAR_FEATURES,
    ]


def assign_time_blocks(series: DataFrame) -> DataFrame:
    """Split a gap-free series into overlapping time blocks, identified by ``block``.

    Each block also includes the preceding day and the following slot; ``is_own`` is false for
    those overlap rows.
    """
    slot_number = times.slot_number("slot")
    own_block, *overlap_blocks = (
        F.floor((slot_number + offset) / _BLOCK_SLOTS)
        for offset in (0, times.SLOTS_PER_DAY, -1)
    )
    exploded = series.withColumn(
        "block", F.explode(F.array_distinct(F.array(own_block, *overlap_blocks)))
    )
    return exploded.withColumn("is_own", F.col("block") == own_block)


def build_forecast_features(
    slots: DataFrame,
    periods: Periods,
    keys: Sequence[str] = (),
    gap_free: bool = False,
    with_newest: bool = False,
) -> DataFrame:
    """Build lags, rolling means and targets for each slot with a day of history and a next row.

    Offsets are row-based, so fill gaps first if they should match clock time. In addition to
    ``DATASET_COLUMNS``, each series S gets ``S_now``, its current value, and ``S_day_earlier``, its
    value one day before the target. Means are summed in fixed point, so equal means give identical
    doubles. ``with_newest`` also keeps the latest slot, with the next half hour as its
    ``target_slot`` and null targets.
    """
    window = Window.partitionBy(*keys).orderBy("slot")
    is_own = F.lit(True)
    if gap_free:
        slots = assign_time_blocks(slots)
        is_own = F.col("is_own")
        window = window.partitionBy(*keys, "block")
    target_slot = F.lead("slot").over(window)
    if with_newest:
        next_slot = F.timestamp_seconds(F.unix_seconds("slot") + times.SLOT_SECONDS)
        target_slot = F.coalesce(target_slot, next_slot)
    columns = {
        "target_slot": target_slot,
        "period_type": times.period_type("slot", periods),
        **times.calendar_fields("slot"),
    }
    for series in SERIES:
        value = F.col(series).cast("double")
        columns[f"{series}_now"] = value
        for name, lookback in {**LAGS, "day_earlier": times.SLOTS_PER_DAY - 1}.items():
            columns[f"{series}_{name}"] = F.lag(value, lookback).over(window)
        for name, lookback in ROLLING_MEANS.items():
            total = F.sum(F.rint(value * _FIXED_POINT_SCALE)).over(
                window.rowsBetween(-lookback, -1)
            )
            columns[f"{series}_{name}"] = total / (lookback * _FIXED_POINT_SCALE)
        columns[f"{series}_target"] = F.lead(value).over(window)

    is_usable = F.col("revenue_lag_24h").isNotNull() & F.col("target_slot").isNotNull()
    if periods.purge:
        target_in_calibration = times.period_type("target_slot", periods) == CALIBRATION
        is_usable &= (F.col("period_type") != CALIBRATION) | target_in_calibration
    aliased_columns = [value.alias(name) for name, value in columns.items()]
    dataset = slots.select(*keys, "slot", *aliased_columns, is_own.alias("is_own"))
    return dataset.filter(is_usable & F.col("is_own")).drop("is_own")


def filter_by_period(df: DataFrame, period_type: str) -> DataFrame:
    return df.filter(F.col("period_type") == period_type)


def exclude_calibration(df: DataFrame) -> DataFrame:
    return df.filter(F.col("period_type") != CALIBRATION)


def period_extents() -> list[Column]:
    """Return aggregates for the row count and time range of each period."""
    slots_by_period = {
        period: F.when(F.col("period_type") == period, F.col("slot").cast("string"))
        for period in (CALIBRATION, KNOWN_INCIDENT, BLIND_TEST)
    }
    return [
        agg_func(slot).alias(f"{period}_{name}")
        for period, slot in slots_by_period.items()
        for name, agg_func in (("rows", F.count), ("from", F.min), ("to", F.max))
    ]


def feature_bounds(dataset: DataFrame) -> DataFrame:
    """Return the minimum and maximum of each model's features over the calibration period."""
    bounds = [
        F.struct(
            F.lit(series).alias("series"),
            F.lit(name).alias("feature"),
            F.lit(position).alias("feature_position"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
        )
        for series in SERIES
        for position, name in enumerate(feature_columns(series), start=1)
    ]
    summary = filter_by_period(dataset, CALIBRATION).agg(
        F.array(*bounds).alias("bounds")
    )
    return summary.select(F.inline("bounds"))


def flag_out_of_range(
    dataset: DataFrame, series: Sequence[str] = SERIES, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the non-calibration rows, flagging features outside their calibration range.

    Tree models cannot extrapolate, so these forecasts are less reliable. Adds ``S_outside`` and
    ``S_outside_features`` per series, and ``calibrated``, which is true if a range exists. With
    ``keys``, the ranges are aggregated and joined back, which scans the dataset twice.
    """
    is_calibration = F.col("period_type") == CALIBRATION
    bounds, out_of_range = {"calibrated": F.max(is_calibration)}, {}
    for name in dict.fromkeys(
        name for series_name in series for name in feature_columns(series_name)
    ):
        calibration_value = F.when(is_calibration, F.col(name))
        bounds |= {
            f"{name}_min": F.min(calibration_value),
            f"{name}_max": F.max(calibration_value),
        }
        in_range = F.col(name).between(F.col(f"{name}_min"), F.col(f"{name}_max"))
        out_of_range[name] = F.when(~in_range, name)
    if keys:
        ranges = dataset.groupBy(*keys).agg(
            *(bound.alias(name) for name, bound in bounds.items())
        )
        with_bounds = dataset.join(materialise(ranges), list(keys), "left")
    else:
        global_window = Window.partitionBy()
        with_bounds = dataset.withColumns(
            {name: bound.over(global_window) for name, bound in bounds.items()}
        )
    feature_lists = {
        f"{series_name}_outside_features": F.concat_ws(
            ", ", *[out_of_range[name] for name in feature_columns(series_name)]
        )
        for series_name in series
    }
    flags = {
        name.removesuffix("_features"): (F.col(name) != "").cast("int")
        for name in feature_lists
    }
    annotated = with_bounds.withColumns(feature_lists).select(
        *dataset.columns, *feature_lists, "calibrated"
    )
    return exclude_calibration(annotated).withColumns(flags)
