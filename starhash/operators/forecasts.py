"""Forecast-versus-actual comparisons and two naive baseline forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.functions import exact, times
from starhash.operators import features
from starhash.vocabulary import CALIBRATION, SERIES

FORECAST_COLUMNS = (
    *features.ROW_COLUMNS,
    *[
        f"{series}_{name}"
        for series in SERIES
        for name in ("actual", "forecast", "gap")
    ],
)


def with_forecast_gaps(
    df: DataFrame, source_suffix: str = "prediction", series: Sequence[str] = SERIES
) -> DataFrame:
    """Add ``S_actual``, ``S_forecast`` and ``S_gap`` for each series S.

    The forecast is ``S_<source_suffix>`` rounded to two decimals.
    """
    columns = {}
    for name in series:
        actual = F.col(f"{name}_target")
        forecast = exact.round_half_even(f"{name}_{source_suffix}", 2)
        columns[f"{name}_actual"] = actual
        columns[f"{name}_forecast"] = forecast
        columns[f"{name}_gap"] = exact.round_half_even(
            exact.difference(actual, forecast), 2
        )
    return df.withColumns(columns)


def baseline(dataset: DataFrame) -> DataFrame:
    """Forecast each series with its value one day before the target (seasonal naive)."""
    return with_forecast_gaps(dataset, "day_earlier")


def unpivot_series(
    df: DataFrame, id_columns: Sequence[str], **suffixes: str
) -> DataFrame:
    """Unpivot to one row per input row and series.

    For example, ``actual="target"`` stacks the three ``S_target`` columns into ``actual``.
    """
    series_structs = [
        F.struct(
            F.lit(series).alias("series"),
            *[
                F.col(f"{series}_{suffix}").alias(name)
                for name, suffix in suffixes.items()
            ],
        )
        for series in SERIES
    ]
    return df.select(*id_columns, F.inline(F.array(*series_structs))).select(
        "series", *id_columns, *suffixes
    )


def half_hour_of_day() -> Column:
    return F.pmod(
        F.floor(F.unix_seconds("slot") / times.SLOT_SECONDS), F.lit(times.SLOTS_PER_DAY)
    )


def typical_day(dataset: DataFrame) -> DataFrame:
    """Average revenue and failure rate by half hour of the day over the calibration period."""

    def mean(series: str) -> Column:
        scaled_sum = exact.exact_product(exact.exact_sum(f"{series}_now"), 100)
        return exact.round_half_even(
            exact.safe_divide(scaled_sum, F.count("*") * 100), 2
        )

    calibration = features.filter_by_period(dataset, CALIBRATION)
    return calibration.groupBy(half_hour_of_day().alias("half_hour")).agg(
        mean("revenue").alias("revenue_forecast"),
        mean("failure_rate").alias("failure_rate_forecast"),
    )
