"""Tests for model features, cross-validation folds and drop detection metrics on small series."""

from __future__ import annotations

import pytest

from starhash.config import ModelSettings, Periods
from starhash.operators import evaluation, features, indicators
from tests.support import (
    assert_same_rows,
    make_df,
    make_half_hour_slots,
    collect_sorted_rows,
    to_pandas,
)

SERIES_SCHEMA = "slot timestamp, revenue double, transactions long, failure_rate double"
PERIODS = Periods(
    calibration_end="2026-07-02 23:59:59",
    incidents=(
        ("2026-07-02 05:00:00", "2026-07-02 05:30:00"),
        ("2026-07-03", "2026-07-03"),
    ),
)


@pytest.fixture(scope="module")
def slots(spark):
    rows = [
        (slot, i * 7 % 13 / 10, i % 5, i % 7 / 10)
        for i, slot in enumerate(make_half_hour_slots(120))
    ]
    return make_df(spark, rows[:70] + rows[73:], SERIES_SCHEMA)


def test_lags_and_rolling_means_match_pandas_row_based_windows(slots):
    series = to_pandas(slots).sort_values("slot")
    revenue = series["revenue"]
    expected = series[["slot"]].assign(
        revenue_lag_1h=revenue.shift(2),
        revenue_lag_24h=revenue.shift(48),
        revenue_mean_6h=revenue.rolling(12, closed="left").mean(),
        revenue_target=revenue.shift(-1),
    )
    actual_df = features.build_forecast_features(slots, PERIODS).select(
        *expected.columns
    )
    assert_same_rows(actual_df, expected.dropna())


def test_purging_drops_calibration_rows_with_target_in_another_period(slots):
    unpurged_df = features.build_forecast_features(slots, PERIODS)
    purged_df = features.build_forecast_features(
        slots, Periods(**{**vars(PERIODS), "purge": True})
    )
    dropped_slots = [
        str(slot)
        for (slot,) in collect_sorted_rows(unpurged_df.exceptAll(purged_df), "slot")
    ]
    assert dropped_slots == ["2026-07-02 04:30:00", "2026-07-02 23:30:00"]


def test_mean_at_boundary_is_in_range_regardless_of_summation_order(spark):
    cycle = [0.1, 0.2, 0.3, 0.7, 1.1, 2.3]
    rows = [
        (slot, cycle[i % 6], 1, 0.0)
        for i, slot in enumerate(make_half_hour_slots(48 * 9))
    ]
    rows[-4] = (rows[-4][0], 2.31, 1, 0.0)
    periods = Periods(calibration_end="2026-07-08 23:59:59", incidents=())
    features_df = features.build_forecast_features(
        make_df(spark, rows, SERIES_SCHEMA), periods
    )
    actual = collect_sorted_rows(
        features.flag_out_of_range(features_df), "slot", "revenue_outside_features"
    )
    mean_features = "revenue_mean_3h, revenue_mean_6h"
    assert [names for _, names in actual] == [""] * 45 + [
        mean_features,
        f"revenue_lag_1h, {mean_features}",
    ]


def test_gaps_longer_than_one_chunk_are_fully_filled(spark):
    all_slots = make_half_hour_slots(9000)
    rows = [("a", all_slots[0], 1), ("a", all_slots[-1], 2), ("b", all_slots[5], 3)]
    series_df = make_df(spark, rows, "id string, slot timestamp, n int")
    expected = [rows[0], *[("a", slot, None) for slot in all_slots[1:-1]], *rows[1:]]
    assert collect_sorted_rows(indicators.fill_slot_gaps(series_df, ["id"])) == expected


def test_filling_multi_decade_gap_is_distributed_across_partitions(spark):
    endpoints = [
        *make_half_hour_slots(1, "1970-01-01 00:00:00"),
        *make_half_hour_slots(1),
    ]
    filled_df = indicators.fill_slot_gaps(
        make_df(spark, [(slot,) for slot in endpoints], "slot timestamp")
    )
    partition_counts_df = (
        filled_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(partition_sizes) == (endpoints[1] - endpoints[0]).days * 48 + 1
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize(
    ("size", "wanted"), [(5, []), (20, [(n, 3) for n in (5, 8, 11, 14, 17)])]
)
def test_expanding_window_folds_end_at_last_row(spark, size, wanted):
    rows = [(slot, "calibration") for slot in make_half_hour_slots(size)]
    df = make_df(spark, rows, "slot timestamp, period_type string")
    folds_df = evaluation.assign_folds(df, ModelSettings(), evaluation.EXPANDING)
    assert (
        collect_sorted_rows(
            evaluation.fold_boundaries(folds_df), "train_rows", "test_rows"
        )
        == wanted
    )


def test_drop_detection_metrics_at_threshold_and_without_drops(spark):
    rows = [
        ("exactly a fifth", 0.35, 0.28, 0.28),
        ("exactly a fifth", 0.35, 0.29, 0.1),
        ("missed", 10.0, 1.0, 8.000001),
        ("no base", 0.0, -1.0, -1.0),
        ("no model", 10.0, 1.0, None),
    ]
    df = make_df(
        spark,
        rows,
        "name string, revenue_lag_1h double, actual double, forecast double",
    )
    assert collect_sorted_rows(
        df.groupBy("name").agg(*evaluation.drop_detection_metrics(0.2))
    ) == [
        ("exactly a fifth", 1, 2, 1, 0.5, 1.0, 0.67),
        ("missed", 1, 0, 0, 0.0, 0.0, 0.0),
        ("no base", 0, 0, 0, None, None, None),
        ("no model", 1, 0, 0, None, None, None),
    ]
