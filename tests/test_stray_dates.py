"""Tests that jobs tolerate valid but extreme outlier timestamps. All records are synthetic."""

from __future__ import annotations

import pytest

from starhash.queries import catalog
from tests.support import (
    assert_same_rows,
    get_expected_pandas,
    make_half_hour_slots,
    record,
    write_inputs,
)

OUTLIER_TIMESTAMPS = [
    "0001-01-01 00:00:00",
    "1582-10-10 12:31:00",
    "9999-12-31 23:59:59",
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    records = [
        record(ts)
        for ts in (
            *OUTLIER_TIMESTAMPS,
            *make_half_hour_slots(200, "2026-07-22 00:00:00"),
        )
    ]
    return write_inputs(tmp_path_factory.mktemp("strays"), cdr_records=records)


def test_smoothing_tolerates_outlier_timestamps(spark, folder):
    assert len(catalog()["smoothing_forecast"](spark, folder).toArrow()) == 3 * 8


@pytest.mark.parametrize(
    "name", ["slot_series_filled", "offer_forecast_features", "offer_slot_alerts"]
)
def test_windows_over_gap_filled_series_span_block_boundaries(spark, tmp_path, name):
    slots = ["2025-01-01 00:00:00", *make_half_hour_slots(4500, "2026-05-01 00:00:00")]
    records = [record(slot, price=str(2 + i % 7)) for i, slot in enumerate(slots)]
    input_dir = write_inputs(tmp_path, cdr_records=records)
    assert_same_rows(
        catalog()[name](spark, input_dir), get_expected_pandas(name, input_dir)
    )
