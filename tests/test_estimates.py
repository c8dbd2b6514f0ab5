"""Tests that sketch-based queries stay within their error bounds of the exact results."""

from __future__ import annotations

import numpy as np
import pytest

from starhash.queries import clients, monitoring, streams
from tests.support import assert_same_rows, data_dir, get_expected_pandas, to_pandas


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir) -> str:
    return odd_dir if request.param == "odd" else data_dir("sf0.1")


def assert_close_counts(approx, exact, approx_columns: list[str]) -> None:
    assert_same_rows(
        approx.drop(columns=approx_columns), exact.drop(columns=approx_columns)
    )
    joined = approx.merge(
        exact, on=[name for name in exact.columns if name not in approx_columns]
    )
    for name in approx_columns:
        estimate = joined[f"{name}_x"]
        exact_count = joined[f"{name}_y"]
        abs_error = (estimate - exact_count).abs()
        assert (abs_error <= np.maximum(0.05 * exact_count, 2)).mean() >= 0.99
        assert (abs_error <= np.maximum(0.15 * exact_count, 3)).all()
        assert ((estimate == 0) == (exact_count == 0)).all()


def test_offer_reach_is_within_error_bounds(spark, folder):
    approx = to_pandas(clients.approx_offer_reach(spark, folder))
    exact = get_expected_pandas("exact_offer_reach", folder)
    assert_close_counts(approx, exact, ["trying_clients", "impacted_clients"])


def test_streaming_client_impact_is_within_error_bounds(spark, folder):
    approx = to_pandas(streams.stream_client_impact(spark, folder))
    assert_close_counts(
        approx, get_expected_pandas("exact_client_impact", folder), ["impacted_clients"]
    )


def test_gap_quantile_rank_error_is_within_half_a_percentile(spark, folder):
    pairs = get_expected_pandas("offer_day_over_day", folder).query(
        "earlier_cents > 100"
    )
    deviations = (100 * pairs["gap_cents"] / pairs["earlier_cents"]).abs()
    quantiles = to_pandas(
        monitoring.approx_gap_quantiles(spark, folder).orderBy("percentile_level")
    )
    assert list(quantiles["percentile_level"]) == [50, 75, 80, 85, 90, 95, 99]
    assert quantiles["abs_gap_pct"].is_monotonic_increasing
    for level, count, estimate in quantiles.itertuples(index=False):
        assert count == len(deviations)
        assert (deviations < estimate - 1e-9).sum() <= (level + 0.5) / 100 * count + 1
        assert (deviations <= estimate + 1e-9).sum() >= (level - 0.5) / 100 * count - 1
