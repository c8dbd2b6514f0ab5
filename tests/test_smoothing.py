"""Check seasonal smoothing against a reference implementation and for look-ahead leakage."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from starhash.models import smoothing
from tests.support import assert_same_rows, make_df, make_half_hour_slots, to_pandas

SLOTS = make_half_hour_slots(400)
CUTOFF = SLOTS[299]


def fit_by_grid_search(series: dict) -> tuple:
    """Grid-search the smoothing parameters on one offer's revenue by slot and return the best fit."""
    points = sorted(series.items())
    results = []
    for alpha, beta, gamma in product((0.05, 0.2, 0.5), (0.0, 0.001), (0.05, 0.2)):
        level, trend = sum(value for _, value in points[:48]) / 48, 0.0
        season = {slot.time(): value - level for slot, value in points[:48]}
        sse, residuals = 0.0, []
        for slot, value in points[48:]:
            error = value - (level + trend + season[slot.time()])
            level += trend + alpha * error
            trend += beta * error
            season[slot.time()] += gamma * error
            if slot <= CUTOFF:
                sse += error**2
            else:
                residuals.append(error)
        mae = sum(map(abs, residuals)) / len(residuals) if residuals else None
        rmse = (
            math.sqrt(sum(residual**2 for residual in residuals) / len(residuals))
            if residuals
            else None
        )
        results.append((alpha, beta, gamma, sse, len(residuals), mae, rmse))
    min_sse = min(result[3] for result in results)
    return next(
        result for result in results if result[3] <= min_sse + 1e-9 * (1 + min_sse)
    )


def test_offer_fits_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(smoothing, "_SLOTS_AT_ONCE", 2 * smoothing.SEASON_LENGTH)
    rng = np.random.default_rng(2)
    sine_wave = 10 + 5 * np.sin(np.arange(400) * np.pi / 24)
    series_by_offer = {
        "noisy": dict(zip(SLOTS, sine_wave + rng.normal(size=400))),
        "drifting": dict(zip(SLOTS[7:], sine_wave + rng.normal(size=400).cumsum())),
        "with gaps": dict(zip(SLOTS, sine_wave * (np.arange(400) % 133 == 0))),
        "all weights tie": dict(zip(SLOTS, sine_wave.round(2))),
        "ends before the cutoff": dict(zip(SLOTS[:200], -rng.random(200))),
        "just long enough": dict(zip(SLOTS[156:], rng.random(400))),
    }
    short_series = dict(zip(SLOTS[157:], sine_wave))
    rows = [
        (offer_code, slot, float(value))
        for offer_code, series in {**series_by_offer, "too short": short_series}.items()
        for slot, value in reversed(series.items())
        if value
    ]
    df = make_df(spark, rows, "offer_code string, slot timestamp, revenue double")
    actual = smoothing.fit_offer_models(df, str(CUTOFF))
    expected = [
        (offer_code, *fit_by_grid_search(series))
        for offer_code, series in series_by_offer.items()
    ]
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_fit_with_long_gaps_around_cutoff_matches_reference_implementation(spark):
    slots = [SLOTS[0] + step * (SLOTS[1] - SLOTS[0]) for step in range(-20_000, 20_000)]
    revenue_by_slot = {
        slots[0]: 7.0,
        **{slot: 1.0 + i % 5 for i, slot in enumerate(SLOTS)},
        slots[-1]: 3.0,
    }
    rows = [("stray", slot, value) for slot, value in revenue_by_slot.items()]
    df = make_df(spark, rows, "offer_code string, slot timestamp, revenue double")
    actual = smoothing.fit_offer_models(df, str(CUTOFF))
    expected = [
        ("stray", *fit_by_grid_search(dict.fromkeys(slots, 0.0) | revenue_by_slot))
    ]
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


@pytest.fixture(scope="module")
def forecasts(spark):
    steps = np.arange(400)
    regular = 20 + 0.03 * steps + 5 * np.sin(steps * np.pi / 24)
    series = {
        "regular": (regular, 300),
        "shocked": (regular + 100 * (steps >= 350), 300),
        "two days": (regular, 96),
        "too short": (regular, 95),
    }
    rows = [
        (name, slot, float(values[i]), i < train_size)
        for name, (values, train_size) in series.items()
        for i, slot in enumerate(SLOTS)
    ]
    df = make_df(
        spark, rows, "name string, slot timestamp, value double, is_training boolean"
    )
    result = to_pandas(smoothing.forecast_next(df, ["name"])).sort_values("slot")
    return {name: group.reset_index() for name, group in result.groupby("name")}


def test_forecast_captures_trend_and_seasonality(forecasts):
    regular = forecasts["regular"]
    assert list(regular.forecast[300:-1]) == pytest.approx(list(regular.value[301:]))


def test_future_values_do_not_leak_into_forecast(forecasts):
    regular = forecasts["regular"].forecast
    shocked = forecasts["shocked"].forecast
    assert list(shocked[300:350]) == list(regular[300:350])
    assert shocked[350] > regular[350] + 1


def test_fitting_requires_two_days_of_training_data(forecasts):
    assert forecasts["two days"].forecast.count() == 400 - 96
    assert forecasts["too short"].forecast.count() == 0
