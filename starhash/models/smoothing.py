"""Exponential smoothing with an additive trend and daily seasonality (Holt-Winters).

The recursion is sequential in time, so Spark parallelises across series, with one series per
group. A series has 48 rows per day regardless of traffic volume. Within a group, all candidate
smoothing weights are evaluated together as the columns of one array.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from starhash.functions import times

SEASON_LENGTH = times.SLOTS_PER_DAY
MIN_FIT_ROWS = 2 * SEASON_LENGTH
MIN_OFFER_ROWS = 3 * SEASON_LENGTH

# Candidate smoothing weights as rows of (alpha, beta, gamma), for level, trend and seasonality.
SERIES_PARAM_GRID = np.array(
    list(
        product(
            (0.02, 0.05, 0.1, 0.2, 0.3, 0.45, 0.6),
            (0.0, 0.001),
            (0.05, 0.1, 0.2, 0.3, 0.4),
        )
    )
)
OFFER_PARAM_GRID = np.array(list(product((0.05, 0.2, 0.5), (0.0, 0.001), (0.05, 0.2))))

_TIE_TOLERANCE = 1e-9
_SLOTS_AT_ONCE = 100 * SEASON_LENGTH
_OFFER_FIT_SCHEMA = pa.schema(
    {
        "offer_code": pa.string(),
        **dict.fromkeys(["alpha", "beta", "gamma", "fit_sse"], pa.float64()),
        "test_slots": pa.int64(),
        **dict.fromkeys(["test_mae", "test_rmse"], pa.float64()),
    }
)


def forecast_next(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``forecast``: each series' one-step-ahead prediction from its values up to ``slot``.

    The weights and initial state are fitted on ``value`` from the first to the last row marked
    ``is_training``. Only later rows get a forecast; they update the state but not the weights.
    Series with less than two days of training data get null forecasts.
    """

    def forecast_series(series: pa.Table) -> pa.Table:
        series = series.sort_by("slot")
        train_idx = np.flatnonzero(series["is_training"].to_numpy())
        forecasts = np.full(len(series), np.nan)
        if len(train_idx) and train_idx[-1] + 1 - train_idx[0] >= MIN_FIT_ROWS:
            first, end = train_idx[0], train_idx[-1] + 1
            values = series["value"].to_numpy()
            predictions = one_step_predictions(values[first:], *fit(values[first:end]))
            forecasts[end:] = predictions[end - first + 1 :, 0]
        return series.append_column(
            "forecast", pa.array(forecasts, mask=np.isnan(forecasts))
        )

    schema = StructType([*rows.schema]).add("forecast", "double")
    return rows.groupBy(*keys).applyInArrow(forecast_series, schema)


def fit_offer_models(offer_series: DataFrame, cutoff: str) -> DataFrame:
    """Fit weights to each offer's revenue up to the cutoff, and report the test errors after it.

    The state is initialised from the first day. Offers with less than three days before the cutoff
    are excluded. Missing half-hour slots are zero-filled one chunk at a time and only running sums
    are kept, so memory use does not grow with the length of a gap. A full chunk with no revenue is
    processed by matrix multiplication instead of step by step.
    """

    def fit_offer(series: pa.Table) -> pa.Table:
        series = series.sort_by("step")
        steps = series["step"].to_numpy()
        revenues = series["revenue"].to_numpy()
        first, end = int(steps[0]), int(steps[-1]) + 1
        if min(end, 0) - first < MIN_OFFER_ROWS:
            return _OFFER_FIT_SCHEMA.empty_table()

        def fill_gaps(start: int, stop: int) -> np.ndarray:
            values = np.zeros(stop - start)
            observed = slice(*np.searchsorted(steps, [start, stop]))
            values[steps[observed] - start] = revenues[observed]
            return values

        states = initial_state_from_day(fill_gaps(first, first + SEASON_LENGTH))
        error_sums = np.zeros((3, len(OFFER_PARAM_GRID)))
        for start in range(first + SEASON_LENGTH, end, _SLOTS_AT_ONCE):
            values = fill_gaps(start, min(start + _SLOTS_AT_ONCE, end))
            if len(values) == _SLOTS_AT_ONCE and not values.any():
                predictions, states = _run_smoothing_on_zeros(len(values), states)
            else:
                predictions, states = _run_smoothing(values, states, OFFER_PARAM_GRID)
            train_errors, test_errors = np.split(
                values[:, None] - predictions[:-1], [max(-start, 0)]
            )
            error_sums += [
                loss.sum(axis=0)
                for loss in (train_errors**2, np.abs(test_errors), test_errors**2)
            ]
        best_idx = _argmin_with_tolerance(error_sums[0])
        test_slots = max(end, 0)
        fit_sse, test_sae, test_sse = error_sums[:, best_idx]
        mae, rmse = (
            (test_sae / test_slots, np.sqrt(test_sse / test_slots))
            if test_slots
            else (None, None)
        )
        row = (
            series["offer_code"][0].as_py(),
            *OFFER_PARAM_GRID[best_idx],
            fit_sse,
            test_slots,
            mae,
            rmse,
        )
        return pa.table([[value] for value in row], schema=_OFFER_FIT_SCHEMA)

    # Steps are half-hour offsets, with step 0 being the first slot after the cutoff.
    with_cutoff = offer_series.withColumn("cutoff", times.timestamp_literal(cutoff))
    step = (times.slot_number("slot") - times.slot_number("cutoff") - 1).alias("step")
    by_offer = with_cutoff.select("offer_code", step, "revenue").groupBy("offer_code")
    return by_offer.applyInArrow(fit_offer, from_arrow_schema(_OFFER_FIT_SCHEMA))


def initial_state_from_day(day_values: np.ndarray) -> np.ndarray:
    """Return the state (level, trend, 48 seasonal terms) whose forecast repeats the given day."""
    return np.concatenate([[day_values.mean(), 0.0], day_values - day_values.mean()])


def one_step_predictions(
    values: np.ndarray, states: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one-step-ahead predictions, where row t predicts ``values[t]`` from earlier values.

    An extra final row predicts the next unseen value. There is one column per initial state in
    ``states``, or per candidate in ``weights``.
    """
    return _run_smoothing(values, states, weights)[0]


def one_step_errors(
    values: np.ndarray, states: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    return values[:, None] - one_step_predictions(values, states, weights)[:-1]


def fit(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit the initial state and weights by alternating minimisation of squared one-step errors.

    For fixed weights the predictions are linear in the initial state, so the best state is a
    least-squares solution. For a fixed state the weights are chosen by grid search.
    """
    state = initial_state_from_day(
        values[:MIN_FIT_ROWS].reshape(-1, SEASON_LENGTH).mean(axis=0)
    )
    for _ in range(2):
        errors = one_step_errors(values, state, SERIES_PARAM_GRID)
        best_idx = _best_fit_column(errors)
        weights = SERIES_PARAM_GRID[best_idx]
        response = one_step_predictions(
            np.zeros_like(values), np.eye(len(state)), weights
        )[:-1]
        state = state + np.linalg.lstsq(response, errors[:, best_idx], rcond=1e-9)[0]
    return state, weights


def _best_fit_column(errors: np.ndarray) -> int:
    """Return the index of the column with the least squared error, or the first in a near tie."""
    return _argmin_with_tolerance((errors**2).sum(axis=0))


def _argmin_with_tolerance(losses: np.ndarray) -> int:
    min_loss = np.fmin.reduce(losses)
    return int(np.argmax(losses <= min_loss + _TIE_TOLERANCE * (1 + min_loss)))


def _run_smoothing(
    values: np.ndarray, states: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the Holt-Winters recursion and return the one-step predictions and final states.

    Smoothing can resume from the final states only if ``values`` covers a whole number of days.
    """
    alpha, beta, gamma = np.atleast_2d(weights).T
    level, trend, *season = np.atleast_2d(states).T + np.zeros_like(alpha)
    predictions = np.empty((len(values) + 1, len(level)))
    for step, value in enumerate(values):
        predictions[step] = level + trend + season[step % SEASON_LENGTH]
        error = value - predictions[step]
        level = level + trend + alpha * error
        trend = trend + beta * error
        season[step % SEASON_LENGTH] = season[step % SEASON_LENGTH] + gamma * error
    predictions[-1] = level + trend + season[len(values) % SEASON_LENGTH]
    return predictions, np.column_stack([level, trend, *season])


def _run_smoothing_on_zeros(
    slots: int, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``_run_smoothing`` on zeros with ``OFFER_PARAM_GRID``, as a linear map of states."""
    responses, transitions = _unit_responses(slots)
    state_vectors = np.broadcast_to(states, transitions.shape[:2])[:, None]
    return (state_vectors @ responses)[:, 0].T, (state_vectors @ transitions)[:, 0]


@cache
def _unit_responses(slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return predictions and final states over ``slots`` zeros, per weight set and unit state."""
    num_candidates = len(OFFER_PARAM_GRID)
    state_size = SEASON_LENGTH + 2
    unit_states = np.tile(np.eye(state_size), (num_candidates, 1))
    predictions, states = _run_smoothing(
        np.zeros(slots), unit_states, OFFER_PARAM_GRID.repeat(state_size, axis=0)
    )
    responses = np.ascontiguousarray(predictions.T)
    return responses.reshape(num_candidates, state_size, -1), states.reshape(
        num_candidates, state_size, state_size
    )
