"""Test that streaming forecasts match batch forecasts across restarts. All records are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from starhash import Run, Settings
from starhash.config import ModelSettings, Periods
from starhash.plans import forecasting
from starhash.sources import files
from starhash.sources.inputs import RECORD_SCHEMA
from starhash.streaming.scoring import slot_forecasts
from starhash.streaming.sinks import StreamOptions
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    failure,
    make_half_hour_slots,
    record,
    to_pandas,
    write_inputs,
)

# The calibration period covers every day of the week, with three more days after its cutoff.
SLOTS = make_half_hour_slots(48 * 11, "2026-07-18 00:00:00")


@pytest.mark.parametrize("fill_gaps", [False, True])
def test_streaming_matches_batch_with_late_and_duplicate_records(
    spark, tmp_path, fill_gaps
):
    rng = random.Random(1)
    empty_slots = {SLOTS[390], SLOTS[450], *SLOTS[480:483]}
    on_time_records = [
        rng.choice([record, record, failure])(slot, price=str(price))
        for slot in SLOTS[:-1]
        if slot not in empty_slots
        for price in rng.sample(range(1, 9), rng.randint(1, 4))
    ]
    late_records = [
        record(SLOTS[450], price="500"),
        failure(SLOTS[470]),
        record(SLOTS[-1]),
    ]
    settings = Settings(
        models=ModelSettings(forest_trees=4), periods=Periods(fill_gaps=fill_gaps)
    )
    input_dir = write_inputs(
        tmp_path / "in", cdr_records=on_time_records + late_records
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream(run: Run, records: list[dict]):
        pq.write_table(
            make_arrow_table(records, RECORD_SCHEMA),
            landing_dir / f"{run.run_id}.parquet",
        )
        stream_df = files.stream_records(spark, str(landing_dir))
        return to_pandas(
            slot_forecasts(run, stream_df, StreamOptions(state_partitions=2)).wait()
        )

    run = Run.start(spark, input_dir, str(tmp_path), settings)
    before_restart = run_stream(run, on_time_records)
    assert before_restart.slot[before_restart.revenue_actual.isna()].tolist() == [
        SLOTS[-2]
    ]
    # The restarted run has no training data, so the stream cannot refit its forests.
    restarted_run = Run.start(
        spark, write_inputs(tmp_path / "none"), str(tmp_path), settings
    )
    streamed = run_stream(
        restarted_run, late_records + on_time_records[::7]
    ).sort_values("slot")

    latest = streamed.iloc[-1]
    assert (latest.slot, latest.target_slot) == (
        SLOTS[-1],
        SLOTS[-1] + timedelta(minutes=30),
    )
    assert latest.filter(like="_actual").isna().all()
    assert latest.filter(regex="_forecast|_outside").notna().all()
    confidence_flags = to_pandas(forecasting.forecast_confidence(run))
    batch = to_pandas(forecasting.forecast_slots(run)).merge(confidence_flags)
    assert set(batch.revenue_outside) == {0, 1}
    assert_same_rows(streamed.iloc[:-1], batch[streamed.columns])
