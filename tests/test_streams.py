"""Tests for streaming jobs with restarts, late data and duplicates. All records are synthetic."""

from __future__ import annotations

import os
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starhash import Run, Table
from starhash.queries import streams
from starhash.sources import files, replay
from starhash.sources.inputs import RECORD_SCHEMA
from starhash.streaming import aggregates, events
from starhash.streaming.sinks import StreamOptions
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_expected_pandas,
    failure,
    make_df,
    make_half_hour_slots,
    record,
    collect_sorted_rows,
    write_inputs,
)

JULY = "2026-07-01 10:00:00"
AUGUST = "2026-08-30 10:00:00"


@pytest.fixture
def run(spark, tmp_path) -> Run:
    baseline_records = [record(slot, price="10") for slot in make_half_hour_slots(100)]
    return Run.start(
        spark,
        write_inputs(tmp_path / "in", cdr_records=baseline_records),
        str(tmp_path),
    )


@pytest.fixture
def deliver(run, tmp_path):
    """Return a helper that writes one input file, restarts a job from its checkpoint and drains it."""
    landing_dir = tmp_path / "landing"
    file_ids = count()
    landing_dir.mkdir()

    def write_and_restart(
        job, records, options=StreamOptions(state_partitions=2), mtime=None
    ):
        file_path = landing_dir / f"{next(file_ids)}.parquet"
        pq.write_table(make_arrow_table(records, RECORD_SCHEMA), file_path)
        if mtime is not None:
            os.utime(file_path, (mtime, mtime))
        return job(
            run, files.stream_records(run.spark, str(landing_dir)), options
        ).wait()

    return write_and_restart


def test_drops_duplicates_and_keeps_late_records(spark, run, deliver):
    deliver(events.clean_events, [record(JULY), record(AUGUST), record("never")])
    df = deliver(
        events.clean_events, [record(JULY, params=None), record(JULY, price="1.0")]
    )
    assert [str(ts) for (ts,) in collect_sorted_rows(df, "event_time")] == [
        JULY,
        JULY,
        AUGUST,
    ]
    (quarantined_row,) = spark.read.parquet(f"{run.output}/live/quarantine").collect()
    assert (quarantined_row.event_time, len(quarantined_row.subscriber)) == (
        "never",
        64,
    )


def test_most_duplicates_are_dropped_before_state_store(spark, run, tmp_path):
    landing_dir = tmp_path / "flood"
    make_df(spark, [record(JULY)] * 30_000).write.parquet(str(landing_dir))
    stream = aggregates.slot_kpi(run, files.stream_records(spark, str(landing_dir)))
    assert collect_sorted_rows(stream.wait(), "events") == [(1,)]
    state_operators = stream.queries[0].lastProgress.stateOperators
    (dedup_operator,) = [op for op in state_operators if op.operatorName == "dedupe"]
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] < 300


def test_reads_new_file_with_old_modification_time(deliver):
    deliver(aggregates.slot_kpi, [record(AUGUST)])
    assert deliver(aggregates.slot_kpi, [record(JULY)], mtime=0).count() == 2


def test_records_beyond_max_lateness_are_dropped_and_counted(run, deliver):
    options = StreamOptions(max_lateness="7 days", state_partitions=2)
    deliver(aggregates.slot_kpi, [record(JULY), record(AUGUST)], options)
    late_records = [
        record(JULY, subscriber="too late"),
        record(AUGUST, subscriber="in time"),
    ]
    df = deliver(aggregates.slot_kpi, [*late_records, record(AUGUST)], options)
    assert [total for _, total in collect_sorted_rows(df, "slot", "events")] == [1, 2]
    assert run.reports["live/slot_kpi"] == {"too_late": 1}


def test_prices_of_any_magnitude_are_summed_across_batches(deliver):
    deliver(
        aggregates.slot_kpi, [record(JULY, price="1e15"), record(AUGUST, price="0.005")]
    )
    df = deliver(
        aggregates.slot_kpi, [record(JULY, price="2"), record(AUGUST, price="1e-11")]
    )
    assert collect_sorted_rows(df, "revenue") == [(0.01,), (1e15 + 2,)]


def test_output_file_count_is_independent_of_state_partitions(deliver):
    records = [record(JULY, params=str(i)) for i in range(200)]
    options = StreamOptions(state_partitions=6, files_per_date=1)
    assert len(deliver(events.clean_events, records, options).inputFiles()) == 1


def test_batch_replay_after_failure_is_idempotent(deliver, monkeypatch):
    deliver(aggregates.kpi_daily, [record(JULY), record(AUGUST)])
    original_upsert = Table.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Table, "upsert", upsert_then_fail)
        deliver(
            aggregates.kpi_daily, [record(JULY), failure(JULY), record(JULY, offer="")]
        )
    df = deliver(aggregates.kpi_daily, [failure(JULY)])
    assert collect_sorted_rows(df, "events", "revenue", "distinct_offers") == [
        (1, 1.0, 1),
        (3, 2.0, 2),
    ]


def test_blocked_clients_are_added_and_removed_incrementally(run, deliver):
    failures = [failure(AUGUST, params=str(i)) for i in range(5)]
    steps = [
        (failures[:2], []),
        (failures[1:3], [(3,)]),
        (failures[3:4], [(4,)]),
        ([record(JULY)], []),
        (failures[4:], []),
    ]
    for records, expected in steps:
        assert (
            collect_sorted_rows(
                deliver(aggregates.blocked_clients, records), "failures"
            )
            == expected
        )
    assert run.table("live/blocked_clients").last_changes().isEmpty()


def test_alert_is_retracted_when_late_records_invalidate_it(deliver):
    df = deliver(aggregates.slot_alerts, [record(AUGUST, price="4"), failure(JULY)])
    alerts = collect_sorted_rows(df, "slot", "alert_type", "revenue_gap_pct")
    assert alerts == [(datetime.fromisoformat(AUGUST), "ca", -60.0)]
    assert (
        collect_sorted_rows(
            deliver(aggregates.slot_alerts, [record(AUGUST, price="6")])
        )
        == []
    )


def test_client_impact_counts_each_client_once_across_restarts(deliver):
    deliver(aggregates.client_impact, [failure(JULY, subscriber=None), failure(JULY)])
    df = deliver(
        aggregates.client_impact, [failure("2026-07-01 10:29:59", subscriber="")]
    )
    expected = [(2, datetime(2026, 7, 1, 10, 29, 59))]
    assert collect_sorted_rows(df, "impacted_clients", "last_failure") == expected


def test_multi_file_archive_is_replayed_in_place(spark, odd_dir, tmp_path):
    records_df = Run.start(spark, odd_dir).inputs.records()
    records_df.repartition(6).write.parquet(str(tmp_path / "cdr_records.parquet"))
    run = Run.start(spark, str(tmp_path))
    stream = aggregates.slot_kpi(
        run, replay.replay_records(run.inputs, str(tmp_path / "copy"))
    )
    assert_same_rows(stream.wait(), get_expected_pandas("stream_slot_kpi", odd_dir))
    assert stream.queries[0].lastProgress["batchId"] == 2
    assert not (tmp_path / "copy").exists()


def test_record_log_ingests_each_line_exactly_once_across_restarts(
    spark, run, tmp_path
):
    landing_dir = tmp_path / "files"
    landing_dir.mkdir()

    def write_atomically(name: str, text: str) -> None:
        (tmp_path / name).write_text(text)
        (tmp_path / name).rename(landing_dir / name)

    lines_df = files.stream_lines(spark, str(landing_dir))
    write_atomically("a.cdr", f'{JULY};7;555123\n"unclosed;7\n\n')
    stream = events.record_log(
        run, lines_df, StreamOptions(interval="100 milliseconds")
    )
    write_atomically("b.cdr", f"{JULY};7;555123\n")
    stream.queries[0].processAllAvailable()
    assert stream.read().count() == 2
    stream.stop()

    write_atomically("c.cdr", "never;7;555999;;;;;;;extra\n")
    log_rows = collect_sorted_rows(
        events.record_log(run, lines_df).wait(), "event_time", "subscriber"
    )
    assert log_rows == [
        (None, "555999"),
        *[(datetime.fromisoformat(JULY), "555123")] * 2,
    ]
    malformed_df = spark.read.parquet(f"{run.output}/live/unreadable_lines")
    assert collect_sorted_rows(malformed_df) == [
        ("a.cdr", '"unclosed;7', "bad_quoting")
    ]


def test_pseudonymization_and_lookup_joins_run_after_last_shuffle(
    spark, run, tmp_path, capsys
):
    landing_dir = str(tmp_path / "copies")
    make_df(spark, [record(JULY)] * 30_000).write.parquet(landing_dir)
    stream = events.clean_events(run, files.stream_records(spark, landing_dir))
    assert stream.wait().count() == 1
    stream.queries[0].explain()
    post_shuffle_plan = capsys.readouterr().out.partition("Exchange hashpartitioning")[
        0
    ]
    assert "sha2" in post_shuffle_plan and post_shuffle_plan.count("Join") == 2
    (dedup_operator,) = stream.queries[0].lastProgress.stateOperators
    assert dedup_operator.customMetrics["numDroppedDuplicateRows"] < 300


def test_deduplication_state_key_starts_with_half_hour_slot(spark, run, deliver):
    deliver(
        events.clean_events,
        [record(f"2026-07-01 10:{minute}:00") for minute in (10, 20, 40)],
    )
    keys_df = (
        spark.read.format("statestore")
        .load(f"{run.output}/state/clean_events")
        .select("key.*")
    )
    assert [
        size
        for _, size in collect_sorted_rows(keys_df.groupBy(keys_df.columns[0]).count())
    ] == [2, 1]


def test_backfill_rounds_state_partitions_up_to_multiple_of_cores(
    spark, run, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(streams, "partitions_for", lambda _: num_cores + 1)
    assert streams._backfill(run, aggregates.slot_kpi).count() == 100
    state_metadata_df = spark.read.format("state-metadata").load(
        f"{run.output}/state/slot_kpi"
    )
    assert set(collect_sorted_rows(state_metadata_df, "numPartitions")) == {
        (2 * num_cores,)
    }
