"""Tests that incremental loads and refreshes are unaffected by batching and interruptions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from starhash import HashKey, Run
from starhash.operators import cleaning
from starhash.plans import deliveries
from starhash.vocabulary import EVENT_COLUMNS
from tests.support import (
    TEST_HASH_KEY,
    assert_same_rows,
    get_expected_pandas,
    make_df,
    get_query_plan,
    record,
    collect_sorted_rows,
)


def test_next_load_recovers_from_failure_before_ledger_write(
    spark, odd_dir, monkeypatch
):
    run = Run.start(spark, odd_dir)
    records_df = run.inputs.records()

    def simulate_failure(*_):
        raise RuntimeError("stopped")

    deliveries.load_deliveries(
        run, records_df.where(F.col("source_file") < "cdr_20260721")
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(deliveries, "_ledger_rows", simulate_failure)
        deliveries.load_deliveries(
            run, records_df.where(F.col("source_file") < "cdr_20260729")
        )
    ledger_df = deliveries.load_deliveries(run, records_df)

    events_table = run.table(deliveries.LOADED_EVENTS)
    quarantine_table = run.table(deliveries.LOAD_QUARANTINE)
    assert_same_rows(ledger_df, get_expected_pandas("incremental_ingest", odd_dir))
    assert_same_rows(
        events_table.read().select(*EVENT_COLUMNS),
        get_expected_pandas("clean_events", odd_dir),
    )
    assert_same_rows(
        quarantine_table.read(), get_expected_pandas("quarantined_records", odd_dir)
    )

    tables = [events_table, quarantine_table, run.table(deliveries.LOAD_LEDGER)]
    manifests_before = [table.manifest() for table in tables]
    deliveries.load_deliveries(run, records_df)
    assert [table.manifest() for table in tables] == manifests_before


def test_load_rejects_different_hash_key(spark, empty_dir):
    first_run = Run.start(spark, empty_dir)
    deliveries.load_deliveries(first_run, make_df(spark, [record()]))
    second_run = Run.start(
        spark, empty_dir, first_run.output, key=HashKey("another made-up key")
    )
    with pytest.raises(ValueError, match="another hash key"):
        deliveries.load_deliveries(
            second_run, make_df(spark, [record(source_file="second.cdr")])
        )


def test_refresh_writes_only_dates_with_new_transactions(spark, empty_dir):
    timestamps = [f"2026-07-0{day} 10:00:00" for day in range(1, 5)]
    existing_records = [record(timestamp) for timestamp in timestamps[:3]]
    late_record = record(timestamps[0], subscriber="late")
    duplicate = record(timestamps[0], source_file="new.cdr")
    new_records = [
        late_record,
        duplicate,
        record(timestamps[1], msg="Suivi conso"),
        record(timestamps[3]),
        record("never"),
    ]
    run = Run.start(spark, empty_dir)
    before = deliveries.write_offers_daily(run, make_df(spark, existing_records))
    for _ in range(2):
        after = deliveries.refresh_offers_daily(
            run,
            make_df(spark, existing_records + new_records),
            make_df(spark, new_records),
        )
        summary_df = deliveries.describe_refresh(before, after)
        assert collect_sorted_rows(
            summary_df, "event_date", "transactions", "outcome"
        ) == [
            (date(2026, 7, 1), 2, "updated"),
            (date(2026, 7, 2), 1, "kept"),
            (date(2026, 7, 3), 1, "kept"),
            (date(2026, 7, 4), 1, "inserted"),
        ]
        changes_df = run.table(deliveries.OFFERS_DAILY).last_changes()
        assert collect_sorted_rows(changes_df, "event_date") == [
            (date(2026, 7, 1),),
            (date(2026, 7, 4),),
        ]


def test_deduplicates_within_batch_and_against_existing_records_in_one_shuffle(spark):
    existing_df = cleaning.deduplicate_deliveries(
        make_df(spark, [record(), record(params="old")]), TEST_HASH_KEY
    )
    duplicates = [record(params="new", source_file=name) for name in ("c.cdr", "b.cdr")]
    incoming_df = make_df(
        spark, [record(source_file="a.cdr"), *duplicates, record("never")]
    )
    new_df = cleaning.deduplicate_deliveries(
        incoming_df, TEST_HASH_KEY, existing_df.localCheckpoint()
    )
    assert get_query_plan(new_df).count(" Exchange") == 1
    assert collect_sorted_rows(new_df, "params", "source_file") == [("new", "b.cdr")]
