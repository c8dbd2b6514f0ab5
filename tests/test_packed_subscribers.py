"""Test that subscriber IDs are shuffled as packed bytes. All IDs and pseudonyms are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from starhash.config import ClientRules
from starhash.functions import privacy
from starhash.operators import audits, causes, cleaning, clients
from tests.support import (
    TEST_HASH_KEY,
    failure,
    make_df,
    get_query_plan,
    record,
    collect_sorted_rows,
)

SUBSCRIBERS = [
    "",
    "0",
    "00",
    "012",
    "0012",
    "ab",
    "AB",
    "61",
    "a",
    "é",
    " 12",
    "0f" * 32,
]


def test_packing_halves_pseudonym_size_and_round_trips_any_subscriber(spark):
    df = make_df(
        spark,
        [(subscriber,) for subscriber in [None, *SUBSCRIBERS]],
        "subscriber string",
    )
    packed = privacy.pack_subscriber(F.col("subscriber"))
    actual = collect_sorted_rows(
        df.select("subscriber", privacy.unpack_subscriber(packed), F.length(packed))
    )
    assert [unpacked for _, unpacked, _ in actual] == [None, *sorted(SUBSCRIBERS)]
    assert ("0f" * 32, "0f" * 32, 33) in actual


def test_subscriber_count_audit_shuffles_packed_pseudonyms(spark):
    records_df = make_df(
        spark, [record(subscriber=subscriber) for subscriber in SUBSCRIBERS * 2]
    )
    counts_df = audits.subscriber_counts(
        audits.profile_records(records_df, TEST_HASH_KEY).localCheckpoint()
    )
    assert "unhex(subscriber" in get_query_plan(counts_df).rpartition("Exchange")[2]
    assert collect_sorted_rows(counts_df) == [(len(SUBSCRIBERS), len(SUBSCRIBERS))]


def test_blocked_and_impacted_client_aggregations_shuffle_packed_subscribers(spark):
    records = [
        failure(subscriber=subscriber, params=attempt)
        for subscriber in SUBSCRIBERS
        for attempt in "123"
    ]
    events_df = cleaning.deduplicate_events(make_df(spark, records))
    events_df = events_df.withColumn(
        "error_description", F.col("msg")
    ).localCheckpoint()
    blocked_df = clients.find_blocked_clients(events_df, ClientRules())
    impact_df = causes.aggregate_impact(events_df, ["offer"])
    for df in (blocked_df, impact_df):
        assert "unhex(subscriber" in get_query_plan(df).rpartition("Exchange")[2]
    assert collect_sorted_rows(blocked_df, "subscriber", "failures") == [
        (subscriber, 3) for subscriber in sorted(SUBSCRIBERS)
    ]
    assert collect_sorted_rows(impact_df, "impacted_clients", "retrying_clients") == [
        (len(SUBSCRIBERS),) * 2
    ]
