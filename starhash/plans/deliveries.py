"""Load deliveries incrementally, so the cost of updating tables scales with the new data.

A delivery is the set of records from one ``source_file``. It may contain duplicates of earlier
records and late-arriving records for much older dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhash.functions import parsing, times
from starhash.operators import cleaning, merging, offers
from starhash.plans.ingest import sort_by_subscriber
from starhash.plans.run import Run
from starhash.sources.storage import materialise
from starhash.sources.tables import Table
from starhash.vocabulary import TRANSACTION_EVENT_TYPES

LOADED_EVENTS = "loads/events"
LOAD_LEDGER = "loads/ledger"
LOAD_QUARANTINE = "loads/quarantine"
OFFERS_DAILY = "loads/offers_daily"
OFFER_DAY_KEY = ["event_date", "offer_code"]


def load_deliveries(run: Run, records: DataFrame) -> DataFrame:
    """Merge deliveries not yet in the load ledger into the event table and return the ledger.

    Each step is idempotent and the ledger is written last, so the next load completes an
    interrupted one. Only the date partitions affected by the deliveries are read.
    """
    run.require_same_hash_key()
    ledger = run.table(LOAD_LEDGER)
    pending_df = _exclude_loaded_files(records, ledger)
    event_date = F.to_date(parsing.timestamp(F.col("event_time"))).alias("event_date")
    counts_df = materialise(pending_df.groupBy("source_file", event_date).count())
    source_file = F.col("source_file")
    bounds_df = counts_df.agg(
        F.min(source_file), F.max(source_file), times.distinct_dates("event_date")
    )
    first_file, last_file, dates = bounds_df.first()
    if first_file is None and ledger.exists():
        return ledger.read()

    batch_df = pending_df.filter(source_file.between(first_file, last_file))
    events, _ = run.side_by_side(
        lambda run: _append_new_events(run, batch_df, dates),
        lambda run: _append_rejected_records(run, batch_df),
    )
    return ledger.append(
        _ledger_rows(
            counts_df, events.filter(source_file.between(first_file, last_file))
        )
    )


def write_offers_daily(run: Run, records: DataFrame) -> DataFrame:
    """Overwrite the daily offer table with aggregates of ``records``, partitioned by date."""
    daily_df = _build_offers_daily(run, records)
    return run.table(OFFERS_DAILY).replace(daily_df, partition_by=["event_date"])


def refresh_offers_daily(
    run: Run, records: DataFrame, new_records: DataFrame
) -> DataFrame:
    """Recompute only the date partitions for which ``new_records`` contains transactions.

    ``records`` must contain all deliveries so far. Partitions are rebuilt from it rather than
    incremented, so duplicates and reruns are not double-counted. The table is created if missing.
    """
    table = run.table(OFFERS_DAILY)
    if not table.exists():
        return write_offers_daily(run, records)
    raw_time = F.col("event_time")
    transactions_df = cleaning.filter_records_by_type(
        new_records, TRANSACTION_EVENT_TYPES
    )
    (dates,) = transactions_df.agg(
        times.distinct_dates(parsing.timestamp(raw_time))
    ).first()
    if not dates:
        return table.read()
    affected_df = records.filter(
        (raw_time >= min(dates)) & F.substring(raw_time, 1, 10).isin(dates)
    )
    return table.upsert(
        _build_offers_daily(run, affected_df),
        OFFER_DAY_KEY,
        partition_by=["event_date"],
    )


def describe_refresh(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add each refreshed row's previous transaction count and outcome (inserted, updated, kept)."""
    previous_count = F.col("previous_transactions")
    outcome = (
        F.when(previous_count.isNull(), merging.INSERTED)
        .when(previous_count != F.col("transactions"), merging.UPDATED)
        .otherwise(merging.KEPT)
    )
    previous_df = before.select(
        *OFFER_DAY_KEY, F.col("transactions").alias("previous_transactions")
    )
    return after.join(previous_df, OFFER_DAY_KEY, "left").withColumn("outcome", outcome)


def _exclude_loaded_files(records: DataFrame, table: Table) -> DataFrame:
    if not table.exists():
        return records
    loaded_files_df = table.read().select("source_file").distinct()
    return records.join(loaded_files_df, "source_file", "left_anti").select(
        *records.columns
    )


def _append_new_events(run: Run, batch_df: DataFrame, dates: list[str]) -> DataFrame:
    """Append records not already in the event table and return its rows for ``dates``."""
    hash_key = run.require_hash_key()
    table = run.table(LOADED_EVENTS)
    date_filter = times.event_date_in(dates)
    existing_df = table.read().filter(date_filter) if table.exists() else None
    new_df = cleaning.deduplicate_deliveries(batch_df, hash_key, existing_df)
    events = cleaning.pseudonymise(cleaning.with_event_type(new_df), hash_key)
    events = events.select("*", times.event_date())
    events = cleaning.enrich_events(
        events, run.inputs.offer_catalog(), run.inputs.error_codes()
    )
    return table.append(sort_by_subscriber(events), partition_by=["event_date"]).filter(
        date_filter
    )


def _append_rejected_records(run: Run, batch_df: DataFrame) -> DataFrame:
    table = run.table(LOAD_QUARANTINE)
    rejected_df = cleaning.invalid_records(batch_df, run.require_hash_key())
    return table.append(_exclude_loaded_files(rejected_df, table).hint("rebalance"))


def _ledger_rows(counts_df: DataFrame, events: DataFrame) -> DataFrame:
    invalid_count = F.when(F.col("event_date").isNull(), F.col("count")).otherwise(0)
    read_stats_df = counts_df.groupBy("source_file").agg(
        F.sum("count").alias("rows_read"), F.sum(invalid_count).alias("rows_rejected")
    )
    added_stats_df = events.groupBy("source_file").agg(
        F.count("*").alias("rows_added"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    duplicate_count = F.col("rows_read") - F.col("rows_rejected") - F.col("rows_added")
    joined_df = read_stats_df.join(added_stats_df, "source_file", "left").fillna(
        0, ["rows_added"]
    )
    return joined_df.select(
        *read_stats_df.columns,
        "rows_added",
        duplicate_count.alias("rows_repeated"),
        "first_event",
        "last_event",
    )


def _build_offers_daily(run: Run, records: DataFrame) -> DataFrame:
    transactions_df = cleaning.filter_records_by_type(records, TRANSACTION_EVENT_TYPES)
    events = cleaning.deduplicate_events(transactions_df, ("offer", "price"))
    return offers.aggregate_daily(events, run.inputs.offer_catalog()).hint(
        "rebalance", "event_date"
    )
