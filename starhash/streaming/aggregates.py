"""Streaming KPIs, client lists and alerts.

Each is a streaming aggregation in update mode: a micro-batch updates only the slots, dates or
clients that its records belong to, no matter how late those records arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhash.functions import times
from starhash.operators import alerts, cleaning, clients, forecasts, indicators
from starhash.plans.forecasting import forecast_dataset
from starhash.plans.run import Run
from starhash.sources.tables import DELETED_COLUMN
from starhash.streaming.events import build_unique_events
from starhash.streaming.sinks import LiveTable, StreamOptions, start_upsert_sink
from starhash.vocabulary import FAILURE_EVENT_TYPES, TRANSACTION_EVENT_TYPES


def slot_kpi(
    run: Run, records: DataFrame, options: StreamOptions = StreamOptions()
) -> LiveTable:
    """Maintain traffic, failure and revenue metrics per half-hour slot."""
    return start_upsert_sink(
        run, "slot_kpi", _aggregate_slot_metrics(records, options), ["slot"], options
    )


def kpi_daily(
    run: Run, records: DataFrame, options: StreamOptions = StreamOptions()
) -> LiveTable:
    """Maintain the daily KPIs, including an exact count of distinct offers.

    The stream aggregates by date and offer, so no state row grows with the number of offers. These
    partial aggregates are stored in a table, from which each micro-batch rolls up its changed dates.
    """
    offer_totals = run.table("live/offer_tallies")

    def upsert_and_load_dates(changes: DataFrame) -> DataFrame:
        current_df = offer_totals.upsert(changes, ["event_date", "offer"])
        (dates,) = (
            offer_totals.last_changes().agg(times.distinct_dates("event_date")).first()
        )
        return current_df.filter(times.event_date_in(dates))

    events = build_unique_events(records, ("offer", "price"), options)
    updates = indicators.tally_events(events, times.event_date(), "offer")
    return start_upsert_sink(
        run,
        "kpi_daily",
        updates,
        ["event_date"],
        options,
        indicators.daily_figures,
        upsert_and_load_dates,
    )


def client_impact(
    run: Run, records: DataFrame, options: StreamOptions = StreamOptions()
) -> LiveTable:
    """Maintain an approximate distinct count of clients with failures per half-hour slot.

    Duplicates affect neither the HyperLogLog sketch nor the min and max timestamps, so this stream
    needs no deduplication. Its state is one small sketch per slot.
    """
    failures = cleaning.filter_records_by_type(records, FAILURE_EVENT_TYPES)
    by_slot = cleaning.project_for_deduplication(failures, ["subscriber"]).groupBy(
        times.event_slot()
    )
    updates = by_slot.agg(
        F.hll_sketch_estimate(clients.client_sketch()).alias("impacted_clients"),
        F.min("event_time").alias("first_failure"),
        F.max("event_time").alias("last_failure"),
    )
    return start_upsert_sink(run, "client_impact", updates, ["slot"], options)


def blocked_clients(
    run: Run, records: DataFrame, options: StreamOptions = StreamOptions()
) -> LiveTable:
    """Maintain the clients at or above the failure threshold; a success removes one permanently."""
    transactions = cleaning.filter_records_by_type(records, TRANSACTION_EVENT_TYPES)
    events = build_unique_events(transactions, ["subscriber"], options)
    events = cleaning.pseudonymise(events, run.require_same_hash_key())
    meets_threshold = F.col("failures") >= run.settings.clients.blocked_failures
    is_deleted = (F.col("successes") > 0).alias(DELETED_COLUMN)
    updates = (
        clients.aggregate_attempts(events)
        .filter(meets_threshold)
        .select(*clients.BLOCKED_COLUMNS, is_deleted)
    )
    return start_upsert_sink(run, "blocked_clients", updates, ["subscriber"], options)


def slot_alerts(
    run: Run, records: DataFrame, options: StreamOptions = StreamOptions()
) -> LiveTable:
    """Maintain alerts for slots after the calibration cutoff, using a stored typical-day baseline.

    An incomplete slot initially looks like a revenue drop; its alert is retracted as soon as later
    records clear the condition. The baseline is computed only on the first start.
    """
    rules = run.settings.alerts
    rules.require_threshold()
    baseline_table = run.table("typical_day")
    if not baseline_table.exists():
        baseline_table.replace(forecasts.typical_day(forecast_dataset.rows(run)))
    typical_day = baseline_table.read()

    def evaluate_alerts(slots: DataFrame) -> DataFrame:
        evaluated_df = alerts.evaluate_against_typical_day(slots, typical_day, rules)
        return evaluated_df.withColumn(DELETED_COLUMN, ~alerts.is_alert())

    cutoff = times.timestamp_literal(run.settings.periods.calibration_end)
    recent_records = records.filter(F.col("event_time") > cutoff.cast("string"))
    updates = _aggregate_slot_metrics(recent_records, options).filter(
        F.col("slot") > cutoff
    )
    return start_upsert_sink(run, "alerts", updates, ["slot"], options, evaluate_alerts)


def _aggregate_slot_metrics(records: DataFrame, options: StreamOptions) -> DataFrame:
    slot_totals = indicators.slot_tallies(
        build_unique_events(records, ["price"], options)
    )
    return indicators.with_slot_metrics(slot_totals).select(
        "slot", *indicators.SLOT_METRICS
    )
