"""Range joins of events to periods that may overlap, nest, repeat or end before they start.

A plain range join would compare every event with every period. Periods are instead split into
time buckets, giving an equi-join on the bucket with the range checked only within it. The bucketed
periods are materialised first, so Spark decides whether to broadcast from their actual size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhash.functions import exact, times
from starhash.operators import alerts, causes, indicators
from starhash.operators.cleaning import filter_events_by_type, with_error_description
from starhash.sources.storage import materialise
from starhash.vocabulary import FAILURE_EVENT_TYPES

PERIOD_COLUMNS = ["starts_at", "ends_at"]


def join_to_periods(
    events: DataFrame, periods: DataFrame, bucket_seconds: int
) -> DataFrame:
    """Join each event to every distinct period containing it, with both bounds inclusive.

    The semi join does not change the result, but Spark pushes it below deduplication, so records
    outside all periods are never shuffled. Spark does not push it through other joins, so join
    lookup tables afterwards.
    """
    bucketed = materialise(_pieces(periods, bucket_seconds))
    condition = _range_join_condition(bucket_seconds)
    return (
        events.join(bucketed, condition, "left_semi")
        .join(bucketed, condition)
        .drop("bucket")
    )


def mark_covered(
    events: DataFrame, periods: DataFrame, bucket_seconds: int
) -> DataFrame:
    """Add a ``covered`` flag indicating whether the event falls within any period.

    Periods are first trimmed to remove overlap with earlier ones, so each event matches at most
    one and is never duplicated.
    """
    bucket_window = Window.partitionBy("bucket").orderBy(*PERIOD_COLUMNS)
    max_previous_end = F.max("ends_at").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trimmed_start = F.greatest(
        "starts_at", max_previous_end + F.expr("INTERVAL 1 MICROSECOND")
    )
    trimmed = _pieces(periods, bucket_seconds).withColumn("starts_at", trimmed_start)
    disjoint = materialise(trimmed.filter(F.col("starts_at") <= F.col("ends_at")))
    joined = events.join(disjoint, _range_join_condition(bucket_seconds), "left")
    return joined.withColumn("covered", F.col("bucket").isNotNull()).drop(
        *PERIOD_COLUMNS, "bucket"
    )


def incident_impact(
    events: DataFrame, incidents: DataFrame, error_codes: DataFrame
) -> DataFrame:
    """Compute traffic, failures, revenue, impacted clients and the dominant cause per incident."""
    incident_events = join_to_periods(events, incidents, times.DAY_SECONDS)
    impact = causes.aggregate_impact(
        with_error_description(incident_events, error_codes), PERIOD_COLUMNS
    )
    count_columns = ["events", "transactions", "failures"]
    joined = incidents.join(impact, PERIOD_COLUMNS, "left").fillna(
        0, [*count_columns, "impacted_clients"]
    )
    revenue = exact.revenue().alias("revenue")
    return joined.select(
        "incident_id",
        "incident_name",
        *count_columns,
        revenue,
        "impacted_clients",
        "dominant_cause",
    )


def kpi_excluding_incidents(events: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute daily KPIs excluding events during incidents, and count the excluded events."""
    flagged = mark_covered(events, incidents, times.DAY_SECONDS)
    masked = flagged.withColumn(
        "event_type", F.when(~F.col("covered"), F.col("event_type"))
    )
    tallies = masked.groupBy(times.event_date()).agg(
        F.count_if("covered").alias("excluded_events"), *indicators.tally_aggregates()
    )
    return tallies.select(
        "event_date",
        "excluded_events",
        (F.col("events") - F.col("excluded_events")).alias("events"),
        "transactions",
        "failures",
        exact.rounded_rate("failures", "transactions").alias("failure_rate"),
        exact.revenue().alias("revenue"),
    )


def recompute_alert_causes(
    events: DataFrame, stored_alerts: DataFrame, error_codes: DataFrame
) -> DataFrame:
    """Recompute the dominant cause over the 30 minutes starting at each alert's slot.

    The slot does not need to be aligned to a half-hour boundary.
    """
    period_end = F.timestamp_micros(
        F.unix_micros("slot") + (times.SLOT_SECONDS * 10**6 - 1)
    )
    alert_periods = stored_alerts.select(
        "alert_id",
        "slot",
        "alert_status",
        F.col("dominant_cause").alias("stored_cause"),
        F.col("slot").alias("starts_at"),
        period_end.alias("ends_at"),
    )
    alert_failures = join_to_periods(
        filter_events_by_type(events, FAILURE_EVENT_TYPES),
        alert_periods,
        times.SLOT_SECONDS,
    )
    cause_counts = causes.count_causes(
        with_error_description(alert_failures, error_codes), *PERIOD_COLUMNS
    )
    dominant_causes = causes.dominant_cause(cause_counts, PERIOD_COLUMNS)
    recomputed = alert_periods.join(dominant_causes, PERIOD_COLUMNS, "left").fillna(
        alerts.NO_CAUSE_DEFAULTS
    )
    cause_changed = (~F.col("stored_cause").eqNullSafe(F.col("dominant_cause"))).alias(
        "cause_changed"
    )
    cause_columns = ("failures", "dominant_cause", "cause_share_pct")
    return recomputed.select(
        "alert_id", "slot", "alert_status", *cause_columns, cause_changed
    )


def _pieces(periods: DataFrame, bucket_seconds: int) -> DataFrame:
    """Explode each distinct, non-empty period into one row per ``bucket`` that it overlaps."""
    first_bucket, last_bucket = (
        F.floor(F.unix_seconds(bound) / bucket_seconds) for bound in PERIOD_COLUMNS
    )
    valid_periods = (
        periods.filter(F.col("starts_at") <= F.col("ends_at"))
        .select(*PERIOD_COLUMNS)
        .distinct()
    )
    return valid_periods.withColumn(
        "bucket", F.explode(F.sequence(first_bucket, last_bucket))
    )


def _range_join_condition(bucket_seconds: int) -> Column:
    same_bucket = F.floor(F.unix_seconds("event_time") / bucket_seconds) == F.col(
        "bucket"
    )
    return same_bucket & F.col("event_time").between(
        F.col("starts_at"), F.col("ends_at")
    )
