"""Group consecutive alerting half-hour slots into episodes (detected incidents)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhash.functions import exact, times
from starhash.operators import causes
from starhash.vocabulary import TECHNICAL_CAUSE

EPISODE_KEY = ["starts_at", "ends_at"]


def assign_episodes(deviations: DataFrame) -> DataFrame:
    """Add the episode start and exclusive end to each deviating ``slot``.

    There are at most 48 such rows per day, so a single-partition window is acceptable.
    """
    run_id = times.slot_number("slot") - F.row_number().over(Window.orderBy("slot"))
    run_window = Window.partitionBy("run")
    end = F.timestamp_seconds(
        F.unix_seconds(F.max("slot").over(run_window)) + times.SLOT_SECONDS
    )
    with_run_id = deviations.withColumn("run", run_id)
    return with_run_id.withColumns(
        {"starts_at": F.min("slot").over(run_window), "ends_at": end}
    ).drop("run")


def describe_episodes(
    slots: DataFrame,
    failures: DataFrame,
    cause_classes: DataFrame,
    incidents: DataFrame,
) -> DataFrame:
    """Summarise the impact, cause and logged incidents of each episode from ``assign_episodes``."""
    episode_failures = failures.select("*", times.event_slot()).join(
        slots.select("slot", *EPISODE_KEY), "slot"
    )
    impact = causes.with_cause_status(
        causes.aggregate_impact(episode_failures, EPISODE_KEY),
        cause_classes,
        "dominant_cause",
    )
    totals = slots.groupBy(*EPISODE_KEY).agg(
        F.count("*").alias("alerts"),
        exact.round_money(exact.exact_sum("revenue_gap")).alias("cumulated_gap"),
    )
    joined = totals.join(impact, EPISODE_KEY, "left").join(
        _count_logged_incidents(slots, incidents), EPISODE_KEY, "left"
    )
    return joined.fillna(
        0, ["failures", "impacted_clients", "logged_incidents"]
    ).select(
        *totals.columns,
        "failures",
        "impacted_clients",
        "dominant_cause",
        F.col("cause_status").eqNullSafe(TECHNICAL_CAUSE).alias("is_technical"),
        "logged_incidents",
    )


def _count_logged_incidents(slots: DataFrame, incidents: DataFrame) -> DataFrame:
    """Count the logged incidents that overlap each episode, using the month as the join key."""
    logged_from = F.col("logged_from")
    logged_to = F.col("logged_to")
    incident_log = incidents.withColumnsRenamed(
        {"starts_at": "logged_from", "ends_at": "logged_to"}
    )
    month_bounds = F.trunc(logged_from, "month"), F.trunc(logged_to, "month")
    months = F.explode(F.sequence(*month_bounds, F.expr("INTERVAL 1 MONTH")))
    episode_months = slots.select(
        *EPISODE_KEY, F.trunc("slot", "month").alias("month")
    ).distinct()
    candidates = episode_months.join(
        incident_log.filter(logged_from <= logged_to).withColumn("month", months),
        "month",
    )
    overlapping = candidates.filter(
        (logged_from < F.col("ends_at")) & (logged_to >= F.col("starts_at"))
    )
    incident_count = F.count_distinct("incident_id").alias("logged_incidents")
    return overlapping.groupBy(*EPISODE_KEY).agg(incident_count)
