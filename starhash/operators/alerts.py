"""Detect half-hour slots that deviate from their forecast and enrich them with failure details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.config import AlertRules
from starhash.functions import exact, times
from starhash.operators import forecasts as forecasting
from starhash.operators import merging
from starhash.vocabulary import (
    COMBINED_ALERT,
    NO_FAILURE_MESSAGE,
    FAILURE_RATE_ALERT,
    REVENUE_ALERT,
)

NEW_ALERT_STATUS = "active"

RATE_COLUMNS = ("failure_rate_actual", "failure_rate_forecast", "failure_rate_gap")
NO_CAUSE_DEFAULTS = {
    "failures": 0,
    "dominant_cause": NO_FAILURE_MESSAGE,
    "cause_share_pct": 0.0,
}


def apply_alert_rules(
    forecasts: DataFrame, rules: AlertRules, revenue_only: bool = False
) -> DataFrame:
    """Add ``revenue_gap_pct`` and ``alert_type``, which is null for slots without an alert.

    Revenue alerts fire in both directions, but are suppressed when the forecast is so small that
    any sale would be a huge percentage deviation. Failure rate alerts fire only on increases.
    """
    above_min_forecast = F.col("revenue_forecast") > rules.min_forecast
    gap_pct = F.when(
        above_min_forecast,
        exact.to_percent(exact.safe_divide("revenue_gap", "revenue_forecast")),
    )
    is_revenue_alert = F.abs("revenue_gap_pct") >= rules.require_threshold()
    is_rate_alert = (
        F.lit(False)
        if revenue_only
        else F.col("failure_rate_gap") >= rules.failure_rate_gap
    )
    alert_type = (
        F.when(is_revenue_alert & is_rate_alert, COMBINED_ALERT)
        .when(is_revenue_alert, REVENUE_ALERT)
        .when(is_rate_alert, FAILURE_RATE_ALERT)
    )
    with_gap_df = forecasts.withColumn("revenue_gap_pct", gap_pct.otherwise(0.0))
    return with_gap_df.withColumn("alert_type", alert_type)


def is_alert() -> Column:
    return F.col("alert_type").isNotNull()


def evaluate_slots(slots: DataFrame, rules: AlertRules) -> DataFrame:
    """Compare actual ``revenue`` and ``failure_rate`` with their forecasts and apply the rules."""
    columns = {}
    for series in ("revenue", "failure_rate"):
        columns[f"{series}_actual"] = F.col(series)
        columns[f"{series}_gap"] = exact.round_half_even(
            exact.difference(series, f"{series}_forecast"), 2
        )
    return apply_alert_rules(slots.withColumns(columns), rules)


def evaluate_against_typical_day(
    slots: DataFrame, typical_day: DataFrame, rules: AlertRules
) -> DataFrame:
    """Evaluate each slot against its time-of-day baseline. Slots without one never alert."""
    keyed_df = slots.withColumn("half_hour", forecasting.half_hour_of_day())
    evaluated_df = evaluate_slots(
        keyed_df.join(typical_day, "half_hour", "left"), rules
    )
    metric_columns = (
        "revenue_actual",
        "revenue_forecast",
        "revenue_gap_pct",
        *RATE_COLUMNS,
    )
    return evaluated_df.select("slot", "alert_type", *metric_columns)


def enrich_alerts(
    alerts: DataFrame, slot_impact: DataFrame, rules: AlertRules
) -> DataFrame:
    """Add the failure count, client impact and dominant cause of each alert's slot."""
    defaults = {**NO_CAUSE_DEFAULTS, "impacted_clients": 0, "retrying_clients": 0}
    impact_df = slot_impact.select(F.col("slot").alias(rules.describe_at), *defaults)
    return alerts.join(impact_df, rules.describe_at, "left").fillna(defaults)


def with_alert_id(alerts: DataFrame) -> DataFrame:
    """Add a deterministic ``alert_id`` that is stable across runs."""
    alert_type = F.coalesce("alert_type", F.lit("None"))
    return alerts.withColumn(
        "alert_id",
        F.concat_ws("_", times.format_iso_timestamp("slot"), "period_type", alert_type),
    )


def with_initial_status(alerts: DataFrame) -> DataFrame:
    """Add the default ``alert_status``, which applies only to alerts not yet stored."""
    return alerts.withColumn("alert_status", F.lit(NEW_ALERT_STATUS))


def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert alerts by ``alert_id``, preserving existing statuses, which operations staff manage."""
    return merging.upsert(
        existing_df, updates_df, ["alert_id"], protected=["alert_status"]
    )


def summarise_alerts(evaluated_df: DataFrame) -> DataFrame:
    """Aggregate alert counts by type, alert duration and total revenue gap per period."""
    alert_type = F.col("alert_type")
    alert_count = F.count("alert_type")
    return evaluated_df.groupBy("period_type").agg(
        F.count("*").alias("slots"),
        alert_count.alias("alerts"),
        F.count_if(alert_type == REVENUE_ALERT).alias("revenue_alerts"),
        F.count_if(alert_type == FAILURE_RATE_ALERT).alias("rate_alerts"),
        F.count_if(alert_type == COMBINED_ALERT).alias("both_alerts"),
        (alert_count * times.SLOT_HOURS).alias("alert_hours"),
        cumulated_gap().alias("cumulated_gap"),
        F.sum("revenue_outside").alias("outside_slots"),
    )


def cumulated_gap() -> Column:
    """Return an aggregate that sums the signed revenue gaps of evaluated slots with an alert."""
    return exact.round_money(exact.exact_sum(F.when(is_alert(), F.col("revenue_gap"))))
