"""Stages that raise alerts and write the incident report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.operators import alerts, episodes, features, forecasts, report
from starhash.plans import forecasting
from starhash.plans.forecasting import forecast_dataset
from starhash.plans.indicators import slot_impact
from starhash.plans.offers import offers_ranking
from starhash.plans.run import Run
from starhash.plans.stage import stage
from starhash.sources.inputs import ALERT_FIELDS
from starhash.sources.serving import ServingTable
from starhash.sources.storage import materialise
from starhash.sources.tables import Table
from starhash.vocabulary import (
    BLIND_TEST,
    COMBINED_ALERT,
    FAILURE_EVENT_TYPES,
    KNOWN_INCIDENT,
    FAILURE_RATE_ALERT,
    REVENUE_ALERT,
)

REPORT_FILE = "report_file"


def alert_context(run: Run) -> DataFrame:
    """Return per-slot impact metrics for alerting. Fail fast if no threshold is configured."""
    run.settings.alerts.require_threshold()
    run.share(slot_impact.name)
    return slot_impact(run)


def _alert_type_counts() -> list[Column]:
    alert_types = (REVENUE_ALERT, FAILURE_RATE_ALERT, COMBINED_ALERT)
    return [
        F.count_if(F.col("alert_type") == alert_type).alias(alert_type)
        for alert_type in alert_types
    ]


@stage(
    """slot timestamp, revenue_actual double, revenue_forecast double, revenue_gap double,
    revenue_gap_pct double, failures bigint, impacted_clients bigint, retrying_clients bigint,
    dominant_cause string, cause_share_pct double"""
)
def alerts_incident(run: Run) -> DataFrame:
    """Generate revenue alerts for the known incident, enriched with client impact and cause."""
    context_df = alert_context(run)
    rules = run.settings.alerts
    incident_df = _incident_forecasts(run, forecast_dataset(run))
    alerts_df = alerts.apply_alert_rules(incident_df, rules, revenue_only=True).filter(
        alerts.is_alert()
    )
    return alerts.enrich_alerts(alerts_df, context_df, rules)


@stage(
    """slot timestamp, alert_type string, revenue_actual double, revenue_forecast double,
    revenue_gap double, revenue_gap_pct double, failure_rate_actual double,
    failure_rate_forecast double, failure_rate_gap double, failures bigint, dominant_cause string,
    cause_share_pct double""",
    figures=_alert_type_counts,
)
def alerts_blind(run: Run) -> DataFrame:
    """Generate revenue and failure-rate alerts after the cutoff and report counts by type."""
    context_df = alert_context(run)
    rules = run.settings.alerts
    blind_df = features.filter_by_period(
        forecasting.forecast_slots.rows(run), BLIND_TEST
    )
    alerts_df = alerts.apply_alert_rules(blind_df, rules).filter(alerts.is_alert())
    return alerts.enrich_alerts(alerts_df, context_df, rules)


@stage(
    """starts_at timestamp, ends_at timestamp, alerts bigint, cumulated_gap double, failures bigint,
    impacted_clients bigint, dominant_cause string, is_technical boolean, logged_incidents bigint"""
)
def incident_episodes(run: Run) -> DataFrame:
    """Group the incident and blind-test alerts into episodes by their target slots."""
    alert_context(run)
    targets_df = forecasting.forecast_slots(run).select("slot", "target_slot")
    incident_df, blind_df = run.side_by_side(alerts_incident, alerts_blind)
    alerts_df = incident_df.unionByName(blind_df, allowMissingColumns=True).join(
        targets_df, "slot"
    )
    deviations_df = alerts_df.select(F.col("target_slot").alias("slot"), "revenue_gap")
    slots_df = materialise(episodes.assign_episodes(deviations_df))
    failures_df = run.events(
        "price", "subscriber", "error_description", only=FAILURE_EVENT_TYPES
    )
    cause_classes_df = run.inputs.cause_classes()
    incident_log_df = run.inputs.incident_log()
    return episodes.describe_episodes(
        slots_df, failures_df, cause_classes_df, incident_log_df
    )


@stage(ALERT_FIELDS, figures=_alert_type_counts)
def baseline_alerts(run: Run) -> DataFrame:
    """Generate enriched incident and blind-test alerts from the previous-day baseline forecast."""
    context_df = alert_context(run)
    alerts_df = evaluate_baseline(run).filter(alerts.is_alert())
    return alerts.with_alert_id(
        alerts.enrich_alerts(alerts_df, context_df, run.settings.alerts)
    )


def evaluate_baseline(run: Run) -> DataFrame:
    """Evaluate every non-calibration slot against the previous-day baseline forecast."""
    flagged_df = features.flag_out_of_range(forecast_dataset.rows(run), ["revenue"])
    return alerts.apply_alert_rules(forecasts.baseline(flagged_df), run.settings.alerts)


def upsert_alerts(
    run: Run, table: Table | ServingTable, new_alerts: DataFrame
) -> DataFrame:
    """Upsert alerts into ``table``, seeding it from the input alert store if it does not exist."""
    existing_df = table.create_if_absent(run.inputs.alert_store())
    return table.replace(alerts.merge(existing_df, new_alerts).drop("outcome"))


@stage("line_no int, section string, slot timestamp, line_text string")
def incident_report(run: Run) -> DataFrame:
    """Build the numbered report lines for the known incident."""
    run.settings.alerts.require_threshold()
    dataset, ranking_df = run.side_by_side(forecast_dataset, offers_ranking)
    incident_df = _incident_forecasts(
        run, features.flag_out_of_range(dataset, ["revenue"])
    )
    importance_df = forecasting.series_importance(run, "revenue")
    return report.incident_report(
        incident_df, importance_df, ranking_df, run.settings.alerts
    )


def report_file(run: Run) -> DataFrame:
    """Write the report lines in order to a single UTF-8 file, then read back and return its text."""

    def write(table: ServingTable) -> DataFrame:
        lines_df = incident_report(run).coalesce(1).sortWithinPartitions("line_no")
        return table.replace(lines_df.select(F.col("line_text").alias("value")))

    report_text = F.regexp_replace("value", r"\n\z", "").alias("report_text")
    output_table = run.serving_table(REPORT_FILE, "value string", "text")
    return run.write_once(REPORT_FILE, write, output_table).select(report_text)


def _incident_forecasts(run: Run, dataset: DataFrame) -> DataFrame:
    forest = forecasting.series_forest(run, "revenue")
    return forecasting.revenue_forecasts(
        forest, features.filter_by_period(dataset, KNOWN_INCIDENT)
    )
