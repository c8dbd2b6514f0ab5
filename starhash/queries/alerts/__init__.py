"""Alerts from the random forest and previous-day baseline forecasts, and the incident report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhash.config import AlertRules, Settings
from starhash.operators import alerts, intervals
from starhash.plans import alerting as stages
from starhash.plans.run import Run
from starhash.vocabulary import FAILURE_EVENT_TYPES


def alerts_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue alerts for the known incident, with client impact and dominant cause."""
    return stages.alerts_incident(Run.start(spark, data_dir))


def alerts_blind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and failure-rate alerts after the calibration cutoff, with dominant cause."""
    return stages.alerts_blind(Run.start(spark, data_dir))


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report on the known incident to a text file and return its lines."""
    run = Run.start(spark, data_dir)
    stages.report_file(run)
    return stages.incident_report(run)


def baseline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched alerts from the previous-day baseline, which needs no trained model."""
    return stages.baseline_alerts.rows(Run.start(spark, data_dir))


def baseline_alerts_at_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``baseline_alerts`` with failure and client metrics from the forecast's target slot.

    By default, these metrics come from the slot in which the forecast was made, one slot earlier.
    """
    settings = Settings(alerts=AlertRules(describe_at="target_slot"))
    return stages.baseline_alerts.rows(Run.start(spark, data_dir, settings=settings))


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise baseline alerts per period by count, type, duration and revenue."""
    return alerts.summarise_alerts(stages.evaluate_baseline(Run.start(spark, data_dir)))


def alert_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert baseline alerts into a copy of the alert store, preserving operator-set statuses.

    ``outcome`` holds each alert's merge result relative to the original store.
    """
    run = Run.start(spark, data_dir)
    new_alerts = alerts.with_initial_status(stages.baseline_alerts(run))
    outcomes = alerts.merge(run.inputs.alert_store(), new_alerts).select(
        "alert_id", "outcome"
    )
    return stages.upsert_alerts(run, run.table("alerts"), new_alerts).join(
        outcomes, "alert_id", "left"
    )


def stored_alert_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored alert's failure counts to validate its recorded cause."""
    run = Run.start(spark, data_dir)
    inputs = run.inputs
    failures = run.events("result_code", "msg", only=FAILURE_EVENT_TYPES)
    return intervals.recompute_alert_causes(
        failures, inputs.alert_store(), inputs.error_codes()
    )


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into episodes, with their size, cause and incident log status."""
    return stages.incident_episodes(Run.start(spark, data_dir))
