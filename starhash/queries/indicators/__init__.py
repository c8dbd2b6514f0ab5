"""Service-wide KPIs by day, by half-hour slot and by incident."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhash.operators import audits, indicators, intervals
from starhash.plans import clients, offers
from starhash.plans import indicators as stages
from starhash.plans.run import Run


def kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic, success and failure rates, revenue and active offers."""
    return stages.kpi_daily(Run.start(spark, data_dir))


def slot_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, failures and revenue per non-empty half-hour slot, the forecasting input."""
    return stages.slot_series(Run.start(spark, data_dir))


def slot_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``slot_series`` with empty slots zero-filled so that outages are visible."""
    slot_totals = indicators.slot_tallies(Run.start(spark, data_dir).events("price"))
    return indicators.slot_series(slot_totals, fill_gaps=True)


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type: consultation, success, failure or unknown."""
    return indicators.event_type_counts(Run.start(spark, data_dir).events())


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic, failures, revenue, affected clients and dominant cause per logged incident."""
    run = Run.start(spark, data_dir)
    events = run.events("price", "subscriber", "result_code", "msg")
    return intervals.incident_impact(
        events, run.inputs.incident_log(), run.inputs.error_codes()
    )


def kpi_outside_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily KPIs for normal operation, excluding all logged incidents."""
    run = Run.start(spark, data_dir)
    return intervals.kpi_excluding_incidents(
        run.events("price"), run.inputs.incident_log()
    )


def kpi_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the derived tables' success, failure and revenue totals against the events.

    The ranking totals are expected to be lower, as they exclude transactions with no offer.
    """
    run = Run.start(spark, data_dir)
    run.share(stages.offer_tallies.name)
    derived_stages = {
        "kpi_daily": stages.kpi_daily,
        "offers_daily": offers.offer_days,
        "slot_series": stages.slot_series,
    }
    totals, *derived_dfs = run.side_by_side(
        stages.event_totals, *derived_stages.values()
    )
    tables = dict(
        zip(derived_stages, derived_dfs), offers_ranking=offers.offer_profiles.rows(run)
    )
    return audits.reconcile(totals, tables)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of usable offers, peak client impact and blocked clients."""
    source_stages = [
        offers.offer_profiles,
        clients.client_impact_slots,
        clients.blocked_clients,
    ]
    return audits.run_summary(*Run.start(spark, data_dir).side_by_side(*source_stages))
