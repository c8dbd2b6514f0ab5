"""Stages for the service-wide indicators and failure causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.functions import times
from starhash.operators import audits, causes, cleaning, indicators
from starhash.plans.run import Run
from starhash.plans.stage import stage
from starhash.vocabulary import FAILURE_EVENT


def _event_type_totals() -> list[Column]:
    names = ("events", "consultations", "successes", "failures", "unknowns")
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]


@stage(
    f"event_date date, offer string, result_code int, msg string, {indicators.TALLY_FIELDS}",
    reconcile=True,
)
def offer_tallies(run: Run) -> DataFrame:
    """Aggregate events by date, offer and failure type, as the base for daily and offer tables."""
    is_failure = F.col("event_type") == FAILURE_EVENT
    result_code = F.col("result_code")
    return indicators.tally_events(
        run.events("offer", "price", "result_code", "msg"),
        times.event_date(),
        "offer",
        F.when(is_failure, result_code).alias("result_code"),
        F.when(is_failure & result_code.isNull(), F.col("msg")).alias("msg"),
    )


def offer_cause_tallies(run: Run) -> DataFrame:
    """Return ``offer_tallies`` with ``error_description`` added to the rows that have failures."""
    tallies = offer_tallies(run).withColumn(
        "event_type", F.when(F.col("failures") > 0, FAILURE_EVENT)
    )
    return cleaning.with_error_description(tallies, run.inputs.error_codes())


@stage(
    f"""slot timestamp, {indicators.TALLY_FIELDS}, impacted_clients bigint,
    retrying_clients bigint, dominant_cause string, cause_share_pct double""",
    reconcile=True,
)
def slot_impact(run: Run) -> DataFrame:
    """Aggregate impact metrics per half-hour slot for alerts, the slot series and client counts."""
    events = run.events("price", "subscriber", "error_description").select(
        "*", times.event_slot()
    )
    return causes.aggregate_impact(events, ["slot"], run.settings.clients)


@stage(
    """event_date date, events bigint, consultations bigint, transactions bigint, successes bigint,
    failures bigint, unknowns bigint, success_rate double, failure_rate double, revenue double,
    distinct_offers bigint""",
    figures=_event_type_totals,
)
def kpi_daily(run: Run) -> DataFrame:
    """Compute the daily KPIs and report the total of each event type across all days."""
    if run.shares(offer_tallies.name):
        daily_tallies = indicators.roll_up(offer_tallies(run), ["event_date", "offer"])
        return indicators.daily_figures(daily_tallies)
    return indicators.kpi_daily(run.events("offer", "price"))


@stage(
    """slot timestamp, hour_of_day int, day_of_week int, is_weekend int, events bigint,
    consultations bigint, transactions bigint, successes bigint, failures bigint,
    failure_rate double, revenue double, slot_index bigint""",
    reconcile=True,
    tallies=slot_impact,
)
def slot_series(run: Run) -> DataFrame:
    """Build the half-hourly time series used for forecasting."""
    if run.shares(slot_impact.name):
        tallies = slot_impact(run)
    else:
        tallies = indicators.slot_tallies(run.events("price"))
    return indicators.slot_series(tallies, run.settings.periods.fill_gaps)


@stage("row_count bigint, successes bigint, failures bigint, revenue double")
def event_totals(run: Run) -> DataFrame:
    """Return a single row of control totals for reconciling derived tables."""
    return audits.event_totals(offer_tallies(run))
