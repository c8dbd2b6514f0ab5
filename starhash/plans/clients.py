"""Client-level stages. Client identifiers are pseudonymised in every output table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.operators import clients
from starhash.plans.indicators import slot_impact
from starhash.plans.run import Run
from starhash.plans.stage import stage
from starhash.vocabulary import FAILURE_EVENT_TYPES, TRANSACTION_EVENT_TYPES


def _peak_impact_aggregates() -> list[Column]:
    return [
        F.count("*").alias("slots"),
        F.max("impacted_clients").alias("peak_impacted_clients"),
    ]


@stage(
    "slot timestamp, impacted_clients bigint, retrying_clients bigint",
    figures=_peak_impact_aggregates,
)
def client_impact_slots(run: Run) -> DataFrame:
    """Count impacted and retrying clients per half-hour slot and report the peak impact."""
    if run.shares(slot_impact.name):
        return slot_impact(run).filter(F.col("failures") > 0)
    return clients.impact_by_slot(
        run.events("subscriber", only=FAILURE_EVENT_TYPES), run.settings.clients
    )


@stage(
    "subscriber string, failures bigint, first_attempt timestamp, last_attempt timestamp"
)
def blocked_clients(run: Run) -> DataFrame:
    """Find clients with repeated failures and no successful purchase."""
    events = run.events("subscriber", only=TRANSACTION_EVENT_TYPES)
    return run.protected(clients.find_blocked_clients(events, run.settings.clients))


@stage("subscriber string, transactions bigint, revenue double, success_rate double")
def client_purchases(run: Run) -> DataFrame:
    """Aggregate volume, revenue and success rate per client for ranking and anomaly scoring."""
    return run.protected(
        clients.aggregate_purchases(
            run.events("subscriber", "price", only=TRANSACTION_EVENT_TYPES)
        )
    )


def compute_impact_and_blocked(run: Run) -> list[DataFrame]:
    return run.side_by_side(client_impact_slots, blocked_clients)
