"""Client failure impact, blocked clients and purchase anomalies. Client IDs are pseudonymised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhash.models import isolation
from starhash.operators import clients
from starhash.plans import clients as stages
from starhash.plans.run import Run
from starhash.vocabulary import TRANSACTION_EVENT_TYPES


def client_impact_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients with any failure and with repeated failures per half-hour slot."""
    return stages.client_impact_slots(Run.start(spark, data_dir))


def blocked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clients with repeated failures and no successful purchase."""
    return stages.blocked_clients(Run.start(spark, data_dir))


def top_blocked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five blocked clients with the most failed attempts, for customer care."""
    return clients.top_blocked(stages.blocked_clients.rows(Run.start(spark, data_dir)))


def client_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchasing client's exact percentile ranks by revenue, volume and success rate."""
    return clients.rank_clients(stages.client_purchases(Run.start(spark, data_dir)))


def client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing client with an isolation forest and flag the most anomalous."""
    run = Run.start(spark, data_dir)
    scored_df = isolation.flag_anomalies(
        stages.client_purchases(run),
        "subscriber",
        clients.PURCHASE_METRICS,
        run.settings.models,
    )
    return scored_df.drop("anomaly_margin")


def approx_offer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients with attempted and failed purchases per offer, daily and overall."""
    run = Run.start(spark, data_dir)
    return clients.estimate_offer_reach(
        run.events("offer", "subscriber", only=TRANSACTION_EVENT_TYPES)
    )
