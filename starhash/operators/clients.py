"""Client-level failure metrics. A client is any subscriber value, including the empty string.

A single reseller gateway can produce a large share of all records. To limit skew, every operator
here starts with a plain aggregation, which reduces such a client to one row per task map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.config import ClientRules
from starhash.functions import exact, privacy, times
from starhash.operators import indicators, ordering
from starhash.operators.cleaning import filter_events_by_type
from starhash.vocabulary import (
    FAILURE_EVENT,
    FAILURE_EVENT_TYPES,
    SUCCESS_EVENT,
    TRANSACTION_EVENT_TYPES,
)

BLOCKED_COLUMNS = ("subscriber", "failures", "first_attempt", "last_attempt")
PURCHASE_METRICS = ("transactions", "revenue", "success_rate")


def impact_by_slot(events: DataFrame, rules: ClientRules) -> DataFrame:
    """Count clients with any failure and clients with repeated failures per half-hour slot."""
    per_client_df = (
        filter_events_by_type(events, FAILURE_EVENT_TYPES)
        .groupBy(times.event_slot(), "subscriber")
        .count()
    )
    return per_client_df.groupBy("slot").agg(
        F.count("*").alias("impacted_clients"),
        F.count_if(F.col("count") >= rules.retry_failures).alias("retrying_clients"),
    )


def aggregate_attempts(events: DataFrame) -> DataFrame:
    """Aggregate successes, failures and first and last attempt times per client."""
    transactions_df = filter_events_by_type(events, TRANSACTION_EVENT_TYPES)
    return transactions_df.groupBy("subscriber").agg(
        F.count_if(F.col("event_type") == SUCCESS_EVENT).alias("successes"),
        F.count_if(F.col("event_type") == FAILURE_EVENT).alias("failures"),
        F.min("event_time").alias("first_attempt"),
        F.max("event_time").alias("last_attempt"),
    )


def find_blocked_clients(events: DataFrame, rules: ClientRules) -> DataFrame:
    """Return clients with at least ``rules.blocked_failures`` failures and no successful purchase."""
    is_blocked = (F.col("successes") == 0) & (
        F.col("failures") >= rules.blocked_failures
    )
    subscriber = F.col("subscriber")
    blocked_df = aggregate_attempts(
        events.withColumn("subscriber", privacy.pack_subscriber(subscriber))
    ).filter(is_blocked)
    return blocked_df.withColumn(
        "subscriber", privacy.unpack_subscriber(subscriber)
    ).select(*BLOCKED_COLUMNS)


def top_blocked(blocked_clients: DataFrame, limit: int = 5) -> DataFrame:
    return ordering.top(
        blocked_clients, [F.desc("failures"), "subscriber"], limit, "client_rank"
    )


def blocked_per_day(blocked_clients: DataFrame) -> DataFrame:
    """Count blocked clients by last attempt date, with their mean and maximum failure counts."""
    grouped_by_date = blocked_clients.groupBy(
        F.to_date("last_attempt").alias("last_attempt_date")
    )
    return grouped_by_date.agg(
        F.count("*").alias("blocked_count"), *_failure_aggregates()
    )


def summarise_blocked_clients(blocked_clients: DataFrame) -> DataFrame:
    return blocked_clients.agg(
        F.count("*").alias("blocked_total"), *_failure_aggregates()
    )


def aggregate_purchases(events: DataFrame) -> DataFrame:
    """Aggregate volume, revenue and success rate for each client with a transaction."""
    return indicators.tally_events(
        filter_events_by_type(events, TRANSACTION_EVENT_TYPES), "subscriber"
    ).select(
        "subscriber",
        "transactions",
        exact.revenue().alias("revenue"),
        exact.rounded_rate("successes", "transactions").alias("success_rate"),
    )


def rank_clients(client_purchases: DataFrame) -> DataFrame:
    """Add each client's percentile rank by revenue, volume and success rate."""
    return ordering.percentile_ranks(
        client_purchases,
        {
            "revenue_rank": "revenue",
            "volume_rank": "transactions",
            "success_rank": "success_rate",
        },
    )


def client_sketch(condition: Column | None = None) -> Column:
    """Return an aggregate building a mergeable HyperLogLog sketch of distinct subscribers.

    The sketch has about 1% error and takes at most 8 KB. Subscribers are hashed first because
    the sketch ignores empty strings.
    """
    subscriber_hash = F.xxhash64("subscriber")
    return F.hll_sketch_agg(
        subscriber_hash if condition is None else F.when(condition, subscriber_hash), 13
    )


def estimate_offer_reach(events: DataFrame) -> DataFrame:
    """Estimate distinct attempting and impacted clients per offer, by date and overall (``all``)."""
    transactions_df = filter_events_by_type(events, TRANSACTION_EVENT_TYPES).filter(
        F.col("offer") != ""
    )
    daily_df = transactions_df.groupBy(
        F.col("offer").alias("offer_code"), times.event_date()
    ).agg(
        F.count("*").alias("transactions"),
        client_sketch().alias("trying"),
        client_sketch(F.col("event_type") == FAILURE_EVENT).alias("impacted"),
    )
    spans = F.array(F.col("event_date").cast("string"), F.lit("all"))
    grouped_by_span = daily_df.withColumn("span", F.explode(spans)).groupBy(
        "offer_code", "span"
    )
    return grouped_by_span.agg(
        F.sum("transactions").alias("transactions"),
        F.hll_sketch_estimate(F.hll_union_agg("trying")).alias("trying_clients"),
        F.hll_sketch_estimate(F.hll_union_agg("impacted")).alias("impacted_clients"),
    )


def _failure_aggregates() -> list[Column]:
    mean_failures = exact.safe_divide(F.sum("failures"), F.count("*"))
    return [
        exact.round_half_even(mean_failures, 1).alias("mean_failures"),
        F.max("failures").alias("max_failures"),
    ]
