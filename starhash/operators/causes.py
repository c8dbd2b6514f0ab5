"""Aggregate purchase failures by cause, as given by ``error_description``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.config import ClientRules
from starhash.functions import exact, privacy, times
from starhash.operators import indicators, ordering
from starhash.operators.cleaning import filter_events_by_type
from starhash.vocabulary import (
    FAILURE_EVENT,
    FAILURE_EVENT_TYPES,
    TECHNICAL_CAUSE,
    TRANSACTION_EVENT_TYPES,
    UNVERIFIED_CAUSE,
    UNLISTED_CAUSE_MESSAGE,
)


def count_causes(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``failures`` by ``keys`` and ``cause``. Non-failure events yield a null-cause row."""
    cause = F.col("error_description")
    return events.groupBy(*keys, cause.alias("cause")).agg(
        F.count(cause).alias("failures")
    )


def dominant_cause(
    counts_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return total ``failures`` and the most frequent cause, with its count and share, per group.

    Ties are broken by cause in code point order. Uses an aggregation rather than a window, so
    all rows of a group need not be shuffled to a single task.
    """
    totals_df = counts_df.groupBy(*keys).agg(
        F.sum("failures").alias("failures"),
        _most_frequent_by_failures("cause").alias("leader"),
        *extra_aggs,
    )
    return _unpack_dominant_cause(totals_df)


def with_cause_status(
    df: DataFrame, cause_classes: DataFrame, cause_column: str = "cause"
) -> DataFrame:
    """Look up ``cause_status``, defaulting to ``UNVERIFIED_CAUSE``."""
    status_lookup_df = cause_classes.select(
        F.col("cause").alias(cause_column), "cause_status"
    )
    status = F.coalesce("cause_status", F.lit(UNVERIFIED_CAUSE)).alias("cause_status")
    return df.join(status_lookup_df, cause_column, "left").select(*df.columns, status)


def top_causes(events: DataFrame, limit: int = 10) -> DataFrame:
    counts_df = count_causes(filter_events_by_type(events, FAILURE_EVENT_TYPES))
    return ordering.top(counts_df, [F.desc("failures"), "cause"], limit, "cause_rank")


def classify_causes(events: DataFrame, cause_classes: DataFrame) -> DataFrame:
    """Return each observed cause with its status and human-readable interpretation."""
    counts_df = count_causes(filter_events_by_type(events, FAILURE_EVENT_TYPES))
    lookup_df = cause_classes.fillna("", ["interpretation"])
    status = F.coalesce("cause_status", F.lit(UNVERIFIED_CAUSE))
    return counts_df.join(lookup_df, "cause", "left").select(
        "cause",
        "failures",
        status.alias("cause_status"),
        (status == TECHNICAL_CAUSE).alias("is_technical"),
        F.coalesce("interpretation", F.lit(UNLISTED_CAUSE_MESSAGE)).alias(
            "interpretation"
        ),
    )


def peak_hour_shares(events: DataFrame, cause_classes: DataFrame) -> DataFrame:
    """Compute each cause's peak-hour share of failures. Incidents spike; routine declines do not."""
    hour = times.floor_time("event_time", times.HOUR_SECONDS).alias("hour")
    hourly_df = count_causes(filter_events_by_type(events, FAILURE_EVENT_TYPES), hour)
    totals_df = hourly_df.groupBy("cause").agg(
        F.sum("failures").alias("failures"),
        _most_frequent_by_failures("hour").alias("peak"),
        F.count("*").alias("active_hours"),
    )
    peaks_df = totals_df.select(
        "cause",
        "failures",
        F.col("peak.hour").alias("peak_hour"),
        F.col("peak.failures").alias("peak_failures"),
        exact.to_percent(exact.safe_divide("peak.failures", "failures")).alias(
            "peak_share_pct"
        ),
        "active_hours",
    )
    return with_cause_status(peaks_df, cause_classes)


def dominant_causes_by_slot(events: DataFrame, cause_classes: DataFrame) -> DataFrame:
    """Return the dominant cause, its status and the technical failure count per slot with failures."""
    counts_df = count_causes(
        filter_events_by_type(events, FAILURE_EVENT_TYPES), times.event_slot()
    )
    technical_failures = F.when(
        F.col("cause_status") == TECHNICAL_CAUSE, F.col("failures")
    ).otherwise(0)
    per_slot_df = dominant_cause(
        with_cause_status(counts_df, cause_classes),
        ["slot"],
        F.sum(technical_failures).alias("technical_failures"),
    )
    return with_cause_status(per_slot_df, cause_classes, "dominant_cause").select(
        "slot",
        "failures",
        "dominant_cause",
        "cause_share_pct",
        "cause_status",
        "technical_failures",
    )


def dominant_causes_by_offer(events: DataFrame, cause_classes: DataFrame) -> DataFrame:
    """Return the dominant cause and its status for each offer with a transaction."""
    transactions_df = filter_events_by_type(events, TRANSACTION_EVENT_TYPES).filter(
        F.col("offer") != ""
    )
    return _dominant_offer_causes(
        count_causes(transactions_df, F.col("offer").alias("offer_code")), cause_classes
    )


def offer_causes_from_tallies(
    tallies: DataFrame, cause_classes: DataFrame
) -> DataFrame:
    """Compute ``dominant_causes_by_offer`` from tallies with ``offer`` and ``error_description``."""
    offer_tallies_df = tallies.filter(
        (F.col("offer") != "") & (F.col("transactions") > 0)
    )
    counts_df = offer_tallies_df.groupBy("offer", "error_description").agg(
        F.sum("failures")
    )
    return _dominant_offer_causes(
        counts_df.toDF("offer_code", "cause", "failures"), cause_classes
    )


def aggregate_impact(
    events: DataFrame, keys: Sequence[str], rules: ClientRules = ClientRules()
) -> DataFrame:
    """Compute tallies, impacted and retrying clients, and the dominant cause per group in one pass.

    Every event is aggregated by cause, and failures also by client, in the same shuffle. This
    limits skew: a hot key is spread across its clients, and a hot client is combined map-side.
    Finding the dominant cause requires a sort, so clients are counted first.
    """
    null_client = F.lit(None).cast("binary")
    client = privacy.pack_subscriber(F.col("subscriber"))
    client_keys = F.when(
        F.col("event_type") == FAILURE_EVENT, F.array(null_client, client)
    )
    is_cause_row = F.col("client").isNull()
    tallies_df = indicators.tally_events(
        events.withColumn(
            "client", F.explode(client_keys.otherwise(F.array(null_client)))
        ),
        *keys,
        "client",
        F.when(is_cause_row, F.col("error_description")).alias("cause"),
    )
    is_retrying = ~is_cause_row & (F.col("failures") >= rules.retry_failures)
    per_cause_df = tallies_df.groupBy(*keys, "cause").agg(
        *[
            F.sum(F.when(is_cause_row, F.col(name))).alias(name)
            for name in indicators.TALLY_COLUMNS
        ],
        F.count("client").alias("impacted_clients"),
        F.count_if(is_retrying).alias("retrying_clients"),
    )
    client_counts = (
        F.sum(name).alias(name) for name in ("impacted_clients", "retrying_clients")
    )
    totals_df = indicators.roll_up(
        per_cause_df,
        keys,
        *client_counts,
        _most_frequent_by_failures("cause").alias("leader"),
    )
    return _unpack_dominant_cause(totals_df)


def _dominant_offer_causes(counts_df: DataFrame, cause_classes: DataFrame) -> DataFrame:
    return with_cause_status(
        dominant_cause(counts_df, ["offer_code"]), cause_classes, "dominant_cause"
    )


def _unpack_dominant_cause(totals_df: DataFrame) -> DataFrame:
    share_pct = exact.to_percent(exact.safe_divide("leader.failures", "failures"))
    cause_columns = {
        "dominant_cause": F.col("leader.cause"),
        "cause_failures": F.coalesce("leader.failures", F.lit(0)),
        "cause_share_pct": F.coalesce(share_pct, F.lit(0.0)),
    }
    return totals_df.withColumns(cause_columns).drop("leader")


def _most_frequent_by_failures(column: str) -> Column:
    """Return an aggregate picking the non-null value with the most ``failures``, smallest on ties."""
    sort_key = F.struct((-F.col("failures")).alias("order"), column, "failures")
    return F.min(F.when(F.col(column).isNotNull(), sort_key))
