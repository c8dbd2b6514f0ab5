"""Daily and half-hourly traffic, failure and revenue KPIs.

Events are first aggregated into tallies: counts by event type and the unrounded revenue
``amount``. Tallies are additive, so they support map-side aggregation, further roll-ups and use as
streaming state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhash.functions import exact, times
from starhash.session import initial_shuffle_partitions
from starhash.vocabulary import (
    CONSULTATION_EVENT,
    FAILURE_EVENT,
    SUCCESS_EVENT,
    TRANSACTION_EVENT_TYPES,
    UNKNOWN_EVENT,
)

COUNT_COLUMNS = ("events", "consultations", "transactions", "successes", "failures")
TALLY_COLUMNS = (*COUNT_COLUMNS, "unknowns", "amount", "excess")
TALLY_FIELDS = f"""events bigint, consultations bigint, transactions bigint, successes bigint,
    failures bigint, unknowns bigint, amount {exact.AMOUNT_TYPE}, excess double"""
SLOT_METRICS = (*COUNT_COLUMNS, "failure_rate", "revenue")

_FILL_CHUNK_SLOTS = 4096


def tally_aggregates() -> list[Column]:
    """Return the aggregates that compute tallies from ``event_type`` and ``price``."""
    event_type = F.col("event_type")
    return [
        F.count("*").alias("events"),
        F.count_if(event_type == CONSULTATION_EVENT).alias("consultations"),
        F.count_if(event_type.isin(*TRANSACTION_EVENT_TYPES)).alias("transactions"),
        F.count_if(event_type == SUCCESS_EVENT).alias("successes"),
        F.count_if(event_type == FAILURE_EVENT).alias("failures"),
        F.count_if(event_type == UNKNOWN_EVENT).alias("unknowns"),
        F.sum(F.when(event_type == SUCCESS_EVENT, exact.amount("price"))).alias(
            "amount"
        ),
        F.sum(F.when(event_type == SUCCESS_EVENT, exact.excess("price"))).alias(
            "excess"
        ),
    ]


def tally_events(events: DataFrame, *keys: Column | str) -> DataFrame:
    return events.groupBy(*keys).agg(*tally_aggregates())


def roll_up(
    tallies: DataFrame, keys: Sequence[Column | str], *extra_aggregates: Column
) -> DataFrame:
    """Sum tallies to the coarser grain given by ``keys``."""
    return tallies.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in TALLY_COLUMNS], *extra_aggregates
    )


def event_type_counts(events: DataFrame) -> DataFrame:
    return events.groupBy("event_type").agg(F.count("*").alias("events"))


def kpi_daily(events: DataFrame) -> DataFrame:
    """Compute traffic, success and failure rates, revenue and active offers per date."""
    return daily_figures(tally_events(events, times.event_date(), "offer"))


def daily_figures(offer_tallies: DataFrame) -> DataFrame:
    """Compute the daily KPIs from tallies grouped by ``event_date`` and ``offer``."""
    active_offers = F.count_if(F.col("transactions") > 0).alias("distinct_offers")
    return roll_up(offer_tallies, ["event_date"], active_offers).select(
        "event_date",
        *COUNT_COLUMNS,
        "unknowns",
        exact.rounded_rate("successes", "transactions").alias("success_rate"),
        exact.rounded_rate("failures", "transactions").alias("failure_rate"),
        exact.revenue().alias("revenue"),
        "distinct_offers",
    )


def with_slot_metrics(tallies: DataFrame) -> DataFrame:
    """Add ``revenue`` and ``failure_rate``; the rate is 0, not null, without transactions."""
    failure_rate = F.coalesce(
        exact.rounded_rate("failures", "transactions"), F.lit(0.0)
    )
    return tallies.withColumns(
        {"failure_rate": failure_rate, "revenue": exact.revenue()}
    )


def slot_tallies(events: DataFrame) -> DataFrame:
    return tally_events(events, times.event_slot())


def slot_series(tallies: DataFrame, fill_gaps: bool = False) -> DataFrame:
    """Build the half-hourly series from tallies by ``slot``; ``fill_gaps`` adds the empty slots.

    There are at most 48 tallies per day regardless of event volume, so they can be numbered in a
    single partition. A gap-filled series can be much longer, so its index is derived from the
    timestamp instead.
    """
    index = F.row_number().over(Window.orderBy("slot")) - 1
    if fill_gaps:
        tallies = tallies.withColumn(
            "first_slot", F.min("slot").over(Window.partitionBy())
        )
        tallies = fill_slot_gaps(tallies, ["first_slot"]).fillna(0, list(COUNT_COLUMNS))
        index = times.slot_number("slot") - times.slot_number("first_slot")
    return with_slot_metrics(tallies).select(
        "slot",
        *[value.alias(name) for name, value in times.calendar_fields("slot").items()],
        *SLOT_METRICS,
        index.cast("long").alias("slot_index"),
    )


def fill_slot_gaps(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Insert a row of nulls for each half hour missing between a series' first and last slot.

    Each row generates the missing slots that follow it, which avoids a calendar join. Gaps are
    chunked and repartitioned before being exploded, so an outlier date does not skew one task.
    The partition count is explicit because Spark would otherwise coalesce the small partitions.
    """
    start = F.unix_seconds("slot")
    chunk_start = F.col("_chunk")
    offset = F.col("_step")
    next_start = F.lead(start).over(Window.partitionBy(*keys).orderBy("slot"))
    missing_count = F.coalesce(
        ((next_start - start) / times.SLOT_SECONDS).cast("long") - 1, F.lit(0)
    )
    chunk_starts = F.sequence(F.lit(0), F.col("_missing"), F.lit(_FILL_CHUNK_SLOTS))
    offsets = F.sequence(
        chunk_start, F.least(chunk_start + (_FILL_CHUNK_SLOTS - 1), F.col("_missing"))
    )
    value_columns = [name for name in series.columns if name not in (*keys, "slot")]
    return (
        series.withColumn("_missing", missing_count)
        .withColumn("_chunk", F.explode(chunk_starts))
        .repartition(
            initial_shuffle_partitions(series.sparkSession), *keys, "slot", "_chunk"
        )
        .withColumn("_step", F.explode(offsets))
        .select(
            *keys,
            F.timestamp_seconds(start + offset * times.SLOT_SECONDS).alias("slot"),
            *[F.when(offset == 0, F.col(name)).alias(name) for name in value_columns],
        )
    )
