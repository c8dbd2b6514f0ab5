"""Data quality checks: ingestion completeness and reconciliation between tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhash.functions import exact, parsing
from starhash.functions.privacy import HashKey, pack_subscriber
from starhash.operators import cleaning, indicators, merging, offers
from starhash.vocabulary import FAILURE_EVENT

_RECORD_COUNTS = (
    "rows_read",
    "repeats_dropped",
    "invalid_times",
    "events",
    "unparsed_prices",
    "unparsed_codes",
)


def ingest_audit(records: DataFrame, hash_key: HashKey) -> DataFrame:
    """Return a single audit row that accounts for every raw record and exposes hash collisions.

    Counts are rolled up from records to subscribers to pseudonyms, so each subscriber number is
    hashed once and the distinct counts need no extra shuffle.
    """
    digested_df = cleaning.with_digest(cleaning.fill_missing(records))
    presence_flags = {
        "has_price": F.col("price") != "",
        "has_code": F.col("result_code") != "",
    }
    parsed_df = cleaning.parse_fields(digested_df.withColumns(presence_flags))
    is_valid = F.col("event_time").isNotNull()
    record_counts_df = parsed_df.groupBy(
        cleaning.DIGEST_COLUMN,
        "subscriber",
        is_valid.alias("valid"),
        (is_valid & F.col("has_price") & F.col("price").isNull()).alias("bad_price"),
        (is_valid & F.col("has_code") & F.col("result_code").isNull()).alias(
            "bad_code"
        ),
    ).count()
    per_subscriber_df = record_counts_df.groupBy("subscriber").agg(
        F.sum("count").alias("rows_read"),
        F.sum(F.col("count") - 1).alias("repeats_dropped"),
        F.count_if(~F.col("valid")).alias("invalid_times"),
        F.count_if("valid").alias("events"),
        F.count_if("bad_price").alias("unparsed_prices"),
        F.count_if("bad_code").alias("unparsed_codes"),
    )
    sum_exprs = [_total(name).alias(name) for name in _RECORD_COUNTS]
    per_pseudonym_df = (
        cleaning.pseudonymise(per_subscriber_df, hash_key)
        .groupBy("subscriber")
        .agg(*sum_exprs, F.count_if(F.col("events") > 0).alias("numbers"))
    )
    has_events = F.col("numbers") > 0
    audit_df = per_pseudonym_df.agg(
        *sum_exprs,
        _total("numbers").alias("subscribers_before"),
        F.count_if(has_events).alias("subscribers_after"),
        F.max(F.when(has_events, F.col("numbers"))).alias("max_numbers_per_pseudonym"),
        F.max(F.when(has_events, F.col("subscriber"))).alias("last_pseudonym"),
    )
    file_count = records.agg(F.count_distinct("source_file")).scalar()
    return audit_df.select(file_count.alias("file_count"), "*")


def profile_records(records: DataFrame, hash_key: HashKey) -> DataFrame:
    """Count valid records per subscriber and collect the ``rejected`` records in a single pass.

    Subscribers are pseudonymised, so the result is safe to store. ``count`` is the number of
    input records that each row represents.
    """
    payload = F.struct(*(name for name in records.columns if name != "subscriber"))
    rejected_payload = F.when(
        parsing.timestamp(F.col("event_time")).isNull(), payload
    ).alias("rejected")
    counts_df = (
        records.fillna("", ["subscriber"])
        .groupBy("subscriber", rejected_payload)
        .count()
    )
    return cleaning.pseudonymise(counts_df, hash_key)


def subscriber_counts(profile_df: DataFrame) -> DataFrame:
    """Count the distinct subscribers in valid records, before and after hashing."""
    return profile_df.filter(F.col("rejected").isNull()).agg(
        F.count("*").alias("subscribers_before"),
        F.count_distinct(pack_subscriber(F.col("subscriber"))).alias(
            "subscribers_after"
        ),
    )


def rejected_records(profile_df: DataFrame) -> DataFrame:
    """Return the records with an invalid timestamp, including duplicates."""
    rejected_df = profile_df.filter(F.col("rejected").isNotNull())
    exploded_df = rejected_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    )
    return exploded_df.select(
        "subscriber", "rejected.*", F.lit("bad_time").alias("reason")
    )


def dictionary_gaps(
    events: DataFrame,
    catalog: DataFrame,
    error_codes: DataFrame,
    cause_classes: DataFrame,
) -> DataFrame:
    """Find offers, error codes and causes that have no lookup value and fall back to a default."""
    error_code = F.when(
        F.col("event_type") == FAILURE_EVENT, F.col("result_code").cast("string")
    )
    usage_df = events.groupBy(
        F.nullif("offer", F.lit("")).alias("offer_catalog"),
        error_code.alias("error_codes"),
        F.col("error_description").alias("cause_classes"),
    ).agg(
        F.count("*").alias("events"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    lookups = {
        "offer_catalog": catalog.select("offer_code", "offer_name"),
        "error_codes": error_codes.select("error_code", "error_text"),
        "cause_classes": cause_classes.select("cause", "cause_status"),
    }
    valid_lookups = {
        name: df.dropna().toDF("missing_key", "value") for name, df in lookups.items()
    }
    join_keys = ["dictionary", "missing_key"]
    observed_keys_df = (
        usage_df.unpivot(
            ["events", "first_seen", "last_seen"], list(lookups), *join_keys
        )
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(
            F.sum("events").alias("events"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return observed_keys_df.join(
        merging.union_with_label(valid_lookups, "dictionary"), join_keys, "left_anti"
    )


def _sum_or_zero(table: DataFrame) -> DataFrame:
    """Return a derived table's row count and total successes, failures and revenue as one row."""
    return table.agg(
        F.count("*").alias("row_count"),
        _total("successes").alias("successes"),
        _total("failures").alias("failures"),
        exact.round_money(exact.exact_sum("revenue")).alias("revenue"),
    )


def event_totals(tallies: DataFrame) -> DataFrame:
    """Compute the same totals as ``_sum_or_zero`` for the events, from tallies at any grain."""
    count_columns = F.col("events").alias("row_count"), "successes", "failures"
    totals_df = indicators.roll_up(tallies, []).select(
        *count_columns, exact.revenue().alias("revenue")
    )
    return totals_df.fillna(0)


def reconcile(event_totals_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return totals for the events and each table, flagging whether the outcome counts match."""
    source_name = "clean_events"
    totals_by_table = {
        source_name: event_totals_df,
        **{name: _sum_or_zero(df) for name, df in tables.items()},
    }
    counts = F.struct("successes", "failures")
    expected_counts = F.max(F.when(F.col("table_name") == source_name, counts)).over(
        Window.partitionBy()
    )
    return merging.union_with_label(totals_by_table, "table_name").select(
        "table_name",
        *event_totals_df.columns,
        (counts == expected_counts).alias("counts_match"),
    )


def run_summary(
    profiles: DataFrame, client_impact: DataFrame, blocked_clients: DataFrame
) -> DataFrame:
    """Return a single row of key metrics: usable offers, peak client impact and blocked clients."""
    peak_df = client_impact.agg(
        F.struct(
            F.count("*").alias("failure_slots"),
            F.max("impacted_clients").alias("peak_impacted_clients"),
            F.min_by("slot", F.struct(-F.col("impacted_clients"), "slot")).alias(
                "peak_slot"
            ),
        )
    )
    usability_df = profiles.agg(*offers.usability())
    metrics = {
        "peak": peak_df.scalar(),
        "blocked_total": blocked_clients.agg(F.count("*")).scalar(),
    }
    return usability_df.withColumns(metrics).select(
        *usability_df.columns, "peak.*", "blocked_total"
    )


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
