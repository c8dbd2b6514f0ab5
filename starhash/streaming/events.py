"""Record-level streams: the live log and the clean event table."""

from __future__ import annotations

from collections.abc import Collection

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhash.functions import times
from starhash.operators import cleaning, validation
from starhash.plans.run import Run
from starhash.streaming.sinks import LiveTable, StreamOptions, start_append_sink
from starhash.vocabulary import RAW_FIELDS


def build_unique_events(
    records: DataFrame, columns: Collection[str], options: StreamOptions
) -> DataFrame:
    """Convert valid records to deduplicated events, keeping the first occurrence of each.

    The state store holds a timestamp and a digest per record, never its text. The digest is an
    unkeyed hash, so the checkpoint directory needs the same access controls as the input.
    """
    typed_df = cleaning.project_for_deduplication(records, columns)
    return cleaning.with_event_type(
        _deduplicate_stream(_deduplicate_within_batches(typed_df), options)
    )


def record_log(
    run: Run, lines: DataFrame, options: StreamOptions = StreamOptions()
) -> LiveTable:
    """Append every parseable line, typed and enriched, to a log for live troubleshooting.

    The log retains duplicates, invalid timestamps and plaintext subscriber numbers, so it needs
    the same access controls as the source files. Lines with malformed quoting go to a side output.
    """
    split_df = validation.split_lines(lines)
    parseable_df = split_df.where(
        ~F.col("verdict").isin(validation.BLANK, validation.BAD_QUOTING)
    )
    typed_df = cleaning.with_event_type(
        cleaning.parse_fields(parseable_df.select(*RAW_FIELDS))
    )
    log_table = start_append_sink(
        run, "record_log", _enrich_events(run, typed_df), options
    )
    malformed_df = validation.rejected_lines(split_df, (validation.BAD_QUOTING,))
    return log_table.with_side_output(
        start_append_sink(run, "unreadable_lines", malformed_df, options)
    )


def clean_events(
    run: Run, records: DataFrame, options: StreamOptions = StreamOptions()
) -> LiveTable:
    """Append deduplicated, pseudonymised events and quarantine records with invalid timestamps.

    Pseudonyms and lookup columns would double the shuffle size, so they are added last.
    """
    hash_key = run.require_same_hash_key()
    typed_df = cleaning.compact_for_shuffle(
        cleaning.project_for_deduplication(records, RAW_FIELDS)
    )
    unique_df = cleaning.compact_for_shuffle(
        _deduplicate_stream(typed_df, options), drop_copies=False
    )
    bucket = F.pmod(
        F.hash("event_time", "subscriber", "params"), F.lit(options.files_per_date)
    )
    repartitioned_df = unique_df.repartition(F.to_date("event_time"), bucket)
    events = cleaning.pseudonymise(cleaning.with_event_type(repartitioned_df), hash_key)
    enriched_df = _enrich_events(run, events).select("*", times.event_date())
    clean_table = start_append_sink(
        run, "clean_events", enriched_df, options, partition_by=["event_date"]
    )
    rejected_df = cleaning.invalid_records(records, hash_key)
    return clean_table.with_side_output(
        start_append_sink(run, "quarantine", rejected_df, options)
    )


def _deduplicate_stream(records: DataFrame, options: StreamOptions) -> DataFrame:
    """Deduplicate across micro-batches, prefixing state keys with the half-hour slot for locality.

    Timestamps alone would scatter lookups across the state store, slowing them as it grows.
    """
    records = records.withColumn("_period", times.slot_number("event_time"))
    if options.max_lateness:
        records = records.withWatermark("event_time", options.max_lateness)
    unique_df = records.dropDuplicates(
        ["_period", "event_time", cleaning.DIGEST_COLUMN]
    )
    return unique_df.drop("_period", cleaning.DIGEST_COLUMN)


def _deduplicate_within_batches(records: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch of a task. Only the digests are sent to Python.

    Streaming deduplication has no map-side combine, so all duplicates of a hot key would
    otherwise be shuffled to the single task that holds its state.
    """

    @F.pandas_udf("boolean")
    def is_first_occurrence(digests: pd.Series) -> pd.Series:
        return ~digests.duplicated()

    return records.where(
        is_first_occurrence.asNondeterministic()(cleaning.DIGEST_COLUMN)
    )


def _enrich_events(run: Run, events: DataFrame) -> DataFrame:
    return cleaning.enrich_events(
        events, run.inputs.offer_catalog(), run.inputs.error_codes()
    )
