"""Fully rebuild the clean event table from raw records or record files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starhash.operators import audits, cleaning, validation
from starhash.plans.run import Run
from starhash.plans.stage import CheckFailed, enforce_schema
from starhash.session import configure_partition_sizes
from starhash.sources import files
from starhash.sources.storage import HadoopPath, materialise
from starhash.sources.tables import Table
from starhash.vocabulary import EVENT_COLUMNS

CLEAN_EVENTS = "clean_events"
REJECTED_RECORDS = "quarantine/records"
REJECTED_LINES = "quarantine/lines"

EVENT_SCHEMA = """event_time timestamp, service_class string, subscriber string, offer string,
    price double, result_code int, msg string, short_code string, params string, event_type string,
    offer_name string, error_description string, event_date date"""


def clean_events(run: Run) -> DataFrame:
    """Overwrite the clean event table with the valid, deduplicated input records.

    Records with an invalid timestamp are quarantined. Nothing is published if a hash collision
    maps two subscribers to the same pseudonym.
    """
    run.require_hash_key()
    records = run.inputs.records()

    def quarantine_and_check() -> None:
        profile = materialise(audits.profile_records(records, run.require_hash_key()))
        rejected = audits.rejected_records(profile).select(*records.columns, "reason")
        run.side_by_side(
            partial(_quarantine_records, rejected),
            partial(_check_hash_collisions, profile),
        )

    def audit(_: object) -> None:
        run.once("audit", quarantine_and_check)

    def write(table: Table) -> DataFrame:
        # The audit runs concurrently with the write; as the pre-commit check, it blocks the commit.
        write_events = partial(_write_events, table=table, records=records, check=audit)
        (stored, written_count), _ = run.side_by_side(write_events, audit)
        run.report(CLEAN_EVENTS, {"written": written_count})
        return stored

    return run.write_once(CLEAN_EVENTS, write).select(*EVENT_COLUMNS)


def quarantined_records(run: Run) -> DataFrame:
    """Quarantine and return the records with an invalid timestamp, pseudonymised for review."""
    return _quarantine_records(
        cleaning.invalid_records(run.inputs.records(), run.require_hash_key()), run
    )


def ingest_files(run: Run, path: str, strict: bool = False) -> DataFrame:
    """Overwrite the clean event table with the records in a folder or glob of record files.

    Rejected lines are quarantined unmasked, so that table needs the same access controls as the
    source files. A subscriber hash collision fails the job and leaves the existing table
    unchanged. With ``strict``, so does any rejected line.
    """
    run.require_hash_key()
    configure_partition_sizes(run.spark, HadoopPath(run.spark, path).size())
    parsed_lines = validation.split_lines(files.read_lines(run.spark, path))

    def write(table: Table) -> DataFrame:
        observation = Observation()
        observed = parsed_lines.observe(observation, *validation.verdict_counts())
        quarantine = run.table(REJECTED_LINES)
        quarantine.replace(validation.rejected_lines(observed))
        line_counts = observation.get
        rejected_count = sum(line_counts[reason] for reason in validation.REJECTIONS)
        if strict and rejected_count:
            raise CheckFailed(
                f"{rejected_count} lines were rejected; see {quarantine.path}"
            )
        records = validation.well_formed_records(parsed_lines)
        _check_hash_collisions(
            audits.profile_records(records, run.require_hash_key()), run
        )
        stored, written_count = _write_events(run, table, records)
        metrics = {
            "read": line_counts["line_count"],
            "blank": line_counts[validation.BLANK],
            "rejected": rejected_count,
            "repeated": line_counts[validation.ACCEPTED] - written_count,
            "written": written_count,
        }
        run.report(CLEAN_EVENTS, metrics)
        return stored

    return run.write_once(CLEAN_EVENTS, write).select(*EVENT_COLUMNS)


def validate_lines(run: Run, lines: DataFrame) -> DataFrame:
    """Quarantine invalid lines of numbered files and count lines by file and validation status."""
    parsed_lines = validation.split_lines(lines)
    run.table(REJECTED_LINES).replace(validation.rejected_lines(parsed_lines))
    return validation.validate_files(parsed_lines)


def sort_by_subscriber(events: DataFrame) -> DataFrame:
    """Sort events within partitions before writing, so that repeated pseudonyms compress well."""
    return events.sortWithinPartitions("event_date", "subscriber", "event_time")


def _quarantine_records(rejected: DataFrame, run: Run) -> DataFrame:
    return run.write_once(
        REJECTED_RECORDS, lambda table: table.replace(rejected.hint("rebalance"))
    )


def _check_hash_collisions(intake: DataFrame, run: Run) -> None:
    counts = audits.subscriber_counts(intake).first()
    run.report("subscribers", counts.asDict())
    if counts.subscribers_before != counts.subscribers_after:
        raise CheckFailed(f"Hashing merged subscribers: {counts}")


def _write_events(
    run: Run,
    table: Table,
    records: DataFrame,
    check: Callable[[DataFrame], None] | None = None,
) -> tuple[DataFrame, int]:
    """Write the clean events and return them with their row count.

    Pseudonymisation and enrichment run after the deduplication shuffle.
    """
    events = cleaning.deduplicate_events_by_date(records)
    events = cleaning.pseudonymise(events, run.require_hash_key())
    events = cleaning.enrich_events(
        events, run.inputs.offer_catalog(), run.inputs.error_codes()
    )
    observation = Observation()
    observed = enforce_schema(events, EVENT_SCHEMA).observe(
        observation, F.count("*").alias("rows")
    )
    stored = table.replace(
        sort_by_subscriber(observed), partition_by=["event_date"], check=check
    )
    return stored, observation.get["rows"]
