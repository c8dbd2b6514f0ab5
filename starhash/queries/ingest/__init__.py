"""Ingestion of raw records into the clean event table, with validation and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhash.operators import audits, ordering
from starhash.plans import deliveries, ingest
from starhash.plans.run import Run
from starhash.sources import replay
from starhash.sources.storage import materialise


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, typed, pseudonymised and enriched events that all other jobs read."""
    return ingest.clean_events(Run.start(spark, data_dir))


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records quarantined for invalid timestamps, pseudonymised but otherwise unchanged."""
    return ingest.quarantined_records(Run.start(spark, data_dir))


def ingest_cdr_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Restore the archived lines as CDR files and ingest them into a clean event table."""
    run = Run.start(spark, data_dir)
    run.require_hash_key()
    landing_dir = f"{run.output}/landing"
    replay.restore_line_files(run.inputs, landing_dir)
    return ingest.ingest_files(run, landing_dir, strict)


def cdr_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines and each defect type per delivered file, and quarantine invalid lines."""
    run = Run.start(spark, data_dir)
    return ingest.validate_lines(run, run.inputs.lines())


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one audit row that reconciles raw record counts and checks for ID hash collisions."""
    run = Run.start(spark, data_dir)
    return audits.ingest_audit(run.inputs.records(), run.require_hash_key())


def dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return offers, error codes and causes found in events but missing from the lookup tables."""
    run = Run.start(spark, data_dir)
    inputs = run.inputs
    events = run.events("offer", "result_code", "error_description")
    return audits.dictionary_gaps(
        events, inputs.offer_catalog(), inputs.error_codes(), inputs.cause_classes()
    )


def incremental_ingest(spark: SparkSession, data_dir: str, loads: int = 3) -> DataFrame:
    """Backfill the event table in incremental loads, in delivery order, and return the load log."""
    run = Run.start(spark, data_dir)
    run.require_hash_key()
    records = run.inputs.records()
    source_files = materialise(records.select("source_file").distinct())
    for upper_bound in ordering.range_boundaries(source_files, "source_file", loads):
        deliveries.load_deliveries(
            run, records.filter(F.col("source_file") <= upper_bound)
        )
    return deliveries.load_deliveries(run, records)
