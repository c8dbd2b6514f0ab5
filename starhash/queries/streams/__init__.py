"""Backfills: replay the archived input through a streaming job and return its final table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starhash.plans.run import Run
from starhash.session import round_up_to_full_waves, partitions_for
from starhash.sources import replay
from starhash.sources.storage import HadoopPath
from starhash.streaming import aggregates, events, scoring
from starhash.streaming.sinks import LiveTable, StreamOptions
from starhash.vocabulary import EVENT_COLUMNS

# Sizes files per date so that an archive of about a month keeps all write tasks busy.
_TYPICAL_DAY_DATES = 30


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every parseable line of the CDR files into a typed, enriched record log."""
    run = Run.start(spark, data_dir)
    lines = replay.replay_lines(run.inputs, f"{run.output}/landing")
    return events.record_log(run, lines).wait()


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean event table with streaming deduplication of redelivered records."""
    run = Run.start(spark, data_dir)
    run.require_hash_key()
    return _backfill(run, events.clean_events).select(*EVENT_COLUMNS)


def stream_slot_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate half-hourly traffic, failures and revenue, updated on each micro-batch."""
    return _backfill(Run.start(spark, data_dir), aggregates.slot_kpi)


def stream_kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily KPIs with an exact distinct offer count, updated on each micro-batch."""
    return _backfill(Run.start(spark, data_dir), aggregates.kpi_daily)


def stream_client_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an approximate count of clients with failures per half-hour slot."""
    return _backfill(Run.start(spark, data_dir), aggregates.client_impact)


def stream_blocked_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the list of blocked clients, removing each on their first successful purchase."""
    run = Run.start(spark, data_dir)
    run.require_hash_key()
    return _backfill(run, aggregates.blocked_clients)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise alerts against a typical-day baseline, retracting any that later records invalidate."""
    return _backfill(Run.start(spark, data_dir), aggregates.slot_alerts)


def live_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stream with the saved random forests, forecasting up to the next half-hour slot."""
    return _backfill(Run.start(spark, data_dir), scoring.slot_forecasts)


def _backfill(
    run: Run, job: Callable[[Run, DataFrame, StreamOptions], LiveTable]
) -> DataFrame:
    records = replay.replay_records(run.inputs, f"{run.output}/landing")
    min_partitions = partitions_for(
        HadoopPath(run.spark, run.inputs.path("cdr_records")).size()
    )
    partitions = round_up_to_full_waves(run.spark, min_partitions)
    options = StreamOptions(
        state_partitions=partitions,
        files_per_date=min_partitions // _TYPICAL_DAY_DATES + 1,
    )
    return job(run, records, options).wait()
