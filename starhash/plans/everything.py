"""The end-to-end pipeline, from raw records to the serving tables."""

from __future__ import annotations

import hashlib
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhash.config import Settings
from starhash.functions.privacy import HashKey
from starhash.operators import merging
from starhash.plans import indicators, ingest, publishing
from starhash.plans.run import Run
from starhash.sources.inputs import SCHEMAS
from starhash.sources.storage import HadoopPath
from starhash.sources.tables import Table

SERVING_TABLES = {
    "offers": publishing.publish_offers,
    "alerts": publishing.publish_alerts,
    "clients": publishing.publish_clients,
    "forecasts": publishing.publish_forecasts,
    "explanations": publishing.publish_explanations,
    "report": publishing.publish_report,
    "offers_daily": publishing.publish_offers_daily,
}
COMPLETED_RUNS = "completed_runs"


def run_all(
    spark: SparkSession,
    input_folder: str,
    output_folder: str | None = None,
    key: HashKey | None = None,
    settings: Settings | None = None,
    record_files: str | None = None,
    stored_events: str | None = None,
) -> DataFrame:
    """Clean the records once, build and publish all tables, and return serving table row counts.

    Records are read from the ``cdr_records`` input or the ``record_files`` directory. If
    ``stored_events`` points to a previously loaded or ingested event table, no raw records are
    read. Independent branches run concurrently. Rerunning with the same input, key and settings
    resumes an interrupted run at its unfinished stages; after a completed run it starts a new one.
    """
    run = Run.start(spark, input_folder, output_folder, settings, key)
    return execute_run(run, record_files, stored_events)


def execute_run(
    run: Run, record_files: str | None = None, stored_events: str | None = None
) -> DataFrame:
    """Execute the ``run_all`` pipeline for a newly started run."""
    run.settings.alerts.require_threshold()
    run_id = _run_id(run, record_files, stored_events)
    run = replace(run, run_id=run_id, write_every_stage=True)
    run.share(indicators.offer_tallies.name, indicators.slot_impact.name)

    if stored_events:
        events = Table(run.spark, stored_events).read()
    elif record_files:
        events = ingest.ingest_files(run, record_files)
    else:
        events = ingest.clean_events(run)
    published_dfs = run.over(events).side_by_side(
        *SERVING_TABLES.values(), publishing.publish_kpi_daily
    )

    row_counts = [df.agg(F.count("*").alias("row_count")) for df in published_dfs]
    summary_df = merging.union_with_label(
        dict(zip(SERVING_TABLES, row_counts)), "table_name"
    )
    return run.table(COMPLETED_RUNS).replace(
        summary_df.select("table_name", "row_count")
    )


def _run_id(run: Run, record_files: str | None, stored_events: str | None) -> str:
    """Return an ID that is stable until the run completes or its input, key or settings change."""
    paths = [
        *map(run.inputs.path, SCHEMAS),
        *filter(None, (record_files, stored_events)),
    ]
    hadoop_paths = {path: HadoopPath(run.spark, path) for path in paths}
    input_stats = [
        (path, hadoop_path.size(), hadoop_path.modified())
        for path, hadoop_path in hadoop_paths.items()
    ]
    last_completed = run.table(COMPLETED_RUNS).manifest()
    key_fingerprint = None if stored_events else run.require_hash_key().fingerprint()
    signature = (
        input_stats,
        run.inputs.delivered_before,
        run.settings,
        key_fingerprint,
        last_completed,
    )
    return hashlib.sha256(repr(signature).encode()).hexdigest()[:32]
