"""Publish the dashboard serving tables, individually or in a full pipeline run."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starhash.operators import documents, merging
from starhash.plans import exports, publishing
from starhash.plans.everything import execute_run, run_all
from starhash.plans.run import Run
from starhash.sources.storage import materialise


def publish_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per offer with its totals, trend, index and finding."""
    return publishing.publish_offers(Run.start(spark, data_dir))


def publish_offers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily offer metrics as JSON Lines for bulk loading into a search index."""
    return publishing.publish_offers_daily(Run.start(spark, data_dir))


def publish_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert both periods' alerts into the alert table, preserving operator-set statuses."""
    return publishing.publish_alerts(Run.start(spark, data_dir))


def publish_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish per-slot client impact and blocked client summaries, without subscriber IDs."""
    return publishing.publish_clients(Run.start(spark, data_dir))


def publish_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both periods' forecasts with their actual values and confidence flags."""
    return publishing.publish_forecasts(Run.start(spark, data_dir))


def publish_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish global feature importances and the explanation of each revenue forecast."""
    return publishing.publish_explanations(Run.start(spark, data_dir))


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the incident report text as a single dated document."""
    return publishing.publish_report(Run.start(spark, data_dir))


def publish_kpi_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily KPIs as a serving table."""
    return publishing.publish_kpi_daily(Run.start(spark, data_dir))


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw records to serving tables and return each table's row count."""
    return run_all(spark, data_dir)


def serving_refresh(
    spark: SparkSession, data_dir: str, first_new_delivery: str = "cdr_20260801"
) -> DataFrame:
    """Return change counts for each serving table after republishing with new deliveries.

    A first full run processes the deliveries before ``first_new_delivery``, and its alerts are
    acknowledged. A second run processes all deliveries and publishes to the same locations.
    """
    run = Run.start(spark, data_dir)
    initial_inputs = replace(run.inputs, delivered_before=first_new_delivery)
    execute_run(replace(run, inputs=initial_inputs))
    previous_keys = {
        table_spec: materialise(table_spec.table(run).read().select(*table_spec.key))
        for table_spec in (*publishing.OVERWRITTEN_TABLES, publishing.ALERTS)
    }
    publishing.acknowledge_alerts(run)
    execute_run(Run.start(spark, data_dir, run.output))

    alert_ids = previous_keys.pop(publishing.ALERTS)
    changes = {
        table_spec.path.removeprefix("serving/"): documents.replacement_counts(
            keys, table_spec.table(run).read(), table_spec.key
        )
        for table_spec, keys in previous_keys.items()
    }
    changes["alerts"] = documents.upsert_counts(
        alert_ids, publishing.ALERTS.table(run).read()
    )
    combined_df = merging.union_with_label(changes, "table_name")
    return combined_df.select(
        "table_name", *changes["offers"].columns, *changes["alerts"].columns
    )


def export_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five tables as sorted CSV files and return their numbered rows, excluding alerts."""
    exported = exports.export_tables(Run.start(spark, data_dir))
    del exported["alerts_blind"]
    numbered = {name: exports.with_row_numbers(df) for name, df in exported.items()}
    dimensions = ("event_date", "offer_code", "offer_name", "subscriber")
    metrics = ("transactions", "failures", "revenue", "performance_index")
    return merging.union_with_label(numbered, "table_name").select(
        "table_name", "row_no", *dimensions, *metrics
    )
