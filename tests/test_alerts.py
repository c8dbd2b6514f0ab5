"""Tests for alert thresholds, upserts and validation on publish."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starhash import Run, Settings
from starhash.config import AlertRules
from starhash.operators import alerts, merging
from starhash.plans import alerting, publishing
from starhash.sources.inputs import ALERT_SCHEMA
from tests.support import (
    assert_same_rows,
    make_df,
    record,
    collect_sorted_rows,
    write_inputs,
)

# Inputs: revenue forecast, revenue gap, failure-rate gap. Expected: gap in percent, alert type.
CASES = [
    (100.0, -27.65, 0.14, -27.6, None),
    (100.0, -27.66, -0.5, -27.7, "ca"),
    (100.0, 27.7, 0.15, 27.7, "ca_et_taux_echec"),
    (1.0, 50.0, 0.15, 0.0, "taux_echec"),
    (0.0, 50.0, 0.0, 0.0, None),
    (1.01, 1.01, None, 100.0, "ca"),
]


def test_thresholds_apply_to_rounded_gaps(spark):
    schema = "revenue_forecast double, revenue_gap double, failure_rate_gap double"
    forecasts_df = make_df(spark, [case[:3] for case in CASES], schema)
    assert set(
        collect_sorted_rows(alerts.apply_alert_rules(forecasts_df, AlertRules()))
    ) == set(CASES)


@pytest.mark.parametrize(
    "stage", [alerting.alerts_incident, alerting.alerts_blind, alerting.incident_report]
)
def test_alerting_raises_without_threshold(spark, odd_dir, tmp_path, stage):
    settings = Settings(alerts=AlertRules(revenue_gap_pct=None))
    with pytest.raises(ValueError, match="threshold"):
        stage(Run.start(spark, odd_dir, str(tmp_path), settings))
    assert not list(tmp_path.iterdir())


def test_upsert_overwrites_with_nulls_but_preserves_status(spark):
    schema = "id string, figure int, status string"
    existing_df = make_df(
        spark, [("a", 1, "resolved"), ("b", 1, None), ("c", 1, "seen")], schema
    )
    incoming_df = make_df(
        spark, [("a", None, "active"), ("b", 2, "active"), ("d", 2, "active")], schema
    )
    assert collect_sorted_rows(
        merging.upsert(existing_df, incoming_df, ["id"], ["status"])
    ) == [
        ("a", None, "resolved", "updated"),
        ("b", 2, None, "updated"),
        ("c", 1, "seen", "kept"),
        ("d", 2, "active", "inserted"),
    ]


def test_repeated_upserts_preserve_manual_status_edits(spark, odd_dir):
    run = Run.start(spark, odd_dir)
    table = run.table("alerts")
    incoming_df = alerts.with_initial_status(alerting.baseline_alerts(run))
    initial_df = alerting.upsert_alerts(run, table, incoming_df)
    assert_same_rows(alerting.upsert_alerts(run, table, incoming_df), initial_df)
    edited_df = table.replace(
        initial_df.withColumn("alert_status", F.lit("acknowledged"))
    )
    assert_same_rows(alerting.upsert_alerts(run, table, incoming_df), edited_df)


def test_alert_table_starts_empty_without_alert_store(spark, tmp_path):
    run = Run.start(spark, str(tmp_path))
    incoming_df = make_df(
        spark, [{"alert_id": "first", "alert_status": "active"}], ALERT_SCHEMA
    )
    assert collect_sorted_rows(
        alerting.upsert_alerts(run, run.table("alerts"), incoming_df)
    ) == collect_sorted_rows(incoming_df)


def test_publishing_rejects_rows_that_violate_schema(spark, empty_dir):
    rows = [
        ("a", "1", float("nan")),
        ("b", "many", 1.0),
        (None, "2", 1.0),
        ("c", None, 2.0),
    ]
    df = make_df(spark, rows, "id string, n string, x double")
    run = Run.start(spark, empty_dir)
    spec = publishing.TableSpec("served", ("id",), "id string, n int, x double")
    published_df = publishing.publish_table(run, spec, lambda: df)
    assert collect_sorted_rows(published_df) == [("a", 1, None), ("c", None, 2.0)]
    assert run.reports["served"] == {"written": 2, "refused": 2}
    rejected_df = run.table("refused/served").read()
    assert collect_sorted_rows(rejected_df, "id", "bad_columns") == [
        (None, "id"),
        ("b", "n"),
    ]


def test_daily_offer_documents_are_typed_json_lines(spark, tmp_path):
    records = [record(offer=code) for code in ("", "0450", 'é "x" ')]
    run = Run.start(
        spark, write_inputs(tmp_path / "in", cdr_records=records), str(tmp_path)
    )
    publishing.publish_offers_daily(run)
    publishing.publish_offers_daily(Run.start(spark, run.inputs.folder, run.output))
    output_dir = f"{run.output}/serving/offers_daily"
    assert spark.read.json(output_dir).count() == len(records)
    lines = b"".join(
        file.read_bytes() for file in Path(output_dir).glob("part-*")
    ).splitlines()
    documents = {
        document["offer_code"]: document for document in map(json.loads, lines)
    }
    assert set(documents) == {"", "0450", 'é "x" '}
    assert documents[""] == {
        "doc_date": "2026-07-01T00:00:00",
        "offer_code": "",
        "offer_name": None,
        "transactions": 1,
        "successes": 1,
        "failures": 0,
        "success_rate": 1.0,
        "revenue": 1.0,
    }
