"""Tests for jobs that rerun from stored tables, republish or export. All records are synthetic."""

from __future__ import annotations

import random
from datetime import timedelta

import pandas as pd
import pytest

from starhash import Run, Settings, Table
from starhash.cli import main
from starhash.config import ModelSettings
from starhash.functions.privacy import HASH_KEY_ENV_VAR
from starhash.plans import alerting, forecasting, ingest
from starhash.plans.run import run_defaults
from starhash.queries import offers, serving
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_expected_pandas,
    make_half_hour_slots,
    record,
    collect_sorted_rows,
    to_pandas,
    write_inputs,
)

SETTINGS = Settings(models=ModelSettings(forest_trees=3))
HALF_HOUR = timedelta(minutes=30)


def test_stages_and_queries_rerun_without_raw_records_or_hash_key(
    spark, odd_dir, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "out")
    ingest.clean_events(Run.start(spark, odd_dir, output_dir))
    monkeypatch.delenv(HASH_KEY_ENV_VAR)
    path_args = ["--input", str(tmp_path / "nothing"), "--output", output_dir]
    assert main(["stage", "blocked_clients", *path_args]) == 0
    assert main(["stage", "forecast_dataset", *path_args]) == 1
    query_args = [
        "--events",
        f"{output_dir}/clean_events",
        "--save",
        f"{output_dir}/kpi_daily",
    ]
    assert main(["query", "kpi_daily", *path_args[:2], *query_args]) == 0
    for name in ("blocked_clients", "kpi_daily"):
        assert_same_rows(
            Table(spark, f"{output_dir}/{name}").read(),
            get_expected_pandas(name, odd_dir),
        )


def test_lower_threshold_marks_more_offers_reliable(spark, tmp_path):
    slots = make_half_hour_slots(1200)[::6]
    lines = [
        ("a", line_no, f"{slot};1;555;0450;2.5;0;success")
        for line_no, slot in enumerate(slots, 1)
    ]
    actual = offers.rerun_from_clean(spark, write_inputs(tmp_path, cdr_lines=lines))
    assert collect_sorted_rows(actual) == [
        (100, "0450", "0450", 200, 500.0, 1.0, True, 0.0, "stable", pytest.approx(100)),
        (1000, "0450", "0450", 200, 500.0, 1.0, False, 0.0, "non_evaluable", None),
    ]


def test_ranking_handles_totals_that_overflow_decimal(spark, tmp_path):
    records = [record(slot, price="9e14") for slot in make_half_hour_slots(1200)]
    input_dir = write_inputs(
        tmp_path, cdr_records=[*records, record(offer="B", price="1e300")]
    )
    ranking_df = offers.offers_ranking(spark, input_dir)
    assert collect_sorted_rows(ranking_df, "offer_code", "revenue") == [
        ("A", 1.08e18),
        ("B", 1e300),
    ]


def test_republishing_replaces_rows_and_preserves_statuses(spark, tmp_path):
    rng = random.Random(1)
    records = [
        record(slot, price=str(rng.randint(2, 9)), source_file=f"cdr_{slot:%Y%m%d}")
        for slot in make_half_hour_slots(48 * 12, "2026-07-22 00:00:00")
    ]
    with run_defaults(SETTINGS):
        summary_df = serving.serving_refresh(
            spark, write_inputs(tmp_path, cdr_records=records)
        )
    counts_by_table = {name: tuple(counts) for name, *counts in summary_df.collect()}
    assert counts_by_table["offers_daily"] == (10, 12, 0, None, None, None)
    assert counts_by_table["forecasts"][:3] == (6 * 48 - 1, 8 * 48 - 1, 0)
    preserved_count, added_count, active_count = counts_by_table["alerts"][3:]
    assert preserved_count > 0 and active_count == added_count > 0


def test_exported_files_contain_sorted_table_rows(spark, odd_dir):
    with run_defaults(SETTINGS):
        actual = to_pandas(serving.export_result_files(spark, odd_dir))
    sort_orders = {
        "kpi_daily": {"event_date": True},
        "offers_daily": {"event_date": True, "transactions": False, "offer_code": True},
        "offer_performance_index": {"performance_index": False, "offer_code": True},
        "blocked_clients": {"failures": False, "subscriber": True},
    }
    for name, sort_order in sort_orders.items():
        expected = get_expected_pandas(name, odd_dir).round({"performance_index": 10})
        expected = expected.sort_values(
            list(sort_order), ascending=list(sort_order.values())
        )
        expected = expected.assign(row_no=range(1, len(expected) + 1)).filter(
            actual.columns
        )
        assert_same_rows(
            actual.loc[actual.table_name == name, expected.columns], expected
        )


def test_incident_episodes_match_reference_implementation(spark, odd_dir):
    run = Run.start(spark, odd_dir, settings=SETTINGS)
    actual = alerting.incident_episodes(run)
    alerts = pd.concat(
        map(to_pandas, (alerting.alerts_incident(run), alerting.alerts_blind(run)))
    )
    target_slots = to_pandas(
        forecasting.forecast_slots(run).select("slot", "target_slot")
    )
    alerts = alerts.merge(target_slots).sort_values("target_slot")
    failures = get_expected_pandas("clean_events", odd_dir).query(
        "event_type == 'transaction_failed'"
    )
    conn = connect_duckdb(odd_dir)
    incidents = conn.sql("FROM incident_log WHERE starts_at <= ends_at").df()
    status_by_cause = dict(
        conn.sql("SELECT cause, cause_status FROM cause_classes").fetchall()
    )
    expected = []
    for _, episode in alerts.groupby((alerts.target_slot.diff() != HALF_HOUR).cumsum()):
        start = episode.target_slot.min()
        end = episode.target_slot.max() + HALF_HOUR
        episode_failures = failures[
            failures.event_time.between(start, end, inclusive="left")
        ]
        cause = min(episode_failures.error_description.mode(), default=None)
        incident_count = (
            (incidents.starts_at < end) & (incidents.ends_at >= start)
        ).sum()
        metrics = (
            len(episode),
            episode.revenue_gap.sum(),
            len(episode_failures),
            episode_failures.subscriber.nunique(),
        )
        is_technical = status_by_cause.get(cause) == "technique_ponctuelle"
        expected.append((start, end, *metrics, cause, is_technical, incident_count))
    assert len(expected) > 1
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))
