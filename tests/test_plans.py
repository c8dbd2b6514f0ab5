"""Tests for physical plan properties that determine how the jobs scale to large inputs."""

from __future__ import annotations

import re
import shutil

import pytest

from starhash import Run, Settings, run_all
from starhash.config import ModelSettings
from starhash.plans import ingest
from starhash.plans.indicators import slot_impact, slot_series
from starhash.queries import catalog
from starhash.vocabulary import FAILURE_EVENT_TYPES
from tests.support import (
    assert_same_rows,
    get_expected_pandas,
    get_query_plan,
    capture_parquet_scans,
    to_pandas,
)

LAZY_QUERIES = [
    *[
        "event_type_counts",
        "dictionary_gaps",
        "incident_impact",
        "kpi_outside_incidents",
    ],
    *[
        "slot_dominant_cause",
        "offer_dominant_cause",
        "reliability_flips",
        "approx_offer_reach",
    ],
    *[
        "alert_summary",
        "baseline_drop_detection",
        "stored_alert_causes",
        "offer_slot_alerts",
    ],
    *["offer_slot_series", "offer_smoothing_fit", "top_blocked_clients"],
]


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_query_scans_records_once_without_cross_joins_or_python_udfs(
    spark, odd_dir, name
):
    plan = get_query_plan(catalog()[name](spark, odd_dir))
    assert len(re.findall(r"FileScan parquet \[event_time", plan)) == 1
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_deduplication_shuffles_only_required_rows_and_columns(spark, odd_dir):
    plan = get_query_plan(
        Run.start(spark, odd_dir).events("subscriber", only=FAILURE_EVENT_TYPES)
    )
    (shuffle_keys,) = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert (
        "subscriber" in shuffle_keys
        and "params" not in shuffle_keys
        and "offer" not in shuffle_keys
    )
    assert plan.rindex("HashAggregate") > plan.index("Exchange")
    assert "PushedFilters: [Not(In(msg" in plan


@pytest.mark.parametrize("name", ["incident_impact", "stored_alert_causes"])
def test_records_outside_all_periods_are_filtered_before_shuffle(spark, odd_dir, name):
    plan = get_query_plan(catalog()[name](spark, odd_dir))
    assert (
        plan.index("LeftSemi")
        > re.search("Exchange hashpartitioning.*digest", plan).start()
    )


def test_lookup_tables_are_broadcast_only_below_threshold(spark, odd_dir):
    session = spark.newSession()
    assert "BroadcastHashJoin" in get_query_plan(
        Run.start(session, odd_dir).events("error_description")
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    assert "Broadcast" not in get_query_plan(
        Run.start(session, odd_dir).events("error_description")
    )


def test_clean_events_scan_prunes_unused_columns(spark, odd_dir):
    run = Run.start(spark, odd_dir)
    plan = get_query_plan(slot_series.rows(run.over(ingest.clean_events(run))))
    assert (
        "ReadSchema: struct<event_time:timestamp,price:double,event_type:string>"
        in plan
    )


def test_slot_series_reuses_slot_impact_without_rescanning(spark, odd_dir):
    run = Run.start(spark, odd_dir)
    run.share(slot_impact.name)
    assert "digest" not in get_query_plan(slot_series.rows(run))
    assert_same_rows(slot_series(run), get_expected_pandas("slot_series", odd_dir))


def test_full_run_scans_records_twice_and_events_three_times(spark, odd_dir):
    settings = Settings(models=ModelSettings(forest_trees=2))
    scans = capture_parquet_scans(
        spark, lambda: run_all(spark, odd_dir, settings=settings)
    )
    assert sum("params" in columns for columns in scans) == 2
    assert sum("event_type" in columns for columns in scans) == 3


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        *[
            (name, [])
            for name in ("offer_zscores", "run_summary", "kpi_reconciliation")
        ],
        ("offer_rule_priorities", ["error_codes", "cause_classes"]),
    ],
)
def test_queries_without_offer_names_do_not_require_offer_catalog(
    spark, odd_dir, tmp_path, name, tables
):
    for table in ("cdr_records", *tables):
        shutil.copy(f"{odd_dir}/{table}.parquet", tmp_path)
    assert_same_rows(
        catalog()[name](spark, str(tmp_path)), get_expected_pandas(name, odd_dir)
    )


def test_anomaly_scores_require_only_cdr_records(spark, odd_dir, tmp_path):
    shutil.copy(f"{odd_dir}/cdr_records.parquet", tmp_path)
    query = catalog()["offer_anomaly_scores"]
    assert_same_rows(query(spark, str(tmp_path)), to_pandas(query(spark, odd_dir)))
