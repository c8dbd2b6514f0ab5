"""End-to-end tests for a pipeline run that fails midway, resumes and is then rerun."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starhash import Run, Settings, Table, run_all
from starhash.config import ModelSettings
from starhash.operators import alerts, indicators, report
from starhash.plans import indicators as indicator_stages
from starhash.plans.everything import SERVING_TABLES
from starhash.plans.stage import CheckFailed, enforce_schema
from starhash.sources.serving import read_published
from starhash.vocabulary import SERIES
from tests.support import (
    TEST_HASH_KEY,
    assert_same_rows,
    connect_duckdb,
    get_expected_pandas,
    to_pandas,
)

SETTINGS = Settings(models=ModelSettings(forest_trees=10))


def count_commits(output_dir: Path) -> dict[str, int]:
    """Return the number of commits for each table or model."""
    names = [
        str(file.parents[1].relative_to(output_dir))
        for file in output_dir.rglob("_manifest.json")
    ]
    published_dirs = [
        file.parent.relative_to(output_dir)
        for file in output_dir.rglob("_published.json")
    ]
    names += [
        "/".join(path.parts[1:-1] if path.parts[0] == "history" else path.parts)
        for path in published_dirs
    ]
    return {name: names.count(name) for name in names}


@pytest.fixture(scope="module")
def history(spark, odd_dir, tmp_path_factory) -> SimpleNamespace:
    output_dir = tmp_path_factory.mktemp("output")

    def run_pipeline() -> dict[str, int]:
        return dict(
            run_all(spark, odd_dir, str(output_dir), TEST_HASH_KEY, SETTINGS).collect()
        )

    def read_table(name: str) -> pd.DataFrame:
        path = str(output_dir / name)
        return to_pandas(read_published(spark, path) or Table(spark, path).read())

    def fail_stage(*_):
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(alerts, "merge", fail_stage)
        patch.setattr(report, "incident_report", fail_stage)
        run_pipeline()
    failed_run_commits = count_commits(output_dir)
    row_counts = run_pipeline()
    resumed_run_commits = count_commits(output_dir)
    serving_tables = {name: read_table(f"serving/{name}") for name in SERVING_TABLES}
    run_pipeline()
    return SimpleNamespace(
        output=output_dir,
        read=read_table,
        stopped=failed_run_commits,
        resumed=resumed_run_commits,
        counts=row_counts,
        served=serving_tables,
    )


def test_failed_stage_blocks_only_downstream_stages(history):
    assert "serving/offers" in history.stopped and "models/revenue" in history.stopped
    assert (
        not {"report_file", "serving/report", "completed_runs"} & history.stopped.keys()
    )


def test_resume_skips_completed_stages(history):
    assert {name for name, commits in history.resumed.items() if commits > 1} == {
        "serving/alerts"
    }
    assert history.counts == {name: len(pdf) for name, pdf in history.served.items()}


def test_rerun_rewrites_all_outputs_idempotently(history):
    assert count_commits(history.output) == {
        name: n + 1 for name, n in history.resumed.items()
    }
    for name, expected in history.served.items():
        assert_same_rows(history.read(f"serving/{name}"), expected)


def test_serving_tables_match_direct_build_from_raw_records(spark, odd_dir, history):
    run = Run.start(spark, odd_dir, settings=SETTINGS)
    for name, publish in SERVING_TABLES.items():
        assert_same_rows(publish(run), history.served[name])


@pytest.mark.parametrize(
    "name", ["kpi_daily", "offers_trend", "blocked_clients", "slot_series"]
)
def test_stages_on_stored_events_match_reference_sql(history, odd_dir, name):
    assert_same_rows(history.read(name), get_expected_pandas(name, odd_dir))


def test_served_offers_join_ranking_trend_and_findings(history, odd_dir):
    served = history.served["offers"]
    trend = get_expected_pandas("offers_trend", odd_dir).filter(
        regex="offer_code|_pct|_trend"
    )
    index = get_expected_pandas("offer_performance_index", odd_dir)[
        ["offer_code", "performance_index"]
    ]
    expected = (
        get_expected_pandas("offers_ranking", odd_dir)
        .merge(trend, how="left")
        .merge(index, how="left")
    )
    assert_same_rows(served[expected.columns], expected.where(expected.notna(), None))
    assert (served.finding.isna() == served.performance_index.isna()).all()
    joined = served.merge(
        get_expected_pandas("offer_rule_priorities", odd_dir), on="offer_code"
    )
    is_escalated = (joined.is_anomaly == 1) & joined.priority_y.isin(
        ["vigilance", "neutre"]
    )
    assert (
        joined.priority_x == joined.priority_y.mask(is_escalated, "anomalie_detectee")
    ).all()


def test_alerts_are_consistent_with_served_forecasts(history, odd_dir):
    forecasts = history.served["forecasts"].merge(
        get_expected_pandas("slot_dominant_cause", odd_dir), how="left"
    )
    forecasts = forecasts.merge(
        get_expected_pandas("client_impact_slots", odd_dir), how="left"
    )
    forecasts = forecasts.fillna(
        {**alerts.NO_CAUSE_DEFAULTS, "impacted_clients": 0, "retrying_clients": 0}
    )
    gap_permille = (
        1000
        * (forecasts.revenue_gap * 100).round()
        / (forecasts.revenue_forecast * 100).round()
    )
    forecasts["revenue_gap_pct"] = (gap_permille.round() / 10).where(
        forecasts.revenue_forecast > 1, 0.0
    )
    is_revenue_alert = forecasts.revenue_gap_pct.abs() >= 27.7
    is_rate_alert = forecasts.failure_rate_gap >= 0.15
    alert_types = {1: "ca", 2: "taux_echec", 3: "ca_et_taux_echec"}
    forecasts["alert_type"] = (is_revenue_alert + 2 * is_rate_alert).map(alert_types)
    is_blind_test = forecasts.period_type == "test_aveugle"
    alert_masks = {
        "alerts_blind": is_blind_test & (is_revenue_alert | is_rate_alert),
        "alerts_incident": ~is_blind_test & is_revenue_alert,
    }
    for name, mask in alert_masks.items():
        actual = history.read(name)
        assert len(actual) > 0
        assert_same_rows(actual, forecasts.loc[mask, actual.columns])


def test_merge_preserves_stored_alerts_and_statuses(history, odd_dir):
    stored = to_pandas(connect_duckdb(odd_dir).sql("FROM alert_store").to_arrow_table())
    served = history.served["alerts"]
    new_alerts = history.read("new_alerts")
    assert len(new_alerts) == len(history.read("alerts_blind")) + len(
        history.read("alerts_incident")
    )
    assert (
        new_alerts[new_alerts.alert_type.isna()]
        .alert_id.str.endswith("_validation_retrospective_None")
        .all()
    )
    expected = dict.fromkeys(new_alerts.alert_id, "active") | dict(
        zip(stored.alert_id, stored.alert_status)
    )
    assert sorted(zip(served.alert_id, served.alert_status)) == sorted(expected.items())


def test_plain_spark_reader_sees_only_current_version(spark, history):
    for name, count in history.counts.items():
        reader = spark.read.format("json" if name == "offers_daily" else "parquet")
        assert reader.load(str(history.output / "serving" / name)).count() == count


def test_served_forecasts_and_alerts_include_confidence_columns(history, odd_dir):
    confidence = get_expected_pandas("forecast_confidence", odd_dir)
    assert_same_rows(history.served["forecasts"][confidence.columns], confidence)
    joined = history.read("new_alerts").merge(confidence, on="slot", how="left")
    assert (joined.revenue_outside_x == joined.revenue_outside_y).all()


def test_served_explanations_union_shap_importances_and_extremes(history):
    served = history.served["explanations"]
    importance = pd.concat(
        [history.read(f"shap_importance/{series}") for series in SERIES]
    )
    importance = importance[["series", "feature", "importance"]].assign(
        period_type="calibration"
    )
    extremes = history.read("shap_slot_extremes")
    expected_by_type = {
        "importance_globale": importance.assign(
            doc_id=list(importance.series + ":" + importance.feature)
        ),
        "explication_creneau": extremes.assign(
            doc_id=extremes.slot.dt.strftime("%Y-%m-%dT%H:%M:%S")
        ),
    }
    assert set(served.document_type) == set(expected_by_type)
    for document_type, expected in expected_by_type.items():
        assert_same_rows(
            served.loc[served.document_type == document_type, expected.columns],
            expected,
        )


def test_report_file_contains_lines_in_order(history):
    lines = history.read("incident_report").sort_values("line_no")
    incident_alerts = history.read("alerts_incident").sort_values("slot")
    text_by_section = dict(zip(lines.section, lines.line_text))
    assert list(text_by_section) == [
        section for section in report.SECTIONS if section in text_by_section
    ]
    assert list(lines.slot.dropna()) == list(incident_alerts.slot)
    assert f"{len(incident_alerts)} of " in text_by_section["alert_count"]
    assert (
        f" {round(incident_alerts.revenue_gap.sum())} "
        in text_by_section["cumulated_gap"]
    )
    importance = history.read("shap_importance/revenue").set_index("importance_rank")
    assert importance.feature[1] in text_by_section["main_factor"]
    assert "0450 (Twin)" in text_by_section["best_volume"]

    (file,) = (history.output / "report_file").glob("part-*")
    assert file.read_text(encoding="utf-8").splitlines() == list(lines.line_text)
    assert list(history.served["report"].report_text) == ["\n".join(lines.line_text)]


@pytest.mark.parametrize(
    ("name", "column"),
    [("offer_findings", "priority_order"), ("shap_importance", "importance_rank")],
)
def test_ranked_tables_are_sorted_within_files(history, name, column):
    files = list((history.output / name).rglob("part-*.parquet"))
    assert files and all(
        pd.read_parquet(file)[column].is_monotonic_increasing for file in files
    )


def test_enforce_schema_rejects_type_mismatch(spark):
    with pytest.raises(CheckFailed, match="declared"):
        enforce_schema(spark.range(1), "id int")


def test_table_with_missing_events_is_not_published(spark, odd_dir, monkeypatch):
    original_slot_series = indicators.slot_series
    monkeypatch.setattr(
        indicators,
        "slot_series",
        lambda *args: original_slot_series(*args).where(F.col("slot_index") > 9),
    )
    run = Run.start(spark, odd_dir)
    with pytest.raises(CheckFailed, match="slot_series"):
        indicator_stages.slot_series(run)
    assert not run.table("slot_series").exists()
