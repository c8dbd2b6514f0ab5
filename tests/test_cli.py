"""Tests for the CLI and the settings file. All CDR lines are synthetic."""

from __future__ import annotations

import pytest

from starhash import Settings, Table
from starhash.cli import main
from starhash.functions.privacy import HASH_KEY_ENV_VAR
from tests.support import assert_same_rows, get_expected_pandas, collect_sorted_rows


@pytest.fixture
def folders(spark, empty_dir, tmp_path) -> list[str]:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    failed_attempts = [
        f"2026-07-01 10:0{minute}:00;7;555123;A;2.5;12;refused" for minute in (1, 2)
    ]
    (landing_dir / "a.cdr").write_text("\n".join([*failed_attempts, "broken"]))
    return [
        "--input",
        empty_dir,
        "--output",
        str(tmp_path / "out"),
        "--files",
        str(landing_dir),
    ]


def test_show_prints_output_of_run_from_cdr_files(folders, tmp_path, capsys):
    assert main(["run", *folders]) == 0
    assert main(["show", str(tmp_path / "out/slot_impact")]) == 0
    assert "Code non documente (12)" in capsys.readouterr().out


def test_run_from_stored_events_needs_no_raw_records_or_hash_key(
    spark, folders, tmp_path, monkeypatch
):
    assert main(["ingest", *folders]) == 0
    monkeypatch.delenv(HASH_KEY_ENV_VAR)
    path_args = [
        "--output",
        str(tmp_path / "later"),
        "--events",
        str(tmp_path / "out/clean_events"),
    ]
    assert main(["run", *folders[:2], *path_args]) == 0
    published_df = spark.read.parquet(str(tmp_path / "later/serving/kpi_daily"))
    assert collect_sorted_rows(published_df, "failures") == [(2,)]


def test_validate_reports_first_invalid_line(folders, capsys):
    assert main(["validate", *folders]) == 0
    assert "|a.cdr|3|0|0|0|1|2|2|3|" in capsys.readouterr().out.replace(" ", "")


def test_load_refresh_and_query_save_write_tables(spark, odd_dir, tmp_path):
    path_args = ["--input", odd_dir, "--output", str(tmp_path)]
    assert main(["load", *path_args]) == 0
    assert main(["refresh", *path_args, "--since", "cdr_20260730"]) == 0
    assert (
        main(["query", "top_offers", *path_args[:2], "--save", str(tmp_path / "top")])
        == 0
    )
    query_by_path = {
        "loads/ledger": "incremental_ingest",
        "loads/offers_daily": "offers_daily",
        "top": "top_offers",
    }
    for path, query_name in query_by_path.items():
        assert_same_rows(
            Table(spark, str(tmp_path / path)).read(),
            get_expected_pandas(query_name, odd_dir),
        )


def test_stream_applies_settings_and_stores_rejected_lines(
    spark, folders, tmp_path, capsys
):
    (tmp_path / "settings.toml").write_text("[clients]\nblocked_failures = 2\n")
    settings_args = ["--settings", str(tmp_path / "settings.toml")]
    assert main(["stream", "blocked_clients", *folders, *settings_args]) == 0
    stdout = capsys.readouterr().out
    assert "2026-07-01 10:02:00" in stdout and "555123" not in stdout
    rejected_df = spark.read.parquet(str(tmp_path / "out/live/blocked_clients_rejects"))
    assert collect_sorted_rows(rejected_df, "line_text") == [("broken",)]


def test_errors_print_message_and_return_nonzero_exit_code(
    folders, monkeypatch, capsys
):
    assert main(["ingest", "--strict", *folders]) == 1
    assert "rejected" in capsys.readouterr().err
    monkeypatch.delenv(HASH_KEY_ENV_VAR)
    assert main(["ingest", *folders]) == 1
    assert HASH_KEY_ENV_VAR in capsys.readouterr().err


@pytest.mark.parametrize("text", ["[ofers]\nmin_days = 3", "[offers]\nmin_dais = 3"])
def test_rejects_unknown_settings(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match="Unknown"):
        Settings.from_toml(str(tmp_path / "settings.toml"))
