"""Tests for line parsing, cleaning and the clean events table. All test data is synthetic."""

from __future__ import annotations

import logging
import random

import pytest
from pyspark.sql import functions as F

from starhash import Run
from starhash.functions.privacy import HASH_KEY_ENV_VAR, MissingHashKey
from starhash.operators import audits, cleaning, validation
from starhash.plans import ingest
from starhash.plans.stage import CheckFailed
from starhash.queries import catalog
from starhash.sources import files
from starhash.streaming.events import build_unique_events
from starhash.streaming.sinks import StreamOptions
from starhash.vocabulary import RAW_FIELDS
from tests.support import (
    TEST_HASH_KEY,
    assert_same_rows,
    failure,
    make_df,
    record,
    collect_sorted_rows,
    write_inputs,
)

SAMPLE_LINE = "2026-07-01 10:00:00;100;555123;A;1.0;0;success;*1#;"


def reference_split_line(line: str) -> list[str] | None:
    """Split a line into fields with a character-level state machine; return None on bad quoting."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1] += char
            state = "quoted"
        elif char == ";":
            fields.append("")
            state = "start"
        elif state == "closed":
            return None
        elif state == "start" and char == '"':
            state = "quoted"
        else:
            fields[-1] += char
            state = "plain"
    return None if state == "quoted" else fields


def test_split_lines_matches_reference_parser(spark):
    rng = random.Random(3)
    lines = [
        "".join(rng.choices('""";;;a \\é\r', k=rng.randrange(16))) for _ in range(20000)
    ]
    lines += ['"' + 'a"";' * 50000 + '"', '"a";' * 50000, '"' + '""' * 50000]
    parsed_df = validation.split_lines(
        make_df(spark, [(text,) for text in lines], "line_text string")
    )
    for row in parsed_df.collect():
        line = row.line_text.removesuffix("\r")
        fields = reference_split_line(line)
        if not line.strip(" "):
            assert row.verdict == "blank"
        elif fields is None:
            assert row.verdict == "bad_quoting"
        else:
            assert row.verdict == ("too_many_fields" if len(fields) > 9 else "bad_time")
            assert [row[name] for name in RAW_FIELDS] == (fields + [""] * 9)[:9]


@pytest.mark.parametrize("columns", [(), ("offer", "price"), RAW_FIELDS])
def test_deduplication_keeps_records_differing_in_any_raw_field(spark, columns):
    distinct_records = [record(), record("2026-07-01 10:00:01"), record(price="1.0")]
    distinct_records += [record(**{name: "7"}) for name in RAW_FIELDS[1:]]
    distinct_records += [
        record(short_code="ab", params="c"),
        record(short_code="a", params="bc"),
    ]
    duplicates = [record(source_file="later.cdr"), record(params=None)]
    events_df = cleaning.deduplicate_events(
        make_df(spark, distinct_records + duplicates), columns
    )
    assert events_df.count() == len(distinct_records)


def test_deduplication_keeps_records_with_crafted_fast_hash_collision(spark):
    padding = "x" * 24
    colliding_params = [
        f"!!!~~~~!{padding}!!!!~!~~{padding}",
        f'5#j^"SK"{padding}!!!!81>g{padding}',
    ]
    records_df = make_df(spark, [record(params=params) for params in colliding_params])
    assert cleaning.deduplicate_events(records_df, ["offer", "price"]).count() == 2
    assert cleaning.deduplicate_deliveries(records_df, TEST_HASH_KEY).count() == 2
    assert build_unique_events(records_df, RAW_FIELDS, StreamOptions()).count() == 2
    assert audits.ingest_audit(records_df, TEST_HASH_KEY).first().events == 2


def test_line_with_byte_order_mark_is_rejected_at_any_line_number(spark, tmp_path):
    lines = [
        ("a", line_no, f"\N{BYTE ORDER MARK}{SAMPLE_LINE}{line_no}")
        for line_no in range(1, 4)
    ] + [("a", 4, SAMPLE_LINE)]
    input_dir = write_inputs(tmp_path, cdr_lines=lines)
    assert catalog()["ingest_cdr_files"](spark, input_dir).count() == 1


def test_quarantine_keeps_duplicates_and_distinguishes_null_from_empty(spark, tmp_path):
    run = Run.start(
        spark, write_inputs(tmp_path, cdr_records=[record(None), *[record("")] * 2])
    )
    ingest.clean_events(run)
    quarantine_df = run.table(ingest.REJECTED_RECORDS).read()
    assert collect_sorted_rows(quarantine_df, "event_time") == [(None,), ("",), ("",)]
    assert_same_rows(
        catalog()["quarantined_records"](spark, str(tmp_path)), quarantine_df
    )


def test_offer_name_and_error_description_fallback_order(spark):
    records = [
        failure(params="listed", offer="A", result_code="12.0"),
        failure(params="null entry", offer="B", result_code="88"),
        failure(params="padded entry", offer="a", result_code="77"),
        failure(params="no code", offer="", result_code="ERR"),
        record(params="success", result_code="12"),
    ]
    offers_df = make_df(
        spark, [("A", "Alpha"), ("B", None)], "offer_code string, offer_name string"
    )
    error_code_rows = [("12", "No credit"), ("88", None), ("077", "Padded")]
    error_codes_df = make_df(
        spark, error_code_rows, "error_code string, error_text string"
    )
    events_df = cleaning.clean_events(
        make_df(spark, records), offers_df, error_codes_df, TEST_HASH_KEY
    )
    assert collect_sorted_rows(
        events_df, "params", "offer_name", "error_description"
    ) == [
        ("listed", "Alpha", "No credit"),
        ("no code", None, "refused"),
        ("null entry", "B", "Code non documente (88)"),
        ("padded entry", "a", "Code non documente (77)"),
        ("success", "Alpha", None),
    ]


def test_cleaning_is_idempotent_and_quarantines_without_leaking_pii(
    spark, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "starhash")
    phone_number = "555987654"
    records = [record(subscriber=phone_number)] * 2 + [
        record("yesterday", subscriber=phone_number)
    ]
    input_dir = write_inputs(tmp_path / "in", cdr_records=records)
    runs = [Run.start(spark, input_dir, str(tmp_path / "out")) for _ in range(2)]
    first_df, second_df = [ingest.clean_events(run) for run in runs]

    assert_same_rows(first_df, second_df)
    events_df = runs[0].table(ingest.CLEAN_EVENTS).read()
    quarantine_df = runs[0].table(ingest.REJECTED_RECORDS).read()
    assert events_df.count() == 1
    assert collect_sorted_rows(quarantine_df, "event_time", "reason") == [
        ("yesterday", "bad_time")
    ]
    assert runs[0].reports["subscribers"] == {
        "subscribers_before": 1,
        "subscribers_after": 1,
    }
    assert (
        phone_number
        not in f"{events_df.collect()}{quarantine_df.collect()}{caplog.text}"
    )


def test_pseudonym_collision_blocks_publishing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cleaning, "pseudonym", lambda *_: F.lit("same"))
    records = [record(subscriber="1"), record(subscriber="2")]
    run = Run.start(spark, write_inputs(tmp_path, cdr_records=records))
    with pytest.raises(CheckFailed, match="merged"):
        ingest.clean_events(run)
    assert not run.table(ingest.CLEAN_EVENTS).exists()


@pytest.fixture
def landing(tmp_path) -> str:
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.cdr").write_bytes(
        f'{SAMPLE_LINE}"open\n{SAMPLE_LINE}one\r\n\n{SAMPLE_LINE}x;y\nheader\n'.encode()
    )
    (landing_dir / "b.cdr").write_bytes(
        f'{SAMPLE_LINE}"one"\n{SAMPLE_LINE}t\rwo'.encode()
    )
    return str(landing_dir)


def test_file_ingestion_reconciles_line_counts(spark, empty_dir, landing):
    run = Run.start(spark, empty_dir)
    assert collect_sorted_rows(ingest.ingest_files(run, landing), "params") == [
        ("one",),
        ("t\rwo",),
    ]
    expected_metrics = {
        "read": 7,
        "blank": 1,
        "rejected": 3,
        "repeated": 1,
        "written": 2,
    }
    assert run.reports[ingest.CLEAN_EVENTS] == expected_metrics
    assert run.reports["subscribers"] == {
        "subscribers_before": 1,
        "subscribers_after": 1,
    }
    rejected = collect_sorted_rows(
        run.table(ingest.REJECTED_LINES).read(), "file_name", "reason"
    )
    assert rejected == [("a.cdr", reason) for reason in sorted(validation.REJECTIONS)]


def test_strict_ingestion_fails_before_writing_table(spark, empty_dir, landing):
    run = Run.start(spark, empty_dir)
    with pytest.raises(CheckFailed, match="3 lines"):
        ingest.ingest_files(run, landing, strict=True)
    assert not run.table(ingest.CLEAN_EVENTS).exists()


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text("".join(f"{name}{n}\n" for n in range(1, 2001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = files.read_numbered_lines(session, str(tmp_path)).collect()
    assert len(lines) == 4000
    assert all(line.line_text == f"{line.file_name}{line.line_no}" for line in lines)


def test_lookup_table_with_duplicate_key_is_rejected(spark, tmp_path):
    offers = [("A", "Alpha"), ("A", "Again")]
    input_dir = write_inputs(tmp_path, cdr_records=[record()], offer_catalog=offers)
    for name in ("dictionary_gaps", "offers_daily"):
        with pytest.raises(Exception, match="Repeated key"):
            catalog()[name](spark, input_dir).collect()


def test_lookup_table_loads_from_csv(spark, tmp_path):
    input_dir = write_inputs(tmp_path, cdr_records=[record(offer="0450")])
    (tmp_path / "offer_catalog.csv").write_text(
        'offer_code,offer_name\n0450,"Duo, ""plus"""\n'
    )
    assert collect_sorted_rows(
        catalog()["offers_daily"](spark, input_dir), "offer_name"
    ) == [('Duo, "plus"',)]


@pytest.mark.parametrize(
    "name",
    [
        *["clean_events", "ingest_cdr_files", "incremental_ingest", "blocked_clients"],
        *["stream_dedup", "stream_blocked_clients", "full_run"],
    ],
)
def test_jobs_retaining_subscribers_require_hash_key(spark, odd_dir, monkeypatch, name):
    monkeypatch.delenv(HASH_KEY_ENV_VAR)
    with pytest.raises(MissingHashKey):
        catalog()[name](spark, odd_dir)
