"""Command-line interface: ``python -m starhash <command>``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starhash import queries
from starhash.config import Settings
from starhash.functions.privacy import HASH_KEY_ENV_VAR
from starhash.operators import validation
from starhash.plans import deliveries, exports, ingest, rerun
from starhash.plans.everything import run_all
from starhash.plans.run import Run, run_defaults
from starhash.plans.stage import CheckFailed
from starhash.session import build_session
from starhash.sources import files
from starhash.sources.serving import read_published
from starhash.sources.tables import Table
from starhash.streaming import aggregates, events, scoring
from starhash.streaming.sinks import StreamOptions, start_append_sink

RECORD_STREAMS = {
    "clean_events": events.clean_events,
    "slot_kpi": aggregates.slot_kpi,
    "kpi_daily": aggregates.kpi_daily,
    "client_impact": aggregates.client_impact,
    "blocked_clients": aggregates.blocked_clients,
    "alerts": aggregates.slot_alerts,
    "forecasts": scoring.slot_forecasts,
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starhash").setLevel(logging.INFO)
    try:
        args.command(build_session(args.master), args).show(args.rows, truncate=False)
    except (ValueError, CheckFailed, FileNotFoundError) as error:
        print(f"starhash: {error}", file=sys.stderr)
        return 1
    return 0


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the full pipeline from raw records to serving tables, resuming an interrupted run."""
    return run_all(
        spark,
        args.input,
        args.output,
        None,
        _load_settings(args),
        args.files,
        args.events,
    )


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rerun one stage from the stored tables, for example with different settings."""
    return rerun.run_stage(_start(spark, args), args.name, _events(spark, args))


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the main result tables as sorted CSV files."""
    with run_defaults(_load_settings(args), _events(spark, args)):
        return exports.export_tables(_start(spark, args))["kpi_daily"]


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Overwrite the clean event table from a directory of record files."""
    events_df = ingest.ingest_files(_start(spark, args), args.files, args.strict)
    return events_df.groupBy("event_type").count()


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count validation errors per record file and quarantine invalid lines with line numbers."""
    return ingest.validate_lines(
        _start(spark, args), files.read_numbered_lines(spark, args.files)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge deliveries that have not been loaded yet into the event table."""
    run = _start(spark, args)
    return deliveries.load_deliveries(run, run.inputs.records())


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the daily offer table for the dates affected by new deliveries."""
    run = _start(spark, args)
    records = run.inputs.records()
    new_records = records.filter(records["source_file"] >= args.since)
    return deliveries.refresh_offers_daily(run, records, new_records)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Stream a directory of record files into one live table."""
    run = _start(spark, args)
    options = StreamOptions(args.interval, args.max_lateness)
    lines = files.stream_lines(spark, args.files, args.files_per_batch)
    if args.table == "record_log":
        return (
            events.record_log(run, lines, options).wait().groupBy("event_type").count()
        )
    split_df = validation.split_lines(lines)
    live_table = RECORD_STREAMS[args.table](
        run, validation.well_formed_records(split_df), options
    )
    rejected_df = validation.rejected_lines(split_df)
    return live_table.with_side_output(
        start_append_sink(run, f"{args.table}_rejects", rejected_df, options)
    ).wait()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined query against the input tables or stored events."""
    with run_defaults(_load_settings(args), _events(spark, args)):
        result_df = queries.catalog()[args.name](spark, args.input)
    return Table(spark, args.save).replace(result_df) if args.save else result_df


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Print the current rows of an output table."""
    published_df = read_published(spark, args.path)
    return Table(spark, args.path).read() if published_df is None else published_df


def _events(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return Table(spark, args.events).read() if args.events else None


def _load_settings(args: argparse.Namespace) -> Settings:
    return Settings.from_toml(args.settings) if args.settings else Settings()


def _start(spark: SparkSession, args: argparse.Namespace) -> Run:
    return Run.start(spark, args.input, args.output, _load_settings(args))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starhash",
        epilog=f"Jobs that handle subscribers read their key from {HASH_KEY_ENV_VAR}.",
    )
    settings_help = "TOML file with thresholds and periods"
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, writes_output: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="result rows to print"
        )
        if writes_output:
            subparser.add_argument(
                "--input", required=True, help="folder of input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="folder for the written tables"
            )
            subparser.add_argument("--settings", help=settings_help)
        return subparser

    files_help = "folder of record files"
    run_parser = add_command("run", _run_pipeline)
    run_parser.add_argument("--files", help=f"{files_help}, instead of cdr_records")
    add_command("validate", _validate).add_argument(
        "--files", required=True, help=files_help
    )
    add_command("load", _load)
    add_command("refresh", _refresh).add_argument(
        "--since", required=True, help="first new source_file"
    )

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument("--files", required=True, help=files_help)
    ingest_parser.add_argument(
        "--strict", action="store_true", help="fail on any rejected line"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("table", choices=["record_log", *RECORD_STREAMS])
    stream_parser.add_argument("--files", required=True, help=files_help)
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--interval", help="such as '1 minute'; without it, drain and stop"
    )
    stream_parser.add_argument(
        "--max-lateness", help="such as '7 days'; without it, no limit"
    )

    query_parser = add_command("query", _query, writes_output=False)
    query_parser.add_argument("name", choices=sorted(queries.catalog()), metavar="name")
    query_parser.add_argument("--input", required=True, help="folder of input tables")
    query_parser.add_argument("--save", help="table to replace with the answer")
    query_parser.add_argument("--settings", help=settings_help)

    stage_parser = add_command("stage", _run_stage)
    stage_parser.add_argument("name", choices=sorted(rerun.STAGES), metavar="name")
    for subparser in (
        run_parser,
        stage_parser,
        query_parser,
        add_command("export", _export),
    ):
        subparser.add_argument("--events", help="event table that load or ingest wrote")
    add_command("show", _show, writes_output=False).add_argument("path")
    return parser
