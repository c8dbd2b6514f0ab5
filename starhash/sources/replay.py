"""Replay archived input tables to backfill the jobs that read landing directories."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhash.sources import files
from starhash.sources.inputs import Inputs
from starhash.sources.storage import HadoopPath

REPLAY_BATCHES = 3
MAX_FILES_PER_BATCH = 2000
MIN_FILES = 4 * REPLAY_BATCHES
MAX_ROWS_PER_FILE = 5_000_000


def restore_line_files(inputs: Inputs, directory: str) -> None:
    """Restore the archived lines as text files in a new directory.

    Readers strip a byte-order mark (BOM) at the start of a file, so a blank line is inserted
    before any line that starts with one.
    """
    line = F.col("line_text")
    bom_safe = F.when(
        line.startswith("\N{BYTE ORDER MARK}"), F.concat(F.lit(files.LINE_END), line)
    )
    _write(inputs.lines().select(bom_safe.otherwise(line)), directory, "text")


def replay_lines(inputs: Inputs, staging_dir: str) -> DataFrame:
    """Stage the archived lines in a new directory and stream them in several micro-batches."""
    restore_line_files(inputs, staging_dir)
    return files.stream_lines(
        inputs.spark, staging_dir, _files_per_batch(inputs, staging_dir)
    )


def replay_records(inputs: Inputs, staging_dir: str) -> DataFrame:
    """Stream the archived records in several micro-batches.

    The archive is read in place, unless it has too few files. In that case it is first split
    into smaller files in ``staging_dir``.
    """
    source = inputs.path("cdr_records")
    if HadoopPath(inputs.spark, source).file_count() <= REPLAY_BATCHES:
        _write(inputs.records(), staging_dir, "parquet")
        source = staging_dir
    return files.stream_records(inputs.spark, source, _files_per_batch(inputs, source))


def _write(df: DataFrame, directory: str, file_format: str) -> None:
    """Write size-capped files without a shuffle, so a large input stays spread across tasks."""
    rows_per_file = min(MAX_ROWS_PER_FILE, math.ceil(df.count() / MIN_FILES))
    df.write.format(file_format).option("maxRecordsPerFile", rows_per_file).save(
        directory
    )


def _files_per_batch(inputs: Inputs, directory: str) -> int:
    """Return the files per micro-batch, assuming one file is Spark's ``_SUCCESS`` marker."""
    num_data_files = max(HadoopPath(inputs.spark, directory).file_count() - 1, 1)
    return min(math.ceil(num_data_files / REPLAY_BATCHES), MAX_FILES_PER_BATCH)
