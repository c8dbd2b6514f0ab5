"""Batch and streaming readers for CDR files in landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starhash.sources.inputs import RECORD_SCHEMA
from starhash.sources.storage import materialise

# Split on line feeds only; a carriage return within a line is data.
LINE_END = "\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory or glob of UTF-8 text files into ``file_name`` and ``line_text`` columns."""
    return _with_file_name(spark.read.text(path, lineSep=LINE_END))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like ``read_lines`` and add a per-file ``line_no``, at the cost of a second scan.

    Large files are still read in parallel blocks: the first scan counts the lines in each block,
    and only those counts are sorted.
    """
    block_keys = ["file_path", "file_block_start"]
    lines = spark.read.text(path, lineSep=LINE_END).select(
        *[f"_metadata.{name}" for name in ("file_name", *block_keys)],
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line_text"),
    )
    block_sizes = lines.groupBy(*block_keys).agg(
        F.count("*").alias("size"), F.max("row_id").alias("last_id")
    )
    last_line_no = F.sum("size").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = block_sizes.select(
        *block_keys, (last_line_no - F.col("last_id")).alias("shift")
    )
    line_no = (F.col("row_id") + F.col("shift")).alias("line_no")
    return lines.join(materialise(offsets), block_keys, "left").select(
        "file_name", line_no, "line_text"
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines like ``read_lines``, reading existing files first and new ones as they arrive."""
    return _with_file_name(
        _stream_reader(spark, files_per_batch).text(path, lineSep=LINE_END)
    )


def stream_records(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream already parsed records from a directory of Parquet files."""
    return _stream_reader(spark, files_per_batch).schema(RECORD_SCHEMA).parquet(path)


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _with_file_name(text_df: DataFrame) -> DataFrame:
    return text_df.select("_metadata.file_name", F.col("value").alias("line_text"))
