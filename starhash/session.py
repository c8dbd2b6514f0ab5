"""Spark session settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# About a million compressed records.
INPUT_BYTES_PER_TASK = 32 << 20
MAX_SPLIT_BYTES = 256 << 20
MAX_TASKS = 100_000
# Bounds on records per task when deduplicating, sorting and writing full records.
MIN_TASK_RECORDS = 50_000
MAX_TASK_RECORDS = 400_000
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Record timestamps are in UTC, and joins on hot keys rely on AQE skew join handling.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for the jobs. Omit ``master`` under spark-submit."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("starhash").config(
        map=defaults | (settings or {})
    )
    return prepare((builder.master(master) if master else builder).getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the required settings to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def partitions_for(input_bytes: int) -> int:
    """Return the shuffle partition count that keeps tasks within memory for this input size.

    Capped at ``MAX_TASKS``, beyond which spilling is cheaper than tracking smaller shuffle blocks.
    """
    return min(input_bytes // INPUT_BYTES_PER_TASK + 1, MAX_TASKS)


def estimate_task_count(spark: SparkSession, records: int) -> int:
    """Estimate the task count needed to fit the full records in memory and keep the cores busy."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, records // MIN_TASK_RECORDS
    )
    return min(max(parallelism, records // MAX_TASK_RECORDS + 1), MAX_TASKS)


def round_up_to_full_waves(spark: SparkSession, tasks: int) -> int:
    """Round ``tasks`` up to a multiple of the default parallelism so the last wave uses all cores."""
    return tasks + -tasks % spark.sparkContext.defaultParallelism


def configure_compression(spark: SparkSession) -> None:
    """Use Zstandard compression for Parquet, unless the session already sets a codec.

    Event tables are mostly hexadecimal pseudonyms, which Spark's default codec cannot compress.
    """
    codec_key = "spark.sql.parquet.compression.codec"
    if spark.conf.get(codec_key, None) is None:
        spark.conf.set(codec_key, "zstd")


def configure_partition_sizes(spark: SparkSession, input_bytes: int) -> None:
    """Size partitions so that each task's records fit in memory during deduplication.

    Shuffles start with enough partitions for the input, and AQE coalesces the small ones.
    Files are read in smaller splits than the default, unless the session already sets a split size.
    """
    split_size_key = "spark.sql.files.maxPartitionBytes"
    if (
        input_bytes > INPUT_BYTES_PER_TASK
        and spark.conf.get(split_size_key, None) is None
    ):
        split_bytes = max(INPUT_BYTES_PER_TASK, input_bytes // MAX_TASKS)
        spark.conf.set(split_size_key, min(split_bytes, MAX_SPLIT_BYTES))
    if partitions_for(input_bytes) > initial_shuffle_partitions(spark):
        spark.conf.set(_INITIAL_PARTITIONS, partitions_for(input_bytes))


def initial_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial = spark.conf.get(_INITIAL_PARTITIONS, None)
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    jobs = list(jobs)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
