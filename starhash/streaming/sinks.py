"""Streaming sinks that append to files or upsert into a table, each with its own checkpoint."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starhash.plans.run import Run
from starhash.sources.tables import DELETED_COLUMN, Table

# RocksDB keeps state on disk, and each micro-batch uploads only its changelog to the checkpoint.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Trigger, watermark and partitioning options for a streaming query.

    ``interval``, such as "1 minute", sets a processing-time trigger; without it the query processes
    the available data and stops. Deduplication state is unbounded by default, with a 32-byte key
    per record. ``max_lateness``, such as "7 days", sets a watermark that bounds the state and drops
    later records; their count is reported, and the next batch run picks them up.
    ``state_partitions`` cannot change after a query's first start. Each micro-batch adds at most
    ``files_per_date`` files to a date partition of the event table.
    """

    interval: str | None = None
    max_lateness: str | None = None
    state_partitions: int | None = None
    files_per_date: int = 4


@dataclass(frozen=True)
class LiveTable:
    """A handle to the streaming queries that write a table, which can be read at any time."""

    queries: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]
    report: Callable[[], None]

    def with_side_output(self, side_output: LiveTable) -> LiveTable:
        return LiveTable((*self.queries, *side_output.queries), self.read, self.report)

    def wait(self) -> DataFrame:
        """Block until the queries terminate and return the table. If one fails, all are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                self.report()
        finally:
            self.stop()
            self.report()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_append_sink(
    run: Run,
    name: str,
    df: DataFrame,
    options: StreamOptions,
    partition_by: Sequence[str] = (),
) -> LiveTable:
    """Append to Parquet files under ``live/<name>`` using Spark's exactly-once file sink."""
    path = f"{run.output}/live/{name}"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    query = _start(run, name, writer, options)
    report = _make_late_record_reporter(run, name, query, options)
    return LiveTable(
        (query,), lambda: run.spark.read.schema(df.schema).parquet(path), report
    )


def start_upsert_sink(
    run: Run,
    name: str,
    updates: DataFrame,
    key: Sequence[str],
    options: StreamOptions,
    transform: Callable[[DataFrame], DataFrame] = lambda changes: changes,
    add_related_rows: Callable[[DataFrame], DataFrame] = lambda changes: changes,
) -> LiveTable:
    """Upsert the changed rows of a streaming aggregation into the table ``live/<name>``.

    ``add_related_rows`` may add unchanged rows needed to process the changes, and ``transform``
    converts the result to output rows. The rows hold totals rather than deltas, so replaying a
    micro-batch after a restart is idempotent.
    """
    table = run.table(f"live/{name}")

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(
            _drop_unmatched_deletes(transform(add_related_rows(batch_df)), table, key),
            key,
        )

    def read() -> DataFrame:
        if table.exists():
            return table.read()
        return transform(run.spark.createDataFrame([], updates.schema)).drop(
            DELETED_COLUMN
        )

    writer = updates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    query = _start(run, name, writer, options)
    return LiveTable(
        (query,), read, _make_late_record_reporter(run, name, query, options)
    )


def _drop_unmatched_deletes(
    changes: DataFrame, table: Table, key: Sequence[str]
) -> DataFrame:
    """Filter out tombstones for keys that are not in the table."""
    if DELETED_COLUMN not in changes.columns:
        return changes
    if not table.exists():
        return changes.filter(~F.col(DELETED_COLUMN))
    joined_df = changes.join(
        table.read().select(*key, F.lit(True).alias("_held")), list(key), "left"
    )
    return joined_df.filter(~F.col(DELETED_COLUMN) | F.col("_held")).select(
        *changes.columns
    )


def _make_late_record_reporter(
    run: Run, name: str, query: StreamingQuery, options: StreamOptions
) -> Callable[[], None]:
    """Return a callback that reports the rows dropped by the watermark since the query started."""
    last_batch_id, total_dropped = -1, 0

    def report() -> None:
        nonlocal last_batch_id, total_dropped
        for progress in query.recentProgress if options.max_lateness else ():
            dropped = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if dropped and progress.batchId > last_batch_id:
                last_batch_id, total_dropped = progress.batchId, total_dropped + dropped
                run.report(f"live/{name}", {"too_late": total_dropped})

    return report


def _start(
    run: Run, name: str, writer: DataStreamWriter, options: StreamOptions
) -> StreamingQuery:
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{run.output}/state/{name}"
    )
    settings = dict(STATE_STORE_CONFIG)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    with _STREAM_START_LOCK, _override_session_config(run.spark, settings):
        return writer.start()


@contextmanager
def _override_session_config(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override the session config.

    A streaming query copies the config when it starts, so it can be restored right afterwards.
    """
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
