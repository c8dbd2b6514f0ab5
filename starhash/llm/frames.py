"""Shared helpers for the corpus operators: document keys, materialization and Arrow batches."""

import itertools
import typing
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhash import session
from starhash.sources.storage import new_scratch_path

KEY_COLUMNS = ["key_id", "key_text"]
MAX_ID = 2**63 - 1

ARROW_BATCH_BYTES = 4 << 20
ROW_GROUP_BYTES = 32 << 20
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_BITS = 33


def configure_session(spark: SparkSession) -> SparkSession:
    """Enable skew join handling and cap Arrow batches by bytes, regardless of text length."""
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, ARROW_BATCH_BYTES)
    return session.prepare(spark)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8, which Python cannot decode, as U+FFFD."""
    return F.make_valid_utf8(text_or_empty())


def digest(value: Column) -> Column:
    """Return the first 16 bytes of the SHA-256, to resist collisions even on adversarial input."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def document_key() -> list[Column]:
    """Return columns that identify and order documents even if ids repeat; null ids sort last."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID)).alias("key_id"),
        digest(text_or_empty()).alias("key_text"),
    ]


def with_document_key(docs: DataFrame) -> DataFrame:
    """Add the document key, nesting the original columns in a ``row`` struct to avoid clashes."""
    return docs.select(*document_key(), F.struct("*").alias("row"))


def stored(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the cluster's shared scratch directory and reload it.

    The result survives executor loss, so its shuffle files are deleted immediately. Materializing
    also makes generated row ids stable, and lets a later join split skewed keys, which Spark cannot
    do when an aggregate feeds the join directly.
    """
    spark = configure_session(rows.sparkSession)
    path = new_scratch_path(spark)
    with _shuffle_cleanup(spark):
        rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(rows.schema).parquet(path)


def materialize_ordered(rows: DataFrame) -> DataFrame:
    """Materialize like ``stored``, but preserve partitioning and row order on every read."""
    # Creating the first scratch path also sets the session's checkpoint directory.
    new_scratch_path(rows.sparkSession)
    with _shuffle_cleanup(rows.sparkSession):
        return rows.select("*").checkpoint()


def collect_as_arrow(rows: DataFrame) -> pa.Table:
    """Collect a bounded result as an Arrow table and delete its shuffle files immediately."""
    with _shuffle_cleanup(rows.sparkSession):
        return rows.select("*").toArrow()


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make DataFrames created in this context delete their shuffle files when an action ends."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def numbered(
    rows: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Return the rows with a 0-based index, and the row count. ``order_by`` must have no ties."""
    sorted_df = stored(
        rows.orderBy(*order_by).withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0) + 1)
    )
    offsets = list(itertools.accumulate(ordered_sizes, initial=0))
    row_index = F.lit(offsets)[partition_id] + F.col(index_col) % (1 << _ROW_BITS)
    return sorted_df.withColumn(index_col, row_index), offsets[-1]


def arrow_batch_udf(
    make_batch_fn: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF. Each task calls ``make_batch_fn`` once to get its per-batch function."""

    def apply(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        yield from map(make_batch_fn(), batches)

    configure_session(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def values(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary column to a list, several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def assign_group_ids(rows: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the 0-based group id of each row in a table sorted by ``keys``."""
    key_changes = [np.diff(rows[key].to_numpy()) != 0 for key in keys]
    return np.concatenate([[0], np.cumsum(np.any(key_changes, axis=0))])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted batches so that no group is split; one table may hold many small groups."""
    pending_batches = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending_batches, batch])
        group_ids = assign_group_ids(table, keys)
        last_group_start = int(np.searchsorted(group_ids, group_ids[-1]))
        if last_group_start:
            yield table.slice(0, last_group_start)
        pending_batches = table.slice(last_group_start).to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
