"""Turn raw records into events: parse, deduplicate, classify, pseudonymise and enrich.

Everything except deduplication also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.functions import parsing, times
from starhash.functions.privacy import HashKey, pseudonym
from starhash.session import estimate_task_count
from starhash.vocabulary import (
    EVENT_COLUMNS,
    FAILURE_EVENT,
    RAW_FIELDS,
    UNDOCUMENTED_CODE_TEMPLATE,
)

DIGEST_COLUMN = "digest"
SPAN_COLUMN = "span"
# Low-cardinality fields, suitable for dictionary encoding.
CODED_FIELDS = ("msg", "result_code", "offer", "price", "short_code", "service_class")
COMPACTION_BYTES = 16 << 20


def with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting predicate pushdown re-evaluate it.

    Spark inlines projections into every filter it pushes down, but never inlines a generator.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def fill_missing(records: DataFrame) -> DataFrame:
    """Replace nulls in the raw fields with empty strings, which mean the same."""
    return records.fillna("", list(RAW_FIELDS))


def parse_fields(records: DataFrame) -> DataFrame:
    """Parse the timestamp, price and result code (null if malformed) and add ``type_code``."""
    return _parse_outcome(_parse_time(records))


def _parse_time(records: DataFrame) -> DataFrame:
    return with_pushdown_barrier(
        records, "event_time", parsing.timestamp(F.col("event_time"))
    )


def _parse_outcome(records: DataFrame) -> DataFrame:
    raw_code = F.col("result_code")
    numeric_columns = {
        "price": parsing.number(F.col("price")),
        "_code": parsing.number(raw_code),
    }
    return (
        records.withColumns(numeric_columns)
        .withColumns(
            {
                "price": parsing.finite_or_null(F.col("price")),
                "result_code": parsing.to_exact_int(raw_code, F.col("_code")),
                "type_code": parsing.type_code(F.col("msg")),
            }
        )
        .drop("_code")
    )


def with_digest(records: DataFrame) -> DataFrame:
    """Add a deduplication key: 16 bytes of the SHA-256 of the nine raw fields and their lengths."""
    serialised = F.concat_ws(";", *map(F.octet_length, RAW_FIELDS), *RAW_FIELDS)
    return records.withColumn(
        DIGEST_COLUMN, F.unhex(F.substring(F.sha2(serialised, 256), 1, 32))
    )


def project_for_deduplication(
    records: DataFrame, columns: Collection[str]
) -> DataFrame:
    """Parse records, drop invalid timestamps and select the time, type, digest and ``columns``.

    Two rows are equal only if their raw records were, since the digest covers the dropped fields
    and the raw text of the two numeric fields. This halves the size of the deduplication shuffle
    and keeps unbounded free text out of it.
    """
    selected_columns = list(dict.fromkeys(("event_time", *columns)))
    parsed_df = parse_fields(with_digest(fill_missing(records)))
    return parsed_df.filter(F.col("event_time").isNotNull()).select(
        *selected_columns, "type_code", DIGEST_COLUMN
    )


def with_event_type(records: DataFrame) -> DataFrame:
    """Replace ``type_code`` with its ``event_type`` label."""
    label = parsing.event_type(F.col("type_code"))
    return records.withColumn("event_type", label).drop("type_code")


def filter_records_by_type(
    records: DataFrame, types: Collection[str] | None
) -> DataFrame:
    """Filter raw records to the given event types. Keep all if ``types`` is None or empty."""
    return (
        records.filter(parsing.has_event_type(F.col("msg"), types))
        if types
        else records
    )


def filter_events_by_type(
    events: DataFrame, types: Collection[str] | None
) -> DataFrame:
    """Filter events to the given types. Keep all if ``types`` is None or empty."""
    return events.filter(F.col("event_type").isin(*types)) if types else events


def deduplicate_events(
    records: DataFrame, columns: Collection[str] = RAW_FIELDS
) -> DataFrame:
    """Return one parsed and classified row per distinct record with a valid timestamp.

    Duplicates are combined map-side, so even a heavily duplicated record shuffles only one row
    per task. Subscribers are not yet pseudonymised.
    """
    return with_event_type(
        project_for_deduplication(records, columns).distinct().drop(DIGEST_COLUMN)
    )


def compact_for_shuffle(rows: DataFrame, drop_copies: bool = True) -> DataFrame:
    """Sort full records in chunks by their low-cardinality fields to improve shuffle compression.

    Sorted rows compress to about half the size. Dropping duplicates within each chunk keeps a
    heavily duplicated record from skewing one task. Each task buffers about ``COMPACTION_BYTES``
    at a time, including in streaming queries.
    """

    def compact_chunk(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if drop_copies:
            table = table.group_by(table.column_names, use_threads=False).aggregate([])
        encoded_columns = [
            table[name].combine_chunks().dictionary_encode("encode")
            for name in CODED_FIELDS
        ]
        return table.take(
            np.lexsort([column.indices for column in reversed(encoded_columns)])
        ).to_batches()

    def compact_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= COMPACTION_BYTES:
                yield from compact_chunk(buffer)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield from compact_chunk(buffer)

    rows = rows.select(
        *CODED_FIELDS, *(name for name in rows.columns if name not in CODED_FIELDS)
    )
    return rows.mapInArrow(compact_partition, rows.schema)


def repartition_by_time_span(
    rows: DataFrame, records: DataFrame, key_columns: Collection[str]
) -> DataFrame:
    """Range-partition parsed rows by time into evenly sized partitions, one per ``span``.

    Boundaries come from the cumulative hourly counts of the raw ``records``; rows from other hours
    are dropped. A row's offset within its hour is a hash of ``key_columns``, so duplicates are
    co-located and a high-volume hour is split across partitions. The broadcast histogram grows
    with the time range, not with data volume.
    """

    def to_epoch_hour(timestamp: Column) -> Column:
        return F.floor(F.unix_seconds(timestamp) / 3600)

    hour_prefix = F.substring("event_time", 1, len("yyyy-MM-dd HH")).alias("written")
    epoch_hour = to_epoch_hour(parsing.timestamp(F.concat("written", F.lit(":00:00"))))
    hourly_counts_df = with_pushdown_barrier(
        records.groupBy(hour_prefix).count(), "_hour", epoch_hour
    ).dropna()
    histogram = (
        hourly_counts_df.select("_hour", F.col("count").alias("_size"))
        .toArrow()
        .sort_by("_hour")
    )
    row_counts = histogram["_size"].to_numpy()
    histogram = histogram.append_column(
        "_begin", pa.array(np.cumsum(row_counts) - row_counts)
    )
    spark = rows.sparkSession
    total_rows = int(row_counts.sum())
    num_partitions = estimate_task_count(spark, total_rows)

    with_hour_df = rows.withColumn("_hour", to_epoch_hour(F.col("event_time")))
    joined_df = with_hour_df.join(
        F.broadcast(spark.createDataFrame(histogram)), "_hour"
    )
    position = F.col("_begin") + F.pmod(F.xxhash64(*key_columns), "_size")
    partition_id = (
        F.floor(position / (total_rows // num_partitions + 1))
        .cast("int")
        .alias(SPAN_COLUMN)
    )
    return joined_df.select(*rows.columns, partition_id).repartitionById(
        num_partitions, SPAN_COLUMN
    )


def deduplicate_events_by_date(records: DataFrame) -> DataFrame:
    """Return the full ``deduplicate_events`` output with ``event_date``, clustered by date.

    A single shuffle, without digests, co-locates duplicates and yields few output files per date.
    """
    parsed_df = _parse_time(fill_missing(records).select(*RAW_FIELDS))
    valid_df = compact_for_shuffle(parsed_df.filter(F.col("event_time").isNotNull()))
    deduplicated_df = (
        repartition_by_time_span(valid_df, records, RAW_FIELDS)
        .distinct()
        .drop(SPAN_COLUMN)
    )
    events = with_event_type(_parse_outcome(deduplicated_df)).select(
        "*", times.event_date()
    )
    # Adding zero normalises a price of -0.0 to 0.0.
    return events.withColumn("price", F.col("price") + 0.0)


def deduplicate_deliveries(
    records: DataFrame, key: HashKey, existing_events: DataFrame | None = None
) -> DataFrame:
    """Return each distinct valid record, parsed, with its first ``source_file`` and a ``record_id``.

    The id identifies the record in later deliveries. It is a keyed hash so that it is safe to
    store: a plain digest would allow the subscriber number to be brute-forced. Records already in
    ``existing_events`` are dropped in the same shuffle that deduplicates and clusters by date.
    """
    parsed_df = project_for_deduplication(records, ("source_file", *RAW_FIELDS))
    keyed_digest = pseudonym(records.sparkSession, F.hex(DIGEST_COLUMN), key)
    record_id = F.unhex(F.substring(keyed_digest, 1, 32)).alias("record_id")
    rows = compact_for_shuffle(parsed_df.select(record_id, "*").drop(DIGEST_COLUMN))
    if existing_events is not None:
        rows = rows.unionByName(
            existing_events.select("record_id", "event_time"), allowMissingColumns=True
        )
    first_record = F.min(F.struct("source_file", *RAW_FIELDS, "type_code")).alias(
        "record"
    )
    is_new = F.every(F.col("type_code").isNotNull()).alias("is_new")
    deduplicated_df = (
        repartition_by_time_span(rows, records, ["record_id"])
        .groupBy("record_id", SPAN_COLUMN)
        .agg(first_record, is_new)
    )
    return deduplicated_df.filter("is_new").select("record_id", "record.*")


def invalid_records(records: DataFrame, key: HashKey) -> DataFrame:
    """Return raw records with an invalid timestamp, pseudonymised for quarantine."""
    rejected_df = records.filter(parsing.timestamp(F.col("event_time")).isNull())
    pseudonymised_df = pseudonymise(rejected_df.fillna("", ["subscriber"]), key)
    return pseudonymised_df.withColumn("reason", F.lit("bad_time"))


def pseudonymise(rows: DataFrame, key: HashKey) -> DataFrame:
    """Replace ``subscriber`` with its keyed pseudonym."""
    return rows.withColumn(
        "subscriber", pseudonym(rows.sparkSession, F.col("subscriber"), key)
    )


def with_offer_name(
    rows: DataFrame, catalog: DataFrame, code_column: str = "offer"
) -> DataFrame:
    """Add ``offer_name`` from the catalog, falling back to the code; null if the code is empty."""
    lookup_df = catalog.select(F.col("offer_code").alias("listed_code"), "offer_name")
    offer_name = F.when(F.col(code_column) != "", F.coalesce("offer_name", code_column))
    joined_df = rows.join(lookup_df, F.col(code_column) == F.col("listed_code"), "left")
    return joined_df.withColumn("offer_name", offer_name).drop("listed_code")


def with_error_description(events: DataFrame, error_codes: DataFrame) -> DataFrame:
    """Add each failure's ``error_description``: its error code's text, or ``msg`` if it has no code."""
    is_failure = F.col("event_type") == FAILURE_EVENT
    error_code = F.when(is_failure, F.col("result_code").cast("string"))
    error_text = F.coalesce(
        "error_text", F.format_string(UNDOCUMENTED_CODE_TEMPLATE, error_code)
    )
    description = F.when(
        is_failure,
        F.when(F.col("result_code").isNull(), F.col("msg")).otherwise(error_text),
    )
    joined_df = events.join(error_codes, error_code == F.col("error_code"), "left")
    return joined_df.withColumn("error_description", description).drop(
        "error_code", "error_text"
    )


def enrich_events(
    events: DataFrame, catalog: DataFrame, error_codes: DataFrame
) -> DataFrame:
    """Add offer names and error descriptions, and put ``EVENT_COLUMNS`` first."""
    extra_columns = [name for name in events.columns if name not in EVENT_COLUMNS]
    enriched_df = with_error_description(with_offer_name(events, catalog), error_codes)
    return enriched_df.select(*EVENT_COLUMNS, *extra_columns)


def clean_events(
    records: DataFrame, catalog: DataFrame, error_codes: DataFrame, key: HashKey
) -> DataFrame:
    """Deduplicate, pseudonymise and enrich raw records into complete event rows."""
    return enrich_events(
        pseudonymise(deduplicate_events(records), key), catalog, error_codes
    )
