"""Tests for the shuffle and storage layout of full records. All records are synthetic."""

from __future__ import annotations

import math
import re
from urllib.parse import urlparse

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starhash import Run, session
from starhash.operators import cleaning
from starhash.plans import ingest
from tests.support import (
    assert_same_rows,
    make_df,
    make_half_hour_slots,
    get_query_plan,
    record,
    collect_sorted_rows,
)


def test_deduplicates_and_clusters_by_date_in_one_shuffle_without_sha2(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(session, "MIN_TASK_RECORDS", 1)
    records_df = Run.start(spark, odd_dir).inputs.records()
    events_df = cleaning.deduplicate_events_by_date(records_df)
    expected_df = cleaning.deduplicate_events(records_df)
    plan = get_query_plan(events_df)
    assert len(re.findall(r"\bExchange", plan)) == 1 and "sha2" not in plan
    assert_same_rows(events_df.select(*expected_df.columns), expected_df)


def test_skewed_timestamp_is_split_across_partitions_and_deduplicated(
    spark, monkeypatch
):
    monkeypatch.setattr(session, "MAX_TASK_RECORDS", 500)
    skewed_records = [record(params=str(i)) for i in range(2000)]
    sparse_records = [
        record(slot, price="-0")
        for slot in make_half_hour_slots(100, "1969-12-31 00:00:00")
    ]
    events_df = cleaning.deduplicate_events_by_date(
        make_df(spark, (skewed_records + sparse_records) * 2)
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(
            events_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 2100 and max(partition_sizes) < 350
    assert all(
        math.copysign(1, price) == 1
        for (price,) in collect_sorted_rows(events_df, "price")
    )


def test_compaction_deduplicates_locally_and_clusters_similar_records(spark):
    records = [record(offer="AB"[i % 2], params=str(i % 10)) for i in range(1000)]
    compacted_rows = cleaning.compact_for_shuffle(
        make_df(spark, records).coalesce(1)
    ).collect()
    assert "".join(row.offer for row in compacted_rows) in ("AAAAABBBBB", "BBBBBAAAAA")


def test_events_use_zstd_unless_session_sets_codec(spark, odd_dir):
    events_df = ingest.clean_events(Run.start(spark, odd_dir))
    parquet_file = pq.ParquetFile(urlparse(events_df.inputFiles()[0]).path)
    assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"
    gzip_session = spark.newSession()
    gzip_session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    Run.start(gzip_session, odd_dir)
    assert gzip_session.conf.get("spark.sql.parquet.compression.codec") == "gzip"
