"""Tests for exact deduplication with the digest index across batches, sessions and retries."""

import re

from starhash.llm import queries, sql
from starhash.llm.exact_dedup import DigestIndex
from tests.llm.corpus import run_duckdb_query, documents
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    get_query_plan,
    collect_sorted_rows,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_query_matches_reference_sql(spark):
    result_df = queries.exact_duplicates(spark, data_dir("sf0.01"))
    assert_same_rows(result_df, run_duckdb_query(sql.EXACT_DUPLICATES, "sf0.01"))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))


def test_handles_nulls_duplicates_and_long_texts(spark, tmp_path):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a"),
        (3, "a"),
        (None, "a"),
        (None, "b"),
        (4, "A"),
        (5, "a "),
    ]
    rows += [(6, long_text), (7, long_text), (8, long_text + "y")]
    result_df = DigestIndex(spark, str(tmp_path), 4).add(documents(spark, rows), "one")
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (None, None, 1, True),
        (None, 3, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 1, True),
    ]


def test_incremental_batches_deduplicate_against_stored_index_idempotently(
    spark, tmp_path
):
    index = DigestIndex(spark, str(tmp_path), 4)
    assert index.add(documents(spark, []), "nothing").count() == 0
    index.add(documents(spark, [(1, "a"), (2, "b")]), "monday")
    spark.sql(f"DROP TABLE {index.table}")

    reopened_index = DigestIndex(spark, str(tmp_path), buckets=99)
    batch_df = documents(
        spark, [(1, "a"), (9, "b"), (3, "c"), (4, "c"), (4, "c"), (None, "d")]
    )
    for _ in range(2):
        deduplicated_df = reopened_index.deduplicate(batch_df, "tuesday")
        assert deduplicated_df.columns == batch_df.columns
        assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
            (None, "d"),
            (4, "c"),
        ]
        assert reopened_index.entries().count() == 4
    assert reopened_index.buckets == 4


def test_anti_join_does_not_shuffle_bucketed_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), 4)
    plan = get_query_plan(
        index.unseen(make_df(spark, [(b"x",), (b"y",)], "digest binary"))
    )
    assert re.search("SortMergeJoin.*LeftAnti", plan)
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
