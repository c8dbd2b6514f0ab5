"""Tests for versioned tables, the shared scratch directory and partition sizing."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starhash import Table
from starhash.session import configure_partition_sizes
from starhash.sources import tables
from starhash.sources.serving import ServingTable
from starhash.sources.storage import HadoopPath, new_scratch_path
from tests.support import make_df, collect_sorted_rows

SCHEMA = "id string, amount long"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"))


@pytest.mark.parametrize(
    "options", [{}, {"partition_by": ["amount"]}, {"file_format": "json"}]
)
def test_replace_overwrites_all_existing_rows(spark, table, options):
    table.replace(make_df(spark, [("old", 1)], SCHEMA), **options)
    rows = [("", None), ("0450", 2), ("NA", 2), ('é "q"\n', 3)]
    table.replace(make_df(spark, rows, SCHEMA), **options)
    assert collect_sorted_rows(Table(spark, table.path).read()) == rows
    assert table.superseded() == [table.version_path(1)]
    assert table.folders() == [table.version_path(2)]


def test_uncommitted_write_is_not_visible(spark, table):
    valid_df = make_df(spark, [("a", 1)], SCHEMA)
    table.replace(valid_df)

    def fail_validation(_):
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        table.replace(valid_df.withColumn("amount", F.lit(9)), check=fail_validation)
    reopened_table = Table(spark, table.path)
    assert collect_sorted_rows(reopened_table.read()) == [("a", 1)]
    assert collect_sorted_rows(reopened_table.append(valid_df)) == [("a", 1), ("a", 1)]


def test_create_if_absent_keeps_existing_rows_and_does_not_mark_stage_complete(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), run_id="this run")
    table.create_if_absent(make_df(spark, [("first", 1)], SCHEMA))
    assert collect_sorted_rows(
        table.create_if_absent(make_df(spark, [("second", 2)], SCHEMA))
    ) == [("first", 1)]
    assert not table.written_by_this_run()


def test_compaction_preserves_upserts_and_deletes(spark, table, monkeypatch):
    monkeypatch.setattr(tables, "MAX_UPSERT_VERSIONS", 3)
    batches = [
        [("a", 1, False), ("b", 1, False), ("c", 1, False)],
        [("a", None, False), ("b", 2, True), ("never there", 0, True)],
        [("a", None, False), ("b", 2, True)],
        [],
        [("b", 5, False), ("c", 5, True)],
    ]
    expected = {}
    for batch in batches:
        expected |= {
            key: (key, value) if not is_deleted else None
            for key, value, is_deleted in batch
        }
        actual = table.upsert(
            make_df(spark, batch, f"{SCHEMA}, is_deleted boolean"), ["id"]
        )
        assert collect_sorted_rows(actual) == sorted(filter(None, expected.values()))
        assert len(table.folders()) <= 3


def test_upsert_does_not_list_old_versions_or_rewrite_large_version(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UPSERT_VERSIONS", 3)
    table.replace(spark.range(50_000).selectExpr("string(id) AS id", "id AS amount"))
    monkeypatch.delattr(HadoopPath, "numbered")
    for key in "1234":
        table.upsert(
            make_df(spark, [(key, 0, True)], f"{SCHEMA}, is_deleted boolean"), ["id"]
        )
    assert table.folders()[0] == table.version_path(1) and len(table.folders()) == 3
    assert table.read().count() == 49_996


def test_serving_table_recovers_from_failed_write_and_interrupted_swap(
    spark, tmp_path, monkeypatch
):
    table = ServingTable(
        spark, str(tmp_path / "place"), str(tmp_path / "history"), SCHEMA
    )
    table.replace(make_df(spark, [("old", 1)], SCHEMA))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            table.read().withColumn("id", F.raise_error("broken").cast("string"))
        )
    assert collect_sorted_rows(spark.read.parquet(table.path)) == [("old", 1)]
    original_move_to = HadoopPath.move_to

    def fail_mid_swap(source: HadoopPath, target: HadoopPath) -> None:
        original_move_to(source, target)
        if not (tmp_path / "place").exists():
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(HadoopPath, "move_to", fail_mid_swap)
        table.replace(make_df(spark, [("new", 2)], SCHEMA))
    assert collect_sorted_rows(table.create_if_absent(make_df(spark, [], SCHEMA))) == [
        ("new", 2)
    ]


def test_append_to_keyed_table_raises(spark, table):
    df = make_df(spark, [("a", 1)], SCHEMA)
    table.upsert(df, ["id"])
    with pytest.raises(ValueError, match="keyed"):
        table.append(df)


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_cluster_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/starhash-")
    assert new_scratch_path(session) != new_scratch_path(session)


def test_scratch_path_on_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}))


def test_split_size_scales_with_input_unless_explicitly_configured(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    for input_bytes, split_bytes in [(2**30, 32 << 20), (2**47, 256 << 20)]:
        session = spark.newSession()
        configure_partition_sizes(session, input_bytes)
        assert int(session.conf.get(conf_key)) == split_bytes
    session.conf.set(conf_key, "1g")
    configure_partition_sizes(session, 2**30)
    assert session.conf.get(conf_key) == "1g"


def test_shuffle_partitions_increase_with_input_and_never_decrease(spark):
    session = spark.newSession()
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    configure_partition_sizes(session, 2**20)
    assert session.conf.get(conf_key, None) is None
    configure_partition_sizes(session, 2**40)
    num_partitions = int(session.conf.get(conf_key))
    configure_partition_sizes(session, 2**32)
    assert int(session.conf.get(conf_key)) == num_partitions > 1000
