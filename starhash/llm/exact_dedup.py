"""Exact deduplication against a persistent index of text digests, using only DataFrames."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhash.llm.frames import MAX_ID, stored, text_or_empty
from starhash.sources.storage import HadoopPath


class DigestIndex:
    """An index of the SHA-256 of every text seen, with the document and batch that introduced it.

    The index is a Parquet table at ``path``, bucketed and sorted by digest, so a new batch is
    merge-joined against it bucket by bucket and the index itself is never shuffled. The number of
    buckets is fixed when the index is created. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 256) -> None:
        self.spark = spark
        bucket_count_file = HadoopPath(spark, f"{path}/_buckets")
        if not bucket_count_file.exists():
            bucket_count_file.create_text(str(buckets))
        self.buckets = int(bucket_count_file.read_text())
        self.table = f"digest_index_{hashlib.sha256(path.encode()).hexdigest()[:24]}"
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table}
            (digest BINARY, keep_id BIGINT, batch STRING) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
            LOCATION '{escaped_path}'""")

    def entries(self) -> DataFrame:
        """Refresh and return the index table: ``digest``, ``keep_id`` and ``batch``."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, digests_df: DataFrame) -> DataFrame:
        """Return the rows (one per ``digest``) not in the index, using a sort-merge anti-join."""
        return self._merged(digests_df, "left_anti")

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Append a batch's new digests to the index and flag whether each row is kept.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (rows in this batch with the same text),
        ``kept`` and ``text_sha256``. Texts are compared without normalization, with null treated as
        empty. If an earlier batch indexed a text, that batch's document remains the kept one.
        Otherwise the row with the largest id is kept; null ids sort lowest, and exactly one of the
        rows with the same id and text is kept. The operation is idempotent: re-adding a batch under
        the same name, e.g. after a failure, returns the same result and appends nothing.
        """
        row_id = F.monotonically_increasing_id().alias("row")
        hashed_df = stored(
            docs.select("doc_id", F.unhex(_text_sha256()).alias("digest"), row_id)
        )
        digests_df = stored(
            hashed_df.groupBy("digest").agg(
                F.count("*").alias("group_size"),
                F.max("doc_id").alias("largest_id"),
                F.max_by("row", F.coalesce("doc_id", F.lit(-MAX_ID - 1))).alias(
                    "chosen_row"
                ),
            )
        )
        new_entries_df = self.unseen(digests_df).select(
            "digest", "largest_id", F.lit(batch)
        )
        new_entries_df.write.insertInto(self.table)

        joined_df = hashed_df.join(stored(self._merged(digests_df, "inner")), "digest")
        is_kept = (F.col("batch") == batch) & (F.col("row") == F.col("chosen_row"))
        return joined_df.select(
            "doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def deduplicate(self, docs: DataFrame, batch: str) -> DataFrame:
        """Index a batch with ``add`` and return its kept rows with all their original columns."""
        # Wrap the id in a struct to make the join key null-safe.
        null_safe_id = F.struct("doc_id").alias("id")
        kept_keys_df = (
            self.add(docs, batch).filter("kept").select(null_safe_id, "text_sha256")
        )
        keyed_df = docs.select(
            null_safe_id,
            _text_sha256().alias("text_sha256"),
            F.struct("*").alias("row"),
        )
        deduplicated_df = keyed_df.join(
            kept_keys_df, kept_keys_df.columns, "left_semi"
        ).dropDuplicates(kept_keys_df.columns)
        return deduplicated_df.select("row.*")

    def _merged(self, digests_df: DataFrame, how: str) -> DataFrame:
        repartitioned_df = digests_df.repartition(self.buckets, "digest")
        return repartitioned_df.join(self.entries().hint("merge"), "digest", how)


def _text_sha256() -> Column:
    return F.sha2(text_or_empty(), 256)
