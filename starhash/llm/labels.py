"""Label preparation and train/holdout splitting for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.llm.frames import stored


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string maps to ``fold``; false for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def to_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``: 1 if any row is 1. Values other than 0/1 are ignored."""
    valid_df = labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isin(0, 1))
    return stored(
        valid_df.groupBy("doc_id").agg(F.max(label_col).cast("int").alias("label"))
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_documents`` ids from ``to_binary_labels``.

    Ids are sampled by hash. The sample is bounded, so it is broadcast to avoid shuffling the texts.
    """
    sampled_labels_df = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .drop("doc_id")
    )
