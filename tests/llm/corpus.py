"""Helpers for generating synthetic documents and loading the sample corpus."""

from __future__ import annotations

import random
import struct

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, make_df

# Names that the operators use for their own intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key_id",
    "key_text",
    "lines",
    "runs",
    "digest",
    "node",
    "label",
    "id",
    "a.b",
)
_SYLLABLES = (
    "ba be bo da de fa fe ga ge ha he ka ke la le na ne pa pe va ve wa we za ze".split()
)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    docs = make_df(spark, rows, "doc_id long, text string")
    return docs.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))


def load_sample_texts(scale: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir(scale)}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def run_duckdb_query(query: str, scale: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "conversations"):
            connection.read_parquet(f"{data_dir(scale)}/{name}.parquet").create_view(
                name
            )
        return connection.sql(query).to_arrow_table()


def held_out_f1(predictions: DataFrame, scale: str, label_col: str, rare: int) -> float:
    """Compute the F1 score of the minority class ``rare`` on the labelled held-out rows."""
    labels = predictions.sparkSession.read.parquet(f"{data_dir(scale)}/labels.parquet")
    pairs = (
        predictions.filter("held_out")
        .join(labels, "doc_id")
        .select("predicted", label_col)
        .collect()
    )
    true_positives = sum(tuple(pair) == (rare, rare) for pair in pairs)
    return 2 * true_positives / sum(tuple(pair).count(rare) for pair in pairs)
