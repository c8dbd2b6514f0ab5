"""Pipeline from raw documents to packed training sequences. Part of ``starhash.llm``.

Each stage takes the session, the previous stage's output and the input directory. All stages but
the last preserve the input schema and keep ``n_chars`` consistent with the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhash.llm.frames import stored
from starhash.llm.line_dedup import strip_repeated_lines
from starhash.llm.near_dedup import drop_near_duplicates
from starhash.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    train_toxicity_model,
    build_training_pieces,
)
from starhash.llm.secret_scan import redact_secrets
from starhash.llm.toxicity import toxicity
from starhash.sources.tables import Table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the input labels. Keeps null and empty texts."""
    return docs.filter(
        toxicity(train_toxicity_model(spark, sf_dir)) < TOXICITY_THRESHOLD
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of repeated line spans and drop documents left with no content.

    Null and empty texts have no spans and are kept.
    """
    return _with_char_count(strip_repeated_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, 0.8 similarity).

    Texts without words are not clustered and are kept. Rows are also deduplicated on id and text.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, including encoded ones. No rows are dropped, and null text stays null."""
    return _with_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training sequence pieces with their ids; null text yields only a separator."""
    return build_training_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str, run_id: str
) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to the table ``<output>/<name>``.

    An interrupted job resumes after its last completed stage when restarted with the same
    ``run_id``. A different id recomputes every stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(spark, f"{output}/{name}", run_id)
        is_complete = table.written_by_this_run()
        docs = (
            table.read() if is_complete else table.replace(stage(spark, docs, sf_dir))
        )
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
