"""Queries that apply the corpus operators to whole tables, given a session and a data directory.

The directory holds ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``. Tokenizer
files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhash.llm import bpe
from starhash.llm.bpe_vocabulary import load_vocabulary
from starhash.llm.exact_dedup import DigestIndex
from starhash.llm.frames import configure_session, stored
from starhash.llm.labels import to_binary_labels, in_fold, sample_labelled_documents
from starhash.llm.line_dedup import remove_repeated_lines
from starhash.llm.minhash import MinHash
from starhash.llm.near_dedup import near_duplicate_groups
from starhash.llm.packing import pack
from starhash.llm.quality import fit_quality, score_quality
from starhash.llm.secret_scan import SECRET_KINDS, scan_secrets
from starhash.llm.text_statistics import with_statistics
from starhash.llm.tokenizing import tokenize
from starhash.llm.top_k import quantise_vectors, top_k
from starhash.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from starhash.session import configure_partition_sizes
from starhash.sources.storage import HadoopPath, new_scratch_path

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
TOXICITY_TRAINING_DOCUMENTS = 20_000
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 1
# This much Parquet input produces about 64 MB of digests per bucket.
INPUT_BYTES_PER_BUCKET = 4 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` and tune the session's partition sizes for it."""
    path = f"{data_dir}/{name}.parquet"
    configure_partition_sizes(configure_session(spark), HadoopPath(spark, path).size())
    return spark.read.parquet(path)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report which were removed."""
    return remove_repeated_lines(_texts(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using word bigrams and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(_texts(spark, data_dir), MinHash(shingle_words=2))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's plaintext secret counts and span digest, plus all secret spans."""
    scanned = scan_secrets(_texts(spark, data_dir))
    plaintext_secrets = F.filter(
        "secrets", lambda secret: F.size(secret["encodings"]) == 0
    )

    def format_spans(secrets: Column | str) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    def count_plaintext(kind: str) -> Column:
        return F.size(F.filter(plaintext_secrets, lambda s: s.kind == kind)).cast(
            "long"
        )

    return scanned.select(
        "doc_id",
        *(count_plaintext(kind).alias(f"n_{kind}") for kind in SECRET_KINDS),
        F.sha2(format_spans(plaintext_secrets), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding itself."""
    vectors = quantise_vectors(read_table(spark, data_dir, "embeddings"))
    return top_k(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    vocabulary = load_vocabulary(tokenizer_path("byte_bpe_50k.json"))
    decoded = bpe.decode(bpe.encode(_texts(spark, data_dir), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    scored = score_toxicity(
        _texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, _toxicity_held_out(), TOXICITY_THRESHOLD)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text by loading them as a new digest index's first batch."""
    input_bytes = HadoopPath(spark, f"{data_dir}/documents.parquet").size()
    num_buckets = max(
        input_bytes // INPUT_BYTES_PER_BUCKET, spark.sparkContext.defaultParallelism
    )
    return DigestIndex(spark, new_scratch_path(spark), num_buckets).add(
        _texts(spark, data_dir), "first"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out."""
    held_out = in_fold(1, 3)
    labels = to_binary_labels(
        read_table(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    stats_df = stored(with_statistics(_texts(spark, data_dir)).drop("text"))
    return _select_predictions(
        score_quality(stats_df, fit_quality(stats_df, labels)),
        held_out,
        QUALITY_THRESHOLD,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its checksum."""
    return build_training_pieces(_texts(spark, data_dir)).drop("ids")


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents into sequence pieces, with their token ids and CRC32 checksum."""
    tokenized = tokenize(
        docs.select("doc_id", "text"), tokenizer_path("word_bpe_49k.json")
    )
    return pack(tokenized, SEQUENCE_TOKENS, SEPARATOR_ID).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def train_toxicity_model(
    spark: SparkSession, data_dir: str, max_documents: int = TOXICITY_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Train the toxicity model on up to ``max_documents`` labelled documents outside the holdout."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_toxicity_held_out())
    labels = to_binary_labels(train_labels, "toxic")
    return fit_toxicity(
        sample_labelled_documents(_texts(spark, data_dir), labels, max_documents)
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _toxicity_held_out() -> Column:
    return in_fold(2, 4)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
