"""Toxicity scoring with a support vector machine (SVM) and a subsequence string kernel.

Each sentence is treated as a bag of words and takes its maximum word score (the multiple-instance
SVM of Andrews, Tsochantaridis and Hofmann); each text takes its maximum sentence score. Text length
therefore does not dilute an insult, and the kernel matches it despite inserted characters.
Concatenations of adjacent words are also scored, to catch insults that are split across tokens or
composed of harmless words.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhash.llm.frames import arrow_batch_udf, digest, valid_utf8_text, stored, values
from starhash.llm.joined_words import LETTER_RUN, JoinedWordScorer
from starhash.llm.string_kernel import KernelSvm, SubsequenceKernel, fit_kernel_svm

# Longer words are split into overlapping windows, and longer sentences into chunks.
MAX_WORD_LETTERS = 24
MAX_SENTENCE_WORDS = 64
MAX_CACHED_TOKENS = 1 << 19
# Slope of the logistic link: margins of -1 and +1 map to scores of 0.02 and 0.98.
SIGMOID_SLOPE = 4.0
# Assumed ratio of an insult's likelihood in a toxic text to its likelihood in a clean one.
INSULT_LIKELIHOOD_RATIO = 500

_SPELLED_OUT = re.compile(r"\s(\w \w(?: \w)+)\b")
_SENTENCE_END = re.compile(r"[.!?]\s|\n")


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training set limits.

    Training uses at most ``max_sentences`` toxic sentences. Every word in a clean sentence is a
    candidate negative: each of the ``passes`` mines the ``negatives_per_pass`` hardest ones on the
    cluster. The same number of passes over joined clean words then fits the joined-word SVM.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    landmarks: int = 640
    cost: float = 4.0
    max_sentences: int = 5000
    negatives_per_pass: int = 1500
    passes: int = 4


@dataclass(frozen=True)
class ToxicityModel:
    """Separate SVMs for single and joined words, as clean words can form an insult by chance."""

    words: KernelSvm
    joins: KernelSvm


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1. Null texts and texts without letters score 0.

    Scoring needs no shuffle and depends only on the text, so ids and duplicates have no effect.
    """
    return docs.withColumn("score", toxicity(model))


def toxicity(model: ToxicityModel) -> Column:
    """Return an expression for the toxicity score of the ``text`` column."""
    margin = arrow_batch_udf(lambda: _MaxMarginScorer(model), "double")(
        valid_utf8_text()
    )
    return 1 / (1 + F.exp(-SIGMOID_SLOPE * margin))


def fit_toxicity(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on ``text`` and ``label`` rows, which may be single sentences or whole documents.

    Rows are deduplicated and unlabelled rows are ignored. If there are no toxic words or no clean
    words, the resulting model classifies every text as clean.
    """
    spark = labelled_df.sparkSession
    split_udf = arrow_batch_udf(lambda: _split_sentences, "array<array<string>>")
    texts = labelled_df.select(valid_utf8_text().alias("text"), "label").distinct()
    text_id = digest(F.col("text")).alias("text_id")
    texts = stored(texts.select(text_id, "label", split_udf("text").alias("sentences")))
    words = F.explode(F.array_distinct(F.flatten("sentences"))).alias("word")
    clean_texts, toxic_texts = (
        texts.filter(F.col("label") == label) for label in (0, 1)
    )
    clean_counts = stored(clean_texts.select(words).groupBy("word").count())
    toxic_df = stored(_find_toxic_sentences(toxic_texts, clean_counts))
    uncertain_texts = toxic_texts.join(toxic_df.filter("certain"), "text_id", "anti")
    phrases_df = stored(_find_toxic_phrases(stored(uncertain_texts), clean_texts))
    toxic_df = (
        toxic_df.join(phrases_df, "text_id", "anti")
        .drop("certain")
        .unionByName(phrases_df)
    )
    toxic_df = toxic_df.select("words", "witness").distinct()
    sample = toxic_df.orderBy(F.xxhash64("words"), "words").take(config.max_sentences)
    bags = [row.words for row in sample]
    witnesses = Counter(row.witness for row in sample)
    vocabulary = sorted(set().union(*bags))

    word_svm = KernelSvm(config.kernel, np.empty(0, np.int64), np.empty(0), bias=-1.0)
    negatives: dict[str, int] = {}
    for _ in range(config.passes if bags else 0):
        negatives |= _mine_hard_negatives(
            clean_counts, word_svm, config.negatives_per_pass
        )
        word_svm = _refit_on_executor(spark, word_svm, witnesses, negatives, config)
        margins = dict(zip(vocabulary, word_svm.margins(vocabulary)))
        witnesses = Counter(max(bag, key=margins.get) for bag in bags)
    join_svm = word_svm
    for _ in range(config.passes if bags else 0):
        candidates = _mine_negative_joins(clean_texts, join_svm)
        negatives = (
            _mine_hard_negatives(candidates, join_svm, config.negatives_per_pass)
            | negatives
        )
        join_svm = _refit_on_executor(spark, join_svm, witnesses, negatives, config)
    return ToxicityModel(word_svm, join_svm)


def _find_toxic_sentences(toxic_texts: DataFrame, clean_counts: DataFrame) -> DataFrame:
    """Select the sentences that explain each toxic label, with their most indicative word.

    That word is the sentence's ``witness``. A word's evidence is the log likelihood ratio of it
    being specific to toxic texts versus common to all texts. Occurrences with the same neighbours
    count once, so near-duplicates add no evidence. A sentence is selected if its evidence is
    ``certain`` (significant for the vocabulary size) or is the highest in its text.
    """
    sentences = toxic_texts.select(
        "text_id", F.posexplode("sentences").alias("number", "words")
    )
    clean_total, vocab_size = clean_counts.agg(F.sum("count"), F.count("*")).first()
    toxic_total = toxic_texts.agg(
        F.sum(F.size(F.array_distinct(F.flatten("sentences"))))
    ).first()[0]
    if not clean_total or not toxic_total:
        placeholder_cols = [F.lit("").alias("witness"), F.lit(False).alias("certain")]
        return sentences.select("text_id", "words", *placeholder_cols).limit(0)

    def add_context(word: Column, index: Column) -> Column:
        # At a sentence boundary, fall back to the text id for the missing neighbour.
        neighbours = (
            F.get("words", index + offset).cast("binary") for offset in (-1, 1)
        )
        before, after = (
            F.hash(F.coalesce(neighbour, "text_id")) for neighbour in neighbours
        )
        return F.struct(
            word.alias("word"), before.alias("before"), after.alias("after")
        )

    occurrences = sentences.select(
        "text_id", "number", F.inline(F.transform("words", add_context))
    )
    support = F.least(
        *(F.count_distinct(name) for name in ("text_id", "before", "after"))
    )
    counts = (
        occurrences.groupBy("word")
        .agg(support.alias("toxic"))
        .join(clean_counts, "word", "left")
    )
    penalty = math.log1p(
        (INSULT_LIKELIHOOD_RATIO - 1) * toxic_total / (toxic_total + clean_total)
    )
    total_count = F.col("toxic") + F.coalesce("count", F.lit(0))
    evidence = (
        F.col("toxic") * math.log(INSULT_LIKELIHOOD_RATIO) - total_count * penalty
    )
    candidates = stored(
        counts.select("word", evidence.alias("evidence")).filter("evidence > 0")
    )
    top_words = (
        occurrences.join(candidates, "word")
        .groupBy("text_id", "number")
        .agg(F.max(F.struct("evidence", "word")).alias("own"))
        .withColumn("best", F.max("own").over(Window.partitionBy("text_id")))
        .withColumn("certain", F.col("own.evidence") > math.log(vocab_size))
        .filter(F.col("certain") | (F.col("own") == F.col("best")))
    )
    selected = sentences.join(top_words, ["text_id", "number"])
    return selected.select(
        "text_id", "words", F.col("own.word").alias("witness"), "certain"
    )


def _find_toxic_phrases(toxic_texts: DataFrame, clean_texts: DataFrame) -> DataFrame:
    """Select sentences with a significantly toxic joined word, and append it to ``words``."""
    sentences = toxic_texts.select(
        "text_id", F.posexplode("sentences").alias("number", "words")
    )
    word_count = F.sum(F.size(F.flatten("sentences")))
    toxic_total, clean_total = (
        df.agg(word_count).first()[0] for df in (toxic_texts, clean_texts)
    )
    if not toxic_total or not clean_total:
        return sentences.select("text_id", "words", F.lit("").alias("witness")).limit(0)

    def extract_phrases(batch: pa.Array) -> pa.Array:
        phrases = [
            [
                (phrase, padded[start], padded[end + 1])
                for phrase, start, end in _iter_joined_words(padded[1:-1])
            ]
            for padded in ([None, *words, None] for words in batch.to_pylist())
        ]
        occurrence_type = pa.struct(
            [(name, pa.string()) for name in ("word", "before", "after")]
        )
        return pa.array(phrases, pa.list_(occurrence_type))

    return_type = "array<struct<word: string, before: string, after: string>>"
    phrases_col = arrow_batch_udf(lambda: extract_phrases, return_type)("words")
    occurrences = sentences.withColumn("uses", phrases_col).select(
        "text_id", "number", F.inline("uses")
    )
    neighbours = (
        F.coalesce(F.col(name).cast("binary"), "text_id")
        for name in ("before", "after")
    )
    support = F.least(*map(F.count_distinct, ["text_id", *neighbours])).alias("toxic")
    penalty = math.log1p(
        (INSULT_LIKELIHOOD_RATIO - 1) * toxic_total / (toxic_total + clean_total)
    )
    max_evidence = F.col("toxic") * (math.log(INSULT_LIKELIHOOD_RATIO) - penalty)
    threshold = math.log(toxic_total + clean_total)
    counts = stored(
        occurrences.groupBy("word").agg(support).filter(max_evidence > threshold)
    )
    prefixes = {
        row.word[: i + 1] for row in counts.collect() for i in range(len(row.word))
    }

    def match_phrases(batch: pa.Array) -> pa.Array:
        matches = [
            list(
                {
                    phrase
                    for words in text
                    for phrase, _, _ in _iter_joined_words(words.tolist(), prefixes)
                }
            )
            for text in values(batch)
        ]
        return pa.array(matches, pa.list_(pa.string()))

    clean_phrase = F.explode(
        arrow_batch_udf(lambda: match_phrases, "array<string>")("sentences")
    ).alias("word")
    counts = counts.join(
        clean_texts.select(clean_phrase).groupBy("word").count(), "word", "left"
    )
    evidence = (max_evidence - F.coalesce("count", F.lit(0)) * penalty).alias(
        "evidence"
    )
    top_phrases = (
        occurrences.join(
            stored(
                counts.select("word", evidence).filter(F.col("evidence") > threshold)
            ),
            "word",
        )
        .groupBy("text_id", "number")
        .agg(F.max(F.struct("evidence", "word"))["word"].alias("witness"))
    )
    words = F.array_append("words", F.col("witness")).alias("words")
    return sentences.join(top_phrases, ["text_id", "number"]).select(
        "text_id", words, "witness"
    )


def _iter_joined_words(
    words: list[str], prefixes: Container[str] | None = None
) -> Iterator[tuple[str, int, int]]:
    """Yield concatenations of adjacent words with their spans, limited to ``prefixes`` if given."""
    for start, joined in enumerate(words):
        for last in range(start + 1, len(words)):
            joined += words[last]
            if len(joined) > MAX_WORD_LETTERS or (
                prefixes is not None and joined not in prefixes
            ):
                break
            yield joined, start, last + 1


def _mine_negative_joins(clean_texts: DataFrame, svm: KernelSvm) -> DataFrame:
    """Return the top-scoring joined words from clean texts, as ``word`` and ``count``."""

    def find_candidates(texts: pa.Array) -> pa.Array:
        return pa.array(
            JoinedWordScorer(svm, MAX_WORD_LETTERS).suspects(values(texts)), pa.string()
        )

    word = arrow_batch_udf(lambda: find_candidates, "string")(
        F.array_join(F.flatten("sentences"), " ")
    )
    return (
        stored(clean_texts.select(word.alias("word"))).dropna().groupBy("word").count()
    )


def _mine_hard_negatives(
    clean_counts: DataFrame, svm: KernelSvm, limit: int
) -> dict[str, int]:
    """Return the clean words with the highest margins, breaking ties by frequency."""

    def compute_margins(words: pa.Array) -> pa.Array:
        return pa.array(svm.margins(values(words)))

    is_fitted = len(svm.weights) > 0
    margin = (
        arrow_batch_udf(lambda: compute_margins, "double")("word")
        if is_fitted
        else F.lit(svm.bias)
    )
    scored = clean_counts.withColumn("margin", margin)
    hard_negatives = scored.orderBy(F.desc("margin"), F.desc("count"), "word").take(
        limit
    )
    return {row["word"]: row["count"] for row in hard_negatives}


def _refit_on_executor(
    spark: SparkSession,
    svm: KernelSvm,
    witnesses: Counter,
    negatives: dict[str, int],
    config: TrainingConfig,
) -> KernelSvm:
    """Refit on an executor and collect only the weights. ``config`` bounds the matrix sizes."""

    def fit_svm(_: pa.Array) -> pa.Array:
        fitted = _refit(svm, witnesses, negatives, config)
        return pa.array(
            [
                {
                    "bias": fitted.bias,
                    "keys": fitted.subsequences,
                    "weights": fitted.weights,
                }
            ]
        )

    return_type = "struct<bias: double, keys: array<long>, weights: array<double>>"
    single_row_df = spark.range(1, numPartitions=1)
    [row] = single_row_df.select(
        arrow_batch_udf(lambda: fit_svm, return_type)("id")
    ).collect()
    bias, keys, weights = row[0]
    return KernelSvm(config.kernel, np.array(keys, np.int64), np.array(weights), bias)


def _refit(
    svm: KernelSvm,
    witnesses: Counter,
    negatives: dict[str, int],
    config: TrainingConfig,
) -> KernelSvm:
    """Refit the SVM, using the most frequent insults and the hardest negatives as landmarks."""
    clean_words = list(negatives)
    hard_negatives = [
        clean_words[i] for i in np.argsort(-svm.margins(clean_words), kind="stable")
    ]
    insults = [word for word, _ in witnesses.most_common(config.landmarks // 2)]
    landmarks = list(dict.fromkeys([*insults, *hard_negatives]))[: config.landmarks]
    weights = np.concatenate(
        [np.sqrt([*witnesses.values()]), -np.sqrt([*negatives.values()])]
    )
    return fit_kernel_svm(
        config.kernel, [*witnesses, *clean_words], config.cost * weights, landmarks
    )


class _MaxMarginScorer:
    """Computes the maximum margin of each text in a batch, using a bounded token cache."""

    def __init__(self, model: ToxicityModel) -> None:
        self._machine = model.words
        self._joined = JoinedWordScorer(model.joins, MAX_WORD_LETTERS)
        self._known: dict[str, float] = {}

    def __call__(self, texts: pa.Array) -> pa.Array:
        cache = self._known
        if len(cache) > MAX_CACHED_TOKENS:
            cache.clear()
        bags = [_tokenize(text) for text in values(texts)]
        uncached = {
            token: _candidate_words(token)
            for token in set().union(*bags)
            if token not in cache
        }
        words = [word for word in set().union(*uncached.values()) if word not in cache]
        cache.update(zip(words, self._machine.margins(words).tolist()))
        for token, candidates in uncached.items():
            cache[token] = max(map(cache.__getitem__, candidates), default=-math.inf)
        margins = [max(map(cache.__getitem__, bag), default=-math.inf) for bag in bags]
        for token in uncached:
            if len(token) > 2 * MAX_WORD_LETTERS:
                del cache[token]
        return pa.array(self._joined.raised([" ".join(bag) for bag in bags], margins))


def _split_sentences(texts: pa.Array) -> pa.Array:
    def split_text(text: str) -> list[list[str]]:
        chunks = []
        for sentence in _SENTENCE_END.split(text):
            words = [
                word
                for token in _tokenize(sentence)
                for word in _candidate_words(token)
            ]
            starts = range(0, len(words), MAX_SENTENCE_WORDS)
            chunks += [words[start : start + MAX_SENTENCE_WORDS] for start in starts]
        return chunks

    return pa.array(map(split_text, values(texts)), pa.list_(pa.list_(pa.string())))


def _tokenize(text: str) -> list[str]:
    """Normalise, lowercase and split on whitespace, keeping a spaced "w o r d" as one token."""
    normalised = unicodedata.normalize("NFKC", f" {text}").lower()
    return _SPELLED_OUT.sub(
        lambda match: " " + match[1].replace(" ", "."), normalised
    ).split()


def _candidate_words(token: str) -> list[str]:
    """Return a token's candidate words: each run of letters, plus their concatenation."""
    if len(token) <= MAX_WORD_LETTERS and token.isalpha():
        return [token]
    runs = LETTER_RUN.findall(token)
    stride = MAX_WORD_LETTERS // 2
    return [
        word[start : start + MAX_WORD_LETTERS]
        for word in ([*runs, "".join(runs)] if len(runs) > 1 else runs)
        for start in range(0, max(len(word) - stride, 1), stride)
    ]
