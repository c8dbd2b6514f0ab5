"""Tests for the string kernel and toxicity classifier. All insults are synthetic test data."""

import itertools
import math
import random
import shutil
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starhash.llm import joined_words, queries
from starhash.llm.labels import to_binary_labels, sample_labelled_documents
from starhash.llm.string_kernel import SubsequenceKernel
from starhash.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import documents, held_out_f1, generate_text
from tests.support import data_dir, make_df, collect_sorted_rows

INSULTS = ["nitwit", "numbskull", "dimwit", "scoundrel"]


@pytest.fixture(scope="module")
def machine(spark):
    rng = random.Random(8)
    rows = [(generate_text(rng, 9), 0) for _ in range(600)] + [
        (None, 1),
        ("", 0),
        ("kebo", None),
    ]
    for insult in INSULTS * 15:
        words = generate_text(rng, 8).split()
        rows.append((" ".join([*words[:4], insult, *words[4:]]), 1))
    return fit_toxicity(make_df(spark, rows + rows[:5], "text string, label int"))


def scores(spark, model, texts: list) -> list[float]:
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [score for _, score in collect_sorted_rows(scored_df, "doc_id", "score")]


def test_kernel_matches_reference_implementation():
    def extract_features(word: str) -> Counter:
        padded, weights = f"^{word}$", Counter()
        for indices in itertools.combinations(range(len(padded)), 3):
            if (gap := indices[2] - indices[0] - 2) <= 3:
                weights["".join(padded[i] for i in indices)] += 0.7**gap
        return weights

    def dot_product(left: str, right: str) -> float:
        return sum(
            value * extract_features(right)[key]
            for key, value in extract_features(left).items()
        )

    words = ["a", "banana", "bandana", "cat", "cart", "été", "𠀀𠀁a"]
    norms = {word: math.sqrt(dot_product(word, word)) for word in words}
    expected = [[dot_product(a, b) / norms[a] / norms[b] for b in words] for a in words]
    np.testing.assert_allclose(
        SubsequenceKernel().gram(words, words), expected, atol=1e-12
    )


def test_flags_obfuscated_insults_but_not_clean_text(spark, machine):
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "d i m w i t",
        "numb-skull",
        "scounxdrel",
        "numbsskull",
    ]
    assert (
        min(scores(spark, machine, [f"Bade {word} kela." for word in obfuscated]))
        >= 0.3
    )
    rng = random.Random(9)
    assert (
        max(scores(spark, machine, [generate_text(rng, 200) for _ in range(50)])) < 0.3
    )


def test_flags_insults_split_by_whitespace(spark, machine):
    # The split spellings are synthetic test data.
    split_insults = [
        "nit wit",
        "di mw it",
        "num  bsk\tull",
        "sco un\ndr el",
        "n  i  t  w  i  t",
    ]
    assert (
        min(scores(spark, machine, [f"Bade {word} kela." for word in split_insults]))
        > 0.9
    )


def test_pruned_joined_word_scores_match_brute_force(machine, monkeypatch):
    monkeypatch.setattr(joined_words, "_RUNS_AT_ONCE", 50)
    machine, rng = machine.joins, random.Random(11)
    fragments = [
        "nit",
        "wit",
        "dim",
        "s",
        "kull",
        "numb",
        "bade",
        "ke",
        "la",
        "é",
        "𠀀",
        "zzzz",
    ]
    texts = [rng.choices(fragments, k=rng.randint(0, 12)) for _ in range(200)]
    expected = []
    for words in texts:
        spans = itertools.combinations(range(len(words)), 2)
        candidates = ["".join(words[first : last + 1]) for first, last in spans]
        expected.append(
            machine.margins([word for word in candidates if len(word) <= 24]).max(
                initial=-9
            )
        )
    actual = joined_words.JoinedWordScorer(machine, 24).raised(
        list(map(" ".join, texts)), [-9] * 200
    )
    np.testing.assert_allclose(actual, expected)


def test_learns_toxic_phrase_made_of_benign_words(spark):
    rng = random.Random(12)

    def add_context(phrase: str) -> str:
        return f"{generate_text(rng, 4)[:-1]} {phrase} {generate_text(rng, 4).lower()}"

    # "soggy turnip" is a synthetic insult.
    rows = [(add_context(word), 0) for word in ["soggy", "turnip"] * 200]
    rows += [(add_context("soggy turnip"), 1) for _ in range(30)]
    model = fit_toxicity(make_df(spark, rows, "text string, label int"))
    actual = scores(
        spark, model, list(map(add_context, ["soggy turnip", "soggy", "turnip"]))
    )
    assert actual[0] > 0.7 and max(actual[1:]) < 0.3


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark, machine):
    long_text = generate_text(random.Random(10), 100_000)
    texts = [None, "", "12 !", "nitwit", "nitwit", f"{long_text} nitwit", "z" * 99_999]
    actual = scores(spark, machine, texts)
    assert actual[:3] == [0, 0, 0]
    assert actual[3] == actual[4] == actual[5] > 0.9 > 0.3 > actual[6]
    assert scores(spark, machine, []) == []


def test_model_trained_on_single_class_does_not_flag_text(spark):
    model = fit_toxicity(make_df(spark, [("a nitwit", 1)], "text string, label int"))
    assert scores(spark, model, ["a nitwit"])[0] < 0.3


def test_labels_are_deduplicated_and_sample_size_is_capped(spark):
    rows = [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (4, 7), (5, 0)]
    labels_df = to_binary_labels(
        make_df(spark, rows, "doc_id long, toxic int"), "toxic"
    )
    assert collect_sorted_rows(labels_df) == [(1, 1), (3, 0), (5, 0)]
    docs_df = spark.range(9).select(
        F.col("id").alias("doc_id"), F.lit("a").alias("text")
    )
    assert sample_labelled_documents(docs_df, labels_df, 2).count() == 2


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, monkeypatch):
    shutil.copy(f"{data_dir('sf0.001')}/documents.parquet", tmp_path)
    labels = pd.read_parquet(tmp_path / "documents.parquet", columns=["doc_id"])
    labels["toxic"] = [
        int(zlib.crc32(b"%d" % doc_id) % 4 == 2) for doc_id in labels.doc_id
    ]
    labels.to_parquet(tmp_path / "labels.parquet")
    monkeypatch.setattr(queries, "fit_toxicity", lambda labelled_df: labelled_df)
    training_df = queries.train_toxicity_model(spark, str(tmp_path))
    assert training_df.columns == ["text", "label"]
    assert collect_sorted_rows(training_df, "label") == [(0,)] * int(
        (labels.toxic == 0).sum()
    )


def test_held_out_f1_exceeds_threshold(spark):
    predictions_df = queries.toxicity_scores(spark, data_dir("sf0.1"))
    assert held_out_f1(predictions_df, "sf0.1", "toxic", rare=1) > 0.85
