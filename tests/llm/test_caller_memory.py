"""Tests that large intermediate data stays on the executors and out of driver memory."""

import random
import tracemalloc
from collections.abc import Callable

from starhash.llm import queries
from starhash.llm.tokenizing import tokenize
from starhash.llm.toxicity import TrainingConfig, fit_toxicity
from tests.llm.corpus import documents, generate_text
from tests.support import make_df


def measure_peak_memory_mb(func: Callable) -> tuple:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_fit_toxicity_does_not_build_kernel_matrix_on_driver(spark):
    rng = random.Random(1)
    # The texts and the insult are synthetic test data.
    rows = [(generate_text(rng, 150), 0) for _ in range(100)]
    rows += [
        (f"{generate_text(rng, 20)} nitwit {generate_text(rng, 20)}", 1)
        for _ in range(25)
    ]
    labelled_df = make_df(spark, rows, "text string, label int")
    model, peak_mb = measure_peak_memory_mb(
        lambda: fit_toxicity(labelled_df, TrainingConfig(passes=1))
    )
    assert model.words.margins(["nitwit"])[0] > 0
    assert peak_mb < 10


def test_tokenize_does_not_build_tokenizer_on_driver(spark):
    docs_df = documents(spark, [(1, "two words")])
    path = queries.tokenizer_path("word_bpe_49k.json")
    tokenized_df, peak_mb = measure_peak_memory_mb(lambda: tokenize(docs_df, path))
    assert tokenized_df.first().ids
    assert peak_mb < 10
