"""Tests that BM25 block search matches brute force while scoring far fewer pairs."""

import copy
import pickle
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from starhash.llm import block_search
from starhash.llm.block_search import BlockSearch
from starhash.llm.bm25 import (
    TOKEN_DTYPE,
    Bm25Index,
    InvertedIndex,
    CorpusStatistics,
    compute_corpus_statistics,
)
from tests.support import make_df


@pytest.fixture(scope="module")
def texts() -> list[np.ndarray]:
    """Return token IDs for documents on four topics, with common and rare terms.

    Includes mixed-topic documents, many duplicates and documents containing only the EOS token.
    """
    rng = random.Random(6)

    def generate_tokens(topic: int) -> list[int]:
        topic_terms = rng.choices(
            range(100 * topic, 100 * topic + 40), k=rng.randint(20, 90)
        )
        return [
            *topic_terms,
            *rng.choices(range(2, 9), k=5),
            rng.randrange(1000, 70_000),
        ]

    regular_docs = [generate_tokens(rng.randint(1, 4)) for _ in range(3000)]
    edge_cases = (
        [regular_docs[i] + regular_docs[i + 1][:3] for i in range(20)]
        + [regular_docs[0]] * 200
        + [[]] * 3
    )
    return [np.array([*ids, 1], TOKEN_DTYPE) for ids in regular_docs + edge_cases]


@pytest.fixture(scope="module")
def search(spark, texts) -> BlockSearch:
    term_counts = enumerate(np.unique(ids, return_counts=True) for ids in texts)
    rows = [
        (-i, terms.tobytes(), counts.astype(TOKEN_DTYPE).tobytes())
        for i, (terms, counts) in term_counts
    ]
    term_counts = make_df(spark, rows, "row long, terms binary, counts binary")
    doc_numbers_df = make_df(
        spark, [(-i, i) for i in range(len(texts))], "row long, number long"
    )
    return BlockSearch(
        term_counts,
        doc_numbers_df,
        compute_corpus_statistics(term_counts, np.array([*map(len, texts)])),
    )


@pytest.mark.parametrize(
    "depth, share", [(1, None), (100, None), (100, 3), (5000, None)]
)
def test_best_matches_equal_brute_force(search, texts, monkeypatch, depth, share):
    if share:
        monkeypatch.setattr(block_search, "_share", lambda *_: share)
    seeds = np.array([*range(0, len(texts), 43), len(texts) - 1])
    eligible = np.arange(len(texts)) % 3 > 0
    actual = search.best_matches(seeds, eligible, depth)
    index = Bm25Index(texts)
    assert sorted(actual) == seeds.tolist()
    for seed, matches in actual.items():
        ranked = np.argsort(-index.scores(seed), kind="stable")
        assert matches.tolist() == ranked[eligible[ranked]][:depth].tolist()


def test_most_pairs_are_pruned_before_scoring(search, texts, monkeypatch):
    batches = search._blocks.toArrow().to_batches()
    pair_counts = []
    original_search = Bm25Index.search

    def search_spy(index: Bm25Index, queries: list[np.ndarray]) -> np.ndarray:
        scores = original_search(index, queries)
        pair_counts.append(scores.size)
        return scores

    monkeypatch.setattr(Bm25Index, "search", search_spy)
    [query_batch] = block_search._extract_seed_queries(
        np.arange(0, 3000, 10), TOKEN_DTYPE, batches
    )
    queries = (
        query_batch["terms"].to_pylist(),
        TOKEN_DTYPE,
        query_batch["topic"].to_numpy(),
        search._cores,
    )
    fake_broadcast = SimpleNamespace(
        value=(*queries, search._statistics, np.ones(len(texts), bool))
    )
    assert list(block_search._search_blocks(fake_broadcast, 5, batches))
    assert 0 < sum(pair_counts) < len(query_batch) * len(texts) / 2


def test_broadcasts_can_be_unpickled_without_this_package(
    spark, search, texts, monkeypatch
):
    payloads = []
    original_broadcast = spark.sparkContext.broadcast

    def broadcast_spy(value):
        payloads.append(pickle.dumps(value))
        return original_broadcast(value)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    search.best_matches(np.array([0]), np.ones(len(texts), bool), 1)
    assert payloads and not any(b"starhash" in payload for payload in payloads)


@pytest.mark.parametrize("long_one_is_used", [False, True])
def test_long_document_does_not_prevent_pruning_of_adjacent_short_documents(
    monkeypatch, long_one_is_used
):
    texts = [np.arange(i % 7, 40 + i % 7, dtype=TOKEN_DTYPE) for i in range(1024)]
    texts += [np.arange(300, dtype=TOKEN_DTYPE)] + [np.array([300], TOKEN_DTYPE)] * 511
    statistics = CorpusStatistics(
        len(texts), np.mean([*map(len, texts)]), np.bincount(np.concatenate(texts))
    )
    columns = {
        "number": range(len(texts)),
        "terms": [ids.tobytes() for ids in texts],
        "counts": [np.ones_like(ids).tobytes() for ids in texts],
        "topic": [0] * len(texts),
    }
    core_terms = np.ones((1, 301), bool)
    eligible = np.ones(len(texts), bool)
    eligible[1024] = not long_one_is_used
    pair_counts = []
    original_search = Bm25Index.search

    def search_spy(index: Bm25Index, queries: list[np.ndarray]) -> np.ndarray:
        scores = original_search(index, queries)
        pair_counts.append(scores.size)
        return scores

    monkeypatch.setattr(Bm25Index, "search", search_spy)
    queries = [texts[0].tobytes()], TOKEN_DTYPE, np.array([0]), core_terms
    blocks = block_search._blocks(statistics, core_terms, [pa.record_batch(columns)])
    fake_broadcast = SimpleNamespace(value=(*queries, statistics, eligible))
    assert list(block_search._search_blocks(fake_broadcast, 5, blocks))
    assert sum(pair_counts) == np.count_nonzero(eligible[:1025])


@pytest.mark.parametrize("run_bytes", [1, 20_000, 1 << 30])
@pytest.mark.parametrize("every", [5, 3000])
def test_retain_drops_used_documents_and_still_matches_brute_force(
    search, texts, monkeypatch, every, run_bytes
):
    monkeypatch.setattr(block_search, "_RUN_BYTES", run_bytes)
    doc_numbers = np.arange(len(texts))
    filtered_search = copy.copy(search)
    retained = doc_numbers % every == 0
    eligible = doc_numbers % (2 * every) == 0
    filtered_search.retain(retained)
    blocks = block_search.Block.read(filtered_search._blocks.toArrow().to_batches())
    assert sorted(number for block in blocks for number in block.numbers) == [
        *doc_numbers[retained]
    ]
    actual = filtered_search.best_matches(doc_numbers[retained], eligible, 10)
    index = Bm25Index(texts)
    assert sorted(actual) == [*doc_numbers[retained]]
    for seed, matches in actual.items():
        ranked = np.argsort(-index.scores(seed), kind="stable")
        assert matches.tolist() == ranked[eligible[ranked]][:10].tolist()


def test_index_subset_preserves_scores(texts):
    index = Bm25Index(texts)
    mask = np.arange(len(texts)) % 7 == 3
    queries = [np.unique(ids) for ids in texts[::100]] + [np.array([], TOKEN_DTYPE)]
    assert np.array_equal(
        index.only(mask).search(queries), index.search(queries)[:, mask]
    )
    assert np.array_equal(index.only(mask).scores(1), index.scores(10)[mask])


@pytest.mark.parametrize("copies", [0, 600])
def test_similarly_weighted_documents_are_screened_and_match_brute_force(
    monkeypatch, copies
):
    rng = np.random.default_rng(7)
    texts = [
        np.sort(rng.choice(400, 60, replace=False)).astype(TOKEN_DTYPE)
        for _ in range(8192)
    ]
    texts += [texts[0]] * copies
    statistics = CorpusStatistics(len(texts), 60.0, np.bincount(np.concatenate(texts)))
    expected = np.argsort(-Bm25Index(texts).search(texts[:6]), kind="stable")[:, :5]
    columns = {
        "number": range(len(texts)),
        "terms": [ids.tobytes() for ids in texts],
        "counts": [np.ones_like(ids).tobytes() for ids in texts],
        "topic": [0] * len(texts),
    }
    core_terms = np.ones((1, 400), bool)
    eligible = np.ones(len(texts), bool)
    pair_counts = []
    original_search = Bm25Index.search

    def search_spy(index: Bm25Index, queries: list[np.ndarray]) -> np.ndarray:
        scores = original_search(index, queries)
        pair_counts.append(scores.size)
        return scores

    monkeypatch.setattr(Bm25Index, "search", search_spy)
    queries = columns["terms"][:6], TOKEN_DTYPE, np.zeros(6, int), core_terms
    blocks = block_search._blocks(statistics, core_terms, [pa.record_batch(columns)])
    fake_broadcast = SimpleNamespace(value=(*queries, statistics, eligible))
    [result_batch] = block_search._search_blocks(fake_broadcast, 5, blocks)
    keys = np.sort(
        np.frombuffer(result_batch["keys"][0].as_py(), np.int64).reshape(6, 5)
    )[:, ::-1]
    assert np.array_equal(~keys & block_search._low_bits(eligible), expected)
    assert sum(pair_counts) < 6 * len(texts) / 4


def test_most_pairs_are_neither_screened_nor_scored(search, texts, monkeypatch):
    batches = search._blocks.toArrow().to_batches()
    pair_counts = []
    original_add_postings = InvertedIndex._add_postings

    def add_postings_spy(
        index: InvertedIndex, scores: np.ndarray, *queries: np.ndarray
    ) -> None:
        pair_counts.append(scores.size)
        original_add_postings(index, scores, *queries)

    monkeypatch.setattr(InvertedIndex, "_add_postings", add_postings_spy)
    [query_batch] = block_search._extract_seed_queries(
        np.arange(0, 3000, 10), TOKEN_DTYPE, batches
    )
    queries = (
        query_batch["terms"].to_pylist(),
        TOKEN_DTYPE,
        query_batch["topic"].to_numpy(),
        search._cores,
    )
    fake_broadcast = SimpleNamespace(
        value=(*queries, search._statistics, np.ones(len(texts), bool))
    )
    assert list(block_search._search_blocks(fake_broadcast, 5, batches))
    assert 0 < sum(pair_counts) < len(query_batch) * len(texts) / 2
