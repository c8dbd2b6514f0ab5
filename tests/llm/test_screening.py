"""Tests that score-bound pruning has no false negatives, few false positives and exact scores."""

import numpy as np
import pytest

from starhash.llm.bm25 import Bm25Index, CorpusStatistics, flatten_term_lists
from starhash.llm.screening import ScoreBoundIndex

VOCABULARY_SIZE = 40_000


def build_screen_case(
    extra_texts: list[np.ndarray],
) -> tuple[ScoreBoundIndex, list[np.ndarray], np.ndarray]:
    """Return an index over Zipf-distributed texts plus ``extra_texts``, queries and exact scores."""
    rng = np.random.default_rng(8)
    texts = [
        rng.zipf(1.2, rng.integers(1, 400)) % 30_000 for _ in range(300)
    ] + extra_texts
    term_lists, counts = zip(*(np.unique(ids, return_counts=True) for ids in texts))
    sizes, terms = flatten_term_lists(term_lists)
    doc_freqs = np.bincount(terms, minlength=VOCABULARY_SIZE)
    statistics = CorpusStatistics(len(texts), np.mean([*map(len, texts)]), doc_freqs)
    impacts = statistics.impacts(sizes, terms, np.concatenate(counts))
    queries = [*term_lists[-40:], *[np.arange(VOCABULARY_SIZE)] * 42, np.arange(0)]
    scores = Bm25Index(term_lists, counts, statistics).search(queries)
    return ScoreBoundIndex(sizes, terms, impacts, VOCABULARY_SIZE), queries, scores


@pytest.mark.parametrize(
    "long_ones, length", [(0, 0), (1, 30_000), (12, 5400), (12, 16_000)]
)
@pytest.mark.parametrize("without_every", [2, 9])
def test_retains_all_pairs_at_or_above_threshold(long_ones, length, without_every):
    index, queries, scores = build_screen_case([np.arange(length)] * long_ones)
    eligible = np.arange(scores.shape[1]) % without_every != 1
    for thresholds in np.sort(scores)[:, [-1, -20, 0]].T:
        query_indices, doc_indices = index.reaching(queries, thresholds, eligible)
        is_candidate = np.zeros(scores.shape, bool)
        is_candidate[query_indices, doc_indices] = True
        assert (
            is_candidate[(scores >= thresholds[:, None]) & eligible].all()
            and not is_candidate[:, ~eligible].any()
        )
        assert np.array_equal(
            index.scores(queries, query_indices, doc_indices), scores[is_candidate]
        )


def test_prunes_most_pairs_below_threshold():
    index, queries, scores = build_screen_case([])
    thresholds = np.sort(scores[:40])[:, -10]
    query_indices, _ = index.reaching(
        queries[:40], thresholds, np.ones(scores.shape[1], bool)
    )
    assert 40 * 10 <= len(query_indices) < 40 * 20
