"""BM25 scoring for a corpus whose terms are token ids."""

from __future__ import annotations

import copy
import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starhash.llm.frames import values

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75
TOKEN_DTYPE = np.dtype("<u4")

# Impacts are rounded to multiples of this so that sums are exact and independent of addition order.
_SCORE_RESOLUTION = 2.0**-32
# For terms in more than this fraction of documents, a matrix product is faster than posting lists.
_DENSE_TERM_THRESHOLD = 1 / 16


class CorpusStatistics(NamedTuple):
    """Document count, mean document length and per-term document frequency (``holders``)."""

    documents: int
    mean_length: float
    holders: np.ndarray

    def impacts(
        self, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return each term's BM25 contribution, given flattened ``terms`` and per-document ``sizes``."""
        idf = np.log1p((self.documents - self.holders + 0.5) / (self.holders + 0.5))
        counts = counts.astype(float)
        impacts = idf.take(terms)
        denominator = np.repeat(
            K1 * (1 - B + B * segment_sums(counts, sizes) / self.mean_length), sizes
        )
        denominator += counts
        impacts *= counts
        impacts *= (K1 + 1) / _SCORE_RESOLUTION
        impacts /= denominator
        return np.multiply(
            np.rint(impacts, out=impacts), _SCORE_RESOLUTION, out=impacts
        )


class InvertedIndex:
    """An inverted index of term impacts, built from flattened ``terms`` and per-document ``sizes``.

    Terms in more than a ``dense_threshold`` fraction of the documents are stored as rows of a dense
    matrix; the others use posting lists.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        terms: np.ndarray,
        impacts: np.ndarray,
        vocab_size: int,
        dense_threshold: float = _DENSE_TERM_THRESHOLD,
    ) -> None:
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)
        doc_freqs = np.bincount(terms, minlength=vocab_size)
        is_dense = doc_freqs > dense_threshold * len(sizes)
        # All sparse terms map to row 0, a placeholder that is excluded from matrix products.
        self._slots = np.where(is_dense, np.cumsum(is_dense), 0)
        self._matrix = np.zeros((is_dense.sum() + 1, len(sizes)), order="F")
        slots = self._slots.take(terms)
        self._matrix.T.ravel()[doc_indices * len(self._matrix) + slots] = impacts
        sparse_indices = np.flatnonzero(slots == 0)
        term_order = sparse_indices[
            np.argsort(downcast_unsigned(terms[sparse_indices]), kind="stable")
        ]
        self._postings = doc_indices[term_order]
        self._impacts = impacts[term_order]
        self._is_listed = (doc_freqs > 0) & ~is_dense
        self._lists = np.cumsum(self._is_listed) - 1
        self._starts = np.append(0, np.cumsum(doc_freqs[self._is_listed]))

    def only(self, doc_mask: np.ndarray) -> Self:
        """Return the index restricted to the documents in ``doc_mask``, with scores unchanged."""
        subset = copy.copy(self)
        if doc_mask.all():
            return subset
        entries = np.flatnonzero(doc_mask.take(self._postings))
        prefix = np.s_[: doc_mask.sum()]
        subset._matrix = self._matrix.T[
            prefix if doc_mask[prefix].all() else doc_mask
        ].T
        subset._postings = (np.cumsum(doc_mask) - 1).take(self._postings.take(entries))
        subset._impacts = self._impacts.take(entries)
        subset._starts = entries.searchsorted(self._starts)
        return subset

    def search(self, queries: Sequence[np.ndarray]) -> np.ndarray:
        """Return a query-by-document score matrix. Each query is an array of distinct terms."""
        lengths, terms = flatten_term_lists(queries)
        scores = self._asked(lengths, terms)[:, 1:].astype(float) @ self._matrix[1:]
        self._add_postings(scores, lengths, terms)
        return scores

    def small_sums(
        self, queries: Sequence[np.ndarray], num_lanes: int, lane_bits: int
    ) -> np.ndarray:
        """Score queries like ``search``, for integer impacts whose sums fit in ``lane_bits`` bits.

        Each double packs ``num_lanes`` queries into separate bit fields, so one product scores them all.
        """
        lengths, terms = flatten_term_lists(queries)
        query_matrix = self._asked(
            np.append(lengths, np.zeros(-len(lengths) % num_lanes, int)), terms
        )
        lane_scales = np.ldexp(1.0, np.arange(num_lanes) * lane_bits)
        packed_queries = (lane_scales @ query_matrix.reshape(num_lanes, -1)).reshape(
            -1, len(self._matrix)
        )
        products = (packed_queries[:, 1:] @ self._matrix[1:]).astype(np.int64)
        scores = np.empty((len(query_matrix), products.shape[1]), self._impacts.dtype)
        for lane in np.split(scores, num_lanes):
            lane[:] = products
            products >>= lane_bits
        scores &= (1 << lane_bits) - 1
        self._add_postings(scores[: len(queries)], lengths, terms)
        return scores[: len(queries)]

    def _asked(self, lengths: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Multi-hot encode the flattened queries over the rows of the dense matrix."""
        query_matrix = np.zeros((len(lengths), len(self._matrix)), np.uint8)
        row_offsets = np.repeat(
            np.arange(0, query_matrix.size, len(self._matrix)), lengths
        )
        query_matrix.ravel()[row_offsets + self._slots.take(terms)] = 1
        return query_matrix

    def _add_postings(
        self, scores: np.ndarray, lengths: np.ndarray, terms: np.ndarray
    ) -> None:
        """Add the posting-list impacts for the flattened queries to ``scores`` in place."""
        sparse_indices = np.flatnonzero(self._is_listed.take(terms))
        list_ids = self._lists.take(terms.take(sparse_indices))
        sizes = np.diff(self._starts).take(list_ids)
        entries = ranges(self._starts.take(list_ids), sizes)
        offsets = np.append(0, np.cumsum(sizes))
        entries_per_query = np.diff(
            offsets.take(sparse_indices.searchsorted(np.cumsum(lengths))), prepend=0
        )
        flat_indices = np.repeat(
            np.arange(len(scores)) * scores.shape[1], entries_per_query
        )
        flat_indices += self._postings.take(entries)
        np.add.at(scores.ravel(), flat_indices, self._impacts.take(entries))


class Bm25Index(InvertedIndex):
    """A BM25 index over documents that may be a subset of the corpus described by ``statistics``.

    Each document is an array of token ids, or of distinct terms if ``counts`` is given.
    """

    def __init__(
        self,
        documents: Sequence[np.ndarray],
        counts: Sequence[np.ndarray] | None = None,
        statistics: CorpusStatistics | None = None,
    ) -> None:
        if counts is None:
            documents, counts = zip(
                *(np.unique(ids, return_counts=True) for ids in documents)
            )
        (sizes, terms), counts = flatten_term_lists(documents), np.concatenate(counts)
        if statistics is None:
            statistics = CorpusStatistics(
                len(sizes), counts.sum() / len(sizes), np.bincount(terms)
            )
        impacts = statistics.impacts(sizes, terms, counts)
        super().__init__(sizes, terms, impacts, len(statistics.holders))
        self._documents = documents

    def only(self, doc_mask: np.ndarray) -> Self:
        subset = super().only(doc_mask)
        subset._documents = list(itertools.compress(self._documents, doc_mask.tolist()))
        return subset

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score, using the seed document's terms as the query."""
        return self.search([self._documents[seed]])[0]


def compute_corpus_statistics(
    bags_df: DataFrame, lengths: np.ndarray
) -> CorpusStatistics:
    """Compute corpus statistics from each document's packed distinct ``terms`` and its length."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_freqs = np.bincount(
                np.frombuffer(b"".join(values(batch["terms"])), TOKEN_DTYPE)
            )
            yield pa.record_batch(
                {"term": np.flatnonzero(doc_freqs), "held": doc_freqs[doc_freqs > 0]}
            )

    partial_counts_df = bags_df.select("terms").mapInArrow(
        count_doc_freqs, "term long, held long"
    )
    terms, doc_freqs = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("term").sum("held").toArrow().columns
    )
    return CorpusStatistics(len(lengths), lengths.mean(), np.bincount(terms, doc_freqs))


def flatten_term_lists(
    term_lists: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each term list and the concatenation of all the lists."""
    return np.fromiter(map(len, term_lists), np.intp, len(term_lists)), np.concatenate(
        term_lists, dtype=np.intp
    )


def segment_sums(array: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``array`` with the given ``sizes``. Empty segments sum to 0."""
    totals = np.zeros(len(sizes))
    starts = np.cumsum(sizes) - sizes
    totals[sizes > 0] = np.add.reduceat(array, starts[sizes > 0])
    return totals


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    indices = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    indices += np.arange(len(indices))
    return indices


def downcast_unsigned(array: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return array.astype(np.min_scalar_type(array.max(initial=0)))
