"""Cheap BM25 upper bounds for pruning, and exact scoring of the few remaining candidate pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from starhash.llm.bm25 import InvertedIndex, flatten_term_lists, ranges, segment_sums

# Bounds are small integers, so one double can accumulate several queries' bounds without rounding.
_LANES, _LANE_BITS = 4, 13
_MAX_LANE_VALUE = (1 << _LANE_BITS) - 1
# For terms above this document frequency, a dense matrix product is faster than posting lists.
_DENSE_TERM_THRESHOLD = 1 / 32
# Exact scoring reads documents in fixed-width rows: terms per row, and rows per batch.
_ROW_TERMS, _ROWS_AT_ONCE = 64, 256


class ScoreBoundIndex:
    """Index of per-term BM25 impacts for consecutive documents with ``sizes`` distinct terms each.

    Impacts are quantised to integer units to compute the bounds. The total that a document's terms
    lose to rounding is added back regardless of which terms a query contains, so a bound is never
    below the exact score.
    """

    def __init__(
        self, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocab_size: int
    ) -> None:
        self._sizes = sizes
        self._terms = terms
        self._impacts = impacts
        # Rounding adds at most half a unit to an impact, and at most doubles it.
        capacity = np.maximum(_MAX_LANE_VALUE - sizes / 2, _MAX_LANE_VALUE / 2)
        self._unit = np.max(segment_sums(impacts, sizes) / capacity) or 1.0
        scaled = impacts / self._unit
        quantised = np.rint(scaled).astype(np.uint16)
        self._lost = np.ceil(
            segment_sums(np.maximum(scaled - quantised, 0), sizes)
        ).astype(np.uint16)
        self._index = InvertedIndex(
            sizes, terms, quantised, vocab_size, _DENSE_TERM_THRESHOLD
        )

    def reaching(
        self,
        queries: Sequence[np.ndarray],
        min_scores: np.ndarray,
        doc_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, document) index pairs that may reach the query's minimum score.

        Only documents in ``doc_mask`` are returned, and pairs are ordered by query.
        """
        # Selecting a prefix avoids copying the index, which is worth a few unneeded bounds.
        prefix_mask = np.logical_or.accumulate(doc_mask[::-1])[::-1]
        scan_mask = (
            prefix_mask if 4 * doc_mask.sum() > 3 * prefix_mask.sum() else doc_mask
        )
        bounds = self._index.only(scan_mask).small_sums(queries, _LANES, _LANE_BITS)
        bounds += self._lost[scan_mask]
        cutoffs = np.minimum(min_scores / self._unit, np.iinfo(np.uint16).max).astype(
            np.uint16
        )
        query_indices, positions = np.divmod(
            np.flatnonzero(bounds >= cutoffs[:, None]), bounds.shape[1]
        )
        doc_indices = np.flatnonzero(scan_mask)[positions]
        return query_indices[doc_mask[doc_indices]], doc_indices[doc_mask[doc_indices]]

    def scores(
        self,
        queries: Sequence[np.ndarray],
        query_indices: np.ndarray,
        doc_indices: np.ndarray,
    ) -> np.ndarray:
        """Return the exact score of each pair ``(query_indices[i], doc_indices[i])``."""
        columns, first_rows, row_counts, column_rows, impact_rows = self._in_rows
        lengths, terms = flatten_term_lists(queries)
        query_matrix = np.zeros((len(queries), columns.max() + 1), np.uint8)
        offsets = np.arange(0, query_matrix.size, query_matrix.shape[1])
        query_matrix.ravel()[
            np.repeat(offsets, lengths) + columns.take(terms, mode="clip")
        ] = 1
        row_counts = row_counts[doc_indices]
        rows = ranges(first_rows[doc_indices], row_counts)
        offsets = np.repeat(offsets[query_indices], row_counts)
        row_scores = np.empty(len(rows))
        for start in range(0, len(rows), _ROWS_AT_ONCE):
            batch = slice(start, start + _ROWS_AT_ONCE)
            flat_indices = column_rows.take(rows[batch], axis=0)
            flat_indices += offsets[batch, None]
            row_scores[batch] = np.vecdot(
                impact_rows.take(rows[batch], axis=0), query_matrix.take(flat_indices)
            )
        return segment_sums(row_scores, row_counts)

    @cached_property
    def _in_rows(self) -> tuple[np.ndarray, ...]:
        """Lay out the documents in fixed-width rows for exact scoring.

        Return the term-to-column mapping, each document's first row and row count, and the
        zero-padded rows of column indices and impacts.
        """
        # Terms that occur in no document, including out-of-range term ids, map to column 0.
        is_present = np.append(np.bincount(self._terms) > 0, False)
        columns = np.cumsum(is_present) * is_present
        row_counts = -(-self._sizes // _ROW_TERMS)
        first_rows = np.cumsum(row_counts) - row_counts
        shape = (row_counts.sum(), _ROW_TERMS)
        column_rows = np.zeros(shape, np.intp)
        impact_rows = np.zeros(shape)
        flat_indices = ranges(first_rows * _ROW_TERMS, self._sizes)
        column_rows.ravel()[flat_indices] = columns.take(self._terms)
        impact_rows.ravel()[flat_indices] = self._impacts
        return columns, first_rows, row_counts, column_rows, impact_rows
