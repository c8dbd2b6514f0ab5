"""Exact top-k BM25 search over a full corpus, using score upper bounds to prune documents.

Documents are distributed evenly across tasks. Each task stores them in blocks of one topic and
similar weight, in descending weight order, so that high-scoring matches are found early. A query
searches its own topic first, and a document is a candidate only if its score upper bound reaches
the query's lowest retained score. Queries with similar candidate counts are screened together with
tighter bounds, and the remaining candidates are scored exactly. Topics and blocks affect only how
much is pruned, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhash.llm.bm25 import (
    TOKEN_DTYPE,
    Bm25Index,
    CorpusStatistics,
    flatten_term_lists,
    downcast_unsigned,
    segment_sums,
)
from starhash.llm.frames import collect_as_arrow, materialize_ordered, values
from starhash.llm.screening import ScoreBoundIndex

NUM_TOPICS = 8
# Approximate number of documents used to fit topics, sampled evenly across the corpus.
TOPIC_SAMPLE_SIZE = 2048
DOCUMENTS_PER_BLOCK = 512

# A topic's core terms are those that occur in more than this fraction of its documents.
_CORE_TERM_FRACTION = 1 / 32
_TOPIC_ITERATIONS = 8
_QUERY_BATCH_SIZE = 256
# The overhead of an additional query group is about the cost of scoring this many queries.
_GROUP_COST = 24
# Scoring one query-document pair individually costs about as much as this many in a batch.
_PAIR_COST = 12
# A topic's filtered blocks are concatenated until they reach either of these sizes.
_JOINED_DOCUMENTS, _JOINED_TERMS = 1024, 1 << 18
# Approximate size of the blocks that a task holds in memory at once.
_RUN_BYTES = 32 << 20
_REWRITE_FRACTION = 1 / 4


class Topics(NamedTuple):
    """A unit-length centroid and a core-term mask for each topic."""

    centres: np.ndarray
    cores: np.ndarray

    @classmethod
    def fit(cls, documents: Sequence[np.ndarray], vocab_size: int) -> Topics:
        """Fit topics with spherical k-means on each document's distinct terms."""
        sizes, terms = flatten_term_lists(documents)
        assignments = np.arange(len(sizes)) % NUM_TOPICS
        for _ in range(_TOPIC_ITERATIONS):
            flat_indices = np.repeat(assignments * vocab_size, sizes) + terms
            doc_freqs = np.bincount(
                flat_indices, minlength=NUM_TOPICS * vocab_size
            ).reshape(NUM_TOPICS, -1)
            centroids = doc_freqs / np.maximum(
                np.linalg.norm(doc_freqs, axis=1, keepdims=True), 1
            )
            cores = (
                doc_freqs
                > _CORE_TERM_FRACTION
                * np.bincount(assignments, minlength=NUM_TOPICS)[:, None]
            )
            topics = cls(centroids.astype(np.float32), cores)
            assignments = topics.nearest(sizes, terms)
        return topics

    def nearest(self, sizes: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return each document's nearest topic, given flattened ``terms`` and per-document ``sizes``."""
        return np.argmax(
            [segment_sums(centroid.take(terms), sizes) for centroid in self.centres],
            axis=0,
        )


class Block(NamedTuple):
    """Documents of one topic, stored contiguously with their score upper bounds.

    ``weights`` holds each document's score for each topic's core terms, followed by its score for
    all terms, rounded up. ``peaks`` holds the maximum impact of each term in ``vocabulary``.
    """

    topic: np.ndarray
    numbers: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    weights: np.ndarray
    vocabulary: np.ndarray
    peaks: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for dtypes, *arrays in zip(*batch.columns):
                buffers = (array.as_buffer() for array in arrays)
                yield cls(*map(np.frombuffer, buffers, dtypes.as_py().split()))

    def row(self) -> pa.RecordBatch:
        dtypes = " ".join(array.dtype.str for array in self)
        arrays = {name: [array.tobytes()] for name, array in self._asdict().items()}
        return pa.record_batch({"types": [dtypes]} | arrays)

    def each(
        self, column: np.ndarray, selection: np.ndarray | slice = np.s_[:]
    ) -> list[np.ndarray]:
        """Split ``terms`` or ``counts`` into one array per selected document."""
        ends = np.cumsum(self.sizes)[selection]
        spans = zip((ends - self.sizes[selection]).tolist(), ends.tolist())
        return [column[start:end] for start, end in spans]

    def only(self, doc_mask: np.ndarray) -> Block:
        """Filter the block by ``doc_mask``. ``peaks`` is unchanged and remains a valid upper bound."""
        term_mask = np.repeat(doc_mask, self.sizes)
        return self._replace(
            numbers=self.numbers[doc_mask],
            sizes=self.sizes[doc_mask],
            terms=self.terms[term_mask],
            counts=self.counts[term_mask],
            weights=self.weights.reshape(len(doc_mask), -1)[doc_mask].ravel(),
        )

    def joined(self, other: Block) -> Block:
        """Concatenate two blocks. A term that occurs in both has duplicate entries in ``peaks``."""
        return Block(self.topic, *map(np.concatenate, zip(self[1:], other[1:])))

    def inverted(self, statistics: CorpusStatistics) -> Bm25Index:
        """Build an inverted index for exact scoring of the block's documents."""
        return Bm25Index(self.each(self.terms), self.each(self.counts), statistics)

    def screen(self, statistics: CorpusStatistics) -> ScoreBoundIndex:
        """Build an index of score upper bounds, which are cheaper to compute than exact scores."""
        terms = self.terms.astype(np.intp)
        impacts = statistics.impacts(self.sizes, terms, self.counts)
        return ScoreBoundIndex(self.sizes, terms, impacts, len(statistics.holders))


class QueryBatch:
    """Queries as lists of distinct terms, each with a topic whose core should cover most of them."""

    def __init__(
        self, terms: Sequence[np.ndarray], topics: np.ndarray, cores: np.ndarray
    ) -> None:
        self.terms = terms
        self.topics = topics
        self._vocabulary = cores.shape[1]
        non_core_terms = [
            query[~cores[topic].take(query)]
            for query, topic in zip(terms, topics.tolist())
        ]
        self._stray_sizes, self._strays = flatten_term_lists(non_core_terms)

    def of(self, rows: np.ndarray) -> list[np.ndarray]:
        """Return the terms of each query in ``rows``."""
        return [self.terms[row] for row in rows.tolist()]

    def stray_bounds(self, block: Block) -> np.ndarray:
        """Return an upper bound on the score from each query's non-core terms within the block."""
        max_impacts = np.zeros(self._vocabulary)
        np.maximum.at(max_impacts, block.vocabulary, block.peaks)
        return segment_sums(max_impacts.take(self._strays), self._stray_sizes)


class _TopMatches:
    """The sort ``keys`` of each query's running top-k matches. Each row's smallest key is first."""

    def __init__(
        self,
        queries: QueryBatch,
        statistics: CorpusStatistics,
        share: int,
        tiebreak_mask: int,
    ) -> None:
        self.keys = np.full((len(queries.terms), share), -1)
        self._queries = queries
        self._statistics = statistics
        self._low_bits = tiebreak_mask

    def search(self, block: Block, query_mask: np.ndarray) -> None:
        """Search the block and update the top matches of the queries selected by ``query_mask``."""
        index = bound_index = None
        for rows, candidate_mask in self._hopeful(block, query_mask):
            # Screening needs nonzero thresholds to prune, and its index is not worth building for one query.
            if (bound_index or len(rows) > 1) and self._floors(rows).all():
                bound_index = bound_index or block.screen(self._statistics)
                if self._screened(bound_index, block.numbers, rows, candidate_mask):
                    continue
            index = index or block.inverted(self._statistics)
            scores = index.only(candidate_mask).search(self._queries.of(rows))
            improved = scores.max(axis=1) >= self._floors(rows)
            self._keep(
                rows[improved],
                self._keys(scores[improved], block.numbers[candidate_mask]),
            )

    def _hopeful(
        self, block: Block, query_mask: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of query indices, each with a mask of its candidate documents."""
        *core_weights, total_weights = block.weights.reshape(
            len(block.numbers), -1
        ).T.astype(float, order="C")
        non_core_bounds = self._queries.stray_bounds(block)
        for topic, weights in enumerate(core_weights):
            rows = np.flatnonzero(query_mask & (self._queries.topics == topic))
            upper_bounds = np.minimum(
                weights.max() + non_core_bounds[rows], total_weights.max()
            )
            rows = rows[
                self._keys(upper_bounds, block.numbers.min()) > self.keys[rows, 0]
            ]
            thresholds = self._floors(rows)
            core_thresholds = thresholds - non_core_bounds[rows]
            pruned_counts = np.sort(total_weights).searchsorted(thresholds), np.sort(
                weights
            ).searchsorted(core_thresholds)
            for group in _group_queries(
                len(total_weights) - np.maximum(*pruned_counts)
            ):
                candidate_mask = (total_weights >= thresholds[group].min()) & (
                    weights >= core_thresholds[group].min()
                )
                if candidate_mask.any():
                    yield rows[group], candidate_mask

    def _screened(
        self,
        bound_index: ScoreBoundIndex,
        numbers: np.ndarray,
        rows: np.ndarray,
        candidate_mask: np.ndarray,
    ) -> bool:
        """Score and merge the pairs that pass screening; return False if batch scoring is cheaper."""
        query_indices, doc_indices = bound_index.reaching(
            self._queries.of(rows), self._floors(rows), candidate_mask
        )
        if _PAIR_COST * len(doc_indices) > len(rows) * np.count_nonzero(candidate_mask):
            return False
        if len(doc_indices):
            unique_queries, offsets, query_indices = np.unique(
                query_indices, return_index=True, return_inverse=True
            )
            scores = bound_index.scores(
                self._queries.of(rows[unique_queries]), query_indices, doc_indices
            )
            positions = np.arange(len(doc_indices)) - offsets[query_indices]
            keys = np.full((len(unique_queries), positions.max() + 1), -1)
            keys[query_indices, positions] = self._keys(scores, numbers[doc_indices])
            self._keep(rows[unique_queries], keys)
        return True

    def _floors(self, rows: np.ndarray) -> np.ndarray:
        """Return each query's score threshold, below which a document cannot enter its top k."""
        return (np.maximum(self.keys[rows, 0], 0) & ~self._low_bits).view(float)

    def _keys(self, scores: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        return (scores.view(np.int64) | self._low_bits) - numbers

    def _keep(self, rows: np.ndarray, new_keys: np.ndarray) -> None:
        keys = np.hstack([self.keys[rows], new_keys])
        k = self.keys.shape[1]
        keys.partition(-k)
        self.keys[rows] = keys[:, -k:]


class BlockSearch:
    """A search index over the full corpus, materialized in the cluster's shared directory.

    ``bags_df`` has each document's ``row`` and its packed ``terms`` and ``counts``; ``numbers``
    maps each ``row`` to a zero-based document ``number``.
    """

    def __init__(
        self, bags_df: DataFrame, numbers: DataFrame, statistics: CorpusStatistics
    ) -> None:
        self._context = bags_df.sparkSession.sparkContext
        self._statistics = statistics
        sample_stride = math.ceil(statistics.documents / TOPIC_SAMPLE_SIZE)
        sampled_rows_df = F.broadcast(
            numbers.filter(F.col("number") % sample_stride == 0).select("row")
        )
        sample = bags_df.join(sampled_rows_df, "row").select("terms").toArrow()
        topics = Topics.fit(_unpack_arrays(sample["terms"]), len(statistics.holders))
        self._cores = topics.cores

        min_blocks = math.ceil(statistics.documents / DOCUMENTS_PER_BLOCK)
        self._tasks = min(self._context.defaultParallelism, min_blocks)
        assigned_df = (
            bags_df.join(numbers, "row")
            .select("number", "terms", "counts")
            .mapInArrow(
                partial(_assign_topics, statistics, topics),
                "number long, terms binary, counts binary, topic long, weight double",
            )
        )
        partitioned_df = assigned_df.repartition(self._tasks)
        sorted_df = partitioned_df.sortWithinPartitions(F.desc("weight"), "number")
        schema = ", ".join(
            ["types string", *(f"{name} binary" for name in Block._fields)]
        )
        blocks_df = sorted_df.mapInArrow(
            partial(_blocks, statistics, topics.cores), schema
        )
        self._blocks = materialize_ordered(blocks_df)
        self._held = statistics.documents

    def retain(self, doc_mask: np.ndarray) -> None:
        """Declare that only documents in ``doc_mask`` will be seeds or eligible in later searches.

        Every search scans the whole index, so it is compacted once most of it is no longer needed.
        """
        if (count := np.count_nonzero(doc_mask)) > _REWRITE_FRACTION * self._held:
            return
        blocks_df = self._blocks.mapInArrow(
            lambda batches: map(Block.row, _filter_blocks(doc_mask, batches)),
            self._blocks.schema,
        )
        self._blocks, self._held = materialize_ordered(blocks_df), count

    def best_matches(
        self, seeds: np.ndarray, eligible: np.ndarray, top_k: int
    ) -> dict[int, np.ndarray]:
        """Return the ``top_k`` ``eligible`` documents for each seed, in descending score order.

        Ties go to the smaller document number. In the first pass, each task returns slightly more
        than its expected share of the top k. Seeds for which a task may have truncated a match are
        searched again with the full ``top_k`` per task.
        """
        top_k = min(top_k, int(np.count_nonzero(eligible)))
        if not top_k:
            return {seed: seeds[:0] for seed in seeds.tolist()}
        matches = self._certain_matches(
            seeds, eligible, top_k, _share(top_k, self._tasks)
        )
        if incomplete_seeds := [
            seed for seed, ranked in matches.items() if len(ranked) < top_k
        ]:
            matches |= self._certain_matches(
                np.array(incomplete_seeds), eligible, top_k, top_k
            )
        return matches

    def _certain_matches(
        self, seeds: np.ndarray, eligible: np.ndarray, top_k: int, share: int
    ) -> dict[int, np.ndarray]:
        term_type, number_type = map(
            np.min_scalar_type, (self._cores.shape[1], len(eligible))
        )
        query_table = self._blocks.mapInArrow(
            partial(_extract_seed_queries, seeds, term_type),
            "number long, topic long, terms binary",
        ).toArrow()
        queries = (
            values(query_table["terms"]),
            term_type,
            query_table["topic"].to_numpy(),
            self._cores,
        )
        # Use plain tuples: a broadcast omits class definitions, and executors may not have this package.
        shared = self._context.broadcast((*queries, tuple(self._statistics), eligible))
        partial_matches_df = self._blocks.mapInArrow(
            partial(_search_blocks, shared, share), "first long, size long, keys binary"
        )
        tiebreak_mask = _low_bits(eligible)

        def merge_top_k(partial_matches: pa.Table) -> pa.Table:
            start = partial_matches["first"][0].as_py()
            size = partial_matches["size"][0].as_py()
            task_keys = [
                keys.reshape(size, -1)
                for keys in _unpack_arrays(partial_matches["keys"], np.int64)
            ]
            cutoff_keys = np.max(
                [keys.min(axis=1) for keys in task_keys], axis=0, initial=0
            )
            keys = np.sort(np.hstack(task_keys))[:, ::-1][:, :top_k]
            numbers = (tiebreak_mask - (keys & tiebreak_mask)).astype(number_type)
            lengths = np.count_nonzero(keys >= cutoff_keys[:, None], axis=1)
            ranked = [row[:length].tobytes() for row, length in zip(numbers, lengths)]
            return pa.table({"query": np.arange(start, start + size), "ranked": ranked})

        groups = partial_matches_df.repartition(self._tasks, "first").groupBy("first")
        rankings = collect_as_arrow(
            groups.applyInArrow(merge_top_k, "query long, ranked binary")
        )
        shared.destroy()
        numbers = query_table["number"].take(rankings["query"]).to_pylist()
        return dict(zip(numbers, _unpack_arrays(rankings["ranked"], number_type)))


def _assign_topics(
    statistics: CorpusStatistics, topics: Topics, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each document's ``topic`` and ``weight``, the sum of its term impacts."""
    for batch in filter(len, batches):
        sizes, terms = flatten_term_lists(_unpack_arrays(batch["terms"]))
        counts = np.frombuffer(b"".join(values(batch["counts"])), TOKEN_DTYPE)
        weights = segment_sums(statistics.impacts(sizes, terms, counts), sizes)
        with_topics = batch.append_column(
            "topic", pa.array(topics.nearest(sizes, terms))
        )
        yield with_topics.append_column("weight", pa.array(weights))


def _blocks(
    statistics: CorpusStatistics, cores: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each topic's documents into blocks, preserving input order."""

    def build_block(topic: int, documents: list[tuple]) -> pa.RecordBatch:
        numbers, terms, counts = zip(*documents)
        (sizes, terms), counts = flatten_term_lists(terms), np.concatenate(counts)
        impacts = statistics.impacts(sizes, terms, counts)
        max_impacts = np.zeros(cores.shape[1])
        np.maximum.at(max_impacts, terms, impacts)
        weights = [segment_sums(impacts * core.take(terms), sizes) for core in cores]
        weights = (
            np.column_stack([*weights, segment_sums(impacts, sizes)])
            .astype(np.float32)
            .ravel()
        )
        doc_fields = (
            np.array([topic]),
            np.array(numbers),
            sizes,
            downcast_unsigned(terms),
            downcast_unsigned(counts),
        )
        vocabulary = downcast_unsigned(np.flatnonzero(max_impacts))
        return Block(
            *doc_fields,
            np.nextafter(weights, np.inf),
            vocabulary,
            max_impacts[vocabulary],
        ).row()

    pending_by_topic: dict[int, list[tuple]] = {}
    for batch in batches:
        bags = zip(
            values(batch["number"]),
            _unpack_arrays(batch["terms"]),
            _unpack_arrays(batch["counts"]),
        )
        for topic, document in zip(values(batch["topic"]), bags):
            pending_by_topic.setdefault(topic, []).append(document)
            if len(pending_by_topic[topic]) == DOCUMENTS_PER_BLOCK:
                yield build_block(topic, pending_by_topic.pop(topic))
    yield from map(build_block, pending_by_topic, pending_by_topic.values())


def _filter_blocks(
    doc_mask: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Block]:
    """Filter each block to the documents in ``doc_mask``, dropping blocks that become empty."""
    for block in Block.read(batches):
        if (selected := doc_mask[block.numbers]).any():
            yield block.only(selected)


def _extract_seed_queries(
    seeds: np.ndarray, term_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the number, topic and packed terms of each seed document."""
    records, seeds = [], np.sort(seeds)
    for block in Block.read(batches):
        is_seed = (
            seeds.take(seeds.searchsorted(block.numbers), mode="clip") == block.numbers
        )
        for number, terms in zip(
            block.numbers[is_seed].tolist(), block.each(block.terms, is_seed)
        ):
            records.append(
                (number, block.topic.item(), terms.astype(term_type).tobytes())
            )
    if records:
        yield pa.record_batch(
            list(map(pa.array, zip(*records))), names=["number", "topic", "terms"]
        )


def _search_blocks(
    shared: Broadcast, share: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the sort keys of each query's top ``share`` matches in this partition, padded with -1."""
    packed_terms, term_type, topics, cores, statistics, eligible = shared.value
    queries = QueryBatch(
        [np.frombuffer(terms, term_type) for terms in packed_terms], topics, cores
    )
    matches = _TopMatches(
        queries, CorpusStatistics(*statistics), share, _low_bits(eligible)
    )
    for blocks in _batch_blocks(_filter_blocks(eligible, batches)):
        # Start with the first block of each query's own topic: its matches prune most other documents.
        first_blocks = {block.topic.item(): block for block in reversed(blocks)}
        for topic, block in first_blocks.items():
            matches.search(block, topics == topic)
        for block in blocks:
            topic = block.topic.item()
            matches.search(
                block, (topics != topic) | (block is not first_blocks[topic])
            )
    for start in range(0, len(packed_terms), _QUERY_BATCH_SIZE):
        keys = matches.keys[start : start + _QUERY_BATCH_SIZE]
        yield pa.record_batch(
            {"first": [start], "size": [len(keys)], "keys": [keys.tobytes()]}
        )


def _batch_blocks(blocks: Iterable[Block]) -> Iterator[list[Block]]:
    """Yield batches of blocks that are small enough to hold in memory.

    Blocks of the same topic are concatenated, since each block requires a pass over a query's terms.
    """
    batch, open_positions, batch_bytes = [], {}, 0
    for block in blocks:
        position = open_positions.pop(block.topic.item(), len(batch))
        if position < len(batch):
            batch[position] = batch[position].joined(block)
        else:
            batch.append(block)
        if (
            len(batch[position].numbers) < _JOINED_DOCUMENTS
            and len(batch[position].terms) < _JOINED_TERMS
        ):
            open_positions[block.topic.item()] = position
        batch_bytes += sum(array.nbytes for array in block)
        if batch_bytes >= _RUN_BYTES:
            yield batch
            batch, open_positions, batch_bytes = [], {}, 0
    yield batch


def _group_queries(candidate_counts: np.ndarray) -> Iterator[np.ndarray]:
    """Group query indices by similar candidate count, skipping queries with no candidates."""
    remaining = np.argsort(-candidate_counts)[: np.count_nonzero(candidate_counts)]
    while len(remaining):
        max_count = candidate_counts[remaining[0]]
        wasted_pairs = np.cumsum(
            max_count - candidate_counts[remaining[:_QUERY_BATCH_SIZE]]
        )
        group_size = wasted_pairs.searchsorted(_GROUP_COST * max_count)
        yield remaining[:group_size]
        remaining = remaining[group_size:]


def _share(top_k: int, num_tasks: int) -> int:
    """Return a per-task result limit that likely covers any one task's share of the ``top_k``."""
    return min(
        top_k, math.ceil(top_k / num_tasks + 5 * math.sqrt(top_k / num_tasks)) + 5
    )


def _low_bits(eligible: np.ndarray) -> int:
    """Return the mask of the low sort-key bits that encode the document number to break ties.

    The other bits come from the score's bit pattern, which sorts in the same order as the score.
    """
    return (1 << len(eligible).bit_length()) - 1


def _unpack_arrays(
    column: pa.Array | pa.ChunkedArray, kind: np.dtype = TOKEN_DTYPE
) -> list[np.ndarray]:
    return [np.frombuffer(packed, kind) for packed in values(column)]
