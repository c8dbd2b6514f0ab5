"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from starhash.llm.frames import stored
from starhash.session import MAX_TASKS

COMPONENTS_PER_BLOCK = 1 << 19
ROWS_PER_BLOCK = 1 << 14
_QUERY_BATCH_SIZE = 256
# Scan depths, as fractions of each sorted list, at which the score bounds are compared.
_SCAN_DEPTHS = (1 / 32, 1 / 4, 3 / 4, 31 / 32, 1)
_HIT_SCHEMA = "query_row long, query_id long, vec_id long, score long"


def quantise_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with each ``embedding`` component quantised to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped.
    """

    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value.cast("double")) < math.inf, F.lit(False))

    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", is_finite)
    )
    vector = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    block_components: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` matches as query_id, rank, vec_id and score, excluding its own id.

    Both inputs must have the schema returned by ``quantise_vectors``. The score is the integer
    inner product, with shorter vectors zero-padded, and saturates at the limits of a long. Ties go
    to the smaller id. Duplicate rows count as separate queries and candidates. Each corpus shard is
    cogrouped with each query block in a task of bounded size, which emits up to k rows per query.
    """
    queries, corpus = (
        stored(
            df.select("vec_id", "vector", F.monotonically_increasing_id().alias("row"))
        )
        for df in (queries, corpus)
    )
    shapes = [
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, corpus)
    ]
    num_dims = max(size or 1 for _, size in shapes)
    rows_per_block = min(max(block_components // num_dims, 1), ROWS_PER_BLOCK)
    num_blocks, num_shards = (count // rows_per_block + 1 for count, _ in shapes)

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        bucketed_df = df.withColumn(
            bucket_col, F.pmod(F.hash("row"), F.lit(num_buckets))
        )
        replicated_df = bucketed_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        partitioned_df = replicated_df.repartition(
            min(num_blocks * num_shards, MAX_TASKS), "block", "shard"
        )
        return partitioned_df.groupBy("block", "shard")

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, num_dims, k)

    hits_df = (
        replicate_and_group(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(replicate_and_group(corpus, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search, _HIT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class SortedLists:
    """Shard index with two descending lists per dimension, one negated for negative query weights.

    Scanning to a given depth bounds every entry: scanned entries are exact, and the rest lie between
    the list's minimum and the last value read. The lists are scanned only to the maximum depth that
    any query needs, and the bounds are cached and shared by all queries.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        lists = np.ascontiguousarray(np.vstack([vectors.T, -vectors.T]))
        self._rows = np.argsort(-lists, axis=1)
        self._values = np.take_along_axis(lists, self._rows, axis=1)
        self._bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    @property
    def depth_read(self) -> int:
        return max(self._bounds, default=0)

    def best(self, queries: np.ndarray, excluded: np.ndarray, k: int) -> np.ndarray:
        """Return (query, row, score) triples for each query's top k rows, with ties to the earlier row.

        A query terminates early once no row outside its k highest lower bounds can reach the k-th.
        """
        num_rows = len(self._vectors)
        kth = max(num_rows - k, 0)
        weights = np.hstack([np.maximum(queries, 0), np.maximum(-queries, 0)])
        pending, hits = np.arange(len(queries)), []
        for depth in sorted(
            {math.ceil(fraction * num_rows) for fraction in _SCAN_DEPTHS}
        ):
            lower, upper = (weights[pending] @ bound for bound in self._read_to(depth))
            lower[excluded[pending]] = -np.inf
            threshold = np.partition(lower, kth, axis=1)[:, kth, None]
            is_candidate = (upper >= threshold) & ~excluded[pending]
            is_resolved = (np.count_nonzero(is_candidate, axis=1) <= k) | (
                depth == num_rows
            )
            for index in np.flatnonzero(is_resolved):
                query_idx = pending[index]
                rows = np.flatnonzero(is_candidate[index])
                rows = rows[np.argsort(-lower[index, rows], kind="stable")[:k]]
                scores = _clip_to_int64(self._vectors[rows] @ queries[query_idx])
                hits.append(
                    np.column_stack([np.full_like(rows, query_idx), rows, scores])
                )
            pending = pending[~is_resolved]
            if not len(pending):
                break
        return np.concatenate(hits)

    def _read_to(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        if depth not in self._bounds:
            num_rows = len(self._vectors)
            lower = np.repeat(self._values[:, -1:], num_rows, axis=1)
            upper = np.repeat(self._values[:, depth - 1 : depth], num_rows, axis=1)
            for bound in (lower, upper):
                np.put_along_axis(
                    bound, self._rows[:, :depth], self._values[:, :depth], axis=1
                )
            self._bounds[depth] = lower, upper
        return self._bounds[depth]


def _search_shard(block: pa.Table, shard: pa.Table, num_dims: int, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()
    hits = [np.empty((0, 3), dtype=np.int64)]
    if len(block) and len(shard):
        queries, vectors = _cast_to_exact_dtype(
            _pad_rows(block, num_dims), _pad_rows(shard, num_dims)
        )
        sorted_lists = SortedLists(vectors)
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            is_self_match = query_ids[batch, None] == vec_ids
            hits.append(
                sorted_lists.best(queries[batch], is_self_match, k) + [start, 0, 0]
            )
    query_idx, row_idx, scores = np.concatenate(hits).T
    columns = [
        block["row"].to_numpy()[query_idx],
        query_ids[query_idx],
        vec_ids[row_idx],
        scores,
    ]
    return pa.table(columns, names=["query_row", "query_id", "vec_id", "score"])


def _pad_rows(table: pa.Table, num_dims: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    padded = np.zeros((len(vectors), num_dims), dtype=np.int64)
    padded[np.arange(num_dims) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return padded


def _cast_to_exact_dtype(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast both arrays to the fastest dtype that computes their inner products exactly."""
    score_bound = (
        np.abs(queries.astype(float)).sum(axis=1).max()
        * np.abs(vectors.astype(float)).max()
    )
    dtype = (
        np.float32
        if score_bound < 2**24
        else np.float64 if score_bound < 2**52 else object
    )
    return queries.astype(dtype), vectors.astype(dtype)


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(-(2**63), 2**63 - 1) if scores.dtype == object else scores
    ).astype(np.int64)
