"""Tests comparing no-random-access (NRA) top-k search with a brute-force reference."""

import math
import random

import numpy as np
import pytest

from starhash.llm import queries, sql
from starhash.llm.top_k import SortedLists, quantise_vectors, top_k
from tests.llm.corpus import run_duckdb_query
from tests.support import assert_same_rows, data_dir, make_df, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, row string, score string, vector string"


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    vectors = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    results = []
    for query_id, query in vectors:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in vectors
            if i != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], start=1)
        results += [
            (query_id, rank, i, max(min(-s, 2**63 - 1), -(2**63)))
            for rank, (s, i) in ranked
        ]
    return sorted(results)


def test_nearest_vectors_matches_reference_sql(spark):
    actual_df = queries.nearest_vectors(spark, data_dir("sf0.1"))
    assert_same_rows(actual_df, run_duckdb_query(sql.NEAREST_VECTORS, "sf0.1"))


def test_handles_ties_and_edge_case_vectors_across_shards(spark):
    rng = random.Random(5)
    rows = [(i, [rng.randint(-2, 2) / 50 for _ in range(4)]) for i in range(-20, 130)]
    rows += [(200 + i, [0.5, 0.5, 0.0, 0.0]) for i in range(60)] + [
        rows[0],
        (None, [1.0] * 4),
    ]
    edge_cases = [
        None,
        [],
        [0.3],
        [None] * 4,
        [math.nan] * 4,
        [-math.inf] * 4,
        [1e6 + 0.3] * 4,
        [999.0],
    ]
    rows += list(enumerate(edge_cases, start=300))
    vectors_df = quantise_vectors(make_df(spark, rows, SCHEMA))
    assert collect_sorted_rows(
        top_k(vectors_df, vectors_df, 7, block_components=300)
    ) == brute_force_top_k(rows, 7)


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0])], [(1, [1e9]), (2, [-1e9]), (3, [1e6 + 0.02])]]
)
def test_handles_fewer_than_k_candidates_and_score_overflow(spark, rows):
    vectors_df = quantise_vectors(make_df(spark, rows, SCHEMA))
    assert collect_sorted_rows(top_k(vectors_df, vectors_df, 5)) == brute_force_top_k(
        rows, 5
    )


def test_search_stops_early_when_no_other_candidate_can_reach_top_k():
    vectors = np.random.default_rng(0).integers(0, 5, (640, 6)).astype(float)
    vectors[[17, 300, 512]] += 100
    sorted_lists = SortedLists(vectors)
    results = sorted_lists.best(np.ones((1, 6)), np.zeros((1, 640), dtype=bool), 3)
    assert sorted(results.tolist()) == [
        [0, row, vectors[row].sum()] for row in (17, 300, 512)
    ]
    assert sorted_lists.depth_read == 20
