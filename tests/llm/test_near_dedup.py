"""Tests for MinHash, connected components and near-duplicate grouping against brute force."""

import itertools
import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from starhash.llm import near_dedup, queries, sql
from starhash.llm.components import connected_components
from starhash.llm.frames import to_matrix
from starhash.llm.minhash import MinHash
from tests.llm.corpus import run_duckdb_query, documents, generate_text
from tests.support import assert_same_rows, data_dir, make_df, collect_sorted_rows


def shingle_set(text: str | None, width: int) -> set:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_dedup(rows: list[tuple], width: int) -> list[tuple]:
    shingles = [shingle_set(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        if shingles[a] and 5 * len(shingles[a] & shingles[b]) >= 4 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    min_ids = [
        min({rows[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc_id, len(s), min_id, doc_id == min_id)
        for (doc_id, _), s, min_id in zip(rows, shingles, min_ids)
    ]


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def test_query_matches_reference_sql(spark):
    result_df = queries.near_duplicates(spark, data_dir("sf0.01"))
    assert_same_rows(result_df, run_duckdb_query(sql.NEAR_DUPLICATES, "sf0.01"))


def test_groups_match_brute_force_near_threshold_and_on_edge_cases(spark, scattered):
    rng = random.Random(3)
    base = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    long_text = generate_text(rng, 30_000)
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 3))
    texts = [mutate_text(rng, base, rng.randint(1, 5)) for _ in range(120)] + chain
    texts += [texts[0]] * 40 + [generate_text(rng, 60) for _ in range(20)]
    texts += [
        long_text,
        long_text + " end",
        long_text[:2000] + generate_text(rng, 30_000),
    ]
    texts += [None, "", " \t\n", "", "One", "oNE ", "É", "é", "a b", "a\u00a0b"]
    texts += ["a b c d e f", "a b c d e f g", "h i j k l", "h i j k l m"]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    rows += [
        rows[1],
        (None, texts[2]),
        (None, "alone without an id"),
        (rows[4][0], "same id"),
    ]
    groups_df = near_dedup.near_duplicate_groups(
        documents(spark, rows), MinHash(3), block_weight=6000
    )
    assert sorted(collect_sorted_rows(groups_df), key=str) == sorted(
        brute_force_near_dedup(rows, 3), key=str
    )


def test_large_component_is_only_compared_with_non_members_in_its_bucket(spark):
    members_df = spark.range(30_000).select(
        F.col("id").alias("node"),
        *(F.lit(1).alias(name) for name in ("bucket", "band", "weight")),
    )
    labels_df = spark.range(1, 29_990).select(
        F.col("id").alias("node"), F.lit(0).alias("label")
    )
    assignments_df = near_dedup._assign_bucket_tiles(
        members_df, labels_df, block_weight=500
    )
    tile_sizes = [
        size
        for *_, size in collect_sorted_rows(
            assignments_df.groupBy("low_block", "high_block").count()
        )
    ]
    assert sum(tile_sizes) < 31_000 and max(tile_sizes) < 650


def test_jaccard_estimates_are_corrected_for_random_collisions():
    for bits, overlap in itertools.product((1, 2, 4), (0, 200, 360)):
        minhash = MinHash(shingle_words=1, bits=bits)
        signatures = []
        for start in (0, 400 - overlap):
            texts = [
                " ".join(f"{n}w{i}" for i in range(start, start + 400))
                for n in range(60)
            ]
            sketches = minhash.sketches(pa.array(texts).cast(pa.binary()))
            signatures.append(to_matrix(sketches.field("signature")))
        assert (
            abs(minhash.estimate(*signatures).mean() - overlap / (800 - overlap))
            < 0.025
        )


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 700)),
        (7, 7),
        (950, 950),
    ]
    components_df = connected_components(make_df(spark, edges * 2, "a long, b long"))
    expected = [(node, 0) for node in range(1, 100)] + [
        (n, 500) for n in [*range(501, 700), 900]
    ]
    assert collect_sorted_rows(components_df) == expected
