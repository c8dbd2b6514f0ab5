"""Near-duplicate detection with MinHash LSH.

LSH buckets generate candidates, b-bit signatures filter them, and exact Jaccard similarity
verifies them. No stage emits all pairs of a bucket. The first pass compares each text with a
single pivot, which connects even a very large cluster of near duplicates in linear work. The
second pass compares texts that share a bucket but are still in different components, so that no
edge is missed. It runs in tiles (pairs of blocks) of bounded size, and each tile returns only
edges that merge two components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.llm.components import connected_components
from starhash.llm.frames import (
    KEY_COLUMNS,
    document_key,
    assign_group_ids,
    with_document_key,
    to_matrix,
    stored,
    rebatch_by_group,
    text_or_empty,
)
from starhash.llm.minhash import MinHash, sketch

# A tile holds two blocks. A text's weight is its shingle count plus TEXT_WEIGHT, so BLOCK_WEIGHT
# bounds both the bytes and the number of texts in a block.
BLOCK_WEIGHT = 250_000
TEXT_WEIGHT = 400
_TILE_KEY = ["bucket", "low_block", "high_block"]
_ASSIGNMENT_COLUMNS = [*_TILE_KEY, "block", "band", "node", "label"]


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true if
    that is the row's own id. Null texts and texts without words match nothing. Duplicate rows are
    all returned. Rows with a null id are matched like any other, but ``component_id`` is null only
    if every id in the component is null.
    """
    return _assign_components(docs, minhash, block_weight).drop(*KEY_COLUMNS)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the ``kept`` rows with all their columns, deduplicated by id and text."""
    kept_keys = stored(
        _assign_components(docs, minhash, BLOCK_WEIGHT)
        .filter("kept")
        .select(*KEY_COLUMNS)
        .distinct()
    )
    return (
        with_document_key(docs)
        .join(kept_keys, KEY_COLUMNS, "left_semi")
        .dropDuplicates(KEY_COLUMNS)
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, minhash: MinHash, block_weight: int
) -> DataFrame:
    sketched = docs.select(
        "doc_id", *document_key(), sketch(text_or_empty(), minhash).alias("sketch")
    )
    sketches = stored(sketched.select("doc_id", *KEY_COLUMNS, "sketch.*"))
    nodes = stored(_build_text_nodes(sketches))
    members = stored(_shared_bucket_members(nodes))
    texts = docs.select(*document_key(), text_or_empty().cast("binary").alias("text"))
    candidate_nodes = nodes.join(members.select("node").distinct(), "node").drop(
        "doc_id"
    )
    candidates = stored(
        texts.join(candidate_nodes, KEY_COLUMNS).dropDuplicates(KEY_COLUMNS)
    )

    labels = connected_components(
        _find_verified_edges(_assign_pivot_tiles(members), candidates, minhash)
    )
    remaining_edges = _find_verified_edges(
        _assign_bucket_tiles(members, labels, block_weight), candidates, minhash
    )
    labels = connected_components(labels.union(remaining_edges))

    labelled = stored(_with_labels(nodes.select("node", "doc_id", "key_text"), labels))
    min_doc_ids = stored(
        labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    )
    components = labelled.join(min_doc_ids, "label").select("key_text", "component_id")
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(components, "key_text", "left").select(
        *KEY_COLUMNS,
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _build_text_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct text with words, represented by its first document."""
    first_doc = F.min(
        F.struct("key_id", "doc_id", "n_shingles", "buckets", "signature")
    )
    texts = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("key_text")
        .agg(first_doc.alias("first"))
    )
    return texts.select(
        "key_text", "first.*", F.monotonically_increasing_id().alias("node")
    )


def _shared_bucket_members(nodes: DataFrame) -> DataFrame:
    weight = (F.col("n_shingles") + TEXT_WEIGHT).alias("weight")
    members = nodes.select(
        "node", weight, F.posexplode("buckets").alias("band", "bucket")
    )
    sizes = members.groupBy("bucket").agg(
        F.min("node").alias("pivot"), F.count("*").alias("size")
    )
    return members.join(stored(sizes.filter(F.col("size") > 1).drop("size")), "bucket")


def _with_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per text, pairing it with the most frequent pivot among its buckets."""
    non_pivots = members.filter(F.col("node") != F.col("pivot"))
    pairs = non_pivots.groupBy("node").agg(F.mode("pivot", True).alias("pivot"))
    assignments = pairs.select(
        F.col("node").alias("bucket"), F.explode(F.array("node", "pivot"))
    )
    zeros = dict.fromkeys(["low_block", "high_block", "block", "band"], F.lit(0))
    return assignments.withColumns(
        {"node": F.col("col"), "label": F.col("col"), **zeros}
    ).select(*_ASSIGNMENT_COLUMNS)


def _assign_bucket_tiles(
    members: DataFrame, labels: DataFrame, block_weight: int
) -> DataFrame:
    """Assign bucket members to tiles so that every pair with different labels shares a tile.

    A bucket within ``block_weight`` is a single tile. In a larger bucket, the component with the
    highest weight gets dedicated blocks, which are paired with the other blocks but never with
    each other.
    """
    members = stored(_with_labels(members.drop("pivot"), labels))
    label_weights = members.groupBy("bucket", "label").agg(
        F.sum(F.least("weight", F.lit(block_weight))).alias("weight")
    )
    total_weight = F.sum("weight")
    max_weight = F.max("weight")

    def count_blocks(weight: Column) -> Column:
        return F.ceil(weight / block_weight).cast("int")

    buckets = label_weights.groupBy("bucket").agg(
        F.max_by("label", "weight").alias("main_label"),
        F.when(total_weight > block_weight, count_blocks(max_weight))
        .otherwise(0)
        .alias("main_blocks"),
        count_blocks(total_weight - max_weight).alias("other_blocks"),
    )
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    in_main = (main_blocks > 0) & (F.col("label") == F.col("main_label"))
    member_hash = F.hash("node", "bucket")
    block = F.when(in_main, other_blocks + F.pmod(member_hash, main_blocks))
    num_partners = F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks)
    return (
        members.join(stored(buckets.filter(other_blocks > 0)), "bucket")
        .withColumn("block", block.otherwise(F.pmod(member_hash, other_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .select(*_ASSIGNMENT_COLUMNS)
    )


def _find_verified_edges(
    assignments: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the edges between labels that pass the exact similarity check.

    A full text is shuffled only to the tiles where its signature has a candidate match.
    """

    def partition_by_tile(df: DataFrame, *columns: str) -> DataFrame:
        joined = df.join(
            candidates.select("node", "buckets", "signature", *columns), "node"
        )
        return joined.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)

    schema = assignments.schema.toNullable()
    filtered = stored(
        partition_by_tile(assignments).mapInArrow(
            partial(_filter_candidates, minhash), schema
        )
    )
    tiles = partition_by_tile(filtered, "text")
    return stored(
        tiles.mapInArrow(partial(_verify_candidates, minhash), "node long, label long")
    )


def _filter_candidates(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, _TILE_KEY):
        is_candidate = np.zeros(len(table), dtype=bool)
        is_candidate[_candidate_pairs(minhash, table)] = True
        yield from table.select(_ASSIGNMENT_COLUMNS).filter(is_candidate).to_batches()


def _verify_candidates(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in rebatch_by_group(batches, _TILE_KEY):
        tile_ids = assign_group_ids(table, _TILE_KEY)
        labels = table["label"].to_numpy().copy()
        pairs = _candidate_pairs(minhash, table)
        left_rows, starts = np.unique(pairs[:, 0], return_index=True)
        edges, tile_id = [], None
        for left, right_rows in zip(
            left_rows.tolist(), np.split(pairs[:, 1], starts[1:])
        ):
            if tile_ids[left] != tile_id:
                tile_id = tile_ids[left]
                shingle_sets = _ShingleSets(minhash, table["text"])
                tile_labels = labels[
                    slice(*np.searchsorted(tile_ids, [tile_id, tile_id + 1]))
                ]
            for right in right_rows[labels[right_rows] != labels[left]].tolist():
                if labels[right] != labels[left] and shingle_sets.linked(left, right):
                    edges.append((labels[left], labels[right]))
                    tile_labels[tile_labels == labels[right]] = labels[left]
        if edges:
            yield pa.record_batch(list(np.transpose(edges)), names=["node", "label"])


def _candidate_pairs(minhash: MinHash, table: pa.Table) -> np.ndarray:
    """Return the sorted row index pairs, within each tile, that pass the signature filter.

    A pair that shares several buckets is handled only in the first of them.
    """
    tile_ids = assign_group_ids(table, _TILE_KEY)
    tile_ends = np.searchsorted(tile_ids, tile_ids, side="right")
    label, block, band = (table[name].to_numpy() for name in ("label", "block", "band"))
    is_diagonal = table["low_block"].to_numpy() == table["high_block"].to_numpy()
    signatures = to_matrix(table["signature"])
    buckets = to_matrix(table["buckets"])
    cutoff = minhash.lowest_estimate()
    pair_chunks = [np.empty((0, 2), dtype=np.int32)]
    rows = np.arange(len(table), dtype=np.int32)
    for offset in range(1, np.bincount(tile_ids).max()):
        rows = rows[rows + offset < tile_ends[rows]]
        should_compare = is_diagonal[rows] | (block[rows] != block[rows + offset])
        left = rows[should_compare & (label[rows] != label[rows + offset])]
        left = left[
            minhash.estimate(signatures[left], signatures[left + offset]) >= cutoff
        ]
        left = left[
            (buckets[left] == buckets[left + offset]).argmax(axis=1) >= band[left]
        ]
        pair_chunks.append(np.column_stack([left, left + offset]))
    pairs = np.concatenate(pair_chunks)
    return pairs[np.argsort(pairs[:, 0], kind="stable")]


class _ShingleSets:
    """Exact shingle sets of a tile's texts, cached as bitsets over the shingles seen so far."""

    def __init__(self, minhash: MinHash, texts: pa.ChunkedArray) -> None:
        self._minhash = minhash
        self._texts = texts
        self._shared, self._of_all = minhash.threshold.as_integer_ratio()
        self._numbers: dict[tuple[bytes, ...], int] = {}
        self._sets: dict[int, int] = {}

    def linked(self, left_row: int, right_row: int) -> bool:
        left = self._set(left_row)
        right = self._set(right_row)
        intersection_size = (left & right).bit_count()
        union_size = (left | right).bit_count()
        return intersection_size * self._of_all >= union_size * self._shared

    def _set(self, row: int) -> int:
        if row not in self._sets:
            vocabulary = self._numbers
            shingles = self._minhash.shingles(self._texts[row].as_py())
            shingle_ids = [
                vocabulary.setdefault(shingle, len(vocabulary)) for shingle in shingles
            ]
            flags = np.zeros(len(vocabulary), dtype=bool)
            flags[shingle_ids] = True
            self._sets[row] = int.from_bytes(
                np.packbits(flags, bitorder="little"), "little"
            )
        return self._sets[row]
