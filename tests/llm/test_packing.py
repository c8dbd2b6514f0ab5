"""Tests for tokenization, BM25 scoring and sequence packing."""

import itertools
import math
import random
import string
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starhash.llm import packing, queries
from starhash.llm.bm25 import Bm25Index
from starhash.llm.packing import pack, padded, assemble_sequences
from starhash.llm.tokenizing import tokenize
from tests.llm.corpus import documents, load_sample_texts, unpack_token_ids
from tests.support import data_dir, make_df, collect_sorted_rows


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def make_tokenized_df(spark, rows: list[tuple]):
    rows = [
        (doc_id, None if ids is None else pack_token_ids(ids)) for doc_id, ids in rows
    ]
    return make_df(
        spark, rows, "doc_id long, ids binary, shard string, topic string, row string"
    )


def sequence_lengths(segments: list) -> list[int]:
    lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == lengths[segment.sequence_id] and segment.length > 0
        lengths[segment.sequence_id] += segment.length
    return sorted(lengths.values())


def test_query_packs_every_token_once_and_fills_sequences(spark):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path("word_bpe_49k.json"))
    texts = load_sample_texts("sf0.001")
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    ids_by_doc = {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encodings)
    }
    segments = queries.packed_sequences(spark, data_dir("sf0.001")).collect()
    packed_counts = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids = ids_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            pack_token_ids(ids[segment.start : segment.start + segment.length])
        )
        packed_counts[segment.doc_id] += segment.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert set(sequence_lengths(segments)[1:]) == {2048}


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_reference_on_edge_cases(spark, name):
    rng = random.Random(1)
    fragments = [
        " ",
        "\n",
        "\x1c",
        "\u00a0",
        "\u0301",
        "e",
        "'s",
        "ΑΣ",
        "İ",
        "😀",
        "12",
    ]
    fragments += [".", ",", "<|endoftext|>"]
    texts = [
        None,
        "",
        "a" * 5000,
        *("".join(rng.choices(fragments, k=12)) for _ in range(500)),
    ]
    path = queries.tokenizer_path(name)
    expected = Tokenizer.from_file(path).encode_batch([text or "" for text in texts])
    actual = collect_sorted_rows(
        tokenize(documents(spark, list(enumerate(texts))), path), "doc_id", "ids"
    )
    assert [unpack_token_ids(ids) for _, ids in actual] == [
        encoding.ids for encoding in expected
    ]


def test_token_ids_match_reference_for_common_characters_and_word_lengths(
    spark, scattered
):
    rng = random.Random(4)
    characters = [
        *map(chr, range(0x600)),
        *string.punctuation * 4,
        *"aaeetthhs   " * 200,
    ]
    texts = ["".join(rng.choices(characters, k=300)) for _ in range(300)]
    texts += [letter * length for letter in "aé" for length in range(60)]
    path = queries.tokenizer_path("word_bpe_49k.json")
    expected = Tokenizer.from_file(path).encode_batch(texts)
    actual = collect_sorted_rows(
        tokenize(documents(spark, list(enumerate(texts))), path), "doc_id", "ids"
    )
    assert [unpack_token_ids(ids) for _, ids in actual] == [
        encoding.ids for encoding in expected
    ]


@pytest.mark.parametrize("vocabulary, lengths", [(20, (1, 30)), (2000, (100, 300))])
def test_scores_match_bm25_formula(vocabulary, lengths):
    rng = random.Random(2)
    texts = [rng.choices(range(vocabulary), k=rng.randint(*lengths)) for _ in range(40)]
    avg_length = sum(map(len, texts)) / len(texts)

    def score_term(term: int, text: list[int]) -> float:
        doc_freq = sum(term in doc for doc in texts)
        term_freq = text.count(term)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(text) / avg_length))
        )

    expected = [sum(score_term(term, text) for term in set(texts[3])) for text in texts]
    np.testing.assert_allclose(
        Bm25Index([np.array(text) for text in texts]).scores(3), expected
    )


@pytest.mark.parametrize("largest", [0, 49_407, 2**30, 2**32 - 1])
def test_counts_terms_per_document_in_batch(largest):
    texts = [[largest, 0, largest], None, [], [1, 1, 0], [largest]]
    batch = pa.array(
        [None if ids is None else pack_token_ids(ids) for ids in texts], pa.binary()
    )
    for ids, actual in zip(
        texts, packing._add_term_counts(batch, 1).to_pylist(), strict=True
    ):
        ids_with_eos = [*(ids or []), 1]
        assert (unpack_token_ids(actual["ids"]), actual["tokens"]) == (
            ids_with_eos,
            len(ids_with_eos),
        )
        term_counts = zip(
            unpack_token_ids(actual["terms"]),
            unpack_token_ids(actual["counts"]),
            strict=True,
        )
        assert list(term_counts) == sorted(Counter(ids_with_eos).items())
    assert not len(packing._add_term_counts(batch[:0], 1))


def test_adjacent_documents_in_sequence_share_topic(spark):
    rng = random.Random(3)
    topics = [range(100 * topic, 100 * topic + 30) for topic in range(1, 9)]
    rows = [(i, [*range(2, 20), *rng.choices(topics[i % 8], k=25)]) for i in range(240)]
    segments = collect_sorted_rows(
        pack(make_tokenized_df(spark, rows), 200, 1), "sequence_id", "offset", "doc_id"
    )
    topic_changes = sum(
        left[2] % 8 != right[2] % 8 for left, right in itertools.pairwise(segments)
    )
    assert topic_changes < 30


@pytest.mark.parametrize("small_searches", [False, True])
def test_each_neighbour_is_highest_scoring_unused_document_in_corpus(
    spark, scattered, monkeypatch, small_searches
):
    if small_searches:
        monkeypatch.setattr(packing, "SEEDS_AT_ONCE", 16)
        monkeypatch.setattr(packing, "MATCHES_AT_ONCE", 96)
        monkeypatch.setattr(packing, "_PIECES_AT_ONCE", 30)
    rng = random.Random(5)
    texts = [rng.choices(range(2, 90), k=rng.randint(5, 20)) for _ in range(60)]
    index = Bm25Index([np.array([*text, 1]) for text in texts])
    segments = pack(
        make_tokenized_df(spark, list(enumerate(texts))), 48, 1, shard_tokens=1500
    ).collect()
    unused = set(range(len(texts)))
    for segment in sorted(
        segments, key=lambda segment: (segment.sequence_id, segment.offset)
    ):
        if segment.offset == 0:
            scores = index.scores(segment.doc_id)
        else:
            assert segment.doc_id == max(
                unused | {segment.doc_id}, key=lambda doc_id: (scores[doc_id], -doc_id)
            )
        unused.discard(segment.doc_id)
    assert sum(segment.length for segment in segments) == sum(
        len(text) + 1 for text in texts
    )
    assert not unused and set(sequence_lengths(segments)[1:]) == {48}


def test_skewed_duplicates_and_edge_case_rows_are_distributed_across_shards(spark):
    rows = [(7, [5, 6, 7])] * 600 + [
        (None, [9]),
        (1, None),
        (2, []),
        (3, list(range(2, 5000))),
    ]
    segments_df = pack(make_tokenized_df(spark, rows), 64, 1, shard_tokens=10_000)
    segments = segments_df.collect()
    shard_counts = Counter(
        segment.sequence_id >> 32 for segment in segments if segment.doc_id == 7
    )
    assert len(shard_counts) >= 7 and max(shard_counts.values()) < 130
    lengths = sequence_lengths(segments)
    assert max(lengths) == 64 and len(lengths) - lengths.count(64) <= 9
    actual = Counter(
        token
        for _, ids in collect_sorted_rows(assemble_sequences(segments_df))
        for token in unpack_token_ids(ids)
    )
    assert actual == Counter(token for _, ids in rows for token in [*(ids or []), 1])


def test_pads_sequences_to_window_unless_length_is_power_of_two(spark):
    rows = [(size, pack_token_ids([70_000] * size)) for size in (1, 3, 4, 11, 12)]
    padded_df = padded(
        make_df(spark, rows, "sequence_id long, ids binary"), window=12, padding=258
    )
    assert [
        (length, unpack_token_ids(ids))
        for length, ids in collect_sorted_rows(padded_df, "length", "ids")
    ] == [
        (size, [70_000] * size + [258] * pad_length)
        for size, pad_length in [(1, 0), (3, 9), (4, 0), (11, 1), (12, 0)]
    ]
