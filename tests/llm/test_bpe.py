"""Tests for the streaming BPE encoder and decoder, using the tokenizers library as a reference."""

import hashlib
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from starhash.llm import bpe, queries
from starhash.llm.bpe_vocabulary import (
    build_vocabulary,
    load_vocabulary,
    compute_lookahead,
)
from tests.llm.corpus import documents, load_sample_texts, unpack_token_ids
from tests.support import data_dir, collect_sorted_rows

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    "\u00a0",
    "'",
    "'s",
    "'ll",
    "re",
    "the",
    "é",
    "😀",
    "𝐀",
    "7",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|end", "<", "!", "\x00", "中", "\U000323b0"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(queries.tokenizer_path("byte_bpe_50k.json"))


def encode_in_chunks(vocabulary, text: str, chunk_size: int) -> list[int]:
    encoder = bpe.StreamingEncoder(vocabulary)
    ids = b""
    for start in range(0, len(text), chunk_size):
        ids += encoder.feed(text[start : start + chunk_size])
        assert (
            encoder.held_back
            <= 3 * vocabulary.lookahead + vocabulary.longest_token + 20
        )
    return unpack_token_ids(ids + encoder.finish())


def test_query_matches_reference_tokenizer(spark, library):
    expected = []
    for doc_id, text in load_sample_texts("sf0.001").items():
        ids = library.encode(text, add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        packed = struct.pack(f"<{len(ids)}I", *ids)
        digests = (hashlib.sha256(data).hexdigest() for data in (packed, decoded))
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(
        queries.token_round_trip(spark, data_dir("sf0.001"))
    ) == sorted(expected)


@settings(max_examples=400, deadline=None)
@given(
    parts=st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)),
    size=st.integers(1, 9),
)
def test_encoding_is_independent_of_chunk_boundaries(library, vocabulary, parts, size):
    text = "".join(parts)
    assert (
        encode_in_chunks(vocabulary, text, size)
        == library.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "etaoin", "01", "-='", " ", " \n", "é中", "😀"]
)
def test_long_pretokens_are_encoded_incrementally(library, vocabulary, alphabet):
    text = "x " + "".join(random.Random(6).choices(alphabet, k=6000)) + "s end"
    for chunk_size in (7, 1000, 10_000):
        assert (
            encode_in_chunks(vocabulary, text, chunk_size) == library.encode(text).ids
        )


def test_lookahead_is_sufficient_for_random_merge_lists():
    rng = random.Random(7)
    for _ in range(150):
        ids, merges = {bytes([value]): value for value in range(256)}, []
        for _ in range(rng.randint(1, 12)):
            left, right = rng.choices(
                [b"a", b"b", b"c", *(x + y for x, y in merges)], k=2
            )
            if left + right not in ids:
                ids[left + right] = len(ids)
                merges.append((left, right))
        reference_vocabulary = {
            token.decode("latin-1"): token_id for token, token_id in ids.items()
        }
        reference_model = models.BPE(
            reference_vocabulary,
            [(left.decode(), right.decode()) for left, right in merges],
        )
        text = "".join(rng.choices("abc", k=400))
        actual = encode_in_chunks(build_vocabulary(ids, merges, {}), text, 3)
        assert actual == [token.id for token in reference_model.tokenize(text)]


def test_lookahead_accounts_for_chained_merges():
    chained_merges = [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    assert compute_lookahead(chained_merges) == 4
    assert compute_lookahead(chained_merges[::-1]) == 1


@given(ids=st.lists(st.integers(94, 255) | st.integers(0, 50_300)))
def test_incremental_decoding_matches_reference_tokenizer(library, vocabulary, ids):
    decoder = bpe.StreamingDecoder(vocabulary.token_bytes)
    text = (
        "".join(decoder.feed(struct.pack("<I", token)) for token in ids)
        + decoder.finish()
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(queries.tokenizer_path("word_bpe_49k.json"))


def test_round_trip_handles_nulls_duplicates_long_texts_and_empty_input(
    spark, vocabulary
):
    for rows in (
        [],
        [(None, "é"), (1, None), (2, ""), (3, "a"), (3, "a"), (4, "é😀 b" * 200_000)],
    ):
        decoded_df = bpe.decode(
            bpe.encode(documents(spark, rows), vocabulary), vocabulary
        )
        assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
            (doc_id, text or "") for doc_id, text in rows
        ]
