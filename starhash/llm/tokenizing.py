"""Encode documents as token ids with any tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import json
import string
import struct
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

from starhash.llm.frames import arrow_batch_udf, valid_utf8_text, values
from starhash.llm.word_merges import WordMerger

# Longer words are too rare to benefit from batched BPE merging, so they fall back to the library.
MAX_MERGED_WORD_BYTES = 48
# Exclusive upper bound of the code point range covering Latin, Greek and Cyrillic letters.
_ALPHABETS_END = 0x530
_PROBE_TEXT = (
    " Two  words,\tit's 42\nÉté. \N{COMBINING ACUTE ACCENT}x 's ΟΔΟΣ., Straße?!\r\n"
)


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add an ``ids`` column of token ids, packed as little-endian unsigned 32-bit integers.

    No special tokens, truncation or padding are applied, and null text yields no ids. The tokenizer
    file is read on the driver, and the tokenizer is only built on the workers.
    """
    tokenizer_json = Path(tokenizer_path).read_bytes()
    # Python workers reuse broadcast values across tasks, so this also caches each worker's encoder.
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def get_encoder() -> Callable[[pa.Array], pa.Array]:
        cache = tokenizer_broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = _make_encoder(Tokenizer.from_buffer(cache["definition"]))
        return cache["encoder"]

    return docs.withColumn(
        "ids", arrow_batch_udf(get_encoder, "binary")(valid_utf8_text())
    )


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode_with_library(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in values(texts)
    )
    return pa.array([pack_ids(encoding.ids) for encoding in encodings], pa.binary())


def _make_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Return a word-level encoder if it matches the library on a probe text, else the library's."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    library_encoder = partial(_encode_with_library, tokenizer)
    if not _uses_end_of_word_suffix(tokenizer):
        return library_encoder
    word_encoder = _WordEncoder(tokenizer)
    probe = pa.array([" ".join([_PROBE_TEXT, *_added_tokens(tokenizer)])])
    return (
        word_encoder
        if word_encoder(probe) == library_encoder(probe)
        else library_encoder
    )


def _uses_end_of_word_suffix(tokenizer: Tokenizer) -> bool:
    """Check for plain BPE with an end-of-word suffix, which lets words be encoded independently."""
    model = tokenizer.model
    if not (
        isinstance(model, BPE) and model.end_of_word_suffix and tokenizer.pre_tokenizer
    ):
        return False
    if model.dropout or model.ignore_merges or model.continuing_subword_prefix:
        return False
    return not any(map(str.isalpha, _added_tokens(tokenizer)))


class _WordEncoder:
    """Encodes each distinct word in a batch once, without caching across batches.

    The library spends most of its time on normalisation and pre-tokenization, so it is probed once
    for the normalised form of each common letter and for the punctuation it splits off words. Words
    made of those letters go through batched BPE merging, and the library only encodes their trailing
    punctuation and the remaining words.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merger = WordMerger(
            json.loads(tokenizer.to_str())["model"], _normalized_letters(tokenizer)
        )
        punctuation = set(string.punctuation).difference(*_added_tokens(tokenizer))
        self._marks = "".join(
            char
            for char in punctuation
            if _pieces(tokenizer, f"a{char}") == ["a", char]
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = _map_distinct(self._word_ids, words.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _word_ids(self, words: pa.Array) -> pa.Array:
        suffixes = pc.utf8_ltrim(words, self._merger.letters)
        is_short = pc.less_equal(pc.binary_length(words), MAX_MERGED_WORD_BYTES)
        is_mergeable = pc.and_(
            is_short, pc.equal(pc.ascii_ltrim(suffixes, self._marks), "")
        )
        stems = pc.if_else(is_mergeable, pc.ascii_rtrim(words, self._marks), "")
        remainders = pc.if_else(is_mergeable, suffixes, words)
        stem_ids = _map_distinct(self._merger.encode, stems)
        remainder_ids = _map_distinct(
            partial(_encode_with_library, self._tokenizer), remainders
        )
        return pc.binary_join_element_wise(stem_ids, remainder_ids, b"")


def _map_distinct(
    function: Callable[[pa.Array], pa.Array], column: pa.Array
) -> pa.Array:
    encoded = pc.dictionary_encode(column)
    return function(encoded.dictionary).take(encoded.indices)


def _added_tokens(tokenizer: Tokenizer) -> list[str]:
    return [token.content for token in tokenizer.get_added_tokens_decoder().values()]


def _pieces(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalise and pre-tokenize a text into the pieces passed to the tokenizer's model."""
    normalized = (
        tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    )
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]


def _normalized_letters(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter that does not split a word to its normalised, pre-tokenized form."""
    normalized_forms = {}
    for letter in filter(str.isalpha, map(chr, range(_ALPHABETS_END))):
        piece, *extra_pieces = _pieces(tokenizer, f"a{letter}a")
        if not extra_pieces and piece[0] == piece[-1] == "a":
            normalized_forms[letter] = piece[1:-1]
    return normalized_forms
