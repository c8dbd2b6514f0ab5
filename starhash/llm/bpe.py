"""Byte-level BPE encoding and decoding as constant-memory streaming transducers.

Token ids are packed as little-endian unsigned 32-bit integers, the usual training shard format.
The lookahead bound follows Berglund and van der Merwe, "Formalizing BPE Tokenization".
"""

from __future__ import annotations

import codecs
import itertools
import struct
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from starhash.llm.bpe_vocabulary import Vocabulary
from starhash.llm.frames import arrow_batch_udf, valid_utf8_text, values
from starhash.llm.tokenizing import pack_ids

CHUNK_SIZE = 1 << 14
MAX_CACHED_PIECES = 1 << 19
MAX_CACHED_PIECE_CHARS = 32
# The pre-tokenization regex looks at most this many characters past the end of a piece.
_SPLIT_LOOKAHEAD = 2
_NO_MERGE = 1 << 29


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column with each row's packed token ids, empty for null or empty text.

    Rows are encoded independently without a shuffle, so document ids and duplicates do not matter.
    """

    def make_batch_encoder() -> Callable[[pa.Array], pa.Array]:
        encoder = StreamingEncoder(vocabulary)

        def encode_text(text: str) -> bytes:
            return b"".join([*map(encoder.feed, _iter_chunks(text)), encoder.finish()])

        return lambda texts: pa.array(map(encode_text, values(texts)), pa.binary())

    return docs_df.withColumn(
        "ids", arrow_batch_udf(make_batch_encoder, "binary")(valid_utf8_text())
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's packed ``ids``, empty for null."""
    token_bytes = vocabulary.token_bytes

    def make_batch_decoder() -> Callable[[pa.Array], pa.Array]:
        decoder = StreamingDecoder(token_bytes)

        def decode_ids(ids: bytes | None) -> str:
            return "".join(
                [*map(decoder.feed, _iter_chunks(ids or b"")), decoder.finish()]
            )

        return lambda batch: pa.array(map(decode_ids, values(batch)), pa.string())

    return encoded_df.withColumn(
        "decoded", arrow_batch_udf(make_batch_decoder, "string")("ids")
    )


class StreamingEncoder:
    """Encodes text in chunks of any size, emitting token ids once later input cannot change them.

    It keeps three bounded buffers: a possible special-token prefix, characters whose piece
    boundaries are not yet final, and the lookahead bytes of an incomplete piece.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._pieces = _PieceCache(vocabulary)
        self._maybe_special = ""
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held_back(self) -> int:
        return len(self._maybe_special) + len(self._unsplit) + len(self._unmerged)

    def feed(self, chunk: str) -> bytes:
        """Consume a chunk of text and return the packed ids that are now final."""
        vocabulary = self._vocabulary
        *segments, remainder = vocabulary.special.split(self._maybe_special + chunk)
        ids = []
        for ordinary, special in zip(segments[::2], segments[1::2]):
            ids += [
                self._ordinary(ordinary, ends=True),
                pack_ids([vocabulary.specials[special]]),
            ]
        special_start = vocabulary.start_of_possible_special(remainder)
        self._maybe_special = remainder[special_start:]
        return b"".join([*ids, self._ordinary(remainder[:special_start], ends=False)])

    def finish(self) -> bytes:
        """Flush the remaining packed ids and reset the encoder for the next text."""
        remainder, self._maybe_special = self._maybe_special, ""
        return self._ordinary(remainder, ends=True)

    def _ordinary(self, text: str, ends: bool) -> bytes:
        vocabulary = self._vocabulary
        pieces = vocabulary.split(self._unsplit + text)
        pending = []
        while pieces and not ends and sum(map(len, pending)) < _SPLIT_LOOKAHEAD:
            pending.insert(0, pieces.pop())
        ids = b""
        if pieces and self._unmerged:
            ids = _encode_piece(vocabulary, self._unmerged + pieces.pop(0).encode())
            self._unmerged = b""
        ids += b"".join(map(self._pieces.__getitem__, pieces))
        if pending and len(pending[0]) > vocabulary.lookahead + 2 * _SPLIT_LOOKAHEAD:
            # A piece this long is a run of one character class, so the regex can resume from its
            # last two characters.
            piece_prefix = self._unmerged + pending[0][:-_SPLIT_LOOKAHEAD].encode()
            tokens, self._unmerged = _encode_stable_prefix(vocabulary, piece_prefix)
            pending[0] = pending[0][-_SPLIT_LOOKAHEAD:]
            ids += pack_ids(tokens)
        self._unsplit = "".join(pending)
        return ids


class StreamingDecoder:
    """Decodes chunks of whole packed ids, buffering at most 3 bytes of an incomplete character.

    Invalid UTF-8 is replaced with U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, token_bytes: list[bytes]) -> None:
        self._token_bytes = token_bytes
        self._utf8 = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, chunk: bytes) -> str:
        token_bytes = self._token_bytes
        vocab_size = len(token_bytes)
        ids = struct.unpack(f"<{len(chunk) // 4}I", chunk)
        return self._utf8.decode(
            b"".join([token_bytes[token] for token in ids if token < vocab_size])
        )

    def finish(self) -> str:
        """Flush any incomplete character as U+FFFD and reset the decoder for the next input."""
        return self._utf8.decode(b"", final=True)


class _PieceCache(dict):
    """A bounded cache of the packed ids of complete pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        ids = _encode_piece(self._vocabulary, piece.encode())
        if len(piece) <= MAX_CACHED_PIECE_CHARS:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


def _encode_piece(vocabulary: Vocabulary, data: bytes) -> bytes:
    tokens, remainder = _encode_stable_prefix(vocabulary, data)
    return pack_ids(tokens + _merged(vocabulary, remainder))


def _encode_stable_prefix(
    vocabulary: Vocabulary, data: bytes
) -> tuple[list[int], bytes]:
    """Encode a piece's prefix with a sliding window, keeping tokens followed by a full lookahead.

    Returns those tokens and the remaining bytes, which are at most one window long.
    """
    window_size = 2 * vocabulary.lookahead + vocabulary.longest_token
    tokens, start = [], 0
    while len(data) - start > window_size:
        stable_end = start + window_size - vocabulary.lookahead
        for token in _merged(vocabulary, data[start : start + window_size]):
            if start + len(vocabulary.token_bytes[token]) > stable_end:
                break
            tokens.append(token)
            start += len(vocabulary.token_bytes[token])
    return tokens, data[start:]


def _merged(vocabulary: Vocabulary, data: bytes) -> list[int]:
    get_rank = vocabulary.ranks.get
    tokens = [None, *map(vocabulary.byte_ids.__getitem__, data), None]
    ranks = [get_rank(pair, _NO_MERGE) for pair in itertools.pairwise(tokens)]
    while (rank := min(ranks)) != _NO_MERGE:
        index = ranks.index(rank)
        tokens[index] = token = vocabulary.results[rank]
        del tokens[index + 1], ranks[index]
        ranks[index - 1] = get_rank((tokens[index - 1], token), _NO_MERGE)
        ranks[index] = get_rank((token, tokens[index + 1]), _NO_MERGE)
    return tokens[1:-1]


def _iter_chunks(data: str | bytes) -> Iterator:
    return (
        data[start : start + CHUNK_SIZE] for start in range(0, len(data), CHUNK_SIZE)
    )
