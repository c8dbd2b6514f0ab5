"""Vectorised BPE encoding of a column of words, for models with an end-of-word suffix."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_EMPTY_TOKEN = -1
_NO_MERGE = np.iinfo(np.uint32).max
# Tokens in the earliest merges are the most common, so their pair ranks use a dense lookup table.
_LOOKUP_TABLE_TOKENS = 1024
_NOT_IN_TABLE = _NO_MERGE - 1


class WordMerger:
    """Encodes words made of ``letters``, given the ``model`` section of a ``tokenizer.json``.

    ``letter_to_chars`` maps each letter to the characters the model receives for it. Letters that
    map to out-of-vocabulary characters are excluded from ``letters``.
    """

    def __init__(self, model: dict, letter_to_chars: Mapping[str, str]) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], "int64"
        )
        self._products = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._gap = max(vocab.values()) + 1

        table_ids = pd.unique(
            np.array([self._gap, *(vocab[token] for pair in merges for token in pair)])
        )
        table_ids = table_ids[:_LOOKUP_TABLE_TOKENS]
        self._places = np.full(self._gap + 1, len(table_ids))
        self._places[table_ids] = np.arange(len(table_ids))
        ranks = self._hashed_ranks(table_ids[:, None], table_ids)
        self._table = np.pad(ranks, (0, 1), constant_values=_NOT_IN_TABLE)

        alphabet = {
            token for token in vocab if len(token) == 1 and token + suffix in vocab
        }
        self._at_word_end = np.arange(self._gap + 1, dtype=np.int32)
        for character in alphabet:
            self._at_word_end[vocab[character]] = vocab[character + suffix]
        letter_to_ids = {
            letter: [vocab[character] for character in chars]
            for letter, chars in letter_to_chars.items()
            if alphabet.issuperset(chars)
        }
        self.letters = "".join(letter_to_ids)
        letter_to_ids[" "] = [self._gap]
        shape = ord(max(letter_to_ids)) + 1, max(map(len, letter_to_ids.values()))
        self._symbols = np.full(shape, _EMPTY_TOKEN, np.int32)
        for letter, symbols in letter_to_ids.items():
            self._symbols[ord(letter), : len(symbols)] = symbols

    def encode(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids packed as binary. An empty word produces no ids."""
        if not len(words):
            return pa.array([], pa.binary())
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[
            0
        ].as_py()
        symbols = self._symbols.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), axis=0
        )
        symbols = symbols.compress(symbols.ravel() != _EMPTY_TOKEN)
        word_ends = np.flatnonzero(symbols[1:] == self._gap)
        symbols[word_ends] = self._at_word_end[symbols[word_ends]]
        tokens = self._merged(symbols)
        is_separator = tokens == self._gap
        ids = tokens.compress(~is_separator).astype("<u4")
        offsets = (
            np.flatnonzero(is_separator) - np.arange(len(words) + 1)
        ) * ids.itemsize
        buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.binary(), len(words), buffers)

    def _merged(self, symbols: np.ndarray) -> np.ndarray:
        """Apply BPE merges to separator-delimited words, longest words first.

        Words of equal length form the columns of a matrix, each including its two separators.
        Each iteration applies every word's lowest-ranked merge, moving it into the batch of words
        one symbol shorter. Words with no remaining merge are written to the output.
        """
        separators = np.flatnonzero(symbols == self._gap)
        heights = np.diff(separators) + 1
        tokens = np.where(symbols == self._gap, symbols, _EMPTY_TOKEN)
        starts, words = separators[:0], np.empty((heights.max(), 0), np.int32)
        ranks = self._ranks(words[:-1], words[1:])
        for height in range(heights.max(), 2, -1):
            offsets = np.arange(height)[:, None]
            new_starts = separators[:-1].compress(heights == height)
            new_words = symbols.take(new_starts + offsets)
            starts, words = np.append(starts, new_starts), np.hstack([words, new_words])
            ranks = np.hstack([ranks, self._ranks(new_words[:-1], new_words[1:])])
            is_done = ranks.min(axis=0) == _NO_MERGE
            done, active = np.flatnonzero(is_done), np.flatnonzero(~is_done)
            tokens[starts.take(done) + offsets[1:-1]] = words[1:-1].take(done, axis=1)
            starts, words, ranks = (
                arr.take(active, axis=-1) for arr in (starts, words, ranks)
            )
            words, ranks = self._best_merges(words, ranks)
        return tokens.compress(tokens != _EMPTY_TOKEN)

    def _best_merges(
        self, words: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        best_ranks, (height, width) = ranks.min(axis=0), ranks.shape
        reverse_pos = np.arange(height, 0, -1, dtype=np.min_scalar_type(height))[
            :, None
        ]
        merge_pos = ((ranks == best_ranks) * reverse_pos).max(axis=0)
        prefix_mask = reverse_pos > merge_pos
        flat_idx = (height - merge_pos.astype(np.intp)) * width + np.arange(width)
        words = _compact_columns(words, prefix_mask)
        ranks = _compact_columns(ranks, prefix_mask[:-1])
        words.ravel()[flat_idx] = merged_ids = self._products.take(best_ranks)
        ranks.ravel()[flat_idx - width] = self._ranks(
            words.take(flat_idx - width), merged_ids
        )
        ranks.ravel()[flat_idx] = self._ranks(merged_ids, words.take(flat_idx + width))
        return words, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's rank in the merge list, or ``_NO_MERGE`` if it is absent."""
        flat_idx = self._places.take(left) * len(self._table) + self._places.take(right)
        ranks = self._table.take(flat_idx)
        misses = np.flatnonzero(ranks == _NOT_IN_TABLE)
        ranks.ravel()[misses] = self._hashed_ranks(
            left.take(misses), right.take(misses)
        )
        return ranks

    def _hashed_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up ranks in the hash index; the -1 for a missing pair wraps to ``_NO_MERGE``."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )


def _compact_columns(columns: np.ndarray, prefix_mask: np.ndarray) -> np.ndarray:
    """Drop from each column the first element after the prefix marked by ``prefix_mask``."""
    compacted = np.subtract(columns[:-1], columns[1:], order="C")
    compacted *= prefix_mask
    compacted += columns[1:]
    return compacted
