"""Pack related documents into full-length training sequences using BM25 retrieval."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhash.llm.block_search import BlockSearch
from starhash.llm.bm25 import TOKEN_DTYPE, compute_corpus_statistics
from starhash.llm.frames import arrow_batch_udf, numbered, stored, values

TOKENS_PER_SHARD = 1 << 22
# Per-piece overhead added to a shard's token count; bounds the number of tiny documents per shard.
DOCUMENT_WEIGHT = 128
# Batch limits for one search. A seed whose matches do not fill its sequence is queried again.
SEEDS_AT_ONCE = 1 << 13
MATCHES_AT_ONCE = 1 << 21

_PIECE_COLUMNS = ["start", "length", "doc_tokens", "sequence_id", "offset"]
_PIECES_AT_ONCE = 1 << 17
_SEQUENCE_BITS = 32


def pack(
    tokenized: DataFrame,
    window: int,
    separator: int,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Split documents (``doc_id``, packed ``ids``) into pieces of ``window``-token sequences.

    ``separator`` is appended to each document. Each output row is one piece: its ``doc_id``, its
    ``start`` and ``length`` within the document's ``doc_tokens``, its ``sequence_id``, its
    ``offset`` in that sequence, and its ``ids``.

    Each sequence starts with a seed document and is filled with the seed's highest-scoring unused
    neighbours from the whole corpus. The last one is split to fit, and its remainder seeds a later
    sequence. Once unused documents run out, remainders are packed together, so only the final
    sequence can be incomplete. The search is exact. It prunes documents that cannot be top matches,
    but its cost is still quadratic in the corpus size. Sequences are grouped into shards of about
    ``shard_tokens`` tokens, with the shard id in the upper 32 bits of ``sequence_id``. Sharding
    does not affect which documents are packed together.

    Null or empty ``ids`` produce only the separator. Duplicate rows are each packed, and a null
    ``doc_id`` is preserved. Score ties are broken by the smaller ``doc_id``.
    """
    # As the only consumer of the ids, this UDF shares a Python worker with an upstream tokenizer.
    term_counts_udf = arrow_batch_udf(
        lambda: partial(_add_term_counts, separator=separator),
        "struct<ids: binary, terms: binary, counts: binary, tokens: long>",
    )
    documents = tokenized.select(
        F.col("doc_id").cast("long"), term_counts_udf("ids").alias("found")
    )
    hashed = documents.select("doc_id", "found.*").withColumn(
        "lot", F.xxhash64("doc_id", "ids")
    )
    rows = stored(hashed.withColumn("row", F.monotonically_increasing_id()))
    sort_columns = ["doc_id", "lot", "row"]
    row_numbers, _ = numbered(
        rows.select(*sort_columns, "tokens"), sort_columns, "number"
    )

    def with_ids(piece: Column) -> Column:
        start, length = (
            piece[name] * TOKEN_DTYPE.itemsize for name in ("start", "length")
        )
        return piece.withField("ids", F.substring("ids", start + 1, length))

    piece_dfs = map(
        rows.sparkSession.createDataFrame,
        _place_pieces(rows, row_numbers, window, shard_tokens),
    )
    pieces = reduce(lambda acc, df: acc.union(df), map(stored, piece_dfs))
    by_row = pieces.groupBy("row").agg(
        F.collect_list(F.struct(*_PIECE_COLUMNS)).alias("pieces")
    )
    return rows.join(by_row, "row").select(
        "doc_id", F.inline(F.transform("pieces", with_ids))
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order into the packed ``ids`` of each ``sequence_id``."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(concatenated.alias("ids"))


def padded(packed: DataFrame, window: int, padding: int) -> DataFrame:
    """Right-pad the output of ``assemble_sequences`` to ``window`` with the token id ``padding``.

    Adds the unpadded ``length``. A sequence whose length is a power of two is not padded, since it
    fits a batch of that width.
    """
    length = (F.length("ids") / TOKEN_DTYPE.itemsize).cast("long")
    padded_ids = F.rpad(
        "ids",
        window * TOKEN_DTYPE.itemsize,
        F.lit(np.array([padding], TOKEN_DTYPE).tobytes()),
    )
    ids = F.when(
        (F.bit_count(length) == 1) | (length >= window), F.col("ids")
    ).otherwise(padded_ids)
    return packed.withColumns({"ids": ids, "length": length})


def _add_term_counts(packed: pa.Array, separator: int) -> pa.Array:
    """Append the separator and return each document's ids, terms, term counts and token count."""
    separator_bytes = np.array([separator], TOKEN_DTYPE).tobytes()
    documents = values(packed.fill_null(b""))
    ids = np.frombuffer(separator_bytes.join([*documents, b""]), TOKEN_DTYPE)
    lengths = np.fromiter(map(len, documents), np.int64) // TOKEN_DTYPE.itemsize + 1
    # Each document has a disjoint key range, so a single sort covers the whole batch.
    bits = int(ids.max(initial=0)).bit_length()
    key_type = np.promote_types(TOKEN_DTYPE, np.min_scalar_type(len(documents) << bits))
    key_prefixes = np.arange(len(documents) + 1, dtype=key_type) << bits
    keys, counts = np.unique(
        np.repeat(key_prefixes[:-1], lengths) | ids, return_counts=True
    )
    bounds = keys.searchsorted(key_prefixes)
    columns = [
        _pack_segments(ids, np.append(0, np.cumsum(lengths))),
        _pack_segments(keys & ((1 << bits) - 1), bounds),
        _pack_segments(counts, bounds),
        pa.array(lengths),
    ]
    return pa.StructArray.from_arrays(columns, ["ids", "terms", "counts", "tokens"])


def _pack_segments(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``numbers`` at ``bounds`` and encode each segment as ``TOKEN_DTYPE`` bytes."""
    offsets = pa.array(bounds * TOKEN_DTYPE.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(numbers.astype(TOKEN_DTYPE, copy=False))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _place_pieces(
    term_counts: DataFrame, numbers: DataFrame, window: int, shard_tokens: int
) -> Iterator[pa.Table]:
    """Yield the ``row`` and position of every piece, in one or more tables of bounded size."""
    sizes = numbers.select("number", "row", "tokens").toArrow().sort_by("number")
    rows = sizes["row"].to_numpy()
    lengths = sizes["tokens"].to_numpy()
    search = (
        BlockSearch(
            term_counts, numbers, compute_corpus_statistics(term_counts, lengths)
        )
        if len(rows)
        else None
    )
    packer = _SequencePacker(rows, lengths, window, shard_tokens)
    num_seeds = SEEDS_AT_ONCE
    while packer.tokens_left:
        if packer.waiting_pieces() >= _PIECES_AT_ONCE:
            yield packer.take_pieces()
        seeds = packer.next_seeds(num_seeds)
        matches_per_seed = max(MATCHES_AT_ONCE, window) // len(seeds)
        search.retain(packer.left > 0)
        matches = search.best_matches(seeds, packer.unused, matches_per_seed)
        for seed in seeds.tolist():
            while seed in matches:
                seed = packer.fill(seed, matches.pop(seed))
        # When seeds compete for the same documents, query fewer seeds with more matches each.
        num_seeds = min(
            SEEDS_AT_ONCE, np.count_nonzero(packer.left[seeds] == 0) * 3 // 2 + 1
        )
    yield packer.take_pieces()


class _SequencePacker:
    """Assigns documents to sequences using only their lengths, without reading their token ids."""

    def __init__(
        self, rows: np.ndarray, lengths: np.ndarray, window: int, shard_tokens: int
    ) -> None:
        self.left = lengths.copy()
        self.tokens_left = int(lengths.sum())
        self.unused = np.ones(len(lengths), dtype=bool)
        self._pieces = array("q")
        self._rows, self._lengths = rows, lengths
        self._window = window
        self._shard_tokens = shard_tokens
        self._sequence = self._offset = self._weight = 0

    def next_seeds(self, count: int) -> np.ndarray:
        """Return up to ``count`` seeds: remainders of split documents first, then unused documents.

        Once the unused documents cannot fill a window, the remainders are marked as unused too.
        """
        if self.left[self.unused].sum() < self._window:
            self.unused = self.left > 0
        remainders = np.flatnonzero((self.left > 0) & ~self.unused)
        return np.concatenate([remainders, np.flatnonzero(self.unused)[:count]])[:count]

    def fill(self, seed: int, matches: np.ndarray) -> int | None:
        """Fill a sequence with the seed and its best unused matches, and return the last one placed.

        Return None if the seed has no remainder after its full windows, or has too few matches.
        """
        while self.left[seed] >= self._window:
            self._place(seed)
        if not self.left[seed]:
            return None
        members = np.append(
            seed, matches[self.unused[matches] & (matches != seed)][: self._window]
        )
        last = np.searchsorted(
            np.cumsum(self.left[members]), min(self._window, self.tokens_left)
        )
        if last == len(members):
            return None
        for member in members[: last + 1].tolist():
            self._place(member)
        while self.left[member] >= self._window:
            self._place(member)
        return member

    def waiting_pieces(self) -> int:
        return len(self._pieces) // (len(_PIECE_COLUMNS) + 1)

    def take_pieces(self) -> pa.Table:
        """Return the pieces placed since the last call and clear the buffer."""
        columns = (
            np.array(self._pieces, np.int64).reshape(-1, len(_PIECE_COLUMNS) + 1).T
        )
        self._pieces = array("q")
        return pa.table(list(columns), names=["row", *_PIECE_COLUMNS])

    def _place(self, document: int) -> None:
        remaining = int(self.left[document])
        doc_tokens = int(self._lengths[document])
        length = min(remaining, self._window - self._offset)
        piece = (
            doc_tokens - remaining,
            length,
            doc_tokens,
            self._sequence,
            self._offset,
        )
        self._pieces.extend((self._rows[document], *piece))
        self.left[document], self.unused[document] = remaining - length, False
        self.tokens_left -= length
        self._weight += length + DOCUMENT_WEIGHT
        self._offset = (self._offset + length) % self._window
        if self._offset:
            return
        self._sequence += 1
        if self._weight >= self._shard_tokens:
            shard = (self._sequence >> _SEQUENCE_BITS) + 1
            self._sequence, self._weight = shard << _SEQUENCE_BITS, 0
