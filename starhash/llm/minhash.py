"""b-bit MinHash sketches of texts (Li and König, 2010)."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from starhash.llm.frames import arrow_batch_udf, values

_SKETCH_SCHEMA = (
    "struct<n_shingles: long, buckets: array<long>, signature: array<long>>"
)
_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and sketching for near-duplicate detection.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its
    distinct ``shingle_words``-word n-grams, or a single shingle of all its words if it is shorter.
    Two texts are near duplicates if the Jaccard similarity of their sets is at least ``threshold``.

    With the defaults, a pair exactly at the threshold shares no LSH bucket with probability 5e-7,
    and is rejected by the similarity estimate with probability at most ``estimate_risk``. Both
    false negative rates drop sharply above the threshold.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    bands: int = 48
    band_rows: int = 6
    bits: int = 2
    estimate_risk: float = 1e-7
    seed: int = 0

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, text: bytes) -> Iterator[tuple[bytes, ...]]:
        words = text.lower().split()
        return zip(
            *(words[start:] for start in range(min(self.shingle_words, len(words))))
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity from signatures, correcting for b-bit collisions."""
        bit_planes = (left ^ right).reshape(
            len(left), self.bits, left.shape[1] // self.bits
        )
        mismatches = np.bitwise_or.reduce(bit_planes, axis=1).view(np.uint64)
        return self._corrected(self.minima - np.bitwise_count(mismatches).sum(axis=1))

    def lowest_estimate(self) -> float:
        """Return the cutoff that rejects at most ``estimate_risk`` of pairs at the threshold."""
        size = self.minima
        p_match = float(self.threshold + (1 - self.threshold) / 2**self.bits)
        pmf = (
            math.comb(size, n) * p_match**n * (1 - p_match) ** (size - n)
            for n in range(size)
        )
        min_matches = sum(
            cdf <= self.estimate_risk for cdf in itertools.accumulate(pmf)
        )
        return self._corrected(min_matches)

    def _corrected(self, num_matches: np.ndarray | int) -> np.ndarray | float:
        p_collision = 2.0**-self.bits
        return (num_matches / self.minima - p_collision) / (1 - p_collision)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle count, per-band LSH buckets and packed b-bit signature."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(0, 2**32, self.minima, dtype=np.uint32) | 1
        min_hashes = np.full((len(texts), self.minima), 2**32 - 1, dtype=np.uint32)
        sizes = []
        for row_min_hashes, text in zip(min_hashes, values(texts)):
            hashes = self._distinct_hashes(text).astype(np.uint32)[:, None] | 1
            sizes.append(len(hashes))
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = hashes[start : start + _SHINGLE_BATCH_SIZE] * multipliers
                np.minimum(row_min_hashes, permuted.min(axis=0), out=row_min_hashes)

        # The low bits of a product depend on few bits of its factors, so mix the min-hashes first.
        salts = rng.integers(0, 2**64, self.minima, dtype=np.uint64)
        mixed = _splitmix64(min_hashes + salts)
        buckets = mixed.reshape(len(texts), self.bands, self.band_rows).sum(axis=2)
        bit_planes = [
            _pack_bits((mixed >> bit & 1).astype(bool)) for bit in range(self.bits)
        ]
        columns = [
            pa.array(sizes, pa.int64()),
            _lists(buckets),
            _lists(np.hstack(bit_planes)),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "buckets", "signature"]
        )

    def _distinct_hashes(self, text: bytes) -> np.ndarray:
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.shingle_words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for start in range(1, width):
            hashes = _splitmix64(hashes) + word_hashes[start : start + len(hashes)]
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def sketch(text: Column, minhash: MinHash) -> Column:
    """Return a struct column with the text's ``n_shingles``, ``buckets`` and ``signature``."""
    return arrow_batch_udf(lambda: minhash.sketches, _SKETCH_SCHEMA)(
        text.cast("binary")
    )


def _splitmix64(x: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer with full avalanche."""
    x = (x ^ x >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> 27) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> 31


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags, [(0, 0), (0, -flags.shape[1] % 64)])
    return np.packbits(padded, axis=1).view(np.uint64)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel().view(np.int64))
