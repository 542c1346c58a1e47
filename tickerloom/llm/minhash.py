"""Shingle sets, tensored MinHash LSH keys and exact Jaccard similarity checks."""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickerloom.llm.words import (
    WHITESPACE_DELIMITED_LOWER,
    TokenizedTexts,
    counts_to_offsets,
    run_starts,
    splitmix64,
)

# Each half key stores its index in its low bits, so half keys with different indices never collide.
HALF_KEY_NUMBERS = 1 << 10


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate similarity threshold and the recall target for LSH candidate generation.

    The left and right groups each have ``halves`` half keys of ``minhashes_per_half`` minhashes.
    Each left-right pair is the key of one LSH table, so ``halves ** 2`` tables require only
    ``2 * halves`` half keys. For a pair at the ``threshold``, the false negative probability is at
    most ``miss_rate``, split evenly between colliding in no table and sharing too few half keys.
    It is much lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minhashes_per_half: int = 3
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], miss_rate in (0, 1) and shingle_words at least 1"
            )
        if 2 * self.halves > HALF_KEY_NUMBERS:
            raise ValueError(
                "This threshold needs fewer minhashes_per_half or a higher miss_rate"
            )

    @property
    def halves(self) -> int:
        """The number of half keys in each of the left and right groups."""
        mismatch_prob = 1 - self.threshold**self.minhashes_per_half
        return (
            math.ceil(math.log(self.miss_rate / 4, mismatch_prob))
            if mismatch_prob
            else 1
        )

    @property
    def least_shared_halves(self) -> int:
        """A high-probability binomial lower bound on the number of half keys shared by a pair at the threshold."""
        n_keys = 2 * self.halves
        match_prob = self.threshold**self.minhashes_per_half
        pmf = (
            math.comb(n_keys, n) * match_prob**n * (1 - match_prob) ** (n_keys - n)
            for n in range(n_keys + 1)
        )
        return sum(
            cumulative_prob <= self.miss_rate / 2
            for cumulative_prob in itertools.accumulate(pmf)
        )

    def allows(self, diff_size: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Check set pairs against the Jaccard threshold, given their symmetric difference size and summed sizes."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (total_size - diff_size) * threshold.denominator >= (
            total_size + diff_size
        ) * threshold.numerator


class ShingleSets:
    """The distinct shingles of each text in a batch, stored as sorted 64-bit hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer words than the
    shingle size produces a single shingle, and a text with no words produces none.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        words = TokenizedTexts(texts, WHITESPACE_DELIMITED_LOWER)
        text_ids, starts, ends = words.windows(shingle_words, whole_if_short=True)
        hashes = words.rolling_hashes(starts, ends)
        for start, end in itertools.pairwise(
            np.searchsorted(text_ids, np.arange(len(texts) + 1)).tolist()
        ):
            hashes[start:end].sort()
        is_distinct = run_starts(hashes) | run_starts(text_ids)
        self._hashes = hashes[is_distinct]
        self.sizes = np.bincount(text_ids[is_distinct], minlength=len(texts))
        self._offsets = counts_to_offsets(self.sizes)
        self._sets = np.split(self._hashes, self._offsets[1:-1])

    def members(self) -> pa.ListArray:
        """Return the shingle hashes of each set."""
        return pa.ListArray.from_arrays(
            self._offsets.astype(np.int32), self._hashes.view(np.int64)
        )

    def digests(self) -> pa.Array:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in self._sets],
            pa.binary(),
        )

    def half_keys(self, config: SimilarityConfig) -> pa.ListArray:
        """Return each set's left half keys followed by its right half keys. Empty sets have no keys."""
        is_nonempty = self.sizes > 0
        n_keys = 2 * config.halves
        starts = self._offsets[:-1][is_nonempty]
        values = (self._hashes >> 32).astype(np.uint32)
        seeds = np.arange(1, n_keys * config.minhashes_per_half + 1, dtype=np.uint64)
        multipliers = (splitmix64(seeds).astype(np.uint32) | 1).reshape(-1, n_keys)
        keys = np.zeros((n_keys, len(starts)), np.uint64)
        permuted = np.empty_like(values)
        for row in multipliers:
            minhashes = [
                np.minimum.reduceat(
                    np.multiply(values, multiplier, out=permuted), starts
                )
                for multiplier in row
            ]
            keys = splitmix64(keys + np.array(minhashes, np.uint64))
        indexed_keys = keys.T // HALF_KEY_NUMBERS * HALF_KEY_NUMBERS + np.arange(
            n_keys, dtype=np.uint64
        )
        return pa.ListArray.from_arrays(
            counts_to_offsets(is_nonempty * n_keys).astype(np.int32),
            indexed_keys.ravel().view(np.int64),
        )

    def parities(self) -> pa.Array:
        """Return a parity sketch of each set, in which each shingle flips one bit.

        The sketch size is a power of two, with at least two bits per shingle. Shared shingles cancel
        out, so the Hamming distance between two sketches is a lower bound on the size of the sets'
        symmetric difference.
        """
        sketches = []
        for shingles in self._sets:
            n_bits = max(512, 1 << (2 * len(shingles)).bit_length())
            flip_counts = np.bincount(
                (shingles % n_bits).astype(np.intp), minlength=n_bits
            )
            sketches.append(np.packbits(flip_counts & 1).tobytes())
        return pa.array(sketches, pa.binary())

    def n_shared(self, other: ShingleSets) -> np.ndarray:
        """Return the size of each set's intersection with the set at the same index in ``other``."""
        pairs = zip(self._sets, other._sets)
        return np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ]
        )


def difference_lower_bounds(
    sketches: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each pair of indices into the parity sketches."""
    widths = pc.binary_length(sketches).to_numpy() // 8
    min_widths = np.minimum(widths[left], widths[right])
    distances = np.zeros(len(left), np.int64)
    for width in np.unique(min_widths):
        pairs = np.flatnonzero(min_widths == width)
        sketch_indices, (left_indices, right_indices) = np.unique(
            [left[pairs], right[pairs]], return_inverse=True
        )
        for word in np.array(
            [
                _fold_sketch(sketch, width)
                for sketch in sketches.take(sketch_indices).to_pylist()
            ]
        ).T:
            distances[pairs] += np.bitwise_count(
                word[left_indices] ^ word[right_indices]
            )
    return distances


def _fold_sketch(sketch: bytes, width: int) -> np.ndarray:
    """XOR-fold a sketch to ``width`` 64-bit words, which is equivalent to building it at that width."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(-1, width))
