"""An FM-index (Ferragina and Manzini, 2000) over a sequence of word ids.

All operations are vectorized, so many patterns can be searched at once.
"""

from __future__ import annotations

import numpy as np

from tickerloom.llm.words import counts_to_offsets, run_starts


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling, re-sorting only the suffixes that are still tied at each step.
    """
    size = len(symbols)
    order = np.arange(size)
    rank = symbols.astype(np.int64)
    tied = np.arange(size)
    prefix_length = 1
    radix = max(size, int(rank.max()) + 1)
    while len(tied):
        suffixes = order[tied]
        keys = (
            rank[suffixes] * radix
            + rank[np.minimum(suffixes + prefix_length, size - 1)]
        )
        sort_indices = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_indices]
        is_run_start = run_starts(keys[sort_indices])
        rank[suffixes] = np.maximum.accumulate(np.where(is_run_start, tied, 0))
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length = 2 * prefix_length
    return order


class RankBitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before_word = counts_to_offsets(np.bitwise_count(self._words))
        self.n_zeros = len(bits) - int(self._ones_before_word[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before_word[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class WaveletTree:
    """A wavelet tree that answers symbol rank queries in one step per bit of the alphabet size.

    Nodes on the same level share one bit vector, with all left children before all right children.
    This wavelet matrix layout needs no pointers, which matters because each distinct word has a leaf.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self._levels: list[RankBitVector] = []
        for level in range((alphabet - 1).bit_length()):
            goes_right = symbols & (1 << level) != 0
            self._levels.append(RankBitVector(goes_right))
            symbols = np.concatenate(
                [symbols.compress(~goes_right), symbols.compress(goes_right)]
            )
        self._leaf_starts = np.searchsorted(
            symbols, np.arange(alphabet, dtype=symbols.dtype)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        for level, bits in enumerate(self._levels):
            positions = self._child(bits, positions, (symbols >> level) & 1 == 1)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for level, bits in enumerate(self._levels):
            goes_right = bits[positions]
            symbols += goes_right * (1 << level)
            positions = self._child(bits, positions, goes_right)
        return symbols, positions - self._leaf_starts[symbols]

    @staticmethod
    def _child(
        bits: RankBitVector, positions: np.ndarray, goes_right: np.ndarray
    ) -> np.ndarray:
        n_ones = bits.ones_before(positions)
        return np.where(goes_right, bits.n_zeros + n_ones, positions - n_ones)


class FMIndex:
    """An index for pattern search over symbols ``1`` to ``alphabet - 1`` that does not store the original sequence.

    It stores the Burrows-Wheeler transform in a wavelet tree, and samples the suffixes that start at
    a multiple of ``sample_every``. A row is an index into the suffix array.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, sample_every: int = 16):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_every == 0
        self._size = len(text)
        self._n_smaller = counts_to_offsets(np.bincount(text, minlength=alphabet))
        self._preceding = WaveletTree(text[suffixes - 1], alphabet)
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the match count for each pattern ``symbols[start:end]``.

        Uses backward search, stopping once a pattern's row range is empty. Negative symbols never match.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), self._size)
        cursors = ends.copy()
        n_unknown_before = counts_to_offsets(symbols < 0)
        high[n_unknown_before[ends] > n_unknown_before[starts]] = 0
        active = np.flatnonzero((low < high) & (cursors > starts))
        while len(active):
            cursors[active] -= 1
            symbol = symbols[cursors[active]]
            for bound in (low, high):
                bound[active] = self._n_smaller[symbol] + self._preceding.rank(
                    symbol, bound[active]
                )
            active = active[
                (low[active] < high[active]) & (cursors[active] > starts[active])
            ]
        return low, high - low

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled suffix."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.ones_before(rows[is_sampled])] + steps
            )
            symbol, rank = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._n_smaller[symbol] + rank
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions
