"""Subword segmentation lattice, with marginal likelihoods and expected piece counts over all segmentations."""

from __future__ import annotations

import base64
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.words import counts_to_offsets, concat_ranges

# Words are processed in lockstep, one byte per step. Longer words are split into chunks of at most this many bytes.
MAX_WORD_LENGTH = 1024


def read_rank_file(path: str) -> list[bytes]:
    """Read the pieces from a tiktoken rank file, where each line holds a Base64-encoded piece and its rank."""
    return [
        base64.b64decode(line.split(b" ")[0])
        for line in Path(path).read_bytes().splitlines()
    ]


class Vocabulary:
    """A trie of byte-string pieces. All single bytes are included, so every word has a segmentation.

    Nodes are numbered in breadth-first order, and each has a 256-bit bitmap of its outgoing arcs.
    An arc's child index is its rank: the number of set bits up to and including that arc.
    """

    def __init__(self, pieces: Iterable[bytes]):
        self.pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))} - {b""})
        prefixes = {
            piece[:length] for piece in self.pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                sorted(prefixes, key=lambda text: (len(text), text))
            )
        }
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )
        arcs = np.array(
            [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix],
            np.uint64,
        )
        self._arc_bits = np.zeros(4 * len(nodes), np.uint64)
        np.bitwise_or.at(self._arc_bits, arcs >> 6, np.uint64(1) << (arcs & 63))
        self._arcs_before = counts_to_offsets(np.bitwise_count(self._arc_bits))

    def __len__(self) -> int:
        return len(self.pieces)

    def step(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices into ``nodes`` that have an arc for their next byte, and the child nodes reached."""
        slots = 4 * nodes + (next_bytes >> 6)
        bits_up_to_arc = self._arc_bits[slots] << (63 - (next_bytes & 63))
        matched = np.flatnonzero(bits_up_to_arc.view(np.int64) < 0)
        return matched, self._arcs_before[slots[matched]] + np.bitwise_count(
            bits_up_to_arc[matched]
        )


class Lattice:
    """A segmentation lattice with one state per word and byte position, and one edge per matching piece.

    Words are stored as rows sorted by descending length, so each position's states cover contiguous rows from 0.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data = np.frombuffer(
            b"".join(words.cast(pa.large_binary()).to_pylist()), np.uint8
        )
        sizes = pc.binary_length(words).to_numpy().astype(np.int64)
        n_rows = -(-sizes // MAX_WORD_LENGTH)
        word_ids = np.repeat(np.arange(len(words)), n_rows)
        chunk_offsets = MAX_WORD_LENGTH * concat_ranges(0 * n_rows, n_rows)
        lengths = np.minimum(sizes[word_ids] - chunk_offsets, MAX_WORD_LENGTH)
        order = np.argsort(-lengths, kind="stable")
        starts = (counts_to_offsets(sizes)[word_ids] + chunk_offsets)[order]

        self._n_words = len(words)
        self._word_of_row = word_ids[order]
        self._widths = np.cumsum(np.bincount(lengths)[::-1])[::-1]
        self._first_state = counts_to_offsets(self._widths)
        self._final_states = self._first_state[lengths[order]] + np.arange(len(order))
        self._arrivals = []
        rows = src_states = nodes = np.zeros(0, np.int64)
        for position, width in enumerate(self._widths[1:]):
            is_active = rows < width
            new_rows = np.arange(width)
            rows = np.concatenate([rows[is_active], new_rows])
            src_states = np.concatenate(
                [src_states[is_active], self._first_state[position] + new_rows]
            )
            nodes = np.concatenate([nodes[is_active], np.zeros_like(new_rows)])
            matched, nodes = vocabulary.step(
                nodes, data[starts[:width] + position][rows]
            )
            rows = rows[matched]
            src_states = src_states[matched]
            piece_ids = vocabulary.piece_at[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            self._arrivals.append(
                (
                    position + 1,
                    rows[terminal],
                    src_states[terminal],
                    piece_ids[terminal],
                )
            )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under the unigram model, marginalized over all segmentations."""
        return np.bincount(
            self._word_of_row,
            self._forward(log_probs)[self._final_states],
            self._n_words,
        )

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by ``word_counts``.

        Each word's count is propagated back from its final state, split across edges by posterior probability.
        """
        forward = self._forward(log_probs)
        state_counts = np.zeros(len(forward))
        piece_counts = np.zeros(len(log_probs))
        state_counts[self._final_states] = word_counts[self._word_of_row]
        for position, rows, src_states, piece_ids in reversed(self._arrivals):
            dst_states = self._first_state[position] + rows
            edge_counts = state_counts[dst_states] * np.exp(
                forward[src_states] + log_probs[piece_ids] - forward[dst_states]
            )
            np.add.at(state_counts, src_states, edge_counts)
            np.add.at(piece_counts, piece_ids, edge_counts)
        return piece_counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        """Run the forward algorithm, returning the log of the total probability of all paths to each state."""
        forward = np.zeros(self._first_state[-1])
        for position, rows, src_states, piece_ids in self._arrivals:
            scores = forward[src_states] + log_probs[piece_ids]
            max_scores = np.full(self._widths[position], -np.inf)
            np.maximum.at(max_scores, rows, scores)
            dst_states = slice(*self._first_state[position : position + 2])
            forward[dst_states] = max_scores + np.log(
                np.bincount(rows, np.exp(scores - max_scores[rows]))
            )
        return forward
