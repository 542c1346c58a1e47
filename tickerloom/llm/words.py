"""Vectorized tokenization of text batches into flat arrays, for word-level operators running within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A tokenization rule is a byte translation table that maps every delimiter to a space.
_SPACE_BYTE = 0x20
WHITESPACE_DELIMITED = bytes(
    _SPACE_BYTE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
)
WHITESPACE_DELIMITED_LOWER = WHITESPACE_DELIMITED.lower()
ALPHANUMERIC_LOWER = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE_BYTE for byte in range(256)
).lower()
LETTERS_LOWER = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else _SPACE_BYTE for byte in range(256)
).lower()

SPANS_TYPE = "array<struct<start: int, end: int>>"

_HASH_BASE = 0x9E3779B97F4A7C15
_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def chunk_by_bytes(*columns: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Split equal-length text columns into row slices that exceed ``max_bytes`` by at most one row."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    return chunk_by_size(sizes, max_bytes)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size exceeds ``limit`` by at most one item."""
    starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed globally across the batch. A null text has no words.

    The words of text ``t`` have indices in the half-open range ``[first[t], first[t + 1])``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, rule: bytes):
        self._texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self._text_starts = (
            counts_to_offsets([len(text) + 1 for text in self._texts]) + 1
        )
        self._data = b" ".join([b"", *self._texts, b" " * 8]).translate(rule)
        in_word = np.frombuffer(self._data, np.uint8) != _SPACE_BYTE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = boundaries[0::2]
        self._lengths = boundaries[1::2] - boundaries[0::2]
        self.first = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def spelled(self) -> pa.Array:
        """Return the words as normalized by the tokenization rule."""
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(self._lengths)),
            pa.py_buffer(self._data.translate(None, b" ")),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self._starts), buffers)

    def windows(
        self, width: int, whole_if_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and exclusive end of each sliding window of ``width`` words in a text.

        If ``whole_if_short`` is set, a shorter text with at least one word yields a single window.
        """
        widths = np.clip(self.counts, 1 if whole_if_short else width, width)
        counts = np.maximum(self.counts - widths + 1, 0)
        starts = concat_ranges(self.first[:-1], counts)
        return (
            np.repeat(np.arange(len(counts)), counts),
            starts,
            starts + np.repeat(widths, counts),
        )

    def rolling_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute the Rabin-Karp hash of each word range: a polynomial in the word hashes, modulo 2^64.

        Each hash is the difference of two prefix sums, normalized to the start of the range, so its
        cost is independent of the range length.
        """
        n_words = len(self._starts)
        prefix_sums = np.zeros(n_words + 1, np.uint64)
        np.cumsum(
            self._hashes * np.cumprod(np.full(n_words, _HASH_BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(
            np.full(n_words, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        return splitmix64(
            (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
        )

    def merged_spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Merge overlapping or adjacent word ranges into half-open spans, indexed from 0 within each text."""
        order = np.argsort(starts, kind="stable")
        starts, max_ends = starts[order], np.maximum.accumulate(ends[order])
        text_indices = self.text_of(starts)
        is_start = run_starts(text_indices)
        is_start[1:] |= starts[1:] > max_ends[:-1]
        base = self.first[text_indices[is_start]]
        bounds = [
            (bound - base).astype(np.int32)
            for bound in (starts[is_start], max_ends[np.roll(is_start, -1)])
        ]
        offsets = np.searchsorted(
            text_indices[is_start], np.arange(len(self.first))
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(bounds, ["start", "end"])
        )

    def runs_of(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text spans to global start and exclusive end word indices."""
        base = self.first[pc.list_parent_indices(spans).to_numpy()]
        flat_spans = spans.flatten()
        return (
            base + flat_spans.field("start").to_numpy(),
            base + flat_spans.field("end").to_numpy(),
        )

    def covered(self, spans: pa.ListArray) -> np.ndarray:
        """Count the words covered by each text's spans."""
        starts, ends = self.runs_of(spans)
        return np.bincount(
            self.text_of(starts), ends - starts, len(self.counts)
        ).astype(np.int64)

    def without(self, spans: pa.ListArray) -> pa.Array:
        """Return the original texts with the words in ``spans`` and their trailing delimiters removed."""
        cleaned = list(self._texts)
        for index in np.flatnonzero(pc.list_value_length(spans).to_numpy()):
            text = self._texts[index]
            starts = (
                self._starts[self.first[index] : self.first[index + 1]]
                - self._text_starts[index]
            )
            offsets = np.append(starts, len(text))
            bounds = [
                0,
                *(
                    offsets[bound]
                    for span in spans[index].as_py()
                    for bound in span.values()
                ),
                len(text),
            ]
            cleaned[index] = b"".join(
                text[start:end] for start, end in zip(bounds[0::2], bounds[1::2])
            )
        return pa.array(cleaned, pa.binary()).view(pa.string())

    @cached_property
    def _hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in eight-byte blocks and vectorized across words."""
        starts, lengths = self._starts, self._lengths
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        hashes = splitmix64(
            uint64_view[starts] & _LEADING_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        pending = np.flatnonzero(lengths > 8)
        for pos in range(8, _LONG_WORD_BYTES, 8):
            blocks = (
                uint64_view[starts[pending] + pos]
                & _LEADING_BYTE_MASKS[np.minimum(lengths[pending] - pos, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ blocks)
            pending = pending[lengths[pending] > pos + 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self._data[starts[index] : starts[index] + lengths[index]]
            )
        return splitmix64(hashes + lengths.astype(np.uint64))
