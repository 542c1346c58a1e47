"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards and builds a word-level FM-index per shard. Benchmark
n-grams are matched by backward search and located using the sampled suffix array, and overlapping
matches are merged into spans. Words are compared as strings rather than by hash, and the corpus is
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    arrow_udf,
    asc,
    col,
    concat_ws,
    floor,
    octet_length,
)

from tickerloom.llm.fm_index import FMIndex
from tickerloom.llm.frames import unnest_row, nest_row
from tickerloom.llm.words import (
    ALPHANUMERIC_LOWER,
    SPANS_TYPE,
    TokenizedTexts,
    chunk_by_bytes,
    counts_to_offsets,
    concat_ranges,
)
from tickerloom.operators.columns import require_columns
from tickerloom.operators.ranking import running_sums
from tickerloom.runtime import new_scratch_path
from tickerloom.sources.folders import Folder
from tickerloom.sources.landed import open_filesystem

_OVERLAP_SCHEMA = (
    f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
)
_END_OF_DOCUMENT, _FIRST_WORD = 1, 2
_SHARDS_PER_PASS = 4


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 << 20,
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Annotate each document with the word spans that match a benchmark n-gram.

    Words are runs of ASCII letters, digits and characters from any other script, with A to Z
    lowercased. An n-gram is ``window`` consecutive words of an item's ``text``; a shorter item is
    matched whole. Adds ``n_words``, ``n_hit``, ``hit_spans`` (zero-based word offsets), the distinct
    matching ``item_ids`` (sorted as strings) and ``contaminated``.

    Each index is built once and covers ``shard_bytes`` of text, or a single larger document. Matches
    never cross document boundaries. The benchmark is written to the shared folder in blocks of
    ``block_bytes``, plus at most one item, which are searched against the index one at a time. The
    documents are therefore scanned once regardless of benchmark size.

    A null text in either table has no words. Items that share an id count as one, and items with a
    null id are matched but not listed. Each document row is evaluated independently, including
    duplicates. An empty benchmark matches nothing, and empty input yields an empty result. No document
    id is required. Input columns that share a name with a result column are replaced; others pass through.
    """
    require_columns(docs, "text")
    require_columns(benchmark, "item_id", "text")
    if window < 1:
        raise ValueError("window must be at least 1")
    store, block_paths = _write_benchmark_blocks(benchmark, block_bytes)

    @arrow_udf(_OVERLAP_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def load_ngrams(block_path: str) -> _BenchmarkNgrams:
            return _BenchmarkNgrams(
                pq.read_table(
                    block_path, filesystem=open_filesystem(store), use_threads=False
                ),
                window,
            )

        def find_overlap(texts: pa.Array) -> list[pa.Array]:
            shards = [
                _IndexShard(texts[chunk])
                for chunk in chunk_by_bytes(texts, max_bytes=shard_bytes)
            ]
            for block_path, shard in product(block_paths, shards):
                shard.search(load_ngrams(block_path))
            return [shard.report() for shard in shards]

        for texts in batches:
            chunks = chunk_by_bytes(texts, max_bytes=_SHARDS_PER_PASS * shard_bytes)
            yield pa.concat_arrays(
                [report for chunk in chunks for report in find_overlap(texts[chunk])]
            )

    return unnest_row(
        nest_row(docs, found=search("text")),
        **{name: col("found")[name] for name in ("n_words", "n_hit", "hit_spans")},
        item_ids=array_sort(array_distinct(array_compact("found.item_ids"))),
        contaminated=col("found.n_hit") > 0,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by ``find_benchmark_overlap``, returning only the input columns."""
    overlap = find_benchmark_overlap(
        nest_row(docs, text=col("text")), benchmark, **options
    )
    return unnest_row(overlap.filter(~col("contaminated")))


def remove_hit_spans(overlap: DataFrame) -> DataFrame:
    """Remove the ``hit_spans`` found by ``find_benchmark_overlap`` from each ``text``. Nulls become empty strings."""

    @arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                TokenizedTexts(texts[chunk], ALPHANUMERIC_LOWER).without(spans[chunk])
                for chunk in chunk_by_bytes(texts)
            ]
        )

    return overlap.withColumn("text", remove_spans("text", "hit_spans"))


def _write_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> tuple[str, list[str]]:
    """Write the deduplicated items to the shared folder and return its file system and the block paths."""
    items = (
        benchmark.select(col("item_id").cast("string").alias("item_id"), "text")
        .dropna(subset="text")
        .distinct()
    )
    item_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    running_totals = running_sums(
        items, (), [asc("item_id"), asc("text")], bytes_so_far=item_bytes
    )
    items_with_block = running_totals.select(
        "item_id",
        "text",
        floor((col("bytes_so_far") - item_bytes) / block_bytes).alias("block"),
    )
    folder = Folder(
        benchmark.sparkSession, new_scratch_path(benchmark.sparkSession, "benchmark")
    )
    items_with_block.repartition("block").write.partitionBy("block").parquet(
        folder.path
    )
    return folder.store, [
        folder.child(name).local_part.lstrip("/") for name in folder.subfolders()
    ]


class _BenchmarkNgrams:
    """The word n-grams of one block of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(items["text"], ALPHANUMERIC_LOWER)
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words.spelled().dictionary_encode()
        self.items, self.begins, self.ends = words.windows(window, whole_if_short=True)


class _IndexShard:
    """An FM-index over one shard of documents, with its accumulated matches."""

    def __init__(self, texts: pa.Array):
        self._words = TokenizedTexts(texts, ALPHANUMERIC_LOWER)
        encoded = self._words.spelled().dictionary_encode()
        symbols = np.insert(
            encoded.indices.to_numpy() + _FIRST_WORD,
            self._words.first[1:],
            _END_OF_DOCUMENT,
        )
        self._vocabulary = encoded.dictionary
        self._index = FMIndex(symbols, len(encoded.dictionary) + _FIRST_WORD)
        self._hit_texts = np.zeros(0, np.int64)
        self._hit_items = pa.array([], pa.string())
        self._spans = self._words.merged_spans(self._hit_texts, self._hit_texts)

    def search(self, ngrams: _BenchmarkNgrams) -> None:
        """Locate the n-grams and merge their matches into the accumulated spans."""
        words = self._words
        word_to_symbol = pc.add(
            pc.index_in(ngrams.words.dictionary, self._vocabulary), _FIRST_WORD
        ).fill_null(-1)
        symbols = word_to_symbol.take(ngrams.words.indices).to_numpy()
        first_rows, n_rows = self._index.search(symbols, ngrams.begins, ngrams.ends)

        # Identical n-grams from different items share a row range and length; deduplicate to locate each once.
        matched = np.flatnonzero(n_rows)
        match_keys = np.stack(
            [
                first_rows[matched],
                n_rows[matched],
                ngrams.ends[matched] - ngrams.begins[matched],
            ]
        )
        (first_rows, n_rows, lengths), inverse_indices = np.unique(
            match_keys, axis=1, return_inverse=True
        )
        positions = self._index.locate(concat_ranges(first_rows, n_rows))
        ngram_indices = np.repeat(np.arange(len(n_rows)), n_rows)
        text_indices = (
            np.searchsorted(
                words.first + np.arange(len(words.first)), positions, side="right"
            )
            - 1
        )

        starts, (previous_starts, previous_ends) = (
            positions - text_indices,
            words.runs_of(self._spans),
        )
        ends = starts + lengths[ngram_indices]
        self._spans = words.merged_spans(
            np.append(starts, previous_starts), np.append(ends, previous_ends)
        )
        hit_texts, hit_items = _items_by_text(
            [text_indices, ngram_indices],
            [inverse_indices.ravel(), ngrams.items[matched]],
        )
        self._hit_texts = np.append(self._hit_texts, hit_texts)
        self._hit_items = pa.concat_arrays(
            [self._hit_items, ngrams.item_ids.take(hit_items)]
        )

    def report(self) -> pa.StructArray:
        """Return the overlap results for each document."""
        words = self._words
        offsets = counts_to_offsets(
            np.bincount(self._hit_texts, minlength=len(words.counts))
        ).astype(np.int32)
        item_ids = pa.ListArray.from_arrays(
            offsets, self._hit_items.take(np.argsort(self._hit_texts))
        )
        fields = [words.counts, words.covered(self._spans), self._spans, item_ids]
        return pa.StructArray.from_arrays(
            fields, ["n_words", "n_hit", "hit_spans", "item_ids"]
        )


def _items_by_text(
    text_ngram_pairs: list[np.ndarray], ngram_item_pairs: list[np.ndarray]
) -> np.ndarray:
    """Join (text, n-gram) pairs to (n-gram, item) pairs and return the distinct (text, item) pairs."""
    (text_indices, left_keys), (right_keys, item_indices) = np.unique(
        text_ngram_pairs, axis=1
    ), np.unique(ngram_item_pairs, axis=1)
    starts = np.searchsorted(right_keys, left_keys)
    counts = np.searchsorted(right_keys, left_keys, side="right") - starts
    return np.unique(
        [np.repeat(text_indices, counts), item_indices[concat_ranges(starts, counts)]],
        axis=1,
    )
