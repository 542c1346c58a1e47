"""Substring deduplication: remove passages that already appear in an earlier document.

Each sliding window of words becomes a row keyed by its Rabin-Karp hash. Spark partitions the rows by
hash to find the earliest document for each. Later occurrences are merged into maximal spans, joined
back to their documents and removed. The same plan is used regardless of input size.

Windows are first deduplicated map-side: each task emits only the windows from the earliest document
for each hash, and emits the rest as confirmed duplicate spans. This limits skew, since a very common
passage is shuffled under its hash once per chunk of texts rather than once per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    shiftright,
    sort_array,
    struct,
    when,
)

from tickerloom.llm.frames import unnest_row, nest_row, integer_id, stage
from tickerloom.llm.words import (
    WHITESPACE_DELIMITED,
    SPANS_TYPE,
    TokenizedTexts,
    chunk_by_bytes,
    run_starts,
    splitmix64,
)
from tickerloom.operators.columns import require_columns

_RESULT_TYPES = {
    "text": "string",
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed_spans": SPANS_TYPE,
}
_CHUNK_BYTES = 4 << 20

# "spelling" is a checksum of the text, used to distinguish rows with the same id.
_ROW_KEY = ["doc_id", "spelling"]


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, passes: int = 2
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected on
    the original input, and the earliest document keeps all its copies of a passage. The result has the
    deduplicated ``text``, the original ``n_words``, ``n_removed``, and ``removed_spans`` as zero-based
    word offsets. Input columns with those names are replaced, and all others pass through.

    A corpus has about one window per word, each adding about 18 bytes to the shuffle. The hash space is
    split evenly across ``passes``, so only one pass's shuffle data is on disk at a time. Hashes are
    64-bit: with ``n`` windows, each has a collision probability of ``n / 2^64``.

    Null text becomes empty, and text shorter than a window is unchanged. Ids must be integers. Rows
    with the same id are not deduplicated against each other. Rows with a null id are excluded from
    matching and keep their text. Empty input gives an empty result.
    """
    require_columns(docs, "doc_id", "text")
    if window < 1 or passes < 1:
        raise ValueError("window and passes must be at least 1")
    keyed_docs = nest_row(docs, doc_id=integer_id(docs), spelling=F.hash("text"))
    texts = keyed_docs.select(*_ROW_KEY, "row.text").dropna(subset="doc_id")
    spans_by_pass = [
        stage(_merge_spans(_find_duplicate_windows(texts, window, bucket, passes)))
        for bucket in range(passes)
    ]
    grouped_spans = _merge_spans(reduce(DataFrame.union, spans_by_pass)).groupBy(
        *_ROW_KEY
    )
    spans = grouped_spans.agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )

    @arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items())
    )
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans(texts[chunk], spans[chunk])
                for chunk in chunk_by_bytes(texts)
            ]
        )

    docs_with_spans = keyed_docs.join(spans.hint("merge"), _ROW_KEY, "left")
    deduplicated = docs_with_spans.withColumn(
        "result", remove_spans_udf("row.text", coalesce("spans", array()))
    )
    return unnest_row(
        deduplicated, **{name: col("result")[name] for name in _RESULT_TYPES}
    )


def _find_duplicate_windows(
    texts: DataFrame, window: int, bucket: int, n_buckets: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of the windows in one hash bucket that also occur in an earlier document."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"], max_bytes=_CHUNK_BYTES):
                yield _extract_window_occurrences(
                    batch[chunk], window, bucket, n_buckets
                )

    # Sort for determinism: a retried task must build the same chunks and emit the same rows.
    sorted_texts = texts.sortWithinPartitions(*_ROW_KEY)
    occurrences = sorted_texts.mapInArrow(
        hash_windows, "hash bigint, doc_id bigint, place bigint, end int"
    )
    start = col("place").bitwiseAND(0xFFFFFFFF).cast("int")
    return (
        occurrences.withColumn(
            "earliest", F.min("doc_id").over(Window.partitionBy("hash"))
        )
        .filter((col("doc_id") > col("earliest")) | isnotnull("end"))
        .select(
            "doc_id",
            shiftright("place", 32).cast("int").alias("spelling"),
            start.alias("start"),
            coalesce("end", start + window).alias("end"),
        )
    )


def _extract_window_occurrences(
    texts: pa.RecordBatch, window: int, bucket: int, n_buckets: int
) -> pa.RecordBatch:
    """Return a row per candidate window, plus a row with ``end`` set per duplicate span confirmed within the batch.

    ``place`` packs the text checksum (high 32 bits) and start offset (low 32 bits) to save a shuffle column.
    """
    words = TokenizedTexts(texts["text"], WHITESPACE_DELIMITED)
    doc_ids = texts["doc_id"].to_numpy()
    window_rows, window_starts, window_ends = words.windows(window)
    hashes = words.rolling_hashes(window_starts, window_ends)
    selected = np.flatnonzero(hashes % np.uint64(n_buckets) == bucket)
    selected = selected[np.argsort(hashes[selected])]
    is_new_hash = run_starts(hashes[selected])
    window_doc_ids = doc_ids[window_rows[selected]]
    is_duplicate = (
        window_doc_ids
        > np.minimum.reduceat(window_doc_ids, np.flatnonzero(is_new_hash))[
            np.cumsum(is_new_hash) - 1
        ]
    )
    spans = words.merged_spans(
        window_starts[selected[is_duplicate]], window_ends[selected[is_duplicate]]
    )
    candidates = np.sort(selected[~is_duplicate])

    span_starts, span_ends = spans.flatten().flatten()
    row_idx = np.append(window_rows[candidates], pc.list_parent_indices(spans))
    starts = np.append(
        window_starts[candidates] - words.first[window_rows[candidates]], span_starts
    )
    packed_positions = (
        texts["spelling"].to_numpy().astype(np.int64)[row_idx] << 32
    ) | starts
    span_shuffle_keys = splitmix64(
        (packed_positions + doc_ids[row_idx])[len(candidates) :].view(np.uint64)
    )
    return pa.record_batch(
        {
            "hash": np.append(hashes[candidates], span_shuffle_keys).view(np.int64),
            "doc_id": doc_ids[row_idx],
            "place": packed_positions,
            "end": pa.concat_arrays([pa.nulls(len(candidates), pa.int32()), span_ends]),
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document."""
    doc_window = Window.partitionBy(*_ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", when(col("start") > coalesce(prev_max_end, lit(-1)), col("start"))
        )
        .withColumn("start", F.max("opens").over(doc_window))
        .groupBy(*_ROW_KEY, "start")
        .agg(F.max("end").alias("end"))
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = TokenizedTexts(texts, WHITESPACE_DELIMITED)
    return pa.StructArray.from_arrays(
        [words.without(spans), words.counts, words.covered(spans), spans],
        list(_RESULT_TYPES),
    )
