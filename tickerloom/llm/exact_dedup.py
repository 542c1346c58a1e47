"""Exact deduplication against a persistent index of text digests, using only built-in Spark functions."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    pmod,
    replace,
    sha2,
    struct,
    xxhash64,
)

from tickerloom.llm.frames import unnest_row, nest_row, integer_id, null_to_empty, stage
from tickerloom.operators.columns import require_columns
from tickerloom.operators.joins import skew_join
from tickerloom.runtime import get_shuffle_partitions
from tickerloom.sources.folders import Folder
from tickerloom.sources.outputs import BucketSpec, OutputTable

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_BUCKET_COUNT_FILE = "_bucket_count"
_ENTRY_SCHEMA = "digest string, keep_id bigint, keep_length int"
_MAX_ID = 2**63 - 1


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of a text with ASCII whitespace removed."""
    return sha2(
        reduce(lambda acc, char: replace(acc, lit(char)), _WHITE_SPACE, text), 256
    )


class DigestIndex:
    """A persistent index mapping each ingested text's digest to the ``doc_id`` of the retained document.

    The index is a Parquet table under ``path``, bucketed and sorted by digest. New batches are
    merge-joined against it bucket by bucket, so only their digests are shuffled, never the texts or
    the index itself. ``buckets`` applies only to a new index and defaults to the session's shuffle
    partition count; allow one bucket per ten million texts the index will eventually hold. Concurrent
    writers are not supported. Retrying a failed batch produces the same decisions.

    Texts are compared ignoring whitespace, and null equals the empty string. A text that is already
    indexed keeps its existing document. Otherwise, the document with the most code points is kept,
    with ties broken by the smallest ``doc_id`` (nulls last). With ``best_wins``, this ranking also
    applies to indexed entries: a higher-ranked document is appended and supersedes the existing one,
    so the result does not depend on how the corpus is batched.

    Ids must be integers. Exactly one copy of duplicate rows is kept. An empty batch adds nothing. Extra
    columns, regardless of name, pass through ``drop_duplicates`` and are ignored by ``admit``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        best_wins: bool = False,
    ):
        self._spark = spark
        self._best_wins = best_wins
        folder = Folder(spark, path)
        if not folder.has(_BUCKET_COUNT_FILE):
            folder.publish_text(
                _BUCKET_COUNT_FILE, str(buckets or get_shuffle_partitions(spark))
            )
        self.buckets = int(folder.read_text(_BUCKET_COUNT_FILE))
        self.entries = OutputTable(
            spark,
            f"{path}/entries",
            _ENTRY_SCHEMA,
            buckets=BucketSpec(self.buckets, "digest", "keep_id"),
        )

    def admit(self, docs: DataFrame, batches: int = 1) -> DataFrame:
        """Index documents, split into ``batches`` by id hash, and return a deduplication decision per row.

        Returns ``doc_id``, ``keep_id`` (the document retained for its text), ``group_size`` (the number
        of input rows with the same text), the ``kept`` flag and ``text_sha256``.
        """
        decisions = self._decide(docs, batches).withColumnRenamed(
            "digest", "text_sha256"
        )
        return decisions.select(
            "doc_id", "keep_id", "group_size", "kept", "text_sha256"
        )

    def drop_duplicates(self, docs: DataFrame, batches: int = 1) -> DataFrame:
        """Index documents as ``admit`` does and return the retained rows with all their columns."""
        row_keys = _row_tiebreakers()
        retained_keys = self._decide(docs, batches).filter("kept").select(*row_keys)
        retained_rows = nest_row(docs, **row_keys).join(
            retained_keys, list(row_keys), "left_semi"
        )
        row_number = F.row_number().over(
            Window.partitionBy(*row_keys).orderBy("spelling")
        )
        return unnest_row(
            retained_rows.withColumn("copy", row_number).filter(col("copy") == 1)
        )

    def compact(self) -> None:
        """Rewrite the index as one sorted file per bucket, dropping superseded entries."""
        with self.as_table() as table_name:
            self.entries.replace(_select_best_per_digest(self._spark.table(table_name)))

    @contextmanager
    def as_table(self) -> Iterator[str]:
        """Temporarily register the index in the session catalog so that Spark can use its bucketing."""
        table_name = f"digest_index_{uuid.uuid4().hex}"
        self.entries.settle()
        if not self.entries.exists():
            self.entries.replace(self.entries.read())
        self.entries.as_table(table_name)
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _decide(self, docs: DataFrame, batches: int) -> DataFrame:
        require_columns(docs, "doc_id", "text")
        text = null_to_empty("text")
        doc_digests = stage(
            docs.select(
                integer_id(docs).alias("doc_id"),
                text_digest(text).alias("digest"),
                length(text).alias("length"),
                *[column.alias(name) for name, column in _row_tiebreakers().items()],
            )
        )
        sort_key = struct(
            (-col("length")).alias("shortness"), "id_order", "spelling", "doc_id"
        )
        with self.as_table() as table_name:
            for batch_id in range(batches):
                batch = doc_digests.filter(
                    pmod(xxhash64("id_order"), batches) == batch_id
                )
                best_per_digest = batch.groupBy("digest").agg(
                    F.min(sort_key).alias("best")
                )
                new_entries = filter_unseen(
                    best_per_digest, self._spark.table(table_name), self._best_wins
                )
                entry_columns = {
                    "keep_id": col("best.doc_id"),
                    "keep_length": -col("best.shortness"),
                }
                self.entries.append(new_entries.withColumns(entry_columns))
                self._spark.catalog.refreshTable(table_name)
            digest_counts = doc_digests.groupBy("digest").agg(
                count("*").alias("group_size")
            )
            canonical_entries = stage(
                digest_counts.hint("merge").join(
                    _select_best_per_digest(self._spark.table(table_name)), "digest"
                )
            )

        group_sizes = canonical_entries.select(
            "digest", col("group_size").alias("n_rows")
        )
        is_first_for_id = (
            F.row_number().over(
                Window.partitionBy("digest", "id_order").orderBy(sort_key)
            )
            == 1
        )
        joined = skew_join(
            doc_digests, canonical_entries, ["digest"], ["id_order"], sizes=group_sizes
        )
        return joined.withColumn(
            "kept", col("doc_id").eqNullSafe(col("keep_id")) & is_first_for_id
        )


def filter_unseen(
    batch: DataFrame, index: DataFrame, best_wins: bool = False
) -> DataFrame:
    """Return the batch rows whose ``digest`` is not in the index, using a sort-merge anti-join.

    With ``best_wins``, also return rows whose ``best`` document outranks every indexed entry for that digest.
    """
    join_condition = col("digest") == col("known")
    if best_wins:
        join_condition &= _dedup_sort_key() <= struct("best.shortness", "best.id_order")
    return batch.hint("merge").join(
        index.withColumnRenamed("digest", "known"), join_condition, "left_anti"
    )


def _select_best_per_digest(entries: DataFrame) -> DataFrame:
    aggregations = [
        min_by(name, _dedup_sort_key()).alias(name)
        for name in ("keep_id", "keep_length")
    ]
    return entries.groupBy("digest").agg(*aggregations)


def _dedup_sort_key() -> Column:
    """Return the sort key that ranks entries with the same digest; the smallest is kept."""
    negated_length = -col("keep_length")
    id_order = coalesce("keep_id", lit(_MAX_ID))
    return struct(negated_length.alias("shortness"), id_order.alias("id_order"))


def _row_tiebreakers() -> dict[str, Column]:
    """Return columns that distinguish rows even when ids are null or duplicated."""
    return {
        "id_order": coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)),
        "spelling": xxhash64("text"),
    }
