"""Term-distribution divergence between the sources of each language, in exact integer arithmetic.

A term is a run of ASCII letters and non-ASCII characters; only A-Z is lowercased. A language's
vocabulary is the ``V`` terms that meet a minimum document frequency. In a group (language and source)
with ``N`` in-vocabulary tokens, a term that occurs ``n`` times has a smoothed share, in parts per billion,
of ``1 + floor(10^9 (n + 1) / (N + V))``. Language-wide shares use the same formula. A share ``p``
contributes ``floor((p - q)^2 / q)`` to the chi-square divergence from a reference share ``q``.

Counts are sparse: each group is a sorted array of term ids and counts, split into vocabulary blocks.
Each pair of groups is compared once per block. A single intersection gives the divergence in both
directions, covering terms that occur in both groups, in only one, or in neither.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tickerloom.llm.frames import stage, sum_before
from tickerloom.llm.sparse_merge import intersect
from tickerloom.llm.words import (
    LETTERS_LOWER,
    TokenizedTexts,
    chunk_by_bytes,
    counts_to_offsets,
    run_starts,
    chunk_by_size,
)
from tickerloom.operators.columns import require_columns
from tickerloom.operators.joins import skew_join
from tickerloom.runtime import get_shuffle_partitions

GROUP_KEYS = ["lang", "source"]

_BILLION = 10**9
_CHUNK_BYTES = 16 << 20
_SHARDS_PER_TASK = 16
_ENTRIES_PER_MERGE = 1 << 19


@dataclass(frozen=True)
class TermProfiles:
    """Materialized term counts shared by the pairwise divergence and overused term reports.

    ``counts`` has one row per group and vocabulary ``term`` that occurs in it, with the per-language
    ``term_id``, the group count ``n`` and the language count ``lang_n``. ``groups`` has one row per
    group, with its ``total`` count and its language's ``lang_total``, ``n_terms`` and ``n_sources``.
    """

    counts: DataFrame
    groups: DataFrame

    def between_sources(
        self, block_terms: int = 16_384, band_sources: int = 32
    ) -> DataFrame:
        """Return each group's ``divergence`` from every ``other`` source in its language, with a ``rank``.

        Rank 1 is the most divergent, with ties broken by name. Work is tiled into blocks of ``block_terms``
        terms and pairs of bands of about ``band_sources`` sources each; neither setting affects the result.
        """
        blocks = stage(self._blocks(block_terms))
        n_bands = ceil(col("n_sources") / band_sources)
        source_band = pmod(xxhash64("source"), n_bands)
        all_bands = explode(sequence(lit(0), n_bands - 1))
        join_keys = ["lang", "block", "block_size", "shorter_band", "longer_band"]
        profile = struct("source", "mass", "term_ids", "counts")

        def build_join_side(side: str, other_side: str) -> DataFrame:
            banded = blocks.withColumn(f"{side}_band", source_band).withColumn(
                f"{other_side}_band", all_bands
            )
            return banded.select(*join_keys, profile.alias(side)).repartition(
                get_shuffle_partitions(blocks.sparkSession), *join_keys
            )

        def sort_key(side: str) -> Column:
            return struct(
                size(col(side)["term_ids"]).alias("size"),
                col(side)["source"].alias("source"),
            )

        def compute_divergences(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = (
                    pc.list_value_length(batch["longer"].field("term_ids"))
                    .to_numpy()
                    .astype(np.int64)
                )
                for chunk in chunk_by_size(sizes, _ENTRIES_PER_MERGE):
                    yield from _compute_bidirectional_divergence(batch[chunk])

        pairs = build_join_side("shorter", "longer").join(
            build_join_side("longer", "shorter").hint("merge"), join_keys
        )
        partial_sums = (
            pairs.filter(sort_key("shorter") < sort_key("longer"))
            .select("lang", "block_size", "shorter", "longer")
            .mapInArrow(
                compute_divergences,
                "lang string, source string, other string, divergence bigint",
            )
        )
        return _rank_by_divergence(
            partial_sums.groupBy(*GROUP_KEYS, "other").agg(
                F.sum("divergence").alias("divergence")
            ),
            "other",
        )

    def overused_terms(self, top: int = 200) -> DataFrame:
        """Return the ``top`` terms that are most overrepresented in each group relative to its language.

        Each ``term`` has a ``divergence`` and a ``rank``, with ties broken by the term's UTF-8 byte order.
        """
        joined = skew_join(self.counts, self.groups, GROUP_KEYS, spread=["term"])
        group_share = _share(col("n"), col("total"))
        lang_share = _share(col("lang_n"), col("lang_total"))
        shares = joined.select(
            *GROUP_KEYS, "term", group_share.alias("own"), lang_share.alias("usual")
        )
        excess = col("own") - col("usual")
        divergence = _integer_divide(excess * excess, col("usual")).alias("divergence")
        return _rank_by_divergence(
            shares.filter(excess > 0).select(*GROUP_KEYS, "term", divergence), "term"
        ).filter(col("rank") <= top)

    def _blocks(self, block_terms: int) -> DataFrame:
        """Build sorted term id and count arrays per group and block. An empty vocabulary gets one empty block."""
        block_entries = self.counts.groupBy(
            *GROUP_KEYS,
            _integer_divide(col("term_id"), lit(block_terms)).alias("block"),
        ).agg(sort_array(collect_list(struct("term_id", "n"))).alias("entries"))
        last_block = _integer_divide(
            greatest(col("n_terms") - 1, lit(0)), lit(block_terms)
        )
        all_blocks = self.groups.withColumn(
            "block", explode(sequence(lit(0), last_block))
        )
        return all_blocks.join(
            block_entries.hint("merge"), [*GROUP_KEYS, "block"], "left"
        ).select(
            *GROUP_KEYS,
            "block",
            "n_sources",
            least(col("n_terms") - col("block") * block_terms, lit(block_terms)).alias(
                "block_size"
            ),
            (col("total") + col("n_terms")).alias("mass"),
            coalesce("entries.term_id", array()).alias("term_ids"),
            coalesce("entries.n", array()).alias("counts"),
        )


def profile_terms(docs: DataFrame, min_docs: int = 3) -> TermProfiles:
    """Count terms in the full ``text`` by ``lang`` and ``source``, keeping those in at least ``min_docs`` documents.

    The threshold applies per language. A null text, language or source is treated as empty. Every row
    counts as a document, including duplicates, and no other columns are read. Groups without terms are
    included, an empty vocabulary gives divergences of 0, and empty input gives no rows. Counts are
    pre-aggregated map-side and partitioned by term to avoid skew from large sources or frequent terms.
    """
    require_columns(docs, *GROUP_KEYS, "text")
    texts = docs.select(
        *[
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in (*GROUP_KEYS, "text")
        ]
    )
    retained_terms = stage(_count_retained_terms(texts, min_docs))
    shards = retained_terms.groupBy("lang", "shard").agg(F.max("place").alias("size"))
    shards = stage(
        shards.withColumn("first_id", sum_before("size", ["lang"], ["shard"]))
    )
    term_id = (col("first_id") + col("place") - 1).alias("term_id")

    padded_counts = retained_terms.select(*GROUP_KEYS, "n").union(
        texts.select(*GROUP_KEYS, lit(0))
    )
    group_totals = padded_counts.groupBy(*GROUP_KEYS).agg(F.sum("n").alias("total"))
    lang_totals = group_totals.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.count("*").alias("n_sources")
    )
    vocab_sizes = shards.groupBy("lang").agg(F.sum("size").alias("n_terms"))
    groups = group_totals.join(
        lang_totals.join(vocab_sizes, "lang", "left").fillna({"n_terms": 0}), "lang"
    )
    counts = retained_terms.join(shards, ["lang", "shard"]).select(
        *GROUP_KEYS, "term", term_id, "n", "lang_n"
    )
    return TermProfiles(counts, stage(groups))


def _count_retained_terms(texts: DataFrame, min_docs: int) -> DataFrame:
    """Count the terms that meet ``min_docs`` and number them (``place``) within each ``shard``, in a single shuffle."""

    def count_batch_terms(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _count_terms(batch[chunk])
            for batch in batches
            for chunk in chunk_by_bytes(batch["text"], max_bytes=_CHUNK_BYTES)
        )

    n_shards = _SHARDS_PER_TASK * get_shuffle_partitions(texts.sparkSession)
    term_window = Window.partitionBy("shard", "lang", "term")
    return (
        texts.mapInArrow(
            count_batch_terms,
            "lang string, source string, term string, n bigint, n_docs bigint",
        )
        .withColumn("shard", pmod(xxhash64("lang", "term"), lit(n_shards)))
        .repartition("shard")
        .groupBy("shard", *GROUP_KEYS, "term")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
        .withColumns(
            {
                "lang_n": F.sum("n").over(term_window),
                "n_docs": F.sum("n_docs").over(term_window),
            }
        )
        .filter(col("n_docs") >= min_docs)
        .withColumn(
            "place",
            dense_rank().over(Window.partitionBy("shard", "lang").orderBy("term")),
        )
        .drop("n_docs")
    )


def _count_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute term and document frequencies per group for a batch of documents."""
    words = TokenizedTexts(docs["text"], LETTERS_LOWER)
    terms = words.spelled().dictionary_encode()
    lengths = words.counts
    del words
    langs, sources = (
        docs[name].dictionary_encode().indices.to_numpy().astype(np.int64)
        for name in GROUP_KEYS
    )
    _, first_docs, groups = np.unique(
        langs * len(docs) + sources, return_index=True, return_inverse=True
    )
    # Pack each token's group, term and document into one sort key, most significant first.
    n_terms = max(len(terms.dictionary), 1)
    token_keys = np.repeat(groups * n_terms * len(docs) + np.arange(len(docs)), lengths)
    token_keys += terms.indices.to_numpy().astype(np.int64) * len(docs)
    token_keys.sort()
    starts = np.flatnonzero(run_starts(token_keys // len(docs)))
    bounds = np.append(starts, len(token_keys))
    group_idx, term_idx = np.divmod(token_keys[starts] // len(docs), n_terms)
    return pa.record_batch(
        {
            **{name: docs[name].take(first_docs[group_idx]) for name in GROUP_KEYS},
            "term": terms.dictionary.take(term_idx).cast(pa.binary()).view(pa.string()),
            "n": np.diff(bounds),
            "n_docs": np.diff(counts_to_offsets(run_starts(token_keys))[bounds]),
        }
    )


class _PackedTermArrays:
    """Flattened term arrays for one side of a batch of pairs, with smoothed shares for present and absent terms."""

    def __init__(self, profiles: pa.StructArray):
        self.sources = profiles.field("source")
        self.sizes = pc.list_value_length(profiles.field("term_ids")).to_numpy()
        self.offsets, self.pairs = counts_to_offsets(self.sizes), np.repeat(
            np.arange(len(profiles)), self.sizes
        )
        self.term_ids = profiles.field("term_ids").flatten().to_numpy()
        smoothed_totals = np.maximum(profiles.field("mass").to_numpy(), 1)
        self.shares = _fixed_point_shares(
            profiles.field("counts").flatten().to_numpy(), smoothed_totals[self.pairs]
        )
        self.unused_share = _fixed_point_shares(
            np.zeros_like(smoothed_totals), smoothed_totals
        )


def _compute_bidirectional_divergence(
    pairs: pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    short = _PackedTermArrays(pairs["shorter"])
    long = _PackedTermArrays(pairs["longer"])
    short_idx, long_idx = intersect(
        short.term_ids, short.offsets, long.term_ids, long.offsets
    )
    aligned_long_shares = long.unused_share[short.pairs]
    aligned_long_shares[short_idx] = long.shares[long_idx]
    is_long_only = np.ones(len(long.pairs), bool)
    is_long_only[long_idx] = False
    pair_idx = np.concatenate([short.pairs, long.pairs[is_long_only]])
    short_shares = np.concatenate(
        [short.shares, short.unused_share[long.pairs[is_long_only]]]
    )
    long_shares = np.concatenate([aligned_long_shares, long.shares[is_long_only]])
    n_absent = pairs["block_size"].to_numpy() - np.bincount(
        pair_idx, minlength=len(pairs)
    )
    for side, other_side, p, q in (
        (short, long, short_shares, long_shares),
        (long, short, long_shares, short_shares),
    ):
        sums = n_absent * (
            (side.unused_share - other_side.unused_share) ** 2
            // other_side.unused_share
        )
        np.add.at(sums, pair_idx, (p - q) ** 2 // q)
        columns = {
            "lang": pairs["lang"],
            "source": side.sources,
            "other": other_side.sources,
            "divergence": sums,
        }
        yield pa.record_batch(columns)


def _fixed_point_shares(counts: np.ndarray, smoothed_totals: np.ndarray) -> np.ndarray:
    """Compute shares by long division, three digits at a time, because ``count * 10^9`` can overflow int64."""
    quotient, remainder = 0, counts + 1
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, smoothed_totals)
        quotient = 1000 * quotient + digits
    return 1 + quotient


def _share(count: Column, total: Column) -> Column:
    return 1 + _integer_divide(
        (count + 1).cast("decimal(19,0)") * _BILLION, total + col("n_terms")
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _rank_by_divergence(df: DataFrame, tiebreak_col: str) -> DataFrame:
    return df.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy(*GROUP_KEYS).orderBy(desc("divergence"), tiebreak_col)
        ),
    )
