"""Near-duplicate detection using MinHash LSH with tensored banding, verified on the full shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Half keys unique to one representative are dropped, since no table key built from them can
   collide. Documents left with too few half keys for any match, such as those that share only
   boilerplate, are dropped too. The rest pair their half keys into table keys, and equal keys form a bucket.
3. Each bucket member is compared with the bucket's leader, the member with the minimum ID. This
   connects a group of near duplicates of any size at linear cost.
4. If a bucket still spans several groups, pairs between members outside its largest group and the
   rest are prefiltered in bounded-size tiles, using a bound with no false negatives. Heavily
   overlapping buckets with the same leader are pooled first, to avoid repeating this for each table.
5. Before prefiltering, pools that are oversized because of a shared template are split by their
   members' rarest differences from the template (see ``departures``). This also loses no matches.

Every pair that shares a bucket is therefore either connected or proven dissimilar, without capping
bucket size or materializing all pairs. Texts and half keys are joined with tables that grow with
the corpus, so those joins are always sort-merge joins and the plan is the same at any scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.departures import build_difference_pools
from tickerloom.llm.frames import unnest_row, nest_row, integer_id, stage
from tickerloom.llm.minhash import (
    HALF_KEY_NUMBERS,
    ShingleSets,
    SimilarityConfig,
    difference_lower_bounds,
)
from tickerloom.llm.words import (
    chunk_by_bytes,
    counts_to_offsets,
    concat_ranges,
    chunk_by_size,
)
from tickerloom.operators.columns import require_columns
from tickerloom.operators.components import connected_components
from tickerloom.operators.joins import salted_join, skew_join
from tickerloom.runtime import get_shuffle_partitions

_TILE_SIZE = 512
_PAIR_BATCH_SIZE = 50_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = _TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Two documents match if the Jaccard similarity of their shingle sets reaches the threshold. Each
    connected component is identified by its minimum ``doc_id``, and that document is kept. ``tile_side``
    is the number of members on each side of a comparison tile; it does not affect the result.

    Rows with a null or blank text (no shingles) or a null ``doc_id`` never match and are kept.
    Rows that share a ``doc_id`` count as one document and are kept or dropped together. IDs must
    be integers. Only ``doc_id`` and ``text`` are read, and no other column is changed. Empty input
    returns an empty result.
    """
    signatures = _compute_signatures(docs, similarity)
    grouped = _with_root(
        signatures.select("doc_id", "n_shingles"),
        _find_component_roots(docs, signatures, similarity, tile_side),
    )
    is_kept = col("doc_id").eqNullSafe(col("root"))
    return grouped.select(
        "doc_id", "n_shingles", col("root").alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_side: int = _TILE_SIZE,
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` marks as kept, with all their columns."""
    duplicate_ids = _find_component_roots(
        docs, _compute_signatures(docs, similarity), similarity, tile_side
    ).select("node")
    return unnest_row(
        nest_row(docs, node=col("doc_id")).join(duplicate_ids, "node", "left_anti")
    )


def _texts(docs: DataFrame) -> DataFrame:
    require_columns(docs, "doc_id", "text")
    return docs.select(integer_id(docs).alias("doc_id"), "text")


def _compute_shingle_features(
    texts: DataFrame,
    shingle_words: int,
    feature_schema: str,
    extract_features: Callable[[ShingleSets], list],
) -> DataFrame:
    """Return ``doc_id`` and the features extracted from each text's shingle set."""
    feature_names = [field.split()[0] for field in feature_schema.split(", ")]

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_by_bytes(batch["text"]):
                features = extract_features(
                    ShingleSets(batch["text"][chunk], shingle_words)
                )
                yield pa.record_batch(
                    [batch["doc_id"][chunk], *features],
                    names=["doc_id", *feature_names],
                )

    return texts.mapInArrow(featurize_batches, f"doc_id bigint, {feature_schema}")


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    feature_schema = "n_shingles bigint, digest binary, halves array<bigint>"

    def extract_features(sets: ShingleSets) -> list:
        return [sets.sizes, sets.digests(), sets.half_keys(similarity)]

    return stage(
        _compute_shingle_features(
            _texts(docs), similarity.shingle_words, feature_schema, extract_features
        )
    )


def _find_component_roots(
    docs: DataFrame, signatures: DataFrame, similarity: SimilarityConfig, tile_side: int
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum ID in its connected component."""
    eligible = signatures.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
    representatives = stage(
        eligible.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("n_rows"),
            first("halves").alias("halves"),
        )
    )
    canonical_ids = representatives.filter(col("n_rows") > 1).select(
        "digest", col("doc_id").alias("b")
    )
    exact_matches = skew_join(
        eligible.withColumnRenamed("doc_id", "a"),
        canonical_ids,
        ["digest"],
        ["a"],
        sizes=representatives,
    )

    members = _bucket_members(representatives, similarity)
    followers = stage(
        members.groupBy("leader", "doc_id").agg(
            F.sum("n_followers").alias("n_meetings")
        )
    )
    candidate_ids = followers.select(
        explode(array("doc_id", "leader")).alias("doc_id")
    ).distinct()
    texts = stage(_texts(docs).join(candidate_ids.hint("merge"), "doc_id", "left_semi"))

    leader_pairs = followers.select(col("doc_id").alias("a"), col("leader").alias("b"))
    roots = connected_components(_verify_pairs(leader_pairs, texts, similarity))
    pools = _split_oversized_pools(
        stage(_with_root(_build_candidate_pools(members, followers), roots)),
        texts,
        similarity,
        tile_side,
    )
    cross_group_pairs = stage(
        _find_cross_group_candidates(pools, texts, similarity, tile_side).distinct()
    )
    edges = (
        _verify_pairs(cross_group_pairs, texts, similarity)
        .union(roots)
        .union(exact_matches.select("a", "b"))
    )
    return connected_components(edges)


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("root", coalesce("root", "doc_id"))


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs more than once."""
    duplicate_keys = stage(
        df.groupBy(key).agg(count("*").alias("n_rows")).filter(col("n_rows") > 1)
    )
    return salted_join(
        df,
        duplicate_keys.select(key).hint("merge"),
        [key],
        ["doc_id"],
        "left_semi",
        sizes=duplicate_keys,
    )


def _bucket_members(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``leader`` and ``n_followers`` for each follower (non-leader bucket member).

    Near duplicates collide in most tables, so buckets with identical membership are deduplicated.
    """
    half_keys = representatives.select("doc_id", explode("halves").alias("half"))
    is_left = pmod("half", HALF_KEY_NUMBERS) < similarity.halves
    shared_half_keys = stage(
        _filter_duplicate_keys(half_keys, "half")
        .groupBy("doc_id")
        .agg(
            collect_set(when(is_left, col("half"))).alias("lefts"),
            collect_set(when(~is_left, col("half"))).alias("rights"),
        )
        .filter(F.size("lefts") + F.size("rights") >= similarity.least_shared_halves)
    )
    bucket_keys = (
        shared_half_keys.select("doc_id", "rights", explode("lefts").alias("left"))
        .select("doc_id", "left", explode("rights").alias("right"))
        .select("doc_id", xxhash64("left", "right").alias("bucket"))
    )
    buckets = stage(
        bucket_keys.groupBy("bucket")
        .agg(
            F.min("doc_id").alias("leader"),
            count("*").alias("n_rows"),
            bit_xor(xxhash64("doc_id")).alias("membership"),
        )
        .filter(col("n_rows") > 1)
        .groupBy("leader", "n_rows", "membership")
        .agg(F.min("bucket").alias("bucket"))
    )
    bucket_leaders = buckets.select(
        "bucket", "leader", (col("n_rows") - 1).alias("n_followers")
    )
    members = skew_join(
        bucket_keys, bucket_leaders, ["bucket"], ["doc_id"], sizes=buckets
    )
    return stage(members.filter(col("doc_id") != col("leader")))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the ``a``, ``b`` pairs whose full shingle sets meet the threshold. ``b`` may be heavily skewed."""

    @arrow_udf("boolean")
    def is_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = np.zeros(len(left), bool)
        for chunk in chunk_by_bytes(left, right):
            left_sets, right_sets = (
                ShingleSets(side[chunk], similarity.shingle_words)
                for side in (left, right)
            )
            total_sizes = left_sets.sizes + right_sets.sizes
            matches[chunk] = similarity.allows(
                total_sizes - 2 * left_sets.n_shared(right_sets), total_sizes
            )
        return pa.array(matches)

    text_pairs = _salted_join_text(pairs, texts).join(
        texts.toDF("a", "text_a").hint("merge"), "a"
    )
    return stage(text_pairs.filter(is_similar("text_a", "text_b")).select("a", "b"))


def _salted_join_text(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``text_b``. Always salted, since even a few pairs are large once each has a copy of its leader's text."""
    n_partitions = get_shuffle_partitions(pairs.sparkSession)
    return salted_join(
        pairs, texts.toDF("b", "text_b").hint("merge"), ["b"], ["a"], tasks=n_partitions
    )


def _build_candidate_pools(members: DataFrame, followers: DataFrame) -> DataFrame:
    """Return ``pool`` and ``doc_id`` rows, with each leader's buckets either kept separate or merged.

    Followers in the same bucket share a pool either way. Each leader uses the option with fewer pairs.
    """
    leaders = followers.groupBy("leader").agg(
        count("*").alias("n_rows"), F.sum("n_meetings").alias("n_meetings")
    )
    leaders_to_merge = stage(leaders.filter(col("n_rows") ** 2 <= col("n_meetings")))
    merged = skew_join(
        followers,
        leaders_to_merge,
        ["leader"],
        ["doc_id"],
        "left_semi",
        sizes=leaders_to_merge,
    )
    per_bucket = skew_join(
        members, leaders_to_merge, ["leader"], ["doc_id"], "left_anti", sizes=leaders
    )
    return merged.select(xxhash64("leader").alias("pool"), "doc_id").union(
        per_bucket.select("bucket", "doc_id")
    )


def _split_oversized_pools(
    pools: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_side: int
) -> DataFrame:
    """Split pools with more groups than fit in one tile, and add each member's ``camp``.

    Members with the same ``camp`` need not be compared. Overlapping oversized pools form one ``family``.
    """
    pool_sizes = pools.groupBy("pool").agg(
        count("*").alias("n_rows"),
        count_distinct("root").alias("n_groups"),
        F.min("doc_id").alias("first"),
    )
    oversized = stage(pool_sizes.filter(col("n_groups") > tile_side))
    if oversized.isEmpty():
        return pools.withColumn("camp", col("root"))
    large_pools, small_pools = (
        skew_join(pools, oversized, ["pool"], ["doc_id"], how, oversized)
        for how in ("inner", "anti")
    )
    families = connected_components(
        large_pools.select(col("doc_id").alias("a"), col("first").alias("b"))
    )
    members = (
        large_pools.select("doc_id", "root")
        .distinct()
        .join(families.toDF("doc_id", "family"), "doc_id", "left")
    )
    members = stage(members.withColumn("family", coalesce("family", "doc_id")))
    member_texts = texts.hint("merge").join(members, "doc_id", "left_semi")
    shingle_sets = _compute_shingle_features(
        member_texts,
        similarity.shingle_words,
        "shingles array<bigint>",
        lambda sets: [sets.members()],
    )
    split_pools = build_difference_pools(
        stage(shingle_sets.join(members, "doc_id")), similarity.threshold
    )
    return stage(small_pools.withColumn("camp", col("root")).unionByName(split_pools))


def _find_cross_group_candidates(
    pools: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_side: int
) -> DataFrame:
    """Return the ``a``, ``b`` pairs in the same pool but different groups that pass the parity prefilter."""

    def extract_features(sets: ShingleSets) -> list:
        return [sets.sizes, sets.parities()]

    def prefilter_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pairs
            for batch in _rebatch_by_tile(batches)
            for pairs in _prefilter_pairs(batch, similarity)
        )

    sketches = _compute_shingle_features(
        texts,
        similarity.shingle_words,
        "n_shingles bigint, parity binary",
        extract_features,
    )
    tiles = _assign_tiles(pools, tile_side).join(sketches, "doc_id")
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "is_high")
        .mapInArrow(prefilter_batches, "a bigint, b bigint")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows on tile boundaries. Most tiles are too small to justify a separate call."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = pc.index(combined["tile"], combined["tile"][-1]).as_py()
        pending = [combined[last_tile_start:]]
        yield combined[:last_tile_start]
    yield from pending


def _prefilter_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs by comparing each row in a tile's low block with the later rows in its high block.

    Each pair has the larger ID first, so a retried task emits the same rows.
    """
    columns = ("tile", "is_low", "is_high", "root", "n_shingles", "doc_id")
    tile, is_low, is_high, root, size, doc_id = (
        batch[name].to_numpy(zero_copy_only=False) for name in columns
    )
    tile_end = np.searchsorted(tile, tile, side="right")
    high_offsets = counts_to_offsets(is_high)
    pairs_per_row = (high_offsets[tile_end] - high_offsets[1:]) * is_low
    for chunk in chunk_by_size(pairs_per_row, _PAIR_BATCH_SIZE):
        counts = pairs_per_row[chunk]
        left = np.repeat(np.arange(chunk.start, chunk.stop), counts)
        right = concat_ranges(tile_end[chunk] - counts, counts)
        left, right = np.compress(root[left] != root[right], [left, right], axis=1)
        is_candidate = similarity.allows(
            difference_lower_bounds(batch["parity"], left, right),
            size[left] + size[right],
        )
        min_ids, max_ids = np.sort(
            [doc_id[left[is_candidate]], doc_id[right[is_candidate]]], axis=0
        )
        yield pa.record_batch({"a": max_ids, "b": min_ids})


def _assign_tiles(pools: DataFrame, tile_side: int) -> DataFrame:
    """Hash-partition each pool into blocks and replicate them to tiles, which pair a low and a high block.

    Minority members, those outside the pool's largest ``camp``, go in the first blocks. Blocks of
    the largest ``camp`` are paired only with minority blocks. A pool that fits in one block is a
    single tile, and a pool without minority members produces no tiles.
    """

    def count_blocks(n_members: Column) -> Column:
        return ceil(n_members / tile_side)

    largest = F.max(struct("count", "camp"))
    layouts = stage(
        pools.groupBy("pool", "camp")
        .count()
        .groupBy("pool")
        .agg(
            F.sum("count").alias("n_rows"),
            largest["camp"].alias("main_camp"),
            count_blocks(largest["count"]).alias("main_blocks"),
            count_blocks(F.sum("count") - largest["count"]).alias("stray_blocks"),
        )
        .filter(col("stray_blocks") > 0)
    )
    is_multi_block = col("n_rows") > tile_side
    in_minority_block = (col("camp") != col("main_camp")) | ~is_multi_block
    minority_blocks = col("stray_blocks")
    main_blocks = when(is_multi_block, col("main_blocks")).otherwise(0)
    doc_hash = xxhash64("doc_id")
    replicated = (
        skew_join(pools, layouts, ["pool"], ["doc_id"], sizes=layouts)
        .withColumn(
            "block",
            when(in_minority_block, pmod(doc_hash, minority_blocks)).otherwise(
                minority_blocks + pmod(doc_hash, main_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(in_minority_block, minority_blocks + main_blocks).otherwise(
                        minority_blocks
                    )
                    - 1,
                )
            ),
        )
    )
    block = col("block")
    other_block = col("other")
    tile = xxhash64(
        "pool", least(block, other_block), greatest(block, other_block)
    ).alias("tile")
    side_flags = (block <= other_block).alias("is_low"), (block >= other_block).alias(
        "is_high"
    )
    return replicated.select(tile, *side_flags, "doc_id", "root")
