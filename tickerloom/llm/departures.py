"""An exact prefix filter for families of documents generated from the same template.

Templated documents share most of their shingles, so they collide in most LSH buckets even when no
pair meets the similarity threshold. However, the symmetric difference of two sets is unchanged when
each is replaced by its symmetric difference with a reference set. The reference here is the family's
consensus, and a difference (the ``departure`` column) is a shingle that a document adds to it or lacks.

Sort each document's differences by ascending frequency and append a common sentinel to every list.
If the first difference two documents share is at position ``i`` in one list and ``j`` in the other,
the documents differ in at least ``i + j`` shingles (Xiao et al., 2008). At threshold ``t``, each
document contributes a difference budget of ``(1 - t) / (1 + t)`` times its size. The first shared
difference of a matching pair must therefore lie in a short prefix of both lists, and within the
individual budget of at least one of the two documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.frames import stage
from tickerloom.operators.joins import skew_join

# Prevents floating-point error from making a bound too tight.
_ROUNDING_TOLERANCE = 1e-6


def build_difference_pools(shingle_sets: DataFrame, threshold: float) -> DataFrame:
    """Build candidate pools so that every similar cross-group pair shares a pool with different ``camp`` values.

    ``shingle_sets`` holds each document's ``doc_id``, ``shingles``, ``family`` and the ``root`` of its
    current group. Returns ``pool``, ``doc_id``, ``root`` and ``camp``.
    """
    size = col("size")
    position = col("n_unshared") + col("rank")
    difference_budget = size * ((1 - threshold) / (1 + threshold))
    prefixes = stage(
        _rank_shingle_differences(shingle_sets)
        .select(
            "*",
            posexplode(array_append("shared", lit(0).cast("bigint"))).alias(
                "rank", "departure"
            ),
        )
        .filter(position <= size * ((1 - threshold) / threshold) + _ROUNDING_TOLERANCE)
        .select(
            xxhash64("family", "departure").alias("key"),
            "doc_id",
            "root",
            (position - difference_budget).alias("excess"),
        )
    )
    group_stats = prefixes.groupBy("key", "root").agg(
        count("*").alias("n_rows"), F.min("excess").alias("excess")
    )
    blocking_keys = stage(
        group_stats.groupBy("key")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_groups"),
            F.min("excess").alias("least_excess"),
            F.max(struct("n_rows", "root"))["root"].alias("largest"),
        )
        .filter((col("n_groups") > 1) & (col("least_excess") <= _ROUNDING_TOLERANCE))
    )
    candidates = skew_join(
        prefixes, blocking_keys, ["key"], ["doc_id"], sizes=blocking_keys
    )

    # A pair needs a member within budget and a member outside the largest group. Either one member is both and is
    # compared with all others, or a within-budget member of the largest group is compared with an over-budget one outside it.
    is_within_budget = col("excess") <= _ROUNDING_TOLERANCE
    is_outside_largest = col("root") != col("largest")
    primary_side = when(is_within_budget, col("root")).otherwise(col("largest"))
    comparison_sides = array(
        primary_side,
        when(is_within_budget != is_outside_largest, is_within_budget.cast("bigint")),
    )
    return (
        candidates.filter(
            col("excess") + col("least_excess") <= 2 * _ROUNDING_TOLERANCE
        )
        .select("*", posexplode(comparison_sides).alias("kind", "camp"))
        .dropna(subset="camp")
        .select(xxhash64("key", "kind").alias("pool"), "doc_id", "root", "camp")
    )


def _rank_shingle_differences(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's ``size``, the number of differences unique to it, and its ``shared`` differences, rarest first."""
    family_sizes = stage(shingle_sets.groupBy("family").agg(count("*").alias("n_rows")))
    shingle_counts = (
        shingle_sets.select("family", explode("shingles").alias("shingle"))
        .groupBy("family", "shingle")
        .count()
    )
    counts_with_sizes = skew_join(
        shingle_counts, family_sizes, ["family"], ["shingle"], sizes=family_sizes
    )
    majority_shingles = counts_with_sizes.filter(2 * col("count") > col("n_rows"))
    # The consensus is bounded: it has fewer than twice the family's mean number of shingles per document.
    consensus = stage(
        majority_shingles.groupBy("family").agg(
            collect_list("shingle").alias("consensus")
        )
    )

    template = coalesce("consensus", array())
    differences = concat(
        array_except("shingles", template), array_except(template, "shingles")
    )
    doc_differences = skew_join(
        shingle_sets, consensus, ["family"], ["doc_id"], "left", sizes=family_sizes
    ).select(
        "doc_id",
        "root",
        "family",
        F.size("shingles").alias("size"),
        differences.alias("departures"),
    )
    # Hash the differences to distinguish rows that share an id.
    hashed = stage(doc_differences).withColumns(
        {"n_departures": F.size("departures"), "spelling": xxhash64("departures")}
    )
    exploded = hashed.withColumn("departure", explode("departures")).drop("departures")
    difference_counts = exploded.groupBy("family", "departure").agg(
        count("*").alias("n_rows")
    )
    shared_counts = stage(difference_counts.filter(col("n_rows") > 1))
    shared_differences = skew_join(
        exploded,
        shared_counts,
        ["family", "departure"],
        ["doc_id"],
        sizes=shared_counts,
    )
    sort_key = when(isnotnull("departure"), struct("n_rows", "departure"))
    return (
        shared_differences.unionByName(
            hashed.drop("departures"), allowMissingColumns=True
        )
        .groupBy(*hashed.drop("departures").columns)
        .agg(sort_array(collect_set(sort_key))["departure"].alias("shared"))
        .withColumn("n_unshared", col("n_departures") - F.size("shared"))
    )
