"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.builders import make_df, collect_sorted_rows
from tests.llm import plain
from tests.llm.builders import (
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
)
from tickerloom.llm.departures import build_difference_pools
from tickerloom.llm.minhash import (
    ShingleSets,
    SimilarityConfig,
    difference_lower_bounds,
)
from tickerloom.llm.near_dedup import (
    _salted_join_text,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tickerloom.runtime import materialize


def make_near_duplicate(words, rng, n_changes):
    changed = set(rng.sample(range(0, len(words), 10), n_changes))
    return " ".join("other" if i in changed else word for i, word in enumerate(words))


def test_finds_all_links_in_large_cluster_near_threshold(spark, as_if_large):
    rng, base = random.Random(0), random_words(0, 120)
    texts = {
        doc_id: make_near_duplicate(base, rng, rng.choice([2, 4, 6]))
        for doc_id in range(150)
    }
    expected = plain.near_duplicates(texts, "0.85")
    assert 10 < sum(is_kept for *_, is_kept in expected.values()) < 140
    assert (
        collect_by_id(
            near_duplicate_groups(
                documents(spark, texts), SimilarityConfig(0.85), tile_side=8
            )
        )
        == expected
    )


def test_finds_duplicate_pair_among_documents_sharing_boilerplate(spark):
    texts = {
        doc_id: " ".join(random_words(0, 70) + random_words(doc_id, 30))
        for doc_id in range(1, 80)
    }
    texts[80] = texts[79] + " and a little more"
    groups = collect_by_id(near_duplicate_groups(documents(spark, texts), tile_side=4))
    assert groups == plain.near_duplicates(texts, "0.8") and groups[80][1] == 79


@pytest.mark.parametrize("threshold", [0.6, 0.85])
def test_difference_pools_cover_all_similar_pairs_with_few_false_positives(
    spark, threshold
):
    rng = random.Random(1)

    def make_template_variant(n_changes):
        changed = {
            start + offset
            for start in rng.sample(range(100), n_changes)
            for offset in range(3)
        }
        return {*range(100)} - changed | {
            rng.randrange(100, 3000) for _ in range(rng.randint(0, len(changed)))
        }

    sets = [make_template_variant(rng.randint(0, 40)) for _ in range(300)]
    roots = [rng.choice([0, 1, doc_id, doc_id]) for doc_id in range(len(sets))]
    rows = [
        (doc_id, root, 7, list(shingles))
        for doc_id, (root, shingles) in enumerate(zip(roots, sets))
    ]
    pools_df = build_difference_pools(
        make_df(
            spark, "doc_id long, root long, family long, shingles array<long>", rows
        ),
        threshold,
    )
    pools = [
        list(members)
        for _, members in groupby(
            collect_sorted_rows(pools_df, "pool", "doc_id", "camp"), itemgetter(0)
        )
    ]
    candidates = {
        (left[1], right[1])
        for pool in pools
        for left, right in combinations(pool, 2)
        if left[2] != right[2]
    }
    pairs = [
        (a, b) for a, b in combinations(range(len(sets)), 2) if roots[a] != roots[b]
    ]
    similar = {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    assert (
        len(similar) > 50
        and similar <= candidates
        and (threshold < 0.8 or len(candidates) < len(pairs) / 4)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    pairs = materialize(
        spark.range(1, 4000).select(
            col("id").alias("a"), lit(0).cast("bigint").alias("b")
        )
    )
    texts = documents(spark, {0: "the leader's text"}).select("doc_id", "text")
    partition_counts = (
        _salted_join_text(pairs, texts).groupBy(spark_partition_id()).count()
    )
    assert max(n_pairs for _, n_pairs in partition_counts.collect()) < 2000


def test_handles_short_blank_long_and_at_threshold_texts(spark):
    boundary_words = random_words(1, 24)
    long_doc_words = random_words(2, 200_000)
    texts = [
        None,
        "",
        " \n",
        "One two",
        "one  TWO",
        "one two three",
        "É",
        "é",
        " ".join(boundary_words),
        " ".join(boundary_words[:20]),
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                " ".join(boundary_words[5:]),
                " ".join(long_doc_words),
                " ".join(long_doc_words[9_000:]),
                "a " * 99,
                "a " * 5,
            ]
        )
    )
    expected = plain.near_duplicates(texts, "0.8")
    assert [root for _, root, _ in expected.values()] == [
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
        11,
        11,
        13,
        13,
    ]
    assert collect_by_id(near_duplicate_groups(documents(spark, texts))) == expected


def test_keeps_or_drops_rows_by_id_and_retains_null_ids(spark):
    docs = with_conflicting_columns(
        documents(spark, [(doc_id, "same") for doc_id in (-1, -1, 2, 2, None)])
    )
    deduped_df = drop_near_duplicates(docs)
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (-1,),
        (-1,),
    ] and preserves_conflicting_columns(deduped_df.collect())


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, {})).isEmpty()


def test_half_key_collision_rate_matches_lsh_banding_model():
    config = SimilarityConfig()
    bases = [random_words(seed, 104) for seed in range(400)]
    full, truncated = (
        ShingleSets(pa.array([" ".join(base[:length]) for base in bases]), 5)
        for length in (104, 84)
    )
    matches = np.equal(
        full.half_keys(config).to_pylist(), truncated.half_keys(config).to_pylist()
    )
    assert matches.sum(axis=1).min() >= config.least_shared_halves > 2
    assert matches.mean() == pytest.approx(0.8**3, abs=0.02)
    assert matches.sum(axis=1).var() == pytest.approx(
        matches.shape[1] * 0.8**3 * (1 - 0.8**3), rel=0.25
    )


def test_parity_sketches_of_mixed_widths_never_overestimate_difference():
    lengths = np.array([100, 250, 270, 500, 530, 3000])
    sketches = ShingleSets(
        pa.array([" ".join(random_words(0, length)) for length in lengths]), 5
    ).parities()
    left, right = np.indices((6, 6)).reshape(2, -1)
    bounds = difference_lower_bounds(sketches, left, right)
    differences = abs(lengths[left] - lengths[right])
    assert (bounds <= differences).all() and (bounds >= 0.7 * differences)[
        differences <= 30
    ].all()
