"""Test mixing sources according to target weights."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.builders import collect_sorted_rows
from tests.llm import plain
from tests.llm.builders import (
    documents,
    preserves_conflicting_columns,
    random_words,
    uses_python_udf,
    with_conflicting_columns,
)
from tickerloom.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix

SOURCES = ["hot"] * 40 + [
    "small",
    "small",
    "medium",
    "medium",
    "medium",
    "medium",
    None,
    None,
    "unweighted",
]
ROWS = [
    (doc_id, " ".join(random_words(doc_id, 5 + doc_id % 7)), source)
    for doc_id, source in enumerate(SOURCES)
]
WEIGHTS = {"hot": 2, "small": 9, "medium": 3, None: 0.3, "absent": 5}


def test_meets_word_budgets_regardless_of_partitioning(spark, request):
    plan = plan_mix(documents(spark, ROWS), WEIGHTS, share=0.8)
    rows = collect_sorted_rows(plan)
    sizes = Counter()
    sampled_counts = Counter()
    for _, source, size, _, _, n_words in rows:
        sizes[source] += size
        sampled_counts[source] += n_words
    targets = plain.mix_targets(sizes, WEIGHTS, share=0.8)
    assert targets["small"] == 3 * sizes["small"] and targets["unweighted"] == 0
    assert dict(sampled_counts) == pytest.approx(
        targets, abs=0.5
    ) and not uses_python_udf(plan)
    assert (
        max(
            Counter(
                source for _, source, size, *_, n_words in rows if n_words % size
            ).values()
        )
        == 1
    )

    request.getfixturevalue("as_if_large")
    assert (
        collect_sorted_rows(plan_mix(documents(spark, ROWS[::-1]), WEIGHTS, share=0.8))
        == rows
    )


def test_plan_matches_sequential_allocation_in_hash_order(spark):
    docs = documents(spark, ROWS)
    plan = {row.doc_id: row for row in plan_mix(docs, WEIGHTS, share=0.8).collect()}
    budgets = {row.source: int(row.target + 0.5) for row in plan.values()}
    expected = dict.fromkeys(plan, 0)
    sorted_rows = collect_sorted_rows(
        docs.select(xxhash64(lit(0), "doc_id", "text"), "doc_id", "source", "text")
    )
    for _, doc_id, source, text in sorted_rows * 3:
        n_words = min(len(plain.words(text)), budgets[source])
        expected[doc_id] += n_words
        budgets[source] -= n_words
    assert {doc_id: row.taken for doc_id, row in plan.items()} == expected


def test_repeats_full_epochs_and_truncates_last_document(spark):
    long_text = "\t".join(random_words(0, 200_000))
    docs = with_conflicting_columns(
        documents(spark, [(1, long_text, "only"), (2, None, "only"), (3, " ", "only")])
    )
    mix = sorted(
        mix_sources(docs, {"only": 1}, share=2.75).collect(), key=lambda row: row.epoch
    )
    assert [(row.doc_id, row.epoch, row.n_words) for row in mix] == [
        (1, 0, 200_000),
        (1, 1, 200_000),
        (1, 2, 150_000),
    ]
    assert [row.text for row in mix] == [
        long_text,
        long_text,
        "\t".join(random_words(0, 150_000)),
    ] and preserves_conflicting_columns(mix)


def test_counts_duplicate_rows_and_null_ids_separately(spark):
    docs = documents(spark, [(1, "a b c", "s")] * 2 + [(None, "d e f", "s")] * 2)
    assert sorted(
        n_words
        for (n_words,) in collect_sorted_rows(
            mix_sources(docs, {"s": 1}, share=0.6), "n_words"
        )
    ) == [1, 3, 3]


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [
            (doc_id, "", source)
            for doc_id, source in enumerate(["b", None, "é", "B", "", "b"])
        ],
    )
    assert dict(collect_sorted_rows(assign_cyclic_weights(docs, [5, 2, 1]))) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), {}).isEmpty()
