"""Tests for the FM-index and the benchmark decontamination built on it."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df, collect_sorted_rows
from tests.llm import plain
from tests.llm.builders import (
    collect_by_id,
    documents,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
)
from tickerloom.llm.decontamination import (
    remove_hit_spans,
    drop_contaminated,
    find_benchmark_overlap,
)
from tickerloom.llm.fm_index import FMIndex

ITEMS_SCHEMA = "item_id bigint, text string"
SYMBOLS = st.integers(1, 4)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(SYMBOLS, max_size=70),
    st.integers(1, 4),
    st.lists(SYMBOLS, min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(base_sequence, n_repeats, pattern):
    sequence = base_sequence * n_repeats
    index = FMIndex(np.array(sequence, int), alphabet=5, sample_every=5)
    (first_row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(sequence))
        if sequence[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 100, "block_bytes": 12}])
def test_overlap_matches_reference_for_any_shard_and_block_size(spark, sizes):
    rng = random.Random(1)

    def make_text(word_limit):
        words = rng.choices(
            ["a", "B", "b", "é", "É", "7", "c"], k=rng.randrange(2, word_limit)
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    texts = {
        **{doc_id: make_text(30) for doc_id in range(60)},
        60: None,
        61: "",
        62: "x",
        63: "y",
        64: "X-y? lone",
    }
    items = [(item_id, make_text(9)) for item_id in range(5, 14)]
    items += [(5, "x y"), (6, "x y"), (None, "lone"), (1, None), (2, "?")]
    overlap_df = find_benchmark_overlap(
        documents(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items * 2),
        window=4,
        **sizes,
    )
    assert collect_by_id(
        overlap_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == plain.contamination(texts, items, 4)
    plan = overlap_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and not overlap_df.inputFiles()


def test_removes_benchmark_passage_from_end_of_long_text(spark):
    passage = " ".join(random_words(1, 30))
    long_text = " ".join(random_words(2, 300_000))
    docs = documents(
        spark,
        {
            1: f"{long_text}. {passage.upper()}! Rest",
            2: " ".join(random_words(1, 9)),
            3: None,
        },
    )
    cleaned_df = remove_hit_spans(
        find_benchmark_overlap(docs, make_df(spark, ITEMS_SCHEMA, [(1, passage)]))
    )
    assert collect_by_id(cleaned_df, "doc_id", "text", "hit_spans") == {
        1: (f"{long_text}. Rest", [(300_000, 300_030)]),
        2: (" ".join(random_words(1, 9)), []),
        3: ("", []),
    }


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "clean"), (1, "clean"), (None, "a leak")])
    )
    clean_df = drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, [(1, "Leak")]))
    assert (
        collect_sorted_rows(clean_df, "doc_id") == [(1,), (1,)]
        and clean_df.columns == docs.columns
    )
    assert preserves_conflicting_columns(clean_df.collect())
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()


def test_handles_empty_benchmark_and_empty_corpus(spark):
    assert (
        drop_contaminated(
            documents(spark, {1: "text"}), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
    assert drop_contaminated(
        documents(spark, {}), make_df(spark, ITEMS_SCHEMA, [(1, "text")])
    ).isEmpty()
