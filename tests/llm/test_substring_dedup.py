"""Test substring deduplication, which removes repeated passages."""

import random

import pytest

from tests.builders import collect_sorted_rows
from tests.llm import plain
from tests.llm.builders import (
    documents,
    preserves_conflicting_columns,
    random_words,
    with_conflicting_columns,
)
from tickerloom.llm.substring_dedup import remove_repeated_passages


def outcome(spark, texts, **kwargs):
    rows = remove_repeated_passages(documents(spark, texts), **kwargs).collect()
    return {
        row.doc_id: (row.n_words, row.n_removed, plain.words(row.text)) for row in rows
    }


@pytest.mark.parametrize("passes", [1, 3])
def test_matches_reference_with_single_or_multiple_passes(spark, passes):
    rng = random.Random(0)
    vocabulary = [
        "a",
        "A",
        "é",
        "a\x00",
        "a\xa0b",
        "x" * 8,
        "x" * 9,
        "x" * 40,
        "x" * 39 + "y",
    ]
    ids = [-(2**63), 2**63 - 1, *range(-30, 900, 10)]
    texts = {
        doc_id: " ".join(rng.choices(vocabulary, k=rng.randrange(40))) for doc_id in ids
    }
    texts |= {1: None, 2: "", 3: "a " * 500, 4: "a\n" * 500}
    assert outcome(spark, texts, window=4, passes=passes) == plain.repeated_passages(
        texts, 4
    )


def test_removes_single_window_passage_at_end_of_long_text(spark):
    passage = random_words(1, 50)
    long_doc_words = random_words(2, 300_000)
    texts = {
        1: " ".join(passage),
        2: " ".join([*long_doc_words, *passage]),
        3: " ".join(passage[1:]),
    }
    assert outcome(spark, texts) == {
        1: (50, 0, passage),
        2: (300_050, 50, long_doc_words),
        3: (49, 0, passage[1:]),
    }


def test_preserves_whitespace_and_ignores_matches_with_same_or_null_id(spark):
    rows = [(1, "a b a b"), (1, "a b a b"), (None, "a b"), (2, "Top\n\na  b\nEnd a b")]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows)), window=2
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "removed_spans") == [
        (None, "a b", []),
        (1, "a b a b", []),
        (1, "a b a b", []),
        (2, "Top\n\nEnd ", [(1, 3), (4, 6)]),
    ]
    assert preserves_conflicting_columns(deduped_df.collect())


def test_handles_empty_input(spark):
    assert outcome(spark, {}) == {}
