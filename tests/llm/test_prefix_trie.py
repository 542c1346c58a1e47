"""Test the prefix trie against a brute-force enumeration of prefixes. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split

from tests.builders import make_df
from tests.llm import plain
from tests.llm.builders import with_conflicting_columns
from tickerloom.llm.prefix_trie import build_prefix_trie
from tickerloom.llm.queries import prefix_trie_report

SCHEMA = "conv_id bigint, turn int, role string, text string"


def make_trie(spark, conversations, **kwargs):
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids = make_df(spark, "conv_id bigint", [(conv_id,) for conv_id in conversations])
    return build_prefix_trie(make_df(spark, SCHEMA, rows), ids, **kwargs)


def report(trie):
    return sorted(map(tuple, trie.with_ending_digests().drop("n_tokens").collect()))


def make_branching_conversations(n_conversations):
    rng = random.Random(3)
    turns = [("user", "hi"), ("user", "héllo"), ("assistant", "hi")]
    ids = rng.sample(range(-50, 5000), n_conversations)
    return {
        conv_id: rng.choices(turns, [6, 2, 1], k=rng.randint(0, 7)) for conv_id in ids
    }


@pytest.mark.parametrize("block_turns", [1, 7, 60, 50_000])
def test_trie_is_independent_of_block_size(spark, block_turns):
    conversations = make_branching_conversations(150)
    assert report(
        make_trie(spark, conversations, block_turns=block_turns)
    ) == plain.prefix_trie(conversations)


@pytest.mark.parametrize(
    ("segment_turns", "block_turns"), [(1, 50_000), (2, 7), (3, 60)]
)
def test_trie_is_independent_of_segment_size(spark, segment_turns, block_turns):
    conversations = make_branching_conversations(150)
    trie = make_trie(
        spark, conversations, segment_turns=segment_turns, block_turns=block_turns
    )
    assert report(trie) == plain.prefix_trie(conversations)


def test_long_conversations_share_nodes_only_for_common_prefixes(spark, as_if_large):
    first = [("user", "one")] * 4
    second = [("user", "two")] * 4
    rest = [("assistant", "three")] * 40
    conversations = {
        5: [*first, *second, *rest],
        4: [*second, *first, *rest],
        3: [*first, *second, *rest[:21], ("user", "four")],
        2: [*first, *second],
        1: first[:3],
    }
    assert report(
        make_trie(spark, conversations, segment_turns=4, block_turns=9)
    ) == plain.prefix_trie(conversations)


def test_paginates_large_group_of_duplicate_conversations(spark, as_if_large):
    conversations = make_branching_conversations(200) | dict.fromkeys(
        range(9900, 10300), [("user", "hi"), ("assistant", "hi")]
    )
    trie = make_trie(spark, conversations, block_turns=90)
    assert report(trie) == plain.prefix_trie(conversations)
    assert trie.endings.agg(F.max(size("conv_ids"))).first()[0] <= 90


def test_handles_edge_case_rows(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 0, "user", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 9, "user", long_text),
        (None, 0, "user", "x"),
    ]
    rows += [(3, 0, "ab", "c"), (3, 0, "ab", "c"), (4, 0, "a", "bc")]
    actual = prefix_trie_report(with_conflicting_columns(make_df(spark, SCHEMA, rows)))
    shared_turns = [("", ""), ("user", long_text)]
    assert sorted(actual.collect()) == plain.prefix_trie(
        {1: shared_turns, 2: shared_turns, 3: [("ab", "c")] * 2, 4: [("a", "bc")]}
    )


def test_orders_tied_turns_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert [
        row.n_convs
        for row in build_prefix_trie(make_df(spark, SCHEMA, rows)).nodes.collect()
    ] == [2, 2, 2]


def test_handles_long_conversations_with_custom_token_counts(spark):
    shared_prefix = [("user", f"two words{i}") for i in range(20_000)]
    conversations = {
        1: [*shared_prefix, ("user", "left")],
        2: [*shared_prefix, ("user", "right")],
    }
    nodes = make_trie(
        spark, conversations, tokens=size(split("text", " ")), block_turns=100
    ).nodes
    root = nodes.filter("depth = 0").first()
    assert (nodes.count(), root.n_children, root.n_leaves, root.saved_tokens) == (
        20_003,
        1,
        2,
        40_000,
    )


@pytest.mark.parametrize("conversations", [{}, {7: [], 3: []}])
def test_handles_no_conversations_or_no_turns(spark, conversations):
    assert report(make_trie(spark, conversations)) == plain.prefix_trie(conversations)
