"""Tests for splitting conversations into training windows. All turns are synthetic."""

import random

import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.builders import uses_python_udf, with_conflicting_columns
from tickerloom.llm.chat import TokenBudget, build_chat_windows, parse_chat_windows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEXT_FRAGMENTS = [
    "<s>",
    "</s>",
    "<|text|>",
    "[INST]",
    "[/INST]",
    "\\",
    "<",
    "/s>",
    "é😀",
    "\n",
    " ",
    " word ",
    "$1",
]


def test_windows_include_system_turn_and_masked_history(spark):
    messages = [
        ("system", "S"),
        ("user", "q1"),
        ("assistant", "a1"),
        ("user", "q2"),
        ("assistant", "a2 </s>"),
    ]
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(messages)]
    )
    windows_df = build_chat_windows(
        turns_df, TokenBudget(tokens=21, history_turns=2, history_tokens=10)
    )
    system, q1, a1, q2 = (f"<s>{role}<|text|>{text}</s>" for role, text in messages[:4])
    assert collect_sorted_rows(
        parse_chat_windows(windows_df),
        "first_turn",
        "text",
        "n_tokens",
        "n_repeated",
        "loss_text",
    ) == [
        (0, system + q1 + a1 + q2, 20, 0, "a1"),
        (4, system + a1 + q2 + "<s>assistant<|text|>a2 <\\/s></s>", 21, 3, "a2 </s>"),
    ]
    assert not uses_python_udf(windows_df)


@pytest.mark.parametrize("segment_turns", [256, 7])
def test_turns_round_trip_exactly_once_within_token_budget(
    spark, as_if_large, segment_turns
):
    rng = random.Random(segment_turns)

    def make_turn(role):
        return role, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25)))

    def make_conversation(n_turns):
        return [
            make_turn(rng.choice(["user", "assistant", "system", "<|text|></s>"]))
            for _ in range(n_turns)
        ]

    conversations = {
        1: [("system", "rules"), *make_conversation(120)],
        2: [make_turn("user"), *make_conversation(21)],
    }
    conversations |= {3: [make_turn("system")], 4: make_conversation(7)}
    rows = [
        (conv_id, 1000 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    windows_df = parse_chat_windows(
        build_chat_windows(
            make_df(spark, TURNS_SCHEMA, rows), TokenBudget(40, 2, 20), segment_turns
        )
    )
    for conv_id, turns in conversations.items():
        conv_windows, n_read = (
            sorted(
                windows_df.filter(windows_df.conv_id == conv_id).collect(),
                key=lambda row: row.first_turn,
            ),
            0,
        )
        for window in conv_windows:
            assert (
                window.first_turn == n_read
                and window.n_tokens <= 40
                and window.n_repeated <= 3
            )
            assert "[INST]" not in window.text
            assert conv_id != 1 or window.text.startswith("<s>system<|text|>rules</s>")
            assert n_read == 0 or window.n_repeated > (turns[0][0] == "system")
            n_read += len(window.new_turns)
        assert [turn for window in conv_windows for turn in window.new_turns] == turns
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        assert "".join(window.loss_text for window in conv_windows) == assistant_text


def greedy_windows(token_counts, budget):
    """Return (first new turn, token count) for each greedily packed window. Assumes a leading system turn."""
    windows, start = [], 1
    while start < len(token_counts):
        history_sizes = [
            sum(token_counts[first:start])
            for first in range(max(1, start - budget.history_turns), start)
        ]
        history_budget = min(
            budget.history_tokens, budget.tokens - token_counts[0] - token_counts[start]
        )
        n_tokens = (
            token_counts[0]
            + next((size for size in history_sizes if size <= history_budget), 0)
            + token_counts[start]
        )
        end = start + 1
        while end < len(token_counts) and n_tokens + token_counts[end] <= budget.tokens:
            n_tokens = n_tokens + token_counts[end]
            end = end + 1
        windows.append((start if windows else 0, n_tokens))
        start = end
    return windows


@pytest.mark.parametrize("segment_turns", [1, 256, 5000])
def test_long_conversation_matches_greedy_reference_for_any_segment_size(
    spark, segment_turns
):
    lengths = [
        3,
        *random.Random(1).choices(
            [0, 1, 2, 30, 300, 1100], [40, 40, 40, 10, 2, 1], k=999
        ),
    ]
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, i, "user" if i else "system", "w " * n) for i, n in enumerate(lengths)],
    )
    expected = greedy_windows([length + 4 for length in lengths], TokenBudget())
    assert (
        collect_sorted_rows(
            build_chat_windows(turns_df, segment_turns=segment_turns),
            "first_turn",
            "n_tokens",
        )
        == expected
    )


def test_handles_nulls_ties_duplicates_and_over_budget_turn(spark):
    long_text = "word " * 200_000
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, None, None),
    ]
    turns_df = with_conflicting_columns(
        make_df(
            spark,
            TURNS_SCHEMA,
            [*rows, (None, 1, "user", "a"), (None, 2, "assistant", long_text)],
        )
    )
    assert collect_sorted_rows(
        parse_chat_windows(build_chat_windows(turns_df)),
        "first_turn",
        "conv_id",
        "new_turns",
        "over_budget",
    ) == [
        (0, None, [("", ""), ("user", "a"), ("user", "a"), ("user", "b")], False),
        (4, None, [("assistant", long_text)], True),
        (5, None, [("user", "last")], False),
    ]


def test_empty_input_produces_no_windows(spark):
    assert build_chat_windows(make_df(spark, TURNS_SCHEMA, [])).isEmpty()
