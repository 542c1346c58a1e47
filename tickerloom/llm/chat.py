"""Formatting conversations as training windows within a token budget. It runs on built-in functions only.

A turn is written as ``<s>role<|text|>text</s>``. Inside roles and texts, backslashes are doubled
and each control string gets a backslash after its first character, so no text can pose as a turn
and every text can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_min,
    array_prepend,
    array_repeat,
    array_union,
    arrays_zip,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tickerloom.functions.logic import once
from tickerloom.llm.frames import array_prefix_scan, null_to_empty, stage, word_count
from tickerloom.operators.columns import require_columns
from tickerloom.operators.joins import skew_join
from tickerloom.operators.ranking import running_sums

TURN_START = "<s>"
TEXT_START = "<|text|>"
TURN_END = "</s>"

# This template's marks and those that common tokenizers reserve; "<|" opens a whole family of them.
CONTROL_STRINGS = ("<s>", "</s>", "<unk>", "<|", "[INST]", "[/INST]")

_TURN_OVERHEAD_TOKENS = 4
_MAX_POSITION = 2**63 - 1


@dataclass(frozen=True)
class TokenBudget:
    """The most tokens in a window, and how much of the conversation so far a window repeats.

    ``count`` gives the tokens of a text. The role and the three marks of a turn add one each.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    count: Callable[[Column], Column] = word_count


def escape(text: Column) -> Column:
    """A text in which no control string is left."""
    for plain, escaped in [
        ("\\", "\\\\"),
        *((mark, f"{mark[0]}\\{mark[1:]}") for mark in CONTROL_STRINGS),
    ]:
        text = replace(text, lit(plain), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def build_chat_windows(
    conversations: DataFrame,
    budget: TokenBudget = TokenBudget(),
    segment_turns: int = 256,
) -> DataFrame:
    """Cut conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``, between turns.

    A window holds the conversation's opening system turn, the last turns of the history that fit,
    and as many new turns as the budget allows. Returns ``conv_id``, ``first_turn`` (the place of
    the first new turn among the ``conversation_turns``, from 0), ``text``, ``n_tokens``,
    ``n_repeated`` (the leading turns that an earlier window holds) and ``loss_spans``: the code
    points, from 0, of the new assistant texts. Every assistant text is thus a target exactly once.

    A turn is never shortened. One that is too long gets a window of its own, marked
    ``over_budget``. No task gathers much more than ``segment_turns`` texts of a conversation. The
    windows of a longer one are chosen from its token counts alone, and its texts are then dealt out
    in segments of whole windows. So that setting changes no window.

    A null role or text is empty. Rows are ordered by ``turn``, null last, then by role and text,
    and a repeated row is a turn of its own. Rows with a null ``conv_id`` form one conversation.
    The id may be of any type, other columns are ignored, and an empty table gives no windows.
    """
    require_columns(conversations, "conv_id", "turn", "role", "text")
    if budget.history_turns < 0 or segment_turns < 1:
        raise ValueError(
            "history_turns must be at least 0 and segment_turns at least 1"
        )
    turns, first = col("turns"), col("turns")[0]
    opens_with_system = (first["role"] == "system") & (
        (col("segment") == 0) | (first["place"] == 0)
    )
    in_order = sort_array(collect_list(struct("place", "role", "text")))
    sizes = transform(
        turns, lambda turn: budget.count(turn["text"]) + _TURN_OVERHEAD_TOKENS
    )
    segments = (
        _assign_segments(conversations, budget, segment_turns)
        .groupBy("conv_id", "n_rows", "segment")
        .agg(
            in_order.alias("turns"), count_if("carried").cast("int").alias("n_carried")
        )
        .withColumns(
            {
                "n_system": opens_with_system.cast("int"),
                "before": array_prefix_scan(sizes),
            }
        )
    )
    n_system, history, start, end = map(
        col, ("n_system", "span.history", "span.start", "span.end")
    )
    is_opening = (col("segment") == 0) & (col("number") == 0)
    first_turn = col("segment") + start - col("n_carried")
    members = concat(
        F.slice(turns, 1, n_system), F.slice(turns, history + 1, end - history)
    )
    windows = segments.select(
        "*", posexplode(_spans(budget)).alias("number", "span")
    ).select(
        "conv_id",
        when(is_opening, 0).otherwise(first_turn).alias("first_turn"),
        coalesce("n_rows", F.size(turns)).alias("conversation_turns"),
        _count_window_tokens(history, end).alias("n_tokens"),
        when(is_opening, 0).otherwise(n_system + start - history).alias("n_repeated"),
        transform(members, _render_turn).alias("turns"),
    )
    return windows.select(
        "conv_id",
        "first_turn",
        "conversation_turns",
        array_join(turns["whole"], "").alias("text"),
        "n_tokens",
        "n_repeated",
        _loss_spans(turns, col("n_repeated")).alias("loss_spans"),
        (col("n_tokens") > budget.tokens).alias("over_budget"),
    )


def parse_chat_windows(windows: DataFrame) -> DataFrame:
    """Add what each window's text really says: its ``new_turns``, and the ``loss_text`` under its mask."""

    def parse(turn: Column) -> Column:
        role, text = (
            unescape(split_part(turn, lit(TEXT_START), lit(part))) for part in (1, 2)
        )
        return struct(
            substr(role, lit(len(TURN_START) + 1)).alias("role"), text.alias("text")
        )

    def masked(span: Column) -> Column:
        return unescape(
            substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    new = F.filter(
        split("text", re.escape(TURN_END)),
        lambda turn, at: (at >= col("n_repeated")) & (turn != ""),
    )
    loss_text = array_join(transform("loss_spans", masked), "")
    return windows.withColumns(
        {"new_turns": transform(new, parse), "loss_text": loss_text}
    )


def _assign_segments(
    conversations: DataFrame, budget: TokenBudget, segment_turns: int
) -> DataFrame:
    """Each turn in its ``segment``, named by its first place, and ``carried`` into the later ones that repeat it.

    Only the turns of long conversations need to be numbered for this, by a distributed prefix sum,
    and only they get ``n_rows``.
    """
    turns = conversations.select(
        "conv_id",
        struct("conv_id").alias("key"),
        coalesce(col("turn").cast("bigint"), lit(_MAX_POSITION)).alias("place"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    long = stage(
        turns.groupBy("key")
        .agg(F.count("*").alias("n_rows"))
        .filter(col("n_rows") > segment_turns)
    )
    whole = skew_join(turns, long, ["key"], ["place"], "left_anti", sizes=long)
    divided = skew_join(turns, long, ["key"], ["place"], sizes=long)
    counted = running_sums(
        divided, ["key"], [asc("place"), asc("role"), asc("text")], count=lit(1)
    )
    numbered = counted.withColumn("place", col("count") - 1).drop("count")
    dealt = numbered.join(
        _segment_positions(numbered, budget, segment_turns), ["key", "place"]
    ).drop("key")
    undivided = whole.drop("key").withColumns(
        {"segment": lit(0), "carried": lit(False)}
    )
    return undivided.unionByName(dealt, allowMissingColumns=True)


def _segment_positions(
    numbered: DataFrame, budget: TokenBudget, segment_turns: int
) -> DataFrame:
    """The places that each segment needs. One begins with the first window of every ``segment_turns`` turns."""

    def firsts(starts: Column) -> Column:
        def opens_a_stretch(start: Column, at: Column) -> Column:
            return (at > 0) & (
                floor(start / segment_turns)
                > floor(get(starts, at - 1) / segment_turns)
            )

        return array_prepend(F.filter(starts, opens_a_stretch), 0)

    size = (budget.count(col("text")) + _TURN_OVERHEAD_TOKENS).alias("size")
    outlines = numbered.groupBy("key").agg(
        sort_array(collect_list(struct("place", size)))["size"].alias("turns"),
        count_if((col("place") == 0) & (col("role") == "system"))
        .cast("int")
        .alias("n_system"),
    )
    planned = outlines.withColumns(
        {"before": array_prefix_scan(col("turns")), "n_carried": lit(0)}
    ).select(
        "key",
        "n_system",
        F.size("turns").alias("n_turns"),
        once(_spans(budget)["start"], firsts).alias("segment"),
    )
    ends = array_append(F.slice("segment", 2, F.size("segment")), col("n_turns")).alias(
        "end"
    )
    segments = planned.select("key", "n_system", inline(arrays_zip("segment", ends)))
    own = sequence(
        greatest(col("segment") - budget.history_turns, lit(0)), col("end") - 1
    )
    places = explode(array_union(array_repeat(lit(0), "n_system"), own)).alias("place")
    return segments.select("key", "segment", places).withColumn(
        "carried", col("place") < col("segment")
    )


def _count_window_tokens(history: Column, end: Column) -> Column:
    """The size of a window of the system turn and the turns from ``history`` up to ``end``."""
    before = col("before")
    return before[col("n_system")] + get(before, end) - before[history]


def _spans(budget: TokenBudget) -> Column:
    """A segment's windows: where the ``history`` of each begins, and where its new turns ``start`` and ``end``."""
    before = col("before")
    n_turns = F.size("turns")
    first_new = greatest("n_carried", "n_system")

    def opened_at(start: Column) -> Column:
        def fits(history: Column) -> Column:
            is_brief = before[start] - before[history] <= budget.history_tokens
            return is_brief & (
                _count_window_tokens(history, start + 1) <= budget.tokens
            )

        choices = sequence(greatest("n_system", start - budget.history_turns), start)
        return struct(
            coalesce(array_min(F.filter(choices, fits)), start).alias("history"),
            start.alias("start"),
        )

    def admit(opened: Column, turn: Column) -> Column:
        overflows = (turn > first_new) & (
            _count_window_tokens(element_at(opened, -1)["history"], turn + 1)
            > budget.tokens
        )
        return when(overflows, array_append(opened, opened_at(turn))).otherwise(opened)

    def closed(opened: Column) -> Column:
        ends = array_append(F.slice(opened["start"], 2, F.size(opened)), n_turns)
        return zip_with(opened, ends, lambda span, end: span.withField("end", end))

    initial = array(opened_at(first_new)).cast(
        "array<struct<history: int, start: int>>"
    )
    return aggregate(sequence(lit(0), n_turns - 1), initial, admit, closed)


def _render_turn(turn: Column) -> Column:
    head = concat(lit(TURN_START), escape(turn["role"]), lit(TEXT_START))
    whole = concat(head, escape(turn["text"]), lit(TURN_END))
    is_target = turn["role"] == "assistant"
    return struct(
        whole.alias("whole"), length(head).alias("head"), is_target.alias("is_target")
    )


def _loss_spans(turns: Column, n_repeated: Column) -> Column:
    def spans(offsets: Column) -> Column:
        def span(turn: Column, at: Column) -> Column:
            start = offsets[at] + turn["head"]
            end = offsets[at + 1] - len(TURN_END)
            return when(
                turn["is_target"] & (at >= n_repeated),
                struct(start.alias("start"), end.alias("end")),
            )

        return array_compact(transform(turns, span))

    return once(
        array_prefix_scan(transform(turns, lambda turn: length(turn["whole"]))), spans
    )
