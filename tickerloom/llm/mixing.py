"""Mixing sources to target weights, to the exact word. It runs on built-in functions only.

Each document gets a hash key, which puts its source in a random order that is the same in every
run. Prefix sums of the sizes in that order tell where each document starts within an epoch. A
source is read for as many whole epochs as fit its budget, and the last epoch is cut where the
budget ends, in the middle of a document if need be.

No task sees a whole source: the key space is cut into ranges, each range is sorted and summed on
its own, and the totals of the earlier ranges are added.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    format_string,
    greatest,
    inline,
    isnan,
    least,
    lit,
    regexp_substr,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.frames import (
    unnest_row,
    nest_row,
    null_to_empty,
    stage,
    sum_before,
    word_count,
)
from tickerloom.operators.columns import require_columns
from tickerloom.operators.ranking import running_sums
from tickerloom.runtime import get_shuffle_partitions

Weights = DataFrame | Mapping[str | None, float]

_RANGES_PER_PARTITION = 8


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Give the sources, in order of code points with null last, the weights of a repeating cycle."""
    sources = docs.select("source").distinct()
    numbered = running_sums(sources, (), [asc_nulls_last("source")], place=lit(1))
    weight = array(*[lit(float(value)) for value in cycle])[
        ((col("place") - 1) % len(cycle)).cast("int")
    ]
    return numbered.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Decide how many words of each document the mix takes, without moving any text.

    The mix holds ``share`` times the words of the corpus, divided by ``weights``: a mapping, or a
    frame of ``source`` and ``weight``. No target exceeds ``max_epochs`` times its source's size;
    the excess goes to the other sources by weight, and the mix falls short only if all are full.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target`` and the words
    ``taken``, repeats counted. A source's taken words add up to its target, to the nearest word.

    A null text has size 0, null is a source like any other, and a source without a positive weight
    gives nothing. Each row counts on its own, also if it is repeated or its ``doc_id`` is null.
    An empty table gives an empty plan.
    """
    sizes = _stage_doc_sizes(docs, seed)
    allotted = _allocate_words(sizes, _key_ranges(sizes, weights, share, max_epochs))
    return allotted.select("doc_id", "source", "size", "source_size", "target", "taken")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """The mix that ``plan_mix`` describes: one row per document and ``epoch``, with its ``n_words``.

    The document in which a source's budget ends is shortened in its last epoch. Texts are shuffled once.
    Ids may be of any type. Input columns named ``epoch`` or ``n_words`` are replaced, and others pass through.
    """
    ranges = _key_ranges(_stage_doc_sizes(docs, seed), weights, share, max_epochs)
    allotted = _allocate_words(
        nest_row(docs, **_size_and_order_columns(docs, seed)), ranges
    ).filter(col("taken") > 0)
    last_epoch = expr("CAST((taken - 1) DIV size AS int)")
    copies = allotted.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
    n_words = least("size", col("taken") - col("epoch") * col("size"))
    opening = regexp_substr("row.text", format_string(r"\A(?:\s*+\S++){%d}+", n_words))
    text = when(n_words < col("size"), opening).otherwise(col("row.text"))
    return unnest_row(copies, text=text, epoch=col("epoch"), n_words=n_words)


def _source_key(source: Column) -> Column:
    """A source's name in a form that is never null, so that plain joins match it."""
    return coalesce(concat(lit("+"), source), lit("-"))


def _size_and_order_columns(docs: DataFrame, seed: int) -> dict[str, Column]:
    """A document's size and its place in its source's order. Keys are uniform, so equal ranges fill evenly."""
    ranges = _RANGES_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    key = xxhash64(lit(seed), "doc_id", "text")
    return {
        "doc_id": col("doc_id"),
        "source": col("source"),
        "source_key": _source_key(col("source")),
        "key": key,
        "key_range": shiftright(key, 64 - ranges.bit_length()),
        "size": word_count(null_to_empty("text")).cast("bigint"),
    }


def _stage_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    require_columns(docs, "doc_id", "text", "source")
    return stage(
        docs.select(
            *[
                column.alias(name)
                for name, column in _size_and_order_columns(docs, seed).items()
            ]
        )
    )


def _key_ranges(
    sizes: DataFrame, weights: Weights, share: float, max_epochs: int
) -> DataFrame:
    """For each source and key range: the words before it, and the source's size and target."""
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    ranges = stage(
        sizes.groupBy("source_key", "key_range").agg(F.sum("size").alias("size"))
    )
    sources = ranges.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    weighted = sources.join(
        _build_weights_df(sizes, weights), "source_key", "left"
    ).fillna({"weight": 0.0})
    offsets = ranges.withColumn(
        "offset", sum_before("size", ["source_key"], ["key_range"])
    ).drop("size")
    return stage(
        offsets.join(
            _compute_source_targets(stage(weighted), share, max_epochs), "source_key"
        )
    )


def _build_weights_df(like: DataFrame, weights: Weights) -> DataFrame:
    if not isinstance(weights, DataFrame):
        entries = [
            struct(lit(name).cast("string"), lit(float(weight)))
            for name, weight in weights.items()
        ]
        listed = array(*entries).cast("array<struct<source: string, weight: double>>")
        weights = like.sparkSession.range(1).select(inline(listed))
    positive = weights.filter((col("weight") > 0) & ~isnan("weight"))
    return positive.groupBy(_source_key(col("source")).alias("source_key")).agg(
        F.max("weight").alias("weight")
    )


def _compute_source_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not full take up all the excess."""
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    level, n_full = 0.0, -1
    while True:
        full = capacity < weight * level
        state = sources.agg(
            count_if(full).alias("n_full"),
            (
                F.sum("source_size") * share - F.sum(when(full, capacity).otherwise(0))
            ).alias("words"),
            F.sum(when(~full, weight)).alias("weight"),
        ).first()
        if state.n_full <= n_full or not state.weight:
            return sources.select(
                "source_key",
                "source_size",
                least(capacity, weight * level).alias("target"),
            )
        level = state.words / state.weight
        n_full = state.n_full


def _allocate_words(placed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the words ``taken``: the whole epochs, and what the last one holds of this document."""
    start = col("offset") + sum_before(
        "size", ["source_key", "key_range"], ["key", "doc_id"]
    )
    budgeted = placed.join(ranges, ["source_key", "key_range"]).withColumn(
        "budget", F.round("target").cast("bigint")
    )
    whole_epochs = expr("budget DIV greatest(source_size, 1)")
    rest = expr("budget % greatest(source_size, 1)")
    in_last_epoch = greatest(lit(0), least("size", rest - start))
    return budgeted.withColumn("taken", whole_epochs * col("size") + in_last_epoch)
