"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tickerloom.runtime import (
    fits_broadcast,
    materialize,
    get_shuffle_partitions,
    estimate_task_count,
)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread: Sequence[Column | str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join where the left side may have skewed keys.

    Uses a regular join if either side is under the session's broadcast threshold, otherwise ``salted_join``.
    """
    if fits_broadcast(right) or fits_broadcast(left):
        return left.join(right, list(on), how)
    return salted_join(left, right, on, spread, how, sizes, tasks)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread: Sequence[Column | str],
    sizes: DataFrame,
) -> DataFrame:
    """Inner join a large, skewed DataFrame to a lookup with few rows per key. ``sizes`` has each key's ``n_rows``.

    A hash join avoids sorting ``rows``. Each task's hash table of lookup rows stays small
    because the task count scales with the combined row count of both sides.
    """
    if fits_broadcast(lookup) or fits_broadcast(rows):
        return rows.join(lookup, list(on))
    n_rows = sizes.agg(F.sum("n_rows")).first()[0] or 0
    tasks = estimate_task_count(rows.sparkSession, n_rows + lookup.count())
    return salted_join(
        rows, lookup, on, spread, sizes=sizes, tasks=tasks, hash_right=True
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread: Sequence[Column | str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    tasks: int | None = None,
    hash_right: bool = False,
) -> DataFrame:
    """Join with the left side's hot keys salted, regardless of the size of either side.

    Left rows are counted per key, unless ``sizes`` provides those counts as ``n_rows``. A key with more
    than half an average shuffle partition's rows is salted into as many buckets as needed by hashing
    ``spread``, and only right rows for such keys are replicated. AQE sizes partitions from the inputs,
    so set ``tasks`` when the output is much larger than the inputs. ``hash_right`` requests a shuffle
    hash join, which avoids sorting but requires each task's right rows to fit in memory.
    """
    hot_keys = _find_hot_keys(
        left.groupBy(*on).agg(count("*").alias("n_rows")) if sizes is None else sizes,
        on,
    )
    n_buckets = coalesce("_parts", lit(1))
    salted = left.join(hot_keys, on, "left").withColumn(
        "_salt", pmod(xxhash64(*spread), n_buckets)
    )
    replicated = right.join(hot_keys, on, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    if tasks:
        salted, replicated = (
            side.repartition(tasks, *on, "_salt") for side in (salted, replicated)
        )
    if hash_right:
        replicated = replicated.hint("shuffle_hash")
    return (
        salted.drop("_parts")
        .join(replicated.drop("_parts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _find_hot_keys(sizes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return hot keys and their salt bucket counts (``_parts``). The result has fewer than ``total_buckets`` rows."""
    total_buckets = 2 * get_shuffle_partitions(sizes.sparkSession)
    key_counts = with_totals(sizes, (), _all_rows=F.sum("n_rows"))
    n_buckets = ceil(col("n_rows") / col("_all_rows") * total_buckets).alias("_parts")
    return broadcast(
        materialize(key_counts.select(*on, n_buckets).filter(col("_parts") > 1))
    )


def prefilter_by_join_key(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Drop rows whose join key is missing from ``other``, if its keys are small enough to broadcast.

    Unlike a semi join, this filter is pushed down to the scan through aggregates and windows on the key,
    so the rows that the join would discard are never shuffled.
    """
    keys = other.select(key)
    return df.filter(col(key).isin(keys)) if fits_broadcast(keys) else df


def with_totals(
    df: DataFrame, by: Sequence[str], spread: Sequence[str] = (), **totals: Column
) -> DataFrame:
    """Add per-group aggregates to every row, or global aggregates if ``by`` is empty.

    A window would shuffle each group into a single partition. This aggregates first and joins the
    totals back, so groups can be any size. The input is read more than once.
    """
    aggregates = [total.alias(name) for name, total in totals.items()]
    if by:
        return skew_join(df, df.groupBy(*by).agg(*aggregates), by, spread or df.columns)
    global_totals = df.agg(struct(*aggregates)).scalar()
    return df.withColumn("_totals", global_totals).select(*df.columns, "_totals.*")
