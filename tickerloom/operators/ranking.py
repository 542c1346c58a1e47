"""Ranks and running sums over groups of any size, and the latest rows of a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from tickerloom.functions.series import DAILY, SeriesSpec
from tickerloom.runtime import (
    is_tiny,
    materialize,
    get_shuffle_partitions,
    estimate_task_count_if_large,
)


def running_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], **values: Column
) -> DataFrame:
    """Add the running sum of each value, within groups or over the whole DataFrame.

    Unless the input is tiny, this avoids sending a whole group to one task. Rows are range-partitioned
    by the sort order, summed within each partition, and offset by the totals of the preceding
    partitions. Range boundaries are sampled, so the partitions are materialized to keep both steps,
    and any retry, consistent. ``order`` must have no ties. Inputs too large for the session's shuffle
    partitions get more range partitions, and the same number of tasks to sum them.
    """

    def build_window_sums(*partition_cols: str) -> dict[str, Column]:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return {
            name: F.sum(value).over(running_window) for name, value in values.items()
        }

    grouped = df.withColumn("_group", struct(*by) if by else lit(0))
    if is_tiny(grouped) or is_tiny(grouped := materialize(grouped)):
        return grouped.withColumns(build_window_sums("_group")).drop("_group")

    n_partitions = estimate_task_count_if_large(df.sparkSession, grouped.count()) or 1
    needs_more_partitions = n_partitions > get_shuffle_partitions(df.sparkSession)
    range_partitioned = (
        grouped.repartitionByRange(n_partitions, *by, *order)
        if needs_more_partitions
        else grouped.repartitionByRange(*by, *order)
    )
    materialized = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        materialized.groupBy("_group", "_slice")
        .agg(*[F.sum(value).alias(name) for name, value in values.items()])
        .withColumns(
            {name: coalesce(F.sum(name).over(offset_window), lit(0)) for name in values}
        )
    )
    totals = [
        (col(name) + local_sum).alias(name)
        for name, local_sum in build_window_sums("_group", "_slice").items()
    ]
    repartitioned = (
        materialized.repartition(n_partitions, "_group", "_slice")
        if needs_more_partitions
        else materialized
    )
    return repartitioned.join(offsets, ["_group", "_slice"]).select(
        *df.columns, *totals
    )


def rank_by(
    df: DataFrame,
    metric: str,
    output_col: str,
    descending: bool = False,
    by: Sequence[str] = (),
    tie_break: str = "symbol",
    top: int | None = None,
) -> DataFrame:
    """Rank rows by a metric, starting at 1 with nulls last, optionally keeping only the ``top`` ranks."""
    direction = desc_nulls_last if descending else asc_nulls_last
    ranked = running_sums(
        df, by, [direction(metric), asc(tie_break)], **{output_col: lit(1)}
    )
    return ranked if top is None else ranked.filter(col(output_col) <= top)


def rank_within(
    df: DataFrame,
    group_col: str,
    metric: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Apply ``rank_by`` within each group and cast the rank to ``int``."""
    return rank_by(df, metric, output_col, descending, by=[group_col]).withColumn(
        output_col, col(output_col).cast("int")
    )


def last_rows(df: DataFrame, n_rows: int, series: SeriesSpec = DAILY) -> DataFrame:
    """Return the latest ``n_rows`` rows of each series."""
    recency_window = Window.partitionBy(*series.by).orderBy(desc(series.order))
    return (
        df.withColumn("_age", row_number().over(recency_window))
        .filter(col("_age") <= n_rows)
        .drop("_age")
    )
