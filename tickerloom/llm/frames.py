"""DataFrame helpers for passing input columns through, materializing intermediate results and computing prefix sums."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    concat,
    floor,
    get,
    lit,
    log2,
    regexp_count,
    sequence,
    size,
    struct,
    transform,
)
from pyspark.sql.types import IntegralType, NullType

from tickerloom.runtime import materialize

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def nest_row(df: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in temp_cols.items()],
    )


def unnest_row(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing columns that share a name with a result and appending the other results."""
    columns = [
        (
            result_cols.pop(name.lower()).alias(name.lower())
            if name.lower() in result_cols
            else col("row")[name].alias(name)
        )
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *columns, *[column.alias(name) for name, column in result_cols.items()]
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    nested_df = nest_row(df, result=struct_col)
    return unnest_row(
        nested_df,
        **{
            name: col("result")[name]
            for name in nested_df.schema["result"].dataType.names
        },
    )


def null_to_empty(name: str) -> Column:
    """Return a string column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def integer_id(df: DataFrame, name: str = "doc_id") -> Column:
    """Cast an ID column to ``bigint``, failing fast if it has a non-integer type."""
    if not isinstance(df.select(name).schema[0].dataType, IntegralType | NullType):
        raise ValueError(
            f"{name} must be an integer; number the rows first, for example by xxhash64 of their id"
        )
    return col(name).cast("bigint")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+"))


def stage(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def sum_before(
    value: Column | str,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> Column:
    """Return the running sum excluding the current row. Window partitions must be bounded in size."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def array_prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Return the ``n + 1`` prefix aggregates (sums by default) of an array of ``n`` counts, starting with 0.

    Uses a Hillis-Steele scan, which doubles the stride at each step. Appending to an accumulator
    array would copy it for every element.
    """
    steps = sequence(lit(0), floor(log2(size(values) + 1)).cast("int"))

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    return aggregate(steps, concat(array(lit(0)), values).cast("array<int>"), scan_step)
