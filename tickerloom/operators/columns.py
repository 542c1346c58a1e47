"""Helpers for validating and reshaping DataFrame columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``ValueError`` listing any required columns missing from the DataFrame."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"Missing column(s) {', '.join(missing)}; the input has {', '.join(df.columns)}"
        )


def stack(
    df: DataFrame,
    id_columns: Sequence[str],
    value_columns: Mapping[str, str],
    label_column: str,
) -> DataFrame:
    """Unpivot ``value_columns`` (label to column name) into rows of ``label_column`` and ``value``.

    Unlike ``DataFrame.unpivot``, this preserves the input partitioning, so grouping the result by
    series needs no additional shuffle.
    """
    entries = [
        struct(
            lit(label).alias(label_column), col(column).cast("double").alias("value")
        )
        for label, column in value_columns.items()
    ]
    return df.select(*id_columns, inline(array(*entries)))
