"""Deduplicate rows that have multiple revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], order_col: Column | str
) -> DataFrame:
    """Return the full row with the greatest ``order_col`` for each key. Tied rows must be exact duplicates.

    Uses an aggregate instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    return df.groupBy(*key_cols).agg(
        *[
            max_by(name, order_col).alias(name)
            for name in df.columns
            if name not in key_cols
        ]
    )
