"""Shared input loaders and defaults for the named queries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import bars, indices, universes
from tickerloom.sources.tables import read_table

# Default for ``as_of``, used in place of the current date. Queries never read the system clock.
AS_OF = date(2024, 6, 17)
BENCHMARK = "^BENCH"

# Start date for the long-run analyses of global markets and USD prices.
LONG_RUN_START = date(2010, 1, 1)


def load_current_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bars, deduplicated to the latest download per symbol and trade date."""
    return bars.deduplicate_bars(read_table(spark, data_dir, "bars"))


def closes(
    spark: SparkSession, data_dir: str, positive: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Load unadjusted closing prices."""
    return bars.price_series(
        read_table(spark, data_dir, "bars"), "close_price", positive, keep
    )


def load_adjusted_closes(
    spark: SparkSession, data_dir: str, positive: bool = True, keep: Sequence[str] = ()
) -> DataFrame:
    """Load dividend-adjusted closing prices."""
    return bars.price_series(
        read_table(spark, data_dir, "bars"), "adj_close", positive, keep
    )


def universe_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct members of each universe."""
    return universes.distinct_members(read_table(spark, data_dir, "universe_members"))


def load_index_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each index's members from its current report."""
    files = read_table(spark, data_dir, "index_files")
    index_list = read_table(spark, data_dir, "index_list")
    return indices.get_distinct_members(indices.current_holdings(files, index_list))
