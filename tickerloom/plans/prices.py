"""Queries that load, upsert and aggregate price bars."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.jobs.prices import PriceStore, with_merge_outcome
from tickerloom.operators import bars
from tickerloom.operators.bars import BAR_KEY, PRICE_FIELDS
from tickerloom.plans import inputs
from tickerloom.runtime import new_scratch_path
from tickerloom.sources.tables import read_table


def bars_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    symbols: Sequence[str] | None = None,
    exclude: Sequence[str] = (inputs.BENCHMARK,),
    start: date | None = date(2013, 1, 1),
    end: date | None = date(2023, 12, 31),
    look_back: str | None = None,
) -> DataFrame:
    """Return deduplicated bars for ``symbols`` (default: all universe members) in a date range or look-back period."""
    include = (
        read_table(spark, data_dir, "universe_members") if symbols is None else symbols
    )
    period_bars = bars.filter_by_period(
        inputs.load_current_bars(spark, data_dir),
        None if look_back else start,
        end,
        look_back,
    )
    return bars.filter_by_symbols(period_bars, include, exclude).select(
        *BAR_KEY, *PRICE_FIELDS, "volume"
    )


def bars_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = datetime(2024, 5, 1, tzinfo=UTC),
    output_dir: str | None = None,
) -> DataFrame:
    """Store the bars fetched before ``since``, upsert the rest and return each bar with its merge outcome."""
    raw_bars = read_table(spark, data_dir, "bars")
    store = PriceStore(spark, output_dir or new_scratch_path(spark, "prices"))
    store.merge(raw_bars.filter(col("fetched_at") < since))
    before = store.read()
    store.merge(raw_bars.filter(col("fetched_at") >= since))
    return with_merge_outcome(store.read(), before).select(
        *BAR_KEY, *PRICE_FIELDS, "volume", "load_id", "outcome"
    )


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars to calendar months, including the final partial month."""
    return bars.monthly_bars(inputs.load_current_bars(spark, data_dir))


def series_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, date range, superseded rows and missing values of each price series."""
    return bars.summarize_series_coverage(read_table(spark, data_dir, "bars"))
