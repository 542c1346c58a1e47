"""Build clean price series from raw bars that contain overlapping downloads and corrections."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    trunc,
    upper,
    when,
)

from tickerloom.functions.dates import look_back_start
from tickerloom.functions.logic import all_of
from tickerloom.functions.numeric import is_finite, is_positive, nan_to_null
from tickerloom.functions.series import DAILY
from tickerloom.operators.columns import require_columns
from tickerloom.operators.revisions import deduplicate_by_key

BAR_KEY = ("symbol", "trade_date")
PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price", "adj_close")


def nullify_nan_prices(bars: DataFrame) -> DataFrame:
    """Replace NaN prices with null."""
    return bars.withColumns(
        {field: nan_to_null(field) for field in PRICE_FIELDS if field in bars.columns}
    )


def deduplicate_bars(raw_bars: DataFrame) -> DataFrame:
    """Keep the full row with the highest ``load_id`` per symbol and date, replacing NaN prices with null.

    A benchmark is included in every download and can heavily skew the data. Its duplicates are
    reduced before the shuffle and the remaining rows are distributed by date, so downstream steps
    see at most one row per symbol and date.
    """
    require_columns(raw_bars, *BAR_KEY, "load_id")
    return deduplicate_by_key(nullify_nan_prices(raw_bars), BAR_KEY, "load_id")


def filter_by_period(
    bars: DataFrame,
    start: date | None = None,
    end: date | None = None,
    look_back: str | None = None,
) -> DataFrame:
    """Filter bars to ``[start, end)``, or to a look-back period such as ``5y`` before ``end``."""
    trade_date = col("trade_date")
    if look_back is not None:
        if start is not None or end is None:
            raise ValueError("A look-back needs an end date and no start date")
        start = look_back_start(look_back, end)
    if start is not None:
        bars = bars.filter(trade_date >= start)
    return bars if end is None else bars.filter(trade_date < end)


def filter_by_symbols(
    bars: DataFrame,
    include: DataFrame | Sequence[str] | None = None,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Keep bars whose symbol is in ``include`` (case-insensitive) and not in ``exclude`` (case-sensitive).

    ``include`` is a list or a DataFrame with a ``symbol`` column; None includes every symbol.
    """
    if exclude:
        bars = bars.filter(~col("symbol").isin(*exclude))
    if include is None:
        return bars
    if isinstance(include, DataFrame):
        included_symbols = include.select(upper("symbol").alias("_wanted")).distinct()
        return bars.join(
            included_symbols, upper("symbol") == col("_wanted"), "left_semi"
        )
    return bars.filter(upper("symbol").isin([symbol.upper() for symbol in include]))


def price_series(
    raw_bars: DataFrame,
    field: str = "close_price",
    positive_only: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate bars and select ``field`` as ``price``, keeping finite (and by default positive) values."""
    require_columns(raw_bars, *BAR_KEY, "load_id", field, *keep)
    bars = deduplicate_by_key(
        raw_bars.select(*BAR_KEY, "load_id", col(field).alias("price"), *keep),
        BAR_KEY,
        "load_id",
    )
    return bars.filter(
        is_positive("price") if positive_only else is_finite("price")
    ).drop("load_id")


def complete_bar_prices(
    raw_bars: DataFrame, field: str = "adj_close", tasks: int | None = None
) -> DataFrame:
    """Return the ``price_series`` of bars whose latest version has a volume and five finite prices.

    Completeness is checked before deduplication so that one column is shuffled instead of six.
    Deduplication holds all of a task's (symbol, date) keys in memory; set ``tasks`` to distribute
    them over that many partitions.
    """
    require_columns(raw_bars, *PRICE_FIELDS, "volume")
    is_complete = isnotnull("volume") & all_of(is_finite(name) for name in PRICE_FIELDS)
    masked_bars = raw_bars.withColumn(field, when(is_complete, col(field)))
    return price_series(
        masked_bars.repartition(tasks, *BAR_KEY) if tasks else masked_bars, field
    )


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Aggregate deduplicated bars with a positive close into monthly bars, dated the first of the month."""
    return (
        bars.filter(is_positive("close_price"))
        .groupBy("symbol", trunc("trade_date", "month").alias("month_start"))
        .agg(
            DAILY.earliest("open_price").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            DAILY.latest("close_price").alias("close_price"),
            DAILY.latest("adj_close").alias("adj_close"),
            F.sum("volume").alias("volume"),
            count("close_price").alias("n_days"),
        )
    )


def month_end_prices(prices: DataFrame) -> DataFrame:
    """Return the last price per symbol and month."""
    month = trunc("trade_date", "month").alias("month_start")
    return prices.groupBy("symbol", month).agg(DAILY.latest("price").alias("price"))


def latest_prices(prices: DataFrame) -> DataFrame:
    """Return the latest date, latest price and peak price per symbol."""
    return prices.groupBy("symbol").agg(
        F.max("trade_date").alias("last_date"),
        DAILY.latest("price").alias("last_price"),
        F.max("price").alias("peak_price"),
    )


def summarize_series_coverage(raw_bars: DataFrame) -> DataFrame:
    """Summarize raw row and load counts, deduplicated days, date range and missing values per symbol."""
    load_stats = raw_bars.groupBy("symbol").agg(
        count("*").alias("n_landed"), count_distinct("load_id").alias("n_loads")
    )
    coverage_stats = (
        deduplicate_bars(raw_bars)
        .groupBy("symbol")
        .agg(
            count("*").alias("n_days"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            count_if(isnull("close_price")).alias("missing_close"),
            count_if(isnull("adj_close")).alias("missing_adj_close"),
            count_if(isnull("volume")).alias("missing_volume"),
            DAILY.latest("close_price").alias("last_close"),
        )
    )
    return load_stats.join(coverage_stats, "symbol")
