"""Row-level indicators for price series. Inputs have a ``price`` column and one row per date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, try_divide, when

from tickerloom.functions import returns
from tickerloom.functions.returns import BARS_PER_MONTH, BARS_PER_QUARTER
from tickerloom.functions.series import DAILY, SeriesSpec
from tickerloom.runtime import repartition_across_cores


def with_return(
    prices: DataFrame,
    series: SeriesSpec = DAILY,
    price_column: str = "price",
    infinite_as_zero: bool = False,
) -> DataFrame:
    """Add ``ret``, the simple return since the series' previous row."""
    return prices.withColumn(
        "ret", returns.simple_return(col(price_column), series, infinite_as_zero)
    )


def daily_returns(prices: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Repartition by series for downstream rolling windows, then apply ``with_return``."""
    return with_return(repartition_across_cores(prices, *series.by), series)


def return_indicators(
    prices: DataFrame,
    volatility_rows: int = BARS_PER_MONTH,
    sharpe_rows: int = BARS_PER_QUARTER,
) -> DataFrame:
    """Add ``time_index``, simple, log and cumulative returns, rolling volatility and Sharpe ratio, and drawdown.

    Spark's column pruning skips any indicators that are not used downstream.
    """
    price, ret = col("price"), col("ret")
    indexed = daily_returns(prices).withColumn("time_index", DAILY.position())
    return indexed.withColumns(
        {
            "log_ret": returns.log_return(price),
            "cumulative_ret": when(
                ret.isNotNull(), try_divide(price, DAILY.first(price)) - 1
            ),
            "volatility": returns.rolling_volatility(ret, volatility_rows),
            "rolling_sharpe": returns.rolling_sharpe(ret, sharpe_rows),
            "drawdown": returns.drawdown(price),
        }
    )


def rolling_stats(
    df: DataFrame,
    column: str,
    window_rows: int = BARS_PER_MONTH,
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Add the rolling maximum, mean, minimum and sum of a column, as ``<column>_max`` and so on."""
    aggregates = {"max": F.max, "mean": avg, "min": F.min, "sum": F.sum}
    return df.withColumns(
        {
            f"{column}_{name}": series.rolling(aggregate, column, window_rows)
            for name, aggregate in aggregates.items()
        }
    )


def find_peaks_and_troughs(prices: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Return the strict local maxima (``peak``) and minima (``trough``) of each series, excluding plateaus."""
    price = col("price")
    prev_price = series.previous(price)
    next_price = series.ahead(price)
    extremum = when((price > prev_price) & (price > next_price), "peak").when(
        (price < prev_price) & (price < next_price), "trough"
    )
    return prices.select(*series.keys, extremum.alias("turning_point"), price).dropna(
        subset="turning_point"
    )
