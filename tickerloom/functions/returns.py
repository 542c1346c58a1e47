"""Returns, volatility and drawdown of a price series. Values are fractions, not percentages."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import ln, product, stddev_samp, try_divide, when

from tickerloom.functions.series import DAILY, SeriesSpec

# Trading days in a month, a quarter and a year.
BARS_PER_MONTH = 21
BARS_PER_QUARTER = 63
BARS_PER_YEAR = 252


def simple_return(
    price: Column, series: SeriesSpec = DAILY, infinite_as_zero: bool = False
) -> Column:
    """Compute ``price / previous_price - 1``; null on the first row and after a price of 0.

    With ``infinite_as_zero``, a change from 0 to a nonzero price returns 0, while 0/0 remains null.
    """
    previous_price = series.previous(price)
    change = try_divide(price, previous_price) - 1
    return (
        when((previous_price == 0) & (price != 0), 0.0).otherwise(change)
        if infinite_as_zero
        else change
    )


def log_return(price: Column, series: SeriesSpec = DAILY) -> Column:
    """Compute the log return, ``ln(price / previous_price)``."""
    return ln(try_divide(price, series.previous(price)))


def compounded_return(returns: Column, series: SeriesSpec = DAILY) -> Column:
    """Compute the cumulative product of ``1 + returns``, minus 1; null where the return is null."""
    return when(returns.isNotNull(), product(1 + returns).over(series.so_far) - 1)


def drawdown(price: Column, series: SeriesSpec = DAILY) -> Column:
    """Compute the drawdown of the price from its running maximum."""
    return try_divide(price, F.max(price).over(series.so_far)) - 1


def rebased(
    value: Column,
    series: SeriesSpec = DAILY,
    base: float = 100.0,
    skip_nulls: bool = False,
) -> Column:
    """Rebase the series so its first value (first non-null value with ``skip_nulls``) equals ``base``."""
    return try_divide(value, series.first(value, skip_nulls)) * base


def annualized(daily_value: Column) -> Column:
    """Annualize a daily standard deviation or Sharpe ratio."""
    return daily_value * math.sqrt(BARS_PER_YEAR)


def sharpe_ratio(mean: Column, stddev: Column) -> Column:
    """Compute the annualized Sharpe ratio from daily moments at a risk-free rate of 0; null if ``stddev`` is 0."""
    return annualized(try_divide(mean, stddev))


def rolling_stddev(
    returns: Column, window_size: int = BARS_PER_MONTH, series: SeriesSpec = DAILY
) -> Column:
    """Compute the rolling sample standard deviation of returns."""
    return series.rolling(stddev_samp, returns, window_size)


def rolling_volatility(
    returns: Column, window_size: int = BARS_PER_MONTH, series: SeriesSpec = DAILY
) -> Column:
    """Compute the annualized rolling standard deviation of returns."""
    return annualized(rolling_stddev(returns, window_size, series))


def rolling_sharpe(
    returns: Column, window_size: int = BARS_PER_QUARTER, series: SeriesSpec = DAILY
) -> Column:
    """Compute the annualized rolling Sharpe ratio."""
    mean = F.sum(returns).over(series.recent(window_size)) / window_size
    return sharpe_ratio(mean, rolling_stddev(returns, window_size, series))
