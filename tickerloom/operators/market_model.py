"""Market model of instruments against a benchmark: paired returns, beta and alpha."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, try_divide

from tickerloom.functions import formatting
from tickerloom.functions.returns import BARS_PER_YEAR, simple_return
from tickerloom.functions.series import DAILY, SeriesSpec
from tickerloom.functions.statistics import (
    LinearFit,
    regression_sums,
    student_t_p_value,
)
from tickerloom.operators.indicators import with_return


def join_benchmark(
    df: DataFrame, market: DataFrame, benchmark: str, column: str
) -> DataFrame:
    """Inner join non-benchmark rows to the benchmark on ``trade_date``, adding ``benchmark_<column>``.

    ``market`` contains one benchmark row per date. That side is bounded by the number of trading
    days, so it is broadcast to avoid shuffling ``df``.
    """
    benchmark_values = market.filter(col("symbol") == benchmark).select(
        "trade_date", col(column).alias(f"benchmark_{column}")
    )
    return df.filter(col("symbol") != benchmark).join(
        broadcast(benchmark_values), "trade_date"
    )


def same_day_returns(prices: DataFrame, benchmark: str) -> DataFrame:
    """Pair asset and benchmark returns by date, each computed from its own series' previous bar."""
    returns = with_return(prices).dropna(subset="ret")
    return join_benchmark(returns, returns, benchmark, "ret").select(
        *DAILY.keys,
        col("ret").alias("asset_return"),
        col("benchmark_ret").alias("benchmark_return"),
    )


def shared_date_returns(
    prices: DataFrame, market: DataFrame, benchmark: str, series: SeriesSpec = DAILY
) -> DataFrame:
    """Align each series with the benchmark in ``market`` on their common dates, then compute both returns."""
    return join_benchmark(prices, market, benchmark, "price").select(
        *series.keys,
        simple_return(col("price"), series).alias("asset_return"),
        simple_return(col("benchmark_price"), series).alias("benchmark_return"),
    )


def capm(paired_returns: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Estimate beta, annualized alpha and fit statistics for each series with at least three paired returns."""
    fit = LinearFit(col("_sums"))
    return (
        paired_returns.groupBy(*series.by)
        .agg(regression_sums("asset_return", "benchmark_return").alias("_sums"))
        .filter(fit.n >= 3)
        .select(
            *series.by,
            fit.n.alias("n_obs"),
            fit.slope.alias("beta"),
            (BARS_PER_YEAR * fit.intercept).alias("alpha"),
            fit.r2.alias("r2"),
            fit.std_err.alias("std_err"),
        )
        .withColumn("t_stat", try_divide("beta", "std_err"))
        .withColumn("p_value", student_t_p_value("t_stat", "n_obs - 2"))
    )


def format_capm(fits: DataFrame) -> DataFrame:
    """Replace the ``capm`` statistics with formatted ``<name>_text`` columns, showing alpha as a percentage."""
    formatted = {
        "beta": formatting.format_fixed(col("beta"), 4),
        "alpha": formatting.format_percent(100 * col("alpha"), 2),
        "r2": formatting.format_fixed(col("r2"), 4),
        "t_stat": formatting.format_fixed(col("t_stat"), 2),
        "p_value": formatting.p_value_text(col("p_value")),
    }
    return (
        fits.drop("std_err")
        .withColumns(formatted)
        .withColumnsRenamed({name: f"{name}_text" for name in formatted})
    )
