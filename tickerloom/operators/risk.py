"""Risk report: one row of risk and return metrics per instrument."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    inline,
    lit,
    percentile,
    stddev_samp,
    struct,
    when,
)

from tickerloom.functions import formatting
from tickerloom.functions.returns import (
    BARS_PER_MONTH,
    BARS_PER_QUARTER,
    BARS_PER_YEAR,
    annualized,
    sharpe_ratio,
)
from tickerloom.functions.series import DAILY, SeriesSpec
from tickerloom.functions.statistics import sample_excess_kurtosis, sample_skewness
from tickerloom.operators.distributions import (
    percent_below,
    format_percent_suffix,
    quantiles,
)
from tickerloom.operators.indicators import return_indicators

CONFIDENCE = (0.95, 0.99)

# Treat volatilities within this tolerance as equal: windows with the same returns differ only by rounding error.
_VOLATILITY_TOLERANCE = 1e-12

# Local market notation for "percent per year".
_PER_YEAR_SUFFIX = "% a.a."


def complete_indicators(
    prices: DataFrame,
    volatility_rows: int = BARS_PER_MONTH,
    sharpe_rows: int = BARS_PER_QUARTER,
) -> DataFrame:
    """Compute the indicators and keep only the rows where all of them are defined.

    Excludes the warm-up period and rows where the price was flat for a full Sharpe window. Both are
    derived from row positions, so no rolling window is computed just to find them. Drawdowns still
    account for peaks in the excluded rows. ``last_sharpe`` is the rolling Sharpe ratio at the
    symbol's last complete row, which requires evaluating only that row's window.
    """
    position = col("time_index")
    is_complete = col("_settled")
    last_change_position = F.max(when(col("ret") != 0, position)).over(DAILY.so_far)
    last_window_ret = when(
        (col("_last_settled") - position).between(0, sharpe_rows - 1), col("ret")
    )
    last_sharpe = sharpe_ratio(
        avg(last_window_ret).over(DAILY.whole),
        stddev_samp(last_window_ret).over(DAILY.whole),
    )
    return (
        return_indicators(prices, volatility_rows, sharpe_rows)
        .withColumn(
            "_settled",
            (position >= max(volatility_rows, sharpe_rows))
            & (position - last_change_position < sharpe_rows),
        )
        .withColumn(
            "_last_settled", F.max(when(is_complete, position)).over(DAILY.whole)
        )
        .withColumn("last_sharpe", last_sharpe)
        .filter(is_complete)
        .drop("_settled", "_last_settled")
    )


def risk_summary(
    indicators: DataFrame, confidence: Sequence[float] = CONFIDENCE
) -> DataFrame:
    """Compute total return, CAGR, volatility, drawdown, Sharpe ratio, tail risk and moments per symbol.

    Each confidence level adds a zero-mean normal value at risk (``var95_pct``), a historical value at
    risk (``hist_var95_pct``) and the expected shortfall beyond the historical cutoff (``cvar95_pct``).
    """
    tail_probs = {
        format_percent_suffix(level): round(1 - level, 12) for level in confidence
    }
    ret = col("ret")
    stddev = stddev_samp("ret")
    n_days = count("*")
    growth = DAILY.latest("price") / DAILY.earliest("price")
    cutoffs = {suffix: col("_cutoffs")[i] for i, suffix in enumerate(tail_probs)}
    return (
        indicators.withColumn(
            "_cutoffs", percentile(ret, list(tail_probs.values())).over(DAILY.whole)
        )
        .groupBy("symbol")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            DAILY.latest("price").alias("last_price"),
            n_days.alias("n_days"),
            (100 * (growth - 1)).alias("total_return_pct"),
            (100 * (F.pow(growth, BARS_PER_YEAR / n_days) - 1)).alias("cagr_pct"),
            (100 * annualized(stddev)).alias("volatility_pct"),
            (100 * F.min("drawdown")).alias("max_drawdown_pct"),
            sharpe_ratio(avg(ret), stddev).alias("sharpe"),
            *[
                (100 * NormalDist().inv_cdf(prob) * stddev).alias(f"var{suffix}_pct")
                for suffix, prob in tail_probs.items()
            ],
            *[
                (100 * F.max(cutoff)).alias(f"hist_var{suffix}_pct")
                for suffix, cutoff in cutoffs.items()
            ],
            *[
                (100 * avg(when(ret <= cutoff, ret))).alias(f"cvar{suffix}_pct")
                for suffix, cutoff in cutoffs.items()
            ],
            sample_skewness(ret).alias("skew"),
            sample_excess_kurtosis(ret).alias("excess_kurtosis"),
        )
    )


def latest_indicators(indicators: DataFrame) -> DataFrame:
    """Return each symbol's latest indicators, with historical percentile ranks for return and volatility."""
    return (
        indicators.withColumns(
            {
                "_last_ret": DAILY.last("ret"),
                "_last_volatility": DAILY.last("volatility"),
            }
        )
        .groupBy("symbol")
        .agg(
            F.max("trade_date").alias("last_date"),
            DAILY.latest("price").alias("last_price"),
            (100 * DAILY.latest("ret")).alias("return_pct"),
            (100 * DAILY.latest("volatility")).alias("volatility_pct"),
            F.max("last_sharpe").alias("rolling_sharpe"),
            (100 * DAILY.latest("drawdown")).alias("drawdown_pct"),
            percent_below("ret", col("_last_ret")).alias("return_percentile"),
            percent_below(
                "volatility", col("_last_volatility") - _VOLATILITY_TOLERANCE
            ).alias("volatility_percentile"),
        )
    )


def headline(indicators: DataFrame, confidence: float) -> DataFrame:
    """Compute the key metrics of ``risk_summary`` and ``latest_indicators`` in one pass, at one confidence level."""
    return indicators.groupBy("symbol").agg(
        count("*").alias("n_days"),
        (100 * (DAILY.latest("price") / DAILY.earliest("price") - 1)).alias(
            "total_return_pct"
        ),
        (100 * F.min("drawdown")).alias("max_drawdown_pct"),
        (100 * NormalDist().inv_cdf(1 - confidence) * stddev_samp("ret")).alias(
            "var_pct"
        ),
        (100 * DAILY.latest("volatility")).alias("last_volatility_pct"),
        F.max("last_sharpe").alias("rolling_sharpe"),
    )


def format_summary(summary: DataFrame) -> DataFrame:
    """Format the key metrics of a risk summary as text, for symbols with at least two days of data."""
    return summary.filter(col("n_days") >= 2).select(
        "symbol",
        concat_ws(
            " - ",
            formatting.format_day_first("first_date"),
            formatting.format_day_first("last_date"),
        ).alias("period_text"),
        formatting.money(col("last_price")).alias("price_text"),
        formatting.format_percent(col("total_return_pct")).alias("total_return_text"),
        formatting.format_percent(col("max_drawdown_pct")).alias("max_drawdown_text"),
        formatting.format_percent(col("volatility_pct"), unit=_PER_YEAR_SUFFIX).alias(
            "volatility_text"
        ),
        formatting.format_fixed(col("sharpe"), 2).alias("sharpe_text"),
    )


def format_report_card(
    summary: DataFrame, latest: DataFrame, confidence: Sequence[float] = CONFIDENCE
) -> DataFrame:
    """Format the full report as one row per symbol and metric, with ``line_no``, ``figure`` and ``text``."""

    def format_percent(column: str, decimals: int, unit: str = "%") -> Column:
        return formatting.format_percent(col(column), decimals, unit)

    suffixes = {
        f"{100 * level:g}%": format_percent_suffix(level) for level in confidence
    }
    lines = {
        "Price": formatting.money(col("last_price")),
        "Total return": format_percent("total_return_pct", 1),
        "Annual growth": format_percent("cagr_pct", 1, _PER_YEAR_SUFFIX),
        "Volatility": format_percent("volatility_pct", 1, _PER_YEAR_SUFFIX),
        "Maximum drawdown": format_percent("max_drawdown_pct", 1),
        "Sharpe ratio": formatting.format_fixed(col("sharpe"), 2),
        **{
            f"Value at risk {label}": format_percent(f"var{suffix}_pct", 2)
            for label, suffix in suffixes.items()
        },
        **{
            f"Expected shortfall {label}": format_percent(f"cvar{suffix}_pct", 2)
            for label, suffix in suffixes.items()
        },
        "Skewness": formatting.format_fixed(col("skew"), 2),
        "Excess kurtosis": formatting.format_fixed(col("excess_kurtosis"), 2),
        "Latest return": format_percent("return_pct", 2),
        "Latest volatility": format_percent("last_volatility_pct", 1),
        "Percentile of latest return": format_percent("return_percentile", 0),
    }
    latest_metrics = latest.select(
        "symbol",
        "return_pct",
        "return_percentile",
        col("volatility_pct").alias("last_volatility_pct"),
    )
    line_structs = [
        struct(
            lit(line_no).alias("line_no"),
            lit(metric).alias("figure"),
            text.alias("text"),
        )
        for line_no, (metric, text) in enumerate(lines.items(), start=1)
    ]
    return summary.join(latest_metrics, "symbol").select(
        "symbol", inline(array(*line_structs))
    )


def volatility_levels(
    indicators: DataFrame, levels: Sequence[float] = (0.25, 0.5, 0.75, 0.9)
) -> DataFrame:
    """Compute the mean, latest value and exact quantiles of each symbol's rolling volatility."""
    return (
        indicators.dropna(subset="volatility")
        .groupBy("symbol")
        .agg(
            count("*").alias("n_values"),
            avg("volatility").alias("vol_mean"),
            DAILY.latest("volatility").alias("vol_last"),
            *quantiles(
                "volatility",
                {f"vol_q{format_percent_suffix(level)}": level for level in levels},
            ),
        )
    )


def return_profile(returns: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Compute the mean and standard deviation of ``ret`` for each series with at least two returns."""
    return (
        returns.groupBy(*series.by)
        .agg(
            count("ret").alias("n_returns"),
            avg("ret").alias("ret_mean"),
            stddev_samp("ret").alias("ret_std"),
        )
        .filter(col("n_returns") >= 2)
    )
