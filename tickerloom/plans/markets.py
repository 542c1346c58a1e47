"""Queries that compare the markets in a universe using monthly prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format

from tickerloom.functions.masks import MONTHS
from tickerloom.functions.series import UNIVERSE_MONTHLY
from tickerloom.operators import bars, distributions, indicators, panels, trends
from tickerloom.operators.panels import Panel
from tickerloom.operators.ranking import rank_within
from tickerloom.plans import inputs


def _monthly_panel(prices: DataFrame, members: DataFrame) -> Panel:
    return Panel.of(bars.month_end_prices(prices), members, UNIVERSE_MONTHLY, MONTHS)


def _cleaned_months(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = _monthly_panel(
        inputs.closes(spark, data_dir, positive=False),
        inputs.universe_members(spark, data_dir),
    )
    return panels.trim_incomplete_period(
        panel.within_coverage().rows(), UNIVERSE_MONTHLY
    )


def markets_rebased_monthly(
    spark: SparkSession, data_dir: str, *, start: date = inputs.LONG_RUN_START
) -> DataFrame:
    """Return each universe's month-end prices, aligned, forward-filled and rebased to 100."""
    prices = bars.filter_by_period(inputs.load_adjusted_closes(spark, data_dir), start)
    aligned = _monthly_panel(prices, inputs.universe_members(spark, data_dir)).rows()
    return panels.rebase(
        panels.forward_fill(aligned, UNIVERSE_MONTHLY), UNIVERSE_MONTHLY
    )


def panel_trend_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's monthly linear trend and residuals. Gaps still advance the time index."""
    fitted = trends.with_trend(
        _cleaned_months(spark, data_dir), series=UNIVERSE_MONTHLY
    )
    return fitted.select(
        *UNIVERSE_MONTHLY.keys, "time_index", "price", "fit", "residual"
    )


def markets_trend_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each market's latest deviation from its long-run monthly trend, scaled and ranked per universe."""
    return rank_within(
        trends.trend_distance(_cleaned_months(spark, data_dir)),
        "universe",
        "residual",
        "distance_rank",
    )


def markets_last_month_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each universe's markets by return in the latest month with a return for all of them."""
    filled = panels.forward_fill(_cleaned_months(spark, data_dir), UNIVERSE_MONTHLY)
    latest = panels.last_complete_period(
        indicators.with_return(filled, UNIVERSE_MONTHLY), "ret", UNIVERSE_MONTHLY
    )
    month_label = date_format("month_start", "yyyy-MM").alias("month_label")
    latest_returns = latest.select(
        "universe", "symbol", month_label, col("ret").alias("month_return")
    )
    return rank_within(latest_returns, "universe", "month_return", "return_rank")


def markets_monthly_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Build monthly price and return histograms per market. Returns cover only months where all markets have one."""
    filled = panels.forward_fill(
        _cleaned_months(spark, data_dir), UNIVERSE_MONTHLY, "filled_price"
    )
    returns = indicators.with_return(filled, UNIVERSE_MONTHLY, "filled_price").drop(
        "filled_price"
    )
    masked_returns = panels.nullify_incomplete_dates(returns, "ret", UNIVERSE_MONTHLY)
    metrics = {"price": ("price", bins), "return": ("ret", bins)}
    return distributions.histograms(masked_returns, metrics, UNIVERSE_MONTHLY).drop(
        "series_mean", "latest_value"
    )
