"""Trend, screening and market model queries for all instruments, in local currency and USD."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import bars, currency, distributions, market_model, trends
from tickerloom.operators.ranking import rank_by
from tickerloom.plans import inputs
from tickerloom.runtime import new_scratch_path
from tickerloom.sources.outputs import OutputTable
from tickerloom.sources.tables import read_table


def linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's linear price trend, goodness of fit and significance, ranked by slope."""
    trend_fits = trends.trend_summary(
        inputs.load_adjusted_closes(spark, data_dir)
    ).drop("deviation_pct", "average_gap_pct")
    return rank_by(trend_fits, "slope", "slope_rank", descending=True)


def trend_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's daily percentage deviation from its price trend."""
    return trends.with_trend(inputs.load_adjusted_closes(spark, data_dir)).drop(
        "price", "residual"
    )


def deviation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's historical trend deviation bands, ranked by latest deviation."""
    deviations = trends.trend_deviations(inputs.load_adjusted_closes(spark, data_dir))
    return rank_by(
        distributions.deviation_bands(deviations, "deviation_pct"),
        "dev_last",
        "deviation_rank",
    )


def deviation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of trend deviations for each instrument."""
    deviations = trends.trend_deviations(inputs.load_adjusted_closes(spark, data_dir))
    return distributions.histogram(deviations, "deviation_pct").drop(
        "series_mean", "latest_value"
    )


def moving_average_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank instruments by the distance of their latest price from its 200-bar moving average."""
    distances = trends.moving_average_distance(
        inputs.load_adjusted_closes(spark, data_dir)
    )
    return rank_by(distances, "distance_pct", "distance_rank")


def drawdown_screen(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = inputs.AS_OF,
    look_back: str = "5y",
) -> DataFrame:
    """Rank instruments by current drawdown from their peak in the look-back period, worst first."""
    prices = bars.filter_by_period(
        inputs.load_adjusted_closes(spark, data_dir), end=as_of, look_back=look_back
    )
    return rank_by(trends.current_drawdown(prices), "drawdown_pct", "drawdown_rank")


def benchmark_pairs(
    spark: SparkSession, data_dir: str, *, benchmark: str = inputs.BENCHMARK
) -> DataFrame:
    """Join each instrument's daily returns to the benchmark's returns on trade date."""
    return market_model.same_day_returns(
        inputs.load_adjusted_closes(spark, data_dir), benchmark
    )


def capm_by_symbol(
    spark: SparkSession, data_dir: str, *, benchmark: str = inputs.BENCHMARK
) -> DataFrame:
    """Estimate each instrument's CAPM beta and alpha on dates shared with the benchmark, and rank by beta."""
    prices = inputs.load_adjusted_closes(spark, data_dir)
    capm_fits = market_model.capm(
        market_model.shared_date_returns(prices, prices, benchmark)
    )
    return rank_by(capm_fits, "beta", "beta_rank", descending=True)


def _load_usd_prices(spark: SparkSession, data_dir: str, start: date) -> DataFrame:
    raw_bars = bars.filter_by_period(read_table(spark, data_dir, "bars"), start)
    return currency.convert_to_usd(raw_bars, read_table(spark, data_dir, "fx_rates"))


def dollar_rebased(
    spark: SparkSession, data_dir: str, *, start: date = inputs.LONG_RUN_START
) -> DataFrame:
    """Rebase each instrument's local price, USD price and exchange rate to 100."""
    return currency.rebase_dollar_prices(_load_usd_prices(spark, data_dir, start))


def dollar_trend_deviation(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = inputs.LONG_RUN_START,
    output_dir: str | None = None,
) -> DataFrame:
    """Return daily trend deviations of USD prices and exchange rates; write them and their histograms."""
    output_root = output_dir or new_scratch_path(spark, "dollar-trends")
    deviations_table = OutputTable(spark, f"{output_root}/deviations")
    deviations_table.replace(
        currency.dollar_trend_deviations(_load_usd_prices(spark, data_dir, start))
    )
    deviations = deviations_table.read()
    OutputTable(spark, f"{output_root}/histograms").replace(
        currency.deviation_histograms(deviations)
    )
    return deviations


def dollar_deviation_histograms(
    spark: SparkSession, data_dir: str, *, start: date = inputs.LONG_RUN_START
) -> DataFrame:
    """Compute histograms of trend deviations for USD prices and exchange rates."""
    return currency.deviation_histograms(
        currency.dollar_trend_deviations(_load_usd_prices(spark, data_dir, start))
    )
