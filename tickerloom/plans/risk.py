"""Return and risk queries for individual instruments and the overall market."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, trunc, year

from tickerloom.functions.returns import BARS_PER_MONTH, BARS_PER_QUARTER
from tickerloom.functions.series import MONTHLY
from tickerloom.jobs.prices import PriceStore
from tickerloom.operators import bars, distributions, indicators, regression, risk
from tickerloom.plans import inputs
from tickerloom.runtime import materialize, new_scratch_path
from tickerloom.sources.tables import read_table


@dataclass(frozen=True)
class RiskSettings:
    """Filters and metric parameters for the risk report. The defaults cover the full history of all symbols.

    ``symbols`` are matched case-insensitively, and ``in_universes`` restricts the report to universe members.
    A ``look_back`` period such as ``5y`` ends at ``as_of`` (exclusive).
    """

    symbols: Sequence[str] | None = None
    in_universes: bool = False
    look_back: str | None = None
    as_of: date = inputs.AS_OF
    price_field: str = "close_price"
    volatility_rows: int = BARS_PER_MONTH
    sharpe_rows: int = BARS_PER_QUARTER
    confidence: Sequence[float] = risk.CONFIDENCE


DEFAULTS = RiskSettings()

# Trailing year of dividend-adjusted prices for universe members.
RECENT = RiskSettings(
    in_universes=True,
    look_back="1y",
    price_field="adj_close",
    volatility_rows=42,
    sharpe_rows=30,
    confidence=(0.975,),
)


def _load_prices(
    spark: SparkSession, data_dir: str, settings: RiskSettings
) -> DataFrame:
    raw_bars = bars.filter_by_symbols(
        read_table(spark, data_dir, "bars"), settings.symbols
    )
    if settings.look_back:
        raw_bars = bars.filter_by_period(
            raw_bars, end=settings.as_of, look_back=settings.look_back
        )
    return _select_report_prices(spark, data_dir, raw_bars, settings)


def _select_report_prices(
    spark: SparkSession, data_dir: str, landed: DataFrame, settings: RiskSettings
) -> DataFrame:
    prices = bars.price_series(landed, settings.price_field)
    return bars.filter_by_symbols(
        prices,
        (
            read_table(spark, data_dir, "universe_members")
            if settings.in_universes
            else None
        ),
    )


def _compute_indicators(
    spark: SparkSession, data_dir: str, settings: RiskSettings
) -> DataFrame:
    prices = _load_prices(spark, data_dir, settings)
    return indicators.return_indicators(
        prices, settings.volatility_rows, settings.sharpe_rows
    )


def _settled(spark: SparkSession, data_dir: str, settings: RiskSettings) -> DataFrame:
    return risk.complete_indicators(
        _load_prices(spark, data_dir, settings),
        settings.volatility_rows,
        settings.sharpe_rows,
    )


def risk_summary(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Summarize return, growth, volatility, drawdown, Sharpe ratio, tail risk and moments per instrument."""
    summary = risk.risk_summary(
        _settled(spark, data_dir, settings), settings.confidence
    )
    return summary.drop("first_date", "last_date", "last_price")


def stored_risk_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: RiskSettings = DEFAULTS,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute ``risk_summary`` without a shuffle, from the price store in ``store_dir`` or a new store of all bars."""
    store = PriceStore(spark, store_dir or new_scratch_path(spark, "prices"))
    if store_dir is None:
        store.merge(read_table(spark, data_dir, "bars"))
    period_kwargs = (
        {"end": settings.as_of, "look_back": settings.look_back}
        if settings.look_back
        else {}
    )
    prices = _select_report_prices(
        spark, data_dir, store.scan(settings.symbols, **period_kwargs), settings
    )
    indicators_df = risk.complete_indicators(
        prices, settings.volatility_rows, settings.sharpe_rows
    )
    return risk.risk_summary(indicators_df, settings.confidence).drop(
        "first_date", "last_date", "last_price"
    )


def risk_report_settings(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = RECENT
) -> DataFrame:
    """Compare headline metrics under ``settings`` (``custom``) with a ten-year baseline of all closing prices."""

    def build_report(name: str, report_settings: RiskSettings) -> DataFrame:
        metrics = risk.headline(
            _settled(spark, data_dir, report_settings), report_settings.confidence[0]
        )
        return metrics.select(lit(name).alias("setting_name"), "*")

    return build_report(
        "standard", RiskSettings(look_back="10y", as_of=settings.as_of)
    ).union(build_report("custom", settings))


def risk_current_state(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Return each instrument's latest indicators and how they compare with its own history."""
    return risk.latest_indicators(_settled(spark, data_dir, settings))


def risk_report_display(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Format the risk report's headline metrics for display."""
    return risk.format_summary(risk.risk_summary(_settled(spark, data_dir, settings)))


def risk_report_card(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Format all fifteen risk report metrics for display, one row per instrument and metric."""
    indicators_df = _settled(spark, data_dir, settings)
    summary = risk.risk_summary(indicators_df, settings.confidence)
    return risk.format_report_card(
        summary, risk.latest_indicators(indicators_df), settings.confidence
    )


def risk_histograms(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Build histograms of daily return and rolling volatility per instrument."""
    metrics = {"return": ("ret", 60), "volatility": ("volatility", 50)}
    return distributions.histograms(_settled(spark, data_dir, settings), metrics).drop(
        "latest_value"
    )


def monthly_histograms(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Build histograms of month-end price and monthly return per instrument."""
    monthly = indicators.with_return(
        bars.month_end_prices(_load_prices(spark, data_dir, settings)), MONTHLY
    )
    metrics = {"price": ("price", 50), "return": ("ret", 50)}
    return distributions.histograms(monthly, metrics, MONTHLY).drop(
        "series_mean", "latest_value"
    )


def return_indicators(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Compute daily returns, rolling volatility, rolling Sharpe ratio and drawdown."""
    return _compute_indicators(spark, data_dir, settings).drop("price", "time_index")


def rolling_return_stats(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Compute the rolling maximum, mean, minimum and sum of daily returns over the volatility window."""
    returns = indicators.daily_returns(_load_prices(spark, data_dir, settings))
    return indicators.rolling_stats(returns, "ret", settings.volatility_rows).drop(
        "price", "ret"
    )


def peaks_troughs(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Find the local peaks and troughs of each price series."""
    return indicators.find_peaks_and_troughs(_load_prices(spark, data_dir, settings))


def volatility_levels(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Return the typical, stressed and latest rolling volatility per instrument."""
    return risk.volatility_levels(_compute_indicators(spark, data_dir, settings))


def return_volatility_line(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Regress daily return on rolling volatility and sample the fitted line over the observed range."""
    fits = regression.pair_regression(
        _settled(spark, data_dir, settings), "volatility", "ret"
    )
    return regression.sample_regression_lines(fits).select(
        "symbol",
        "point_no",
        "slope",
        "intercept",
        col("x").alias("grid_vol"),
        col("y").alias("fitted_return"),
    )


def confidence_ellipse(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Compute boundary points of the 95% confidence ellipse of volatility and return."""
    ellipse_points = regression.confidence_ellipse(
        _settled(spark, data_dir, settings), "volatility", "ret"
    )
    return ellipse_points.withColumnsRenamed({"x": "point_vol", "y": "point_return"})


def risk_return_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each instrument's daily return mean and standard deviation, with market averages and z-scores."""
    prices = inputs.load_adjusted_closes(spark, data_dir, positive=False)
    return distributions.standardize(
        materialize(
            risk.return_profile(indicators.with_return(prices, infinite_as_zero=True))
        ),
        {"z_mean": "ret_mean", "z_std": "ret_std"},
        market_mean=avg("ret_mean"),
        market_std=avg("ret_std"),
    )


def approx_tail_risk(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Compute approximate historical value at risk per year from the daily returns of all instruments."""
    quantiles = {"var99_pct": 0.01, "var95_pct": 0.05, "median_pct": 0.5}
    return (
        _compute_indicators(spark, data_dir, settings)
        .dropna(subset="ret")
        .groupBy(year("trade_date").alias("trade_year"))
        .agg(
            count("*").alias("n_returns"),
            *distributions.approx_quantiles(100 * col("ret"), quantiles),
        )
    )


def approx_volatility_levels(
    spark: SparkSession, data_dir: str, *, settings: RiskSettings = DEFAULTS
) -> DataFrame:
    """Compute approximate quantiles of rolling volatility per month across all instruments."""
    quantiles = {"vol_q25": 0.25, "vol_q50": 0.5, "vol_q75": 0.75, "vol_q90": 0.9}
    return (
        _compute_indicators(spark, data_dir, settings)
        .dropna(subset="volatility")
        .groupBy(trunc("trade_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_values"),
            *distributions.approx_quantiles("volatility", quantiles, rank_error=1e-3),
        )
    )
