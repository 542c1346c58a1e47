"""Queries over instrument universes and their daily price panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.series import UNIVERSE_DAILY
from tickerloom.operators import (
    bars,
    correlation,
    distributions,
    indicators,
    market_model,
    panels,
    trends,
    universes,
)
from tickerloom.operators.panels import Panel
from tickerloom.operators.ranking import rank_within
from tickerloom.plans import inputs
from tickerloom.runtime import new_scratch_path, estimate_task_count
from tickerloom.sources.outputs import OutputTable
from tickerloom.sources.tables import read_table


def _build_dense_panel(spark: SparkSession, data_dir: str) -> Panel:
    raw_bars = read_table(spark, data_dir, "bars")
    num_tasks = estimate_task_count(spark, raw_bars.count())
    prices = bars.complete_bar_prices(raw_bars, tasks=num_tasks)
    return Panel.of(
        prices, inputs.universe_members(spark, data_dir), tasks=num_tasks
    ).within_gap_limit()


def _build_complete_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_dense_panel(spark, data_dir).on_shared_dates().rows()


def universe_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalogue of all universes, with symbol name variants and market type conflict flags."""
    return universes.catalog(read_table(spark, data_dir, "universe_members"))


def universe_latest_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each universe member's latest price, labelled with its name, market type and country."""
    latest_prices = bars.latest_prices(inputs.closes(spark, data_dir)).drop(
        "peak_price"
    )
    return universes.label_members(
        read_table(spark, data_dir, "universe_members"), latest_prices
    )


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each member's missing dates against its universe's calendar and flag the coverage checks it passes."""
    members = inputs.universe_members(spark, data_dir)
    return Panel.of(
        inputs.load_adjusted_closes(spark, data_dir, positive=False), members
    ).coverage(members)


def panel_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members and dates in each universe's complete (gap-free) panel."""
    return _build_dense_panel(spark, data_dir).on_shared_dates().extent()


def panel_align_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align members to their universe's calendar, forward-fill missing prices and compute returns."""
    prices = inputs.load_adjusted_closes(spark, data_dir, positive=False)
    aligned_prices = Panel.of(prices, inputs.universe_members(spark, data_dir)).rows()
    filled_prices = panels.forward_fill(aligned_prices, name="filled_price")
    return indicators.with_return(
        filled_prices, UNIVERSE_DAILY, "filled_price", infinite_as_zero=True
    )


def panel_complete_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prices and daily returns of each universe's complete panel."""
    returns = indicators.with_return(
        _build_complete_panel(spark, data_dir), UNIVERSE_DAILY
    )
    return returns.select(
        *UNIVERSE_DAILY.keys,
        UNIVERSE_DAILY.position().alias("time_index"),
        "price",
        "ret",
    )


def group_trend_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit price trends on each universe's complete panel and rank members by slope and by trend deviation."""
    trend_fits = trends.trend_summary(
        _build_complete_panel(spark, data_dir), UNIVERSE_DAILY
    )
    ranked_by_slope = rank_within(
        trend_fits, "universe", "slope", "slope_rank", descending=True
    )
    ranked = rank_within(ranked_by_slope, "universe", "deviation_pct", "deviation_rank")
    return ranked.withColumnRenamed("average_gap_pct", "ma200_pct")


def group_moving_average_screen(
    spark: SparkSession, data_dir: str, *, rows: int = trends.MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Rank the members of each universe's complete panel by distance from their moving average."""
    distances = trends.moving_average_distance(
        _build_complete_panel(spark, data_dir), rows, UNIVERSE_DAILY
    )
    return rank_within(distances, "universe", "distance_pct", "distance_rank")


def group_trend_deviation(
    spark: SparkSession, data_dir: str, *, bins: int = 50, output_dir: str | None = None
) -> DataFrame:
    """Return each member's daily trend deviation and its bin on the complete panel; write the histograms."""
    deviations = trends.daily_trend_gaps(
        _build_complete_panel(spark, data_dir), UNIVERSE_DAILY
    )
    histograms_table = OutputTable(
        spark, f"{output_dir or new_scratch_path(spark, 'deviations')}/histograms"
    )
    histograms_table.replace(
        distributions.histogram(deviations, "deviation_pct", bins, UNIVERSE_DAILY)
    )
    return distributions.with_bins(deviations, "deviation_pct", bins, UNIVERSE_DAILY)


def group_deviation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each member's latest trend deviation with its historical bands on the complete panel."""
    deviations = trends.trend_deviations(
        _build_complete_panel(spark, data_dir), UNIVERSE_DAILY
    )
    return distributions.deviation_bands(
        deviations, "deviation_pct", series=UNIVERSE_DAILY
    )


def group_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each member's daily prices and returns on its universe's complete panel."""
    returns = indicators.with_return(
        _build_complete_panel(spark, data_dir), UNIVERSE_DAILY
    )
    return distributions.histograms(
        returns, {"price": ("price", 50), "return": ("ret", 50)}, UNIVERSE_DAILY
    )


def _fit_group_capm(spark: SparkSession, data_dir: str, benchmark: str) -> DataFrame:
    panel = _build_dense_panel(spark, data_dir).holding(benchmark).on_shared_dates()
    paired_returns = market_model.shared_date_returns(
        panel.rows(), panel.history(benchmark), benchmark, UNIVERSE_DAILY
    )
    capm_fits = market_model.capm(paired_returns, UNIVERSE_DAILY)
    return rank_within(
        capm_fits.drop("std_err"), "universe", "beta", "beta_rank", descending=True
    )


def group_capm(
    spark: SparkSession,
    data_dir: str,
    *,
    benchmark: str = inputs.BENCHMARK,
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate CAPM beta and alpha for members of universes containing the benchmark; write a display table."""
    capm_fits = _fit_group_capm(spark, data_dir, benchmark)
    OutputTable(
        spark, f"{output_dir or new_scratch_path(spark, 'capm')}/display"
    ).replace(market_model.format_capm(capm_fits))
    return capm_fits


def group_capm_display(
    spark: SparkSession, data_dir: str, *, benchmark: str = inputs.BENCHMARK
) -> DataFrame:
    """Format each universe's CAPM results for display."""
    return market_model.format_capm(_fit_group_capm(spark, data_dir, benchmark))


def universe_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of daily returns on each universe's complete panel."""
    return correlation.correlation_matrix(
        indicators.with_return(_build_complete_panel(spark, data_dir), UNIVERSE_DAILY)
    )
