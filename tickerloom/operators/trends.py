"""Linear price trends and screens based on deviation from a trend, moving average or peak."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, try_divide, when

from tickerloom.functions.numeric import percent_deviation, snap_to_zero
from tickerloom.functions.series import DAILY, UNIVERSE_MONTHLY, SeriesSpec
from tickerloom.functions.statistics import (
    LinearFit,
    regression_sums,
    student_t_p_value,
)
from tickerloom.operators.bars import latest_prices
from tickerloom.operators.joins import with_totals
from tickerloom.operators.regression import with_fitted_values
from tickerloom.runtime import materialize

MOVING_AVERAGE_ROWS = 200

# A linear fit on fewer points has no residual degrees of freedom.
MIN_TREND_ROWS = 3


def _moving_average(window_size: int) -> Column:
    """Average the last ``window_size`` prices in a group; null if there are fewer. Requires ``_rows_after``."""
    return when(
        count("*") >= window_size,
        avg(when(col("_rows_after") < window_size, col("price"))),
    )


def trend_summary(
    prices: DataFrame,
    series: SeriesSpec = DAILY,
    average_rows: int = MOVING_AVERAGE_ROWS,
) -> DataFrame:
    """Regress price on time and test the slope's significance for each series with at least three rows.

    ``deviation_pct`` and ``average_gap_pct`` are the last price's deviations from the trend line and
    the moving average. The p-value is 0 for a perfect fit and null for a constant price.
    """
    trend = LinearFit(col("_sums"))
    last_price = col("_last")
    is_perfect_fit = (col("std_err") == 0) & (col("slope") != 0)
    p_value = student_t_p_value("try_divide(slope, std_err)", "n_days - 2")
    return (
        prices.withColumns(
            {"_time": series.position(), "_rows_after": series.rows_after()}
        )
        .groupBy(*series.by)
        .agg(
            regression_sums("price", "_time").alias("_sums"),
            series.latest("price").alias("_last"),
            _moving_average(average_rows).alias("_average"),
        )
        .withColumns(
            {
                "n_days": trend.n,
                "slope": trend.slope,
                "intercept": trend.intercept,
                "r2": trend.r2,
                "std_err": trend.std_err,
            }
        )
        .filter(col("n_days") >= MIN_TREND_ROWS)
        .withColumns(
            {
                "p_value": when(is_perfect_fit, 0.0).otherwise(p_value),
                "deviation_pct": percent_deviation(last_price, trend.at(trend.n - 1)),
                "average_gap_pct": percent_deviation(last_price, col("_average")),
            }
        )
        .drop("_sums", "_last", "_average")
    )


def with_trend(
    df: DataFrame, column: str = "price", series: SeriesSpec = DAILY, prefix: str = ""
) -> DataFrame:
    """Fit a linear trend to ``column`` and add ``time_index``, ``fit``, ``residual`` and ``deviation_pct``.

    The trend is fitted to the whole series, so later rows affect earlier results. Rows with a null
    value keep their time index and get a fitted value. The three trend columns are null for series
    with fewer than two non-null values.
    """
    value, fit = col(column), col(f"{prefix}fit")
    fitted = with_fitted_values(
        df.withColumn("time_index", series.position()),
        "time_index",
        column,
        f"{prefix}fit",
        series,
    )
    return fitted.withColumns(
        {
            f"{prefix}residual": value - fit,
            f"{prefix}deviation_pct": percent_deviation(value, fit),
        }
    )


def trend_deviations(prices: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Return the non-null percent deviations from trend for series with at least three of them.

    Floating-point noise is snapped to zero.
    """
    return (
        with_trend(prices, series=series)
        .select(*series.keys, snap_to_zero(col("deviation_pct")).alias("deviation_pct"))
        .dropna(subset="deviation_pct")
        .withColumn("_length", series.length())
        .filter(col("_length") >= MIN_TREND_ROWS)
        .drop("_length")
    )


def daily_trend_gaps(prices: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Return ``time_index``, ``fit`` and ``deviation_pct`` per row for series with at least three rows.

    Floating-point noise in ``deviation_pct`` is snapped to zero.
    """
    return (
        with_trend(prices, series=series)
        .withColumn("_length", series.length())
        .filter(col("_length") >= MIN_TREND_ROWS)
        .select(
            *series.keys,
            "time_index",
            "fit",
            snap_to_zero(col("deviation_pct")).alias("deviation_pct"),
        )
    )


def trend_distance(
    aligned_prices: DataFrame, series: SeriesSpec = UNIVERSE_MONTHLY
) -> DataFrame:
    """Return each member's trend ``residual`` on its panel's last date.

    ``distance`` is that residual divided by the panel's maximum absolute residual on the same date.
    """
    latest = (
        with_trend(aligned_prices, series=series)
        .withColumn("_rows_after", series.rows_after())
        .filter((col("_rows_after") == 0) & isnotnull("residual"))
        .select(*series.keys, snap_to_zero(col("residual")).alias("residual"))
    )
    with_panel_max = with_totals(
        materialize(latest), series.panel, _largest=F.max(F.abs("residual"))
    )
    return with_panel_max.select(
        *series.keys, "residual", try_divide("residual", "_largest").alias("distance")
    )


def moving_average_distance(
    prices: DataFrame,
    window_size: int = MOVING_AVERAGE_ROWS,
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Compute each series' latest percent deviation from its moving average; null with too few rows."""
    return (
        prices.withColumn("_rows_after", series.rows_after())
        .groupBy(*series.by)
        .agg(
            F.max(series.order).alias("last_date"),
            series.latest("price").alias("last_price"),
            _moving_average(window_size).alias(f"ma{window_size}"),
        )
        .withColumn(
            "distance_pct",
            snap_to_zero(percent_deviation(col("last_price"), col(f"ma{window_size}"))),
        )
    )


def current_drawdown(prices: DataFrame) -> DataFrame:
    """Compute each symbol's percent drawdown from its peak price to its last price."""
    return latest_prices(prices).withColumn(
        "drawdown_pct", percent_deviation(col("last_price"), col("peak_price"))
    )
