"""Target, features and train/test split for the volatility direction models.

``sd`` is the unscaled standard deviation of the last 21 returns. Features use only the current
and earlier bars; only the target looks ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, try_divide, when

from tickerloom.functions.dates import add_weekdays
from tickerloom.functions.returns import BARS_PER_MONTH, rolling_stddev
from tickerloom.functions.series import DAILY, SeriesSpec
from tickerloom.operators.columns import require_columns
from tickerloom.operators.indicators import daily_returns

HORIZON = BARS_PER_MONTH
FIVE_FEATURES = ("f1", "f2", "f3", "f4", "f5")

# Window sizes, in bars, for the rolling min-max range and for short-term spikes.
RANGE_ROWS = 8
BURST_ROWS = 5

# Thresholds for a low and a high position within the rolling range.
LOW_POSITION = 0.1
HIGH_POSITION = 0.8


def with_rolling_std(
    prices: DataFrame, rows: int = BARS_PER_MONTH, series: SeriesSpec = DAILY
) -> DataFrame:
    """Add the simple return ``ret`` and its rolling standard deviation ``sd``."""
    require_columns(prices, *series.keys, "price")
    return daily_returns(prices, series).withColumn(
        "sd", rolling_stddev(col("ret"), rows, series)
    )


def with_target(
    frame: DataFrame, horizon: int = HORIZON, series: SeriesSpec = DAILY
) -> DataFrame:
    """Add ``sd_future``, ``sd_change``, the ``label`` (1 for a rise) and the ``target_date``.

    The label is null if either standard deviation is null. For the k-th row whose target is past
    the end of the series, ``target_date`` is the k-th weekday after the last date.
    """
    change = series.ahead("sd", horizon) - col("sd")
    days_past_end = least(horizon - series.rows_after(), series.position() + 1)
    extrapolated_date = add_weekdays(series.last(series.order), days_past_end)
    return frame.withColumns(
        {
            "sd_future": series.ahead("sd", horizon),
            "sd_change": change,
            "label": (change > 0).cast("int"),
            "target_date": coalesce(
                series.ahead(series.order, horizon), extrapolated_date
            ),
        }
    )


def filter_labelled_series(frame: DataFrame, series: SeriesSpec = DAILY) -> DataFrame:
    """Keep all rows of each series that has at least one non-null label."""
    return (
        frame.withColumn("_labels", count("label").over(series.whole))
        .filter(col("_labels") > 0)
        .drop("_labels")
    )


def _range_position(
    column: str, series: SeriesSpec, rows: int, floor_rows: int | None = None
) -> Column:
    """Min-max scale a column over a rolling window. ``floor_rows`` sets the lookback of the denominator's minimum."""
    low = series.rolling(F.min, column, rows)
    high = series.rolling(F.max, column, rows)
    floor = low if floor_rows is None else series.rolling(F.min, column, floor_rows)
    return try_divide(col(column) - low, high - floor)


def with_volume_weighted_change(
    frame: DataFrame,
    series: SeriesSpec = DAILY,
    range_rows: int = RANGE_ROWS,
    burst_rows: int = BURST_ROWS,
) -> DataFrame:
    """Add ``volume_position`` and ``feature``: the change in ``sd``, amplified after high volume."""
    require_columns(frame, "sd", "volume")
    sd = col("sd")
    return (
        frame.withColumn(
            "volume_position", _range_position("volume", series, range_rows)
        )
        .withColumn("_weight", try_divide(lit(1), 1 - col("volume_position") * sd))
        .withColumn(
            "feature", series.change(sd) * series.rolling(F.max, "_weight", burst_rows)
        )
        .drop("_weight")
    )


def with_five_features(
    frame: DataFrame,
    series: SeriesSpec = DAILY,
    range_rows: int = RANGE_ROWS,
    volume_floor_rows: int = RANGE_ROWS + 1,
    burst_rows: int = BURST_ROWS,
    level_rows: int = BARS_PER_MONTH,
) -> DataFrame:
    """Add the inputs of the five-feature model. Where undefined, f1 and f2 are 0 and the rest null.

    - ``f1``: 1 if ``sd`` is at the bottom of its rolling range.
    - ``f2``: 1 if volume is at the bottom of its rolling range, 2 if at the top.
    - ``f3``: the change in ``sd`` relative to its rolling minimum and maximum change.
    - ``f4``: ``sd`` divided by the rolling sum of its trailing totals.
    - ``f5``: the lagged second difference of the rolling sum of ``sd``, damped by current ``sd`` acceleration and recent volume.
    """
    require_columns(frame, "sd", "volume")
    sd = col("sd")
    change = col("_change")
    volume_position = col("_volume_position")
    temp_columns = {
        "_sd_position": _range_position("sd", series, range_rows),
        "_volume_position": _range_position(
            "volume", series, range_rows, volume_floor_rows
        ),
        "_change": series.change(sd),
        "_earlier_level": series.rolling(F.sum, sd, level_rows) - sd,
        "_burst": series.rolling(F.sum, sd, burst_rows),
        "_damping": 1
        - series.second_change(sd) * series.rolling(F.max, "volume", burst_rows),
    }
    min_change = series.rolling(F.min, change, range_rows)
    max_change = series.rolling(F.max, change, range_rows)
    features = {
        "f1": when(col("_sd_position") <= LOW_POSITION, 1).otherwise(0),
        "f2": when(volume_position <= LOW_POSITION, 1)
        .when(volume_position >= HIGH_POSITION, 2)
        .otherwise(0),
        "f3": (change - min_change) + (change - max_change),
        "f4": try_divide(
            sd, F.abs(series.rolling(F.sum, "_earlier_level", level_rows))
        ),
        "f5": try_divide(
            series.second_change(col("_burst"), rows_ago=1), col("_damping")
        ),
    }
    return frame.withColumns(temp_columns).withColumns(features).drop(*temp_columns)


def temporal_split(
    labelled: DataFrame,
    train_fraction: float = 0.5,
    series: SeriesSpec = DAILY,
    gap: int = 0,
) -> DataFrame:
    """Add ``split_name``: ``train`` for the first ``train_fraction`` of each series (rounded down), else ``test``.

    ``looks_into_test`` flags label leakage: training rows whose ``target_date`` is in the test period.
    The last ``gap`` training rows are dropped, so a gap equal to the horizon removes that leakage.
    """
    rows_until_test = F.floor(series.length() * train_fraction) - series.position()
    is_train = col("_rows_to_test") > 0
    first_test_date = F.min(when(~is_train, col(series.order))).over(series.whole)
    return (
        labelled.withColumn("_rows_to_test", rows_until_test)
        .withColumn("split_name", when(is_train, "train").otherwise("test"))
        .withColumn(
            "looks_into_test",
            coalesce(is_train & (col("target_date") >= first_test_date), lit(False)),
        )
        .filter(~col("_rows_to_test").between(1, gap))
        .drop("_rows_to_test")
    )
