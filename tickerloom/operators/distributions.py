"""Statistics for distribution charts: quantiles, histograms, sigma bands and z-scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    least,
    lit,
    median,
    percentile,
    percentile_approx,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tickerloom.functions.series import DAILY, SeriesSpec
from tickerloom.operators.columns import stack
from tickerloom.operators.joins import with_totals


def format_percent_suffix(fraction: float) -> str:
    """Format a fraction as a column name suffix: ``95`` for 0.95 and ``97_5`` for 0.975."""
    return f"{100 * fraction:g}".replace(".", "_")


def quantiles(value: Column | str, levels: Mapping[str, float]) -> list[Column]:
    """Build aggregates for exact, linearly interpolated quantiles. Use on groups no larger than one series."""
    percentiles = percentile(value, list(levels.values()))
    return [percentiles[index].alias(name) for index, name in enumerate(levels)]


def approx_quantiles(
    value: Column | str, levels: Mapping[str, float], rank_error: float = 1e-4
) -> list[Column]:
    """Build approximate quantile aggregates from one bounded-size, mergeable sketch. Suits any group size."""
    percentiles = percentile_approx(value, list(levels.values()), round(1 / rank_error))
    return [percentiles[index].alias(name) for index, name in enumerate(levels)]


def percent_below(column: str, threshold: Column) -> Column:
    """Build an aggregate for the percentage of rows whose value is strictly below ``threshold``."""
    return 100 * count_if(col(column) < threshold) / count("*")


def _bin_no(value: Column, low: Column, span: Column, bins: Column) -> Column:
    return least(
        bins, 1 + coalesce(floor(try_divide(bins * (value - low), span)), lit(0))
    ).cast("int")


def with_bins(
    df: DataFrame, column: str, bins: int = 50, series: SeriesSpec = DAILY
) -> DataFrame:
    """Add each row's ``bin_no`` and ``n_in_bin`` from its series' ``histogram``; both are null for null values."""
    value = col(column)
    low = F.min(value).over(series.whole)
    high = F.max(value).over(series.whole)
    binned = df.withColumn(
        "bin_no", when(value.isNotNull(), _bin_no(value, low, high - low, lit(bins)))
    )
    return binned.withColumn(
        "n_in_bin", when(value.isNotNull(), series.per("bin_no").length())
    )


def histogram(
    df: DataFrame, column: str, bins: int | Column = 50, series: SeriesSpec = DAILY
) -> DataFrame:
    """Compute an equal-width histogram between each series' minimum and maximum, omitting empty bins.

    Bins are numbered from 1, and a constant series has only bin 1. ``holds_latest`` flags the bin
    containing the most recent value, ``latest_value``. ``series_mean`` is the mean of the whole series.
    """
    value = col(column)
    low = col("_low")
    span = col("_high") - col("_low")
    n_bins = col("_bins")
    return (
        df.dropna(subset=column)
        .withColumns(
            {
                "_bins": lit(bins),
                "_low": F.min(value).over(series.whole),
                "_high": F.max(value).over(series.whole),
                "series_mean": avg(value).over(series.whole),
                "latest_value": series.last(value),
            }
        )
        .groupBy(*series.by, _bin_no(value, low, span, n_bins).alias("bin_no"))
        .agg(
            count("*").alias("n_values"),
            bool_or(value == col("latest_value")).alias("holds_latest"),
            *[
                F.max(name).alias(name)
                for name in ("_bins", "_low", "_high", "series_mean", "latest_value")
            ],
        )
        .select(
            *series.by,
            "bin_no",
            "n_values",
            (low + (col("bin_no") - 1) * span / n_bins).alias("bin_low"),
            (low + col("bin_no") * span / n_bins).alias("bin_high"),
            "holds_latest",
            "series_mean",
            "latest_value",
        )
    )


def histograms(
    df: DataFrame, metrics: Mapping[str, tuple[str, int]], series: SeriesSpec = DAILY
) -> DataFrame:
    """Compute several histograms in one pass. ``metrics`` maps a label to its column and number of bins."""
    long_df = stack(
        df,
        series.keys,
        {label: column for label, (column, _) in metrics.items()},
        "metric",
    )
    bins = coalesce(
        *[
            when(col("metric") == label, n_bins)
            for label, (_, n_bins) in metrics.items()
        ]
    )
    return histogram(long_df, "value", bins, series.per("metric"))


def deviation_bands(
    df: DataFrame,
    column: str,
    sigmas: Sequence[int] = (1, 2),
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Summarize each series' deviations: mean, median, sigma bands and the latest value's percentile rank."""
    mean = avg(column)
    stddev = stddev_samp(column)
    bands = [
        (mean + sign * sigma * stddev).alias(f"{side}{sigma}")
        for sigma in sigmas
        for side, sign in (("low", -1), ("high", 1))
    ]
    return (
        df.dropna(subset=column)
        .withColumn("_last", series.last(column))
        .groupBy(*series.by)
        .agg(
            mean.alias("dev_mean"),
            median(column).alias("dev_median"),
            stddev.alias("dev_std"),
            series.latest(column).alias("dev_last"),
            *bands,
            percent_below(column, col("_last")).alias("last_percentile"),
        )
    )


def describe(
    df: DataFrame, columns: Sequence[str], series: SeriesSpec = DAILY
) -> DataFrame:
    """Compute count, null count, mean, stddev, min, max and quartiles per series and column (``feature_name``)."""
    return (
        stack(df, series.by, {name: name for name in columns}, "feature_name")
        .groupBy(*series.by, "feature_name")
        .agg(
            count("value").alias("n_values"),
            count_if(isnull("value")).alias("n_missing"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            *quantiles("value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}),
            F.max("value").alias("max_value"),
        )
    )


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows per distinct value of a column, ignoring missing values."""
    return df.dropna(subset=column).groupBy(*by, column).agg(count("*").alias("n_rows"))


def standardize(
    df: DataFrame,
    score_columns: Mapping[str, str],
    by: Sequence[str] = (),
    **aggs: Column,
) -> DataFrame:
    """Add population z-scores and any extra group aggregates given in ``aggs``.

    ``score_columns`` maps each output name to its input column. A constant column has a z-score of 0.
    """
    moments = {
        name: struct(avg(column).alias("mean"), stddev_pop(column).alias("spread"))
        for name, column in score_columns.items()
    }
    return with_totals(df, by, **aggs, **moments).withColumns(
        {
            name: when(col(name)["spread"] == 0, 0.0).otherwise(
                try_divide(col(column) - col(name)["mean"], col(name)["spread"])
            )
            for name, column in score_columns.items()
        }
    )
