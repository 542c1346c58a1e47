"""Bivariate statistics per series: linear regression, confidence ellipses and correlations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    atan2,
    col,
    explode,
    greatest,
    hypot,
    inline,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
)

from tickerloom.functions.series import DAILY, SeriesSpec
from tickerloom.functions.statistics import LinearFit, regression_sums

# Absolute correlations above these thresholds are classified as strong and moderate, respectively.
STRONG_CORRELATION = 0.5
MODERATE_CORRELATION = 0.3


def _explode_point_indices(points: int) -> Column:
    if points < 2:
        raise ValueError("An outline needs at least two points")
    return explode(sequence(lit(0), lit(points - 1)))


def pair_regression(
    df: DataFrame, x: str, y: str, series: SeriesSpec = DAILY
) -> DataFrame:
    """Return the linear fit of y on x, their correlation and the range of x, per series with at least two pairs."""
    fit = LinearFit(col("_sums"))
    return (
        df.dropna(subset=[x, y])
        .groupBy(*series.by)
        .agg(
            regression_sums(y, x).alias("_sums"),
            F.min(x).alias("x_min"),
            F.max(x).alias("x_max"),
        )
        .filter(fit.n >= 2)
        .select(
            *series.by,
            fit.n.alias("n_pairs"),
            fit.slope.alias("slope"),
            fit.intercept.alias("intercept"),
            fit.correlation.alias("correlation"),
            "x_min",
            "x_max",
        )
    )


def with_fitted_values(
    df: DataFrame, x: str, y: str, output_col: str, series: SeriesSpec = DAILY
) -> DataFrame:
    """Add fitted values from each series' regression of y on x, including for rows where y is null."""
    slope = regr_slope(y, x).over(series.whole)
    intercept = regr_intercept(y, x).over(series.whole)
    return df.withColumn(output_col, intercept + slope * col(x))


def sample_regression_lines(regressions: DataFrame, points: int = 200) -> DataFrame:
    """Generate evenly spaced points (``x``, ``y``) along each well-defined line from ``pair_regression``."""
    x_min, x_max = col("x_min"), col("x_max")
    return (
        regressions.filter(x_max > x_min)
        .withColumn("point_no", _explode_point_indices(points))
        .withColumn("x", x_min + col("point_no") * (x_max - x_min) / (points - 1))
        .withColumn("y", col("intercept") + col("slope") * col("x"))
    )


def confidence_ellipse(
    df: DataFrame,
    x: str,
    y: str,
    level: float = 0.95,
    points: int = 300,
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Return the closed outline (``x``, ``y``) of the normal confidence ellipse, per series with at least three pairs.

    The axes come from the 2x2 sample covariance matrix, whose eigenvalues have a closed form.
    """
    chi_square = -2 * math.log(1 - level)
    sums = col("_sums")
    var_x, var_y, covariance = (
        sums[name] / (sums["n"] - 1) for name in ("sxx", "syy", "sxy")
    )
    eigen_mean = (var_x + var_y) / 2
    eigen_offset = hypot((var_x - var_y) / 2, covariance)

    # The last point reuses the angle of the first so that the outline closes exactly.
    theta = 2 * math.pi * (col("point_no") % (points - 1)) / (points - 1)
    major_coord = col("semi_major") * F.cos(theta)
    minor_coord = col("semi_minor") * F.sin(theta)
    cos, sin = F.cos("angle"), F.sin("angle")
    return (
        df.groupBy(*series.by)
        .agg(regression_sums(y, x).alias("_sums"))
        .filter(sums["n"] >= 3)
        .withColumns(
            {
                "semi_major": sqrt(chi_square * (eigen_mean + eigen_offset)),
                "semi_minor": sqrt(
                    chi_square * greatest(eigen_mean - eigen_offset, lit(0.0))
                ),
                "angle": atan2(2 * covariance, var_x - var_y) / 2,
            }
        )
        .withColumn("point_no", _explode_point_indices(points))
        .select(
            *series.by,
            "point_no",
            "semi_major",
            "semi_minor",
            "angle",
            (sums["mean_x"] + major_coord * cos - minor_coord * sin).alias("x"),
            (sums["mean_y"] + major_coord * sin + minor_coord * cos).alias("y"),
        )
    )


def feature_correlation(
    df: DataFrame, features: Sequence[str], target: str, series: SeriesSpec = DAILY
) -> DataFrame:
    """Compute each feature's correlation with ``target``, with a strength label and a rank within its series.

    Nulls are excluded pairwise; drop incomplete rows first to use the same rows for every feature.
    Ranking uses the absolute correlation rounded to four decimals, and ties keep the order of ``features``.
    """
    correlation_structs = [
        struct(
            lit(name).alias("feature_name"),
            LinearFit(col(name)).correlation.alias("correlation"),
        )
        for name in features
    ]
    abs_correlation = F.abs("correlation")
    strength = (
        when(abs_correlation > STRONG_CORRELATION, "strong")
        .when(abs_correlation > MODERATE_CORRELATION, "moderate")
        .when(abs_correlation.isNotNull(), "weak")
    )
    feature_position = array_position(lit(list(features)), col("feature_name"))
    rank_window = Window.partitionBy(*series.by).orderBy(
        F.round(abs_correlation, 4).desc_nulls_last(), feature_position
    )
    return (
        df.groupBy(*series.by)
        .agg(*[regression_sums(target, name).alias(name) for name in features])
        .select(*series.by, inline(array(*correlation_structs)))
        .withColumns(
            {"strength": strength, "feature_rank": row_number().over(rank_window)}
        )
    )
