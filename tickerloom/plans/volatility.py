"""Target, feature and prediction queries for the volatility direction models.

Model queries write their predictions, quality report and any deployed decision trees under ``output_dir``.
``gap`` is the number of bars before the test period to exclude from training; 21 prevents look-ahead bias.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.series import DAILY
from tickerloom.jobs.volatility import (
    FIVE_FEATURES,
    ONE_FEATURE,
    FeatureSet,
    VolatilityStudy,
)
from tickerloom.operators import distributions, features, forecasts, regression
from tickerloom.plans import inputs
from tickerloom.runtime import new_scratch_path
from tickerloom.sources.tables import read_table


def _load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.closes(spark, data_dir, keep=["volume"])


def _compute_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_target(
        features.with_rolling_std(_load_prices(spark, data_dir))
    )


def _create_study(
    spark: SparkSession, model: FeatureSet, gap: int, output_dir: str | None
) -> VolatilityStudy:
    return VolatilityStudy(
        spark, output_dir or new_scratch_path(spark, "volatility"), model, gap
    )


def volatility_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current and 21-bar-ahead volatility with the direction label and target date."""
    return _compute_targets(spark, data_dir).select(
        *DAILY.keys, "sd", "sd_future", "sd_change", "label", "target_date"
    )


def volume_weighted_vol_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-feature model's input: the change in volatility, weighted by recent volume."""
    features_df = features.with_volume_weighted_change(
        features.with_rolling_std(_load_prices(spark, data_dir))
    )
    return features_df.select(*DAILY.keys, "sd", "volume_position", "feature")


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-feature model's inputs."""
    return FIVE_FEATURES.rows(_load_prices(spark, data_dir)).select(
        *DAILY.keys, *FIVE_FEATURES.names
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and null counts for the five features on labelled bars."""
    return distributions.describe(
        FIVE_FEATURES.rows(_load_prices(spark, data_dir)).dropna(subset="label"),
        FIVE_FEATURES.names,
    )


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each of the five features with future volatility, per instrument with labelled bars."""
    features_df = features.filter_labelled_series(
        features.with_five_features(_compute_targets(spark, data_dir))
    )
    return regression.feature_correlation(features_df, FIVE_FEATURES.names, "sd_future")


def feature_trend_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of future volatility on the volume-weighted feature for each instrument."""
    features_df = features.with_volume_weighted_change(
        _compute_targets(spark, data_dir)
    )
    return regression.pair_regression(features_df, "feature", "sd_future").drop(
        "x_min", "x_max"
    )


def temporal_split(spark: SparkSession, data_dir: str, *, gap: int = 0) -> DataFrame:
    """Split labelled bars by date into train and test halves, flagging training labels that leak test data."""
    split_df = features.temporal_split(
        _compute_targets(spark, data_dir).dropna(subset="label"), gap=gap
    )
    return split_df.select(*DAILY.keys, "label", "split_name", "looks_into_test")


def volatility_tree_one_feature(
    spark: SparkSession, data_dir: str, *, gap: int = 0, output_dir: str | None = None
) -> DataFrame:
    """Train a decision tree per instrument on the volume-weighted feature and score the train and test splits."""
    return _create_study(spark, ONE_FEATURE, gap, output_dir).backtest(
        _load_prices(spark, data_dir)
    )


def volatility_tree_five_features(
    spark: SparkSession, data_dir: str, *, gap: int = 0, output_dir: str | None = None
) -> DataFrame:
    """Train a decision tree per instrument on the five features and score the train and test splits."""
    return (
        _create_study(spark, FIVE_FEATURES, gap, output_dir)
        .backtest(_load_prices(spark, data_dir))
        .drop(*FIVE_FEATURES.names)
    )


def volatility_model_quality(
    spark: SparkSession, data_dir: str, *, gap: int = 0, output_dir: str | None = None
) -> DataFrame:
    """Report the five-feature tree's predicted classes, confusion matrix, accuracy and AUC per instrument and split."""
    study = _create_study(spark, FIVE_FEATURES, gap, output_dir)
    study.backtest(_load_prices(spark, data_dir))
    return study.quality.read().drop("classes")


def volatility_tree_pooled(
    spark: SparkSession, data_dir: str, *, gap: int = 0, output_dir: str | None = None
) -> DataFrame:
    """Backtest one pooled five-feature tree, so instruments with short histories also get predictions."""
    study = _create_study(spark, FIVE_FEATURES, gap, output_dir)
    return study.backtest_pooled(_load_prices(spark, data_dir)).drop(
        *FIVE_FEATURES.names
    )


def volatility_saved_model_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2023, 12, 31),
    gap: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Train, save and reload a market-wide decision tree, then score its training rows and all later bars."""
    study = _create_study(spark, FIVE_FEATURES, gap, output_dir)
    prices = _load_prices(spark, data_dir)
    return study.apply_market_model(
        prices, beside=study.train_market_model(prices, cutoff)
    ).drop(*FIVE_FEATURES.names)


def volatility_walk_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    gap: int = features.HORIZON,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each year with a one-feature tree trained on prior years, avoiding look-ahead bias."""
    predictions = _create_study(spark, ONE_FEATURE, gap, output_dir).walk_forward(
        _load_prices(spark, data_dir)
    )
    return predictions.select(
        *DAILY.keys, "feature", "label", "n_train", "prediction", "prob_rise"
    )


def volatility_out_of_time(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2023, 12, 31),
    gap: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the one-feature model on data before ``cutoff`` and score all later bars."""
    predictions = _create_study(spark, ONE_FEATURE, gap, output_dir).deploy(
        _load_prices(spark, data_dir), cutoff
    )
    return predictions.select(
        *DAILY.keys, "feature", "label", "prediction", "prob_rise"
    )


def volatility_five_feature_deploy(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = date(2023, 1, 16),
    as_of: date = inputs.AS_OF,
    gap: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Train the five-feature model on data before ``cutoff``; map its last 21 predictions to upcoming business days."""
    predictions = _create_study(spark, FIVE_FEATURES, gap, output_dir).deploy(
        _load_prices(spark, data_dir), cutoff
    )
    forecast_df = forecasts.assign_business_days(
        predictions, read_table(spark, data_dir, "market_holidays"), as_of
    )
    return forecast_df.select(
        *DAILY.keys,
        "day_no",
        "business_date",
        "target_date",
        "sd",
        "prediction",
        "prob_rise",
    )
