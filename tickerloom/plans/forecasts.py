"""Evaluation and reporting queries for volatility forecasts from external forecasters."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import distributions, evaluation, features, forecasts
from tickerloom.operators.forecasts import BY_FORECASTER
from tickerloom.operators.joins import prefilter_by_join_key
from tickerloom.plans import inputs
from tickerloom.sources.tables import read_table

_DESK_SPLIT = ["forecaster", "split_name"]


def _load_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.get_latest_forecasts(read_table(spark, data_dir, "forecast_log"))


def _load_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast_symbols = (
        read_table(spark, data_dir, "forecast_log").select("symbol").distinct()
    )
    prices = prefilter_by_join_key(
        inputs.closes(spark, data_dir), forecast_symbols, "symbol"
    )
    return features.with_target(features.with_rolling_std(prices))


def _load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.with_outcomes(
        _load_forecasts(spark, data_dir), _load_targets(spark, data_dir)
    )


def forecast_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions per forecaster, split and class to detect forecasters that always predict one class."""
    return distributions.value_counts(
        _load_forecasts(spark, data_dir), "prediction", _DESK_SPLIT
    )


def forecast_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and accuracy per forecaster, instrument and split."""
    return evaluation.confusion_matrix(
        _load_outcomes(spark, data_dir), ["forecaster", "symbol", "split_name"]
    )


def forecast_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1, with averages and accuracy, per forecaster and split."""
    return evaluation.classification_report(
        evaluation.confusion_matrix(_load_outcomes(spark, data_dir), _DESK_SPLIT),
        _DESK_SPLIT,
    )


def forecast_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per forecaster and split."""
    return evaluation.roc_auc(_load_outcomes(spark, data_dir), _DESK_SPLIT)


def forecast_status(spark: SparkSession, data_dir: str, *, rows: int = 30) -> DataFrame:
    """Return the latest forecasts per forecaster and instrument, with a status of pending, hit or miss."""
    latest = forecasts.latest_predictions(
        _load_forecasts(spark, data_dir), rows, BY_FORECASTER
    )
    evaluated = forecasts.with_status(
        forecasts.with_outcomes(latest, _load_targets(spark, data_dir))
    )
    return evaluated.select(
        *BY_FORECASTER.keys, "prob_rise", "prob_fall", "expected", "observed", "status"
    )


def forecast_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each forecast as a sentence stating its predicted direction and target date."""
    formatted = forecasts.with_sentence(_load_outcomes(spark, data_dir))
    return formatted.select(
        "forecast_id", "symbol", "trade_date", "target_date", "prediction", "sentence"
    )


def forecast_calendar(
    spark: SparkSession, data_dir: str, *, as_of: date = inputs.AS_OF
) -> DataFrame:
    """Assign the last 21 forecasts per forecaster and instrument to the upcoming business days."""
    holidays = read_table(spark, data_dir, "market_holidays")
    schedule = forecasts.assign_business_days(
        _load_forecasts(spark, data_dir), holidays, as_of, series=BY_FORECASTER
    )
    return schedule.select(*BY_FORECASTER.keys, "day_no", "business_date", "prediction")
