"""Deduplication, evaluation and formatting of volatility forecasts."""

from __future__ import annotations

from datetime import date, timedelta
from itertools import count, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, element_at, lit, when

from tickerloom.functions.formatting import format_day_first
from tickerloom.functions.series import DAILY, SeriesSpec
from tickerloom.operators.ranking import last_rows
from tickerloom.operators.revisions import deduplicate_by_key

BY_FORECASTER = SeriesSpec(("forecaster", "symbol"))


def _direction(flag_column: str) -> Column:
    return when(col(flag_column) == 1, "rise").when(col(flag_column) == 0, "fall")


def with_prediction(df: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 if ``prob_rise`` is above 0.5, else 0."""
    prediction = (col("prob_rise") > 0.5).cast("int").alias("prediction")
    return df.select(
        *[name for name in df.columns if name != "prob_rise"], prediction, "prob_rise"
    )


def get_latest_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Return the latest forecast per forecaster, symbol and day, provided its probability is in [0, 1]."""
    latest = deduplicate_by_key(forecast_log, BY_FORECASTER.keys, "forecast_id")
    return with_prediction(latest.filter(col("prob_rise").between(0, 1)))


def with_outcomes(forecasts: DataFrame, targets: DataFrame) -> DataFrame:
    """Add the ``label`` and ``target_date`` of each forecast's bar, or nulls if no bar matches."""
    return forecasts.join(
        targets.select(*DAILY.keys, "label", "target_date"), DAILY.keys, "left"
    )


def latest_predictions(
    scored: DataFrame, n_rows: int, series: SeriesSpec = DAILY
) -> DataFrame:
    """Return the last ``n_rows`` rows with a non-null prediction in each series."""
    return last_rows(scored.dropna(subset="prediction"), n_rows, series)


def with_status(scored: DataFrame) -> DataFrame:
    """Add the ``expected`` and ``observed`` direction, and a ``status`` of pending, hit or miss."""
    label = col("label")
    return scored.withColumns(
        {
            "prob_fall": 1 - col("prob_rise"),
            "expected": _direction("prediction"),
            "observed": coalesce(_direction("label"), lit("unknown")),
            "status": when(label.isNull(), "pending")
            .when(label == col("prediction"), "hit")
            .otherwise("miss"),
        }
    )


def with_sentence(df: DataFrame, flag_column: str = "prediction") -> DataFrame:
    """Add a human-readable ``sentence`` describing a prediction or label and its ``target_date``."""
    sentence = concat(
        lit("By "),
        format_day_first("target_date"),
        lit(" volatility is expected to "),
        _direction(flag_column),
    )
    return df.withColumn("sentence", coalesce(sentence, lit("Not yet known")))


def next_business_days(
    holidays: DataFrame, start_date: date, n_days: int
) -> list[date]:
    """Return the next ``n_days`` weekdays from ``start_date`` (inclusive), excluding holidays.

    Only distinct dates are collected to the driver, so the collected size is bounded by the calendar.
    """
    upcoming_holidays = (
        holidays.filter(col("holiday_date") >= start_date)
        .select("holiday_date")
        .distinct()
    )
    holiday_dates = {row["holiday_date"] for row in upcoming_holidays.collect()}
    calendar = (start_date + timedelta(offset) for offset in count())
    return list(
        islice(
            (
                day
                for day in calendar
                if day.isoweekday() <= 5 and day not in holiday_dates
            ),
            n_days,
        )
    )


def assign_business_days(
    scored: DataFrame,
    holidays: DataFrame,
    as_of: date,
    n_days: int = 21,
    series: SeriesSpec = DAILY,
) -> DataFrame:
    """Map each series' latest predictions, oldest first (``day_no``), to the upcoming business days."""
    return (
        latest_predictions(scored, n_days, series)
        .withColumn("day_no", series.position() + 1)
        .withColumn(
            "business_date",
            element_at(lit(next_business_days(holidays, as_of, n_days)), col("day_no")),
        )
    )
