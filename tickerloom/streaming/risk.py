"""Streaming job that tracks each symbol's latest return, volatility and drawdown from price bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    col,
    count,
    date_add,
    dayofmonth,
    lit,
    max_by,
    posexplode,
    size,
    stddev_samp,
    trunc,
    when,
    year,
)

from tickerloom.functions.numeric import is_positive
from tickerloom.functions.returns import BARS_PER_MONTH, annualized
from tickerloom.functions.series import DAILY, MONTHLY
from tickerloom.operators.indicators import with_return
from tickerloom.runtime import materialize
from tickerloom.sources.outputs import KeyedTable, OutputTable
from tickerloom.streaming.base import StreamingJob, merge_batch

_DAYS_OF_MONTH = range(1, 32)

_MONTHS_SCHEMA = (
    "symbol string, month_start date, n_days bigint, peak_price double, closes array<double>, batch_no bigint, "
    "trade_year int"
)
_METRICS_SCHEMA = (
    "symbol string, n_days bigint, last_date date, last_price double, peak_price double, "
    "drawdown_pct double, return_pct double, volatility_pct double, batch_no bigint"
)


class RiskMonitor(StreamingJob):
    """Maintain risk metrics from per-symbol monthly summaries, so that micro-batches never scan the bar history.

    For each symbol and month, Spark's state store holds each day's close from the highest ``load_id``. A
    micro-batch updates only the affected months and upserts their summaries: day count, peak and closes.
    Day counts and peaks are re-aggregated per symbol, so a correction to any date can lower its peak.
    Closes are read back only for the month or two covering the last 21 returns.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        summary_table = OutputTable(
            spark, f"{root}/month_summaries", _MONTHS_SCHEMA, ["trade_year"]
        )
        self.months = KeyedTable(summary_table, MONTHLY.keys, newer_by=col("batch_no"))
        self.figures = KeyedTable(
            OutputTable(spark, f"{root}/figures", _METRICS_SCHEMA),
            ["symbol"],
            col("batch_no"),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        daily_df = stream_df.select(
            "symbol",
            trunc("trade_date", "month").alias("month_start"),
            dayofmonth("trade_date").alias("day"),
            when(is_positive("close_price"), col("close_price")).alias("price"),
            "load_id",
        )
        closes = [
            max_by("price", when(col("day") == day, col("load_id")))
            for day in _DAYS_OF_MONTH
        ]
        return daily_df.groupBy(*MONTHLY.keys).agg(array(*closes).alias("closes"))

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        summary_cols = {
            "n_days": size(array_compact("closes")).cast("bigint"),
            "peak_price": array_max("closes"),
            "trade_year": year("month_start"),
        }
        updated_months_df = materialize(batch_df.withColumns(summary_cols))
        merge_batch(self.months, updated_months_df, batch_no)
        symbols_df = updated_months_df.select("symbol").distinct()
        # The left join emits a tombstone (null metrics) for any symbol with no valid bars left.
        merge_batch(
            self.figures,
            symbols_df.join(
                _compute_risk_metrics(self.recent_closes(symbols_df)), "symbol", "left"
            ),
            batch_no,
        )

    def read(self) -> DataFrame:
        return self.figures.read().dropna(subset="n_days").drop("batch_no")

    def recent_closes(self, symbols_df: DataFrame) -> DataFrame:
        """Return ``closes`` for the months covering each symbol's last 21 returns, with its total days and peak."""
        total_days = F.sum("n_days").over(MONTHLY.whole)
        observation = Observation()
        summaries_df = self.months.read(symbols_df).filter(col("n_days") > 0)
        recent_df = summaries_df.select(
            *MONTHLY.keys,
            total_days.alias("n_days"),
            F.max("peak_price").over(MONTHLY.whole).alias("peak_price"),
            (total_days - F.sum("n_days").over(MONTHLY.so_far)).alias("later_days"),
        ).filter(col("later_days") <= BARS_PER_MONTH)
        recent_df = materialize(
            recent_df.observe(observation, F.min("month_start").alias("first"))
        )
        first_month = lit(observation.get["first"]).cast("date")
        date_filter = (col("trade_year") >= year(first_month)) & (
            col("month_start") >= first_month
        )
        closes_df = (
            self.months.read(recent_df.select(*MONTHLY.keys))
            .filter(date_filter)
            .select(*MONTHLY.keys, "closes")
        )
        return recent_df.join(closes_df, MONTHLY.keys)


def _compute_risk_metrics(monthly_df: DataFrame) -> DataFrame:
    def to_percent(value: Column, name: str) -> Column:
        return (100 * value).alias(f"{name}_pct")

    daily_df = monthly_df.select(
        "*", posexplode("closes").alias("day", "price")
    ).dropna(subset="price")
    recent_return = when(col("rows_after") < BARS_PER_MONTH, col("ret"))
    volatility = when(
        count(recent_return) == BARS_PER_MONTH, annualized(stddev_samp(recent_return))
    )
    return (
        with_return(daily_df.withColumn("trade_date", date_add("month_start", "day")))
        .withColumn("rows_after", DAILY.rows_after())
        .groupBy("symbol", "n_days", "peak_price")
        .agg(
            F.max("trade_date").alias("last_date"),
            DAILY.latest("price").alias("last_price"),
            to_percent(DAILY.latest("price") / col("peak_price") - 1, "drawdown"),
            to_percent(DAILY.latest("ret"), "return"),
            to_percent(volatility, "volatility"),
        )
    )
