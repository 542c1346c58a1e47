"""Conversion of prices to USD and analysis of the converted series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickerloom.functions.numeric import is_positive, snap_to_zero
from tickerloom.functions.returns import rebased
from tickerloom.functions.series import DAILY
from tickerloom.operators.bars import price_series
from tickerloom.operators.distributions import histograms
from tickerloom.operators.trends import with_trend


def convert_to_usd(
    raw_bars: DataFrame, fx_rates: DataFrame, field: str = "adj_close"
) -> DataFrame:
    """Return deduplicated prices with the same-day FX ``rate`` (local currency per USD) and ``price_usd``.

    Dates without a positive rate are dropped; rates are not forward-filled. Most bars may share one
    currency, but including the date in the join key avoids skew. Rates are joined before deduplication
    because Spark falls back to sort-based aggregation for string columns such as the currency.
    """
    rates = (
        fx_rates.filter(is_positive("rate"))
        .groupBy("currency", col("rate_date").alias("trade_date"))
        .agg(F.max("rate").alias("rate"))
    )
    prices = price_series(
        raw_bars.join(rates, ["currency", "trade_date"], "left"), field, keep=["rate"]
    )
    return prices.dropna(subset="rate").withColumn(
        "price_usd", col("price") / col("rate")
    )


def rebase_dollar_prices(usd_prices: DataFrame) -> DataFrame:
    """Add the local price, FX rate and USD price, each rebased to start at 100."""
    source_columns = {
        "price_rebased": "price",
        "rate_rebased": "rate",
        "usd_rebased": "price_usd",
    }
    return usd_prices.withColumns(
        {name: rebased(col(column)) for name, column in source_columns.items()}
    )


def dollar_trend_deviations(usd_prices: DataFrame) -> DataFrame:
    """Compute the percentage deviations of the USD price and FX rate from their respective linear trends."""
    trends = with_trend(
        with_trend(usd_prices, "price_usd", prefix="usd_"), "rate", prefix="rate_"
    )
    return trends.select(*DAILY.keys, "usd_deviation_pct", "rate_deviation_pct")


def deviation_histograms(deviations: DataFrame, bins: int = 70) -> DataFrame:
    """Compute histograms of both ``dollar_trend_deviations`` columns, as the metrics ``usd`` and ``rate``."""
    columns = {"usd": "usd_deviation_pct", "rate": "rate_deviation_pct"}
    denoised = deviations.withColumns(
        {column: snap_to_zero(col(column)) for column in columns.values()}
    )
    return histograms(
        denoised, {metric: (column, bins) for metric, column in columns.items()}
    )
