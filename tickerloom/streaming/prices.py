"""Streaming ingestion of price bars, handling duplicates, corrections and late-arriving data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from tickerloom.functions.series import MONTHLY
from tickerloom.jobs.prices import PriceStore
from tickerloom.operators.bars import monthly_bars
from tickerloom.runtime import materialize
from tickerloom.sources.outputs import KeyedTable, OutputTable
from tickerloom.streaming.base import StreamingJob, merge_batch

_MONTHS_SCHEMA = (
    "symbol string, month_start date, open_price double, high_price double, low_price double, "
    "close_price double, adj_close double, volume bigint, n_days bigint, batch_no bigint"
)


class PriceStream(StreamingJob):
    """Upsert incoming bars into the price store."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.store = PriceStore(spark, root)

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        self.store.merge(batch_df)

    def read(self) -> DataFrame:
        return self.store.read()


class MonthlyBarStream(PriceStream):
    """Incrementally maintain monthly bars.

    A correction can invalidate a month's high or low, so monthly bars cannot be updated from the
    micro-batch alone. Each affected symbol and month is re-aggregated from the price store.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        output = OutputTable(spark, f"{root}/monthly_bars", _MONTHS_SCHEMA)
        self.months = KeyedTable(output, MONTHLY.keys, newer_by=col("batch_no"))

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        self.store.merge(batch_df)
        affected_df = materialize(
            batch_df.select(
                "symbol", trunc("trade_date", "month").alias("month_start")
            ).distinct()
        )
        monthly_bars_df = monthly_bars(self.store.read_months(affected_df))
        # The left join emits a tombstone (null values) for any month with no valid bars left.
        merge_batch(
            self.months,
            affected_df.join(monthly_bars_df, MONTHLY.keys, "left"),
            batch_no,
        )

    def read(self) -> DataFrame:
        return self.months.read().dropna(subset="n_days").drop("batch_no")
