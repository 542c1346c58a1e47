"""Streaming aggregation of financial statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from tickerloom.functions.text import sum_amounts
from tickerloom.operators import issuers as matching
from tickerloom.operators.filers import with_amounts
from tickerloom.sources.outputs import KeyedTable, OutputTable
from tickerloom.streaming.base import StreamingJob

_MATCH_SCHEMA = (
    "ticker string, kind string, tier int, n_rows bigint, amount_sum decimal(38,2)"
)


class TickerTotalsStream(StreamingJob):
    """Maintain the line count and total amount per ticker and kind, using the highest-priority matching join key.

    Lines have no unique key, so replays are indistinguishable from genuine duplicates. They are therefore
    aggregated exactly once in Spark's state store, by kind and filer key. The running counts only
    increase, so the current match is chosen by key priority, then by highest line count.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, issuers: DataFrame):
        super().__init__(spark, root)
        self.issuers = issuers
        output = OutputTable(spark, f"{root}/ticker_totals", _MATCH_SCHEMA)
        self.matches = KeyedTable(
            output, ["ticker", "kind"], newer_by=struct(-col("tier"), "n_rows")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            matching.line_keys(with_amounts(stream_df))
            .groupBy("kind", "tier", "key")
            .agg(
                count("*").alias("n_rows"),
                sum_amounts(col("amount")).alias("amount_sum"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        # Every state store partition must be computed for the batch to commit, even if the join matches nothing.
        totals_df = batch_df.persist()
        try:
            totals_df.count()
            self.matches.merge(
                totals_df.join(
                    matching.issuer_keys(self.issuers), ["tier", "key"]
                ).drop("key")
            )
        finally:
            totals_df.unpersist()

    def read(self) -> DataFrame:
        return self.matches.read().select(
            "ticker", "kind", matching.matched_by(), "n_rows", "amount_sum"
        )
