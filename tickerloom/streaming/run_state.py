"""Streaming ingestion of run records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from tickerloom.operators.run_state import ITEM_KEY, RECENCY_ORDER, item_states
from tickerloom.sources.outputs import KeyedTable, OutputTable
from tickerloom.sources.tables import SCHEMAS
from tickerloom.streaming.base import StreamingJob


class RunStateStream(StreamingJob):
    """Maintain the latest run record for each item."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        output = OutputTable(spark, f"{root}/latest_records", SCHEMAS["run_records"])
        self.latest = KeyedTable(output, ITEM_KEY, newer_by=struct(*RECENCY_ORDER))

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        self.latest.merge(batch_df)

    def read(self) -> DataFrame:
        return item_states(self.latest.read())
