"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickerloom.runtime import scratch_scope
from tickerloom.sources.outputs import KeyedTable

BATCHES_PER_COMPACTION = 64


class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without a trigger interval (``every``), process the available data and stop."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply_and_tidy)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, blocking until done."""
        self.start(stream_df).awaitTermination()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Merge a micro-batch into the output tables. Batch numbers increase, but the last batch may be replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current result."""

    def _apply_and_tidy(self, batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch_df, batch_no)


def merge_batch(table: KeyedTable, rows: DataFrame, batch_no: int) -> None:
    """Upsert rows tagged with their batch number, periodically compacting the table to keep reads fast."""
    table.merge(rows.withColumn("batch_no", lit(batch_no).cast("bigint")))
    if (batch_no + 1) % BATCHES_PER_COMPACTION == 0:
        table.compact()
