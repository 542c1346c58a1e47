"""Streaming ingestion of index composition reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.jobs.indices import IndexJob
from tickerloom.operators.revisions import deduplicate_by_key
from tickerloom.runtime import materialize
from tickerloom.sources.ledger import Run
from tickerloom.sources.outputs import KeyedTable, OutputTable
from tickerloom.streaming.base import StreamingJob, merge_batch


class CompositionStream(StreamingJob):
    """Run the index job as reports arrive, producing the same outputs, reports and records as a batch run.

    Only the reports in the current micro-batch are checked. All received reports are retained so that
    the job can fall back to the previous report when one is overwritten by a corrupt download.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        index_list: DataFrame,
        run: Run | None = None,
    ):
        super().__init__(spark, root)
        self.job = IndexJob(spark, root)
        self.index_list = index_list
        self.run = run or Run()
        self.reports = KeyedTable(
            OutputTable(spark, f"{root}/arrived_reports"),
            ["file_name"],
            col("batch_no"),
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        # With the availableNow trigger, Spark processes only one micro-batch from a Python data source.
        query = self.start(stream_df, every="100 milliseconds")
        try:
            query.processAllAvailable()
        finally:
            query.stop()

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        new_reports_df = materialize(
            deduplicate_by_key(batch_df, ["file_name"], "modified_at")
        )
        merge_batch(self.reports, new_reports_df, batch_no)
        self.job.run(
            self.reports.read().drop("batch_no"),
            self.index_list,
            self.run,
            only=new_reports_df,
        )

    def read(self) -> DataFrame:
        return self.job.holdings()
