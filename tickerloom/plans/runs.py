"""Monitoring queries over the run records of all jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import run_state
from tickerloom.operators.run_state import ITEM_KEY
from tickerloom.sources.tables import read_table


def run_records_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state and record count for each item."""
    records = read_table(spark, data_dir, "run_records")
    states = run_state.item_states(run_state.latest_records(records)).join(
        run_state.record_counts(records), list(ITEM_KEY)
    )
    payload_cols = ["status", "failure_point", "run_id", "attempts", "processed_rows"]
    return states.select(
        *ITEM_KEY, "record_id", "written_at", "n_records", "is_readable", *payload_cols
    )


def run_records_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run records whose payload fails validation."""
    return run_state.find_invalid_records(read_table(spark, data_dir, "run_records"))


def run_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the duration, data volume and failures of each run."""
    return run_state.run_summaries(read_table(spark, data_dir, "run_records"))
