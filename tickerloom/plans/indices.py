"""Index report queries: landing validation, restart planning, loading and downstream analytics."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from tickerloom.jobs.indices import IndexJob, source_changes
from tickerloom.operators import indicators, indices, issuers, panels, restarts
from tickerloom.plans import inputs
from tickerloom.runtime import new_scratch_path
from tickerloom.sources import compositions
from tickerloom.sources.ledger import Run
from tickerloom.sources.tables import read_table


def _read_index_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "index_files"), read_table(
        spark, data_dir, "index_list"
    )


def index_files_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each landed file with its index and flag the latest file per index."""
    return indices.describe_files(*_read_index_tables(spark, data_dir))


def index_skipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report lines skipped during parsing because they have too many fields."""
    return read_table(spark, data_dir, "index_files").select(
        "file_name", inline(compositions.skipped_lines())
    )


def index_files_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each recorded download's file exists, is non-empty and mentions its index code."""
    return indices.validate_downloads(
        read_table(spark, data_dir, "run_records"),
        read_table(spark, data_dir, "index_files"),
    )


def index_landing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected index is mentioned by at least one landed file."""
    return indices.landing_coverage(*_read_index_tables(spark, data_dir))


def index_output_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each expected index has a processed output."""
    outputs = indices.parse_output_listing(read_table(spark, data_dir, "stored_files"))
    return indices.output_coverage(read_table(spark, data_dir, "index_list"), outputs)


def index_download_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the indices that need to be downloaded again, with the reason."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("index_list", "run_records", "index_files")
    ]
    return restarts.pending_downloads(*tables)


def index_transform_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the landed reports that need processing: new, failed, changed or missing their output."""
    tagged = indices.tag_files(*_read_index_tables(spark, data_dir))
    outputs = indices.parse_output_listing(read_table(spark, data_dir, "stored_files"))
    return restarts.pending_reports(
        tagged, read_table(spark, data_dir, "run_records"), outputs
    ).drop("modified_at")


def index_load_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    environment: str = "dev",
    run_id: str = "run-1",
    output_dir: str | None = None,
) -> DataFrame:
    """Append each report's outcome and row count to the ledger and return this run's latest audit records."""
    job = IndexJob(spark, output_dir or new_scratch_path(spark, "indices"))
    job.audit(*_read_index_tables(spark, data_dir), Run(environment, run_id))
    return job.audit_trail().filter(col("run_id") == run_id)


def index_composition_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = datetime(2024, 6, 1, tzinfo=UTC),
    output_dir: str | None = None,
) -> DataFrame:
    """Load the reports that landed before ``since``, rerun on all reports and compare the two runs."""
    files, index_list = _read_index_tables(spark, data_dir)
    job = IndexJob(spark, output_dir or new_scratch_path(spark, "indices"))
    before = job.run(files.filter(col("modified_at") < since), index_list, Run())
    after = job.run(files, index_list, Run())
    return source_changes(index_list, before, after)


def index_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each constituent's membership intervals per index, for point-in-time analysis."""
    return indices.build_membership_history(*_read_index_tables(spark, data_dir))


def constituent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price history of each index's current constituents."""
    prices = inputs.load_adjusted_closes(spark, data_dir, keep=["volume"])
    return panels.join_members(
        prices, inputs.load_index_members(spark, data_dir)
    ).select(
        "index_code", "symbol", "trade_date", col("price").alias("adj_close"), "volume"
    )


def index_weighted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each index's hypothetical daily and cumulative returns using its current composition."""
    returns = indicators.with_return(inputs.load_adjusted_closes(spark, data_dir))
    return indices.weighted_returns(returns, inputs.load_index_members(spark, data_dir))


def index_filing_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the constituents with filings, per index and statement kind."""
    key_variants = issuers.key_spellings(read_table(spark, data_dir, "filing_lines"))
    return issuers.member_filing_coverage(
        inputs.load_index_members(spark, data_dir),
        key_variants,
        read_table(spark, data_dir, "issuers"),
    )
