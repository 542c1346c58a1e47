"""Quarterly statement queries: archive extraction, consolidation, filer keys and per-ticker outputs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.filings import UNIT, FilingsJob, export_csv, line_totals
from tickerloom.operators import accounts, filers, issuers, restarts
from tickerloom.plans import inputs
from tickerloom.runtime import materialize, new_scratch_path
from tickerloom.sources import archives, csv_files
from tickerloom.sources.ledger import Run
from tickerloom.sources.statements import (
    KNOWN_COLUMNS,
    as_statement_lines,
    filing_years,
    read_statements,
)
from tickerloom.sources.tables import read_table


def _create_job(spark: SparkSession, output_dir: str | None) -> FilingsJob:
    return FilingsJob(spark, output_dir or new_scratch_path(spark, "filings"))


def _read_filing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "filing_lines")


def _match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return issuers.match_report(
        issuers.key_spellings(_read_filing_lines(spark, data_dir)),
        read_table(spark, data_dir, "issuers"),
    )


def archive_missing_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive members that have not been extracted yet."""
    contents = archives.list_contents(read_table(spark, data_dir, "filing_archives"))
    return restarts.missing_members(
        contents, read_table(spark, data_dir, "stored_files")
    )


def archive_extract_pending(
    spark: SparkSession, data_dir: str, *, as_of: date = inputs.AS_OF
) -> DataFrame:
    """Return the archives that must be re-extracted on restart, with the reason for each."""
    contents = archives.list_contents(read_table(spark, data_dir, "filing_archives"))
    stored_files = read_table(spark, data_dir, "stored_files")
    run_records = read_table(spark, data_dir, "run_records")
    return restarts.pending_archives(contents, stored_files, run_records, as_of)


def filings_consolidate(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = inputs.AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all years of each statement kind as one dataset and return the stored lines."""
    job, run = _create_job(spark, output_dir), Run()
    job.unpack(read_table(spark, data_dir, "filing_archives"), run, as_of)
    return job.consolidate(run, as_of).select(*UNIT, *KNOWN_COLUMNS)


def filings_skipped_files(
    spark: SparkSession, data_dir: str, *, as_of: date = inputs.AS_OF
) -> DataFrame:
    """Return the corrupt archives and malformed statement files skipped during consolidation."""
    job = _create_job(spark, None)
    job.unpack(read_table(spark, data_dir, "filing_archives"), Run(), as_of)
    return read_statements(job.unpacked(), filing_years(as_of)).skipped


def filings_refresh_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = inputs.AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the statement lines, refresh them from the archives and return totals per kind and year."""
    job = _create_job(spark, output_dir)
    job.statements.replace(as_statement_lines(_read_filing_lines(spark, data_dir)))
    job.unpack(read_table(spark, data_dir, "filing_archives"), Run(), as_of)
    outcomes = job.refresh(job.downloaded_lines(filing_years(as_of)), as_of)
    totals = line_totals(job.statements.read(), *UNIT)
    return totals.join(outcomes, UNIT).select(*UNIT, "outcome", "n_rows", "amount_sum")


def filings_split_by_ticker(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write and return statement lines per ticker and kind, matching on tax ID, then name, then code."""
    job = _create_job(spark, output_dir)
    lines = _read_filing_lines(spark, data_dir)
    job.split(lines, read_table(spark, data_dir, "issuers"), Run())
    source_columns = [name for name in KNOWN_COLUMNS if name in lines.columns]
    return job.tickers.read().select("ticker", "matched_by", *UNIT, *source_columns)


def filings_split_resume(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write only the missing ticker outputs and return the outcome for each ticker and kind."""
    stored_files = read_table(spark, data_dir, "stored_files")
    return _create_job(spark, output_dir).resume_split(
        _read_filing_lines(spark, data_dir),
        read_table(spark, data_dir, "issuers"),
        Run(),
        stored_files,
    )


def filings_csv_read_back(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = inputs.AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the statement lines as CSV and read them back, tagged with their dataset name."""
    lines = _read_filing_lines(spark, data_dir)
    export_dir = export_csv(
        lines, output_dir or new_scratch_path(spark, "statements-csv"), as_of
    )
    return csv_files.read_data_sets(spark, export_dir, lines.schema)


def filings_restatements(
    spark: SparkSession, data_dir: str, *, as_of: date = inputs.AS_OF
) -> DataFrame:
    """Compare stored statements with the archives and return restated, added or withdrawn amounts."""
    chunks = archives.unpack(read_table(spark, data_dir, "filing_archives"))
    return accounts.find_restatements(
        _read_filing_lines(spark, data_dir),
        read_statements(chunks, filing_years(as_of)).lines,
    )


def ticker_statement_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one parsed amount per ticker, statement, quarter and account, with its year-over-year change."""
    lines = _read_filing_lines(spark, data_dir)
    key_variants = issuers.key_spellings(lines)
    matches = issuers.best_matches(key_variants, read_table(spark, data_dir, "issuers"))
    return accounts.account_series(issuers.ticker_lines(lines, key_variants, matches))


def issuer_match_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report which join key matched for each ticker and kind, and write the sorted list of unmatched tickers."""
    report = materialize(_match_report(spark, data_dir))
    _create_job(spark, output_dir).unmatched.replace(issuers.unmatched_tickers(report))
    return issuers.with_unmatched_counts(report).select(
        "ticker",
        "kind",
        "matched_by",
        "status",
        "failure_point",
        "n_rows",
        "n_unmatched",
    )


def unmatched_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tickers that match no statement lines on any join key, per kind."""
    return issuers.unmatched_tickers(_match_report(spark, data_dir))


def filer_keys_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of normalized tax ID, name and code in the filings."""
    return filers.count_key_combinations(_read_filing_lines(spark, data_dir))


def filer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve filer identities across changes of tax ID, name and code."""
    return filers.resolve_filer_identities(_read_filing_lines(spark, data_dir))


def filing_amounts_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line's amount as a decimal and flag unparseable values."""
    return filers.with_amounts(
        _read_filing_lines(spark, data_dir).select(
            *UNIT, "cnpj_cia", "dt_refer", "ordem_exerc", "cd_conta", "vl_conta"
        )
    )


def approx_filer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of filers and accounts per kind and year as a quick completeness check."""
    return filers.estimate_distinct_counts(_read_filing_lines(spark, data_dir))
