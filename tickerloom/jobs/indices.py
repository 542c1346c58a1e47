"""Index job that transforms landed composition reports into one clean, up-to-date CSV output per index."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    octet_length,
    timestamp_seconds,
    unix_micros,
    when,
)

from tickerloom.functions.payloads import text_field, integer_field
from tickerloom.functions.series import INDEX_DAILY
from tickerloom.operators import indices
from tickerloom.operators.attribution import risk_attribution
from tickerloom.operators.restarts import index_output_name, pending_reports
from tickerloom.runtime import materialize
from tickerloom.sources import compositions
from tickerloom.sources.landed import with_content
from tickerloom.sources.ledger import Ledger, Run
from tickerloom.sources.outputs import OutputTable

log = logging.getLogger(__name__)

COMPOSITION_SCHEMA = (
    "index_code string, file_name string, modified_at timestamp, code string, asset_name string, "
    "share_type string, quantity bigint, weight_pct decimal(9,3)"
)

_SKIPPED_SCHEMA = "file_name string, line_no int, line string"
_STEP = ("processed", "transform_1")
_SOURCE_COLUMNS = ["index_code", "file_name", "modified_at"]

# The job records exact modification times, so even a report overwritten immediately is detected as changed.
_HALF_A_MICROSECOND = 5e-7


class IndexJob:
    """Runs the index job's steps and manages their outputs under one root folder.

    Reports are passed either as a table with file contents or as a file listing that is read selectively.
    The ``indices/index_code=CODE`` partition contains only that index's current holdings.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.output = OutputTable(
            spark, f"{root}/indices", COMPOSITION_SCHEMA, ["index_code"], "csv"
        )
        self.skipped_lines = OutputTable(
            spark, f"{root}/reports/skipped_index_lines", _SKIPPED_SCHEMA
        )
        self.coverage = OutputTable(spark, f"{root}/reports/index_coverage")
        self.ledger = Ledger(spark, f"{root}/ledger", job="indices", source="exchange")

    def run(
        self,
        files: DataFrame,
        index_list: DataFrame,
        run: Run,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Update each index from its latest report with at least one holding, and return ``sources``.

        Skips reports the ledger marks as processed and, if ``only`` is given, those whose ``file_name``
        is not in it. An index whose source is unchanged is not rewritten. Ledger records are written
        after the outputs, so an interrupted run loses no data.
        """
        self.output.settle()
        self.skipped_lines.settle()
        tagged_files = indices.tag_files(
            files.select("file_name", "modified_at"), index_list
        )
        stored_sources = (
            materialize(self.sources()) if self.output.exists() else self.sources()
        )
        plan = materialize(
            pending_reports(
                tagged_files, self.ledger.read(), stored_sources, _HALF_A_MICROSECOND
            )
        )
        pending = plan.filter("is_pending")
        if only is not None:
            pending = pending.join(only, "file_name", "left_semi")
        summaries = materialize(_inspect_reports(_with_index_code(files, pending)))

        processed = plan.filter(~col("is_pending")).select(
            *_SOURCE_COLUMNS, "is_pending"
        )
        valid = summaries.filter(col("n_holdings") > 0).select(
            *_SOURCE_COLUMNS, lit(True).alias("is_pending")
        )
        changed = (
            indices.get_latest_files(processed.unionByName(valid))
            .join(
                stored_sources.select("file_name", lit(True).alias("is_stored")),
                "file_name",
                "left",
            )
            .filter(col("is_pending") | isnull("is_stored"))
        )
        self.output.replace_partitions(
            compositions.holdings(with_content(_with_index_code(files, changed)))
        )

        unread_files = plan.join(summaries, "file_name", "left_anti")
        previously_skipped = self.skipped_lines.read().join(
            unread_files, "file_name", "left_semi"
        )
        self.skipped_lines.replace(
            summaries.select("file_name", inline("skipped_lines")).union(
                previously_skipped
            )
        )
        self._record(summaries, run)
        sources = materialize(self.sources())
        self._check_coverage(index_list, sources)
        return sources

    def audit(self, files: DataFrame, index_list: DataFrame, run: Run) -> None:
        """Record the outcome and row count of every report without modifying the outputs."""
        self._record(
            _inspect_reports(
                indices.tag_files(files, index_list).dropna(subset="index_code")
            ),
            run,
        )

    def read_all(self, files: DataFrame) -> DataFrame:
        """Return the holdings of all reports, current or not, and write skipped lines to ``skipped_lines``."""
        files = with_content(files)
        self.skipped_lines.replace(
            files.select("file_name", inline(compositions.skipped_lines()))
        )
        return compositions.holdings(files)

    def holdings(self) -> DataFrame:
        """Read the stored holdings of all indices."""
        return self.output.read().drop("modified_at")

    def risk_attribution(self, prices: DataFrame) -> DataFrame:
        """Attribute each index's volatility to its constituents, using the published members and weights."""
        contributions = risk_attribution(
            prices, indices.get_distinct_members(self.holdings()), INDEX_DAILY
        )
        return contributions.withColumnRenamed(
            "group_volatility_pct", "index_volatility_pct"
        )

    def sources(self) -> DataFrame:
        """Return the source file and output row count (``n_rows``) for each stored index."""
        return (
            self.output.read().groupBy(*_SOURCE_COLUMNS).agg(count("*").alias("n_rows"))
        )

    def audit_trail(self) -> DataFrame:
        """Return the latest ledger record for each inspected report, with its payload flattened into columns."""
        fields = col("fields")
        return self.ledger.latest(*_STEP).select(
            "item_key",
            "job",
            "stage",
            "step",
            *[
                text_field(fields, name).alias(name)
                for name in ("run_id", "environment", "status", "failure_point")
            ],
            text_field(fields, "indice").alias("index_code"),
            text_field(fields, "output_file").alias("output_file"),
            timestamp_seconds(
                text_field(fields, "input_mtime").try_cast("decimal(18,6)")
            ).alias("input_mtime"),
            integer_field(fields, "processed_rows").alias("processed_rows"),
            "written_at",
            text_field(fields, "host").alias("host"),
        )

    def _record(self, summaries: DataFrame, run: Run) -> None:
        failed = col("n_holdings") == 0
        size = col("size_bytes")
        self.ledger.record(
            summaries,
            run,
            *_STEP,
            key=col("file_name"),
            failure_point=when(failed, "transform_exception"),
            indice=col("index_code"),
            input_file=col("file_name"),
            input_mtime=(
                unix_micros("modified_at").cast("decimal(18,0)") / 1_000_000
            ).cast("decimal(18,6)"),
            output_file=index_output_name(),
            processed_rows=when(~failed, col("n_holdings")),
            skipped_lines=F.size("skipped_lines"),
            problem=when(size.isNull(), "unreadable_file")
            .when(size == 0, "empty_file")
            .when(failed, "no_holdings"),
        )

    def _check_coverage(self, index_list: DataFrame, sources: DataFrame) -> None:
        self.coverage.replace(indices.output_coverage(index_list, sources))
        if missing := self.coverage.read().filter(~col("is_found")).first():
            n_missing = missing["n_expected"] - missing["n_found"]
            log.warning(
                "No output for %d expected indices, which %s lists",
                n_missing,
                self.coverage.path,
            )


def source_changes(
    index_list: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare the ``sources`` of two runs and label each index ``missing``, ``new``, ``kept`` or ``replaced``."""
    old = col("first_file")
    new = col("final_file")
    outcome = (
        when(new.isNull(), "missing")
        .when(old.isNull(), "new")
        .when(old == new, "kept")
        .otherwise("replaced")
    )
    return (
        index_list.join(
            before.select("index_code", col("file_name").alias("first_file")),
            "index_code",
            "left",
        )
        .join(
            after.select("index_code", col("file_name").alias("final_file"), "n_rows"),
            "index_code",
            "left",
        )
        .select(
            "index_code",
            old,
            new,
            outcome.alias("outcome"),
            coalesce("n_rows", lit(0)).alias("n_rows"),
        )
    )


def _with_index_code(files: DataFrame, selected_files: DataFrame) -> DataFrame:
    """Filter ``files`` to those in ``selected_files`` and add their ``index_code``."""
    return files.join(selected_files.select("file_name", "index_code"), "file_name")


def _inspect_reports(tagged_files: DataFrame) -> DataFrame:
    """Summarize each report's size, holding count and skipped lines. Size is null for unreadable files."""
    return with_content(tagged_files).select(
        *_SOURCE_COLUMNS,
        octet_length("file_bytes").alias("size_bytes"),
        compositions.holding_count().alias("n_holdings"),
        compositions.skipped_lines().alias("skipped_lines"),
    )
