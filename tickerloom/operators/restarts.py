"""Use run records and file listings to determine which items to reprocess on restart, and why.

Every result has a ``reason`` (the first one that matches) and an ``is_pending`` flag.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    lower,
    unix_micros,
    when,
)

from tickerloom.functions.payloads import number_field, is_success_payload, text_field
from tickerloom.operators.run_state import latest_records, filter_by_step, with_fields

# Number of most recent years whose statements the publisher revises in place.
REVISED_YEARS = 2


def revised_years(as_of: date, n_years: int = REVISED_YEARS) -> list[int]:
    """Return the years whose statements may still be revised."""
    return list(range(as_of.year - n_years + 1, as_of.year + 1))


def is_revised_archive(as_of: date) -> Column:
    """Check whether ``file_name`` is an archive for a year that may still be revised."""
    years_pattern = "|".join(map(str, revised_years(as_of)))
    return col("file_name").rlike(rf"_({years_pattern})\.zip\z")


def index_output_name() -> Column:
    """Build the output file name for ``index_code``, as used in run records and file listings."""
    return concat("index_code", lit(".csv"))


def archive_key() -> Column:
    """Build an archive's item key from its folder and file name."""
    return concat("folder", lit("/"), "file_name")


def _join_latest_records(
    items: DataFrame, join_key: Column, step_records: DataFrame
) -> DataFrame:
    latest = with_fields(latest_records(step_records)).select("item_key", "fields")
    return items.join(latest, join_key == col("item_key"), "left")


def _decide(
    items: DataFrame, keep_cols: list[str], reason: Column, done_reasons: list[str]
) -> DataFrame:
    return items.select(*keep_cols, reason.alias("reason")).withColumn(
        "is_pending", ~col("reason").isin(done_reasons)
    )


def pending_downloads(
    index_list: DataFrame, records: DataFrame, files: DataFrame
) -> DataFrame:
    """Flag each index for download unless its latest record is successful and the file exists."""
    fields = col("fields")
    recorded_index = text_field(fields, "indice")
    recorded_file = text_field(fields, "downloaded_file")
    status = text_field(fields, "status")
    failure_point = text_field(fields, "failure_point")
    items = _join_latest_records(
        index_list.select("index_code"),
        col("index_code"),
        filter_by_step(records, "indices", "extract", "download"),
    ).join(files.select("file_name"), recorded_file == col("file_name"), "left")
    reason = (
        when(isnull("item_key"), "no_record")
        .when(recorded_index.isNull() | recorded_file.isNull(), "unreadable")
        .when(
            isnull("file_name") | ~lower(recorded_file).contains(lower(recorded_index)),
            "file_missing",
        )
        .when(is_success_payload(fields), "done")
        .when(
            status.isin("failed", "no_file_detected")
            | failure_point.isin("driver_creation", "exception"),
            "earlier_failure",
        )
        .when(failure_point == "validation", "validation_failed")
        .otherwise("unknown_status")
    )
    return _decide(items, ["index_code"], reason, ["done"])


def pending_reports(
    tagged_files: DataFrame,
    records: DataFrame,
    outputs: DataFrame,
    mtime_tolerance: float = 1.0,
) -> DataFrame:
    """Flag landed reports that are new, failed, modified or missing their output.

    ``outputs`` has the ``index_code`` of every index whose output exists. A report is unchanged if
    its modification time is within ``mtime_tolerance`` seconds of the recorded one.
    """
    fields = col("fields")
    existing_outputs = outputs.select(
        "index_code", index_output_name().alias("_output")
    )
    items = _join_latest_records(
        tagged_files.select("file_name", "index_code", "modified_at").dropna(
            subset="index_code"
        ),
        col("file_name"),
        filter_by_step(records, "indices", "processed", "transform_1"),
    ).join(existing_outputs, "index_code", "left")
    has_output = coalesce(
        text_field(fields, "output_file") == col("_output"), lit(False)
    )
    mtime_diff = F.abs(
        number_field(fields, "input_mtime") - unix_micros("modified_at") / 1e6
    )
    reason = (
        when(isnull("item_key"), "no_record")
        .when(fields.isNull(), "unreadable")
        .when(~has_output, "output_missing")
        .when(~is_success_payload(fields), "not_successful")
        .when(mtime_diff < mtime_tolerance, "done")
        .otherwise("input_changed")
    )
    return _decide(items, ["file_name", "index_code", "modified_at"], reason, ["done"])


def missing_members(contents: DataFrame, extracted_files: DataFrame) -> DataFrame:
    """Return the archive members in ``contents`` that are missing from ``extracted_files`` (folder, file_name)."""
    members = contents.select(
        "folder", "file_name", explode("member_names").alias("member_name")
    )
    extracted_members = extracted_files.select(
        "folder", col("file_name").alias("member_name")
    )
    return members.join(
        extracted_members, ["folder", "member_name"], "left_anti"
    ).select(*members.columns)


def pending_archives(
    contents: DataFrame, extracted_files: DataFrame, records: DataFrame, as_of: date
) -> DataFrame:
    """Flag archives that need to be extracted. Archives for years that may still be revised are always pending."""
    key_cols = ["folder", "file_name"]
    extracted_members = extracted_files.select(
        "folder", col("file_name").alias("member_name"), lit(True).alias("_is_there")
    )
    archive_status = (
        contents.select(
            *key_cols,
            isnull("member_names").alias("_unreadable"),
            explode_outer("member_names").alias("member_name"),
        )
        .join(extracted_members, ["folder", "member_name"], "left")
        .groupBy(*key_cols, "_unreadable")
        .agg(bool_and(isnotnull("_is_there")).alias("_all_present"))
    )
    items = _join_latest_records(
        archive_status,
        archive_key(),
        filter_by_step(records, "filings", "extract", "extract_zip"),
    )
    reason = (
        when(is_revised_archive(as_of), "recent_year")
        .when(col("_unreadable"), "unreadable_archive")
        .when(col("_all_present"), "all_present")
        .when(isnull("item_key"), "no_record")
        .when(isnull("fields"), "unreadable_record")
        .when(is_success_payload(col("fields")), "recorded_success")
        .otherwise("earlier_failure")
    )
    return _decide(items, key_cols, reason, ["all_present", "recorded_success"])
