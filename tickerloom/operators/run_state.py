"""Query run record history for current item state, invalid payloads and run summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_keys,
    size,
    struct,
    unix_micros,
    when,
)

from tickerloom.functions.payloads import (
    FAILED_STATUSES,
    KNOWN_STATUSES,
    STANDARD_FIELDS,
    parse_payload,
    is_success_payload,
    text_field,
    integer_field,
)
from tickerloom.operators.revisions import deduplicate_by_key

ITEM_KEY = ("job", "stage", "step", "item_key")
RECENCY_ORDER = ("written_at", "record_id")


def with_fields(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with a parsed ``fields`` column, which is null if parsing fails."""
    # Filters are not pushed through a generator, so the payload is parsed once however it is used.
    return records.withColumn("fields", explode(array(parse_payload("payload")))).drop(
        "payload"
    )


def filter_by_step(records: DataFrame, job: str, stage: str, step: str) -> DataFrame:
    """Filter records to the given job, stage and step."""
    return records.filter(
        (col("job") == job) & (col("stage") == stage) & (col("step") == step)
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Return each item's latest record by ``written_at``, breaking ties by the highest ``record_id``."""
    return deduplicate_by_key(records, ITEM_KEY, struct(*RECENCY_ORDER))


def item_states(latest: DataFrame) -> DataFrame:
    """Extract each item's state from its latest record. Unparseable payloads get no fallback field values."""
    fields = col("fields")
    return with_fields(latest).select(
        *ITEM_KEY,
        "record_id",
        "written_at",
        fields.isNotNull().alias("is_readable"),
        *[
            text_field(fields, name).alias(name)
            for name in ("status", "failure_point", "run_id")
        ],
        *[
            integer_field(fields, name).alias(name)
            for name in ("attempts", "processed_rows")
        ],
        is_success_payload(fields).alias("is_done"),
    )


def record_counts(records: DataFrame) -> DataFrame:
    """Count the distinct records for each item."""
    return records.groupBy(*ITEM_KEY).agg(
        count_distinct("record_id").alias("n_records")
    )


def _validation_error(fields: Column) -> Column:
    status = text_field(fields, "status")
    missing_fields = array_except(lit(list(STANDARD_FIELDS)), map_keys(fields))
    return (
        when(fields.isNull(), "unreadable")
        .when(size(missing_fields) > 0, "missing_field")
        .when(status.isNull() | ~status.isin(*KNOWN_STATUSES), "unknown_status")
        .when(
            (status == "successful") & ~is_success_payload(fields),
            "success_with_failure_point",
        )
    )


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the distinct records whose payload fails validation, with the first error in ``fault``."""
    validated = with_fields(records).select(
        "record_id", "job", "step", _validation_error(col("fields")).alias("fault")
    )
    return validated.dropna(subset="fault").distinct()


def run_summaries(records: DataFrame) -> DataFrame:
    """Summarize the duration, volume and failures of each run. Duplicate records are counted once."""
    fields = col("fields")
    started_at = F.min("written_at")
    ended_at = F.max("written_at")
    return (
        with_fields(records)
        .select(
            *ITEM_KEY,
            *RECENCY_ORDER,
            text_field(fields, "run_id").alias("run_id"),
            is_success_payload(fields).alias("is_done"),
            text_field(fields, "status").isin(*FAILED_STATUSES).alias("is_failed"),
            integer_field(fields, "processed_rows").alias("processed_rows"),
        )
        .dropna(subset="run_id")
        .distinct()
        .groupBy("job", "run_id")
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            ((unix_micros(ended_at) - unix_micros(started_at)) / 1e6).alias(
                "duration_s"
            ),
            count("*").alias("n_records"),
            count_distinct("stage", "step", "item_key").alias("n_items"),
            count_if("is_done").alias("n_done"),
            count_if("is_failed").alias("n_failed"),
            coalesce(F.sum("processed_rows"), lit(0)).alias("processed_rows"),
        )
    )
