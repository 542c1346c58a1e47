"""JSON payload parsing for run records, and the standard payload fields and statuses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    md5,
    regexp_extract,
    size,
    to_json,
    when,
)

from tickerloom.functions.logic import once

# Fields present in every payload. Individual steps may add more.
STANDARD_FIELDS = (
    "pipeline",
    "stage",
    "step",
    "status",
    "failure_point",
    "run_id",
    "timestamp",
    "source",
    "host",
    "environment",
)

# Valid payload statuses, and the subset treated as failures.
KNOWN_STATUSES = (
    "successful",
    "failed",
    "no_file_detected",
    "driver_error",
    "pending",
    "running",
    "partial_success",
    "skipped",
    "retrying",
    "timeout",
    "cancelled",
)
FAILED_STATUSES = ("failed", "no_file_detected", "driver_error")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(payload: Column | str) -> Column:
    """Parse the top-level fields into a map of variants; null unless the text is exactly one JSON object.

    Spark's parsers ignore trailing content after the first value. To detect it, the payload is wrapped
    in an array with a sentinel and accepted only if the sentinel is the second and last element. The
    sentinel contains the payload's own hash, so the payload cannot forge it.
    """
    sentinel = md5(payload)
    wrapped_json = concat(lit("["), payload, lit(',{"'), sentinel, lit('":0}]'))

    def extract_payload(items: Column) -> Column:
        return when(
            (size(items) == 2) & map_contains_key(get(items, 1), sentinel),
            get(items, 0),
        )

    return once(
        from_json(wrapped_json, "array<map<string,variant>>", _STRICT_JSON_OPTIONS),
        extract_payload,
    )


def text_field(fields: Column, name: str) -> Column:
    """Extract a field as a string; null if it is missing or null."""
    return fields[name].try_cast("string")


def integer_field(fields: Column, name: str) -> Column:
    """Extract a field as a bigint; null unless it is a JSON number with an integer value."""
    return regexp_extract(
        to_json(fields[name]), r"\A(-?[0-9]+)(?:\.0+)?\z", 1
    ).try_cast("bigint")


def number_field(fields: Column, name: str) -> Column:
    """Extract a field as a double; null if the cast fails."""
    return text_field(fields, name).try_cast("double")


def is_success_payload(fields: Column) -> Column:
    """Return whether the status is ``successful`` and there is no failure point; never null."""
    return (
        text_field(fields, "status").eqNullSafe("successful")
        & text_field(fields, "failure_point").isNull()
    )
