"""Parse the exchange's index composition report.

A report is Latin-1 text with a title, a header, data lines and two footer lines. Data lines are
unquoted: ``code;name;share type;quantity;weight;``. Spark's CSV reader cannot skip a
footer, and reports are small, so each file is split into lines with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    exists,
    get,
    greatest,
    lit,
    posexplode,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tickerloom.functions.logic import once
from tickerloom.functions.text import (
    parse_comma_decimal,
    dotted_integer,
    decode_latin1,
    split_lines,
)

HOLDING_COLUMNS = ("code", "asset_name", "share_type", "quantity", "weight_pct")

_HEADER_LINES = 2
_FOOTER_LINES = 2
_MAX_FIELDS = 6


def _extract_body_lines() -> Column:
    """Return the lines of ``file_bytes`` between the header and the footer, including empty lines."""

    def strip_header_and_footer(lines: Column) -> Column:
        n_lines = size(lines) - (element_at(lines, -1) == "").cast("int")
        return F.slice(
            lines,
            _HEADER_LINES + 1,
            greatest(n_lines - _HEADER_LINES - _FOOTER_LINES, lit(0)),
        )

    return once(
        split_lines(decode_latin1(coalesce("file_bytes", lit(b"")))),
        strip_header_and_footer,
    )


def _line_no(body_index: Column) -> Column:
    return body_index + _HEADER_LINES + 1


def _has_too_many_fields(line: Column) -> Column:
    return substring_index(line, ";", _MAX_FIELDS) != line


def _is_holding(line: Column) -> Column:
    return (line != "") & ~_has_too_many_fields(line)


def has_holdings() -> Column:
    """Return whether the report in ``file_bytes`` has at least one holding."""
    return exists(_extract_body_lines(), _is_holding)


def holding_count() -> Column:
    """Count the holdings of the report in ``file_bytes``, including duplicates."""
    return size(F.filter(_extract_body_lines(), _is_holding)).cast("bigint")


def skipped_lines() -> Column:
    """Return the ``line_no`` and ``line`` of each data line in ``file_bytes`` that has too many fields."""
    numbered_lines = transform(
        _extract_body_lines(),
        lambda line, index: struct(
            _line_no(index).alias("line_no"), line.alias("line")
        ),
    )
    return F.filter(numbered_lines, lambda entry: _has_too_many_fields(entry["line"]))


def holdings(files_df: DataFrame) -> DataFrame:
    """Parse reports into one typed row per holding, with its ``line_no`` and the source file's other columns.

    Missing, empty and ``NaN`` fields and unparseable numbers become null.
    """
    fields = [get("_fields", index) for index in range(len(HOLDING_COLUMNS))]
    code, name, share_type = (
        when(~field.isin("", "NaN"), field) for field in fields[:3]
    )
    values = (
        code,
        name,
        share_type,
        dotted_integer(fields[3]),
        parse_comma_decimal(fields[4], 9, 3),
    )
    return (
        files_df.select("*", posexplode(_extract_body_lines()).alias("_place", "_line"))
        .filter(_is_holding(col("_line")))
        .withColumns(
            {"line_no": _line_no(col("_place")), "_fields": split("_line", ";")}
        )
        .withColumns(dict(zip(HOLDING_COLUMNS, values)))
        .drop("file_bytes", "_place", "_line", "_fields")
    )
