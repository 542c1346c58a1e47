"""Format numbers and dates for display. Null inputs return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, concat, date_format, lit, when


def format_fixed(value: Column, decimals: int) -> Column:
    """Format a number with fixed decimal places and no thousands separators.

    Uses half-even rounding. A negative value keeps its sign when it rounds to zero.
    """
    pattern = "0." + "0" * decimals if decimals else "0"
    return call_function("format_number", value, lit(pattern))


def format_percent(value: Column, decimals: int = 1, unit: str = "%") -> Column:
    """Format a value already expressed as a percentage, e.g. ``-12.3%``."""
    return concat(format_fixed(value, decimals), lit(unit))


def money(value: Column, sign: str = "R$") -> Column:
    """Format an amount with a currency symbol, e.g. ``R$ 1234.50``."""
    return concat(lit(f"{sign} "), format_fixed(value, 2))


def format_day_first(date_col: Column | str) -> Column:
    """Format a date as ``dd/MM/yyyy``, e.g. ``31/01/2020``."""
    return date_format(date_col, "dd/MM/yyyy")


def p_value_text(p_value: Column) -> Column:
    """Format a p-value to four decimal places, or as ``<0.0001`` below that threshold."""
    return when(p_value < 0.0001, "<0.0001").otherwise(format_fixed(p_value, 4))
