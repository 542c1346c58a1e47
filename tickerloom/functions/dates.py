"""Weekday arithmetic and lookback periods."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    floor,
    least,
    lit,
    weekday,
)

_FRIDAY = 4


def add_weekdays(start_date: Column, count: Column) -> Column:
    """Add ``count`` weekdays to a date, ignoring holidays. ``count`` must be at least 1."""
    weekday_offset = least(weekday(start_date), lit(_FRIDAY)) + count
    weekend_days = 2 * floor(weekday_offset / 5)
    return date_add(
        start_date, (weekday_offset + weekend_days - weekday(start_date)).cast("int")
    )


def look_back_start(period: str, as_of: date) -> Column | None:
    """Return the start date of a period such as ``30d``, ``6mo``, ``5y`` or ``ytd``, or None for ``max``."""
    if period == "max":
        return None
    if period == "ytd":
        return lit(date(as_of.year, 1, 1))
    match = re.fullmatch(r"([0-9]+)(d|mo|y)", period)
    if match is None:
        raise ValueError(
            f"Unknown look-back period {period!r}: use a form like 30d, 6mo, 5y, ytd or max"
        )
    count, unit = int(match[1]), match[2]
    if unit == "d":
        return date_sub(lit(as_of), count)
    return add_months(lit(as_of), -count * (12 if unit == "y" else 1))
