"""Encode date sets as bitmasks: periods are numbered, and each block of 64 is stored in one ``bigint``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    bit_count,
    bitwise_not,
    call_function,
    col,
    date_from_unix_date,
    floor,
    getbit,
    greatest,
    lit,
    month,
    pmod,
    unix_date,
    when,
    year,
)

SLOTS = 64


@dataclass(frozen=True)
class PeriodIndex:
    """Maps dates to day or month ordinals (``number``) and ordinals to period start dates (``first_day``)."""

    number: Callable[[str], Column]
    first_day: Callable[[Column], Column]

    def block(self, date_col: str) -> Column:
        """Return the index of the block containing the date."""
        return floor(self.number(date_col) / SLOTS).cast("int")

    def slot(self, date_col: str) -> Column:
        """Return the date's bit position within its block."""
        return pmod(self.number(date_col), SLOTS)

    def date(self, block: Column, slot: Column) -> Column:
        """Return the period start date for a block index and bit position."""
        return self.first_day(block * SLOTS + slot)


DAYS = PeriodIndex(unix_date, date_from_unix_date)
MONTHS = PeriodIndex(
    lambda date_col: 12 * (year(date_col) - 1970) + month(date_col) - 1,
    lambda ordinal: add_months(date_from_unix_date(lit(0)), ordinal),
)


def slot_mask(slot: Column) -> Column:
    """Return a mask with only the bit at position ``slot`` set."""
    return call_function("shiftleft", lit(1).cast("bigint"), slot)


def span(start: Column, end: Column) -> Column:
    """Return a mask with the bits in ``[start, end)`` set. Both bounds may fall outside the block."""

    def mask_from(slot: Column) -> Column:
        shifted = call_function(
            "shiftleft", lit(-1).cast("bigint"), greatest(slot, lit(0))
        )
        return when(slot < SLOTS, shifted).otherwise(0)

    return mask_from(start).bitwiseAND(bitwise_not(mask_from(end)))


def holds(mask: str, slot: Column) -> Column:
    """Return true where the bit at position ``slot`` is set."""
    return getbit(mask, slot) == 1


def count_set_bits_before(mask: str, slot: Column) -> Column:
    """Count the set bits at positions below ``slot``."""
    high_bits_mask = call_function("shiftleft", lit(-1).cast("bigint"), slot)
    return bit_count(col(mask).bitwiseAND(bitwise_not(high_bits_mask)))
