"""Numeric helpers that represent missing or undefined values as null instead of NaN, infinity or an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, try_divide, when

# Deviations below this threshold are treated as floating-point error in a perfect fit.
ZERO_TOLERANCE = 1e-9


def is_finite(value: Column | str) -> Column:
    """Return true where the value is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < math.inf


def is_positive(column: str) -> Column:
    """Return true where the value is finite and greater than 0, as required for prices and exchange rates."""
    return is_finite(column) & (col(column) > 0)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, because Spark evaluates ``NaN > 0`` as true."""
    return nanvl(value, lit(None))


def percent_deviation(value: Column, base: Column) -> Column:
    """Return the percentage deviation of ``value`` from ``base``, or null where ``base`` is 0."""
    return try_divide(100 * (value - base), base)


def snap_to_zero(value: Column, tolerance: float = ZERO_TOLERANCE) -> Column:
    """Replace near-zero values with 0 so that floating-point error does not affect ranking or binning."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)
