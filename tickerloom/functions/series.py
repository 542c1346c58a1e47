"""Window expressions over time series in long format.

A series has at most one row per date. Its length is therefore bounded by the date range regardless
of table size, so a window over one series can safely run in a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    when,
)


@dataclass(frozen=True)
class SeriesSpec:
    """The partition columns (``by``) and sort column (``order``) of a time series.

    All windows of a ``SeriesSpec`` share the same partitioning and sort order, so chaining them,
    even with a final ``groupBy(*by)``, requires only one shuffle.
    """

    by: tuple[str, ...] = ("symbol",)
    order: str = "trade_date"

    @property
    def keys(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.by, self.order]

    @property
    def panel(self) -> list[str]:
        """The columns that identify the series' panel: all ``by`` columns except the last."""
        return list(self.by[:-1])

    @property
    def ordered(self) -> WindowSpec:
        """A window partitioned by series and ordered from oldest to newest."""
        return Window.partitionBy(*self.by).orderBy(self.order)

    @property
    def so_far(self) -> WindowSpec:
        """An expanding window from the first row through the current row."""
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @property
    def whole(self) -> WindowSpec:
        """An unbounded window over the entire series."""
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def recent(self, window_size: int) -> WindowSpec:
        """Return a trailing window of ``window_size`` rows, including the current row."""
        return self.ordered.rowsBetween(1 - window_size, Window.currentRow)

    def per(self, column: str) -> SeriesSpec:
        """Return a new spec with an additional partition column."""
        return SeriesSpec((*self.by, column), self.order)

    def position(self) -> Column:
        """Return the zero-based row index within the series."""
        return row_number().over(self.ordered) - 1

    def length(self) -> Column:
        """Count the rows in the series."""
        return count("*").over(self.whole)

    def rows_after(self) -> Column:
        """Count the rows after the current row; 0 on the last row."""
        return self.length() - row_number().over(self.ordered)

    def previous(self, value: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows before the current row (lag)."""
        return lag(value, offset).over(self.ordered)

    def ahead(self, value: Column | str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows after the current row (lead)."""
        return lead(value, offset).over(self.ordered)

    def change(self, value: Column, offset: int = 1) -> Column:
        """Compute the first difference over ``offset`` rows."""
        return value - self.previous(value, offset)

    def second_change(self, value: Column, rows_ago: int = 0) -> Column:
        """Compute the second difference, lagged by ``rows_ago`` rows."""
        lag_0 = self.previous(value, rows_ago) if rows_ago else value
        lag_1 = self.previous(value, rows_ago + 1)
        lag_2 = self.previous(value, rows_ago + 2)
        return (lag_0 - lag_1) - (lag_1 - lag_2)

    def carried(self, value: Column | str) -> Column:
        """Forward-fill nulls with the last non-null value. Leading nulls remain null."""
        return F.last(value, ignorenulls=True).over(self.so_far)

    def first(self, value: Column | str, skip_nulls: bool = False) -> Column:
        """Return the first value or, with ``skip_nulls``, the first non-null value up to the current row."""
        return F.first(value, ignorenulls=skip_nulls).over(self.so_far)

    def last(self, value: Column | str) -> Column:
        """Return the value in the last row of the series."""
        return F.last(value).over(self.whole)

    def rolling(
        self,
        agg_func: Callable[[Column | str], Column],
        value: Column | str,
        window_size: int,
    ) -> Column:
        """Aggregate over a trailing window; null unless it contains ``window_size`` non-null values."""
        window = self.recent(window_size)
        return when(
            count(value).over(window) == window_size, agg_func(value).over(window)
        )

    def latest(self, value: Column | str) -> Column:
        """Return the latest non-null value, for use in ``groupBy().agg()``."""
        return max_by(value, when(isnotnull(value), col(self.order)))

    def earliest(self, value: Column | str) -> Column:
        """Return the earliest non-null value, for use in ``groupBy().agg()``."""
        return min_by(value, when(isnotnull(value), col(self.order)))


DAILY = SeriesSpec()
MONTHLY = SeriesSpec(order="month_start")
UNIVERSE_DAILY = SeriesSpec(("universe", "symbol"))
UNIVERSE_MONTHLY = SeriesSpec(("universe", "symbol"), "month_start")
INDEX_DAILY = SeriesSpec(("index_code", "symbol"))
