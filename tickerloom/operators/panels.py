"""Panels: the price series of a group's members, aligned to the union of their dates.

A symbol belongs to many groups, so panels are several times larger than the input prices, and
cleaning them takes several passes. Those passes only check which members have which dates, so
``Panel`` runs them on bitmasks of 64 dates each and unpacks the remaining prices once, at the end.

Both keys can be skewed: a group may contain any share of all members, and a benchmark may be in
every group. No step sends either to a single task: group statistics are aggregated first and joined
back, and a symbol's replicated rows are partitioned by block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tickerloom.functions import masks
from tickerloom.functions.masks import DAYS, PeriodIndex
from tickerloom.functions.returns import rebased, simple_return
from tickerloom.functions.series import DAILY, UNIVERSE_DAILY, SeriesSpec
from tickerloom.operators.joins import prefilter_by_join_key, skew_join
from tickerloom.runtime import (
    materialize,
    estimate_task_count,
    estimate_task_count_if_large,
)

# A member is sparse if it exceeds the missing date limit or falls below the minimum coverage ratio.
MAX_MISSING_DATES = 200
MIN_COVERAGE = 0.8

# In a sort, a block of packed prices takes about as much memory as this many plain rows.
_ROWS_PER_BLOCK = 8


@dataclass(frozen=True)
class Panel:
    """Packed panels for many groups. Cleaning filters ``members`` and ``calendar``; ``rows`` unpacks the result."""

    series: SeriesSpec
    periods: PeriodIndex
    blocks: DataFrame
    """Per symbol and ``block``: the bitmask of dates with a price (``held``) and the ``prices`` in date order."""
    held: DataFrame
    """The bitmasks of ``blocks``, replicated for each group containing the symbol. Repartitioned by member if large."""
    members: DataFrame
    """The remaining members of every group, with their ``n_values``."""
    calendar: DataFrame
    """Per group and ``block``: the bitmask of the remaining ``dates``."""
    cleaning_tasks: int | None = None
    """Task count for bitmask passes and member joins; None lets Spark decide."""

    @classmethod
    def of(
        cls,
        prices: DataFrame,
        members: DataFrame,
        series: SeriesSpec = UNIVERSE_DAILY,
        periods: PeriodIndex = DAYS,
        notes: Sequence[str] = (),
        tasks: int | None = None,
    ) -> Panel:
        """Build each group's panel from its members with prices, using the union of their dates as the calendar.

        The array columns named in ``notes`` are concatenated per block and included in ``held``. ``tasks``
        sets the partition count for packing the prices and defaults to the session's shuffle partitions.
        """
        order_col = series.order
        slots = (
            prefilter_by_join_key(prices, members, "symbol")
            .dropna(subset="price")
            .select(
                "symbol",
                periods.block(order_col).alias("block"),
                periods.slot(order_col).alias("slot"),
                "price",
                *notes,
            )
        )
        repartitioned = (
            slots.repartition(tasks, "symbol", "block")
            if tasks
            else slots.repartition("symbol", "block")
        )
        blocks = materialize(
            repartitioned.groupBy("symbol", "block").agg(
                bit_or(masks.slot_mask(col("slot"))).alias("held"),
                sort_array(collect_list(struct("slot", "price")))["price"].alias(
                    "prices"
                ),
                *[flatten(collect_list(name)).alias(name) for name in notes],
            )
        )
        member_keys = members.select(*series.by)
        join_tasks = estimate_task_count_if_large(blocks.sparkSession, blocks.count())
        member_masks = materialize(
            skew_join(
                member_keys,
                blocks.drop("prices"),
                ["symbol"],
                series.panel,
                tasks=join_tasks,
            )
        )
        # Bitmasks compress so well that, without repartitioning, one scan task would aggregate every member and calendar.
        if cleaning_tasks := estimate_task_count_if_large(
            member_masks.sparkSession, member_masks.count()
        ):
            member_masks = member_masks.repartition(cleaning_tasks, *series.by)
        return cls(
            series,
            periods,
            blocks,
            member_masks,
            members=member_masks.groupBy(*series.by).agg(
                F.sum(bit_count("held")).alias("n_values")
            ),
            calendar=member_masks.groupBy(*series.panel, "block").agg(
                bit_or("held").alias("dates")
            ),
            cleaning_tasks=cleaning_tasks,
        )

    def coverage(
        self,
        expected_members: DataFrame | None = None,
        max_missing: int = MAX_MISSING_DATES,
        min_coverage: float = MIN_COVERAGE,
    ) -> DataFrame:
        """Count each member's missing calendar dates and flag which thresholds it meets.

        If ``expected_members`` is given, report on those members, including any with no prices.
        """
        key_cols = list(self.series.by)
        members = (
            self.members
            if expected_members is None
            else expected_members.select(*key_cols).join(self.members, key_cols, "left")
        )
        n_dates = col("n_dates")
        n_values = col("n_values")
        return (
            self._beside(members, self._date_counts(), "left")
            .fillna(0, ["n_dates", "n_values"])
            .select(
                *key_cols,
                n_dates,
                n_values,
                (n_dates - n_values).alias("n_missing"),
                (n_values == 0).alias("is_empty"),
                (n_dates - n_values <= max_missing).alias("within_gap_limit"),
                (n_values >= floor(min_coverage * n_dates)).alias("within_coverage"),
            )
        )

    def extent(self) -> DataFrame:
        """Return the remaining member and date counts for each non-empty group."""
        return (
            self._member_counts()
            .join(self._date_counts(), self.series.panel, "left")
            .fillna(0, "n_dates")
        )

    def within_gap_limit(self, max_missing: int = MAX_MISSING_DATES) -> Panel:
        """Drop members with more than ``max_missing`` missing dates. The calendar is unchanged."""
        return self._with_members(
            self.coverage(max_missing=max_missing).filter("within_gap_limit")
        )

    def within_coverage(self, min_coverage: float = MIN_COVERAGE) -> Panel:
        """Drop members whose date coverage is too low. The calendar is unchanged."""
        return self._with_members(
            self.coverage(min_coverage=min_coverage).filter("within_coverage")
        )

    def holding(self, symbol: str) -> Panel:
        """Keep only the groups that still contain ``symbol``."""
        groups = self.members.filter(col("symbol") == symbol).select(*self.series.panel)
        return replace(self, members=self._beside(self.members, groups, "left_semi"))

    def on_shared_dates(self) -> Panel:
        """Restrict each group's calendar to the intersection of its remaining members' dates."""
        group_cols = self.series.panel
        key_cols = list(self.series.by)
        # Members are distinct, so an inner join is safe. A semi join would be pushed below the repartition, into larger tasks.
        shared_dates = (
            self.held.join(self.members.select(*key_cols), key_cols)
            .groupBy(*group_cols, "block")
            .agg(bit_and("held").alias("dates"), count("*").alias("n_members"))
            .join(self._member_counts(), [*group_cols, "n_members"], "left_semi")
        )
        return replace(self, calendar=shared_dates.drop("n_members"))

    def rows(self, for_windows: bool = True) -> DataFrame:
        """Return one row per remaining member and date, with a null ``price`` where it is missing.

        With ``for_windows``, prices are shuffled and sorted while still packed, reducing the work for later windows.
        Packed prices are far smaller than the rows a window sorts, so tasks are sized by the unpacked row count.
        """
        key_cols = self.series.by
        member_calendars = materialize(
            self._beside(self.members.select(*key_cols), self.calendar)
        )
        n_masks, n_rows = member_calendars.agg(
            count("*"), F.sum(bit_count("dates"))
        ).first()
        packed = self._with_prices(member_calendars, n_masks)
        if for_windows:
            packed = packed.repartition(
                estimate_task_count(member_calendars.sparkSession, n_rows or 0),
                *key_cols,
            )
            packed = packed.sortWithinPartitions(*key_cols, "block")
        return self._unpack(packed, key_cols, "dates")

    def history(self, symbol: str) -> DataFrame:
        """Return the full price history of ``symbol``, ignoring any cleaning filters."""
        return self._unpack(
            self.blocks.filter(col("symbol") == symbol), ["symbol"], "held"
        )

    def _with_prices(self, member_calendars: DataFrame, n_masks: int) -> DataFrame:
        """Left join the packed prices. The join sorts both sides, so tasks are sized by masks and blocks combined."""
        join_keys = ["symbol", "block"]
        tasks = estimate_task_count_if_large(
            member_calendars.sparkSession,
            n_masks + _ROWS_PER_BLOCK * self.blocks.count(),
        )
        repartitioned = (
            member_calendars.repartition(tasks, *join_keys)
            if tasks
            else member_calendars.repartition(*join_keys)
        )
        return repartitioned.join(self.blocks, join_keys, "left")

    def _unpack(
        self, packed: DataFrame, key_cols: Sequence[str], mask_col: str
    ) -> DataFrame:
        slot = col("slot")
        price = when(
            masks.holds("held", slot),
            col("prices")[masks.count_set_bits_before("held", slot)],
        )
        return (
            packed.withColumn("slot", explode(sequence(lit(0), lit(masks.SLOTS - 1))))
            .filter(masks.holds(mask_col, slot))
            .select(
                *key_cols,
                self.periods.date(col("block"), slot).alias(self.series.order),
                price.alias("price"),
            )
        )

    def _date_counts(self) -> DataFrame:
        return self.calendar.groupBy(*self.series.panel).agg(
            F.sum(bit_count("dates")).alias("n_dates")
        )

    def _member_counts(self) -> DataFrame:
        return self.members.groupBy(*self.series.panel).agg(
            count("*").alias("n_members")
        )

    def _beside(
        self, members: DataFrame, group_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return skew_join(
            members,
            group_df,
            self.series.panel,
            spread=["symbol"],
            how=how,
            tasks=self.cleaning_tasks,
        )

    def _with_members(self, members: DataFrame) -> Panel:
        return replace(
            self, members=materialize(members.select(*self.series.by, "n_values"))
        )


def join_members(prices: DataFrame, members: DataFrame) -> DataFrame:
    """Replicate each symbol's price rows for every group that contains it, without aligning dates."""
    return skew_join(
        members,
        prefilter_by_join_key(prices, members, "symbol"),
        ["symbol"],
        spread=members.columns,
    )


def shared_date_member_returns(
    prices: DataFrame, members: DataFrame, series: SeriesSpec = UNIVERSE_DAILY
) -> DataFrame:
    """Compute returns (``ret``) from forward-filled prices, on dates when all of a group's priced members have one.

    With forward-filled prices, a member's return is unchanged on its observed dates and 0 on all others,
    so returns are computed once per symbol and the panel needs no window. A move away from a price of 0
    counts as 0. A return is undefined only up to and including the first price and while the price stays
    at 0. Those intervals are cleared from the calendar bitmasks.
    """
    day = DAYS.number(DAILY.order)
    is_zero = col("price") == 0
    sentinel_day = lit(2**30)
    leading_interval = struct((-sentinel_day).alias("first"), (day + 1).alias("end"))
    zero_interval_end = coalesce(DAILY.ahead(day + is_zero.cast("int")), sentinel_day)
    zero_interval = struct((day + 1).alias("first"), zero_interval_end.alias("end"))
    undefined_intervals = array(
        when(DAILY.position() == 0, leading_interval), when(is_zero, zero_interval)
    )
    symbol_returns = prices.dropna(subset="price").select(
        *DAILY.keys,
        coalesce(simple_return(col("price"), infinite_as_zero=True), lit(0.0)).alias(
            "price"
        ),
        when((DAILY.position() == 0) | is_zero, undefined_intervals).alias("spells"),
    )
    panel = Panel.of(symbol_returns, members, series, notes=["spells"])
    block_start = col("block") * masks.SLOTS
    undefined_mask = bit_or(
        masks.span(col("first") - block_start, col("end") - block_start)
    )
    calendar = (
        panel.held.select(*series.panel, inline("spells"))
        .dropna(subset="first")
        .distinct()
        .join(panel.calendar, series.panel)
        .groupBy(*series.panel, "block")
        .agg(F.max("dates").bitwiseAND(bitwise_not(undefined_mask)).alias("dates"))
    )
    shared_returns = replace(panel, calendar=calendar.filter(col("dates") != 0)).rows(
        for_windows=False
    )
    return shared_returns.select(*series.keys, coalesce("price", lit(0.0)).alias("ret"))


def _complete_dates(aligned: DataFrame, column: str, series: SeriesSpec) -> DataFrame:
    """Return the dates of each aligned panel on which ``column`` is non-null for every member."""
    dates = aligned.groupBy(*series.panel, series.order).agg(
        bool_and(isnotnull(column)).alias("_complete")
    )
    return dates.filter("_complete").drop("_complete")


def _filter_by_dates(
    aligned: DataFrame, dates: DataFrame, series: SeriesSpec, how: str = "left_semi"
) -> DataFrame:
    """Filter each panel to its given dates, or exclude those dates with ``left_anti``."""
    return aligned.join(materialize(dates), [*series.panel, series.order], how)


def nullify_incomplete_dates(
    aligned: DataFrame, column: str, series: SeriesSpec = UNIVERSE_DAILY
) -> DataFrame:
    """Set a derived column to null on dates when it is null for any member. All rows are kept."""
    complete_dates = _complete_dates(aligned, column, series).withColumn(
        "_keep", lit(True)
    )
    flagged = _filter_by_dates(aligned, complete_dates, series, "left")
    return flagged.withColumn(column, when(col("_keep"), col(column))).drop("_keep")


def trim_incomplete_period(
    aligned: DataFrame, series: SeriesSpec = UNIVERSE_DAILY
) -> DataFrame:
    """Drop incomplete trailing dates from each aligned panel.

    Drop the last date if every member's price is 0 (a provider placeholder). Then drop the last
    remaining date if any member's price is null. Each check runs once.
    """
    calendar = SeriesSpec(tuple(series.panel), series.order)
    rows_from_end = calendar.rows_after()
    n_placeholders = calendar.last("_all_zero").cast("int")
    materialized = materialize(aligned)
    dates_to_drop = (
        materialized.groupBy(*calendar.keys)
        .agg(
            bool_and(col("price").eqNullSafe(0)).alias("_all_zero"),
            bool_or(isnull("price")).alias("_has_gap"),
        )
        .withColumn(
            "_drop",
            (rows_from_end < n_placeholders)
            | ((rows_from_end == n_placeholders) & col("_has_gap")),
        )
        .filter("_drop")
        .select(*calendar.keys)
    )
    return _filter_by_dates(materialized, dates_to_drop, series, "left_anti")


def last_complete_period(
    aligned: DataFrame, column: str, series: SeriesSpec = UNIVERSE_DAILY
) -> DataFrame:
    """Return each panel's rows for the latest date on which ``column`` is non-null for every member."""
    last_dates = (
        _complete_dates(aligned, column, series)
        .groupBy(*series.panel)
        .agg(F.max(series.order).alias(series.order))
    )
    return _filter_by_dates(aligned, last_dates, series)


def forward_fill(
    aligned: DataFrame, series: SeriesSpec = UNIVERSE_DAILY, name: str = "price"
) -> DataFrame:
    """Forward-fill ``price`` into the column ``name``, across gaps of any length. Leading nulls remain."""
    return aligned.withColumn(name, series.carried("price"))


def rebase(
    aligned: DataFrame, series: SeriesSpec = UNIVERSE_DAILY, base: float = 100.0
) -> DataFrame:
    """Add prices rebased to the panel's first date (``rebased``) and the member's first price (``rebased_own``).

    A member that starts later than its panel has only ``rebased_own``.
    """
    price = col("price")
    return aligned.withColumns(
        {
            "rebased": rebased(price, series, base),
            "rebased_own": rebased(price, series, base, skip_nulls=True),
        }
    )
