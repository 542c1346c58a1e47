"""Price store with one current bar per symbol and trade date."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    last_day,
    lit,
    trunc,
    upper,
    when,
    year,
)

from tickerloom.functions.dates import look_back_start
from tickerloom.functions.series import MONTHLY
from tickerloom.operators.bars import (
    BAR_KEY,
    filter_by_period,
    filter_by_symbols,
    nullify_nan_prices,
)
from tickerloom.operators.revisions import deduplicate_by_key
from tickerloom.runtime import estimate_task_count
from tickerloom.sources.folders import Folder
from tickerloom.sources.outputs import BucketSpec, KeyedTable, OutputTable
from tickerloom.sources.tables import SCHEMAS

_BUCKET_COUNT_FILE = "bucket_count"

# Stored keys compress to a byte or two each, so on-disk size does not show whether they are safe to broadcast.
_MAX_BROADCAST_KEYS = 100_000


class PriceStore:
    """Bars partitioned by year and bucketed by symbol. Merging a download never reads or rewrites other bars.

    Queries run one task per bucket. ``buckets`` applies only to a new store; by default, the first
    merge picks enough buckets to stay within the target rows per task, with at least one per core.
    ``scan`` registers the store in the Spark catalog as ``table_name``, or under a name derived from its path.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        table_name: str | None = None,
    ):
        self.spark = spark
        self._root = root
        self._folder = Folder(spark, root)
        if buckets:
            self._bucket_count(buckets)
        self.table_name = (
            table_name
            or f"bars_{hashlib.sha256(self._folder.path.encode()).hexdigest()[:16]}"
        )
        self._odd_spellings = OutputTable(
            spark, f"{root}/symbols_not_in_upper_case", "symbol string"
        )

    @cached_property
    def table(self) -> KeyedTable:
        """The revisions table. Access before the first merge fixes an unset bucket count at one per core."""
        bucket_spec = BucketSpec(
            self._bucket_count(self.spark.sparkContext.defaultParallelism), *BAR_KEY
        )
        schema = f"{SCHEMAS['bars']}, trade_year int"
        output = OutputTable(
            self.spark,
            f"{self._root}/bars",
            schema,
            ["trade_year"],
            buckets=bucket_spec,
        )
        return KeyedTable(output, BAR_KEY, newer_by=col("load_id"))

    def _bucket_count(self, if_new: int) -> int:
        if not self._folder.has(_BUCKET_COUNT_FILE):
            self._folder.publish_text(_BUCKET_COUNT_FILE, str(if_new))
        return int(self._folder.read_text(_BUCKET_COUNT_FILE))

    def merge(self, updates: DataFrame) -> None:
        """Upsert downloaded bars. A higher ``load_id`` replaces the entire bar, even with null values.

        The merge is idempotent: loads may be repeated or arrive out of order, and an interrupted merge can be retried.
        """
        is_non_uppercase = col("symbol") != upper("symbol")
        n_bars, n_non_uppercase = updates.agg(
            count("*"), count_if(is_non_uppercase)
        ).first()
        n_tasks = estimate_task_count(self.spark, n_bars)
        self._bucket_count(if_new=n_tasks)
        if n_non_uppercase:
            self._odd_spellings.append(
                updates.filter(is_non_uppercase).select("symbol").distinct()
            )
        self.table.merge(
            nullify_nan_prices(updates).withColumn("trade_year", year("trade_date")),
            n_tasks,
        )

    def scan(
        self,
        symbols: Sequence[str] | None = None,
        start: date | None = None,
        end: date | None = None,
        look_back: str | None = None,
    ) -> DataFrame:
        """Return the current bars for ``symbols`` (case-insensitive) in a period as defined by ``filter_by_period``.

        Bucket and partition pruning limit the scan to the relevant files. Each symbol's bars are read
        by one task, so windows and aggregations by symbol need no shuffle. The data is repartitioned
        to the usual task size only when the buckets are heavily oversized.
        """
        revisions = filter_by_period(
            self.table.output.as_table(self.table_name), start, end, look_back
        )
        start_date = look_back_start(look_back, end) if look_back else start
        start_year = date.min.year if start_date is None else year(lit(start_date))
        revisions = revisions.filter(
            col("trade_year").between(start_year, (end or date.max).year)
        )
        if symbols is not None:
            # Bucket hashing is case-sensitive, so look up the few symbols not stored in uppercase.
            variants = (
                filter_by_symbols(self._odd_spellings.read(), symbols)
                .distinct()
                .collect()
            )
            revisions = revisions.filter(
                col("symbol").isin(
                    [*map(str.upper, symbols), *(row[0] for row in variants)]
                )
            )
        n_tasks = estimate_task_count(self.spark, revisions.count())
        if n_tasks > 2 * max(
            self.table.output.buckets.count, self.spark.sparkContext.defaultParallelism
        ):
            revisions = revisions.repartition(n_tasks, "symbol")
        return self.table.newest(revisions).drop("trade_year")

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current bars, optionally only those matching ``among`` on ``symbol`` and any ``trade_date``.

        If ``among`` has dates, their range is pushed down to the scan to skip partitions and files outside it.
        """
        bars = self.table.read(among)
        if among is not None and "trade_date" in among.columns:
            bars = _filter_date_range(
                bars, *among.agg(F.min("trade_date"), F.max("trade_date")).first()
            )
        return bars.drop("trade_year")

    def read_months(self, months: DataFrame) -> DataFrame:
        """Read the current bars for each ``symbol`` and ``month_start`` in ``months``, which can be any size."""
        n_months, start, end = months.agg(
            count("*"), F.min("month_start"), last_day(F.max("month_start"))
        ).first()
        month_keys = months if n_months <= _MAX_BROADCAST_KEYS else months.hint("merge")
        revisions = (
            _filter_date_range(self.table.output.read(), start, end)
            .withColumn("month_start", trunc("trade_date", "month"))
            .join(month_keys, MONTHLY.keys, "left_semi")
        )
        # Including the month in the deduplication key reuses the join's partitioning and avoids another shuffle.
        bars = deduplicate_by_key(
            revisions, [*BAR_KEY, "month_start"], self.table.newer_by
        )
        return bars.drop("month_start", "trade_year")


def _filter_date_range(
    bars: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter stored bars to an inclusive date range, with a ``trade_year`` predicate for partition pruning."""
    start, end = lit(start_date), lit(end_date)
    return bars.filter(
        col("trade_date").between(start, end)
        & col("trade_year").between(year(start), year(end))
    )


def with_merge_outcome(after: DataFrame, before: DataFrame) -> DataFrame:
    """Add an ``outcome`` column marking each bar as ``inserted``, ``updated`` or ``kept`` relative to ``before``."""
    prev_load = col("_earlier_load")
    outcome = (
        when(prev_load.isNull(), "inserted")
        .when(prev_load != col("load_id"), "updated")
        .otherwise("kept")
    )
    load_ids = before.select(*BAR_KEY, col("load_id").alias("_earlier_load"))
    return (
        after.join(load_ids, list(BAR_KEY), "left")
        .withColumn("outcome", outcome)
        .drop("_earlier_load")
    )
