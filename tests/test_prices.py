"""Tests for price bar deduplication, scanning, aggregation and storage."""

import math

import pyarrow.parquet as pq
import pytest

from tests.builders import make_bar, day, make_df, collect_sorted_rows
from tickerloom.jobs.prices import PriceStore, with_merge_outcome
from tickerloom.operators import bars, risk


def test_deduplication_keeps_entire_row_from_latest_load_even_with_nulls(spark):
    raw_bars = [
        make_bar("A", 0, 10.0),
        make_bar("A", 0, None, load=2),
        make_bar("A", 1, math.nan),
        make_bar("A", 2, 12.0),
        make_bar("A", 2, 12.0),
    ]
    deduplicated_df = bars.deduplicate_bars(make_df(spark, "bars", raw_bars))
    assert collect_sorted_rows(
        deduplicated_df, "trade_date", "close_price", "load_id"
    ) == [
        (day(0), None, 2),
        (day(1), None, 1),
        (day(2), 12.0, 1),
    ]


def test_error_names_missing_price_column(spark):
    missing_close_df = make_df(spark, "bars", [make_bar("A", 0, 1.0)]).drop(
        "close_price"
    )
    with pytest.raises(ValueError, match="Missing column.*close_price"):
        bars.price_series(missing_close_df)


def test_symbol_filter_is_case_insensitive_and_period_end_is_exclusive(spark):
    bars_df = make_df(
        spark,
        "bars",
        [
            make_bar(symbol, offset, 1.0)
            for symbol in ("A.SA", "B.SA", "C.SA")
            for offset in range(5)
        ],
    )
    filtered_df = bars.filter_by_symbols(
        bars.filter_by_period(bars_df, end=day(4), look_back="2d"),
        ["a.sa", "A.SA", "b.sa"],
        exclude=["B.SA"],
    )
    assert collect_sorted_rows(filtered_df, "symbol", "trade_date") == [
        ("A.SA", day(2)),
        ("A.SA", day(3)),
    ]
    with pytest.raises(ValueError, match="end date"):
        bars.filter_by_period(bars_df, look_back="5y")


def test_monthly_bars_skip_missing_values(spark):
    daily_bars = [
        make_bar("A", 0, 10.0, open_price=None),
        make_bar("A", 1, 12.0, volume=None),
        make_bar("A", 2, 11.0, adj_close=None),
        make_bar("A", 3, 0.0, high_price=99.0),
        make_bar("A", 31, None),
    ]
    assert collect_sorted_rows(
        bars.monthly_bars(make_df(spark, "bars", daily_bars))
    ) == [("A", day(0), 12.0, 12.0, 10.0, 11.0, 12.0, 200, 3)]


def test_store_merge_is_order_independent_and_writes_only_batch_rows(spark, tmp_path):
    store = PriceStore(spark, str(tmp_path))
    assert store.read().isEmpty()
    store.merge(
        make_df(
            spark,
            "bars",
            [
                make_bar("A", -1, 9.0),
                make_bar("A", 0, 10.0, load=2),
                make_bar("A", 1, 11.0, load=2),
            ],
        )
    )
    before_df = store.read()
    updates_df = make_df(
        spark,
        "bars",
        [
            make_bar("A", 0, 1.0, load=1),
            make_bar("A", 1, math.nan, load=3),
            make_bar("A", 2, 12.0, load=3),
        ]
        * 2,
    )
    store.merge(updates_df)
    store.merge(updates_df)

    assert collect_sorted_rows(
        with_merge_outcome(store.read(), before_df),
        "trade_date",
        "close_price",
        "outcome",
    ) == [
        (day(-1), 9.0, "kept"),
        (day(0), 10.0, "kept"),
        (day(1), None, "updated"),
        (day(2), 12.0, "inserted"),
    ]
    existing_files = set(tmp_path.rglob("*.parquet"))
    store.merge(make_df(spark, "bars", [make_bar("A", 3, 13.0)]))
    (new_file,) = set(tmp_path.rglob("*.parquet")) ^ existing_files
    assert (
        new_file.parent.name == "trade_year=2024"
        and pq.read_metadata(new_file).num_rows == 1
    )


def test_scan_prunes_buckets_and_risk_report_avoids_shuffle(spark, tmp_path):
    symbols = [*(f"S{i}.SA" for i in range(12)), "MiXed.SA"]
    raw_bars = [
        make_bar(symbol, offset, 1.0 + offset % 5)
        for symbol in symbols
        for offset in range(-40, 40)
    ]
    PriceStore(spark, str(tmp_path), buckets=5).merge(make_df(spark, "bars", raw_bars))
    store = PriceStore(spark, str(tmp_path))
    store.merge(make_df(spark, "bars", [make_bar("S1.SA", 1, 9.0, load=2)]))
    store.table.compact()
    store.merge(make_df(spark, "bars", [make_bar("S1.SA", 2, 8.0, load=2)]))

    report_df = risk.risk_summary(
        risk.complete_indicators(bars.price_series(store.scan()))
    )
    assert "Exchange" not in report_df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_rows(report_df, "symbol", "n_days") == [
        (symbol, 17) for symbol in sorted(symbols)
    ]
    assert store.scan(["mixed.sa"], end=day(5), look_back="max").count() == 45

    # Deliberately corrupt every file that the scan should prune.
    for file in (tmp_path / "bars").rglob("*.parquet"):
        if (
            file.parent.name != "trade_year=2024"
            or "S1.SA" not in pq.ParquetFile(file).read()["symbol"].to_pylist()
        ):
            file.write_bytes(b"ruined")
    filtered_df = store.scan(["s1.sa"], end=day(3), look_back="3d")
    assert collect_sorted_rows(filtered_df, "trade_date", "close_price") == [
        (day(0), 1.0),
        (day(1), 9.0),
        (day(2), 8.0),
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_read_months_returns_full_months_and_broadcasts_only_within_limit(
    spark, tmp_path, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr("tickerloom.jobs.prices._MAX_BROADCAST_KEYS", limit)
    store = PriceStore(spark, str(tmp_path))
    store.merge(
        make_df(
            spark,
            "bars",
            [
                make_bar(symbol, offset, 1.0)
                for symbol in "AB"
                for offset in (-1, 0, 30, 31)
            ],
        )
    )
    store.merge(make_df(spark, "bars", [make_bar("A", 30, 2.0, load=2)]))
    months_df = make_df(
        spark, "symbol string, month_start date", [("A", day(0)), ("B", day(-31))]
    )
    filtered_df = store.read_months(months_df)
    assert (
        "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
    assert collect_sorted_rows(filtered_df, "symbol", "trade_date", "close_price") == [
        ("A", day(0), 1.0),
        ("A", day(30), 2.0),
        ("B", day(-1), 1.0),
    ]
    assert store.read_months(months_df.limit(0)).isEmpty()


@pytest.mark.parametrize("buckets", [None, 1])
def test_scan_partitions_scale_with_store_size(spark, tmp_path, monkeypatch, buckets):
    monkeypatch.setattr("tickerloom.runtime.ROWS_PER_TASK", 2)
    n_tasks = 3 * spark.sparkContext.defaultParallelism
    store = PriceStore(spark, str(tmp_path), buckets)
    store.merge(
        make_df(spark, "bars", [make_bar(f"S{i}", 0, 1.0) for i in range(2 * n_tasks)])
    )
    scanned_df = store.scan()
    assert (
        scanned_df.rdd.getNumPartitions() == n_tasks
        and scanned_df.count() == 2 * n_tasks
    )
    assert (
        "Exchange" in scanned_df._jdf.queryExecution().executedPlan().toString()
    ) == (buckets is not None)


def test_large_merge_into_few_buckets_is_split_across_many_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tickerloom.runtime.ROWS_PER_TASK", 20)
    store = PriceStore(spark, str(tmp_path), buckets=2)
    for load_id in (1, 2):
        store.merge(
            make_df(
                spark,
                "bars",
                [make_bar(f"S{i}", 0, float(load_id), load_id) for i in range(200)],
            )
        )
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        <= 40
    )
    assert collect_sorted_rows(store.read(), "close_price") == [(2.0,)] * 200
    assert collect_sorted_rows(store.scan(["S7", "S8"]), "symbol", "close_price") == [
        ("S7", 2.0),
        ("S8", 2.0),
    ]
