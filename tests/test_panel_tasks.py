"""Check that panel studies scale the task count, not the task size, as panels grow. Prices are synthetic."""

import pytest

from tests.builders import (
    make_bar,
    day,
    make_df,
    prices,
    random_walk,
    collect_sorted_rows,
    write_tables,
)
from tickerloom import runtime
from tickerloom.operators import correlation, joins, ranking
from tickerloom.operators.panels import Panel
from tickerloom.plans import universes

STUDIES = [
    universes.group_trend_deviation,
    universes.group_histograms,
    universes.group_deviation_bands,
    universes.panel_complete_returns,
    universes.universe_return_correlation,
    universes.group_moving_average_screen,
    universes.group_trend_screen,
]


@pytest.mark.parametrize("study", STUDIES)
def test_partitions_scale_with_panel_row_count(spark, tmp_path, monkeypatch, study):
    n_days = spark.sparkContext.defaultParallelism + 5
    series = {symbol: random_walk(seed, n_days) for seed, symbol in enumerate("AB")}
    bars = [
        make_bar(symbol, offset, price)
        for symbol, walk in series.items()
        for offset, price in enumerate(walk)
    ]
    members = [(universe, symbol) for universe in "xyz" for symbol in series]
    original_rows, panel_dfs = Panel.rows, []

    def spy_rows(panel):
        panel_dfs.append(original_rows(panel))
        return panel_dfs[-1]

    monkeypatch.setattr(Panel, "rows", spy_rows)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", len(members))
    assert not study(
        spark, write_tables(tmp_path, bars=bars, universe_members=members)
    ).isEmpty()
    assert [df.rdd.getNumPartitions() for df in panel_dfs] == [n_days]


@pytest.mark.parametrize(
    "study",
    [
        universes.group_histograms,
        universes.group_deviation_bands,
        universes.panel_complete_returns,
        universes.group_moving_average_screen,
        universes.group_trend_screen,
    ],
)
def test_price_partitions_and_block_files_scale_with_bar_count(
    spark, tmp_path, monkeypatch, study
):
    n_tasks = spark.sparkContext.defaultParallelism + 5
    symbols = [f"S{i}" for i in range(10 * n_tasks)]
    bars = [
        make_bar(symbol, offset, price)
        for symbol in symbols
        for offset, price in enumerate(random_walk(0, 4))
    ]
    original_of, recorded_counts = Panel.of, []

    def spy_of(prices, *args, **kwargs):
        panel = original_of(prices, *args, **kwargs)
        recorded_counts.append(
            (prices.rdd.getNumPartitions(), len(panel.blocks.inputFiles()))
        )
        return panel

    monkeypatch.setattr(Panel, "of", spy_of)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", len(bars) // n_tasks)
    members = [("x", symbol) for symbol in symbols]
    assert not study(
        spark, write_tables(tmp_path, bars=bars, universe_members=members)
    ).isEmpty()
    assert recorded_counts == [(n_tasks, n_tasks)]


def test_correlation_partitions_scale_with_return_count(spark, tmp_path, monkeypatch):
    n_universes = spark.sparkContext.defaultParallelism + 5
    series = {symbol: random_walk(seed, 6) for seed, symbol in enumerate("AB")}
    bars = [
        make_bar(symbol, offset, price)
        for symbol, walk in series.items()
        for offset, price in enumerate(walk)
    ]
    members = [(f"u{i}", symbol) for i in range(n_universes) for symbol in series]
    monkeypatch.setattr(correlation, "_RETURNS_PER_TASK", 10)
    pairs_df = universes.universe_return_correlation(
        spark, write_tables(tmp_path, bars=bars, universe_members=members)
    )
    assert pairs_df.rdd.getNumPartitions() == pairs_df.count() == n_universes


def make_two_day_panel(spark, n_symbols):
    """Return a panel of two universes with the same symbols, along with its expected rows."""
    series = {f"S{i}": random_walk(i, 2) for i in range(n_symbols)}
    members = [(universe, symbol) for universe in "xy" for symbol in series]
    rows = [
        (*member, day(offset), price)
        for member in members
        for offset, price in enumerate(series[member[1]])
    ]
    return Panel.of(
        prices(spark, **series),
        make_df(spark, "universe string, symbol string", members),
    ), sorted(rows)


@pytest.mark.parametrize("growth", [1, 2])
def test_price_lookup_partitions_scale_with_mask_and_block_counts(
    spark, as_if_large, monkeypatch, growth
):
    n_symbols = growth * (spark.sparkContext.defaultParallelism + 1)
    panel, expected = make_two_day_panel(spark, n_symbols)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    panel_df = panel.rows(for_windows=False)
    assert panel_df.rdd.getNumPartitions() == n_symbols
    assert collect_sorted_rows(panel_df) == expected


@pytest.mark.parametrize("growth", [1, 2])
def test_panel_cleaning_partitions_scale_with_mask_count(
    spark, as_if_large, monkeypatch, growth
):
    n_tasks = growth * (spark.sparkContext.defaultParallelism + 1)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 20)
    panel, expected = make_two_day_panel(spark, 10 * n_tasks)
    assert (
        panel.held.rdd.getNumPartitions()
        == panel.members.rdd.getNumPartitions()
        == n_tasks
    )
    assert (
        collect_sorted_rows(panel.within_gap_limit().on_shared_dates().rows())
        == expected
    )


def test_salted_join_partitions_scale_with_mask_count_above_broadcast_limit(
    spark, as_if_large, monkeypatch
):
    n_tasks = spark.sparkContext.defaultParallelism + 1
    original_salted_join = joins.salted_join
    joined_dfs = []

    def spy_salted_join(*args, **kwargs):
        joined_dfs.append(original_salted_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 10)
    panel, expected = make_two_day_panel(spark, 10 * n_tasks)
    assert collect_sorted_rows(panel.rows()) == expected
    assert [df.rdd.getNumPartitions() for df in joined_dfs] == [n_tasks, 2 * n_tasks]


@pytest.mark.parametrize("growth", [1, 2])
def test_ranking_partitions_scale_with_member_count(
    spark, as_if_large, monkeypatch, growth
):
    n_tasks = growth * (spark.sparkContext.defaultParallelism + 1)
    ranks = range(1, 10 * n_tasks + 1)
    expected = [
        (universe, f"S{rank:05}", float(rank // 3), rank)
        for universe in "xy"
        for rank in ranks
    ]
    monkeypatch.setattr(runtime, "ROWS_PER_TASK", 20)
    slopes_df = make_df(
        spark,
        "universe string, symbol string, slope double",
        [row[:3] for row in reversed(expected)],
    )
    ranked_df = ranking.rank_within(slopes_df, "universe", "slope", "place")
    assert len(ranked_df.inputFiles()) == ranked_df.rdd.getNumPartitions() == n_tasks
    assert collect_sorted_rows(ranked_df) == expected
