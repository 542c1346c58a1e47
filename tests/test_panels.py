"""Tests comparing long-format panels with wide-format pandas DataFrames."""

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    column,
    day,
    make_df,
    prices,
    random_walk,
    collect_sorted_rows,
)
from tickerloom.operators import panels
from tickerloom.operators.correlation import correlation_matrix
from tickerloom.operators.panels import Panel

UNIVERSES = {
    "big": ["A", "B", "C", "LATE", "EMPTY", "UNKNOWN"],
    "small": ["B", "LATE"],
    "apart": ["EARLY", "LATE"],
}
ALIGNED = "universe string, symbol string, trade_date date, price double"


def make_ragged_series():
    rng = np.random.default_rng(5)
    series = {
        symbol: [
            None if rng.random() < 0.1 else price for price in random_walk(seed, 200)
        ]
        for seed, symbol in enumerate("ABC")
    }
    return {
        **series,
        "EARLY": random_walk(4, 40) + [None] * 160,
        "LATE": [None] * 160 + random_walk(5, 40),
        "EMPTY": [None] * 200,
    }


def pivot_prices(pdf, universe):
    return pdf[pdf.universe == universe].pivot(
        index="trade_date", columns="symbol", values="price"
    )


@pytest.mark.parametrize("large", [False, True])
def test_alignment_and_cleaning_match_pandas(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    series = make_ragged_series()
    members_df = make_df(
        spark,
        "universe string, symbol string",
        [(name, symbol) for name, symbols in UNIVERSES.items() for symbol in symbols],
    )
    panel = Panel.of(prices(spark, **series), members_df)
    cleaned = panel.within_gap_limit(50).on_shared_dates()
    aligned = panel.rows().toPandas()
    complete = cleaned.rows().toPandas()

    wide_prices = pd.DataFrame(series, index=map(day, range(200)), dtype=float)
    expected_extents = []
    for name, symbols in sorted(UNIVERSES.items()):
        expected = (
            wide_prices.filter(sorted(symbols))
            .dropna(how="all")
            .dropna(how="all", axis=1)
        )
        assert pivot_prices(aligned, name).equals(expected)
        expected = expected.loc[:, expected.isna().sum() <= 50].dropna()
        assert (
            pivot_prices(complete, name).equals(expected)
            if len(expected)
            else pivot_prices(complete, name).empty
        )
        expected_extents.append((name, *reversed(expected.shape)))
    assert collect_sorted_rows(cleaned.extent()) == expected_extents
    assert collect_sorted_rows(cleaned.holding("A").extent(), "universe") == [("big",)]


def test_trim_incomplete_period_applies_null_and_zero_checks_once_each(spark):
    cases = {
        "closed": ([1, 2, 3], [1, 2, 3], 3),
        "zeros": ([1, 0, 0], [1, 0, 0], 2),
        "one zero": ([1, 2, 0], [1, 2, 3], 3),
        "gaps": ([1, 2, 3], [1, None, None], 2),
        "zero and gap": ([1, 2, 0], [1, None, None], 2),
        "zeros after gap": ([1, 2, 0], [1, None, 0], 1),
    }
    rows = [
        (name, symbol, day(offset), price)
        for name, (prices_a, prices_b, _) in cases.items()
        for symbol, values in (("A", prices_a), ("B", prices_b))
        for offset, price in enumerate(values)
    ]
    trimmed_df = panels.trim_incomplete_period(make_df(spark, ALIGNED, rows))
    assert dict(collect_sorted_rows(trimmed_df.groupBy("universe").count())) == {
        name: 2 * case[2] for name, case in cases.items()
    }


def test_late_starting_member_is_rebased_only_to_its_own_first_price(spark):
    aligned_df = make_df(
        spark,
        ALIGNED,
        [
            ("u", "A", day(offset), price)
            for offset, price in enumerate([None, 10, None, 15])
        ],
    )
    rebased_df = panels.rebase(panels.forward_fill(aligned_df))
    assert column(rebased_df, "rebased") == [None] * 4
    assert column(rebased_df, "rebased_own") == [None, 100.0, 100.0, 150.0]


def test_tiled_correlation_matrix_covers_each_pair_once(spark):
    returns = pd.DataFrame(
        np.random.default_rng(0).normal(size=(20, 9)), columns=list("ABCDEFGHI")
    ).assign(FLAT=0.1)
    rows = [
        ("u", symbol, day(offset), value)
        for symbol in returns
        for offset, value in enumerate(returns[symbol])
    ]
    returns_df = make_df(
        spark, "universe string, symbol string, trade_date date, ret double", rows
    )
    actual = collect_sorted_rows(
        correlation_matrix(returns_df, band_size=3),
        "symbol_a",
        "symbol_b",
        "correlation",
    )
    expected = [
        (
            first,
            second,
            (
                None
                if "FLAT" in (first, second)
                else pytest.approx(returns[first].corr(returns[second]))
            ),
        )
        for first in sorted(returns)
        for second in sorted(returns)
        if first < second
    ]
    assert actual == expected


def test_shared_date_returns_match_pandas_forward_fill_including_zero_prices(
    spark, as_if_large
):
    series = make_ragged_series()
    series["A"][170:176] = [0.0, None, 0.0, None, None, 5.0]
    series["B"][197:], series["LATE"][160] = [0.0, None, None], 0.0
    members = [
        (universe, symbol)
        for universe, symbols in UNIVERSES.items()
        for symbol in symbols
    ]
    returns_df = panels.shared_date_member_returns(
        prices(spark, **series),
        make_df(spark, "universe string, symbol string", members),
    )
    expected = {}
    for universe, symbols in UNIVERSES.items():
        wide_prices = (
            pd.DataFrame(series, dtype=float)
            .filter(symbols)
            .dropna(how="all")
            .dropna(axis=1, how="all")
        )
        returns = (
            wide_prices.ffill()
            .pct_change(fill_method=None)
            .replace(np.inf, 0)
            .dropna()
            .stack()
        )
        expected |= {
            (universe, symbol, day(offset)): ret
            for (offset, symbol), ret in returns.items()
        }
    assert {row[:3]: row.ret for row in returns_df.collect()} == pytest.approx(expected)
