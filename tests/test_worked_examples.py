"""Tests for named queries on inputs small enough to verify by hand."""

import math
from datetime import date
from decimal import Decimal
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    make_zip_archive,
    make_bar,
    day,
    make_df,
    moment,
    random_walk,
    report,
    collect_sorted_rows,
    write_tables,
)
from tickerloom.operators import distributions, evaluation, features
from tickerloom.plans import (
    filings,
    indices,
    markets,
    risk,
    trends,
    universes,
    volatility,
)
from tickerloom.plans.risk import RiskSettings


def series(symbol, values, step=1, **kwargs):
    return [
        make_bar(symbol, step * i, float(value), **kwargs)
        for i, value in enumerate(values)
    ]


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-9) for row in rows]


def test_drawdown_ignores_peaks_outside_lookback_window(spark, tmp_path):
    bars = [
        make_bar("A", -2000, 500.0),
        *series("A", [100, 200, 150]),
        *series("B", [10, 4]),
        *series("C", [1, 2]),
    ]
    screen_df = trends.drawdown_screen(spark, write_tables(tmp_path, bars=bars))
    assert collect_sorted_rows(
        screen_df, "drawdown_rank", "symbol", "drawdown_pct"
    ) == [(1, "B", -60), (2, "A", -25), (3, "C", 0)]


def test_moving_average_uses_exactly_last_200_bars(spark, tmp_path):
    bars = [
        *series("A", [1000, *[10] * 199, 210]),
        *series("FLAT", [7] * 200),
        *series("SHORT", [1] * 199),
    ]
    screen_df = trends.moving_average_screen(spark, write_tables(tmp_path, bars=bars))
    assert collect_sorted_rows(
        screen_df, "distance_rank", "symbol", "ma200", "distance_pct"
    ) == approx_rows(
        (1, "FLAT", 7, 0), (2, "A", 11, 100 * 199 / 11), (3, "SHORT", None, None)
    )


def test_deviation_bands_for_flat_trend(spark, tmp_path):
    # The fitted trend is constant at 100, so the deviations are 10, -20 and 10.
    bands_df = trends.deviation_bands(
        spark, write_tables(tmp_path, bars=series("A", [110, 80, 110]))
    )
    stddev = math.sqrt(300)
    assert collect_sorted_rows(
        bands_df, "dev_mean", "dev_median", "dev_std", "dev_last", "low1", "high2"
    ) == approx_rows((0, 10, stddev, 10, -stddev, 2 * stddev))


def test_volatility_levels_for_single_price_jump(spark, tmp_path):
    # One return of 0.1 in a 21-row window gives a standard deviation of 0.1 / sqrt(21). Two of five windows include it.
    levels_df = risk.volatility_levels(
        spark, write_tables(tmp_path, bars=series("A", [100] * 24 + [110] * 2))
    )
    jump_vol = 0.1 * math.sqrt(252 / 21)
    assert collect_sorted_rows(levels_df) == approx_rows(
        ("A", 5, 0.4 * jump_vol, jump_vol, 0, 0, jump_vol, jump_vol)
    )


def test_describe_computes_summary_statistics(spark):
    df = make_df(
        spark, "symbol string, f int", [("A", value) for value in (1, 2, 3, 10, None)]
    )
    assert collect_sorted_rows(distributions.describe(df, ["f"])) == approx_rows(
        ("A", "f", 4, 1, 4, math.sqrt(50 / 3), 1, 1.75, 2.5, 4.75, 10)
    )


def test_five_features_for_quadratic_stddev(spark):
    # With sd = t^2, the first difference is 2t - 1 and the second is 2, so a five-row sum has second difference 10.
    volumes = [*[5] * 39, 1, 9]
    rows = [("A", day(t), float(t * t), volume) for t, volume in enumerate(volumes)]
    features_df = features.with_five_features(
        make_df(spark, "symbol string, trade_date date, sd double, volume bigint", rows)
    )
    lagged_sd_sum = sum((t - lag) ** 2 for t in range(20, 41) for lag in range(1, 21))
    actual = [
        row[1:]
        for row in collect_sorted_rows(
            features_df, "trade_date", *features.FIVE_FEATURES
        )
    ]
    assert [actual[0], *actual[-2:]] == approx_rows(
        (0, 0, None, None, None),
        (0, 1, 14, None, 10 / (1 - 2 * 5)),
        (0, 2, 14, 1600 / lagged_sd_sum, 10 / (1 - 2 * 9)),
    )


def test_trend_distances_are_normalized_by_largest_residual(spark, tmp_path):
    # The fitted trends are constant at 8 and 5.
    bars = [*series("A", [10, 4, 10], step=31), *series("B", [4, 7, 4], step=31)]
    tables_dir = write_tables(
        tmp_path, bars=bars, universe_members=[("u", "a"), ("u", "B")]
    )
    distances_df = markets.markets_trend_distance(spark, tables_dir)
    assert collect_sorted_rows(
        distances_df, "symbol", "residual", "distance", "distance_rank"
    ) == approx_rows(("A", 2, 1, 2), ("B", -1, -0.5, 1))


def test_index_returns_are_weighted_over_traded_members(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path,
        bars=[*series("AAAA3.SA", [100, 110, 121]), *series("BBBB3.SA", [50, 40])],
        index_list=[("ONE", 1)],
        index_files=[
            ("ONE.csv", moment(0), report("AAAA3;;;1;75,000;", "BBBB3;;;1;25,000;"))
        ],
    )
    returns_df = indices.index_weighted_returns(spark, tables_dir)
    assert collect_sorted_rows(
        returns_df, "n_members", "covered_pct", "index_return", "cumulative_return"
    ) == approx_rows((1, 75, 0.1, 1.025 * 1.1 - 1), (2, 100, 0.025, 0.025))


def test_model_report_computes_classification_metrics(spark):
    samples = [(1, 0.9), (1, 0.8), (1, 0.3), (0, 0.6), (0, 0.3), (None, 0.7), (1, None)]
    rows = [
        ("A", label, probability, probability and int(probability > 0.5))
        for label, probability in samples
    ]
    scored_df = make_df(
        spark, "symbol string, label int, prob_rise double, prediction int", rows
    )
    (metrics,) = evaluation.model_report(scored_df, ["symbol"]).collect()
    assert (metrics.n_predicted_fall, metrics.n_predicted_rise) == (2, 4)
    assert (metrics.tn, metrics.fp, metrics.fn, metrics.tp) == (1, 1, 1, 2)
    assert (metrics.accuracy, metrics.auc) == pytest.approx((3 / 5, 4.5 / 6))
    assert [tuple(row) for row in metrics.classes] == approx_rows(
        ("0", 1 / 2, 1 / 2, 1 / 2, 2),
        ("1", 2 / 3, 2 / 3, 2 / 3, 3),
        ("macro", 7 / 12, 7 / 12, 7 / 12, 5),
        ("weighted", 3 / 5, 3 / 5, 3 / 5, 5),
    )


def test_risk_report_applies_all_settings(spark, tmp_path):
    adj_closes = random_walk(3, 60)
    bars = [
        make_bar(symbol, i, 1.0 + i, adj_close=value)
        for symbol in "ABC"
        for i, value in enumerate(adj_closes)
    ]
    tables_dir = write_tables(
        tmp_path, bars=bars, universe_members=[("u", "a"), ("u", "c")]
    )
    settings = RiskSettings(["a", "b"], True, "40d", day(50), "adj_close", 7, 5, [0.9])

    prices = pd.Series(adj_closes[10:50])
    returns = prices.pct_change()
    value_at_risk = 100 * NormalDist().inv_cdf(0.1) * returns[7:].std()
    volatility_pct = 100 * math.sqrt(252) * returns[-7:].std()
    custom_df = risk.risk_report_settings(spark, tables_dir, settings=settings).where(
        "setting_name = 'custom'"
    )
    assert collect_sorted_rows(custom_df.drop("setting_name")) == approx_rows(
        (
            "A",
            33,
            100 * (adj_closes[49] / adj_closes[17] - 1),
            100 * (prices / prices.cummax() - 1)[7:].min(),
            value_at_risk,
            volatility_pct,
            math.sqrt(252) * returns[-5:].mean() / returns[-5:].std(),
        )
    )
    assert collect_sorted_rows(
        risk.risk_summary(spark, tables_dir, settings=settings), "var90_pct"
    ) == approx_rows((value_at_risk,))
    assert collect_sorted_rows(
        risk.risk_current_state(spark, tables_dir, settings=settings), "volatility_pct"
    ) == approx_rows((volatility_pct,))
    assert ("Value at risk 90%",) in collect_sorted_rows(
        risk.risk_report_card(spark, tables_dir, settings=settings), "figure"
    )


def test_temporal_split_gap_prevents_label_leakage(spark, tmp_path):
    # 142 bars yield 100 labeled rows.
    tables_dir = write_tables(tmp_path, bars=series("A", random_walk(0, 142)))

    def get_split_counts(gap):
        split_df = volatility.temporal_split(spark, tables_dir, gap=gap)
        return collect_sorted_rows(
            split_df.groupBy("split_name", "looks_into_test").count()
        )

    assert get_split_counts(0) == [
        ("test", False, 50),
        ("train", False, 29),
        ("train", True, 21),
    ]
    assert get_split_counts(21) == [("test", False, 50), ("train", False, 29)]
    scored_df = volatility.volatility_tree_five_features(spark, tables_dir, gap=21)
    assert collect_sorted_rows(scored_df.groupBy("split_name").count()) == [
        ("test", 50),
        ("train", 29),
    ]


def test_panel_deviations_and_moving_averages_match_pandas(spark, tmp_path):
    wide_pdf = pd.DataFrame(
        {symbol: random_walk(seed, 40) for seed, symbol in enumerate("ABC")}
    )
    wide_pdf.iloc[[3, 17], 0] = wide_pdf.iloc[[39], 1] = np.nan
    bars = [
        make_bar(symbol, i, value)
        for symbol in wide_pdf
        for i, value in wide_pdf[symbol].dropna().items()
    ]
    tables_dir = write_tables(
        tmp_path, bars=bars, universe_members=[("u", symbol) for symbol in wide_pdf]
    )
    aligned_pdf = wide_pdf.dropna().reset_index(drop=True)

    result_pdf = universes.group_trend_deviation(
        spark, tables_dir, bins=5, output_dir=str(tmp_path / "out")
    ).toPandas()
    histograms_pdf = (
        spark.read.parquet(f"{tmp_path}/out/histograms")
        .toPandas()
        .sort_values("bin_no")
    )
    for symbol, rows in result_pdf.sort_values("time_index").groupby("symbol"):
        fit = np.polyval(
            np.polyfit(aligned_pdf.index, aligned_pdf[symbol], 1), aligned_pdf.index
        )
        deviations = 100 * (aligned_pdf[symbol] / fit - 1)
        counts, _ = np.histogram(deviations, bins=5)
        np.testing.assert_allclose(rows.deviation_pct, deviations)
        assert rows.n_in_bin.tolist() == counts[rows.bin_no - 1].tolist()
        assert (
            histograms_pdf[histograms_pdf.symbol == symbol].n_values.tolist()
            == counts[counts > 0].tolist()
        )

    distances = (
        100 * (aligned_pdf.iloc[-1] / aligned_pdf.tail(10).mean() - 1)
    ).sort_values()
    screen_df = universes.group_moving_average_screen(spark, tables_dir, rows=10)
    expected = [(rank, *entry) for rank, entry in enumerate(distances.items(), start=1)]
    assert collect_sorted_rows(
        screen_df, "distance_rank", "symbol", "distance_pct"
    ) == approx_rows(*expected)


def test_monthly_histograms_exclude_incomplete_month_and_unaligned_returns(
    spark, tmp_path
):
    bars = [
        *series("A", [1, 2, 4, 4, 6, 99], step=31),
        *series("B", [5, 5, 5, 5, 5], step=31)[1:],
    ]
    tables_dir = write_tables(
        tmp_path, bars=bars, universe_members=[("u", "A"), ("u", "B")]
    )
    result_df = (
        markets.markets_monthly_histograms(spark, tables_dir, bins=2)
        .where("symbol = 'A'")
        .drop("universe", "symbol")
    )
    assert collect_sorted_rows(result_df) == [
        ("price", 1, 2, 1.0, 3.5, False),
        ("price", 2, 3, 3.5, 6.0, True),
        ("return", 1, 1, 0.0, 0.5, False),
        ("return", 2, 2, 0.5, 1.0, True),
    ]


def test_rejoining_constituent_has_two_membership_intervals(spark, tmp_path):
    contents = [
        report("STAY3", "BACK3", "BACK3"),
        report("STAY3", "NaN"),
        b"",
        report("STAY3", "BACK3"),
    ]
    files = [(f"ONE_{i}", moment(i), content) for i, content in enumerate(contents)]
    tables_dir = write_tables(tmp_path, index_list=[("ONE", 1)], index_files=files)
    history_df = indices.index_membership_history(spark, tables_dir)
    assert collect_sorted_rows(
        history_df.selectExpr(
            "symbol", "first_file", "last_file", "n_reports", "day(valid_to)"
        )
    ) == [
        ("BACK3.SA", "ONE_0", "ONE_0", 1, 2),
        ("BACK3.SA", "ONE_3", "ONE_3", 1, None),
        ("STAY3.SA", "ONE_0", "ONE_3", 3, None),
    ]


def make_statement_line(quarter, version, account, amount):
    return (
        "DRE_con",
        2020,
        "11",
        None,
        None,
        quarter,
        version,
        "ÚLTIMO",
        None,
        account,
        None,
        amount,
    )


def test_statement_series_uses_latest_version_and_computes_year_over_year_change(
    spark, tmp_path
):
    amounts = [
        ("2019-03-31", "9", "1,0"),
        ("2019-03-31", "10", "2,5"),
        ("2020-03-31", None, "4"),
        ("2020-03-31", "x", "4,00"),
        ("2022-03-31", "1", "5"),
        ("2023-03-31", "1", "6"),
        ("2023-03-31", "1", "7"),
        ("2023-02-30", "1", "8"),
    ]
    lines = [
        make_statement_line(quarter, version, "3.01", amount)
        for quarter, version, amount in amounts
    ]
    result_df = filings.ticker_statement_series(
        spark, write_tables(tmp_path, filing_lines=lines, issuers=[("A.SA", "11")])
    )
    assert collect_sorted_rows(
        result_df,
        "period_end",
        "version_no",
        "n_lines",
        "n_amounts",
        "amount",
        "year_change",
    ) == [
        (date(2019, 3, 31), 10, 1, 1, Decimal("2.5"), None),
        (date(2020, 3, 31), 0, 2, 1, Decimal(4), Decimal("1.5")),
        (date(2022, 3, 31), 1, 1, 1, Decimal(5), None),
        (date(2023, 3, 31), 1, 2, 2, None, None),
    ]


def test_restatements_compare_only_statements_present_in_both_sources(spark, tmp_path):
    stored_amounts = {"same": "1,0", "changed": "2", "gone": "3", "blank": "n/d"}
    lines = [
        make_statement_line("Q1", "1", *entry) for entry in stored_amounts.items()
    ] + [make_statement_line("Q2", "1", "alone", "1")]
    new_rows = [
        "1;gone;3",
        "2;same;1",
        "2;changed;2",
        "2;changed;2,5",
        "2;new;4",
        "2;blank;",
    ]
    csv_text = "CNPJ_CIA;DT_REFER;ORDEM_EXERC;VERSAO;CD_CONTA;VL_CONTA\n" + "".join(
        f" 11;Q1;ÚLTIMO;{row}\n" for row in new_rows
    )
    archives = [
        (
            "in",
            "itr_cia_aberta_2020.zip",
            moment(0),
            make_zip_archive(("itr_cia_aberta_DRE_con_2020.csv", csv_text)),
        )
    ]
    result_df = filings.filings_restatements(
        spark, write_tables(tmp_path, filing_lines=lines, filing_archives=archives)
    )
    assert collect_sorted_rows(
        result_df, "cd_conta", "outcome", "stored_amount", "new_amount"
    ) == [
        ("changed", "restated", 2, Decimal("2.5")),
        ("gone", "withdrawn", 3, None),
        ("new", "added", None, 4),
    ]
