"""Edge case tests for trends, regressions and the market model."""

import numpy as np
import pytest

from tests.builders import (
    make_bar,
    column,
    day,
    make_df,
    prices,
    random_walk,
    collect_sorted_rows,
)
from tickerloom.operators import currency, market_model, regression, trends


def test_trend_summary_handles_linear_constant_and_short_series(spark):
    summary_df = trends.trend_summary(
        prices(spark, LINE=[0.1, 0.2, 0.3, 0.4], FLAT=[3.3] * 4, SHORT=[1.0, 2.0]),
        average_rows=5,
    )
    flat_row, linear_row = collect_sorted_rows(
        summary_df, "symbol", "slope", "r2", "std_err", "p_value", "average_gap_pct"
    )
    assert flat_row == ("FLAT", 0.0, None, 0.0, None, None)
    assert linear_row == ("LINE", pytest.approx(0.1), pytest.approx(1), 0.0, 0.0, None)


def test_trend_preserves_time_index_of_null_prices(spark):
    fitted_df = trends.with_trend(prices(spark, A=[1.0, None, 5.0, 7.0], B=[None, 2.0]))
    assert column(fitted_df, "fit") == pytest.approx([1, 3, 5, 7, None, None])
    assert column(fitted_df, "residual") == pytest.approx([0, None, 0, 0, None, None])


def test_market_model_handles_scaled_constant_and_gapped_series(spark):
    market = random_walk(1, 30)
    stock = random_walk(2, 30)
    gapped = [None if i % 4 == 1 else price for i, price in enumerate(stock)]
    prices_df = prices(
        spark,
        M=market,
        TWIN=[3 * price for price in market],
        FLAT=[2.0] * 30,
        GAPS=gapped,
        FEW=stock[:3],
    ).dropna()
    capm_df = market_model.capm(
        market_model.shared_date_returns(prices_df, prices_df, "M")
    )
    flat_row, gapped_row, scaled_row = collect_sorted_rows(
        capm_df, "symbol", "beta", "r2", "std_err", "t_stat", "p_value"
    )

    aligned = np.array([(x, y) for x, y in zip(market, gapped) if y is not None])
    assert gapped_row[1] == pytest.approx(
        np.polyfit(*(aligned[1:] / aligned[:-1] - 1).T, 1)[0]
    )
    assert flat_row == ("FLAT", 0.0, None, 0.0, None, None)
    assert scaled_row == ("TWIN", pytest.approx(1), pytest.approx(1), 0.0, None, None)
    assert market_model.same_day_returns(prices_df, "ABSENT").isEmpty()


def test_confidence_ellipse_is_closed_with_constant_mahalanobis_distance(spark):
    points = np.random.default_rng(0).normal(size=(50, 2)) @ [[1.0, -0.6], [0.0, 0.3]]
    df = make_df(
        spark,
        "symbol string, a double, b double",
        [("A", *point) for point in points.tolist()],
    )
    outline = np.array(
        collect_sorted_rows(
            regression.confidence_ellipse(df, "a", "b", points=12), "point_no", "x", "y"
        )
    )[:, 1:]
    offsets = outline - points.mean(axis=0)
    assert (offsets @ np.linalg.inv(np.cov(points.T)) * offsets).sum(
        axis=1
    ) == pytest.approx(5.991465)
    assert outline[0].tolist() == outline[-1].tolist()


def test_correlation_ranking_breaks_ties_by_feature_order_with_nulls_last(spark):
    rows = [("A", 1.0, -value, value, value) for value in (1.0, 2.0, 4.0)]
    df = make_df(
        spark, "symbol string, flat double, z double, a double, target double", rows
    )
    ranked_df = regression.feature_correlation(df, ["flat", "z", "a"], "target")
    assert collect_sorted_rows(
        ranked_df, "feature_rank", "feature_name", "strength"
    ) == [
        (1, "z", "strong"),
        (2, "a", "strong"),
        (3, "flat", None),
    ]


def test_fx_rates_are_deduplicated_and_not_forward_filled(spark):
    bars_df = make_df(
        spark, "bars", [make_bar("A", i, 10.0, currency="XXA") for i in range(4)]
    )
    rates_df = make_df(
        spark,
        "fx_rates",
        [
            ("XXA", day(0), 0.0),
            ("XXA", day(1), 2.0),
            ("XXA", day(1), 2.0),
            ("XXA", day(3), 4.0),
        ],
    )
    rebased_df = currency.rebase_dollar_prices(
        currency.convert_to_usd(bars_df, rates_df)
    )
    assert collect_sorted_rows(
        rebased_df, "trade_date", "price_usd", "usd_rebased"
    ) == [(day(1), 5.0, 100.0), (day(3), 2.5, 50.0)]
