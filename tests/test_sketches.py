"""Tests that approximate queries match the exact results within their error bounds."""

import math

import pytest

from tests.comparison import connect
from tickerloom.plans import filings, risk
from tickerloom.plans.filings_sql import LINES_CTE
from tickerloom.plans.inputs_sql import INDICATORS_CTE


@pytest.mark.parametrize(
    ("query", "group", "value", "levels", "error"),
    [
        (
            risk.approx_tail_risk,
            "year(trade_date)",
            "100 * r",
            (0.01, 0.05, 0.5),
            0.001,
        ),
        (
            risk.approx_volatility_levels,
            "date_trunc('month', trade_date)::DATE",
            "vol",
            (0.25, 0.5, 0.75, 0.9),
            0.005,
        ),
    ],
)
def test_approx_quantiles_are_within_rank_error(
    spark, data_dir, query, group, value, levels, error
):
    sql = f"""WITH {INDICATORS_CTE}
        SELECT {group}, list_sort(list({value})) FROM indicators WHERE {value} IS NOT NULL GROUP BY 1"""
    sorted_values = dict(connect(data_dir).sql(sql).fetchall())
    rows = query(spark, data_dir).collect()
    assert {row[0]: row[1] for row in rows} == {
        key: len(values) for key, values in sorted_values.items()
    }
    for key, n, *estimates in rows:
        for level, estimate in zip(levels, estimates, strict=True):
            min_rank = max(1, math.floor((level - error) * n))
            max_rank = min(n, math.ceil((level + error) * n) + 1)
            assert (
                sorted_values[key][min_rank - 1] - 1e-12
                <= estimate
                <= sorted_values[key][max_rank - 1] + 1e-12
            )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    sql = f"""WITH {LINES_CTE}
        SELECT kind, file_year, count(*), count(DISTINCT tax_id), count(DISTINCT cd_conta) FROM lines GROUP BY ALL"""
    exact_counts = sorted(connect(data_dir).sql(sql).fetchall())
    for actual, expected in zip(
        sorted(filings.approx_filer_counts(spark, data_dir).collect()),
        exact_counts,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)
