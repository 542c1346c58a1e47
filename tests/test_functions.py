"""Edge case tests for column expressions."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import day, make_df
from tickerloom.functions import dates, formatting, masks, payloads, text
from tickerloom.functions.numeric import is_positive
from tickerloom.functions.statistics import student_t_p_value


def apply(spark, expression, values, data_type="string"):
    return [
        row[0]
        for row in make_df(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression(col("x")))
        .collect()
    ]


def assert_expression_results(spark, expression, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, expression, cases, data_type))) == cases


def test_is_positive_accepts_only_finite_values_above_zero(spark):
    cases = {
        1.5: True,
        0.0: False,
        -1.0: False,
        math.inf: False,
        math.nan: False,
        None: None,
    }
    assert_expression_results(spark, lambda _: is_positive("x"), cases, "double")


def test_statement_amount_preserves_precision_and_rejects_invalid_formats(spark):
    valid_cases = {
        "1200": "1200.00",
        "-3,5": "-3.50",
        "999999999999999999,99": "999999999999999999.99",
    }
    invalid_inputs = [
        "1.200,00",
        "1.5",
        "1,5E3",
        "(1,0)",
        " 1",
        "1\n",
        "1,",
        "1,234",
        "1" * 19,
        "NaN",
        "",
        "١٢",
        None,
    ]
    assert_expression_results(
        spark,
        text.statement_amount,
        {
            **{key: Decimal(value) for key, value in valid_cases.items()},
            **dict.fromkeys(invalid_inputs),
        },
    )


def test_parses_report_number_formats(spark):
    assert_expression_results(
        spark,
        text.dotted_integer,
        {
            "890.000": 890000,
            "1.234.567": 1234567,
            "n/d": None,
            "1,5": None,
            "9" * 20: None,
        },
    )
    cases = {
        "12,345": Decimal("12.345"),
        "7": Decimal(7),
        "-": None,
        "1.5": None,
        "1234567,0": None,
    }
    assert_expression_results(spark, lambda x: text.parse_comma_decimal(x, 9, 3), cases)


def test_key_normalization_trims_only_surrounding_unicode_whitespace(spark):
    assert_expression_results(
        spark,
        text.trimmed_key,
        {"\t AÇO  S.A.\xa0 \n": "AÇO  S.A.", " \xa0": None, "": None, None: None},
    )
    long_code = "0" * 20 + "7"
    assert_expression_results(
        spark,
        text.numeric_key,
        {" 000906\xa0": 906, long_code: 7, "+906": None, "9.0": None, "9" * 20: None},
    )
    assert_expression_results(
        spark,
        lambda x: text.numeric_key(x, max_digits=18),
        {"000906": 906, long_code: None},
    )


def test_symbol_and_file_name_helpers(spark):
    assert_expression_results(
        spark,
        text.exchange_code,
        {"ABCD3.SA": "ABCD3", "A.SA.B": "A.SA.B", "ABCDXSA": "ABCDXSA"},
    )
    assert_expression_results(spark, text.ticker_folder_name, {"A.SA.B.SA": "A.B"})
    assert_expression_results(
        spark,
        text.file_extension,
        {"a.b.CSV": "CSV", "plain": "", ".hidden": "", ".a.b": "b", "end.": ""},
    )
    assert_expression_results(spark, text.ascii_lower, {"AÇÃOK": "aÇÃoK"})


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.floats(-1e12, 1e12) | st.integers(-9999, 9999).map(lambda n: n / 8),
        min_size=100,
        max_size=100,
    )
)
def test_format_fixed_matches_python_rounding(spark, values):
    values = [*values, 0.125, 0.375, 2.675, -0.001]
    assert apply(spark, lambda x: formatting.format_fixed(x, 2), values, "double") == [
        f"{value:.2f}" for value in values
    ]


def test_formats_p_values_and_currency(spark):
    assert_expression_results(
        spark,
        formatting.p_value_text,
        {0.00009: "<0.0001", 0.0001: "0.0001", 0.25: "0.2500", None: None},
        "double",
    )
    assert_expression_results(
        spark, formatting.money, {1234.5: "R$ 1234.50", None: None}, "double"
    )


def test_add_weekdays_matches_numpy_for_any_start_day(spark):
    cases = [(day(start), count) for start in range(7) for count in range(1, 23)]
    rows = (
        make_df(spark, "start date, n int", cases)
        .select(dates.add_weekdays(col("start"), col("n")))
        .collect()
    )
    assert [row[0] for row in rows] == [
        np.busday_offset(start, count, roll="backward").item() for start, count in cases
    ]


def test_look_back_periods(spark):
    leap_day = date(2024, 2, 29)
    start_dates_df = spark.range(1).select(
        *[
            dates.look_back_start(period, leap_day)
            for period in ("5y", "1mo", "9d", "ytd")
        ]
    )
    assert list(start_dates_df.first()) == [
        date(2019, 2, 28),
        date(2024, 1, 29),
        date(2024, 2, 20),
        date(2024, 1, 1),
    ]
    assert dates.look_back_start("max", leap_day) is None
    with pytest.raises(ValueError, match="look-back"):
        dates.look_back_start("5 years", leap_day)


@pytest.mark.parametrize("periods", [masks.DAYS, masks.MONTHS])
def test_block_and_slot_encoding_round_trips_dates_before_and_after_epoch(
    spark, periods
):
    month_starts = [
        date(year, month, 1)
        for year in (1927, 1969, 1970, 2024)
        for month in range(1, 13)
    ]
    assert (
        apply(
            spark,
            lambda _: periods.date(periods.block("x"), periods.slot("x")),
            month_starts,
            "date",
        )
        == month_starts
    )


def test_parse_payload_accepts_only_a_single_complete_json_object(spark):
    # The invalid payloads are synthetic.
    invalid_payloads = [
        None,
        "",
        "[]",
        "null",
        "3",
        '"a"',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{}',
        "{},{}",
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1},{"end of payload": 0}',
    ]
    valid_payloads = ["{}", ' {"a": null}\n', '{"a": {"b": [1]}}']
    assert_expression_results(
        spark,
        lambda x: payloads.parse_payload(x).isNotNull(),
        {
            **dict.fromkeys(invalid_payloads, False),
            **dict.fromkeys(valid_payloads, True),
        },
    )


def test_integer_field_accepts_only_integral_numbers(spark):
    expected_by_literal = {
        "3": 3,
        "-3": -3,
        "3.0": 3,
        "2.5": None,
        '"3"': None,
        "true": None,
        "null": None,
        "9" * 25: None,
    }
    cases = {
        f'{{"n": {literal}}}': expected
        for literal, expected in expected_by_literal.items()
    }
    assert_expression_results(
        spark,
        lambda x: payloads.integer_field(payloads.parse_payload(x), "n"),
        {**cases, '{"m": {"n": 1}}': None},
    )


def test_student_t_p_value_matches_numerical_integration(spark):
    def reference_p_value(t, dof):
        nodes, weights = np.polynomial.legendre.leggauss(400)

        def integrate_tail(angle):
            half_width = (math.pi / 2 - angle) / 2
            return (
                half_width
                * weights
                @ np.cos(angle + half_width * (nodes + 1)) ** (dof - 1)
            )

        return integrate_tail(math.atan(abs(t) / math.sqrt(dof))) / integrate_tail(0)

    cases = [
        (t, dof)
        for t in (0.0, 0.01, -0.9, 1.7, 1.75, 3.0, -5.5)
        for dof in (1, 2, 5, 61, 2500, 20000)
    ]
    result_df = make_df(
        spark, "t double, v bigint", [*cases, (7.0, 2500), (None, 5), (1.0, 0)]
    ).select(student_t_p_value("t", "v"))
    p_values = [row[0] for row in result_df.collect()]
    assert p_values[:-3] == pytest.approx(
        [reference_p_value(*case) for case in cases], rel=1e-9, abs=0
    )
    assert p_values[-3:] == [0.0, None, None]
