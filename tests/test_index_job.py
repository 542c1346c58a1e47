"""Tests for parsing and loading index composition reports. All reports, including malformed ones, are synthetic."""

import json
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_df, moment, report, collect_sorted_rows
from tests.comparison import assert_same_rows, connect
from tickerloom.jobs.indices import IndexJob
from tickerloom.operators import indices
from tickerloom.operators.substrings import substring_join
from tickerloom.plans.indices import index_load_audit
from tickerloom.plans.indices_sql import HOLDINGS_CTE
from tickerloom.sources import compositions


def test_parser_skips_title_header_and_footer_for_any_line_ending(spark):
    lines = [
        "AAAA3;AÇO SUL ;ON;890.000;60,250;",
        "",
        "TOO;MANY;;;;;",
        "NaN;;PN;n/d;-",
        '"SHORT',
    ]
    contents = {
        "lf": report(*lines),
        "crlf": report(*lines, ending="\r\n"),
        "unended": report(*lines)[:-1],
        "four lines": report(),
        "page": b"<html>Try again later</html>",
        "empty": b"",
    }
    files_df = make_df(
        spark,
        "index_files",
        [(name, moment(0), content) for name, content in contents.items()],
    )
    expected_holdings = [
        (3, "AAAA3", "AÇO SUL ", "ON", 890000, Decimal("60.250")),
        (6, None, None, "PN", None, None),
        (7, '"SHORT', None, None, None, None),
    ]
    actual = collect_sorted_rows(
        compositions.holdings(files_df),
        "file_name",
        "line_no",
        *compositions.HOLDING_COLUMNS,
    )
    assert actual == [
        (name, *holding)
        for name in ("crlf", "lf", "unended")
        for holding in expected_holdings
    ]


def test_list_order_breaks_ties_when_file_name_matches_multiple_codes(spark):
    expected = {"ABCD_1.csv": "ABC", "ABC_XY.csv": "XY", "abc.csv": None}
    index_list_df = make_df(spark, "index_list", [("ABCD", 3), ("XY", 1), ("ABC", 2)])
    tagged_df = indices.tag_files(
        make_df(spark, "file_name string", [(name,) for name in expected]),
        index_list_df,
    )
    assert dict(collect_sorted_rows(tagged_df)) == expected


def test_matching_50k_codes_agrees_with_brute_force(spark, as_if_large):
    rng = random.Random(0)

    def random_string(length):
        return "".join(rng.choices("ABCDEFGHIJKLMNOPabÇ0123456789", k=length))

    codes = list(
        dict.fromkeys(
            random_string(rng.choice([3, *range(4, 9), *range(4, 9)]))
            for _ in range(55_000)
        )
    )[:50_000]
    files = {
        random_string(rng.randrange(9))
        + rng.choice(["", rng.choice(codes)]): random_string(200)
        for _ in range(40)
    }
    files_df = make_df(
        spark,
        "index_files",
        [(name, moment(0), text.encode("latin-1")) for name, text in files.items()],
    )
    index_list_df = make_df(
        spark, "index_list", [(code, order) for order, code in enumerate(codes)]
    )
    tags = dict(
        collect_sorted_rows(
            indices.tag_files(files_df, index_list_df), "file_name", "index_code"
        )
    )
    assert tags == {
        name: next((code for code in codes if code in name), None) for name in files
    }

    lowercase_files = [
        (name.encode().lower(), text.encode().lower()) for name, text in files.items()
    ]
    expected = {}
    for code in codes:
        pattern = code.encode().lower()
        matched_by_name = [
            pattern in name
            for name, text in lowercase_files
            if pattern in name or pattern in text
        ]
        expected[code] = (len(matched_by_name), matched_by_name.count(False))
    coverage = indices.landing_coverage(files_df, index_list_df).toArrow().to_pylist()
    assert {
        row["index_code"]: (row["n_files"], row["n_by_content"]) for row in coverage
    } == expected


def test_substring_join_handles_empty_and_null_values(spark):
    texts_df = make_df(
        spark,
        "name string, text string",
        [("word", "aéé"), ("empty", ""), ("null", None)],
    )
    codes_df = make_df(spark, "code string", [("é",), ("",), (None,), ("aééa",)])
    assert collect_sorted_rows(substring_join(texts_df, "text", codes_df, "code")) == [
        ("empty", ""),
        ("word", ""),
        ("word", "é"),
    ]
    assert substring_join(texts_df, "text", codes_df.limit(0), "code").isEmpty()


def test_audit_trail_does_not_double_count_holdings_on_rerun(spark, data_dir, tmp_path):
    sql = f"""WITH {HOLDINGS_CTE}
        SELECT file_name AS item_key, files.index_code, files.modified_at AS input_mtime, nullif(count(line_no), 0)
            AS processed_rows,
            CASE WHEN count(line_no) = 0 THEN 'transform_exception' END AS failure_point
        FROM files LEFT JOIN holdings USING (file_name) WHERE files.index_code IS NOT NULL GROUP BY 1, 2, 3"""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    for _ in range(2):
        audit_df = index_load_audit(spark, data_dir, output_dir=str(tmp_path))
        assert_same_rows(audit_df.select(*expected.column_names).toArrow(), expected)
    assert IndexJob(spark, str(tmp_path)).ledger.read().count() == 2 * expected.num_rows
