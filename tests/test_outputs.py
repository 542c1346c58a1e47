"""Tests for output tables, CSV datasets and landing folders."""

import os
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.builders import make_df, moment, collect_sorted_rows
from tickerloom.sources import csv_files
from tickerloom.sources.folders import Folder
from tickerloom.sources.landed import list_landed_files, read_landed_files, with_content
from tickerloom.sources.outputs import KeyedTable, OutputTable

PAIRS_SCHEMA = "part string, value int"

# Synthetic values that CSV writers and readers tend to corrupt.
EDGE_CASE_STRINGS = [
    "AÇÃO",
    "007",
    "  padded\t",
    'a "b", c',
    '"',
    '""',
    "two\nlines",
    "cr\r",
    "crlf\r\nend",
    "back\\",
    "#",
    "NaN",
    " ",
    "\xa0",
]


def read_output_directly(output, path=None):
    """Read the output's rows by path and format, as an external reader would."""
    return collect_sorted_rows(
        output.spark.read.load(
            path or output.path, output.file_format, PAIRS_SCHEMA, header=True
        ),
        "part",
        "value",
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_overwrites_individual_partitions_or_entire_table(spark, tmp_path, file_format):
    output = OutputTable(
        spark, f"{tmp_path}/my pairs", PAIRS_SCHEMA, ["part"], file_format
    )
    output.replace(
        make_df(spark, PAIRS_SCHEMA, [("007", 1), ("a/b: 50%+é", 2), ("c", 3)])
    )
    output.replace_partitions(
        make_df(spark, PAIRS_SCHEMA, [("c", 4), ("c", 4), ("d", 5)])
    )
    output.replace_partitions(make_df(spark, PAIRS_SCHEMA, []))
    expected = [("007", 1), ("a/b: 50%+é", 2), ("c", 4), ("c", 4), ("d", 5)]
    assert (
        read_output_directly(output)
        == collect_sorted_rows(output.read())
        == collect_sorted_rows(output.as_table(f"pairs_{file_format}"))
        == expected
    )
    assert collect_sorted_rows(output.partitions()) == [
        ("007",),
        ("a/b: 50%+é",),
        ("c",),
        ("d",),
    ]

    output.replace_partitions(
        make_df(spark, PAIRS_SCHEMA, [("d", 6)]), within=col("part") > "a"
    )
    assert (
        read_output_directly(output)
        == collect_sorted_rows(output.as_table(f"pairs_{file_format}"))
        == [("007", 1), ("d", 6)]
    )
    output.replace(make_df(spark, PAIRS_SCHEMA, []))
    assert (
        read_output_directly(output)
        == collect_sorted_rows(output.read())
        == collect_sorted_rows(output.partitions())
        == []
    )
    history = [read_output_directly(output, folder) for folder in output.history()]
    assert history == [[("c", 3)], expected[1:], [("007", 1), ("d", 6)]]
    with pytest.raises(ValueError, match="is not the one in"):
        OutputTable(spark, f"{tmp_path}/other", PAIRS_SCHEMA).as_table(
            f"pairs_{file_format}"
        )


def test_interrupted_write_preserves_existing_data(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        OutputTable(spark, f"{tmp_path}/pairs").read()
    output = OutputTable(spark, f"{tmp_path}/pairs", PAIRS_SCHEMA, ["part"])
    assert collect_sorted_rows(output.read()) == []
    output.replace(make_df(spark, PAIRS_SCHEMA, [("a", 1)]))
    with pytest.raises(OSError, match="stopped"), output.replacement() as staging:
        make_df(spark, PAIRS_SCHEMA, [("a", 99)]).write.partitionBy("part").parquet(
            staging.path
        )
        raise OSError("stopped")
    assert read_output_directly(output) == [("a", 1)]
    output.replace_partitions(make_df(spark, PAIRS_SCHEMA, [("b", 2)]))
    assert read_output_directly(output) == [("a", 1), ("b", 2)]


@pytest.mark.parametrize(
    ("is_whole", "n_moves"),
    [(True, 0), (True, 1), (True, 2), (False, 1), (False, 3), (False, 4)],
)
def test_recovery_completes_commit_interrupted_after_any_move(
    spark, tmp_path, monkeypatch, is_whole, n_moves
):
    output = OutputTable(spark, f"{tmp_path}/pairs", PAIRS_SCHEMA, ["part"])
    new_df = make_df(spark, PAIRS_SCHEMA, [("a", 2), ("c", 2)])
    output.replace(make_df(spark, PAIRS_SCHEMA, [("a", 1), ("b", 1)]))
    publish = (
        output.replace
        if is_whole
        else partial(output.replace_partitions, within=lit(True))
    )
    remaining_moves = [Folder.move_to] * n_moves
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(Folder, "move_to", lambda *args: remaining_moves.pop()(*args))
        publish(new_df)
    output.settle()
    assert read_output_directly(output) == [("a", 2), ("c", 2)]
    assert [read_output_directly(output, folder) for folder in output.history()] == [
        [("a", 1), ("b", 1)]
    ]


def test_refuses_to_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        OutputTable(spark, str(tmp_path)).replace(
            make_df(spark, PAIRS_SCHEMA, [("a", 1)])
        )
    assert os.listdir(tmp_path) == ["notes.txt"]


def test_keyed_table_upserts_only_new_keys_and_newer_revisions(spark, tmp_path):
    schema = "key string, revision int, value int"
    table = KeyedTable(
        OutputTable(spark, f"{tmp_path}/table", schema), ["key"], col("revision")
    )
    table.merge(
        make_df(spark, schema, [("quiet", 1, 1), ("revised", 1, 1), ("ahead", 5, 1)])
    )
    table.merge(
        make_df(
            spark,
            schema,
            [("revised", 2, 2), ("revised", 3, None), ("ahead", 4, 2), ("new", 1, 2)]
            * 2,
        )
    )
    expected = [("ahead", 5, 1), ("new", 1, 2), ("quiet", 1, 1), ("revised", 3, None)]
    assert collect_sorted_rows(table.read()) == expected
    assert (
        collect_sorted_rows(
            table.read(among=make_df(spark, "key string", [("ahead",)]))
        )
        == expected[:1]
    )
    table.compact()
    assert collect_sorted_rows(spark.read.parquet(table.output.path)) == expected


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(' \t\r\n",;\\#é0', max_size=6), min_size=100, max_size=100))
def test_csv_round_trip_changes_only_empty_strings(spark, tmp_path_factory, generated):
    path = str(tmp_path_factory.mktemp("csv") / "sets")
    values = [*EDGE_CASE_STRINGS, *generated, "", None]
    rows = [
        ("set 1+1%", first, second) for first, second in zip(values, reversed(values))
    ] + [("nulls", None, None)]
    export = OutputTable(spark, path, partition_by=["stem"], file_format="csv")
    export.replace(
        csv_files.prepare_for_export(
            make_df(spark, "stem string, a string, b string", rows)
        )
    )
    expected_df = make_df(
        spark,
        "stem string, a string, b string",
        [[value or None for value in row] for row in rows],
    )
    assert collect_sorted_rows(
        csv_files.read_data_sets(spark, path, "a string, b string")
    ) == collect_sorted_rows(expected_df)


def test_csv_output_preserves_values_and_distinguishes_empty_string_from_null(
    spark, tmp_path
):
    df = make_df(
        spark,
        "a string, b string",
        [(value, value) for value in [*EDGE_CASE_STRINGS, "", None]],
    )
    output = OutputTable(
        spark, f"{tmp_path}/values", "a string, b string", file_format="csv"
    )
    output.replace(df)
    assert collect_sorted_rows(output.read()) == collect_sorted_rows(df)


def test_reads_single_csv_file_as_dataset_and_ignores_other_files(spark, tmp_path):
    (tmp_path / "my set.csv").write_text("a\nAÇÃO\n", encoding="utf-8")
    (tmp_path / "notes.txt").write_text("a\nnot data\n")
    assert collect_sorted_rows(
        csv_files.read_data_sets(spark, str(tmp_path), "a string")
    ) == [("my set", "AÇÃO")]


def test_reads_all_landed_files_regardless_of_name_size_or_depth(spark, tmp_path):
    root = tmp_path / "drop zone"
    (root / "a" / "b").mkdir(parents=True)
    edge_case_files = dict.fromkeys(
        [".X.csv", "X 10:30.csv", "_X.csv", "full (1)+%20.csv", "not packed.gz"], b"x"
    )
    for name, content in {
        **edge_case_files,
        "a/b/empty file.csv": b"",
        "a/b/deep.zip": b"y",
    }.items():
        (root / name).write_bytes(content)
        os.utime(root / name, (moment(3).timestamp(),) * 2)
    files_df = read_landed_files(spark, str(root))
    assert collect_sorted_rows(files_df, "folder", "file_name", "file_bytes") == [
        *[("", name, content) for name, content in edge_case_files.items()],
        ("a/b", "deep.zip", b"y"),
        ("a/b", "empty file.csv", b""),
    ]
    assert files_df.filter(col("modified_at") != moment(3)).isEmpty()
    assert collect_sorted_rows(
        read_landed_files(spark, str(root), "*.zip"), "file_name"
    ) == [("deep.zip",)]


def test_unreadable_file_has_null_content_and_does_not_fail_other_reads(
    spark, tmp_path
):
    for name in ("sound", "vanishing"):
        (tmp_path / name).write_bytes(b"x")
    files_df = list_landed_files(spark, str(tmp_path))
    (tmp_path / "vanishing").unlink()
    assert collect_sorted_rows(with_content(files_df), "file_name", "file_bytes") == [
        ("sound", b"x"),
        ("vanishing", None),
    ]
