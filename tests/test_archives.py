"""Tests for extracting statement files from ZIP archives. The corrupt archives are synthetic."""

import hashlib
import io
import re
import zipfile
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id
from tests.builders import make_zip_archive, make_df, moment, collect_sorted_rows
from tickerloom.operators import restarts
from tickerloom.plans import filings
from tickerloom.runtime import materialize
from tickerloom.sources import archives
from tickerloom.sources.landed import list_landed_files

VALID_ARCHIVE = make_zip_archive(
    ("dir/", ""), ("dir/a.txt", "first"), ("dir/a.txt", "last"), ("empty.txt", "")
)
BAD_CHECKSUM_ARCHIVE = make_zip_archive(
    ("good.txt", "fine"), ("bad.txt", "payload"), compression=zipfile.ZIP_STORED
).replace(b"payload", b"damaged")


def make_archives_df(spark, contents):
    return make_df(
        spark,
        "filing_archives",
        [("in", name, moment(0), content) for name, content in contents.items()],
    )


def write_and_list_archives(spark, landing_dir, contents):
    for name, content in contents.items():
        (landing_dir / name).write_bytes(content)
    return list_landed_files(spark, str(landing_dir))


@pytest.mark.parametrize("is_landed", [False, True])
def test_corrupt_archive_yields_one_failed_row_without_affecting_others(
    spark, tmp_path, is_landed
):
    contents = {
        "sound": VALID_ARCHIVE,
        "checksum": BAD_CHECKSUM_ARCHIVE,
        "cut": VALID_ARCHIVE[:-30],
        "blank": b"",
        "hollow": make_zip_archive(("dir/", "")),
        "no entries": make_zip_archive(),
    }
    files_df = (
        write_and_list_archives(spark, tmp_path, contents)
        if is_landed
        else make_archives_df(spark, contents)
    )
    assert collect_sorted_rows(
        archives.members(archives.unpack(files_df, chunk_bytes=1)).drop("folder")
    ) == [
        ("blank", None, "failed", None, None),
        ("checksum", None, "failed", None, None),
        ("cut", None, "failed", None, None),
        ("hollow", None, "successful", None, None),
        ("no entries", None, "successful", None, None),
        ("sound", "dir/a.txt", "successful", 4, hashlib.sha256(b"last").hexdigest()),
        ("sound", "empty.txt", "successful", 0, hashlib.sha256(b"").hexdigest()),
    ]


def test_archive_is_split_across_tasks_and_fails_if_any_split_is_missing(
    spark, tmp_path
):
    texts = {f"member{i}": f"line {i}\n" * 500 for i in range(16)}
    files_df = write_and_list_archives(
        spark, tmp_path, {"large.zip": make_zip_archive(*texts.items())}
    )
    chunks_df = materialize(
        archives.extract_chunks(files_df, chunk_bytes=1000).withColumn(
            "task", spark_partition_id()
        )
    )
    assert chunks_df.select("task").distinct().count() == 8
    contents = defaultdict(bytes)
    for name, _, content in collect_sorted_rows(
        chunks_df, "member_name", "chunk_no", "content"
    ):
        assert len(content) < 1010
        contents[name] += content
    assert contents == {name: text.encode() for name, text in texts.items()}
    assert collect_sorted_rows(archives.get_archive_statuses(chunks_df), "status") == [
        ("successful",)
    ]
    assert collect_sorted_rows(
        archives.get_archive_statuses(chunks_df.filter("task > 0")), "status"
    ) == [("failed",)]


def test_task_reads_only_its_split_and_detects_replaced_archive(monkeypatch):
    class ReadTrackingStream(io.BytesIO):
        def read(self, size=-1):
            read_sizes.append(len(content := super().read(size)))
            return content

    read_sizes = []
    members = [(f"member{i}", "x\n" * 50_000) for i in range(10)]
    zip_bytes = make_zip_archive(*members, compression=zipfile.ZIP_STORED)
    monkeypatch.setattr(
        archives, "open_landed", lambda _: ReadTrackingStream(zip_bytes)
    )
    splits = list(archives._plan_entry_splits({"location": None}, 1000))
    assert len(splits) == 10 and sum(read_sizes) < 1000
    assert (
        list(archives._iter_archive_chunks(splits[4], 1000))[-1]["size_bytes"]
        == 100_000
        and sum(read_sizes) < 102_000
    )
    zip_bytes = make_zip_archive(*members[1:])
    assert list(archives._iter_archive_chunks(splits[4], 1000)) == [
        {"status": "failed"}
    ]


def test_pending_archives_reports_each_reprocess_or_skip_reason(spark):
    partly_extracted_zip = make_zip_archive(("there.csv", ""), ("absent.csv", ""))
    success_payload = '{"status": "successful"}'
    cases = {
        "a_2023.zip": (b"", success_payload, "recent_year", True),
        "b_2020.zip": (
            VALID_ARCHIVE[:-30],
            success_payload,
            "unreadable_archive",
            True,
        ),
        "c_2020.zip": (
            make_zip_archive(("dir/", ""), ("there.csv", "")),
            "{",
            "all_present",
            False,
        ),
        "d_2020.zip": (make_zip_archive(), None, "no_record", True),
        "e_2020.zip": (partly_extracted_zip, "{", "unreadable_record", True),
        "f_2020.zip": (
            BAD_CHECKSUM_ARCHIVE,
            success_payload,
            "recorded_success",
            False,
        ),
        "g_2020.zip": (
            partly_extracted_zip,
            '{"status": "successful", "failure_point": "exception"}',
            "earlier_failure",
            True,
        ),
    }
    contents_df = archives.list_contents(
        make_archives_df(spark, {name: case[0] for name, case in cases.items()})
    )
    records = [
        (1, "filings", "extract", "extract_zip", f"in/{name}", moment(0), case[1])
        for name, case in cases.items()
        if case[1]
    ]
    stored_files_df = make_df(
        spark,
        "stored_files",
        [("in", "there.csv"), ("in", "ABSENT.csv"), ("elsewhere", "absent.csv")],
    )
    plan_df = restarts.pending_archives(
        contents_df,
        stored_files_df,
        make_df(spark, "run_records", records),
        date(2024, 6, 17),
    )
    assert collect_sorted_rows(plan_df.drop("folder")) == [
        (name, *case[2:]) for name, case in cases.items()
    ]
