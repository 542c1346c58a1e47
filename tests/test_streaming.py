"""Tests for streaming jobs, with restarts between input files and recovery from a mid-batch failure."""

import os
import re
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    make_bar,
    day,
    make_df,
    moment,
    random_walk,
    report,
    collect_sorted_rows,
)
from tickerloom.runtime import get_shared_dir
from tickerloom.sources.landed_stream import ListingReader
from tickerloom.sources.tables import stream_table
from tickerloom.streaming import base
from tickerloom.streaming.filings import TickerTotalsStream
from tickerloom.streaming.indices import CompositionStream
from tickerloom.streaming.prices import MonthlyBarStream
from tickerloom.streaming.risk import RiskMonitor
from tickerloom.streaming.run_state import RunStateStream


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that writes rows to a new file and runs a job, optionally failing once before the commit."""
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()

    def write_and_process(job, table, rows, fail_once=False):
        pq.write_table(
            make_arrow_table(table, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        if fail_once:
            original_apply = job.apply

            def apply_and_fail(batch, batch_no):
                original_apply(batch, batch_no)
                raise OSError("stopped before the commit")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped before the commit"
            ):
                patch.setattr(job, "apply", apply_and_fail)
                job.catch_up(
                    stream_table(spark, str(landing_dir), table, state_partitions=2)
                )
        job.catch_up(stream_table(spark, str(landing_dir), table, state_partitions=2))

    return write_and_process


def test_corrections_update_and_delete_monthly_bars(spark, tmp_path, deliver):
    job = MonthlyBarStream(spark, str(tmp_path / "job"))
    assert job.read().isEmpty()
    deliver(
        job,
        "bars",
        [
            make_bar("A", -1, 5.0, load=2),
            make_bar("A", 0, 10.0, load=2),
            make_bar("A", 1, 99.0, load=2),
        ],
    )
    deliver(
        job,
        "bars",
        [
            make_bar("A", -1, None, load=3),
            make_bar("A", 0, 1.0, load=1),
            make_bar("A", 1, 12.0, load=3),
        ],
        fail_once=True,
    )
    assert collect_sorted_rows(
        job.read(), "month_start", "low_price", "high_price", "volume", "n_days"
    ) == [(day(0), 10.0, 12.0, 200, 2)]


def test_late_bars_are_ordered_by_date_and_correction_lowers_peak(
    spark, tmp_path, deliver
):
    job = RiskMonitor(spark, str(tmp_path / "job"))
    deliver(
        job,
        "bars",
        [
            make_bar("A", -2, 500.0),
            make_bar("A", 0, 10.0),
            make_bar("GONE", 0, 1.0),
            make_bar("QUIET", 0, 3.0),
        ],
    )
    deliver(
        job,
        "bars",
        [
            make_bar("A", -2, 20.0, load=2),
            make_bar("A", -1, 8.0),
            make_bar("GONE", 0, -1.0, load=2),
        ],
    )
    assert collect_sorted_rows(job.read()) == [
        ("A", 3, day(0), 10.0, 20.0, -50.0, 25.0, None),
        ("QUIET", 1, day(0), 3.0, 3.0, 0.0, None, None),
    ]


def test_batches_update_only_affected_symbols_without_scratch_leaks_or_plan_growth(
    spark, tmp_path, deliver
):
    def get_plan_size_and_scratch_paths():
        plan = job.read()._jdf.queryExecution().optimizedPlan().toString()
        return len(plan.splitlines()), set(
            Path(get_shared_dir(spark).removeprefix("file:")).iterdir()
        )

    job = RiskMonitor(spark, str(tmp_path / "job"))
    deliver(job, "bars", [make_bar("BUSY", 0, 1.0), make_bar("QUIET", 0, 1.0)])
    baseline = get_plan_size_and_scratch_paths()
    for i in range(1, 21):
        pq.write_table(
            make_arrow_table("bars", [make_bar("BUSY", i, 1.0)]),
            tmp_path / "inbox" / f"{i}.parquet",
        )
    job.catch_up(
        stream_table(spark, str(tmp_path / "inbox"), "bars", files_per_batch=1)
    )
    assert collect_sorted_rows(job.figures.output.read().groupBy("symbol").count()) == [
        ("BUSY", 21),
        ("QUIET", 1),
    ]
    assert collect_sorted_rows(job.read(), "symbol", "n_days") == [
        ("BUSY", 21),
        ("QUIET", 1),
    ]
    assert get_plan_size_and_scratch_paths() == baseline


def test_daily_batch_prunes_partitions_of_earlier_years(
    spark, tmp_path, deliver, monkeypatch
):
    monkeypatch.setattr(base, "BATCHES_PER_COMPACTION", 2)
    job = RiskMonitor(spark, str(tmp_path / "job"))
    closes = np.array(random_walk(1, 901))
    deliver(
        job,
        "bars",
        [make_bar("A", i - 800, close) for i, close in enumerate(closes[:-1])],
    )
    deliver(job, "bars", [make_bar("A", 100, closes[-1])], fail_once=True)
    returns = closes[1:] / closes[:-1] - 1
    expected = (
        901,
        closes.max(),
        100 * returns[-1],
        100 * np.sqrt(252) * returns[-21:].std(ddof=1),
    )
    assert collect_sorted_rows(
        job.read(), "n_days", "peak_price", "return_pct", "volatility_pct"
    ) == [pytest.approx(expected)]
    assert collect_sorted_rows(
        job.months.output.read().filter("batch_no = 1"), "month_start"
    ) == [(day(91),)]
    recent_df = job.recent_closes(make_df(spark, "symbol string", [("A",)]))
    assert collect_sorted_rows(recent_df, "month_start") == [(day(60),), (day(91),)]
    plan = recent_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: .*trade_year#\d+ >= 2024", plan)


def land(directory, name, content, mtime_offset):
    (directory / name).write_bytes(content)
    os.utime(directory / name, (moment(0).timestamp() + mtime_offset,) * 2)


def test_listing_is_stable_across_restarts_and_file_changes(tmp_path):
    def make_reader():
        path_options = {"folder": str(landing_dir), "journal": f"{tmp_path}/listings"}
        return ListingReader(
            {
                **path_options,
                "store": "file:/",
                "journal_store": "file:/",
                "files_per_batch": "2",
            }
        )

    def read_rows(reader, start, end):
        batches = [
            batch
            for partition in reader.partitions({"listing": start}, end)
            for batch in reader.read(partition)
        ]
        return [
            (Path(row["path"]).name, row["size"])
            for batch in batches
            for row in batch.to_pylist()
        ]

    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    assert make_reader().latestOffset() == make_reader().initialOffset()
    for mtime_offset, name in enumerate("cba"):
        land(landing_dir, name, b"1", mtime_offset)
    first_offset = make_reader().latestOffset()
    land(landing_dir, "c", b"22", 0)
    reader = make_reader()
    second_offset = reader.latestOffset()
    assert (
        read_rows(reader, 0, first_offset),
        read_rows(reader, 1, second_offset),
    ) == ([("c", 1), ("b", 1)], [("c", 2), ("a", 1)])
    assert reader.latestOffset() == make_reader().latestOffset() == second_offset


def test_late_report_does_not_overwrite_newer_report(spark, tmp_path, deliver):
    job = CompositionStream(
        spark,
        str(tmp_path / "job"),
        make_df(spark, "index_list", [("ONE", 1), ("TWO", 2)]),
    )
    deliver(
        job,
        "index_files",
        [
            ("ONE_b", moment(5), report("STAYS3")),
            ("TWO_a", moment(5), report("GOES3", "GOES4")),
        ],
    )
    late_files = [
        ("ONE_a", moment(5), report("OLDER3")),
        ("ONE_c", moment(9), b""),
        ("TWO_b", moment(5), report("COMES3")),
    ]
    deliver(job, "index_files", late_files, fail_once=True)
    assert collect_sorted_rows(job.read(), "index_code", "code") == [
        ("ONE", "STAYS3"),
        ("TWO", "COMES3"),
    ]


def test_higher_priority_match_key_takes_precedence_and_replay_is_idempotent(
    spark, tmp_path, deliver
):
    job = TickerTotalsStream(
        spark,
        str(tmp_path / "job"),
        make_df(spark, "issuers", [("ALFA3.SA", "11", "ALFA", 1)]),
    )
    name_match = {"kind": "DRE_con", "denom_cia": "ALFA", "vl_conta": "100"}
    tax_id_match = {"kind": "DRE_con", "cnpj_cia": "11", "vl_conta": "1,5"}
    deliver(job, "filing_lines", [name_match] * 5)
    assert collect_sorted_rows(job.read(), "matched_by", "n_rows") == [("name", 5)]
    deliver(job, "filing_lines", [tax_id_match], fail_once=True)
    deliver(job, "filing_lines", [tax_id_match, name_match])
    assert collect_sorted_rows(job.read(), "matched_by", "n_rows", "amount_sum") == [
        ("tax_id", 2, Decimal(3))
    ]


def test_late_record_does_not_overwrite_newer_state(spark, tmp_path, deliver):
    job = RunStateStream(spark, str(tmp_path / "job"))
    deliver(
        job,
        "run_records",
        [(1, "j", "s", "t", "k", moment(2), '{"status": "successful"}')],
    )
    deliver(
        job,
        "run_records",
        [
            (2, "j", "s", "t", "k", moment(1), '{"status": "failed"}'),
            (3, "j", "s", "t", "l", moment(1), None),
        ],
    )
    assert collect_sorted_rows(job.read(), "item_key", "record_id", "is_done") == [
        ("k", 1, True),
        ("l", 3, False),
    ]
