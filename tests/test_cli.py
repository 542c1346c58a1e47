"""End-to-end CLI tests against the local filesystem."""

import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_zip_archive,
    make_arrow_table,
    make_bar,
    random_walk,
    report,
    collect_sorted_rows,
    write_tables,
)
from tickerloom.cli import main
from tickerloom.jobs.indices import IndexJob
from tickerloom.jobs.prices import PriceStore
from tickerloom.jobs.volatility import FIVE_FEATURES, VolatilityStudy
from tickerloom.plans import inputs
from tickerloom.sources.outputs import OutputTable


def make_path_args(tmp_path, **tables):
    (tmp_path / "landing").mkdir()
    write_tables(tmp_path, **tables)
    return [
        "--tables",
        str(tmp_path),
        "--landing",
        str(tmp_path / "landing"),
        "--output",
        str(tmp_path / "out"),
    ]


def test_batch_and_streaming_index_jobs_share_output(spark, tmp_path):
    bars = [
        make_bar("AAAA3.SA", day_offset, close)
        for day_offset, close in enumerate([1.0, 2.0, 1.0])
    ]
    path_args = make_path_args(tmp_path, index_list=[("ONE", 1), ("TWO", 2)], bars=bars)
    (tmp_path / "landing" / "ONE.csv").write_bytes(report("AAAA3;;;1;100,000;"))
    main(
        [
            "indices",
            *path_args,
            "--env",
            "prod",
            "--run-id",
            "nightly-7",
            "--attribute-risk",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/reports/index_risk"), "symbol", "n_days"
    ) == [("AAAA3.SA", 2)]
    (tmp_path / "landing" / "TWO (1).csv").write_bytes(report("BBBB3"))
    main(["stream", "indices", *path_args, "--run-id", "live"])

    job = IndexJob(spark, str(tmp_path / "out"))
    assert collect_sorted_rows(job.holdings(), "file_name", "code") == [
        ("ONE.csv", "AAAA3"),
        ("TWO (1).csv", "BBBB3"),
    ]
    assert collect_sorted_rows(
        job.audit_trail(), "item_key", "environment", "run_id"
    ) == [
        ("ONE.csv", "prod", "nightly-7"),
        ("TWO (1).csv", "dev", "live"),
    ]


def test_filings_job_imports_existing_lines_and_maintains_catalog_table(
    spark, tmp_path
):
    existing_rows = [("DRE_con", year, "11", "stored") for year in (2020, 2024)]
    path_args = make_path_args(
        tmp_path, issuers=[("ALFA3.SA", "11")], filing_lines=existing_rows
    )
    revised_zip = make_zip_archive(
        ("itr_cia_aberta_DRE_con_2024.csv", "CNPJ_CIA;DENOM_CIA\n11;revised\n")
    )
    (tmp_path / "landing" / "itr_cia_aberta_2024.zip").write_bytes(revised_zip)
    main(
        [
            "filings",
            *path_args,
            "--as-of",
            "2024-06-17",
            "--adopt",
            "--table",
            "adopted",
        ]
    )
    for lines_df in (
        spark.table("adopted"),
        spark.read.csv(f"{tmp_path}/out/tickers/code=ALFA3", header=True),
    ):
        assert collect_sorted_rows(lines_df, "denom_cia") == [("revised",), ("stored",)]


def test_price_job_keeps_bar_from_latest_load(spark, tmp_path):
    path_args = make_path_args(tmp_path)
    pq.write_table(
        make_arrow_table(
            "bars", [make_bar("A", 0, 1.0), make_bar("A", 0, 2.0, load=2)]
        ),
        tmp_path / "landing" / "download.parquet",
    )
    main(["prices", *path_args, "--compact"])
    assert collect_sorted_rows(
        PriceStore(spark, str(tmp_path / "out")).read(), "close_price"
    ) == [(2.0,)]


def test_saved_model_scores_unseen_symbols_in_new_process(spark, tmp_path):
    def make_price_history(symbol, seed, first_day):
        closes = enumerate(random_walk(seed, 300), start=first_day)
        return [
            make_bar(symbol, day_offset, close, volume=100 + day_offset % 7)
            for day_offset, close in closes
        ]

    train_dir = tmp_path / "past"
    score_dir = tmp_path / "later"
    for tables_dir, rows in (
        (
            train_dir,
            make_price_history("OLD", 1, -300) + make_price_history("OTHER", 2, -300),
        ),
        (score_dir, make_price_history("NEW", 3, -5)),
    ):
        tables_dir.mkdir()
        write_tables(tables_dir, bars=rows)
    main(
        [
            "model",
            "train",
            "--tables",
            str(train_dir),
            "--output",
            f"{tmp_path}/out",
            "--cutoff",
            "2024-01-01",
        ]
    )
    command = [
        "-m",
        "tickerloom",
        "model",
        "score",
        "--tables",
        str(score_dir),
        "--output",
        f"{tmp_path}/out",
    ]
    subprocess.run(
        [sys.executable, *command],
        cwd=Path(__file__).parents[1],
        check=True,
        timeout=300,
    )

    study = VolatilityStudy(spark, f"{tmp_path}/out", FIVE_FEATURES)
    subprocess_rows = collect_sorted_rows(
        study.predictions.read(), "trade_date", "prob_rise"
    )
    assert collect_sorted_rows(study.quality.read(), "split_name") == [("deploy",)]
    in_process_df = study.apply_market_model(
        inputs.closes(spark, str(score_dir), keep=["volume"])
    )
    assert subprocess_rows == collect_sorted_rows(
        in_process_df, "trade_date", "prob_rise"
    )
    assert (
        len(subprocess_rows) == 295
        and len({probability for _, probability in subprocess_rows}) > 2
    )


def test_lists_queries_and_writes_query_results(spark, tmp_path, capsys):
    main(["list"])
    assert "monthly_bars" in capsys.readouterr().out
    make_path_args(tmp_path, bars=[make_bar("A", 0, 1.0), make_bar("A", 1, 2.0)])
    main(
        [
            "query",
            "monthly_bars",
            "--tables",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    result_df = spark.read.csv(f"{tmp_path}/out/result", header=True)
    assert collect_sorted_rows(result_df, "close_price", "n_days") == [("2.0", "2")]


def test_query_applies_settings_and_rejects_unknown_keys(spark, tmp_path):
    make_path_args(
        tmp_path,
        bars=[
            make_bar(symbol, day_offset, 1.0 + day_offset)
            for symbol in "ABC"
            for day_offset in range(30)
        ],
    )
    settings = "symbols=a,c in_universes=false look_back=10d volatility_rows=3 sharpe_rows=2 confidence=0.9".split()
    command = [
        "query",
        "risk_summary",
        "--tables",
        str(tmp_path),
        "--output",
        f"{tmp_path}/out",
    ]
    main(
        [
            *command,
            "--as-of",
            "2024-01-21",
            *[f"--set={setting}" for setting in settings],
        ]
    )
    result_df = OutputTable(spark, f"{tmp_path}/out/result").read()
    assert (
        collect_sorted_rows(result_df, "symbol", "n_days") == [("A", 7), ("C", 7)]
        and "var90_pct" in result_df.columns
    )
    with pytest.raises(ValueError, match="no setting colour"):
        main([*command, "--set", "colour=red"])
