"""Command-line interface for running batch jobs, streams and named queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tickerloom.jobs.filings import FilingsJob
from tickerloom.jobs.indices import IndexJob
from tickerloom.jobs.prices import PriceStore
from tickerloom.jobs.volatility import FIVE_FEATURES, VolatilityStudy
from tickerloom.plans import inputs
from tickerloom.plans.catalog import (
    discover_queries,
    parse_query_arguments,
    get_setting_types,
)
from tickerloom.runtime import build_session, scratch_scope
from tickerloom.sources.landed import list_landed_files
from tickerloom.sources.landed_stream import stream_landed_files
from tickerloom.sources.ledger import Run
from tickerloom.sources.outputs import OutputTable
from tickerloom.sources.tables import read_table, stream_table
from tickerloom.streaming.filings import TickerTotalsStream
from tickerloom.streaming.indices import CompositionStream
from tickerloom.streaming.prices import MonthlyBarStream, PriceStream
from tickerloom.streaming.risk import RiskMonitor
from tickerloom.streaming.run_state import RunStateStream

log = logging.getLogger(__name__)

_BAR_STREAMS = {
    "prices": PriceStream,
    "monthly-bars": MonthlyBarStream,
    "risk": RiskMonitor,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            settings = ", ".join(get_setting_types(query))
            print(
                f"{name:32} {inspect.getdoc(query).splitlines()[0]}"
                + (settings and f" [{settings}]")
            )
        return
    run = Run(options.env, options.run_id) if options.run_id else Run(options.env)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    log.info("Starting %s, run %s in %s", options.command, run.run_id, run.environment)
    spark = build_session(f"tickerloom {options.command} {run.run_id}")
    with scratch_scope(spark):
        options.action(spark, options, run)
    log.info("Finished %s, run %s", options.command, run.run_id)


def _run_indices(spark: SparkSession, options: argparse.Namespace, run: Run) -> None:
    reports_df = list_landed_files(spark, options.landing).filter(col("folder") == "")
    job = IndexJob(spark, options.output)
    job.run(reports_df, read_table(spark, options.tables, "index_list"), run)
    if options.attribute_risk:
        attribution_df = job.risk_attribution(
            inputs.load_adjusted_closes(spark, options.tables)
        )
        OutputTable(spark, f"{options.output}/reports/index_risk").replace(
            attribution_df
        )


def _run_filings(spark: SparkSession, options: argparse.Namespace, run: Run) -> None:
    archives_df = list_landed_files(spark, options.landing, "*.zip")
    issuers_df = read_table(spark, options.tables, "issuers")
    job = FilingsJob(spark, options.output, options.table)
    if options.adopt:
        job.adopt(read_table(spark, options.tables, "filing_lines"), issuers_df, run)
    if options.refresh or options.adopt:
        job.run_refresh(archives_df, issuers_df, run, options.as_of)
    else:
        job.run(archives_df, issuers_df, run, options.as_of, options.keep_existing)


def _run_model(spark: SparkSession, options: argparse.Namespace, run: Run) -> None:
    study = VolatilityStudy(spark, options.output, FIVE_FEATURES, options.gap)
    prices_df = inputs.closes(spark, options.tables, keep=["volume"])
    if options.step == "train":
        study.train_market_model(prices_df, options.cutoff)
    else:
        study.apply_market_model(prices_df)


def _run_prices(spark: SparkSession, options: argparse.Namespace, run: Run) -> None:
    store = PriceStore(spark, options.output, options.buckets)
    store.merge(spark.read.parquet(options.landing))
    if options.compact:
        store.table.compact()


def _run_stream(spark: SparkSession, options: argparse.Namespace, run: Run) -> None:
    output_dir = options.output
    landing_dir = options.landing
    files_per_batch = options.files_per_batch
    if options.name == "indices":
        job = CompositionStream(
            spark, output_dir, read_table(spark, options.tables, "index_list"), run
        )
        stream_df = stream_landed_files(
            spark, landing_dir, f"{output_dir}/listings", files_per_batch
        ).filter(col("folder") == "")
    elif options.name == "filings":
        job = TickerTotalsStream(
            spark, output_dir, read_table(spark, options.tables, "issuers")
        )
        stream_df = stream_table(
            spark,
            landing_dir,
            "filing_lines",
            files_per_batch,
            options.state_partitions,
        )
    elif options.name == "run-state":
        job = RunStateStream(spark, output_dir)
        stream_df = stream_table(spark, landing_dir, "run_records", files_per_batch)
    else:
        job = _BAR_STREAMS[options.name](spark, output_dir)
        stream_df = stream_table(
            spark, landing_dir, "bars", files_per_batch, options.state_partitions
        )
    if options.every:
        job.start(stream_df, options.every).awaitTermination()
    else:
        job.catch_up(stream_df)


def _run_query(spark: SparkSession, options: argparse.Namespace, run: Run) -> None:
    query = discover_queries()[options.name]
    run_context = {
        "as_of": options.as_of,
        "environment": run.environment,
        "run_id": run.run_id,
        "output_dir": options.output and f"{options.output}/{run.run_id}",
    }
    settings = {
        name: str(value)
        for name, value in run_context.items()
        if value and name in get_setting_types(query)
    }
    overrides = dict(setting.partition("=")[::2] for setting in options.settings)
    result_df = query(
        spark, options.tables, **parse_query_arguments(query, settings | overrides)
    )
    if options.output:
        output_table = OutputTable(
            spark, f"{options.output}/result", file_format=options.format
        )
        output_table.replace(result_df)
        log.info("The result is in %s", output_table.path)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, help_text: str, input_description: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--env",
            default="dev",
            help="environment named in run records (default: dev)",
        )
        subparser.add_argument(
            "--run-id", help="identifier named in run records (default: a new one)"
        )
        subparser.add_argument(
            "--tables",
            default=".",
            help="folder of the input tables (default: the current one)",
        )
        subparser.add_argument(
            "--output", required=name != "query", help="folder for the outputs"
        )
        if input_description:
            subparser.add_argument(
                "--landing",
                required=True,
                help=f"folder in which {input_description} land",
            )
        return subparser

    indices = add_command(
        "indices", _run_indices, "load index composition reports", "reports"
    )
    indices.add_argument(
        "--attribute-risk",
        action="store_true",
        help="then split each index's volatility by member",
    )

    filings = add_command(
        "filings",
        _run_filings,
        "unpack statement archives and deliver them by ticker",
        "ZIP archives",
    )
    filings.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="decides the revised years",
    )
    filings.add_argument(
        "--table", help="name under which Spark's catalog is to know the statements"
    )
    mode = filings.add_mutually_exclusive_group()
    mode.add_argument(
        "--keep-existing",
        action="store_true",
        help="write only the missing ticker outputs",
    )
    mode.add_argument(
        "--refresh",
        action="store_true",
        help="replace only the revised years, and add absent ones",
    )
    mode.add_argument(
        "--adopt",
        action="store_true",
        help="start from the table filing_lines, then refresh",
    )

    prices = add_command(
        "prices",
        _run_prices,
        "merge downloaded bars into the price store",
        "Parquet files of bars",
    )
    prices.add_argument(
        "--compact", action="store_true", help="then set the superseded bars aside"
    )
    prices.add_argument(
        "--buckets",
        type=int,
        help="of a new store (default: by the size of its first load)",
    )

    model = add_command(
        "model",
        _run_model,
        "train and save the market's volatility tree, or score later bars with it",
    )
    model.add_argument("step", choices=["train", "score"])
    model.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        default=date.today(),
        help="train on the bars before it",
    )
    model.add_argument(
        "--gap",
        type=int,
        default=0,
        help="last bars of each training half to leave out",
    )

    stream = add_command(
        "stream",
        _run_stream,
        "keep a table current as files arrive",
        "the stream's files",
    )
    stream.add_argument(
        "name", choices=[*_BAR_STREAMS, "indices", "filings", "run-state"]
    )
    stream.add_argument(
        "--every",
        help="batch interval, such as '1 minute' (default: stop once caught up)",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files to take into one batch"
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="of the filings or risk stream, fixed at its first start",
    )

    query = add_command(
        "query", _run_query, "show a named query's first rows, or store its result"
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--as-of", type=date.fromisoformat, help="the day to take as today"
    )
    query.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting that list shows",
    )
    query.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    subparsers.add_parser("list", help="list the named queries and their settings")
    return parser
