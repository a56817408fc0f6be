"""Command-line entry point for scheduled and on-demand runs."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from leadtrail.catalog import LIVE_TABLES, QUERIES
from leadtrail.errors import InputError
from leadtrail.plans.publishing import export_sheet, report_sync
from leadtrail.session import build_session
from leadtrail.settings import ReportWindow, Settings
from leadtrail.sources.crm_export import load_crm_export, summarize_load
from leadtrail.sources.feeds import Feeds
from leadtrail.storage.versions import PublishedTable


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 2 on invalid input."""
    options = _parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        settings = (
            Settings.from_json(options.settings) if options.settings else Settings()
        )
        if getattr(options, "window", None):
            settings = replace(settings, window=ReportWindow(*options.window))
        spark = SparkSession.getActiveSession() or build_session(options.master)
        options.action(spark, options, settings).show(options.show, truncate=False)
    except InputError as error:
        print(f"leadtrail: {error}", file=sys.stderr)
        return 2
    return 0


def _sync(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    report = report_sync(
        spark, options.input, settings, options.output, options.request
    )
    if report.isEmpty():
        raise InputError(
            "no request is valid, so the published report was left as it is"
        )
    if options.sheet:
        export_sheet(report, options.sheet, settings)
    return report


def _run(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    query = QUERIES[options.query]
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, options.input, settings, output_dir=options.output)
    result = query(spark, options.input, settings)
    if not options.output:
        return result
    published = PublishedTable(spark, options.output)
    published.replace(result)
    return published.read()


def _follow(
    spark: SparkSession, options: argparse.Namespace, settings: Settings
) -> DataFrame:
    feeds = Feeds.open(spark, options.input).arriving_in(
        options.inbox, options.batch_bytes
    )
    job = LIVE_TABLES[options.table](feeds, options.output, settings)
    job.start(options.every).awaitTermination()
    return job.read()


def _load_crm(
    spark: SparkSession, options: argparse.Namespace, _: Settings
) -> DataFrame:
    return summarize_load(load_crm_export(spark, options.input, options.output))


def _parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="folder of the input files")
    common.add_argument("--settings", help="JSON file of business settings")
    common.add_argument("--master", help="Spark master, unless spark-submit names one")
    common.add_argument(
        "--show", type=int, default=10, metavar="ROWS", help="rows to print"
    )
    window_parser = argparse.ArgumentParser(add_help=False, parents=[common])
    window_parser.add_argument(
        "--window", nargs=2, type=date.fromisoformat, metavar=("FROM", "TO")
    )

    parser = argparse.ArgumentParser(
        prog="leadtrail", description="Ad attribution on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the batch jobs")

    sync = commands.add_parser(
        "sync", parents=[common], help="publish the requested report"
    )
    sync.add_argument("--output", required=True, help="folder of the published report")
    sync.add_argument(
        "--request", type=int, help="request id; by default the newest valid one"
    )
    sync.add_argument(
        "--sheet", help="folder to also write the report to as a CSV sheet"
    )
    sync.set_defaults(action=_sync)

    run = commands.add_parser("run", parents=[window_parser], help="run a batch job")
    run.add_argument(
        "query", choices=QUERIES, metavar="JOB", help="a name from the list"
    )
    run.add_argument("--output", help="folder to store the result in")
    run.set_defaults(action=_run)

    follow = commands.add_parser(
        "follow", parents=[window_parser], help="keep a table live"
    )
    follow.add_argument("table", choices=LIVE_TABLES)
    follow.add_argument(
        "--inbox", required=True, help="folder with a sub-folder per feed"
    )
    follow.add_argument(
        "--output", required=True, help="folder of the table and its checkpoint"
    )
    follow.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up and stop"
    )
    follow.add_argument(
        "--batch-bytes", type=int, help="most input per feed in one batch"
    )
    follow.set_defaults(action=_follow)

    load = commands.add_parser(
        "load-crm", parents=[common], help="load a CSV export of the CRM"
    )
    load.add_argument(
        "--output", required=True, help="folder of the table and its quarantine"
    )
    load.set_defaults(action=_load_crm)
    return parser
