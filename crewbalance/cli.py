"""Command-line interface, with one subcommand per entry point."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from inspect import signature

from pyspark.errors import AnalysisException

from crewbalance.catalog import all_queries
from crewbalance.config import STANDARD_RULES, Rules, make_rules
from crewbalance.jobs.closing import History, close_history
from crewbalance.jobs.corrections import StoredRoster
from crewbalance.jobs.loading import report_from_inbox, roster_rows
from crewbalance.jobs.refresh import KpiStore
from crewbalance.jobs.reports import run_reports, run_summary
from crewbalance.session import build_session
from crewbalance.sources.csv_files import SOURCE_PATTERNS, MissingColumnsError
from crewbalance.sources.csv_records import MalformedLineError
from crewbalance.sources.inbox import Inbox
from crewbalance.sources.report_files import OtherRulesError, ReportFolder
from crewbalance.sources.tables import load_inputs, read_table
from crewbalance.streaming.base import read_schedule_stream
from crewbalance.streaming.hours import (
    HoursAlertStream,
    LateArrivalsStream,
    MonthlyHoursStream,
    OutlierLabelsStream,
)
from crewbalance.streaming.legs import LatestLegsStream, LegDetailsStream

log = logging.getLogger("crewbalance")

STREAMS = {
    "leg-details": LegDetailsStream,
    "latest-legs": LatestLegsStream,
    "monthly-hours": MonthlyHoursStream,
    "outlier-labels": OutlierLabelsStream,
    "hours-alerts": HoursAlertStream,
    "late-arrivals": LateArrivalsStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    parser = _parser()
    options = parser.parse_args(argv)
    if (
        options.run is _stream
        and STREAMS[options.name] is OutlierLabelsStream
        and not options.tables
    ):
        parser.error("outlier-labels needs --tables")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(options)
    except (
        MissingColumnsError,
        MalformedLineError,
        OtherRulesError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        log.error("%s", error)
        return 1
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        log.error("%s", error.getMessage())
        return 1
    return 0


def _reports(options: Namespace) -> None:
    """Publish the five reports from schedule, roster and status CSV files."""
    spark = build_session()
    patterns = {feed: getattr(options, feed) for feed in SOURCE_PATTERNS}
    run_reports(
        spark, options.source, options.output, _rules(options), options.resume, patterns
    )
    run_summary(ReportFolder(spark, options.output)).show(truncate=False)


def _inbox(options: Namespace) -> None:
    """Publish the five reports from raw inbox files, quarantining invalid input."""
    spark = build_session()
    report_from_inbox(
        Inbox.of_folder(spark, options.source), options.output, _rules(options)
    )
    run_summary(ReportFolder(spark, options.output)).show(truncate=False)


def _refresh(options: Namespace) -> None:
    """Refresh stored cohort KPIs from the exports in a folder of tables, recomputing only the affected months."""
    spark = build_session()
    months = KpiStore(spark, options.store, _rules(options)).refresh(
        load_inputs(spark, options.tables)
    )
    log.info(
        "refreshed %s", ", ".join(f"{month:%Y-%m}" for month in months) or "nothing"
    )


def _merge_roster(options: Namespace) -> None:
    """Merge an inbox's roster files into a stored roster, initialized from the roster table."""
    spark = build_session()
    updates = roster_rows(Inbox.of_folder(spark, options.source))
    stored_roster = StoredRoster(spark, options.store)
    if not stored_roster.table.version:
        stored_roster.start_from(read_table(spark, options.tables, "crew_roster"))
    stored_roster.merge(updates)
    stored_roster.read().groupBy("action").count().show()


def _close(options: Namespace) -> None:
    """Load an inbox into the stored history, republish the five reports, and count the cohorts that changed."""
    spark = build_session()
    history = History(spark, f"{options.output}/history")
    if not history.is_started:
        history.start_from(load_inputs(spark, options.tables))
    changes = close_history(
        history, Inbox.of_folder(spark, options.source), options.output, _rules(options)
    )
    changes.groupBy("change").count().show()


def _stream(options: Namespace) -> None:
    """Update a table by streaming Parquet files of schedule lines from a landing folder.

    The roster, the status list and the thresholds are only used by outlier-labels.
    """
    spark = build_session()
    if STREAMS[options.name] is OutlierLabelsStream:
        roster, status = (
            read_table(spark, options.tables, name)
            for name in ("crew_roster", "crew_status")
        )
        job = OutlierLabelsStream(spark, options.state, roster, status, _rules(options))
    else:
        job = STREAMS[options.name](spark, options.state)
    job.start(
        read_schedule_stream(spark, options.landing), options.every
    ).awaitTermination()


def _query(options: Namespace) -> None:
    """Run one query on a folder of tables and write its result to a new Parquet folder."""
    query_fn = all_queries()[options.name]
    output_kwargs = (
        {"output": options.files} if "output" in signature(query_fn).parameters else {}
    )
    query_fn(build_session(), options.tables, **output_kwargs).write.parquet(
        options.output
    )
    log.info("wrote %s", options.output)


def _list(_: Namespace) -> None:
    """List all queries with their descriptions."""
    for name, query_fn in all_queries().items():
        print(f"{name:<26}{query_fn.__doc__.splitlines()[0]}")


def _rules(options: Namespace) -> Rules:
    return make_rules(options.hours, options.sigmas)


def _parser() -> ArgumentParser:
    hours, *sigmas = (rule.amount for rule in STANDARD_RULES)
    thresholds = ArgumentParser(add_help=False)
    thresholds.add_argument(
        "--hours", type=float, default=hours, help="threshold of the fixed rule"
    )
    thresholds.add_argument(
        "--sigmas",
        type=float,
        default=sigmas,
        nargs=3,
        help="thresholds of the sigma rules",
    )

    parser = ArgumentParser(
        "crewbalance", description="Airline crew workload analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = handler.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    reports = add_command("reports", _reports, thresholds)
    reports.add_argument("source", help="folder with the CSV files")
    reports.add_argument("output")
    reports.add_argument(
        "--resume",
        action="store_true",
        help="finish the latest run instead of starting one",
    )
    for feed, pattern in SOURCE_PATTERNS.items():
        reports.add_argument(
            f"--{feed}",
            default=pattern,
            help="name or pattern in the source (default: %(default)s)",
        )

    inbox = add_command("inbox", _inbox, thresholds)
    inbox.add_argument(
        "source", help="folder with the subfolders schedule, roster and status"
    )
    inbox.add_argument("output")

    refresh = add_command("refresh", _refresh, thresholds)
    refresh.add_argument(
        "tables", help="the new exports, with the whole roster and status list"
    )
    refresh.add_argument("store")

    merge = add_command("merge-roster", _merge_roster)
    merge.add_argument("source", help="folder with the subfolder roster")
    merge.add_argument(
        "tables",
        help="folder with the roster table; only read while the store is empty",
    )
    merge.add_argument("store")

    close = add_command("close", _close, thresholds)
    close.add_argument(
        "source", help="folder with the subfolders schedule, roster and status"
    )
    close.add_argument(
        "tables",
        help="folder with the three source tables; only read while the history is empty",
    )
    close.add_argument(
        "output", help="folder for the history and the reports; reuse it every month"
    )

    stream = add_command("stream", _stream, thresholds)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("landing")
    stream.add_argument(
        "state", help="folder for the tables and the progress; reuse it to resume"
    )
    stream.add_argument("--tables", help="folder with the roster and status tables")
    stream.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("tables")
    query_parser.add_argument("output")
    query_parser.add_argument(
        "--files", help="folder for the reports and tables that some queries also write"
    )

    add_command("list", _list)
    return parser
