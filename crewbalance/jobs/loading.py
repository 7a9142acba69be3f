"""Validate inbox files, load them into tables, and run the reports directly from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from crewbalance.catalog import query
from crewbalance.config import NONE, STANDARD_RULES, Rules
from crewbalance.jobs.reports import write_reports
from crewbalance.plans.roster import (
    CREW_MONTH_KEYS,
    HAS_CREW_MONTH,
    PLACEMENT_COLUMNS,
    with_crew_month,
)
from crewbalance.session import JobPool
from crewbalance.sources.inbox import Inbox
from crewbalance.sources.report_files import COHORT_KPIS, ReportFolder
from crewbalance.sources.storage import materialize, resolve_output_dir
from crewbalance.sources.stored import StoredTable
from crewbalance.sources.tables import InputTables

INGESTION_COLUMNS = ("file_id", "line_no", "received_at")


def roster_rows(inbox: Inbox) -> DataFrame:
    """Return the inbox's roster rows with parsed crew month keys. Other cells are unchanged."""
    return with_crew_month(inbox.rows("roster")).select(
        *INGESTION_COLUMNS, *CREW_MONTH_KEYS, "crew_name", *PLACEMENT_COLUMNS, "extras"
    )


def status_rows(inbox: Inbox) -> DataFrame:
    """Return the inbox's status rows with parsed crew month keys and an `excludes` flag."""
    excludes_sql = f"({HAS_CREW_MONTH} AND status_code != '{NONE}') IS TRUE AS excludes"
    return with_crew_month(inbox.rows("status")).selectExpr(
        *INGESTION_COLUMNS, *CREW_MONTH_KEYS, "status_code", excludes_sql
    )


def inbox_inputs(inbox: Inbox) -> InputTables:
    """Build report inputs from the valid lines. Each schedule file is an export; nothing is deduplicated."""
    with JobPool(inbox.spark) as pool:
        schedule, roster, status = pool.map(
            lambda feed: materialize(inbox.report_rows(feed)), InputTables._fields
        )
    return InputTables(
        schedule.withColumnRenamed("file_id", "export_id").drop("source_file"),
        roster.withColumn("roster_line", struct("file_id", "line_no")),
        status,
    )


def report_from_inbox(
    inbox: Inbox, output: str, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Quarantine rejected lines, publish the five reports from the valid ones, and return the cohort KPIs."""
    _store(inbox.rejected_lines(), output, "quarantine")
    return write_reports(inbox_inputs(inbox), ReportFolder(inbox.spark, output), rules)[
        COHORT_KPIS
    ]


@query
def validate_input_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate each incoming file's header and lines, and quarantine invalid input.

    Returns one row per file. A line is malformed if it has an unclosed quote or more cells than the header.
    """
    inbox = Inbox.of_tables(spark, tables)
    _store(inbox.rejected_lines(), output, "quarantine")
    return inbox.file_summary()


@query
def read_schedule_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load schedule files with different schemas into one table, preserving each line's source position."""
    return _store(
        Inbox.of_tables(spark, tables).rows("schedule"), output, "loaded_schedule"
    )


@query
def read_roster_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load roster files with different schemas into one table with normalized ids and months."""
    return _store(roster_rows(Inbox.of_tables(spark, tables)), output, "loaded_roster")


@query
def read_status_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load the lists of instructors and structural crew into one table.

    `excludes` flags rows with a valid crew month and a non-null status code other than `0`.
    """
    return _store(status_rows(Inbox.of_tables(spark, tables)), output, "loaded_status")


@query
def reports_from_raw_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Run the full report job using only the inbox, and return its cohort KPIs."""
    return report_from_inbox(
        Inbox.of_tables(spark, tables), resolve_output_dir(spark, output)
    )


def _store(df: DataFrame, output: str | None, table_name: str) -> DataFrame:
    table = StoredTable(
        df.sparkSession, f"{resolve_output_dir(df.sparkSession, output)}/{table_name}"
    )
    table.overwrite(df)
    return table.read()
