"""Example-based tests for the five reports. All crew and flight data is synthetic."""

from __future__ import annotations

import datetime as dt
import re
from math import inf
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame

from crewbalance.config import STANDARD_RULES
from crewbalance.plans.schedule import (
    clean_schedule,
    compute_flown_hours,
    leg_details,
    monthly_hours,
    monthly_totals,
)
from crewbalance.sources.tables import SCHEMAS, load_inputs
from tests.support import get_final_plan, create_df, collect_sorted_tuples

SCHEDULE_LINES = """\
31/01/2025;XX100;J;XX-AAA;320;AAA;BBB;06:00;07:25;06:05;07:30;01:25;4;01 CPT 1000001 ADA
;;;;;;;;;;;;;02 FO 2000001 BEN
;;;;;;;;;;;;;04 FA 4000001 ALFORD
31/02/2025;XX101;J;XX-AAA;320;BBB;AAA;23:30;01:10;;24:00;01:40;2;01 CPT 1000001 ADA
NULL;;;;;;;;;;;;;02 OBS 9000001 DEE
1/2/2025;XX102;J;XX-AAB;320;AAA;CCC;08:00;08:50;08:00;08:50;x;1;01 CPT 1000001 ADA
;;;;;;;;;;;;;01 CPT 1000001 ADA"""

LABEL_COLUMNS = [rule.view_column for rule in STANDARD_RULES]
FIXED_COUNT_COLUMNS = (
    "totalOutlierAboveSDDV",
    "totalOutlierBelowSDDV",
    "totalDistributedExponentSDDV",
)


@pytest.fixture(scope="module")
def schedule(spark):
    exports = {1: SCHEDULE_LINES, 2: ";;;;;;;;;;;;;02 FO 2000001 BEN"}
    rows = [
        (export_id, line_no, dt.datetime(2025, 3, 1), *line.split(";"))
        for export_id, text in exports.items()
        for line_no, line in enumerate(text.splitlines(), 1)
    ]
    return create_df(spark, SCHEMAS["flight_schedule"], rows[::-1])


class MonthlyReports(NamedTuple):
    judged: DataFrame
    view: DataFrame


def test_blank_and_invalid_values_are_forward_filled_only_within_export(schedule):
    details_df = leg_details(clean_schedule(schedule))
    assert [
        row[2:]
        for row in collect_sorted_tuples(
            details_df, "export_id", "line_no", "FLT", "BLOCK_DEC", "RANK", "KEY"
        )
    ] == [
        ("XX100", 1.417, "CPT", "1000001.1.2025"),
        ("XX100", 1.417, "FO", "2000001.1.2025"),
        ("XX100", 1.417, "FO", "4000001.1.2025"),
        ("XX101", 1.667, "CPT", "1000001.1.2025"),
        ("XX101", 1.667, "0", "0.1.2025"),
        ("XX102", 1.667, "CPT", "1000001.2.2025"),
        ("XX102", 1.667, "CPT", "1000001.2.2025"),
        (None, None, "FO", None),
    ]


def test_timestamps_use_flight_date_without_midnight_rollover(schedule):
    row = leg_details(clean_schedule(schedule)).filter("line_no = 5").first()
    assert (row.STD, row.STA) == (
        dt.datetime(2025, 1, 31, 23, 30),
        dt.datetime(2025, 1, 31, 1, 10),
    )
    assert (row.ATD, row.ATA, row.BLOCK) == (
        dt.datetime(2025, 1, 31, 6, 5),
        None,
        "0 days 01:40:00",
    )


def test_monthly_hours_include_duplicates_and_drop_undated_lines(schedule):
    assert dict(
        collect_sorted_tuples(
            monthly_hours(monthly_totals(compute_flown_hours(schedule))),
            "KEY",
            "totalFlightHour",
        )
    ) == {
        "0.1.2025": 1.67,
        "1000001.1.2025": 3.08,
        "1000001.2.2025": 3.33,
        "2000001.1.2025": 1.42,
        "4000001.1.2025": 1.42,
    }


def test_monthly_hours_prune_unused_columns(spark, awkward):
    plan = get_final_plan(
        monthly_totals(compute_flown_hours(load_inputs(spark, awkward).schedule))
    )
    scanned_columns = {
        name
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        for name in re.findall(r"(\w+)#", scan)
    }
    assert scanned_columns == {
        "export_id",
        "line_no",
        "flight_date",
        "block_time",
        "crew",
    }
    assert "SinglePartition" not in plan
