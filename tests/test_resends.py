"""Tests that deduplication of resent and repeated lines is independent of block boundaries.

All crew and flight data is synthetic.
"""

from __future__ import annotations

import datetime as dt

import pytest

from crewbalance.audits.resends import corrected_monthly_hours, data_error_outliers
from crewbalance.operators.joins import BROADCAST_SETTING
from crewbalance.operators.scans import BLOCK_SETTING
from tests.awkward import write_tables
from tests.support import collect_sorted_tuples


def line(
    export_id: int, line_no: int, crew_no: int | None, day: int = 2, **fields: str
) -> dict:
    crew_token = crew_no and f"02 FO {1000000 + crew_no}"
    return {
        "export_id": export_id,
        "line_no": line_no,
        "received_at": dt.datetime(2025, 1, day),
        "crew": crew_token,
        **fields,
    }


@pytest.mark.parametrize(
    ("block_bits", "broadcast_bytes"), [(0, 10**6), (2, 0), (15, 10**6)]
)
def test_keeps_latest_lines_across_blocks_with_duplicates_and_nulls(
    spark, tmp_path, set_conf, block_bits, broadcast_bytes
):
    set_conf(BLOCK_SETTING, str(block_bits))
    set_conf(BROADCAST_SETTING, str(broadcast_bytes))
    schedule = [
        # Lines without a flight number are all kept, except for exact duplicates.
        line(1, 0, 1, flight_date="1/1/2025", block_time="1:00"),
        *[line(1, 1, 1)] * 2,
        line(1, 2, 2, flt="XX1", dep="AAA", block_time="40:00"),
        line(1, 3, 3),
        line(1, 4, 3),
        line(1, 5, None),
        line(1, 6, None),
        # One late-arriving line makes this version of XX2 newer than the one in export 2.
        line(1, 7, 4, flt="XX2", block_time="2:00"),
        line(1, 8, 1, day=9),
        line(1, 9, 4, flt="XX3", block_time="3:00"),
        # XX1 is resent, this time with a forward-filled block time.
        line(1, 2**20, 2, flt="XX1"),
        line(
            2,
            0,
            4,
            day=5,
            flight_date="1/1/2025",
            flt="XX2",
            dep="AAA",
            block_time="4:00",
        ),
        line(2, 1, 4, day=5, flt="XX3", block_time="5:00"),
    ]
    roster_fields = {
        "base": "AAA",
        "ac": "N210",
        "pos": "FO",
        "month_no": "1",
        "year_no": "2025",
    }
    roster = [
        {"roster_line": crew_no, "crew_id": str(1000000 + crew_no), **roster_fields}
        for crew_no in range(1, 5)
    ]
    tables_dir = write_tables(tmp_path, flight_schedule=schedule, crew_roster=roster)
    assert collect_sorted_tuples(
        corrected_monthly_hours(spark, tables_dir).drop("period")
    ) == [
        ("0", 80, 40, 1),
        ("1000001", 5, 4, 1),
        ("1000002", 43, 3, 1),
        ("1000003", 80, 40, 1),
        ("1000004", 14, 7, 2),
    ]
    assert collect_sorted_tuples(
        data_error_outliers(spark, tables_dir), "crew_id", "clean_hours", "verdict"
    ) == [
        ("1000001", 4, "confirmed"),
        ("1000003", 40, "confirmed"),
        ("1000004", 7, "artifact"),
    ]
