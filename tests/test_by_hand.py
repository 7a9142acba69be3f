"""Test audits and analyses on small synthetic airline datasets against hand-computed results."""

from __future__ import annotations

import datetime as dt
import math
from functools import partial

import pytest

from crewbalance.catalog import all_queries
from crewbalance.config import ABOVE, BELOW, WITHIN
from tests.awkward import write_tables
from tests.support import assert_same_rows

A, B, C, D, TEACHER, IDLE, OTHER = (f"100000{number}" for number in range(1, 8))
NOV = dt.date(2024, 11, 1)
DEC = dt.date(2024, 12, 1)
JAN = dt.date(2025, 1, 1)
MAR = dt.date(2025, 3, 1)
IN_JANUARY = "period = '2025-01-01'"
HOME = "AAA.320.FA.1.2025"
AWAY = "BBB.320.FA.1.2025"
CAPTAINS = "AAA.330.CPT.1.2025"


def leg(
    token: str, hours: int = 1, day: dt.date = JAN.replace(day=5), **overrides: str
) -> dict:
    defaults = {
        "reg": "R",
        "ac": "320",
        "dep": "AAA",
        "arr": "BBB",
        "std": "12:00",
        "block_time": f"{hours}:00",
    }
    return {
        "flight_date": f"{day:%d/%m/%Y}",
        "flt": token,
        "crew": token,
        **defaults,
        **overrides,
    }


def make_export(
    export_id: int,
    lines: list[dict],
    received_at: dt.datetime = dt.datetime(2025, 2, 1),
) -> list[dict]:
    return [
        {"export_id": export_id, "line_no": 10 * n, "received_at": received_at, **line}
        for n, line in enumerate(lines, 1)
    ]


def listed(crew_id: str, month: dt.date = JAN, **overrides: str) -> dict:
    defaults = {"base": "AAA", "ac": "320", "pos": "FA", "status_code": "INS"}
    return {
        "crew_id": crew_id,
        "month_no": str(month.month),
        "year_no": str(month.year),
        **defaults,
        **overrides,
    }


def write_airline_tables(
    directory,
    schedule: list[dict],
    roster: list[dict] = (),
    status: list[dict] = (),
    **extra_tables: list[dict],
) -> str:
    numbered_roster = [{**row, "roster_line": line} for line, row in enumerate(roster)]
    return write_tables(
        directory,
        flight_schedule=schedule,
        crew_roster=numbered_roster,
        crew_status=status,
        **extra_tables,
    )


def assert_query_result(
    spark, tables_dir: str, name: str, condition: str, expected: list[tuple]
) -> None:
    assert_same_rows(
        all_queries()[name](spark, tables_dir).filter(condition).collect(), expected
    )


@pytest.fixture(scope="module")
def peers(tmp_path_factory) -> str:
    """Three peers averaging 30 hours a month from November to January, extra crew in January, and no February data."""
    flights = {
        NOV: [(A, 45, 5), (B, 30, 5), (C, 15, 5)],
        DEC: [(A, 45, 5), (B, 25, 5), (C, 20, 5)],
        JAN: [
            (A, 30, 4),
            (A, 18, 20),
            (B, 30, 15),
            (C, 12, 16),
            (D, 10, 9),
            (TEACHER, 10, 9),
            (OTHER, 5, 9),
        ],
        MAR: [(A, 20, 5)],
    }
    lines = [
        leg(f"01 FA {crew_id}", hours, month.replace(day=day))
        for month in flights
        for crew_id, hours, day in flights[month]
    ]
    roster = [
        listed(crew_id, month) for month in (NOV, DEC, JAN) for crew_id in (A, B, C)
    ]
    roster += [
        listed(A, MAR),
        listed(D, base="BBB"),
        listed(TEACHER),
        listed(IDLE),
        listed(OTHER, pos="SO"),
    ]
    return write_airline_tables(
        tmp_path_factory.mktemp("peers"),
        make_export(1, lines),
        roster,
        [listed(TEACHER)],
    )


EXPECTED_PEER_RESULTS = {
    "cohort_fairness": (
        IN_JANUARY,
        [
            (HOME, JAN, 3, 21, 30, 39, 36, 144 / 540, 48 / 90),
            (AWAY, JAN, 1, 10, 10, 10, 0, 0, 1),
        ],
    ),
    "crew_type_spread": (
        IN_JANUARY,
        [(JAN, "cabin", 4, 2, 25, math.sqrt(948 / 3), 648, 300, 300 / 948)],
    ),
    "outlier_drivers": (
        IN_JANUARY,
        [
            (A, JAN, HOME, ABOVE, 48, 2, 24, 4 / 3, 22.5, 15, 3),
            (C, JAN, HOME, BELOW, 12, 1, 12, 4 / 3, 22.5, -7.5, -10.5),
        ],
    ),
    "workload_profiles": (
        "legs = 2",
        [(A, JAN, HOME, 48, 2, 2, 2880, 960, 1800, 1 / 3, 1560 / 5400)],
    ),
    "rolling_hours_peaks": (
        "flying_days = 2",
        [(A, JAN, 2, 30, 48, JAN.replace(day=20), 0)],
    ),
    "crew_history": (
        f"crew_id = '{A}'",
        [
            (A, NOV, JAN, 3, "AAA", "320", "FA", False, "first"),
            (A, MAR, MAR, 1, "AAA", "320", "FA", False, "return"),
        ],
    ),
    "outlier_streaks": ("true", [(A, NOV, JAN, ABOVE, 3, 48, False)]),
    "label_transitions": (
        f"from_label = '{BELOW}'",
        [
            (NOV, "cabin", BELOW, WITHIN, 1, 1, 5),
            (JAN, "cabin", BELOW, "0", 1, 1, None),
        ],
    ),
    "cohort_trend": (
        "base = 'AAA' AND year(period) = 2025",
        [
            ("AAA", "320", "FA", JAN, 3, 2, 30, 2 / 3, 1 / 3, None, 5 / 9),
            ("AAA", "320", "FA", MAR, 1, 0, 20, 0, None, None, 2 / 4),
        ],
    ),
    "year_to_date_balance": (
        f"crew_id = '{A}' AND period > '2024-11-01'",
        [
            (A, DEC, "AAA.320.FA.12.2024", 45, 2, 90, 30, 2, 3),
            (A, JAN, HOME, 48, 1, 48, 18, 1, 3),
            (A, MAR, "AAA.320.FA.3.2025", 20, 2, 68, 18, 1, 1),
        ],
    ),
    "midmonth_warnings": (
        f"cohort = '{HOME}'",
        [
            (A, JAN, HOME, ABOVE, 30, 20, 10 * 31 / 15, ABOVE, True),
            (B, JAN, HOME, WITHIN, 30, 20, 10 * 31 / 15, ABOVE, False),
            (C, JAN, HOME, BELOW, 0, 20, -20 * 31 / 15, BELOW, True),
        ],
    ),
    "assignable_distribution": (
        IN_JANUARY,
        [
            (JAN, "AAA", "320", "FA", 5, 3, 0, 1, 1, 3 / 5, 3 / 4),
            (JAN, "AAA", "320", "SO", 1, 0, 1, 0, 0, 0, None),
            (JAN, "BBB", "320", "FA", 1, 1, 0, 0, 0, 1, 1 / 4),
        ],
    ),
    "excluded_crew_hours": (
        "true",
        [(JAN, "AAA", "320", "FA", 1, 10, 3, 90, 1 / 10, 10 / 3)],
    ),
    "rebalancing_transfers": (
        "period = '2024-12-01'",
        [
            (DEC, "AAA.320.FA.12.2024", A, C, 10),
            (DEC, "AAA.320.FA.12.2024", A, B, 5),
        ],
    ),
    "base_staffing_gap": (
        IN_JANUARY,
        [
            (JAN, "320", "FA", "AAA", 3, 90, 30, 4, 1),
            (JAN, "320", "FA", "BBB", 1, 10, 10, 0, -1),
        ],
    ),
    "kpi_rollup": (
        "rolled_up IN (7, 15)",
        [
            (7, "2024", "ALL", "ALL", "ALL", 6, 3, 180, 2, 1, 2, 3 / 6),
            (7, "2025", "ALL", "ALL", "ALL", 5, 4, 120, 1, 1, 2, 2 / 5),
            (15, "ALL", "ALL", "ALL", "ALL", 11, 4, 300, 3, 2, 2, 5 / 11),
        ],
    ),
    "annual_hours_matrix": (
        f"crew_id = '{A}'",
        [
            (A, 2024, *[None] * 10, 45, 45, 2, 90, 11),
            (A, 2025, 48, None, 20, *[None] * 9, 2, 68, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def spreads(tmp_path_factory) -> str:
    """Three cohorts in January, with means of 25, 50 and 21 hours and standard deviations of 12.31, 14.14 and 19.05.

    Each crew ID concatenates "2", the cohort number, the member number and the hours padded to four digits.
    """
    hours_by_cohort = {
        HOME: (20, 20, 20, 22, 18, 50),
        AWAY: (40, 60),
        CAPTAINS: (10, 10, 43),
    }
    lines, roster = [], []
    for cohort_no, (cohort, member_hours) in enumerate(hours_by_cohort.items(), 1):
        base, ac, pos, *_ = cohort.split(".")
        for member_no, hours in enumerate(member_hours, 1):
            crew_id = f"2{cohort_no}{member_no}{hours:04d}"
            lines.append(leg(f"01 {pos} {crew_id}", hours))
            roster.append(
                listed(crew_id, base=base, ac=ac, pos=pos, crew_name=f"NO {member_no}")
            )
    rule_specs = [
        ("x", "hours", 5, "cabin"),
        ("x", "sigma", 1, None),
        (None, "hours", 0, "cockpit"),
    ]
    rule_specs += [
        ("unknown kind", "days", 1, None),
        ("no amount", "hours", None, None),
        ("negative", "hours", -1, None),
    ]
    columns = ("rule_id", "rule_name", "rule_kind", "amount", "crew_type")
    rules = [
        dict(zip(columns, (rule_id, *spec)))
        for rule_id, spec in enumerate(rule_specs, 1)
    ]
    return write_airline_tables(
        tmp_path_factory.mktemp("spreads"),
        make_export(1, lines),
        roster,
        outlier_rules=rules,
    )


EXPECTED_RULE_RESULTS = {
    "configured_rule_kpis": (
        "true",
        [
            (1, "x", JAN, "cabin", 8, 2, 2, 4, 4 / 8),
            (2, "x", JAN, "cabin", 8, 1, 0, 7, 1 / 8),
            (2, "x", JAN, "cockpit", 3, 1, 0, 2, 1 / 3),
            (3, None, JAN, "cockpit", 3, 1, 2, 0, 1),
        ],
    ),
    "rule_agreement": (
        "'sd2' IN (rule_a, rule_b)",
        [
            (JAN, "cabin", "fixed", "sd2", 1, 0, 0, 7, 1),
            (JAN, "cabin", "sd1", "sd2", 1, 0, 0, 7, 1),
            (JAN, "cabin", "sd2", "sd3", 0, 1, 0, 7, 0),
            (JAN, "cockpit", "fixed", "sd2", 0, 3, 0, 0, 0),
            (JAN, "cockpit", "sd1", "sd2", 0, 0, 0, 3, None),
            (JAN, "cockpit", "sd2", "sd3", 0, 0, 0, 3, None),
        ],
    ),
    "zscore_comparison": (
        "ac = '330'",
        [
            ("330", "cockpit", -2, 2, 2, 2 / 3, 0.1498822848, 11, 11),
            ("330", "cockpit", 2, 1, 1, 1 / 3, 0.0918480527, 22, 22),
        ],
    ),
    "calibrated_thresholds": (
        "heads = 6",
        [
            ("AAA", "320", "FA", 20, 6, 7, 1, 1),
            ("AAA", "320", "FA", 5, 6, 25, 0, 1),
            ("AAA", "320", "FA", 1, 6, 25, 0, 1),
        ],
    ),
    "peer_group_sensitivity": (
        "crew_type = 'cabin'",
        [
            ("base_pos", JAN, "cabin", 2, 8, 1, 0, 0),
            *(
                (grouping, JAN, "cabin", 1, 8, 2, 4, 5)
                for grouping in ("ac_pos", "pos", "crew_type")
            ),
        ],
    ),
    "leave_one_out_outliers": (
        "crew_id IN ('2160050', '2210040', '2310010', '2330043')",
        [
            ("2160050", JAN, HOME, 50, 5, 20, math.sqrt(2), ABOVE, True),
            ("2210040", JAN, AWAY, 40, 1, 60, None, "0", False),
            ("2310010", JAN, CAPTAINS, 10, 2, 26.5, 33 / math.sqrt(2), WITHIN, False),
            ("2330043", JAN, CAPTAINS, 43, 2, 10, 0, ABOVE, True),
        ],
    ),
    "robust_outliers": (
        "hours IN (18, 50, 60, 43)",
        [
            ("2150018", JAN, HOME, 18, WITHIN, 20, 1, -2 * 0.6745, WITHIN),
            ("2160050", JAN, HOME, 50, ABOVE, 20, 1, 30 * 0.6745, ABOVE),
            ("2220060", JAN, AWAY, 60, WITHIN, 50, 10, 0.6745, WITHIN),
            ("2330043", JAN, CAPTAINS, 43, ABOVE, 10, 0, None, "0"),
        ],
    ),
    "top_outliers": (
        "true",
        [
            (JAN, "AAA", "cabin", ABOVE, 1, "2160050", "NO 6", HOME, 50, 25, 25),
            (JAN, "AAA", "cockpit", ABOVE, 1, "2330043", "NO 3", CAPTAINS, 43, 21, 22),
            (JAN, "AAA", "cockpit", BELOW, 1, "2310010", "NO 1", CAPTAINS, 10, 21, 11),
            (JAN, "AAA", "cockpit", BELOW, 2, "2320010", "NO 2", CAPTAINS, 10, 21, 11),
        ],
    ),
}


@pytest.fixture(scope="module")
def dirty(tmp_path_factory) -> str:
    """One day of flights with inconsistencies, a forward-filled block time, a resent leg and bad roster/status keys."""
    original_lines = [
        leg(
            f"01 CPT {A}",
            2,
            flt="1",
            std="08:00",
            atd="08:00",
            ata="10:30",
            crew_count="3",
        ),
        {"crew": f"02 FO {B}"},
        {
            "crew": f"01 CPT {A}",
            "flt": "2",
            "std": "09:00",
            "ac": "330",
            "block_time": "bad",
        },
        leg("01 FA 0000042", 1, flt="3", std="20:00"),
        {"crew": "02 OBS guest"},
    ]
    resent_export = make_export(
        2, [leg(f"01 CPT {A}", 3, flt="1", std="08:00")], dt.datetime(2025, 3, 1)
    )
    roster = [
        listed(A, pos="CPT"),
        listed(A, pos="CPT", base="BBB"),
        listed(B, pos="FO"),
        listed("42"),
    ]
    status = [listed(B), listed(B, status_code="0"), listed("7777777")]
    return write_airline_tables(
        tmp_path_factory.mktemp("dirty"),
        make_export(1, original_lines) + resent_export,
        roster,
        status,
    )


DAY = JAN.replace(day=5)
EXPECTED_AUDIT_RESULTS = {
    "schedule_cell_audit": (
        "export_id = 1 AND cell_name IN ('block_time', 'flight_type')",
        [
            (1, "block_time", 5, 2, 1, 0, 1, 2),
            (1, "flight_type", 5, 5, 0, 5, 0, 0),
        ],
    ),
    "inconsistent_legs": (
        "true",
        [
            (1, 10, "block_vs_clocks", DAY, "1", 120, 150),
            (1, 10, "crew_count", DAY, "1", 2, 3),
            (1, 30, "inherited_block", DAY, "2", 120, None),
            (1, 40, "no_captain", DAY, "3", 0, 1),
        ],
    ),
    "double_booked_crew": ("true", [(A, JAN, 3, 2, 240, dt.datetime(2025, 1, 5, 8))]),
    "corrected_monthly_hours": (
        "dropped_lines > 0",
        [(A, JAN, 7, 5, 1), (B, JAN, 2, 0, 1)],
    ),
    "unmatched_crew_months": (
        "true",
        [("0000042", JAN, 1, 0, False, "42"), ("7777777", JAN, 0, 1, False, None)],
    ),
    "repeated_key_audit": (
        "true",
        [(A, JAN, 2, 0, 2, 0, 2, 7, False), (B, JAN, 1, 2, 1, 2, 1, 0, True)],
    ),
    "hours_reconciliation": (
        "true",
        [
            (JAN, "no_id", 1, 1, 1 / 11, 0),
            (JAN, "unrostered", 1, 1, 1 / 11, 0),
            (JAN, "judged", 2, 9, 9 / 11, 16),
        ],
    ),
    "roster_mismatches": ("true", [(A, JAN, "CPT", "320", 3, 0, 1, 2, "CPT")]),
    "crew_statements": (
        f"crew_id = '{A}'",
        [
            (
                A,
                JAN,
                None,
                "AAA.320.CPT.1.2025",
                7,
                7,
                WITHIN,
                [
                    (1, 10, DAY, "1", "AAA", "BBB", 2),
                    (2, 10, DAY, "1", "AAA", "BBB", 3),
                    (1, 30, DAY, "2", "AAA", "BBB", 2),
                ],
            ),
        ],
    ),
}


@pytest.mark.parametrize("name", EXPECTED_PEER_RESULTS)
def test_analysis_query_returns_expected_rows(spark, peers, name):
    assert_query_result(spark, peers, name, *EXPECTED_PEER_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_AUDIT_RESULTS)
def test_audit_query_returns_expected_rows(spark, dirty, name):
    assert_query_result(spark, dirty, name, *EXPECTED_AUDIT_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_RULE_RESULTS)
def test_outlier_rule_query_returns_expected_rows(spark, spreads, name):
    assert_query_result(spark, spreads, name, *EXPECTED_RULE_RESULTS[name])


def test_new_duty_period_requires_eight_hours_rest_after_latest_arrival(
    spark, tmp_path
):
    jan_5, jan_6 = (partial(dt.datetime, 2025, 1, day) for day in (5, 6))
    flights = [(A, 2, jan_5(8)), (A, 1, jan_5(17, 59)), (A, 1, jan_6(2, 59))]
    flights += [(B, 20, jan_5(0)), (B, 1, jan_5(1)), (B, 1, jan_5(22))]
    lines = [
        leg(f"01 FA {crew_id}", hours, start.date(), std=f"{start:%H:%M}")
        for crew_id, hours, start in flights
    ]
    assert_query_result(
        spark,
        write_airline_tables(tmp_path, make_export(1, lines)),
        "duty_periods",
        "true",
        [
            (A, jan_5(8), jan_5(18, 59), 2, 180, None),
            (A, jan_6(2, 59), jan_6(3, 59), 1, 60, 480),
            (B, jan_5(0), jan_5(23), 3, 1320, None),
        ],
    )


def test_flying_streak_spans_month_boundary_and_ends_on_day_off(spark, tmp_path):
    days = [JAN + dt.timedelta(offset) for offset in range(27, 40)]
    lines = [leg(f"01 FA {A}", 15, day) for day in days[:7]]
    lines += [leg(f"01 FA {B}", 1, day) for day in days if day != days[6]]
    tables_dir = write_airline_tables(tmp_path, make_export(1, lines))
    assert_query_result(
        spark,
        tables_dir,
        "unbroken_flying_days",
        "true",
        [(A, days[0], days[6], 7, 105)],
    )
    expected_peak = (A, JAN.replace(month=2), 3, 105, 105, days[6], 1)
    assert_query_result(
        spark, tables_dir, "rolling_hours_peaks", "days_over_100 > 0", [expected_peak]
    )


def test_yearly_total_uses_rolling_twelve_month_window(spark, tmp_path):
    october = JAN.replace(month=10)
    november = JAN.replace(month=11)
    leg_counts = {NOV: 12, MAR: 8, october: 1, november: 2}
    lines = [
        leg(f"01 FA {A}", 50, month)
        for month, count in leg_counts.items()
        for _ in range(count)
    ]
    assert_query_result(
        spark,
        write_airline_tables(tmp_path, make_export(1, lines)),
        "yearly_hours_headroom",
        "true",
        [
            (A, NOV, 600, 600, False, 400),
            (A, MAR, 400, 1000, False, 0),
            (A, october, 50, 1050, True, 550),
            (A, november, 100, 550, False, 450),
        ],
    )


def test_rotation_gaps_flags_missing_legs_but_not_untimed_legs(spark, tmp_path):
    def make_rotation(reg: str, *leg_specs: str, day: dt.date = DAY) -> list[dict]:
        return [
            leg(
                f"{reg} {spec}",
                day=day,
                reg=reg,
                dep=spec[0],
                arr=spec[1],
                std=spec[3:],
            )
            for spec in leg_specs
        ]

    lines = [
        *make_rotation("whole", "AB 06:00", "BC bad", "CA 12:00"),
        *make_rotation("twice untimed", "AB 06:00", "BD bad", "DC bad", "CA 12:00"),
        *make_rotation("broken", "AB 06:00", "CA 12:00"),
        *make_rotation("broken", "BC bad", day=JAN.replace(day=9)),
        *make_rotation("other", "BC 06:00"),
    ]
    expected = [(DAY, "broken CA 12:00", "C", "broken", "B", 300, 60)]
    assert_query_result(
        spark,
        write_airline_tables(tmp_path, make_export(1, lines)),
        "rotation_gaps",
        "true",
        expected,
    )


def test_misparsed_crew_tokens_report_root_cause(spark, tmp_path):
    cases = {
        "4 FA 4000001 ALFORD": ("4000001", "000001", "shifted"),
        "01 CPT 12345 ADA": ("12345", "12345 A", "short_id"),
        "02 FO 2000002 BEN (CPT TRAINEE)": ("2000002", "000002", "rank_in_text"),
        "03 fa 3000003 CY": ("3000003", "0", "lower_case_rank"),
    }
    tables_dir = write_airline_tables(
        tmp_path,
        make_export(1, [leg(token) for token in (*cases, "04 FA 4000004 ALFORD")]),
    )
    expected = [
        (crew_id, JAN, parsed_id, cause, 1, 1, False)
        for crew_id, parsed_id, cause in cases.values()
    ]
    assert_query_result(spark, tables_dir, "misread_crew_tokens", "true", expected)


def test_late_duplicate_causes_false_outlier_and_late_first_leg_adds_label(
    spark, tmp_path
):
    on_time_export = make_export(
        1, [leg(f"01 FA {crew_id}", 30) for crew_id in (A, B, C)]
    )
    late_export = make_export(
        2, [leg(f"01 FA {crew_id}", 30) for crew_id in (A, D)], dt.datetime(2025, 2, 8)
    )
    tables_dir = write_airline_tables(
        tmp_path,
        on_time_export + late_export,
        [listed(A), listed(B), listed(C), listed(D, base="BBB")],
    )
    overturned_row = (A, JAN, HOME, 60, ABOVE, 30, 30, WITHIN)
    assert_query_result(
        spark,
        tables_dir,
        "data_error_outliers",
        "true",
        [(*overturned_row, "artifact")],
    )
    expected = [
        (*overturned_row, True, "overturned"),
        (D, JAN, AWAY, 30, WITHIN, 0, None, "0", True, "first_label"),
    ]
    assert_query_result(spark, tables_dir, "restated_labels", "true", expected)


def test_route_block_outliers_flags_long_leg(spark, tmp_path):
    tables_dir = write_airline_tables(
        tmp_path, make_export(1, [leg(f"01 FA {A}", hours) for hours in [3] + [1] * 11])
    )
    expected = [(1, 10, "AAA", "BBB", "320", 180, 12, 70, math.sqrt(1200), 110 / 60)]
    assert_query_result(spark, tables_dir, "route_block_outliers", "true", expected)
