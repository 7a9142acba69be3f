"""Tests that duty reassignments satisfy all constraints and leave no improving move."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import pairwise

import pytest

from crewbalance.analysis.fatigue import build_duties
from crewbalance.analysis.reassignment import duty_reassignment, reassign_duties
from crewbalance.definitions import definition
from crewbalance.plans.cohorts import load_people
from crewbalance.plans.legs import build_crew_legs, is_timed_assignment
from crewbalance.sources.tables import load_schedule
from tests.support import create_df, group_rows, fetch_sql_rows

JAN = dt.date(2025, 1, 1)
FEB = dt.date(2025, 2, 1)
YEAR_START = dt.datetime(2025, 1, 1)
HOURS_IN_JANUARY = 31 * 24


def hour_to_month(hour: int) -> dt.date:
    return JAN if hour < HOURS_IN_JANUARY else FEB


def run_reassignment(
    spark, crew_months: dict[tuple, tuple], legs: list[tuple], pool_size: int = 96
) -> list:
    """Run duty reassignment and collect the moves.

    `crew_months` maps (crew ID, month) to (cohort, gap in hours).
    Each leg is (crew ID, departure hour of the year, block hours).
    """
    epoch_offset_hours = (YEAR_START - dt.datetime(1970, 1, 1)).days * 24
    leg_rows = [
        (crew_id, hour_to_month(hour), 60 * (epoch_offset_hours + hour), 60 * duration)
        for crew_id, hour, duration in legs
    ]
    assignments_df = create_df(
        spark, "crew_id string, period date, departs long, block_minutes int", leg_rows
    )
    duties_df = build_duties(
        assignments_df.selectExpr("*", "departs + block_minutes AS arrives")
    )
    crew_month_rows = [
        (*key, cohort, 100 * gap) for key, (cohort, gap) in crew_months.items()
    ]
    crew_months_df = create_df(
        spark,
        "crew_id string, period date, cohort string, excess long",
        crew_month_rows,
    )
    return reassign_duties(crew_months_df, duties_df, pool_size=pool_size).collect()


def count_outliers_before_and_after(tables_dir: str, moves: list) -> tuple[int, int]:
    """Return the outlier counts before and after replaying the moves.

    Assert that each move is feasible and that no crew member ends up further outside the tolerance band.
    """
    crew_month_rows = fetch_sql_rows(tables_dir, definition("primary_heads"))
    crew_months = {(row["crew_id"], row["period"]): row for row in crew_month_rows}
    gaps_before = {
        key: Fraction(int(row["excess"]), 100) for key, row in crew_months.items()
    }
    gaps_after = dict(gaps_before)
    duties_by_crew = defaultdict(list)
    for duty in fetch_sql_rows(tables_dir, definition("duty_periods")):
        duties_by_crew[duty["crew_id"]].append(
            (duty["duty_start"], duty["duty_end"], duty["legs"], duty["block_minutes"])
        )
    legs_by_crew = group_rows(
        fetch_sql_rows(tables_dir, definition("leg_assignments")), "crew_id"
    )
    for move in moves:
        duty = (move.duty_start, move.duty_end, move.legs, move.block_minutes)
        duties_by_crew[move.giver_id].remove(duty)
        duties_by_crew[move.taker_id].append(duty)
        assert crew_months[move.giver_id, move.period]["cohort"] == move.cohort
        for leg in legs_by_crew[move.giver_id,]:
            if leg["arrives"] and move.duty_start <= leg["departs"] <= move.duty_end:
                assert (
                    crew_months[move.giver_id, leg["period"]]["cohort"]
                    == crew_months[move.taker_id, leg["period"]]["cohort"]
                )
                gaps_after[move.giver_id, leg["period"]] -= Fraction(
                    leg["block_minutes"], 60
                )
                gaps_after[move.taker_id, leg["period"]] += Fraction(
                    leg["block_minutes"], 60
                )
    for duties in duties_by_crew.values():
        assert all(
            later[0] - earlier[1] >= dt.timedelta(hours=8)
            for earlier, later in pairwise(sorted(duties))
        )
    assert all(
        abs(gaps_after[key]) <= max(10, abs(gaps_before[key])) for key in crew_months
    )
    assert all(
        move.taker_gap_after == pytest.approx(gaps_after[move.taker_id, move.period])
        for move in moves
    )
    return tuple(
        sum(abs(gap) > 10 for gap in gaps.values())
        for gaps in (gaps_before, gaps_after)
    )


def test_reassignment_removes_all_outliers_in_sample(spark, sample):
    before, after = count_outliers_before_and_after(
        sample, duty_reassignment(spark, sample).collect()
    )
    assert before > 500 and after == 0


def test_reassignment_searches_beyond_initial_pools_in_large_cohorts(spark, awkward):
    duties_df = build_duties(
        build_crew_legs(load_schedule(spark, awkward)).filter(is_timed_assignment())
    )
    moves = reassign_duties(
        load_people(spark, awkward), duties_df, pool_size=4
    ).collect()
    before, after = count_outliers_before_and_after(awkward, moves)
    assert after < before
    assert max(move.moved_in for move in moves) > 1


@pytest.mark.parametrize("pool_size", [5, 96, 1000])
def test_finds_single_feasible_move_at_any_pool_size(spark, pool_size):
    crew_months = {(str(n), JAN): ("c", {0: 12, 1: -12}.get(n, 0)) for n in range(1000)}
    [move] = run_reassignment(
        spark,
        crew_months,
        [(str(n), 200, 11) for n in range(1000) if n != 1],
        pool_size,
    )
    assert (
        move.giver_id,
        move.taker_id,
        move.giver_gap_after,
        move.taker_gap_after,
    ) == ("0", "1", 1, -1)


@pytest.mark.parametrize("hour", [8, 0, HOURS_IN_JANUARY - 3])
def test_reassigns_duty_at_month_boundary(spark, hour):
    [move] = run_reassignment(
        spark, {("a", JAN): ("c", 12), ("b", JAN): ("c", -12)}, [("a", hour, 10)]
    )
    assert (move.taker_id, move.duty_start) == (
        "b",
        YEAR_START + dt.timedelta(hours=hour),
    )


@pytest.mark.parametrize("seed", range(2))
def test_brute_force_finds_no_remaining_improving_move(spark, seed):
    rng = random.Random(seed)
    crew_ids = [str(i) for i in range(14)]
    crew_months = {
        (crew_id, month): (f"{month}.{rng.random() < 0.2}", rng.randint(-22, 22))
        for crew_id in crew_ids
        for month in (JAN, FEB)
    }
    duties = {}
    for crew_id in crew_ids:
        for start in range(
            HOURS_IN_JANUARY - 60 - rng.randint(0, 6), HOURS_IN_JANUARY + 40, 30
        ):
            if rng.random() < 0.6:
                duties[crew_id, start] = [
                    (start, rng.randint(1, 4)),
                    (start + 5, rng.randint(1, 6)),
                ]
    crew_by_duty = {key: key[0] for key in duties}
    leg_rows = [
        (crew_id, *leg) for (crew_id, _), legs in duties.items() for leg in legs
    ]
    for move in run_reassignment(spark, crew_months, leg_rows, pool_size=3):
        crew_by_duty[
            move.giver_id, (move.duty_start - YEAR_START) // dt.timedelta(hours=1)
        ] = move.taker_id

    def compute_violations(assignments: dict) -> dict | None:
        """Return each crew month's hours outside the tolerance band, or None if the assignments are infeasible."""
        gaps = Counter({key: gap for key, (_, gap) in crew_months.items()})
        for (giver_id, start), legs in duties.items():
            for hour, duration in legs:
                source = (giver_id, hour_to_month(hour))
                target = (assignments[giver_id, start], hour_to_month(hour))
                if crew_months[source][0] != crew_months[target][0]:
                    return None
                gaps[source] -= duration
                gaps[target] += duration
        intervals = sorted(
            (assignments[key], legs[0][0], sum(legs[-1]))
            for key, legs in duties.items()
        )
        has_min_rest = all(
            a[0] != b[0] or b[1] - a[2] >= 8 for a, b in pairwise(intervals)
        )
        return (
            {key: max(abs(gap) - 10, 0) for key, gap in gaps.items()}
            if has_min_rest
            else None
        )

    def is_improvement(new: dict | None, old: dict) -> bool:
        return (
            new is not None and new != old and all(new[key] <= old[key] for key in old)
        )

    final_violations = compute_violations(crew_by_duty)
    assert is_improvement(
        final_violations, compute_violations({key: key[0] for key in duties})
    )
    assert not any(
        is_improvement(
            compute_violations(crew_by_duty | {duty: taker_id}), final_violations
        )
        for duty in duties
        for taker_id in crew_ids
    )
