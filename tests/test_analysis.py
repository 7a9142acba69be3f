"""Test analyses that cannot be expressed in SQL against brute-force reference implementations."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
import statistics
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from crewbalance.analysis.circles import (
    find_crew_components,
    outlier_circles,
    tiled_pairs,
)
from crewbalance.analysis.review import review_sample, stratified_sample, top_outliers
from crewbalance.analysis.robust import clipped_outliers, sigma_clip
from crewbalance.analysis.sketches import (
    approx_distinct_crew,
    approx_hours_quantiles,
    distinct_crew_by_span,
    monthly_crew_sketches,
)
from crewbalance.analysis.thresholds import configured_rule_kpis
from crewbalance.config import ABOVE
from crewbalance.definitions import definition
from crewbalance.plans.cohorts import load_people
from crewbalance.sources.tables import FEED_HEADERS
from tests.support import (
    assert_same_rows,
    find_components,
    get_final_plan,
    create_df,
    group_rows,
    fetch_sql_rows,
    collect_sorted_tuples,
)

JANUARY = dt.date(2025, 1, 1)


def fetch_people(tables_dir: str) -> list[dict]:
    return fetch_sql_rows(tables_dir, definition("primary_heads"))


def get_period_labels(period: dt.date) -> tuple[str, ...]:
    return f"{period:%Y-%m}", f"{period:%Y}", "ALL"


def reference_clipping(people: list[dict]) -> list[tuple]:
    rows = []
    for members in group_rows(people, "cohort").values():
        remaining, removed_in, iteration = members, {}, 0
        while True:
            iteration += 1
            hours = [
                Fraction(round(person["hours"] * 100), 100) for person in remaining
            ]
            mean = round(float(statistics.mean(hours)) * 100) / 100
            sd = round(statistics.stdev(hours) * 100) / 100 if len(hours) > 1 else 0.0
            outliers = {
                person["crew_id"]: iteration
                for person in remaining
                if abs(person["hours"] - mean) > 3 * sd
            }
            if not outliers:
                break
            removed_in |= outliers
            remaining = [
                person for person in remaining if person["crew_id"] not in outliers
            ]
        for person in members:
            base_fields = (
                person[name] for name in ("crew_id", "period", "cohort", "hours")
            )
            rows.append(
                (
                    *base_fields,
                    removed_in.get(person["crew_id"]),
                    len(remaining),
                    mean,
                    sd,
                )
            )
    return rows


def test_clipped_outliers_match_reference(spark, tables):
    assert_same_rows(
        clipped_outliers(spark, tables).collect(),
        reference_clipping(fetch_people(tables)),
    )


def test_sigma_clip_iterates_until_convergence(spark):
    hundredths = [7000] * 30 + [7000 + 4**exponent for exponent in range(1, 16)]
    rows = [
        (f"{index}", JANUARY, "c", value / 100, value)
        for index, value in enumerate(hundredths)
    ]
    people_df = create_df(
        spark,
        "crew_id string, period date, cohort string, hours double, hundredths long",
        rows,
    )
    clipped_rows = sigma_clip(people_df).collect()
    assert_same_rows(
        clipped_rows, reference_clipping([row.asDict() for row in people_df.collect()])
    )
    assert max(row.removed_in or 0 for row in clipped_rows) == 15


def reference_crew_components(
    people: list[dict], assignments: list[dict]
) -> list[tuple]:
    nodes = {(person["crew_id"], person["period"]): person for person in people}
    dates_by_pair = defaultdict(set)
    for leg_rows in group_rows(assignments, "export_id", "line_no").values():
        for pair in combinations(
            sorted(
                {(row["crew_id"], row["period"]) for row in leg_rows} & nodes.keys()
            ),
            2,
        ):
            dates_by_pair[pair].add(leg_rows[0]["flight_date"])
    edges = [
        pair for pair, shared_dates in dates_by_pair.items() if len(shared_dates) > 1
    ]
    degree = Counter(key for pair in edges for key in pair)
    return [
        (
            *key,
            nodes[key]["cohort"],
            min(component)[0],
            len(component),
            degree[key],
            excess,
        )
        for component in find_components(edges + [(key, key) for key in nodes])
        for excess in [int(sum(nodes[key]["excess"] for key in component)) / 100]
        for key in component
    ]


def test_outlier_components_match_reference(spark, tables):
    high_outliers = [
        person for person in fetch_people(tables) if person["label_fixed"] == ABOVE
    ]
    expected = reference_crew_components(
        high_outliers, fetch_sql_rows(tables, definition("leg_assignments"))
    )
    assert max(row[4] for row in expected) > 2
    assert_same_rows(outlier_circles(spark, tables).collect(), expected)


@pytest.mark.parametrize("max_seats", [1, 3])
def test_components_match_reference_for_skewed_legs(spark, max_seats):
    rng = random.Random(11)
    legs = [(1, range(40)), (2, range(25)), (2, range(20, 32)), (3, range(30, 36))]
    legs += [(4, range(50, 60)), (4, range(52, 58))]
    legs += [
        (rng.randint(1, 5), rng.sample(range(start, start + 5), 2))
        for start in rng.choices(range(30, 75), k=70)
    ]
    assignments_df = create_df(
        spark,
        "export_id long, line_no long, crew_id string, period date, flight_date date",
        [
            (1, line, f"{n:02d}", JANUARY, JANUARY.replace(day=day))
            for line, (day, ids) in enumerate(legs)
            for n in ids
        ],
    )
    people_df = create_df(
        spark,
        "roster_line long, crew_id string, period date, cohort string, excess long",
        [(-n, f"{n:02d}", JANUARY, "c", n) for n in range(80)],
    )
    result_df = find_crew_components(
        people_df, assignments_df.withColumnRenamed("line_no", "leg_line"), max_seats
    )
    assert_same_rows(
        result_df.collect(),
        reference_crew_components(people_df.collect(), assignments_df.collect()),
    )


def test_components_match_reference_for_many_overlapping_skewed_legs(spark):
    rng = random.Random(4)
    legs = [(rng.randint(1, 4), rng.sample(range(400), 150)) for _ in range(10)]
    assignments_df = create_df(
        spark,
        "export_id long, line_no long, crew_id string, period date, flight_date date",
        [
            (1, line, f"{n:03d}", JANUARY, JANUARY.replace(day=day))
            for line, (day, ids) in enumerate(legs)
            for n in ids
        ],
    )
    people_df = create_df(
        spark,
        "roster_line long, crew_id string, period date, cohort string, excess long",
        [(n, f"{n:03d}", JANUARY, "c", n) for n in range(400)],
    )
    result_df = find_crew_components(
        people_df, assignments_df.withColumnRenamed("line_no", "leg_line")
    )
    assert_same_rows(
        result_df.collect(),
        reference_crew_components(people_df.collect(), assignments_df.collect()),
    )


def test_tiled_pairs_distributes_skewed_leg_across_partitions(spark):
    assignments_df = create_df(
        spark,
        "b long, export_id long, leg_line long, dates long",
        [(n, 1, 1, 2) for n in range(300)],
    )
    pairs_df = tiled_pairs(assignments_df, block_size=20)
    assert collect_sorted_tuples(pairs_df, "a", "b") == list(
        combinations(range(300), 2)
    )
    partition_sizes = Counter(pairs_df.selectExpr("spark_partition_id()").collect())
    assert max(partition_sizes.values()) < 0.25 * partition_sizes.total()


def test_quantile_rank_error_is_within_one_percent(spark, tables):
    hours_by_group = defaultdict(list)
    for person in sorted(fetch_people(tables), key=lambda person: person["hours"]):
        for span in get_period_labels(person["period"]):
            hours_by_group[person["ac"], person["pos"], span].append(person["hours"])
    rows = approx_hours_quantiles(spark, tables).collect()
    assert len(rows) == 5 * len(hours_by_group)
    for row in rows:
        values = hours_by_group[row.ac, row.pos, row.span]
        min_rank = (row.percent - 1) * len(values) // 100
        max_rank = math.ceil((row.percent + 1) * len(values) / 100)
        assert row.heads == len(values)
        assert values[max(min_rank, 1) - 1] <= row.estimate <= values[max_rank - 1]


def test_distinct_crew_estimates_are_within_five_percent(spark, tables):
    crew_ids_by_group = defaultdict(list)
    for line in fetch_sql_rows(tables, definition("schedule_lines")):
        if None not in (line["period"], line["ac"], line["dep"]) and line[
            "crew_id"
        ] not in ("0", ""):
            for span in get_period_labels(line["period"]):
                crew_ids_by_group[line["ac"], line["dep"], span].append(line["crew_id"])
    rows = approx_distinct_crew(spark, tables).collect()
    assert {row[:3]: row.line_count for row in rows} == {
        key: len(ids) for key, ids in crew_ids_by_group.items()
    }
    assert all(
        row.people == pytest.approx(len(set(crew_ids_by_group[row[:3]])), rel=0.05)
        for row in rows
    )


def test_distinct_estimate_is_unaffected_by_duplicates_and_row_order(spark):
    def estimate_distinct_crew(*line_no_exprs: str) -> list[tuple]:
        column_exprs = {
            "flight_date": "'1/1/2025'",
            "crew": "'01 FO ' || (1000000 + id)",
        }
        schedule_df = spark.range(20_000).selectExpr(
            "1L AS export_id",
            f"explode(array({', '.join(line_no_exprs)})) AS line_no",
            *(
                f"{column_exprs.get(column, '1')} || '' AS {column}"
                for column in FEED_HEADERS["schedule"].values()
            ),
        )
        return collect_sorted_tuples(
            distinct_crew_by_span(monthly_crew_sketches(schedule_df)), "span", "people"
        )

    baseline = estimate_distinct_crew("id")
    assert baseline[0][1] == pytest.approx(20_000, rel=0.05)
    assert (
        estimate_distinct_crew("20000 - id")
        == estimate_distinct_crew("id", "id + 1000000")
        == baseline
    )


def test_sample_has_exact_stratum_sizes_and_is_order_independent(spark, tables):
    strata_cols = ("period", "crew_type", "label_fixed")
    sizes = {
        key: len(members)
        for key, members in group_rows(fetch_people(tables), *strata_cols).items()
    }
    sample_df = review_sample(spark, tables)
    samples = group_rows(sample_df.collect(), *strata_cols)
    assert {key: len(set(rows)) for key, rows in samples.items()} == {
        key: math.ceil(n / 20) for key, n in sizes.items()
    }
    assert {
        key: sum(row.weight for row in rows) for key, rows in samples.items()
    } == pytest.approx(sizes)
    shuffled_df = load_people(spark, tables).repartition(7)
    assert (
        collect_sorted_tuples(stratified_sample(shuffled_df))
        == collect_sorted_tuples(sample_df)
        != collect_sorted_tuples(stratified_sample(shuffled_df, seed=1))
    )


def test_top_outliers_applies_group_limit_before_shuffle(spark, awkward):
    assert re.search(
        r"WindowGroupLimit.*Partial", get_final_plan(top_outliers(spark, awkward))
    )


def test_invalid_rules_are_logged_as_skipped(spark, awkward, caplog):
    configured_rule_kpis(spark, awkward)
    assert sorted(
        record.args[0] for record in caplog.records if "is skipped" in record.msg
    ) == [4, 5, 6, 7, 8, 9]
