from __future__ import annotations

import random
import re
from collections import Counter
from itertools import accumulate, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, spark_partition_id

from crewbalance.operators.components import connected_components
from crewbalance.operators.histograms import build_histogram, value_at_rank
from crewbalance.operators.joins import BROADCAST_SETTING, join_summary, join_lookup
from crewbalance.operators.scans import (
    BLOCK_SETTING,
    compute_block_ends,
    forward_fill,
    assign_range_blocks,
    with_running_sum,
)
from crewbalance.plans.schedule import compute_flown_hours
from tests.support import (
    find_components,
    get_final_plan,
    create_df,
    collect_sorted_tuples,
)


@pytest.fixture
def large_cluster(set_conf):
    """Simulate a large workload on small data by disabling auto-broadcast and using small partitions."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "16")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")


def max_partition_fraction(df) -> float:
    sizes = Counter(df.select(spark_partition_id()).collect()).values()
    return max(sizes) / sum(sizes)


@settings(max_examples=12, deadline=None, database=None)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 2), st.integers(-70, 70)),
        st.tuples(
            st.none() | st.integers(0, 9), st.sampled_from([None] * 5 + ["", "x"])
        ),
        max_size=60,
    ),
    st.sampled_from([0, 2, 5, 15]),
)
def test_forward_fill_matches_sequential_fill_for_any_block_size(
    spark, records, block_bits
):
    rows = [(*row_key, *values) for row_key, values in records.items()]
    expected, last_seen = [], {}
    for key, position, *values in sorted(rows, key=lambda row: row[:2]):
        last_seen[key] = [
            old if new is None else new
            for old, new in zip(last_seen.get(key, values), values)
        ]
        expected.append((key, position, *last_seen[key]))
    filled_df = forward_fill(
        create_df(spark, "k int, p long, a int, b string", rows),
        ["a", "b"],
        "k",
        "p",
        block_bits,
    )
    assert collect_sorted_tuples(filled_df) == expected


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_precomputed_block_ends_give_same_fill_with_nulls_duplicates_and_all_null_blocks(
    spark, set_conf, copies
):
    set_conf(BLOCK_SETTING, "2")
    populated_rows = [
        (1, -3, 7, None),
        (1, 0, None, ""),
        (1, 1, 8, None),
        (1, 20, None, "x"),
        (1, None, 9, "y"),
    ]
    null_rows = [
        (key, position, None, None)
        for key in (1, 2, None)
        for position in (-9, 3, 9, 21, 2**40)
    ]
    rows = [*populated_rows, *null_rows, (None, 2, 5, "z")] * copies
    args = (
        create_df(spark, "k int, p long, a int, b string", rows),
        ["a", "b"],
        "k",
        "p",
    )
    block_ends, row_count = compute_block_ends(*args)
    assert row_count == len(rows)
    assert collect_sorted_tuples(
        forward_fill(*args, ends=block_ends, size=row_count)
    ) == collect_sorted_tuples(forward_fill(*args))


def test_forward_fill_distributes_long_null_run_across_partitions(spark, large_cluster):
    df = spark.range(50_000).selectExpr(
        "int(id < 0) AS k", "id AS p", "if(id = 3, 'x', NULL) AS v"
    )
    filled_df = forward_fill(df, ["v"], "k", "p", block_bits=8)
    assert filled_df.filter("v = 'x'").count() == 49_997
    assert max_partition_fraction(filled_df) < 0.2


def test_export_with_sparse_line_numbers_uses_configured_block_size(
    spark, large_cluster, set_conf
):
    set_conf(BLOCK_SETTING, "28")
    exprs = (
        "if(id = 0, '1/1/2025', NULL) AS flight_date",
        "'1:00' AS block_time",
        "'' AS crew",
    )
    hours_df = compute_flown_hours(
        spark.range(50_000).selectExpr(
            "int(id < 0) AS export_id", "id * 1000000 AS line_no", *exprs
        )
    )
    assert hours_df.count() == 50_000 and max_partition_fraction(hours_df) < 0.2
    assert re.search(r"shiftright\(.*, 28\)", get_final_plan(hours_df))


def test_running_sum_over_range_blocks_with_many_ties(spark, large_cluster):
    rng = random.Random(1)
    rows = [
        (int(row_id % 10 == 0), rng.choice((5, 5, 5, 9)), row_id)
        for row_id in range(2000)
    ]
    order = [desc("amount"), "id"]
    blocks_df = assign_range_blocks(
        create_df(spark, "k int, amount long, id int", rows), ["k", *order], "block"
    )
    totals_df = with_running_sum(
        blocks_df, col("amount"), "total", keys=["k"], blocks=["block"], order=order
    )
    expected = []
    for key in (0, 1):
        sorted_rows = sorted(
            (-amount, row_id) for k, amount, row_id in rows if k == key
        )
        expected += zip(
            (row_id for _, row_id in sorted_rows),
            accumulate(-amount for amount, _ in sorted_rows),
        )
    assert collect_sorted_tuples(totals_df, "id", "total") == sorted(expected)
    assert max_partition_fraction(blocks_df) < 0.2


@pytest.fixture
def hot_rows(spark):
    return spark.range(0, 90_000, 1, 16).selectExpr(
        "if(id % 2 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(hot_rows, large_cluster):
    joined_df = join_lookup(hot_rows, hot_rows.groupBy("k").count(), ["k"])
    assert "skew=true" in get_final_plan(joined_df)


@pytest.mark.parametrize(
    ("limit", "strategy"), [("100000000", "BroadcastHashJoin"), ("1000", "skew=true")]
)
def test_join_summary_broadcasts_only_below_size_threshold(
    hot_rows, large_cluster, set_conf, limit, strategy
):
    set_conf(BROADCAST_SETTING, limit)
    joined_df = join_summary(hot_rows, hot_rows.groupBy("k").count(), ["k"])
    assert strategy in get_final_plan(joined_df)
    assert joined_df.agg(F.sum("count")).first()[0] == 45_000**2 + 45_000


def test_histogram_value_at_rank(spark):
    histogram_df = build_histogram(
        create_df(spark, "k int, v int", [(1, value) for value in (7, 3, 3, 9, 3)]),
        ["k"],
        "v",
    )
    assert tuple(
        histogram_df.agg(*(value_at_rank("v", str(rank)) for rank in range(5))).first()
    ) == (3, 3, 3, 7, 9)


@pytest.mark.parametrize("edges_per_task", [2, 10_000])
def test_connected_components_of_path_star_and_random_edges(
    spark, set_conf, edges_per_task
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", str(edges_per_task))
    rng = random.Random(3)
    edges = [
        *pairwise(range(-60, 60)),
        *((500, leaf) for leaf in range(501, 540)),
        (900, 900),
    ]
    edges += [(rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(60)]
    components_df = connected_components(
        create_df(spark, "a long, b long", edges), edges_per_task
    )
    groups = components_df.groupBy("component").agg(collect_set("node")).collect()
    assert {frozenset(nodes) for _, nodes in groups} == {
        group for group in find_components(edges) if len(group) > 1
    }


def test_connected_components_scales_to_many_iterations(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    edges_df = spark.range(100_000).selectExpr("id AS a", "id + 1 AS b")
    sizes_df = (
        connected_components(edges_df, local_edges=8).groupBy("component").count()
    )
    assert collect_sorted_tuples(sizes_df, "count") == [(100_001,)]
