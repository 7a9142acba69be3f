"""Connected components ("circles") of overworked crew who repeatedly fly together.

Two crew members are *linked* in a month if they share legs on at least two dates. A regular leg has
few crew, so its pairs are enumerated directly. However, missing schedule lines can merge thousands of
crew into one *large* leg. To handle this skew, crew with the same large legs form a *crew group*. Links
are computed between groups, without generating pairs on a group's largest leg. Both paths are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from crewbalance.catalog import query
from crewbalance.config import ABOVE
from crewbalance.functions.crew import is_identified
from crewbalance.operators.components import connected_components
from crewbalance.operators.joins import (
    join_summary,
    join_lookup,
    materialize_with_join_hint,
)
from crewbalance.plans.cohorts import load_people
from crewbalance.plans.legs import LEG_KEYS, leg_lines
from crewbalance.plans.roster import CREW_MONTH_KEYS
from crewbalance.sources.storage import materialize
from crewbalance.sources.tables import load_schedule

MAX_REGULAR_LEG_SEATS = 32
CREW_GROUPS_PER_BLOCK = 128
MIN_SHARED_DATES = 2


def find_crew_components(
    people: DataFrame, lines: DataFrame, max_seats: int = MAX_REGULAR_LEG_SEATS
) -> DataFrame:
    """Assign each row of `people` to its connected component of directly or transitively linked crew."""
    nodes = people.selectExpr(
        "roster_line AS node", *CREW_MONTH_KEYS, "cohort", "excess"
    )
    seats = join_lookup(
        lines,
        materialize_with_join_hint(nodes.select("node", *CREW_MONTH_KEYS), hashed=True),
        CREW_MONTH_KEYS,
        "inner",
    )
    # Encode dates as a bitmask with one bit per day of the month.
    seats = materialize(
        seats.selectExpr(
            "node", *LEG_KEYS, "shiftleft(1L, day(flight_date)) AS dates"
        ).distinct()
    )
    edges = materialize(_build_edges(seats, max_seats))
    degrees = edges.groupBy(col("a").alias("node")).agg(
        F.sum("partners").alias("links")
    )
    node_components = materialize(
        nodes.join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .withColumns(
            {
                "component": coalesce("component", "node"),
                "links": expr("coalesce(links, 0)"),
            }
        )
    )
    component_stats = node_components.groupBy("component").agg(
        expr("min(crew_id) AS circle_id"),
        expr("count(*) AS circle_size"),
        expr("sum(excess) / 100 AS circle_excess"),
    )
    return join_lookup(node_components, component_stats, ["component"]).select(
        *CREW_MONTH_KEYS, "cohort", "circle_id", "circle_size", "links", "circle_excess"
    )


@query
def outlier_circles(spark: SparkSession, tables: str) -> DataFrame:
    """Find groups of overworked crew who fly together each month, which suggests a common scheduling cause.

    Returns one row per high outlier. `circle_id` is the smallest crew id in the connected component;
    `links` counts direct neighbours only.
    """
    lines = materialize(
        leg_lines(load_schedule(spark, tables)).select(
            *LEG_KEYS, *CREW_MONTH_KEYS, "flight_date", "thousandths"
        )
    )
    people = load_people(
        spark, tables, flown=lines.select(*CREW_MONTH_KEYS, "thousandths")
    )
    return find_crew_components(
        people.filter(col("label_fixed") == ABOVE), lines.filter(is_identified())
    )


def _build_edges(seats: DataFrame, max_seats: int) -> DataFrame:
    """Build edges from `a` to `b` that connect each component. Summing `partners` by `a` gives its degree."""
    large_legs = materialize(
        seats.groupBy(*LEG_KEYS).count().filter(col("count") > max_seats)
    )
    if large_legs.isEmpty():
        return _symmetrize_edges(
            _regular_leg_pairs(seats).filter(_link_condition("dates"))
        )

    large_leg_seats = join_summary(
        seats, large_legs.withColumnRenamed("count", "aboard"), LEG_KEYS, "inner"
    )
    regular_pairs = materialize(
        _regular_leg_pairs(join_summary(seats, large_legs, LEG_KEYS, "left_anti"))
    )
    pairs = regular_pairs.join(
        _shared_large_leg_dates(regular_pairs, large_leg_seats), ["a", "b"], "left"
    ).fillna(0, "crowd_dates")
    non_group_edges = pairs.filter(
        f"{_link_condition('dates | crowd_dates')} AND NOT {_link_condition('crowd_dates')}"
    )
    return _symmetrize_edges(non_group_edges).unionByName(
        _large_leg_edges(large_leg_seats)
    )


def _regular_leg_pairs(regular_leg_seats: DataFrame) -> DataFrame:
    """Return crew pairs with a bitmask of their shared `dates`. The caller must bound the seats per leg."""
    return (
        regular_leg_seats.groupBy(*LEG_KEYS, "dates")
        .agg(collect_list("node").alias("aboard"))
        .selectExpr("*", "explode(aboard) AS a")
        .selectExpr("dates", "a", "explode(aboard) AS b")
        .filter("a < b")
        .groupBy("a", "b")
        .agg(bit_or("dates").alias("dates"))
    )


def _shared_large_leg_dates(pairs: DataFrame, large_leg_seats: DataFrame) -> DataFrame:
    """Return the `pairs` that share a large leg, with a bitmask of those dates in `crowd_dates`."""
    return (
        pairs.select("a", "b")
        .join(large_leg_seats.withColumnRenamed("node", "a"), "a")
        .join(
            large_leg_seats.withColumnRenamed("node", "b"),
            ["b", *LEG_KEYS],
            "left_semi",
        )
        .groupBy("a", "b")
        .agg(bit_or("dates").alias("crowd_dates"))
    )


def _large_leg_edges(large_leg_seats: DataFrame) -> DataFrame:
    """Build the edges formed by large legs alone. Each crew group is represented by its smallest node."""
    # Use a 128-bit fingerprint of each person's set of legs to avoid collecting the set itself.
    fingerprint = [
        bit_xor(xxhash64(lit(seed), *LEG_KEYS)).alias(f"print_{seed}")
        for seed in (1, 2)
    ]
    eligible_nodes = (
        large_leg_seats.groupBy("node")
        .agg(bit_or("dates").alias("dates"), *fingerprint)
        .filter(_link_condition("dates"))
    )
    fingerprint_keys = ["print_1", "print_2"]
    groups = materialize(
        eligible_nodes.groupBy(*fingerprint_keys).agg(
            F.min("node").alias("b"), count("*").alias("size")
        )
    )

    # If two groups share two legs, one is the largest of neither, so candidate pairs can skip each group's largest.
    leg_sort_key = struct("aboard", *LEG_KEYS)
    group_seats = join_lookup(
        large_leg_seats.withColumnRenamed("node", "b"),
        groups.select("b"),
        ["b"],
        "left_semi",
    )
    largest_legs = materialize(
        group_seats.groupBy("b").agg(F.max(leg_sort_key).alias("largest"))
    )
    candidate_seats = (
        join_summary(group_seats, largest_legs, ["b"])
        .filter(leg_sort_key < col("largest"))
        .select("b", *LEG_KEYS, "dates")
    )
    pairs = (
        tiled_pairs(candidate_seats)
        .groupBy("a", "b")
        .agg(bit_or("dates").alias("dates"))
    )
    for src_col, dst_col in ("ab", "ba"):
        pairs = join_summary(
            pairs,
            largest_legs.selectExpr(
                f"b AS {src_col}", *(f"largest.{name}" for name in LEG_KEYS)
            ),
            [src_col],
        )
        pairs = join_summary(
            pairs,
            group_seats.selectExpr(f"b AS {dst_col}", *LEG_KEYS, "dates AS also"),
            [dst_col, *LEG_KEYS],
        )
        pairs = pairs.selectExpr("a", "b", "dates | coalesce(also, 0) AS dates")
    inter_group_edges = materialize(pairs.filter(_link_condition("dates")))

    neighbour_sizes = join_summary(
        _symmetrize_edges(inter_group_edges), groups.select("b", "size"), ["b"]
    ).selectExpr("a AS b", "size")
    degrees = (
        neighbour_sizes.unionByName(groups.select("b", "size"))
        .groupBy("b")
        .agg(expr("sum(size) - 1 AS partners"))
    )
    intra_group_edges = join_lookup(
        eligible_nodes, groups.join(degrees, "b"), fingerprint_keys
    ).selectExpr("node AS a", "b", "partners")
    return intra_group_edges.unionByName(
        inter_group_edges.selectExpr("a", "b", "0L AS partners")
    )


def tiled_pairs(seats: DataFrame, block_size: int = CREW_GROUPS_PER_BLOCK) -> DataFrame:
    """Return each crew group pair `a` < `b` once per leg, with its `dates`. Exact degrees require all pairs.

    A leg's groups are hashed into blocks, and the block pairs (tiles) are spread across tasks. The partition
    count is explicit because AQE would otherwise coalesce the partitions based on their small input size.
    """
    block_counts = seats.groupBy(*LEG_KEYS).agg(
        expr(f"ceil(count(*) / {block_size}) AS blocks")
    )
    tile_keys = [*LEG_KEYS, "dates", "low", "high"]
    return (
        join_summary(seats, block_counts, LEG_KEYS)
        .selectExpr(
            "*",
            "pmod(xxhash64(b), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .withColumns({"low": least("own", "other"), "high": greatest("own", "other")})
        .repartition(
            int(seats.sparkSession.conf.get("spark.sql.shuffle.partitions")), *tile_keys
        )
        .groupBy(*tile_keys)
        .agg(
            *(
                expr(f"collect_list(if(own = {side}, b, NULL)) AS {side}s")
                for side in ("low", "high")
            )
        )
        .selectExpr("*", "explode(lows) AS x")
        .selectExpr("dates", "low", "high", "x", "explode(highs) AS y")
        .filter("low < high OR x < y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b", "dates")
    )


def _link_condition(date_mask: str) -> str:
    return f"(bit_count({date_mask}) >= {MIN_SHARED_DATES})"


def _symmetrize_edges(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", "1L AS partners")
