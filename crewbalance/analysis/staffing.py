"""Distribution of assignable crew, and transfers of crew or hours that would balance the workload.

Window partitions in this module contain one row per base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from crewbalance.catalog import query
from crewbalance.config import ABOVE, NONE
from crewbalance.operators.scans import (
    forward_fill,
    assign_range_blocks,
    with_running_sum,
)
from crewbalance.plans.cohorts import load_people
from crewbalance.plans.roster import HAS_CREW_MONTH, PLACEMENT_COLUMNS, load_entries
from crewbalance.sources.storage import materialize

CROSS_BASE_WINDOW = "PARTITION BY period, ac, pos"

# Queue offsets are in hundredths of an hour, so each crew member spans hundreds of offsets.
QUEUE_BLOCK_BITS = 22


@query
def assignable_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Count rostered crew per month, base, aircraft type and position, broken down by assignability.

    Each crew member is counted in the first matching category: assignable, in a position that is not
    evaluated, with a status, or idle. `base_share` is the base's share of the assignable crew for that month,
    aircraft type and position.
    """
    categories = ("assignable", "unknown_position", "with_status", "idle")
    category_sql = "CASE WHEN copies > 0 THEN if(crew_type IS NOT NULL, 0, 1) WHEN has_status THEN 2 ELSE 3 END"
    return (
        load_entries(spark, tables)
        .filter(HAS_CREW_MONTH)
        .fillna(NONE, list(PLACEMENT_COLUMNS))
        .groupBy("period", *PLACEMENT_COLUMNS, "crew_id")
        .agg(expr(f"min({category_sql}) AS class"))
        .groupBy("period", *PLACEMENT_COLUMNS)
        .agg(
            expr("count(*) AS rostered"),
            *(
                expr(f"count_if(class = {index}) AS {name}")
                for index, name in enumerate(categories)
            ),
        )
        .selectExpr(
            "*",
            "assignable / rostered AS assignable_share",
            f"try_divide(assignable, sum(assignable) OVER ({CROSS_BASE_WINDOW})) AS base_share",
        )
    )


@query
def excluded_crew_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the hours of instructors and structural crew that line crew would otherwise have to absorb.

    The reports show these hours as 0. `extra_per_head` spreads them over the cohort's assignable crew.
    """
    return (
        load_entries(spark, tables)
        .dropna(subset=PLACEMENT_COLUMNS)
        .withColumn("is_excluded", expr("is_first AND hundredths > 0 AND copies = 0"))
        .groupBy("period", *PLACEMENT_COLUMNS)
        .agg(
            expr("count_if(is_excluded) AS excluded_people"),
            expr("sum(if(is_excluded, hundredths, 0)) / 100 AS excluded_hours"),
            expr("count_if(is_primary) AS heads"),
            expr("sum(if(is_primary, hundredths, 0)) / 100 AS head_hours"),
        )
        .filter("excluded_people > 0")
        .selectExpr(
            "*",
            "excluded_hours / (excluded_hours + head_hours) AS excluded_share",
            "try_divide(excluded_hours, heads) AS extra_per_head",
        )
    )


@query
def base_staffing_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each base's staffing gap, apportioning headcount by hours with the largest remainder method.

    A positive `gap` means that the base is understaffed. Gaps sum to 0 within each month, aircraft type and
    position.
    """
    quota_numerator = (
        f"CAST(hundredths AS DECIMAL(38, 0)) * sum(heads) OVER ({CROSS_BASE_WINDOW})"
    )
    should_round_up = f"row_number() OVER ({CROSS_BASE_WINDOW} ORDER BY remainder DESC, base) <= sum(heads - whole) OVER ({CROSS_BASE_WINDOW})"
    return (
        load_entries(spark, tables)
        .filter("is_primary")
        .groupBy("period", "ac", "pos", "base")
        .agg(expr("count(*) AS heads"), expr("sum(hundredths) AS hundredths"))
        .selectExpr(
            "*",
            f"{quota_numerator} AS claim",
            f"sum(hundredths) OVER ({CROSS_BASE_WINDOW}) AS flown",
        )
        .selectExpr("*", "claim DIV flown AS whole", "claim % flown AS remainder")
        .selectExpr(
            "period",
            "ac",
            "pos",
            "base",
            "heads",
            "hundredths / 100 AS hours",
            "hundredths / 100 / heads AS hours_per_head",
            f"whole + if({should_round_up}, 1, 0) AS fair_heads",
        )
        .withColumn("gap", expr("fair_heads - heads"))
    )


def propose_transfers(people: DataFrame) -> DataFrame:
    """Match overworked with underutilized crew in each cohort, largest surplus and deficit first.

    A running sum on each side gives every crew member an interval as long as their surplus or deficit.
    Each overlap of a surplus interval with a deficit interval is one transfer. This avoids a pairwise join
    and produces no more transfers than there are crew members.
    """
    candidates = people.filter(f"label_fixed = '{ABOVE}' OR excess < 0").selectExpr(
        "period", "cohort", "crew_id", "excess > 0 AS gives", "abs(excess) AS amount"
    )
    partition_keys = ["cohort", "gives"]
    order = [desc("amount"), "crew_id"]
    candidates = assign_range_blocks(candidates, [*partition_keys, *order], "block")
    intervals = with_running_sum(
        candidates,
        col("amount"),
        "until",
        keys=partition_keys,
        blocks=["block"],
        order=order,
    )
    interval_starts = intervals.groupBy(
        "period", "cohort", expr("until - amount AS start")
    ).agg(
        expr("max(if(gives, struct(crew_id, until), NULL)) AS giver"),
        expr("max(if(gives, NULL, struct(crew_id, until))) AS taker"),
    )
    return (
        forward_fill(
            materialize(interval_starts),
            ["giver", "taker"],
            "cohort",
            "start",
            QUEUE_BLOCK_BITS,
        )
        .filter("giver.until > start AND taker.until > start")
        .selectExpr(
            "period",
            "cohort",
            "giver.crew_id AS giver_id",
            "taker.crew_id AS taker_id",
            "(least(giver.until, taker.until) - start) / 100 AS transfer_hours",
        )
    )


@query
def rebalancing_transfers(spark: SparkSession, tables: str) -> DataFrame:
    """Propose transfers of hours from overworked crew to their underutilized peers.

    Hours move from high outliers to anyone below the average, and no one is moved past the average.
    """
    return propose_transfers(load_people(spark, tables))
