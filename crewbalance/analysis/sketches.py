"""Approximate aggregates computed from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from crewbalance.catalog import query
from crewbalance.functions.crew import is_identified
from crewbalance.functions.times import reporting_spans
from crewbalance.plans.roster import load_entries
from crewbalance.plans.schedule import dated_lines
from crewbalance.sources.storage import resolve_output_dir
from crewbalance.sources.stored import StoredTable
from crewbalance.sources.tables import load_schedule

PERCENTILES = (5, 10, 50, 90, 95)

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000

# 2 ** 13 HyperLogLog registers: a few kilobytes, and a standard error near 1%.
SKETCH_BITS = 13


@query
def approx_hours_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate percentiles of monthly hours per aircraft type and position, by month, by year and overall."""
    estimates = percentile_approx(
        "hundredths", [percent / 100 for percent in PERCENTILES], RANK_ACCURACY
    )
    return (
        load_entries(spark, tables)
        .filter("is_primary")
        .withColumn("span", explode(reporting_spans("period")))
        .groupBy("ac", "pos", "span")
        .agg(
            count("*").alias("heads"),
            map_from_arrays(lit(list(PERCENTILES)), estimates).alias("estimates"),
        )
        .selectExpr("*", "explode(estimates) AS (percent, hundredths)")
        .selectExpr(
            "ac", "pos", "span", "percent", "heads", "hundredths / 100 AS estimate"
        )
    )


def monthly_crew_sketches(schedule: DataFrame) -> DataFrame:
    """Return the line count and an HLL sketch of crew IDs per aircraft type, departure airport and month."""
    return (
        dated_lines(schedule, ["ac", "dep"])
        .filter(is_identified())
        .dropna(subset=["ac", "dep"])
        .groupBy("ac", "dep", "period")
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("crew_id", SKETCH_BITS).alias("crew"),
        )
    )


def distinct_crew_by_span(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into monthly, yearly and all-time distinct counts without rereading the schedule."""
    return (
        sketches.withColumn("span", explode(reporting_spans("period")))
        .groupBy("ac", "dep", "span")
        .agg(
            F.sum("line_count").alias("line_count"), hll_union_agg("crew").alias("crew")
        )
        # Union each sketch with itself, because an unmerged sketch's estimate depends on insertion order.
        .selectExpr(
            "* EXCEPT (crew)", "hll_sketch_estimate(hll_union(crew, crew)) AS people"
        )
    )


@query
def approx_distinct_crew(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the monthly sketches and use them to estimate distinct crew per aircraft type and departure airport."""
    table = StoredTable(spark, f"{resolve_output_dir(spark, output)}/crew_sketches")
    table.overwrite(monthly_crew_sketches(load_schedule(spark, tables)))
    return distinct_crew_by_span(table.read())
