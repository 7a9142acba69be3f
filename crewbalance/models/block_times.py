"""Estimate a leg's block time from its schedule and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, median

from crewbalance.catalog import query
from crewbalance.functions.times import clock_difference
from crewbalance.models.fitting import is_held_out
from crewbalance.operators.joins import join_summary
from crewbalance.plans.legs import build_leg_headers
from crewbalance.sources.storage import materialize
from crewbalance.sources.tables import load_schedule

ROUTE_KEYS = ("dep", "arr")


def estimate_block_times(schedule: DataFrame) -> DataFrame:
    """Estimate block time as scheduled time plus the route's median overrun before the latest month.

    Medians are robust to mistyped block times, and Spark computes them from counts of the few distinct
    minute values. The network-wide median acts as a prior with the weight of one leg, which smooths
    sparse routes and is the fallback for unseen ones.
    """
    legs = materialize(
        build_leg_headers(schedule, ROUTE_KEYS)
        .select(
            "export_id",
            col("leg_line").alias("line_no"),
            "period",
            *ROUTE_KEYS,
            clock_difference(col("own_sta"), col("own_std")).alias("scheduled_minutes"),
            expr("if(block_own, block_minutes, NULL) AS actual_minutes"),
        )
        .dropna(subset=["period", "scheduled_minutes"])
    )
    needs_estimate = is_held_out(legs, months=1) | isnull("actual_minutes")
    train_df = legs.filter(~needs_estimate).withColumn(
        "overrun", expr("actual_minutes - scheduled_minutes")
    )
    network_median = train_df.agg(median("overrun")).first()[0] or 0
    route_stats = train_df.groupBy(*ROUTE_KEYS).agg(
        median("overrun").alias("overrun"), count("*").alias("flown")
    )
    smoothed_overrun = f"coalesce((overrun * flown + {network_median}) / (flown + 1), {network_median})"
    return join_summary(
        legs.filter(needs_estimate), route_stats, ROUTE_KEYS
    ).selectExpr(
        "export_id",
        "line_no",
        "scheduled_minutes",
        "actual_minutes",
        f"greatest(scheduled_minutes + {smoothed_overrun}, 0D) AS estimate",
    )


@query
def block_time_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate block times for legs with no recorded value, and for the latest month as a holdout set."""
    return estimate_block_times(load_schedule(spark, tables))
