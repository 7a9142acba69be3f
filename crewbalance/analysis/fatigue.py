"""Fatigue indicators that monthly totals miss: rolling peaks, long duties and short rests.

A shared crew id can account for a large fraction of all schedule lines. To limit skew, each job
pre-aggregates to a few rows per id and day, so window partition size is bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from crewbalance.catalog import query
from crewbalance.functions.crew import is_identified
from crewbalance.functions.exact import monthly_hundredths
from crewbalance.functions.times import as_timestamp, month_index
from crewbalance.plans.legs import build_crew_legs, is_timed_assignment
from crewbalance.plans.roster import CREW_MONTH_KEYS
from crewbalance.plans.schedule import dated_lines, compute_flown_hours, monthly_totals
from crewbalance.sources.tables import load_schedule

MIN_REST_MINUTES = 480


def flying_days(schedule: DataFrame) -> DataFrame:
    """Sum `thousandths` per identified crew member and flight date."""
    lines = dated_lines(schedule).filter(is_identified())
    return lines.groupBy(*CREW_MONTH_KEYS, "flight_date").agg(
        F.sum("thousandths").alias("thousandths")
    )


@query
def rolling_hours_peaks(spark: SparkSession, tables: str) -> DataFrame:
    """Return each crew month's peak hours over rolling 7-day and 28-day windows ending on its flying days.

    Windows can extend into earlier months. `days_over_100` counts days with over 100 hours in 28 days.
    """
    day_window = Window.partitionBy("crew_id").orderBy("day")
    return (
        flying_days(load_schedule(spark, tables))
        .withColumn("day", unix_date("flight_date"))
        .withColumns(
            {
                f"last_{days}": F.sum("thousandths").over(
                    day_window.rangeBetween(1 - days, 0)
                )
                for days in (7, 28)
            }
        )
        .groupBy(*CREW_MONTH_KEYS)
        .agg(
            expr("count(*) AS flying_days"),
            expr("max(last_7) / 1000 AS peak_7"),
            expr("max(last_28) / 1000 AS peak_28"),
            expr(
                "max_by(flight_date, last_28 * 31 - dayofmonth(flight_date)) AS peak_28_date"
            ),
            expr("count_if(last_28 > 100 * 1000) AS days_over_100"),
        )
    )


@query
def unbroken_flying_days(
    spark: SparkSession, tables: str, min_days: int = 7
) -> DataFrame:
    """Find each crew member's streaks of at least `min_days` consecutive flying days."""
    streak_id = "unix_date(flight_date) - row_number() OVER (PARTITION BY crew_id ORDER BY flight_date)"
    return (
        flying_days(load_schedule(spark, tables))
        .withColumn("stretch", expr(streak_id))
        .groupBy("crew_id", "stretch")
        .agg(
            expr("min(flight_date) AS first_date"),
            expr("max(flight_date) AS last_date"),
            expr("count(*) AS days"),
            expr("sum(thousandths) / 1000 AS hours"),
        )
        .filter(col("days") >= min_days)
        .drop("stretch")
    )


@query
def yearly_hours_headroom(
    spark: SparkSession, tables: str, limit_hours: int = 1000
) -> DataFrame:
    """Return rolling 12-month hours per crew month and the next month's headroom under the yearly limit."""
    month_window = Window.partitionBy("crew_id").orderBy("month")
    total_12m, total_11m = (
        F.sum("hundredths").over(month_window.rangeBetween(1 - months, 0))
        for months in (12, 11)
    )
    return (
        monthly_totals(
            compute_flown_hours(load_schedule(spark, tables)).filter(is_identified())
        )
        .withColumns(
            {
                "hundredths": monthly_hundredths("thousandths"),
                "month": month_index("period"),
            }
        )
        .select(
            *CREW_MONTH_KEYS,
            expr("hundredths / 100 AS hours"),
            (total_12m / 100).alias("twelve_month_hours"),
            (total_12m > limit_hours * 100).alias("over_limit"),
            ((limit_hours * 100 - total_11m) / 100).alias("next_month_headroom"),
        )
    )


def build_duties(assignments: DataFrame, min_rest: int = MIN_REST_MINUTES) -> DataFrame:
    """Sessionize timed assignments into duties, starting a new one after a gap of at least `min_rest` minutes.

    Returns `crew_id`, the `starts` and `ends` instants, `legs`, `block_minutes`, and `shares`, which attributes
    those minutes to months. Legs that depart in the same slot of `min_rest` minutes cannot have a rest
    between them, so they are pre-aggregated. A `slot` column from `build_crew_legs` is reused if present.
    """
    duty_aggs = [
        expr("min(starts) AS starts"),
        expr("max(ends) AS ends"),
        expr("sum(legs) AS legs"),
        expr("sum(block_minutes) AS block_minutes"),
    ]
    window_prefix = (
        "PARTITION BY crew_id ORDER BY starts ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    slot_expr = (
        "slot"
        if "slot" in assignments.columns
        else f"floor(departs / {min_rest}) AS slot"
    )
    return (
        assignments.selectExpr(
            *CREW_MONTH_KEYS,
            slot_expr,
            "departs AS starts",
            "arrives AS ends",
            "1 AS legs",
            "block_minutes",
        )
        .groupBy(*CREW_MONTH_KEYS, "slot")
        .agg(*duty_aggs)
        .withColumn(
            "rested",
            expr(
                f"starts - max(ends) OVER ({window_prefix} 1 PRECEDING) >= {min_rest}"
            ),
        )
        .withColumn(
            "duty", expr(f"count_if(rested) OVER ({window_prefix} CURRENT ROW)")
        )
        .groupBy("crew_id", "duty")
        .agg(*duty_aggs, expr("collect_list(struct(period, block_minutes)) AS shares"))
        .drop("duty")
    )


@query
def duty_periods(spark: SparkSession, tables: str) -> DataFrame:
    """Return each person's duty periods with leg count, block time and preceding rest.

    Duties are separated by at least eight hours without a leg.
    """
    return build_duties(
        build_crew_legs(load_schedule(spark, tables)).filter(is_timed_assignment())
    ).select(
        "crew_id",
        as_timestamp("starts").alias("duty_start"),
        as_timestamp("ends").alias("duty_end"),
        "legs",
        "block_minutes",
        expr(
            "starts - lag(ends) OVER (PARTITION BY crew_id ORDER BY starts) AS rest_minutes"
        ),
    )
