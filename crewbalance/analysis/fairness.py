"""Workload fairness metrics and the drivers of differences in monthly hours between peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, greatest, lit, when

from crewbalance.catalog import query
from crewbalance.functions.exact import Moments
from crewbalance.functions.labels import is_outlier
from crewbalance.functions.times import night_minutes, weekend_minutes
from crewbalance.operators.histograms import build_histogram, value_at_rank
from crewbalance.operators.joins import join_summary
from crewbalance.plans.cohorts import load_people
from crewbalance.plans.legs import build_crew_legs, is_timed_assignment
from crewbalance.plans.roster import CREW_MONTH_KEYS
from crewbalance.plans.schedule import compute_flown_hours
from crewbalance.sources.tables import load_schedule

QUARTILES = {"q1": 1, "median_hours": 2, "q3": 3}
PROFILE_COLUMNS = (
    "legs",
    "flying_days",
    "block_minutes",
    "night_minutes",
    "weekend_minutes",
)


def measure_fairness(people: DataFrame) -> DataFrame:
    """Compute the exact quartiles, range, Gini coefficient and top-decile share of each cohort's hours.

    The Gini sum of pairwise differences is derived from ranks: a value is added once for each smaller
    member and subtracted once for each larger one.
    """
    quartile_exprs = []
    for name, quartile in QUARTILES.items():
        scaled_rank = f"{quartile} * (size - 1)"
        lower, upper = (
            value_at_rank("hundredths", f"{scaled_rank} DIV 4 + {offset}")
            for offset in (0, 1)
        )
        quartile_exprs.append(
            (
                (lower * 4 + (upper - lower) * expr(f"max({scaled_rank}) % 4")) / 400
            ).alias(name)
        )
    pairwise_diff_sum = (
        "sum(CAST(hundredths AS DECIMAL(38, 0)) * ties * (2 * before + ties - size))"
    )
    top_decile_count = (
        "greatest(0, least(ties, before + ties - (size - (size + 9) DIV 10)))"
    )
    total = "sum(hundredths * ties)"
    return (
        build_histogram(people, ["cohort", "period"], "hundredths")
        .groupBy("cohort", "period")
        .agg(
            expr("sum(ties) AS heads"),
            *quartile_exprs,
            expr("(max(hundredths) - min(hundredths)) / 100 AS range_hours"),
            expr(
                f"double({pairwise_diff_sum}) / (double(sum(ties)) * {total}) AS gini"
            ),
            expr(f"sum(hundredths * {top_decile_count}) / {total} AS top_tenth_share"),
        )
    )


@query
def cohort_fairness(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how evenly hours are distributed within each cohort.

    `gini` is 0 for equal hours and approaches 1 when one person flies all of them.
    """
    return measure_fairness(load_people(spark, tables))


@query
def crew_type_spread(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose the total variance of cockpit and cabin hours into within- and between-cohort components.

    Rostering can reduce within-cohort variance. A high `between_share` calls for moving people instead.
    """
    moments = Moments.of_columns()
    sum_squared_deviations = moments.scatter().cast("double") / moments.count / 100**2
    cohort_moments = (
        load_people(spark, tables)
        .groupBy("period", "crew_type", "cohort")
        .agg(*Moments.aggregates("hundredths"))
    )
    return (
        cohort_moments.groupBy("period", "crew_type")
        .agg(
            *(F.sum(name).alias(name) for name in ("members", "total", "squares")),
            expr("count(*) AS cohorts"),
            F.sum(sum_squared_deviations).alias("within_squares"),
        )
        .select(
            "period",
            "crew_type",
            moments.count.alias("heads"),
            "cohorts",
            moments.mean(100).alias("mean_hours"),
            moments.sd(100).alias("true_sd"),
            "within_squares",
            greatest(sum_squared_deviations - col("within_squares"), lit(0.0)).alias(
                "between_squares"
            ),
        )
        .withColumn(
            "between_share",
            expr("try_divide(between_squares, within_squares + between_squares)"),
        )
    )


@query
def outlier_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """Decompose each outlier's deviation from the cohort mean into leg count and leg length effects.

    `count_effect` and `length_effect` are in hours and sum to that deviation.
    """
    flown_hours = compute_flown_hours(load_schedule(spark, tables)).withColumn(
        "legs", lit(1)
    )
    people = load_people(spark, tables, flown=flown_hours).withColumn(
        "leg_hours", expr("hours / legs")
    )
    cohort_means = people.groupBy("cohort").agg(
        expr("sum(legs) / count(*) AS peer_legs"),
        expr("sum(hundredths) / 100 / sum(legs) AS peer_leg_hours"),
    )
    return join_summary(
        people.filter(is_outlier()), cohort_means, ["cohort"]
    ).selectExpr(
        *CREW_MONTH_KEYS,
        "cohort",
        "label_fixed",
        "hours",
        "legs",
        "leg_hours",
        "peer_legs",
        "peer_leg_hours",
        "(legs - peer_legs) * peer_leg_hours AS count_effect",
        "legs * (leg_hours - peer_leg_hours) AS length_effect",
    )


def build_workload_profiles(schedule: DataFrame) -> DataFrame:
    """Aggregate `thousandths` per crew month, plus `PROFILE_COLUMNS` over assignments with known times."""
    is_timed = is_timed_assignment()
    leg_metrics = {
        "legs": lit(1),
        "block_minutes": col("block_minutes"),
        "night_minutes": night_minutes("departs", "arrives"),
        "weekend_minutes": weekend_minutes("departs", "arrives"),
    }
    day_bit = when(is_timed, expr("shiftleft(1L, day(flight_date))")).otherwise(0)
    return (
        build_crew_legs(schedule)
        .groupBy(*CREW_MONTH_KEYS)
        .agg(
            F.sum("thousandths").alias("thousandths"),
            bit_count(bit_or(day_bit)).alias("flying_days"),
            *(
                F.sum(when(is_timed, value).otherwise(0)).alias(name)
                for name, value in leg_metrics.items()
            ),
        )
    )


def load_profiled_people(spark: SparkSession, tables: str) -> DataFrame:
    """Load the primary headcount rows with their monthly `PROFILE_COLUMNS`."""
    return load_people(
        spark, tables, flown=build_workload_profiles(load_schedule(spark, tables))
    )


@query
def workload_profiles(spark: SparkSession, tables: str) -> DataFrame:
    """Return each person's legs, flying days, and night and weekend minutes, with their cohort's night share.

    Equal total hours can mask differences in workload. Night is defined as 22:00 to 06:00.
    """
    people = load_profiled_people(spark, tables)
    cohort_night_shares = people.groupBy("cohort").agg(
        expr("try_divide(sum(night_minutes), sum(block_minutes)) AS cohort_night_share")
    )
    return join_summary(people, cohort_night_shares, ["cohort"]).selectExpr(
        *CREW_MONTH_KEYS,
        "cohort",
        "hours",
        *PROFILE_COLUMNS,
        "try_divide(night_minutes, block_minutes) AS night_share",
        "cohort_night_share",
    )
