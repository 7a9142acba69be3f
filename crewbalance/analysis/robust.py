"""Robust outlier tests that stop an extreme value from masking itself by inflating its cohort's statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, when

from crewbalance.catalog import query
from crewbalance.config import NONE, WITHIN
from crewbalance.functions.exact import Moments
from crewbalance.functions.labels import is_outlier, verdict
from crewbalance.kernels import clip_cohort
from crewbalance.operators.histograms import (
    build_histogram,
    value_at_rank,
    with_cumulative_counts,
)
from crewbalance.operators.joins import join_summary
from crewbalance.plans.cohorts import load_people
from crewbalance.plans.roster import CREW_MONTH_KEYS

PERSON_COLUMNS = (*CREW_MONTH_KEYS, "cohort", "hours")

# Scale factor and standard threshold of the modified z-score (Iglewicz and Hoaglin, 1993), in ten-thousandths.
MAD_FACTOR = 6745
MAD_LIMIT = 35000


def leave_one_out(people: DataFrame, sigmas: int = 3) -> DataFrame:
    """Label each person using leave-one-out statistics, by subtracting their value from the cohort's moments."""
    value = col("hundredths")
    peer_moments = Moments.of_columns().without(value)
    label = verdict(
        peer_moments.is_beyond(value, sigmas),
        value * peer_moments.count - peer_moments.total,
    )
    return (
        join_summary(
            people,
            people.groupBy("cohort").agg(*Moments.aggregates("hundredths")),
            ["cohort"],
        )
        .withColumn("label", when(peer_moments.count < 2, NONE).otherwise(label))
        .select(
            *PERSON_COLUMNS,
            peer_moments.count.alias("peers"),
            peer_moments.mean(100).alias("peer_mean"),
            peer_moments.sd(100).alias("peer_sd"),
            "label",
            (is_outlier("label") & (col("label_sd3") == WITHIN)).alias("newly_flagged"),
        )
    )


def modified_z_scores(people: DataFrame) -> DataFrame:
    """Compute modified z-scores from each cohort's exact median and median absolute deviation (MAD).

    A median is the mean of the two middle values, so twice the median and four times the MAD are
    integers in hundredths, and the label is computed without rounding.
    """
    median_ranks = ("(size - 1) DIV 2", "size DIV 2")
    lower, upper = (
        value_at_rank("hundredths", rank).over(Window.partitionBy("cohort"))
        for rank in median_ranks
    )
    deviations = (
        build_histogram(people, ["cohort"], "hundredths")
        .withColumn("median_2", lower + upper)
        .withColumn("deviation_2", expr("abs(2 * hundredths - median_2)"))
    )
    lower, upper = (value_at_rank("deviation_2", rank) for rank in median_ranks)
    grouped_deviations = with_cumulative_counts(
        deviations, ["cohort"], "deviation_2"
    ).groupBy("cohort", "median_2")
    deviation = expr(f"2 * (2 * hundredths - median_2) * {MAD_FACTOR}")
    mad = col("mad_4")
    return join_summary(
        people, grouped_deviations.agg((lower + upper).alias("mad_4")), ["cohort"]
    ).select(
        *PERSON_COLUMNS,
        "label_fixed",
        expr("median_2 / 200 AS median_hours"),
        expr("mad_4 / 400 AS mad"),
        try_divide(deviation, mad * 10000).alias("score"),
        when(mad == 0, NONE)
        .otherwise(verdict(F.abs(deviation) > mad * MAD_LIMIT, deviation))
        .alias("label"),
    )


def sigma_clip(people: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Iteratively remove outliers and recompute each cohort's rounded statistics until convergence.

    Rows with equal hours are clipped together, so all passes run in one task over the cohort's value counts.
    The task returns the range of hours retained after each pass, which determines when each member is removed.
    """
    output_schema = "cohort string, ranges array<array<bigint>>, final_heads bigint, final_average double, final_sd double"
    value_counts = people.groupBy("cohort", "hundredths").agg(expr("count(*) AS ties"))
    clipped_stats = value_counts.groupBy("cohort").applyInArrow(
        lambda cohort: clip_cohort(cohort, sigmas), output_schema
    )
    removal_pass = "array_position(transform(ranges, kept -> hundredths < kept[0] OR hundredths > kept[1]), true)"
    return join_summary(people, clipped_stats, ["cohort"]).selectExpr(
        *PERSON_COLUMNS,
        f"CAST(nullif({removal_pass}, 0) AS INT) AS removed_in",
        "final_heads",
        "final_average",
        "final_sd",
    )


@query
def leave_one_out_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Apply a leave-one-out three-sigma test, so that an extreme value cannot mask itself in a small cohort.

    The label is `0` with fewer than two peers. `newly_flagged` marks outliers that the reports' three-sigma
    rule misses.
    """
    return leave_one_out(load_people(spark, tables))


@query
def robust_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Detect outliers with the modified z-score, which is robust to extreme values.

    `score` is 0.6745 times the deviation from the cohort median, divided by the median absolute deviation
    `mad`. An absolute score above 3.5 marks an outlier; the score is null when `mad` is 0.
    """
    return modified_z_scores(load_people(spark, tables))


@query
def clipped_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Apply iterative three-sigma clipping to detect outliers masked by larger ones.

    `removed_in` is the pass that removed the person, or null. The `final` columns describe the retained members.
    """
    return sigma_clip(load_people(spark, tables))
