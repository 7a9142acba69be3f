"""Cohort statistics and outlier labels.

A *cohort* is the eligible crew for one base, aircraft type, position and month. A *headcount entry*
is an eligible roster row whose position maps to a crew type. When the roster has duplicates for a
crew month, one entry is *primary*: per-person analyses use only those, while reports count every entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from crewbalance.catalog import query
from crewbalance.config import STANDARD_RULES, Rules
from crewbalance.functions.exact import Moments, to_hundredths
from crewbalance.functions.labels import classify
from crewbalance.operators.joins import join_summary
from crewbalance.operators.repeat import repeat_rows
from crewbalance.plans.roster import CREW_MONTH_KEYS, PLACEMENT_COLUMNS, load_entries
from crewbalance.sources.storage import materialize


def summarize_cohorts(entries: DataFrame) -> DataFrame:
    """Compute each cohort's `total`, `least`, `greatest`, and rounded `mean` and `spread`, in hundredths of an hour."""
    moments = Moments.of_columns()
    return (
        entries.filter("cohort IS NOT NULL")
        .groupBy("cohort", "period")
        .agg(
            *Moments.aggregates("hundredths", weight="copies"),
            expr("min(hundredths) AS least"),
            expr("max(hundredths) AS greatest"),
        )
        .withColumns(
            {
                "mean": to_hundredths(moments.mean(100)),
                "spread": coalesce(to_hundredths(moments.sd(100)), lit(0)),
            }
        )
    )


def with_cohort_statistics(entries: DataFrame) -> DataFrame:
    """Add `hours`, the cohort's `average` and `sd` (0 without a cohort), and `excess` in hundredths of an hour.

    Statistics are aggregated and joined back to avoid skew: a window would put a hub's entire cohort in one task.
    """
    entries = materialize(entries)
    stats_df = summarize_cohorts(entries).select("cohort", "mean", "spread")
    return join_summary(entries, stats_df, ["cohort"]).selectExpr(
        "* EXCEPT (mean, spread)",
        "hundredths / 100 AS hours",
        "coalesce(mean, 0) / 100 AS average",
        "coalesce(spread, 0) / 100 AS sd",
        "hundredths - coalesce(mean, 0) AS excess",
    )


def apply_rules(df: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Add one label column per rule. Rules compare the reported two-decimal values as doubles."""
    deviation = expr("hours - average")
    sd = col("sd")
    return df.withColumns(
        {
            rule.label_column: classify(
                deviation, sd * rule.amount if rule.in_sigmas else rule.amount
            )
            for rule in rules
        }
    )


def label_headcount_entries(
    entries: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Select and label the headcount entries. Each represents `copies` identical rows.

    Crew in other positions contribute to their own cohort's statistics but are not labelled.
    """
    enriched_df = with_cohort_statistics(
        entries.filter("copies > 0").drop("flew", "has_status", "is_first")
    )
    return apply_rules(enriched_df.filter("crew_type IS NOT NULL"), rules)


def judge_people(entries: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the primary headcount entries: one labelled row per assignable person and month."""
    return (
        label_headcount_entries(entries, rules)
        .filter("is_primary")
        .drop("is_primary", "copies")
    )


def load_headcount_entries(spark: SparkSession, tables: str) -> DataFrame:
    return label_headcount_entries(load_entries(spark, tables))


def load_people(
    spark: SparkSession,
    tables: str,
    *extra_columns: str,
    flown: DataFrame | None = None,
) -> DataFrame:
    return judge_people(load_entries(spark, tables, *extra_columns, flown=flown))


def sum_headcount(condition: Column | None = None) -> Column:
    """Return an aggregate expression for the headcount, including duplicates, optionally filtered by `condition`."""
    return F.sum(
        "copies" if condition is None else when(condition, col("copies")).otherwise(0)
    )


def with_zscore(df: DataFrame) -> DataFrame:
    return df.withColumn("zscore", expr("try_divide(hours - average, sd)"))


@query
def cohort_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Return each cohort's size and the mean and sample standard deviation of its monthly hours.

    Duplicate roster rows are all counted. `average` and `sd` are rounded to two decimals, matching the values
    used for labelling.
    """
    return summarize_cohorts(load_entries(spark, tables)).selectExpr(
        "cohort",
        "period",
        "members",
        "total / 100 AS total_hours",
        "least / 100 AS min_hours",
        "greatest / 100 AS max_hours",
        "mean / 100 AS average",
        "spread / 100 AS sd",
    )


@query
def outlier_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Return every headcount entry with its z-score and its label under each of the four rules.

    `label_fixed` uses 10 hours, and `label_sd1` to `label_sd3` use 1.28, 2 and 3 standard deviations.
    Filter on `is_primary` for one row per person and month.
    """
    return repeat_rows(
        with_zscore(load_headcount_entries(spark, tables)), "copies", "copy"
    ).selectExpr(
        "roster_line",
        *CREW_MONTH_KEYS,
        *PLACEMENT_COLUMNS,
        "cohort",
        "hours",
        "crew_type",
        "average",
        "sd",
        "zscore",
        *(rule.label_column for rule in STANDARD_RULES),
        "is_primary AND copy = 1 AS is_primary",
    )
