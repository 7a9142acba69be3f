"""Trends over time for crew members and peer groups.

Window partitions in this module contain one row per month for a crew member or peer group, so their size
is bounded by the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    expr,
    lag,
    last,
    lit,
    when,
    year,
)

from crewbalance.catalog import query
from crewbalance.config import FIXED_HOURS, NONE
from crewbalance.functions.exact import monthly_hundredths, to_hundredths
from crewbalance.functions.labels import classify, is_outlier
from crewbalance.functions.times import month_index
from crewbalance.operators.histograms import build_histogram
from crewbalance.operators.joins import join_summary, join_lookup
from crewbalance.plans.cohorts import sum_headcount, load_headcount_entries, load_people
from crewbalance.plans.roster import (
    CREW_MONTH_KEYS,
    PLACEMENT_COLUMNS,
    clean_roster,
    clean_status,
    get_latest_per_crew_month,
)
from crewbalance.plans.schedule import dated_lines
from crewbalance.sources.storage import materialize
from crewbalance.sources.tables import load_schedule, read_table

# A change in any of these attributes starts a new spell. If several change, the first listed is the reason.
SPELL_ATTRIBUTES = ("pos", "ac", "base", "excluded")


@query
def crew_history(spark: SparkSession, tables: str) -> DataFrame:
    """Collapse the monthly roster and status snapshots into an SCD Type 2 history of spells.

    A spell is a run of consecutive months with the same base, aircraft type, position and exclusion status.
    `reason` says why it began: it is the `first`, a `return` after absent months, or the named attribute
    changed.
    """
    roster, status = (
        read_table(spark, tables, name) for name in ("crew_roster", "crew_status")
    )
    exclusion_flags = (
        clean_status(status)
        .groupBy(*CREW_MONTH_KEYS)
        .agg(expr(f"any(status != '{NONE}') AS excluded"))
    )
    crew_months = (
        get_latest_per_crew_month(
            clean_roster(roster), PLACEMENT_COLUMNS, ["roster_line"]
        )
        .join(exclusion_flags, list(CREW_MONTH_KEYS), "left")
        .fillna(False, "excluded")
    )
    crew_window = Window.partitionBy("crew_id").orderBy("period")
    prev_period = lag("period").over(crew_window)
    reason = when(prev_period.isNull(), "first").when(
        add_months(prev_period, 1) != col("period"), "return"
    )
    for attribute in SPELL_ATTRIBUTES:
        reason = reason.when(
            ~equal_null(lag(attribute).over(crew_window), attribute), attribute
        )
    return (
        crew_months.withColumn("reason", reason)
        .withColumns(
            {
                "spell": count("reason").over(crew_window),
                "reason": last("reason", True).over(crew_window),
            }
        )
        .groupBy("crew_id", "spell", *SPELL_ATTRIBUTES, "reason")
        .agg(*_period_range_aggs())
        .select(
            "crew_id",
            "first_period",
            "last_period",
            "months",
            *PLACEMENT_COLUMNS,
            "excluded",
            "reason",
        )
    )


@query
def outlier_streaks(spark: SparkSession, tables: str, min_months: int = 3) -> DataFrame:
    """Find crew who are outliers in the same direction for at least `min_months` consecutive months.

    `excess_hours` is the total deviation over the streak. A streak is `ongoing` if it includes the latest month.
    """
    people = load_people(spark, tables)
    # Gaps and islands: month index minus row number is constant across consecutive months with the same label.
    streak_id = month_index("period") - expr(
        "row_number() OVER (PARTITION BY crew_id, label_fixed ORDER BY period)"
    )
    return (
        people.filter(is_outlier())
        .withColumn("streak", streak_id)
        .groupBy("crew_id", "label_fixed", "streak")
        .agg(*_period_range_aggs(), expr("sum(excess) / 100 AS excess_hours"))
        .filter(col("months") >= min_months)
        .select(
            "crew_id",
            "first_period",
            "last_period",
            "label_fixed",
            "months",
            "excess_hours",
        )
        .withColumn("ongoing", col("last_period") == _latest_period(people))
    )


@query
def label_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Count month-to-month transitions between the above, within and below labels.

    If planners correct imbalances, few crew remain outliers. `to_label` is `0` for crew who are not evaluated
    in the next month.
    """
    people = load_people(spark, tables)
    next_row_sql = "lead(struct(period, label_fixed, hundredths)) OVER (PARTITION BY crew_id ORDER BY period)"
    return (
        people.withColumn("next", expr(next_row_sql))
        .withColumn("next", expr("if(next.period = add_months(period, 1), next, NULL)"))
        .filter(col("period") < _latest_period(people))
        .withColumns(
            {
                "from_label": col("label_fixed"),
                "to_label": coalesce("next.label_fixed", lit(NONE)),
            }
        )
        .groupBy("period", "crew_type", "from_label", "to_label")
        .agg(
            expr("count(*) AS heads"),
            expr("sum(next.hundredths - hundredths) AS change"),
        )
        .selectExpr(
            "* EXCEPT (change)",
            "heads / sum(heads) OVER (PARTITION BY period, crew_type, from_label) AS share",
            "change / (100 * heads) AS mean_change",
        )
    )


@query
def cohort_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each peer group's outlier share with its prior-month, year-ago and rolling three-month shares.

    Window frames use calendar months, so a month with no headcount is never replaced by an earlier one.
    """
    month_window = Window.partitionBy(*PLACEMENT_COLUMNS).orderBy("month")

    def compute_outlier_share(start_offset: int, end_offset: int) -> Column:
        frame = month_window.rangeBetween(start_offset, end_offset)
        return F.sum("outliers").over(frame) / F.sum("heads").over(frame)

    return (
        load_headcount_entries(spark, tables)
        .filter("cohort IS NOT NULL")
        .groupBy(*PLACEMENT_COLUMNS, "period")
        .agg(
            sum_headcount().alias("heads"),
            sum_headcount(is_outlier()).alias("outliers"),
            expr("sum(hundredths * copies) / (100 * sum(copies)) AS mean_hours"),
        )
        .withColumn("month", month_index("period"))
        .withColumns(
            {
                "share": expr("outliers / heads"),
                "previous_share": compute_outlier_share(-1, -1),
                "year_ago_share": compute_outlier_share(-12, -12),
                "three_month_share": compute_outlier_share(-2, 0),
            }
        )
        .drop("month")
    )


@query
def year_to_date_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each crew member's year-to-date surplus or deficit; rank 1 has the cohort's lowest balance.

    `ytd_excess` is the running sum of deviations from each month's cohort average, and resets in January.
    """
    ytd_window = (
        Window.partitionBy("crew_id", "year")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ytd_totals = materialize(
        load_people(spark, tables)
        .withColumn("year", year("period"))
        .select(
            *CREW_MONTH_KEYS,
            "cohort",
            "hours",
            count("*").over(ytd_window).alias("ytd_months"),
            (F.sum("hundredths").over(ytd_window) / 100).alias("ytd_hours"),
            (F.sum("excess").over(ytd_window) / 100).alias("ytd_excess"),
            count_if(is_outlier()).over(ytd_window).alias("ytd_outlier_months"),
        )
    )
    join_keys = ("cohort", "ytd_excess")
    ranks = build_histogram(ytd_totals, ["cohort"], "ytd_excess").selectExpr(
        *join_keys, "before + 1 AS cohort_rank"
    )
    return join_lookup(ytd_totals, ranks, join_keys)


@query
def midmonth_warnings(
    spark: SparkSession, tables: str, last_day: int = 15
) -> DataFrame:
    """Project each crew member's monthly deviation from hours up to `last_day`, and compare with the actual label.

    This shows how reliable a mid-month warning would be, while there is still time to rebalance.
    """
    flown = dated_lines(load_schedule(spark, tables)).selectExpr(
        *CREW_MONTH_KEYS,
        "thousandths",
        f"if(day(flight_date) <= {last_day}, thousandths, 0) AS early",
    )
    people = load_people(spark, tables, flown=flown).withColumn(
        "early", monthly_hundredths("early")
    )
    cohort_means = people.groupBy("cohort").agg(
        to_hundredths(expr("sum(early) / (100 * count(*))")).alias("early_mean")
    )
    scaled_gap = expr("(early - early_mean) * day(last_day(period))")
    scale = 100 * last_day
    return (
        join_summary(people, cohort_means, ["cohort"])
        .selectExpr(*CREW_MONTH_KEYS, "cohort", "label_fixed", "early", "early_mean")
        .withColumns(
            {
                "half_hours": expr("early / 100"),
                "half_average": expr("early_mean / 100"),
                "projected_gap": scaled_gap / scale,
                "warning": classify(scaled_gap, FIXED_HOURS * scale),
            }
        )
        .selectExpr(
            "* EXCEPT (early, early_mean)", "warning = label_fixed AS came_true"
        )
    )


def _period_range_aggs() -> list[Column]:
    return [
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        count("*").alias("months"),
    ]


def _latest_period(people: DataFrame) -> Column:
    return people.select(F.max("period")).scalar()
