"""Audit the impact of late and resent flights, duplicate lines and forward-filled block times on hours and labels."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, trunc

from crewbalance.catalog import query
from crewbalance.config import NONE, REPORTING_DAYS, WITHIN
from crewbalance.functions.exact import monthly_hundredths
from crewbalance.functions.labels import is_outlier
from crewbalance.operators.joins import join_summary
from crewbalance.operators.scans import with_block_id
from crewbalance.operators.tasks import weighted_row_count
from crewbalance.plans.cohorts import judge_people
from crewbalance.plans.legs import FLIGHT_KEYS, leg_lines
from crewbalance.plans.roster import CREW_MONTH_KEYS, load_entries
from crewbalance.plans.schedule import dated_lines
from crewbalance.session import JobPool
from crewbalance.sources.storage import materialize
from crewbalance.sources.tables import load_schedule

VERSION_KEY = (*FLIGHT_KEYS, "export_id")
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# A `flight_lines` task buffers each line twice (before and after the fill), and fewer blocks per task means more skew.
# Scaling the task count by this factor keeps the largest task within the memory needed by a plain forward fill.
LINE_WEIGHT = 4


def flight_lines(schedule: DataFrame, clean_fn: Callable[..., DataFrame]) -> DataFrame:
    """Return the dated lines from `clean_fn` with flight keys and `_block`, in partitions sized for `mark_parts`."""
    return clean_fn(
        with_block_id(schedule, "line_no"),
        ["flt", "dep"],
        size=weighted_row_count(schedule, LINE_WEIGHT),
    )


def mark_parts(lines: DataFrame) -> DataFrame:
    """Flag duplicates in each *part* (the `flight_lines` of one version within one block) without a shuffle.

    `is_last` flags each crew id's last line and `leads_part` flags one line per part.
    `received_at` is set to the part's latest value.
    """
    part_window = "PARTITION BY flt, dep, flight_date, export_id, _block ORDER BY crew_id, line_no DESC"
    match_condition = f"flt IS NOT NULL AND dep IS NOT NULL OR line_no = lag(line_no) OVER ({part_window})"
    return lines.selectExpr(
        "* EXCEPT (_block, received_at)",
        f"max(received_at) OVER ({part_window} {UNBOUNDED_FRAME}) AS received_at",
        f"row_number() OVER ({part_window}) = 1 AS leads_part",
        f"(crew_id = lag(crew_id) OVER ({part_window}) AND ({match_condition})) IS NOT TRUE AS is_last",
    )


def superseded_versions(parts: DataFrame) -> DataFrame:
    """Return the flight versions that need deduplication across blocks, given one row per part.

    A version is `superseded` if an export received later contains the same flight.
    Otherwise it is `split`, meaning that it spans multiple blocks.
    """
    flight_window = f"PARTITION BY {', '.join(FLIGHT_KEYS)} ORDER BY export_id"
    latest_export = f"max_by(export_id, struct(received_at, export_id)) OVER ({flight_window} {UNBOUNDED_FRAME})"
    return (
        parts.dropna(subset=FLIGHT_KEYS)
        .selectExpr(
            *VERSION_KEY,
            f"NOT export_id <=> {latest_export} AS superseded",
            f"count(*) OVER ({flight_window} RANGE CURRENT ROW) AS own_parts",
            f"row_number() OVER ({flight_window}) = rank() OVER ({flight_window}) AS is_first_part",
        )
        .filter("is_first_part AND (superseded OR own_parts > 1)")
        .selectExpr(*VERSION_KEY, "superseded", "NOT superseded AS split")
    )


def current_credits(lines: DataFrame, credit: Column) -> DataFrame:
    """Return subtotals of `flight_lines` by crew month, before and after deduplicating resends.

    The last line per crew id in a flight's latest version is kept and contributes `credit`; the
    flight's other lines are dropped. A line with no flight number or airport cannot be matched to a
    resend and is always kept. Outputs `thousandths` as reported, `kept_thousandths` and `dropped_lines`.
    """
    required_columns = (
        "_block",
        *VERSION_KEY,
        "line_no",
        "received_at",
        "crew_id",
        "thousandths",
    )
    lines = materialize(
        mark_parts(lines.select(*required_columns, credit.alias("credit")))
    )
    # Only split versions still need deduplicating by crew id. The rest are pre-aggregated before the shuffle.
    split_version_keys = [
        expr(f"if(split, {key}, NULL) AS split_{key}") for key in VERSION_KEY
    ]
    return (
        join_summary(
            lines, superseded_versions(lines.filter("leads_part")), VERSION_KEY
        )
        .fillna(False, ["superseded", "split"])
        .withColumns(
            {
                "period": trunc("flight_date", "month"),
                "kept": expr("is_last AND NOT superseded"),
            }
        )
        .groupBy(*CREW_MONTH_KEYS, "split", *split_version_keys)
        .agg(
            expr("count(*) AS lines"),
            expr("sum(thousandths) AS thousandths"),
            expr("count_if(kept) AS kept_lines"),
            expr("sum(if(kept, credit, 0)) AS kept_credit"),
            expr("max_by(credit, if(split, line_no, NULL)) AS last_credit"),
        )
        .selectExpr(
            *CREW_MONTH_KEYS,
            "thousandths",
            "if(split, last_credit, kept_credit) AS kept_thousandths",
            "lines - if(split, 1, kept_lines) AS dropped_lines",
        )
    )


def compare_fixed_labels(
    entries: DataFrame, measure_column: str, prefix: str
) -> DataFrame:
    """Compare each crew member's fixed label with the hours, average and label recomputed from partial hours.

    `measure_column` holds the partial hours in thousandths. Crew members with no such hours get the label `0`.
    """
    entries = materialize(entries.filter("copies > 0"))
    partial_entries = entries.withColumn(
        "hundredths", monthly_hundredths(measure_column)
    ).filter("hundredths > 0")
    with JobPool(entries.sparkSession) as pool:
        baseline, recomputed = pool.map(judge_people, (entries, partial_entries))
    recomputed = recomputed.selectExpr(
        *CREW_MONTH_KEYS,
        f"hours AS {prefix}_hours",
        f"average AS {prefix}_average",
        f"label_fixed AS {prefix}_label",
    )
    return (
        baseline.select(*CREW_MONTH_KEYS, "cohort", "hours", "label_fixed")
        .join(recomputed, list(CREW_MONTH_KEYS), "left")
        .fillna({f"{prefix}_hours": 0.0, f"{prefix}_label": NONE})
    )


@query
def corrected_monthly_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Compute monthly hours from the latest version of each flight, with duplicate lines removed.

    `reported_hours` matches the monthly hours report, so the two can be compared row by row.
    """
    lines = flight_lines(load_schedule(spark, tables), dated_lines)
    return (
        current_credits(lines, col("thousandths"))
        .groupBy(*CREW_MONTH_KEYS)
        .agg(
            (monthly_hundredths(F.sum("thousandths")) / 100).alias("reported_hours"),
            (monthly_hundredths(F.sum("kept_thousandths")) / 100).alias(
                "corrected_hours"
            ),
            F.sum("dropped_lines").alias("dropped_lines"),
        )
    )


@query
def data_error_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Recompute labels from clean hours and classify each outlier as confirmed, artifact or hidden.

    Clean hours exclude superseded lines, duplicate lines and legs whose block time was forward-filled.
    """
    lines = flight_lines(load_schedule(spark, tables), leg_lines)
    credits = current_credits(lines, expr("if(block_own, thousandths, 0)")).drop(
        "dropped_lines"
    )
    verdict = f"CASE label_fixed WHEN clean_label THEN 'confirmed' WHEN '{WITHIN}' THEN 'hidden' ELSE 'artifact' END"
    return (
        compare_fixed_labels(
            load_entries(spark, tables, flown=credits), "kept_thousandths", "clean"
        )
        .filter(is_outlier("label_fixed") | is_outlier("clean_label"))
        .withColumn("verdict", expr(verdict))
    )


@query
def restated_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Find crew members whose label changed after the monthly close because of late-arriving exports.

    If `own_hours_changed` is false, their peers' late-arriving legs shifted the average.
    `change` is `first_label` for those who had no hours at closing, otherwise `overturned`.
    """
    is_on_time = (
        f"datediff(CAST(received_at AS DATE), last_day(period)) <= {REPORTING_DAYS}"
    )
    lines = dated_lines(load_schedule(spark, tables))
    flown = lines.selectExpr(
        *CREW_MONTH_KEYS, "thousandths", f"if({is_on_time}, thousandths, 0) AS on_time"
    )
    return (
        compare_fixed_labels(
            load_entries(spark, tables, flown=flown), "on_time", "closing"
        )
        .filter("label_fixed != closing_label")
        .withColumn("own_hours_changed", expr("hours != closing_hours"))
        .withColumn(
            "change", expr(f"if(closing_label = '{NONE}', 'first_label', 'overturned')")
        )
    )
