"""Join the roster with flown hours and the status list of instructors and structural crew.

Rows are not deduplicated: a roster row counts once per status row for its crew month. Most jobs
store that count in a weight column, `copies`, so that duplicate keys never cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, max_by, struct, when

from crewbalance.catalog import query
from crewbalance.config import NONE
from crewbalance.functions.cells import parse_id, parse_period, present, remove_spaces
from crewbalance.functions.crew import cohort_key, crew_type
from crewbalance.functions.exact import monthly_hundredths
from crewbalance.operators.joins import join_lookup
from crewbalance.operators.repeat import repeat_rows
from crewbalance.plans.schedule import compute_flown_hours
from crewbalance.sources.storage import materialize
from crewbalance.sources.tables import load_inputs

CREW_MONTH_KEYS = ("crew_id", "period")
PLACEMENT_COLUMNS = ("base", "ac", "pos")
HAS_CREW_MONTH = "crew_id IS NOT NULL AND period IS NOT NULL"


def with_crew_month(df: DataFrame) -> DataFrame:
    """Replace the raw ID, month and year columns of a roster or status list with parsed `crew_id` and `period`."""
    keyed_df = df.withColumns(
        {"crew_id": parse_id("crew_id"), "period": parse_period("month_no", "year_no")}
    )
    return keyed_df.drop("month_no", "year_no")


def with_clean_cells(roster_df: DataFrame) -> DataFrame:
    """Convert missing values to null and remove spaces from base and aircraft type. Position is kept as entered."""
    return roster_df.withColumns(
        {
            "crew_name": present("crew_name"),
            "base": remove_spaces(present("base")),
            "ac": remove_spaces(present("ac")),
            "pos": present("pos"),
        }
    )


def clean_roster(roster_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Clean the roster and select the line number, crew month, placement, crew type and `extra_columns`."""
    df = with_clean_cells(with_crew_month(roster_df))
    return df.select(
        "roster_line",
        *CREW_MONTH_KEYS,
        *PLACEMENT_COLUMNS,
        crew_type("pos").alias("crew_type"),
        *extra_columns,
    )


def normalize_status_code(column: str) -> Column:
    """Normalize a status code for reporting. Any code other than `0` excludes the crew member for the month."""
    return coalesce(present(column), lit(NONE))


def clean_status(status_df: DataFrame) -> DataFrame:
    """Return the crew month and normalized `status` of each status row with a valid crew month key."""
    return (
        with_crew_month(status_df)
        .filter(HAS_CREW_MONTH)
        .select(*CREW_MONTH_KEYS, normalize_status_code("status_code").alias("status"))
    )


def get_latest_per_crew_month(
    df: DataFrame, value_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return `value_columns` from each crew month's latest row by `order_by`, preserving nulls."""
    latest = max_by(struct(*value_columns), struct(*order_by)).alias("winner")
    return (
        df.filter(HAS_CREW_MONTH)
        .groupBy(*CREW_MONTH_KEYS)
        .agg(latest)
        .select(*CREW_MONTH_KEYS, "winner.*")
    )


def build_crew_month_facts(
    roster_df: DataFrame, status_df: DataFrame, flown: DataFrame
) -> DataFrame:
    """Build one fact row for each crew month that appears in any of the three cleaned sources.

    `flown` contains the crew month, `thousandths` and any additional measures, at any grain; all
    measures are summed. A single aggregation over the union of the sources replaces two joins. It adds:

    - `flew` and `hundredths`: whether the crew month appears in the schedule, and its rounded hours;
    - `roster_rows`, `head_rows` (those with a crew type) and `first_line`;
    - `primary_line`: the first roster line with a crew type, a base and an aircraft type;
    - `status_rows` and `clear_rows` (those that do not exclude the crew member);
    - `copies`: the number of eligible rows that each of its roster rows represents.
    """
    measures = [column for column in flown.columns if column not in CREW_MONTH_KEYS]
    roster_flags_df = roster_df.selectExpr(
        *CREW_MONTH_KEYS,
        "roster_line",
        "crew_type IS NOT NULL AS judged",
        "crew_type IS NOT NULL AND base IS NOT NULL AND ac IS NOT NULL AS placed",
    )
    status_flags_df = status_df.selectExpr(
        *CREW_MONTH_KEYS, f"status = '{NONE}' AS clear"
    )
    return (
        flown.unionByName(roster_flags_df, allowMissingColumns=True)
        .unionByName(status_flags_df, allowMissingColumns=True)
        .groupBy(*CREW_MONTH_KEYS)
        .agg(
            *(expr(f"sum({measure}) AS {measure}") for measure in measures),
            expr("count(roster_line) AS roster_rows"),
            expr("count_if(judged) AS head_rows"),
            expr("min(roster_line) AS first_line"),
            expr("min(if(placed, roster_line, NULL)) AS primary_line"),
            expr("count(clear) AS status_rows"),
            expr("count_if(clear) AS clear_rows"),
        )
        .withColumns(
            {
                "flew": isnotnull("thousandths"),
                "hundredths": monthly_hundredths("thousandths"),
            }
        )
        .withColumn(
            "copies",
            expr(
                "CASE WHEN hundredths = 0 THEN 0 WHEN status_rows = 0 THEN 1 ELSE clear_rows END"
            ),
        )
        .drop("thousandths")
    )


def build_roster_entries(
    roster_df: DataFrame, status_df: DataFrame, flown: DataFrame
) -> DataFrame:
    """Enrich each cleaned roster row with its hours, weight and cohort.

    A row is eligible if `copies` is positive. `cohort` is null unless the row is eligible and has all
    placement columns set. `is_primary` flags the single row used to count an assignable person's month,
    and `is_first` flags the crew month's first row. Additional measures in `flown` are passed through.
    """
    measures = [
        column
        for column in flown.columns
        if column not in (*CREW_MONTH_KEYS, "thousandths")
    ]
    return join_lookup(
        roster_df, build_crew_month_facts(roster_df, status_df, flown), CREW_MONTH_KEYS
    ).select(
        *roster_df.columns,
        *measures,
        expr("coalesce(flew, false) AS flew"),
        expr("coalesce(hundredths, 0) AS hundredths"),
        expr("coalesce(copies, 0) AS copies"),
        expr("coalesce(status_rows > clear_rows, false) AS has_status"),
        expr("roster_line <=> first_line AS is_first"),
        expr("roster_line <=> primary_line AND copies > 0 AS is_primary"),
        when(expr("copies > 0"), cohort_key(*PLACEMENT_COLUMNS, "period")).alias(
            "cohort"
        ),
    )


def join_status(entries_df: DataFrame, status_df: DataFrame) -> DataFrame:
    """Expand each entry to one row per status row for its crew month, keeping unmatched entries once.

    Adds `listed`, `status` and `eligible`, and sets `cohort` to `0` for ineligible rows.
    """
    status_counts_df = status_df.groupBy(*CREW_MONTH_KEYS, "status").agg(
        expr("count(*) AS listings")
    )
    joined_df = join_lookup(entries_df, status_counts_df, CREW_MONTH_KEYS).withColumns(
        {
            "listed": isnotnull("listings"),
            "listings": expr("coalesce(listings, 1)"),
            "status": coalesce("status", lit(NONE)),
        }
    )
    return (
        repeat_rows(joined_df, "listings", "listing")
        .withColumn("eligible", expr(f"hundredths > 0 AND status = '{NONE}'"))
        .withColumn("cohort", expr(f"if(eligible, cohort, '{NONE}')"))
        .drop("listings", "listing", "copies")
    )


def load_entries(
    spark: SparkSession,
    tables: str,
    *extra_columns: str,
    flown: DataFrame | None = None,
) -> DataFrame:
    """Load roster entries from the `tables` directory. If provided, `flown` overrides the schedule's hours."""
    schedule_df, roster_df, status_df = load_inputs(spark, tables)
    hours_df = compute_flown_hours(schedule_df) if flown is None else flown
    return build_roster_entries(
        clean_roster(roster_df, *extra_columns), clean_status(status_df), hours_df
    )


@query
def roster_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Return the roster with each row's hours, status and cohort, before any masking.

    A roster row appears once per status row for its crew month. It is `eligible` if it has positive hours and no
    status; only eligible rows have a `cohort`. Crew who flew but are not on the roster are omitted.
    """
    inputs = load_inputs(spark, tables)
    status_df = clean_status(inputs.status)
    entries_df = build_roster_entries(
        clean_roster(inputs.roster), status_df, compute_flown_hours(inputs.schedule)
    )
    # Consecutive joins on the same key would share a partitioning, preventing skew join optimization of either.
    return join_status(materialize(entries_df), status_df).selectExpr(
        "roster_line",
        *CREW_MONTH_KEYS,
        *PLACEMENT_COLUMNS,
        "flew",
        "hundredths / 100 AS hours",
        "listed",
        "status",
        "eligible",
        "cohort",
    )
