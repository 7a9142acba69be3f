"""Transform raw schedule exports into cleaned lines and monthly hours.

Exports populate leg columns only on a leg's first line, so blanks are forward-filled. The fill
ignores leg boundaries: a leg without a valid date or block time inherits the previous leg's value.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, trunc, when

from crewbalance.functions.cells import (
    has_value,
    parse_block,
    parse_clock,
    parse_date,
    present,
    trimmed,
)
from crewbalance.functions.crew import crew_month_key, crew_rank, id_field
from crewbalance.functions.exact import block_thousandths, monthly_hundredths
from crewbalance.functions.text import duration_text
from crewbalance.functions.times import as_timestamp, instant, month_year
from crewbalance.operators.scans import forward_fill, forward_fill_in_order
from crewbalance.plans.extras import select_with_extras
from crewbalance.sources.tables import FEED_HEADERS

LEG_COLUMNS = tuple(
    column for column in FEED_HEADERS["schedule"].values() if column != "crew"
)
TIME_COLUMNS = ("std", "sta", "atd", "ata")

# Hours depend on the date and block time, so every job forward-fills them. Detail columns are filled on request.
CORE_COLUMNS = ("flight_date", "block_minutes")
DETAIL_COLUMNS = tuple(
    column for column in LEG_COLUMNS if column not in ("flight_date", "block_time")
)

# Invalid dates and block times are treated as blank. Invalid clock times get this sentinel instead,
# so the previous value is not forward-filled over them.
INVALID_TIME = -1


def with_crew_columns(schedule: DataFrame) -> DataFrame:
    """Add `crew_id` and `crew_rank`, parsed from each line's crew token."""
    parsed_df = schedule.withColumns(
        {"crew_id": id_field("crew"), "crew_rank": crew_rank("crew")}
    )
    return parsed_df.withColumn("crew_id", trimmed("crew_id"))


def parse_lines(schedule: DataFrame, cells: Sequence[str] = ()) -> DataFrame:
    """Parse each line's date, block time, crew and the detail columns in `cells`, without forward-filling."""
    parse_exprs = {
        "flight_date": parse_date("flight_date"),
        "block_minutes": parse_block("block_time"),
        **{column: _parse_detail_column(column) for column in cells},
    }
    unused_columns = [column for column in DETAIL_COLUMNS if column not in cells]
    return (
        with_crew_columns(schedule)
        .withColumns(parse_exprs)
        .drop("block_time", "crew", *unused_columns)
    )


def forward_fill_lines(
    df: DataFrame, columns: Sequence[str] = (), in_order: bool = False, **known: Any
) -> DataFrame:
    """Forward-fill the date, block time and `columns` of parsed lines, then add `period` and `thousandths`.

    `known` passes precomputed `ends` and `size` to `forward_fill`, here and in functions that call this one.
    """
    fill_fn = forward_fill_in_order if in_order else forward_fill
    filled_df = fill_fn(df, [*CORE_COLUMNS, *columns], "export_id", "line_no", **known)
    return filled_df.withColumns(
        {
            "period": trunc("flight_date", "month"),
            "thousandths": coalesce(block_thousandths("block_minutes"), lit(0)),
        }
    )


def clean_schedule(
    schedule: DataFrame,
    cells: Sequence[str] = DETAIL_COLUMNS,
    in_order: bool = False,
    **known: Any,
) -> DataFrame:
    """Parse and forward-fill every line, keeping the detail columns in `cells`. `in_order` sorts by export and line."""
    return forward_fill_lines(parse_lines(schedule, cells), cells, in_order, **known)


def dated_lines(
    schedule: DataFrame, cells: Sequence[str] = (), **known: Any
) -> DataFrame:
    """Return cleaned lines that have a flight date. Only lines preceding an export's first date are dropped."""
    return clean_schedule(schedule, cells, **known).filter("flight_date IS NOT NULL")


def compute_flown_hours(schedule: DataFrame) -> DataFrame:
    """Compute each line's contribution to a crew month: `crew_id`, `period` and `thousandths` of an hour."""
    return select_flown_hours(forward_fill_lines(parse_lines(schedule)))


def select_flown_hours(lines_df: DataFrame) -> DataFrame:
    """Return the same result as `compute_flown_hours` for lines already processed by `forward_fill_lines`."""
    return lines_df.filter("flight_date IS NOT NULL").select(
        "crew_id", "period", "thousandths"
    )


def block_hours() -> Column:
    """Return a cleaned line's block hours to three decimals, or null if the block time is unknown."""
    return block_thousandths("block_minutes") / 1000


def leg_timestamp(time_column: str) -> Column:
    """Combine a cleaned line's date and clock time. There is no midnight rollover, so arrival may precede departure."""
    return as_timestamp(
        instant("flight_date", expr(f"nullif({time_column}, {INVALID_TIME})"))
    )


def leg_details(lines_df: DataFrame) -> DataFrame:
    """Build the leg details report from fully cleaned lines, with `export_id` and `line_no` as the first columns."""
    month, year = month_year("flight_date")
    display_exprs = {
        "block_time": duration_text("block_minutes"),
        "crew": "crew_id",
        **{time_column: leg_timestamp(time_column) for time_column in TIME_COLUMNS},
    }
    source_exprs = {
        header: display_exprs.get(column, column)
        for header, column in FEED_HEADERS["schedule"].items()
    }
    derived_exprs = {
        "BLOCK_DEC": block_hours(),
        "RANK": "crew_rank",
        "MONTH": month,
        "YEAR": year,
        "KEY": crew_month_key("crew_id", "flight_date"),
    }
    return select_with_extras(
        lines_df,
        {"export_id": "export_id", "line_no": "line_no", **source_exprs},
        derived_exprs,
    )


def monthly_totals(flown: DataFrame) -> DataFrame:
    """Sum `thousandths` per crew month without rounding. Duplicate lines are all counted."""
    return flown.groupBy("crew_id", "period").agg(
        expr("sum(thousandths) AS thousandths")
    )


def monthly_hours(totals_df: DataFrame) -> DataFrame:
    """Build the monthly hours report from the output of `monthly_totals`."""
    month, year = month_year("period")
    return totals_df.select(
        crew_month_key("crew_id", "period").alias("KEY"),
        col("crew_id").alias("Crew"),
        month.alias("MONTH"),
        year.alias("YEAR"),
        (monthly_hundredths("thousandths") / 100).alias("totalFlightHour"),
    )


def _parse_detail_column(column: str) -> Column:
    if column not in TIME_COLUMNS:
        return present(column)
    return when(
        expr(has_value(column)), coalesce(parse_clock(column), lit(INVALID_TIME))
    )
