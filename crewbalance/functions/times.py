"""Helpers for months and timezone-naive instants. An instant is an integer number of minutes since 1970-01-01."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    expr,
    floor,
    least,
    lit,
    pmod,
    substring_index,
    unix_date,
)

from crewbalance.functions import ColumnOrName, as_column

DAY = 24 * 60
WEEK = 7 * DAY


def month_year(date: ColumnOrName) -> tuple[Column, Column]:
    """Return the month and year as unpadded strings, matching the report format."""
    return F.month(date).cast("string"), F.year(date).cast("string")


def month_key(date: ColumnOrName) -> Column:
    """Build `month.year`, the suffix of every report key."""
    month, year = month_year(date)
    return concat(month, lit("."), year)


def month_index(date: ColumnOrName) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date)


def reporting_spans(date: ColumnOrName) -> Column:
    """Return the reporting spans that contain a date: its month, its year and all time."""
    date_str = as_column(date).cast("string")
    return array(
        substring_index(date_str, "-", 2), substring_index(date_str, "-", 1), lit("ALL")
    )


def instant(date: ColumnOrName, minutes: ColumnOrName | None = None) -> Column:
    """Convert a date and optional minutes since midnight to epoch minutes."""
    midnight = unix_date(date).cast("long") * DAY
    return midnight if minutes is None else midnight + as_column(minutes)


def as_timestamp(minutes: ColumnOrName) -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + expr(
        "INTERVAL 1 MINUTE"
    ) * as_column(minutes)


def clock_difference(later: Column, earlier: Column) -> Column:
    """Return the minutes from one clock time to the next, wrapping past midnight if needed."""
    return pmod(later - earlier, DAY)


def signed_clock_difference(actual: Column, planned: Column) -> Column:
    """Return the signed difference in minutes between two clock times, wrapped to [-720, 720)."""
    return pmod(actual - planned + DAY // 2, DAY) - DAY // 2


def night_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minutes between two instants that fall within 22:00 to 06:00."""
    return _recurring_overlap(start, end, first=22 * 60, length=8 * 60, every=DAY)


def weekend_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the minutes between two instants that fall on a Saturday or Sunday. Epoch day 2 is a Saturday."""
    return _recurring_overlap(start, end, first=2 * DAY, length=2 * DAY, every=WEEK)


def _recurring_overlap(
    start: ColumnOrName, end: ColumnOrName, first: int, length: int, every: int
) -> Column:
    def cumulative_overlap(epoch_minutes: ColumnOrName) -> Column:
        offset = as_column(epoch_minutes) - first
        return floor(offset / every) * length + least(pmod(offset, every), lit(length))

    return cumulative_overlap(end) - cumulative_overlap(start)
