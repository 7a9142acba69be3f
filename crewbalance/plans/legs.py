"""Flight legs and crew assignments, reconstructed from schedule lines.

A leg starts at a *header line*, which has a value in any leg column, and spans the export's lines up to
the next header line. An *assignment* is one identified crew member on one leg, ignoring duplicate lines.
`departs` and `arrives` are instants in minutes, converted to timestamps only in the published table.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    lit,
    trunc,
    when,
)

from crewbalance.catalog import query
from crewbalance.functions.cells import (
    any_present,
    parse_block,
    parse_clock,
    parse_count,
)
from crewbalance.functions.crew import is_identified
from crewbalance.functions.times import as_timestamp, instant, signed_clock_difference
from crewbalance.operators.scans import compute_block_ends, forward_fill
from crewbalance.operators.tasks import repartition_by_keys
from crewbalance.plans.schedule import (
    TIME_COLUMNS,
    CORE_COLUMNS,
    LEG_COLUMNS,
    clean_schedule,
    forward_fill_lines,
    parse_lines,
    with_crew_columns,
)
from crewbalance.sources.tables import load_schedule

LEG_KEYS = ("export_id", "leg_line")

# Legs that share these keys are versions of the same flight.
FLIGHT_KEYS = ("flight_date", "flt", "dep")


def starts_leg() -> Column:
    return any_present(LEG_COLUMNS)


def build_leg_headers(
    schedule: DataFrame, cells: Sequence[str] = (), **known: Any
) -> DataFrame:
    """Build one row per leg from header lines only, with forward-filled `cells`, times and the line's own values.

    `own_std` to `own_ata` are minutes since midnight. These and `own_crew_count` are never forward-filled.
    """
    header_exprs = {
        "leg_line": col("line_no"),
        "block_own": parse_block("block_time").isNotNull(),
        "own_crew_count": parse_count("crew_count"),
        **{
            f"own_{time_column}": parse_clock(time_column)
            for time_column in TIME_COLUMNS
        },
    }
    return (
        clean_schedule(
            schedule.filter(starts_leg()).withColumns(header_exprs), cells, **known
        )
        .withColumn("delay_minutes", _departure_delay())
        .transform(_with_leg_times, _departure_minutes())
        .drop("line_no", "crew_id", "crew_rank")
    )


def get_last_leg_per_block(schedule: DataFrame) -> tuple[DataFrame, int]:
    """Return the last `leg_line` per export and block, and the total line count, for use by `crew_lines`."""
    return compute_block_ends(
        schedule.withColumn("leg_line", _leg_start_line()),
        ["leg_line"],
        "export_id",
        "line_no",
    )


def crew_lines(schedule: DataFrame, **known: Any) -> DataFrame:
    """Return each line that belongs to a leg, with its `leg_line` and parsed crew fields."""
    lines_df = with_crew_columns(schedule).select(
        "export_id",
        "line_no",
        _leg_start_line().alias("leg_line"),
        any_present(["crew"]).alias("has_crew"),
        expr("crew_rank = 'CPT' AS is_captain"),
        "crew_id",
    )
    return forward_fill(lines_df, ["leg_line"], "export_id", "line_no", **known).filter(
        "leg_line IS NOT NULL"
    )


def count_crew_per_leg(lines_df: DataFrame) -> DataFrame:
    """Aggregate the output of `crew_lines` into per-leg `crew_lines`, `assignments` and `has_captain` columns."""
    return lines_df.groupBy(*LEG_KEYS).agg(
        count_if("has_crew").alias("crew_lines"),
        count_distinct(when(is_identified(), col("crew_id"))).alias("assignments"),
        bool_or("is_captain").alias("has_captain"),
    )


def build_legs(
    schedule: DataFrame, cells: Sequence[str] = (), **known: Any
) -> DataFrame:
    """Join leg headers with their crew counts. A resent leg is treated as a separate leg.

    `known` accepts the `ends` and `size` from `get_last_leg_per_block`, saving two passes over the schedule.
    """
    header_lines_df = parse_lines(schedule.filter(starts_leg()), cells)
    block_ends_df, row_count = compute_block_ends(
        header_lines_df, [*CORE_COLUMNS, *cells], "export_id", "line_no"
    )
    headers_df = build_leg_headers(schedule, cells, ends=block_ends_df, size=row_count)
    return headers_df.join(
        count_crew_per_leg(crew_lines(schedule, **known)), list(LEG_KEYS)
    )


def leg_lines(
    schedule: DataFrame, cells: Sequence[str] = (), **known: Any
) -> DataFrame:
    """Return the cleaned, dated lines, each with its leg's `leg_line`, `block_own`, `departs` and `arrives`."""
    temp_exprs = {
        "starts": starts_leg(),
        "own_std": parse_clock("std"),
        "own_atd": parse_clock("atd"),
    }
    # These values are never null on a header line, so the forward fill resets at each leg.
    leg_sql = {
        "leg_line": "line_no",
        "block_own": "block_minutes IS NOT NULL",
        "is_timed": "own_std IS NOT NULL",
    }
    header_exprs = {
        name: expr(f"if(starts, {sql}, NULL)") for name, sql in leg_sql.items()
    }
    header_exprs["departure_clock"] = _departure_minutes()
    parsed_df = (
        parse_lines(schedule.withColumns(temp_exprs), cells)
        .withColumns(header_exprs)
        .drop(*temp_exprs)
    )
    return (
        forward_fill_lines(parsed_df, [*cells, *header_exprs], **known)
        .filter("flight_date IS NOT NULL")
        .transform(_with_leg_times, expr("if(is_timed, departure_clock, NULL)"))
        .drop("is_timed", "departure_clock")
    )


def build_crew_legs(schedule: DataFrame, slot_minutes: int | None = None) -> DataFrame:
    """Build one row per dated leg and crew ID, summing `thousandths` across its lines.

    Rows with an identified crew member are the assignments. The rest are retained so that monthly
    hours can be computed in the same pass over the schedule.

    If `slot_minutes` is set, departures are bucketed into a `slot` of that length. A person's legs in the
    same slot are then in the same partition, so merging them needs no further shuffle.
    """
    lines_df = leg_lines(schedule)
    keys = [*LEG_KEYS, "crew_id", "flight_date", "block_minutes", "departs"]
    if slot_minutes:
        slotted_df = lines_df.withColumn(
            "slot", expr(f"floor(departs / {slot_minutes})")
        )
        lines_df = repartition_by_keys(
            slotted_df, "crew_id", "slot", size=schedule.count()
        )
        keys = [*keys, "slot"]
    else:
        lines_df = repartition_by_keys(
            lines_df, *LEG_KEYS, "crew_id", size=schedule.count()
        )
    return (
        lines_df.groupBy(*keys)
        .agg(expr("sum(thousandths) AS thousandths"))
        .withColumns(
            {
                "period": trunc("flight_date", "month"),
                "arrives": expr("departs + block_minutes"),
            }
        )
    )


def is_timed_assignment() -> Column:
    """Return whether a `build_crew_legs` row has an identified crew member and known departure and arrival times."""
    return is_identified() & isnotnull("arrives")


@query
def flight_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per flight leg, with actual departure and arrival times and crew counts.

    A leg is keyed by its first line. `departs` includes the delay, and `arrives` adds the block time, rolling
    over midnight if needed. `block_own` is false where the block time was forward-filled.
    """
    detail_columns = ("flt", "reg", "ac", "dep", "arr")
    return build_legs(load_schedule(spark, tables), detail_columns).select(
        "export_id",
        col("leg_line").alias("line_no"),
        "flight_date",
        *detail_columns,
        "block_minutes",
        "block_own",
        "delay_minutes",
        as_timestamp("departs").alias("departs"),
        as_timestamp("arrives").alias("arrives"),
        "crew_lines",
        "assignments",
    )


def _leg_start_line() -> Column:
    return when(starts_leg(), col("line_no"))


def _departure_delay() -> Column:
    return signed_clock_difference(col("own_atd"), col("own_std"))


def _departure_minutes() -> Column:
    """Return the departure time in minutes since midnight on the flight date. A delay may shift it to another day."""
    return col("own_std") + coalesce(_departure_delay(), lit(0))


def _with_leg_times(rows: DataFrame, departure_clock: Column) -> DataFrame:
    departs = instant("flight_date", departure_clock)
    return rows.withColumns(
        {"departs": departs, "arrives": departs + col("block_minutes")}
    )
