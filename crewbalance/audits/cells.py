"""Completeness and forward-fill distance of the leg columns in each export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, when

from crewbalance.catalog import query
from crewbalance.functions.cells import has_value, parse_block, parse_clock, parse_date
from crewbalance.operators.scans import BLOCK_BITS, get_block_id
from crewbalance.operators.tasks import repartition_by_keys
from crewbalance.plans.schedule import TIME_COLUMNS, DETAIL_COLUMNS, LEG_COLUMNS
from crewbalance.sources.tables import load_schedule

MISSING, INVALID, VALID = 0, 1, 2

_PARSERS = {
    "flight_date": parse_date,
    "block_time": parse_block,
    **dict.fromkeys(TIME_COLUMNS, parse_clock),
}


def audit_cells(schedule: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return completeness and forward-fill metrics, one row per export and leg column.

    A *source* is a line whose value is forward-filled into later blanks. Exports are profiled in blocks of
    lines, and the per-block metrics are then merged in order.
    """
    prior_blocks = "PARTITION BY export_id, cell_name ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        _profile_blocks(schedule, block_bits)
        .withColumn(
            "lines_before", expr(f"coalesce(sum(lines) OVER ({prior_blocks}), 0)")
        )
        .withColumns(
            {
                name: expr(f"{name} + lines_before")
                for name in ("first_source", "last_source")
            }
        )
        .withColumn("source_before", expr(f"max(last_source) OVER ({prior_blocks})"))
        .groupBy("export_id", "cell_name")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(lines - present_cells) AS missing_cells"),
            expr("sum(invalid_cells) AS invalid_cells"),
            expr("coalesce(min(first_source) - 1, sum(lines)) AS unfilled_lines"),
            expr(
                "sum(if(source_before IS NULL, blank_legs_after_source, blank_legs)) AS inheriting_legs"
            ),
            expr(
                "greatest(0, max(longest_gap), max(first_source - source_before - 1), sum(lines) - max(last_source))"
            ).alias("longest_carry"),
        )
    )


@query
def schedule_cell_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count missing values, invalid values and forward-filled legs per export and leg column.

    `unfilled_lines` counts the lines before the column's first usable value. `longest_carry` is the longest
    run of lines forward-filled from one value; a long run suggests that the export omitted the column.
    """
    return audit_cells(load_schedule(spark, tables))


def _profile_blocks(schedule: DataFrame, block_bits: int) -> DataFrame:
    """Compute metrics per block and leg column, with line positions relative to the start of the block."""
    window_prefix = "PARTITION BY block, export_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND"
    is_source = {
        cell: f"{cell} >= {INVALID if cell in DETAIL_COLUMNS else VALID}"
        for cell in LEG_COLUMNS
    }
    previous_sources = {
        f"{cell}_previous": expr(
            f"max(if({condition}, place, NULL)) OVER ({window_prefix} 1 PRECEDING)"
        )
        for cell, condition in is_source.items()
    }
    stack_args = ", ".join(
        f"'{cell}', {cell}, {condition}, {cell}_previous"
        for cell, condition in is_source.items()
    )
    block_id = get_block_id("line_no", block_bits).alias("block")
    return (
        repartition_by_keys(
            schedule.select(
                "export_id", "line_no", block_id, *map(_cell_state, LEG_COLUMNS)
            ),
            "block",
            "export_id",
        )
        .withColumns(
            {
                "place": expr(f"count(*) OVER ({window_prefix} CURRENT ROW)"),
                "lines": expr(f"count(*) OVER ({window_prefix} UNBOUNDED FOLLOWING)"),
                "starts_leg": greatest(*LEG_COLUMNS) > MISSING,
            }
        )
        # Blank lines are not needed after numbering. Keep each block's first line so that no block is dropped.
        .filter("starts_leg OR place = 1")
        .withColumns(previous_sources)
        .selectExpr(
            "*",
            f"stack({len(LEG_COLUMNS)}, {stack_args}) AS (cell_name, state, is_source, previous_source)",
        )
        .groupBy("block", "export_id", "cell_name", "lines")
        .agg(
            expr(f"count_if(state != {MISSING}) AS present_cells"),
            expr(f"count_if(state = {INVALID}) AS invalid_cells"),
            expr("min(if(is_source, place, NULL)) AS first_source"),
            expr("max(if(is_source, place, NULL)) AS last_source"),
            expr(
                "max(if(is_source, place - previous_source - 1, NULL)) AS longest_gap"
            ),
            expr("count_if(starts_leg AND NOT is_source) AS blank_legs"),
            expr(
                "count_if(starts_leg AND NOT is_source AND previous_source > 0) AS blank_legs_after_source"
            ),
        )
    )


def _cell_state(cell: str) -> Column:
    validity = (
        when(_PARSERS[cell](cell).isNull(), INVALID).otherwise(VALID)
        if cell in _PARSERS
        else VALID
    )
    return when(expr(has_value(cell)), validity).otherwise(MISSING).alias(cell)
