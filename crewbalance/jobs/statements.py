"""Monthly statements that let crew members verify or dispute their hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    isnull,
    sort_array,
    struct,
    when,
)

from crewbalance.catalog import query
from crewbalance.operators.joins import join_summary
from crewbalance.operators.scans import repartition_in_order
from crewbalance.plans.cohorts import load_people
from crewbalance.plans.roster import CREW_MONTH_KEYS
from crewbalance.plans.schedule import block_hours, dated_lines, leg_timestamp
from crewbalance.sources.storage import materialize, resolve_output_dir
from crewbalance.sources.stored import StoredTable
from crewbalance.sources.tables import load_schedule

ROUTE_CELLS = ("flt", "dep", "arr")

# Skew threshold: crew IDs with more lines in a month are checked against `people` before aggregation.
MANY_LINES = 1000


def build_statements(
    people: DataFrame, lines: DataFrame, totals: DataFrame | None = None
) -> DataFrame:
    """Collect each person's monthly lines into `legs`, sorted by date, scheduled departure and source position.

    A single shuffle groups the lines and range-partitions the statements evenly by month. Hot keys with no
    match in `people`, such as shared IDs, are filtered out before the shuffle so they cannot skew a task.
    Pass `totals` to reuse a precomputed `line_totals` result.
    """
    totals = line_totals(lines) if totals is None else totals
    unmatched_hot_keys = totals.filter(col("lines") > MANY_LINES).join(
        people, list(CREW_MONTH_KEYS), "left_anti"
    )
    leg_columns = ("export_id", "line_no", "flight_date", *ROUTE_CELLS)
    headers = people.select(
        *CREW_MONTH_KEYS,
        struct("crew_name", "cohort", "hours", "average", "label_fixed").alias("head"),
    )
    rows = (
        join_summary(
            lines,
            unmatched_hot_keys.select(*CREW_MONTH_KEYS),
            CREW_MONTH_KEYS,
            "left_anti",
        )
        .select(*CREW_MONTH_KEYS, *leg_columns, "std", "block_minutes")
        .unionByName(headers, allowMissingColumns=True)
    )
    departure_ts = leg_timestamp("std")
    leg = struct(*leg_columns, block_hours().alias("block_hours"))
    sortable_leg = when(
        isnull("head"),
        struct("flight_date", departure_ts.isNull(), departure_ts, leg.alias("leg")),
    )
    return (
        repartition_in_order(
            rows, "period", "crew_id", size=totals.agg(F.sum("lines")).first()[0] or 0
        )
        .groupBy(*CREW_MONTH_KEYS)
        .agg(
            collect_list("head").alias("heads"),
            collect_list(sortable_leg).alias("legs"),
        )
        .filter("size(legs) > 0")
        .select(
            *CREW_MONTH_KEYS,
            inline("heads"),
            sort_array("legs").getField("leg").alias("legs"),
        )
    )


def line_totals(lines: DataFrame) -> DataFrame:
    """Materialize the line count (`lines`) and the sum of `thousandths` per crew member and month."""
    aggregations = ("count(*) AS lines", "sum(thousandths) AS thousandths")
    return materialize(lines.groupBy(*CREW_MONTH_KEYS).agg(*map(expr, aggregations)))


@query
def crew_statements(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish a monthly statement for each assignable crew member, with their label and all contributing legs.

    Statements are stored by month, one record each, and overwrite the output of earlier runs. Duplicate and
    resent lines are all retained, so the legs sum to the reported hours.
    """
    lines = dated_lines(load_schedule(spark, tables), [*ROUTE_CELLS, "std"])
    totals = line_totals(lines)
    people = load_people(spark, tables, "crew_name", flown=totals.drop("lines"))
    table = StoredTable(spark, f"{resolve_output_dir(spark, output)}/statements")
    table.overwrite_by_month(build_statements(people, lines, totals), rebalance=False)
    return table.read()
