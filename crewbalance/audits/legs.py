"""Leg audits: inconsistent fields, block time outliers, aircraft rotation gaps and double-booked crew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from crewbalance.catalog import query
from crewbalance.functions.exact import Moments
from crewbalance.functions.times import DAY, as_timestamp, clock_difference
from crewbalance.operators.joins import join_summary, join_lookup
from crewbalance.plans.legs import (
    FLIGHT_KEYS,
    LEG_KEYS,
    build_legs,
    count_crew_per_leg,
    build_crew_legs,
    crew_lines,
    is_timed_assignment,
    build_leg_headers,
)
from crewbalance.plans.roster import CREW_MONTH_KEYS
from crewbalance.sources.storage import materialize
from crewbalance.sources.tables import load_schedule

ROUTE_COLUMNS = ("dep", "arr", "ac")


@query
def inconsistent_legs(spark: SparkSession, tables: str) -> DataFrame:
    """Return one row per leg and failed consistency check, with the observed and expected values.

    The checks flag a forward-filled block time, a block time that disagrees with the actual departure and
    arrival times, a crew count that differs from the number of crew lines, and a crew without a captain.
    """
    block_minutes = col("block_minutes")
    listed_crew = col("crew_lines")
    stated_crew = col("own_crew_count")
    elapsed = clock_difference(col("own_ata"), col("own_atd"))
    findings = array(
        _finding_struct(
            "inherited_block",
            expr("NOT block_own") & block_minutes.isNotNull(),
            block_minutes,
            lit(None),
        ),
        _finding_struct(
            "block_vs_clocks",
            col("block_own") & (block_minutes != elapsed),
            block_minutes,
            elapsed,
        ),
        _finding_struct(
            "crew_count", listed_crew != stated_crew, listed_crew, stated_crew
        ),
        _finding_struct(
            "no_captain", expr("crew_lines > 0 AND NOT has_captain"), lit(0), lit(1)
        ),
    )
    return (
        build_legs(load_schedule(spark, tables), ["flt"])
        .select(*LEG_KEYS, "flight_date", "flt", inline(findings))
        .filter("applies")
        .selectExpr(
            "export_id",
            "leg_line AS line_no",
            "finding",
            "flight_date",
            "flt",
            "observed",
            "expected",
        )
    )


@query
def route_block_outliers(
    spark: SparkSession, tables: str, sigmas: int = 3
) -> DataFrame:
    """Find legs whose block time is an outlier for their route and aircraft type, and the crew hours affected.

    An outlier is more than `sigmas` standard deviations from the route mean; forward-filled block times are
    ignored. `excess_crew_hours` is the deviation from that mean, summed over the leg's crew.
    """
    schedule = load_schedule(spark, tables)
    timed_legs = (
        build_leg_headers(schedule, ROUTE_COLUMNS)
        .filter("block_own")
        .dropna(subset=ROUTE_COLUMNS)
    )
    legs = materialize(timed_legs.select(*LEG_KEYS, *ROUTE_COLUMNS, "block_minutes"))
    route_stats = Moments.of_columns()
    outliers = materialize(
        join_summary(
            legs,
            legs.groupBy(*ROUTE_COLUMNS).agg(*Moments.aggregates("block_minutes")),
            ROUTE_COLUMNS,
        )
        .filter(route_stats.is_beyond(col("block_minutes"), sigmas))
        .withColumns({"route_mean": route_stats.mean(), "route_sd": route_stats.sd()})
    )
    crew_counts = count_crew_per_leg(
        join_summary(
            crew_lines(schedule), outliers.select(*LEG_KEYS), LEG_KEYS, "left_semi"
        )
    )
    return outliers.join(crew_counts, list(LEG_KEYS)).selectExpr(
        "export_id",
        "leg_line AS line_no",
        *ROUTE_COLUMNS,
        "block_minutes",
        "members AS route_legs",
        "route_mean",
        "route_sd",
        "(block_minutes - route_mean) * assignments / 60 AS excess_crew_hours",
    )


@query
def rotation_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Find flights that depart from an airport other than the one where their aircraft last landed.

    This usually means that a connecting leg is missing from the exports, so its crew were not credited the
    hours. `missing_minutes` is the mean block time between the two airports, if that route was flown; compare
    it with `ground_minutes`. Flights are deduplicated to their latest version. Legs without a valid departure
    time cannot be ordered in the rotation, but they suppress a gap if, within its date range, they include a
    departure from the last arrival airport and an arrival at the next departure airport.
    """
    detail_columns = ("reg", "arr", "departs", "arrives")
    latest_version = max_by(
        struct(*detail_columns), struct("received_at", *LEG_KEYS)
    ).alias("leg")
    legs = build_leg_headers(load_schedule(spark, tables), ["flt", "reg", "dep", "arr"])
    fallback_key = when(isnull("flt"), struct(*LEG_KEYS))
    latest_legs = (
        legs.groupBy(*FLIGHT_KEYS, fallback_key)
        .agg(latest_version)
        .select(*FLIGHT_KEYS, "leg.*")
    )
    latest_legs = materialize(latest_legs.dropna(subset=["flight_date", "reg"]))
    flights = latest_legs.filter("departs IS NOT NULL")

    # Aggregate to one row per aircraft and minute to bound the window size, even for a placeholder registration.
    previous_landings = (
        flights.groupBy("reg", "departs")
        .agg(
            expr(
                "max(struct(arrives AS landed, arr AS landed_at, flight_date AS since)) AS landing"
            )
        )
        .withColumn(
            "landing", expr("lag(landing) OVER (PARTITION BY reg ORDER BY departs)")
        )
        .select("reg", "departs", "landing.*")
    )
    gaps = join_lookup(flights, previous_landings, ["reg", "departs"]).filter(
        "landed_at != dep"
    )
    for endpoint, airport in (("dep", "landed_at"), ("arr", "dep")):
        untimed = latest_legs.filter("departs IS NULL").groupBy(
            "reg", col(endpoint).alias(airport)
        )
        gaps = join_summary(
            gaps,
            untimed.agg(collect_set("flight_date").alias(f"{endpoint}_dates")),
            ["reg", airport],
        )
    in_date_range = (
        "d -> d BETWEEN least(since, flight_date) AND greatest(since, flight_date)"
    )
    gaps = gaps.filter(
        f"(exists(dep_dates, {in_date_range}) AND exists(arr_dates, {in_date_range})) IS NOT TRUE"
    )
    routes = flights.groupBy(col("dep").alias("landed_at"), col("arr").alias("dep"))
    route_means = routes.agg(expr("avg(arrives - departs) AS missing_minutes"))
    return join_summary(gaps, route_means, ["landed_at", "dep"]).selectExpr(
        *FLIGHT_KEYS,
        "reg",
        "landed_at",
        "departs - landed AS ground_minutes",
        "missing_minutes",
    )


def find_overlaps(assignments: DataFrame) -> DataFrame:
    """Count assignments that overlap an earlier assignment with the same crew ID, per crew month.

    A shared ID can appear on a large fraction of all legs. To limit skew, identical intervals are
    pre-aggregated and the window is partitioned by ID and day, with each interval exploded to every day it spans.
    """
    intervals = (
        assignments.filter("arrives > departs")
        .groupBy(*CREW_MONTH_KEYS, "departs", "arrives")
        .agg(expr("count(*) AS legs"), F.min(struct(*LEG_KEYS)).alias("first_leg"))
        .withColumn(
            "day",
            expr(
                f"explode(sequence(floor(departs / {DAY}), floor((arrives - 1) / {DAY})))"
            ),
        )
    )
    prior_rows = "PARTITION BY crew_id, day ORDER BY departs, first_leg ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        intervals.withColumn(
            "free_from", expr(f"greatest(departs, max(arrives) OVER ({prior_rows}))")
        )
        .filter(f"day = floor(departs / {DAY})")
        .selectExpr(
            "*",
            # Among identical intervals, every one after the first overlaps completely.
            "legs - if(free_from > departs, 0, 1) AS overlapping",
            "(legs - 1) * (arrives - departs) + least(free_from, arrives) - departs AS overlap_minutes",
        )
        .groupBy(*CREW_MONTH_KEYS)
        .agg(
            expr("sum(legs) AS assignments"),
            expr("sum(overlapping) AS overlapping"),
            expr("sum(overlap_minutes) AS overlap_minutes"),
            as_timestamp(expr("min(if(overlapping > 0, departs, NULL))")).alias(
                "first_overlap"
            ),
        )
        .filter("overlapping > 0")
    )


@query
def double_booked_crew(spark: SparkSession, tables: str) -> DataFrame:
    """Find crew assigned to legs that overlap in time, and the minutes double-counted as a result.

    Returns one row per crew month with an overlap. A resent leg overlaps its own earlier version.
    """
    return find_overlaps(
        build_crew_legs(load_schedule(spark, tables)).filter(is_timed_assignment())
    )


def _finding_struct(
    name: str, condition: Column, observed: Column, expected: Column
) -> Column:
    return struct(
        lit(name).alias("finding"),
        condition.alias("applies"),
        observed.cast("long").alias("observed"),
        expected.cast("long").alias("expected"),
    )
