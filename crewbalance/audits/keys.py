"""Join key audits: unmatched, duplicate and mismatched crew across the schedule, roster and status list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, when

from crewbalance.catalog import query
from crewbalance.functions.cells import remove_spaces
from crewbalance.functions.crew import is_identified
from crewbalance.operators.joins import join_lookup
from crewbalance.plans.roster import (
    CREW_MONTH_KEYS,
    HAS_CREW_MONTH,
    PLACEMENT_COLUMNS,
    clean_roster,
    clean_status,
    build_crew_month_facts,
    load_entries,
)
from crewbalance.plans.schedule import dated_lines, compute_flown_hours
from crewbalance.sources.storage import materialize
from crewbalance.sources.tables import InputTables, load_inputs, load_schedule


@query
def unmatched_crew_months(spark: SparkSession, tables: str) -> DataFrame:
    """Find crew months with flights or status entries but no roster row, with two diagnostic columns.

    `known_id`: the ID is rostered in another month. `likely_id`: an ID rostered in the same month that
    differs only in leading zeros, which spreadsheets tend to drop.
    """
    facts = _build_facts(load_inputs(spark, tables)).select(
        *CREW_MONTH_KEYS, "flew", "hundredths", "roster_rows", "status_rows"
    )
    facts = materialize(facts).withColumn(
        "bare_id", expr("trim(LEADING '0' FROM crew_id)")
    )
    rostered = facts.filter("roster_rows > 0")
    known_ids = rostered.selectExpr("crew_id", "true AS known_id").distinct()
    likely_ids = rostered.groupBy("bare_id", "period").agg(
        F.min("crew_id").alias("likely_id")
    )
    return (
        facts.filter("roster_rows = 0")
        .filter(expr("status_rows > 0") | is_identified())
        .join(known_ids, "crew_id", "left")
        .join(likely_ids, ["bare_id", "period"], "left")
        .fillna(False, "known_id")
        .selectExpr(
            *CREW_MONTH_KEYS,
            "hundredths / 100 AS hours",
            "status_rows",
            "known_id",
            "likely_id",
        )
    )


@query
def repeated_key_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate crew-month keys in the roster or status list, and the headcount and hours they add.

    The `*_variants` columns distinguish exact duplicates from conflicting rows. `extra_hours` is the amount
    the reports overcount, and `half_excluded` flags crew who are both evaluated and masked in the same month.
    """
    inputs = load_inputs(spark, tables)
    roster_variants = _count_variants(
        clean_roster(inputs.roster), PLACEMENT_COLUMNS, "roster_variants"
    )
    status_variants = _count_variants(
        clean_status(inputs.status), ("status",), "status_variants"
    )
    return (
        _build_facts(inputs)
        .filter("roster_rows > 1 OR status_rows > 1")
        .join(roster_variants, list(CREW_MONTH_KEYS), "left")
        .join(status_variants, list(CREW_MONTH_KEYS), "left")
        .selectExpr(
            *CREW_MONTH_KEYS,
            "roster_rows",
            "status_rows",
            "coalesce(roster_variants, 0) AS roster_variants",
            "coalesce(status_variants, 0) AS status_variants",
            "head_rows * copies AS heads",
            "hundredths * greatest(head_rows * copies - 1, 0) / 100 AS extra_hours",
            "roster_rows > 0 AND copies > 0 AND clear_rows < status_rows AS half_excluded",
        )
    )


@query
def hours_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each month's flown hours into those evaluated in a peer group and those dropped, by reason.

    Each crew month goes in the first matching `bucket`. `hours` sums to the monthly hours report and
    `view_hours` to the outlier view, which explains the difference between the two.
    """
    bucket_sql = """
        CASE WHEN roster_rows = 0 THEN 'unrostered'
             WHEN copies = 0 THEN 'excluded'
             WHEN head_rows = 0 THEN 'unknown_position'
             WHEN primary_line IS NULL THEN 'no_cohort'
             ELSE 'judged' END
    """
    return (
        _build_facts(load_inputs(spark, tables))
        .filter("flew")
        .groupBy(
            "period",
            when(is_identified(), expr(bucket_sql)).otherwise("no_id").alias("bucket"),
        )
        .agg(
            expr("count(*) AS crew_months"),
            expr("sum(hundredths) AS flown"),
            expr("sum(hundredths * roster_rows * copies) AS shown"),
        )
        .selectExpr(
            "period",
            "bucket",
            "crew_months",
            "flown / 100 AS hours",
            "try_divide(flown, sum(flown) OVER (PARTITION BY period)) AS share",
            "shown / 100 AS view_hours",
        )
    )


@query
def roster_mismatches(spark: SparkSession, tables: str) -> DataFrame:
    """Find crew whose flown rank or aircraft type differs from the roster, and who may be in the wrong peer group.

    Returns one row per affected crew month, with the number of lines mismatched on rank and on fleet, the
    hours on other fleets, and the most frequently flown rank.
    """
    flown = materialize(
        dated_lines(load_schedule(spark, tables), ["ac"])
        .groupBy(*CREW_MONTH_KEYS, "crew_rank", remove_spaces("ac").alias("fleet"))
        .agg(expr("count(*) AS lines"), expr("sum(thousandths) AS thousandths"))
    )
    entries = load_entries(
        spark, tables, flown=flown.select(*CREW_MONTH_KEYS, "thousandths")
    )
    group_keys = (*CREW_MONTH_KEYS, "pos", "ac")
    return (
        join_lookup(
            flown,
            entries.filter("is_primary").select(*group_keys),
            CREW_MONTH_KEYS,
            "inner",
        )
        .groupBy(*group_keys, "crew_rank")
        .agg(
            expr("sum(lines) AS lines"),
            expr("sum(if(fleet != ac, lines, 0)) AS fleet_lines"),
            expr("sum(if(fleet != ac, thousandths, 0)) AS fleet_thousandths"),
        )
        .groupBy(*group_keys)
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(if(crew_rank != pos, lines, 0)) AS rank_lines"),
            expr("sum(fleet_lines) AS fleet_lines"),
            expr("sum(fleet_thousandths) / 1000 AS fleet_hours"),
            expr("min_by(crew_rank, struct(-lines, crew_rank)) AS usual_rank"),
        )
        .filter("rank_lines > 0 OR fleet_lines > 0")
    )


def _build_facts(inputs: InputTables) -> DataFrame:
    roster = clean_roster(inputs.roster).filter(HAS_CREW_MONTH)
    return build_crew_month_facts(
        roster, clean_status(inputs.status), compute_flown_hours(inputs.schedule)
    )


def _count_variants(df: DataFrame, columns: tuple[str, ...], alias: str) -> DataFrame:
    return (
        df.select(*CREW_MONTH_KEYS, *columns)
        .distinct()
        .groupBy(*CREW_MONTH_KEYS)
        .agg(count("*").alias(alias))
    )
