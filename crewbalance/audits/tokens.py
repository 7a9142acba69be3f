"""Audit crew tokens whose id is misread by the reports' fixed-width parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, regexp_extract, struct, upper, when

from crewbalance.catalog import query
from crewbalance.functions.crew import ID_WIDTH, RANKS, SEAT_WIDTH, id_start
from crewbalance.operators.joins import join_lookup
from crewbalance.plans.roster import CREW_MONTH_KEYS, clean_roster
from crewbalance.plans.schedule import dated_lines, with_crew_columns
from crewbalance.sources.tables import load_inputs

# Lenient token pattern: seat, case-insensitive rank and id, with any spacing.
_TOKEN_FIELDS_PATTERN = rf"(?i)\A([ \t]*[0-9]+[ \t]+({'|'.join(RANKS)})[ \t]+)([0-9a-z]{{1,{ID_WIDTH}}})(?:[ \t]|\z)"


@query
def misread_crew_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the hours that crew members lose to fixed-width parsing of their id.

    `crew_id` is the id as written and `read_as` is the id the reports parse. The `cause` is a lowercase
    rank, a longer rank in the name or a note that shifts the offset, a misaligned id, or otherwise an
    id so short that the substring includes the text after it.
    """
    inputs = load_inputs(spark, tables)
    prefix, rank, written_id = (
        regexp_extract("crew", _TOKEN_FIELDS_PATTERN, group) for group in (1, 2, 3)
    )
    expected_start = SEAT_WIDTH + length(rank) + 2
    cause = (
        when(rank != upper(rank), "lower_case_rank")
        .when(id_start("crew") != expected_start, "rank_in_text")
        .when(length(prefix) + 1 != expected_start, "shifted")
        .otherwise("short_id")
    )
    mismatch = when(
        ~written_id.isin("", col("crew_id")),
        struct(cause.alias("cause"), written_id.alias("id")),
    )
    lost_hours = (
        dated_lines(with_crew_columns(inputs.schedule).withColumn("written", mismatch))
        .filter("written IS NOT NULL")
        .selectExpr(
            "written.id AS crew_id",
            "period",
            "crew_id AS read_as",
            "written.cause",
            "thousandths",
        )
        .groupBy(*CREW_MONTH_KEYS, "read_as", "cause")
        .agg(expr("count(*) AS line_count"), expr("sum(thousandths) / 1000 AS hours"))
    )
    roster_keys = (
        clean_roster(inputs.roster)
        .selectExpr(*CREW_MONTH_KEYS, "true AS rostered")
        .distinct()
    )
    return join_lookup(lost_hours, roster_keys, CREW_MONTH_KEYS).fillna(
        False, "rostered"
    )
