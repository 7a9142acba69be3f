"""Outlier rule tuning: alternative thresholds, alternative peer groups and rule comparisons."""

from __future__ import annotations

import logging
from itertools import combinations, pairwise
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    when,
)

from crewbalance.catalog import query
from crewbalance.config import (
    ABOVE,
    BELOW,
    CREW_TYPES,
    FIXED_HOURS,
    STANDARD_RULES,
    WITHIN,
)
from crewbalance.functions.exact import round_measure
from crewbalance.functions.labels import classify, is_outlier
from crewbalance.operators.histograms import build_histogram
from crewbalance.operators.joins import join_summary
from crewbalance.plans.cohorts import (
    sum_headcount,
    load_headcount_entries,
    load_people,
    with_zscore,
)
from crewbalance.plans.roster import PLACEMENT_COLUMNS
from crewbalance.sources.tables import read_table

log = logging.getLogger(__name__)

# Grouping columns of the alternative peer groups. Each group is also scoped to one month and crew type.
PEER_GROUPS = {
    "ac_pos": ("ac", "pos"),
    "base_pos": ("base", "pos"),
    "pos": ("pos",),
    "crew_type": (),
}

# Each bin is half a standard deviation wide; the first and last also include the tails.
Z_BINS = range(-8, 8)


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add a `problem` column with each rule's validation error, or null if the rule is valid."""
    error_sql = """
        CASE WHEN rule_kind IS NULL OR rule_kind NOT IN ('hours', 'sigma') THEN 'the kind is neither hours nor sigma'
             WHEN amount IS NULL THEN 'there is no amount'
             WHEN amount < 0 OR amount >= double('infinity') THEN 'the amount is negative or not finite' END
    """
    return rules.withColumn("problem", expr(error_sql))


def rule_kpis(headcount_entries: DataFrame, rules: DataFrame) -> DataFrame:
    """Count labels per valid rule, month and crew type. Invalid rules are logged and skipped."""
    checked_rules = validate_rules(rules)
    for rule in checked_rules.filter("problem IS NOT NULL").toLocalIterator():
        log.warning(
            "rule %s (%s) is skipped: %s", rule.rule_id, rule.rule_name, rule.problem
        )

    crew_types = when(isnull("crew_type"), lit(list(CREW_TYPES))).otherwise(
        array("crew_type")
    )
    valid_rules = checked_rules.filter("problem IS NULL").withColumn(
        "crew_type", explode(crew_types)
    )
    label = classify(
        expr("hours - average"), expr("if(rule_kind = 'sigma', amount * sd, amount)")
    )
    return (
        join_summary(headcount_entries, valid_rules, ["crew_type"], "inner")
        .withColumn("label", label)
        .groupBy("rule_id", "rule_name", "period", "crew_type")
        .agg(
            sum_headcount().alias("heads"),
            sum_headcount(col("label") == ABOVE).alias("above"),
            sum_headcount(col("label") == BELOW).alias("below"),
            sum_headcount(col("label") == WITHIN).alias("inside"),
        )
        .withColumn("outlier_share", expr("(above + below) / heads"))
    )


@query
def configured_rule_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Count outliers per month and crew type for each threshold in the `outlier_rules` table.

    A rule sets a threshold in `hours` or standard deviations (`sigma`), for one crew type or both. This lets
    planners try thresholds without changing the reports.
    """
    return rule_kpis(
        load_headcount_entries(spark, tables),
        read_table(spark, tables, "outlier_rules"),
    )


@query
def rule_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the contingency table and Cohen's kappa for each pair of the four standard rules.

    Results are per month and crew type. A kappa of 1 means that two rules flag the same crew, and 0 that
    they agree no more than by chance.
    """
    flags = [is_outlier(rule.label_column).alias(rule.name) for rule in STANDARD_RULES]
    rule_pairs = [
        f"'{a.name}', '{b.name}', {a.name}, {b.name}"
        for a, b in combinations(STANDARD_RULES, 2)
    ]
    outcomes = {
        "both_flag": "a AND b",
        "only_a": "a AND NOT b",
        "only_b": "b AND NOT a",
        "neither": "NOT (a OR b)",
    }
    kappa = """try_divide(
        2 * (double(both_flag) * neither - double(only_a) * only_b),
        double(both_flag + only_a) * (only_a + neither) + double(both_flag + only_b) * (only_b + neither))"""
    return (
        load_headcount_entries(spark, tables)
        .select("period", "crew_type", "copies", *flags)
        .selectExpr(
            "*",
            f"stack({len(rule_pairs)}, {', '.join(rule_pairs)}) AS (rule_a, rule_b, a, b)",
        )
        .groupBy("period", "crew_type", "rule_a", "rule_b")
        .agg(
            *(
                sum_headcount(expr(condition)).alias(name)
                for name, condition in outcomes.items()
            )
        )
        .withColumn("kappa", expr(kappa))
    )


@query
def zscore_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare z-scores per aircraft type and crew type with the normal distribution and the fixed rule.

    Where a bin's `share` differs from its `normal_share`, the sigma rules flag more or fewer crew than
    intended. `min_gap` and `max_gap` give the bin's range of absolute deviations in hours.
    """
    edge_cdfs = [0.0, *(NormalDist().cdf(z_bin / 2) for z_bin in Z_BINS[1:]), 1.0]
    normal_shares = lit([upper - lower for lower, upper in pairwise(edge_cdfs)])
    z_bin = expr(
        f"CAST(least(greatest(floor(2 * zscore), {Z_BINS[0]}), {Z_BINS[-1]}) AS INT) AS z_bin"
    )
    bins = (
        with_zscore(load_headcount_entries(spark, tables))
        .filter("zscore IS NOT NULL")
        .groupBy("ac", "crew_type", z_bin)
        .agg(
            sum_headcount().alias("heads"),
            sum_headcount(is_outlier()).alias("fixed_outliers"),
            expr("min(abs(hours - average)) AS min_gap"),
            expr("max(abs(hours - average)) AS max_gap"),
        )
    )
    return bins.select(
        "ac",
        "crew_type",
        "z_bin",
        "heads",
        "fixed_outliers",
        expr("heads / sum(heads) OVER (PARTITION BY ac, crew_type) AS share"),
        get(normal_shares, col("z_bin") - Z_BINS[0]).alias("normal_share"),
        "min_gap",
        "max_gap",
    )


@query
def calibrated_thresholds(
    spark: SparkSession, tables: str, targets: tuple[int, ...] = (20, 5, 1)
) -> DataFrame:
    """Find the lowest threshold that flags at most each target percentage, per base, aircraft type and position.

    All months are pooled, and the threshold is always an observed deviation. `flagged_at_ten` is the number
    that the fixed rule flags in the same population.
    """
    people = load_people(spark, tables).withColumn("gap", F.abs("excess"))
    meets_target = "beyond * 100 <= target_percent * size"
    return (
        build_histogram(
            people,
            PLACEMENT_COLUMNS,
            "gap",
            count_if(is_outlier()).alias("flagged_at_ten"),
        )
        .withColumn("beyond", expr("size - before - ties"))
        .withColumn("target_percent", explode(lit(list(targets))))
        .groupBy(*PLACEMENT_COLUMNS, "target_percent")
        .agg(
            expr("sum(ties) AS heads"),
            expr(f"min(if({meets_target}, gap, NULL)) / 100 AS threshold_hours"),
            expr(f"max(if({meets_target}, beyond, NULL)) AS flagged"),
            expr("sum(flagged_at_ten) AS flagged_at_ten"),
        )
    )


@query
def peer_group_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how the fixed rule's labels change when peer groups span bases, fleets or positions.

    Returns one row per alternative in `PEER_GROUPS`, month and crew type. A high `changed` count means that
    the imbalance is between cohorts, which the reports do not detect.
    """
    stack_rows = [
        ", ".join(
            [
                f"'{name}'",
                *(
                    column if column in group_columns else "''"
                    for column in PLACEMENT_COLUMNS
                ),
            ]
        )
        for name, group_columns in PEER_GROUPS.items()
    ]
    regrouped = load_people(spark, tables).selectExpr(
        "period",
        "crew_type",
        "hundredths",
        "hours",
        "label_fixed",
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (peer_group, {', '.join(PLACEMENT_COLUMNS)})",
    )
    report_keys = ("peer_group", "period", "crew_type")
    group_keys = (*report_keys, *PLACEMENT_COLUMNS)
    average = round_measure(expr("sum(hundredths) / (100 * count(*))")).alias("average")
    return (
        join_summary(regrouped, regrouped.groupBy(*group_keys).agg(average), group_keys)
        .withColumn("label", classify(expr("hours - average"), FIXED_HOURS))
        .groupBy(*report_keys)
        .agg(
            count_distinct(*PLACEMENT_COLUMNS).alias("group_count"),
            expr("count(*) AS heads"),
            expr(f"count_if(label = '{ABOVE}') AS above"),
            expr(f"count_if(label = '{BELOW}') AS below"),
            expr("count_if(label != label_fixed) AS changed"),
        )
    )
