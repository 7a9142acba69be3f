"""Identify instructors and structural crew from their flight activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, expr

from crewbalance.catalog import query
from crewbalance.models.fitting import fit_logistic_regression, is_held_out
from crewbalance.operators.joins import join_summary
from crewbalance.plans.roster import CREW_MONTH_KEYS, PLACEMENT_COLUMNS, load_entries
from crewbalance.plans.schedule import dated_lines
from crewbalance.sources.storage import materialize
from crewbalance.sources.tables import load_schedule

HELD_OUT_MONTHS = 2

# Monthly flight activity features. Peers are all active crew with the same placement, regardless of status.
ACTIVITY_FEATURES = {
    "log_hours": "log(hours)",
    "log_peer_ratio": "log(hours / peer_hours)",
    "log_days": "log(flying_days)",
    "weekend_share": "weekend_lines / (lines + 1)",
}
FEATURES = (
    *ACTIVITY_FEATURES,
    *(f"recent_{name}" for name in ACTIVITY_FEATURES),
    "is_senior",
)


def build_crew_month_features(entries: DataFrame) -> DataFrame:
    """Return one row per rostered crew month with flight hours, containing `FEATURES` and the `excluded` label."""
    active_crew = materialize(entries.filter("is_first AND hundredths > 0"))
    peer_keys = ("period", *PLACEMENT_COLUMNS)
    peer_averages = active_crew.groupBy(*peer_keys).agg(
        expr("sum(hundredths) / (100 * count(*)) AS peer_hours")
    )
    rolling_window = Window.partitionBy("crew_id").orderBy("period").rowsBetween(-2, 0)
    return (
        join_summary(active_crew, peer_averages, peer_keys)
        .withColumn("hours", expr("hundredths / 100"))
        .withColumns(
            {name: expr(formula) for name, formula in ACTIVITY_FEATURES.items()}
        )
        .withColumns(
            {
                f"recent_{name}": avg(name).over(rolling_window)
                for name in ACTIVITY_FEATURES
            }
        )
        .withColumn("is_senior", expr("if(pos IN ('CPT', 'FA1'), 1, 0)"))
        .selectExpr(*CREW_MONTH_KEYS, "hours", "copies = 0 AS excluded", *FEATURES)
    )


@query
def unlisted_status_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the probability that each active crew member belongs on the manually maintained exclusion list.

    Covers the latest two months. A high score for someone who is not `excluded` suggests a missing entry.
    """
    monthly_activity = (
        dated_lines(load_schedule(spark, tables))
        .groupBy(*CREW_MONTH_KEYS)
        .agg(
            expr("sum(thousandths) AS thousandths"),
            expr("count(*) AS lines"),
            expr("count_if(weekday(flight_date) >= 5) AS weekend_lines"),
            expr("bit_count(bit_or(shiftleft(1L, day(flight_date)))) AS flying_days"),
        )
    )
    features_df = materialize(
        build_crew_month_features(load_entries(spark, tables, flown=monthly_activity))
    )
    is_test = is_held_out(features_df, HELD_OUT_MONTHS)
    score = fit_logistic_regression(features_df.filter(~is_test), FEATURES, "excluded")
    return features_df.filter(is_test).select(
        *CREW_MONTH_KEYS, "hours", "excluded", score.alias("score")
    )
