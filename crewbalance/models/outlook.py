"""One-month-ahead forecasts of flight hours and overwork risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, greatest, lit

from crewbalance.catalog import query
from crewbalance.config import ABOVE
from crewbalance.models.fitting import (
    fit_linear_regression,
    fit_logistic_regression,
    is_held_out,
)
from crewbalance.plans.cohorts import load_people
from crewbalance.plans.roster import CREW_MONTH_KEYS
from crewbalance.sources.storage import materialize

HELD_OUT_MONTHS = 2
FORECAST_FEATURES = (
    "previous_gap",
    "usual_gap",
    "previous_average",
    "usual_average",
    "calendar_hours",
)
RISK_FEATURES = ("previous_gap", "usual_gap", "share_above", "usual_sd")


def with_history_features(crew_months: DataFrame) -> DataFrame:
    """Build features from prior months only, keeping rows whose crew member was also evaluated the month before.

    `usual_gap` and `share_above` are smoothed with one extra neutral month, which shrinks estimates
    based on a short history towards zero.
    """
    crew_window = "PARTITION BY crew_id ORDER BY period"
    over_history = (
        f"OVER ({crew_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        crew_months.selectExpr(
            *CREW_MONTH_KEYS,
            "hours",
            f"label_fixed = '{ABOVE}' AS was_above",
            f"lag(period) OVER ({crew_window}) AS previous_period",
            f"lag(hours) OVER ({crew_window}) AS previous_hours",
            f"lag(average) OVER ({crew_window}) AS previous_average",
            f"lag(excess) OVER ({crew_window}) / 100 AS previous_gap",
            f"sum(excess) {over_history} / 100 / (count(*) {over_history} + 1) AS usual_gap",
            f"count_if(label_fixed = '{ABOVE}') {over_history} / (count(*) {over_history} + 1) AS share_above",
            f"avg(average) {over_history} AS usual_average",
            f"avg(sd) {over_history} AS usual_sd",
        )
        .filter("add_months(previous_period, 1) = period")
        .withColumn(
            "calendar_hours",
            expr("usual_average * (day(last_day(period)) * 12 / 365 - 1)"),
        )
    )


def forecast_hours(crew_months: DataFrame) -> DataFrame:
    train_df, test_df = _split(crew_months)
    forecast = fit_linear_regression(
        train_df,
        FORECAST_FEATURES,
        "hours",
        fallback=expr("previous_average + usual_gap"),
    )
    return test_df.select(
        *CREW_MONTH_KEYS,
        "hours",
        "previous_hours",
        greatest(forecast, lit(0.0)).alias("forecast"),
    )


def predict_overwork(crew_months: DataFrame) -> DataFrame:
    train_df, test_df = _split(crew_months)
    return test_df.select(
        *CREW_MONTH_KEYS,
        "was_above",
        fit_logistic_regression(train_df, RISK_FEATURES, "was_above").alias("risk"),
    )


@query
def hours_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Forecast each crew member's hours for the latest two months from the preceding months.

    Uses a linear regression on the crew member's history and the month's length. `hours` is the actual value.
    """
    return forecast_hours(load_people(spark, tables))


@query
def overwork_risk(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each crew member's probability of being labelled above their peers in the latest two months.

    Uses a logistic regression on the crew member's history. `was_above` is the actual outcome.
    """
    return predict_overwork(load_people(spark, tables))


def _split(crew_months: DataFrame) -> tuple[DataFrame, DataFrame]:
    features_df = materialize(with_history_features(crew_months))
    is_test = is_held_out(crew_months, HELD_OUT_MONTHS)
    return features_df.filter(~is_test), features_df.filter(is_test)
