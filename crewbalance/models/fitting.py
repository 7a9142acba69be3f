"""Linear and logistic models, fitted with MLlib and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, expr, lit

from crewbalance.sources.stored import get_distinct_months

# A small ridge penalty keeps the fit well defined when features are constant or collinear.
RIDGE_REG_PARAM = 1e-3

# Distributed floating-point sums vary slightly between runs, so round coefficients to this many
# significant digits for reproducibility.
COEFFICIENT_DIGITS = 6


def is_held_out(df: DataFrame, months: int) -> Column:
    """Return a predicate for rows whose `period` is among the latest `months` periods of `df`."""
    latest_months = get_distinct_months(df)[-months:]
    return (
        col("period") >= lit(latest_months[0].isoformat()).cast("date")
        if latest_months
        else lit(False)
    )


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[str], target: str, fallback: Column
) -> Column:
    """Fit a linear regression on `target` and return its prediction as a column expression.

    Return `fallback` if there are too few training rows or the target is constant.
    """
    n_rows, is_constant = train_df.agg(
        count("*"), F.min(target) == F.max(target)
    ).first()
    if n_rows < len(features) + 2 or is_constant:
        return fallback
    model = LinearRegression(solver="normal", regParam=RIDGE_REG_PARAM).fit(
        _prepare_training_data(train_df, features, target)
    )
    return _build_linear_predictor(model, features)


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[str], target: str
) -> Column:
    """Fit a logistic regression on the boolean `target` and return its probability as a column expression.

    Return the Laplace-smoothed positive rate if either class is missing from the training data.
    """
    n_rows, n_positive = train_df.agg(count("*"), count_if(target)).first()
    if n_positive in (0, n_rows):
        return lit((n_positive + 1) / (n_rows + 2))
    model = LogisticRegression(regParam=RIDGE_REG_PARAM, tol=1e-4).fit(
        _prepare_training_data(train_df, features, target)
    )
    return 1 / (1 + exp(-_build_linear_predictor(model, features)))


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(df)


def _prepare_training_data(
    train_df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    return assemble_features(train_df, features).select(
        "features", col(target).cast("double").alias("label")
    )


def _build_linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[str]
) -> Column:
    terms = zip([model.intercept, *model.coefficients.toArray()], ["1", *features])
    return expr(
        " + ".join(
            f"{weight:.{COEFFICIENT_DIGITS - 1}e} * {name}" for weight, name in terms
        )
    )
