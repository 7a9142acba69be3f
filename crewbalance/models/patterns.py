"""Clustering and anomaly detection on each crew month's hours, legs, flying days and night flying.

Means and covariances are computed from exact integer sums, so they are deterministic across runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, sqrt

from crewbalance.analysis.fairness import load_profiled_people
from crewbalance.catalog import query
from crewbalance.models.fitting import assemble_features
from crewbalance.operators.joins import join_summary
from crewbalance.plans.roster import CREW_MONTH_KEYS
from crewbalance.sources.storage import materialize

PATTERN_FEATURES = ("hundredths", "legs", "flying_days", "night_minutes")
FEATURE_INDICES = range(len(PATTERN_FEATURES))
POINTS_PER_TASK = 250_000

# Effectively unlimited: every k-means iteration lowers the cost, so it always converges and should not stop early.
MAX_ITERATIONS = 2**31 - 1

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47
MIN_GROUP_SIZE = 20
MIN_DETERMINANT = 1e-6


def compute_feature_statistics(
    crew_months: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each group's `size`, feature means `mean_i`, and sample covariances `cov_i_j` for i <= j."""

    def build_covariance_sql(x: str, y: str) -> str:
        numerator = f"sum(CAST({x} AS DECIMAL(38, 0)) * {y}) * count(*) - CAST(sum({x}) AS DECIMAL(38, 0)) * sum({y})"
        return f"try_divide(double({numerator}), double(count(*)) * (count(*) - 1))"

    pairs = combinations_with_replacement(FEATURE_INDICES, 2)
    return crew_months.groupBy(*keys).agg(
        expr("count(*) AS size"),
        *(
            expr(f"try_divide(sum({PATTERN_FEATURES[i]}), count(*)) AS mean_{i}")
            for i in FEATURE_INDICES
        ),
        *(
            expr(
                f"{build_covariance_sql(PATTERN_FEATURES[i], PATTERN_FEATURES[j])} AS cov_{i}_{j}"
            )
            for i, j in pairs
        ),
    )


def cluster_patterns(
    crew_months: DataFrame, n_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Add each row's k-means `cluster` and its `distance` to the centroid, in standard deviations."""
    stats = compute_feature_statistics(crew_months, []).first()

    def standardize(i: int, mean: Column | float | None) -> Column:
        variance = stats[f"cov_{i}_{i}"]
        return (
            (col(PATTERN_FEATURES[i]) - mean) / math.sqrt(variance)
            if variance
            else lit(0.0)
        )

    # K-means initialization samples by row position, so partitioning and row order must be deterministic.
    z_scores = {f"z_{i}": standardize(i, stats[f"mean_{i}"]) for i in FEATURE_INDICES}
    partitioned = crew_months.select(
        *CREW_MONTH_KEYS, "hours", *PATTERN_FEATURES
    ).repartition(stats["size"] // POINTS_PER_TASK + 1, *CREW_MONTH_KEYS)
    points = assemble_features(
        materialize(
            partitioned.sortWithinPartitions(*CREW_MONTH_KEYS).withColumns(z_scores)
        ),
        list(z_scores),
    )
    k_means = KMeans(
        k=n_clusters,
        seed=seed,
        tol=5e-3,
        maxIter=MAX_ITERATIONS,
        solver="row",
        predictionCol="cluster",
    )
    clustered = (
        k_means.fit(points).transform(points)
        if stats["size"]
        else points.withColumn("cluster", lit(0))
    )

    centroids = clustered.groupBy("cluster").agg(
        *(
            expr(f"sum({PATTERN_FEATURES[i]}) / count(*) AS mean_{i}")
            for i in FEATURE_INDICES
        )
    )
    distance = sqrt(
        sum(standardize(i, col(f"mean_{i}")) ** 2 for i in FEATURE_INDICES)
    ).alias("distance")
    return join_summary(clustered, centroids, ["cluster"]).select(
        *CREW_MONTH_KEYS, "hours", *PATTERN_FEATURES[1:], "cluster", distance
    )


def with_mahalanobis_scores(crew_months: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `score`, each row's squared Mahalanobis distance from its group's mean.

    The score is null if the group is too small or its covariance matrix is near-singular. Features are
    decorrelated sequentially, as in a Cholesky factorization. The score then reduces to a sum of squares,
    and the product of the residual variances is the covariance determinant.
    """
    stats = compute_feature_statistics(crew_months, keys).withColumn(
        "variances", expr(_diagonal_product())
    )
    for k in FEATURE_INDICES[:-1]:
        remaining_pairs = combinations_with_replacement(FEATURE_INDICES[k + 1 :], 2)
        explained = {
            (i, j): f"try_divide(cov_{k}_{i} * cov_{k}_{j}, cov_{k}_{k})"
            for i, j in remaining_pairs
        }
        stats = stats.withColumns(
            {
                f"cov_{i}_{j}": expr(f"cov_{i}_{j} - {e}")
                for (i, j), e in explained.items()
            }
        )
    is_valid = f"size >= {MIN_GROUP_SIZE} AND try_divide({_diagonal_product()}, variances) >= {MIN_DETERMINANT}"

    scored = join_summary(
        crew_months, stats.withColumn("is_sound", expr(is_valid)), keys
    )
    for i in FEATURE_INDICES:
        explained = "".join(
            f" - try_divide(cov_{k}_{i} * residual_{k}, cov_{k}_{k})"
            for k in FEATURE_INDICES[:i]
        )
        scored = scored.withColumn(
            f"residual_{i}", expr(f"{PATTERN_FEATURES[i]} - mean_{i}{explained}")
        )
    score = " + ".join(
        f"try_divide(residual_{i} * residual_{i}, cov_{i}_{i})" for i in FEATURE_INDICES
    )
    return scored.selectExpr(
        *crew_months.columns, f"if(is_sound, {score}, NULL) AS score"
    )


@query
def workload_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster crew months into five typical work patterns to identify crew with comparable workloads."""
    return cluster_patterns(load_profiled_people(spark, tables))


@query
def workload_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Score how anomalous each crew month's work mix is for its aircraft and crew type, even if its total is normal."""
    group_keys = ("ac", "crew_type")
    return with_mahalanobis_scores(
        load_profiled_people(spark, tables), group_keys
    ).selectExpr(
        *CREW_MONTH_KEYS,
        *group_keys,
        "label_fixed",
        "score",
        f"(score > {ANOMALY_THRESHOLD}) IS TRUE AS anomalous",
    )


def _diagonal_product() -> str:
    return " * ".join(f"cov_{i}_{i}" for i in FEATURE_INDICES)
