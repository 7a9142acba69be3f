"""Repartitioning helpers that scale the number of shuffle partitions with the row count.

Adaptive query execution sizes partitions by compressed bytes. Schedule lines are mostly blank and compress
so well that a single task would otherwise have to sort many millions of them.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from crewbalance.functions import ColumnOrName

ROWS_PER_TASK = 500_000
TASK_ROWS_SETTING = "spark.crewbalance.rowsPerTask"


def estimate_num_partitions(spark: SparkSession, size: int) -> int | None:
    """Return the partition count for `size` rows, or None to defer to Spark if they fit in one partition."""
    num_partitions = math.ceil(
        size / int(spark.conf.get(TASK_ROWS_SETTING, str(ROWS_PER_TASK)))
    )
    return (
        max(num_partitions, spark.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def weighted_row_count(df: DataFrame, weight: int) -> int:
    """Return a `size` that scales up the partition count for rows that need `weight` times the usual memory."""
    spark, size = df.sparkSession, df.count()
    if num_partitions := estimate_num_partitions(spark, size):
        size = num_partitions * int(
            spark.conf.get(TASK_ROWS_SETTING, str(ROWS_PER_TASK))
        )
    return weight * size


def repartition_by_keys(
    df: DataFrame, *keys: ColumnOrName, size: int | None = None
) -> DataFrame:
    """Repartition by `keys` for a window or aggregation. Triggers a count unless `size` provides an estimate."""
    num_partitions = estimate_num_partitions(
        df.sparkSession, df.count() if size is None else size
    )
    return df.repartition(num_partitions, *keys) if num_partitions else df
