"""SparkSession setup with the required job configuration, and a thread pool for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to `spark-submit`."""
    return (
        SparkSession.builder.appName("crewbalance")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


class JobPool(ThreadPoolExecutor):
    """Thread pool for independent Spark jobs, which inherit the caller's job group, tags and scheduler pool."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__()
        self._spark = spark

    def submit(self, fn: Callable, /, *args: Any, **kwargs: Any) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(fn), *args, **kwargs
        )
