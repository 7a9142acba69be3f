"""Registry of queries that can be run by name on a folder of tables."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]
AnyQuery = TypeVar("AnyQuery", bound=Query)

_PACKAGES = ("plans", "jobs", "audits", "analysis", "models")
_QUERIES: dict[str, Query] = {}


def query(function: AnyQuery) -> AnyQuery:
    """Register a `(spark, tables)` function under its name and return it unchanged."""
    _QUERIES[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    for name in _PACKAGES:
        package = import_module(f"crewbalance.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_QUERIES.items()))
