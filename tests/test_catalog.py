"""Check every query against its SQL definition, on empty input, and for forbidden physical plan operators."""

from __future__ import annotations

import pytest

from crewbalance.catalog import all_queries
from crewbalance.definitions import definition, has_definition
from tests.support import assert_matches_sql, get_final_plan

QUERIES = all_queries()
CASES = [
    (name, dataset)
    for name in QUERIES
    for dataset in (
        ("sample", "awkward", "empty") if has_definition(name) else ("empty",)
    )
]
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def check_query(spark, name: str, tables_dir: str) -> None:
    result_df = QUERIES[name](spark, tables_dir)
    if has_definition(name):
        assert_matches_sql(result_df, tables_dir, definition(name))
    else:
        assert result_df.collect() == []
    assert_no_forbidden_operators(get_final_plan(result_df))


def assert_no_forbidden_operators(plan: str) -> None:
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plan] == []


def test_every_query_has_docstring():
    assert [name for name, query_fn in QUERIES.items() if not query_fn.__doc__] == []
