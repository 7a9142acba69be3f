"""Exact order statistics from value counts.

Hours have two decimal places, so their cardinality stays low regardless of group size. Counting
values uses partial aggregation, and only the aggregated rows need to be sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def build_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and value, with its count as `ties` and the columns from `with_cumulative_counts`."""
    return with_cumulative_counts(
        df.groupBy(*keys, value_col).agg(expr("count(*) AS ties"), *aggregates),
        keys,
        value_col,
    )


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `before`, the exclusive cumulative count in `value_col` order, and `size`, the group's total count."""
    window_prefix = f"PARTITION BY {', '.join(keys)} ORDER BY {value_col} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return counts.withColumns(
        {
            "before": expr(f"sum(ties) OVER ({window_prefix} CURRENT ROW) - ties"),
            "size": expr(f"sum(ties) OVER ({window_prefix} UNBOUNDED FOLLOWING)"),
        }
    )


def value_at_rank(value_col: str, rank_sql: str) -> Column:
    """Return an aggregate for the value at a zero-based rank in the group. `rank_sql` is a SQL expression."""
    return F.max(expr(f"if(before <= {rank_sql}, {value_col}, NULL)"))
