"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampNTZType

from crewbalance.functions import quote_identifier
from crewbalance.sources.storage import materialize

BROADCAST_SETTING = "spark.crewbalance.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampNTZType)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table of any size so that adaptive query execution can split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle. A lookup that was
    aggregated on the join keys would skip its shuffle and pin each hot key to one task. Null-safe
    equality requires a different partitioning from the aggregate, which forces the shuffle. Null keys
    therefore match each other; filter them out of the lookup if they should not.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a per-group summary, which is usually small, onto every row of `df`.

    The summary's size is measured as it is materialized. A small summary is broadcast to avoid
    shuffling `df`; a larger one is joined like any other lookup.
    """
    return join_lookup(df, materialize_with_join_hint(summary), keys, how)


def materialize_with_join_hint(summary: DataFrame, hashed: bool = False) -> DataFrame:
    """Materialize the summary and add a broadcast hint if its observed size is within the threshold.

    With `hashed`, a larger summary gets a shuffle hash join hint: each task holds its partition of the
    summary in memory, which avoids sorting the other side of the join.
    """
    observation = Observation()
    summary = materialize(
        summary.observe(
            observation,
            expr(f"coalesce(sum({_estimate_row_bytes(summary)}), 0) AS bytes"),
        )
    )
    max_broadcast_bytes = int(
        summary.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    if observation.get["bytes"] <= max_broadcast_bytes:
        return broadcast(summary)
    return summary.hint("shuffle_hash") if hashed else summary


def _estimate_row_bytes(df: DataFrame) -> str:
    """Return a SQL expression for an upper estimate of a row's in-memory size in bytes."""
    fields = df.schema.fields
    length_exprs = [
        f"coalesce(octet_length(CAST({quote_identifier(field.name)} AS STRING)), 0)"
        for field in fields
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return " + ".join([f"{24 * len(fields)}L", *length_exprs])
