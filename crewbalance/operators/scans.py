"""Order-dependent operators that avoid processing all rows of a key in a single task.

Each key's rows are split into blocks that are scanned independently. The values carried over from
preceding blocks come from a second, much smaller scan over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, shiftright, spark_partition_id

from crewbalance.functions import ColumnOrName
from crewbalance.operators.tasks import repartition_by_keys, estimate_num_partitions
from crewbalance.sources.storage import materialize

BLOCK_BITS = 15
BLOCK_SETTING = "spark.crewbalance.blockBits"

# Spark pads part-file numbers to five digits; beyond that, file names would not sort in row order.
MAX_FILES = 100_000


def get_block_id(position: str, block_bits: int = BLOCK_BITS) -> Column:
    """Return the block ID for a position. With unique positions, a block has at most 2 ** block_bits rows."""
    return shiftright(position, block_bits)


def with_block_id(rows: DataFrame, position: str) -> DataFrame:
    """Add the `_block` ID used by `forward_fill`. Filled rows can be grouped by block and key without a shuffle."""
    return rows.withColumn("_block", _get_fill_block_id(rows, position))


def last_values(columns: Sequence[str], position: str) -> list[Column]:
    """Return aggregate expressions for the last non-null value of each column."""
    return [
        expr(f"max_by({name}, if({name} IS NULL, NULL, {position})) AS {name}")
        for name in columns
    ]


def compute_block_ends(
    rows: DataFrame, columns: Sequence[str], key: str, position: str
) -> tuple[DataFrame, int]:
    """Materialize each block's last position and last non-null values, and count the input rows in the same pass."""
    block_id = _get_fill_block_id(rows, position)
    observation = Observation()
    if _has_string_columns(rows, columns):
        # Spark uses sort-based aggregation for strings. Pre-sorting keeps the block ID out of the buffered rows.
        rows = rows.sortWithinPartitions(key, block_id)
    block_ends_df = materialize(
        rows.groupBy(key, block_id)
        .agg(
            F.max(position).alias(position),
            *last_values(columns, position),
            expr("count(*) AS _rows"),
        )
        .observe(observation, expr("coalesce(sum(_rows), 0) AS size"))
        .select(key, position, *columns)
    )
    return block_ends_df, observation.get["size"]


def forward_fill(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    position: str,
    block_bits: int | None = None,
    *,
    ends: DataFrame | None = None,
    size: int | None = None,
) -> DataFrame:
    """Replace each null with the column's last non-null value for the same key, ordered by `position`.

    `position` must be an integer that is unique within the key; gaps are allowed. Neither `key` nor `position`
    may be null. A block spans 2 ** `block_bits` positions, with the default taken from the session config. If
    gaps are that wide, increase `block_bits` by log2 of the gap size. Otherwise each row becomes its own block
    and the second scan is no longer small.

    Pass `ends` and `size` from `compute_block_ends`, which uses the session's block size, to read the input only once.
    """
    blocks_df, carry_df = _compute_blocks_and_carry(
        rows, columns, key, position, block_bits, ends
    )
    fill_window = (
        f"PARTITION BY _block, {key} ORDER BY {position} ROWS UNBOUNDED PRECEDING"
    )
    return (
        repartition_by_keys(blocks_df, "_block", key, size=size)
        .withColumns(
            {c: expr(f"last({c}, true) OVER ({fill_window})") for c in columns}
        )
        .join(carry_df, ["_block", key], "left")
        .select(
            *(
                expr(f"coalesce({c}, _carried_{c}) AS {c}") if c in columns else c
                for c in rows.columns
            )
        )
    )


def forward_fill_in_order(
    rows: DataFrame, columns: Sequence[str], key: str, position: str
) -> DataFrame:
    """Forward-fill and sort by key and position in a single shuffle, leaving the result ready to write.

    Blocks are range-partitioned, and each block's carry-over values are prepended as a seed row.
    """
    blocks_df, carry_df = _compute_blocks_and_carry(rows, columns, key, position)
    seeded_df = blocks_df.unionByName(
        carry_df.toDF("_block", key, *columns), allowMissingColumns=True
    )
    fill_window = (
        f"PARTITION BY {key}, _block ORDER BY {position} ROWS UNBOUNDED PRECEDING"
    )
    return (
        repartition_in_order(seeded_df, key, "_block", size=rows.count())
        .withColumns(
            {c: expr(f"last({c}, true) OVER ({fill_window})") for c in columns}
        )
        .filter(f"{position} IS NOT NULL")
        .sortWithinPartitions(key, "_block", position)
        .drop("_block")
    )


def repartition_in_order(
    rows: DataFrame, *order: ColumnOrName, size: int = 0
) -> DataFrame:
    """Range-partition by `order`, capping the partition count so that output file names sort in that order.

    If the row count is passed as `size`, the number of partitions scales with it instead of the partition size.
    """
    if num_partitions := estimate_num_partitions(rows.sparkSession, size):
        return rows.repartitionByRange(min(num_partitions, MAX_FILES), *order)
    exceeds_max_files = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) > MAX_FILES
    )
    return rows.repartitionByRange(*([MAX_FILES] if exceeds_max_files else []), *order)


def assign_range_blocks(
    rows: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Assign rows to evenly sized blocks by range partitioning, for any sort key with no natural block boundaries.

    The result is materialized because range boundaries are sampled and must be identical in all later scans.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(name, spark_partition_id())
    )


def with_running_sum(
    rows: DataFrame,
    amount: Column,
    name: str,
    *,
    keys: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add the running sum of `amount` per key, including the current row.

    Each key's rows are ordered by the `blocks` columns, then by `order`, and must have no ties.
    Key and block columns must not be null.
    """
    running_window = (
        Window.partitionBy(*keys, *blocks)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carry_window = (
        Window.partitionBy(*keys)
        .orderBy(*blocks)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        rows.groupBy(*keys, *blocks)
        .agg(F.sum(amount).alias("_carried"))
        .withColumn("_carried", coalesce(F.sum("_carried").over(carry_window), lit(0)))
    )
    return (
        rows.withColumn(name, F.sum(amount).over(running_window))
        .join(carry_df, [*keys, *blocks], "left")
        .select(*rows.columns, expr(f"{name} + _carried AS {name}"))
    )


def _get_fill_block_id(
    rows: DataFrame, position: str, block_bits: int | None = None
) -> Column:
    if block_bits is None:
        block_bits = int(rows.sparkSession.conf.get(BLOCK_SETTING, str(BLOCK_BITS)))
    return get_block_id(position, block_bits)


def _has_string_columns(rows: DataFrame, columns: Sequence[str]) -> bool:
    return any(dtype == "string" for name, dtype in rows.dtypes if name in columns)


def _compute_blocks_and_carry(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    position: str,
    block_bits: int | None = None,
    ends: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with `_block` added and, per block, the last non-null values of the key's preceding blocks."""
    block_id = _get_fill_block_id(rows, position, block_bits)
    blocks_df = rows.withColumn("_block", block_id)
    carry_window = f"PARTITION BY {key} ORDER BY _block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    source_df = blocks_df.select("_block", key, position, *columns)
    if ends is not None:
        source_df = ends.withColumn("_block", block_id)
    elif _has_string_columns(rows, columns):
        # Spark uses sort-based aggregation for strings, so first collapse each block's all-null rows into one.
        non_null_df = source_df.filter(" OR ".join(f"{c} IS NOT NULL" for c in columns))
        source_df = non_null_df.unionByName(
            blocks_df.select("_block", key).distinct(), allowMissingColumns=True
        )
    carry_df = (
        source_df.groupBy("_block", key)
        .agg(*last_values(columns, position))
        .selectExpr(
            "_block",
            key,
            *(
                f"last({c}, true) OVER ({carry_window}) AS _carried_{c}"
                for c in columns
            ),
        )
    )
    return blocks_df, carry_df
