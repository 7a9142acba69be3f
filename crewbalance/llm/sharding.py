"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Every shard has many virtual nodes on a 64-bit hash ring. A row is assigned to the first node clockwise
from its key's position. If that node's shard is full, the row overflows to the next node clockwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    lag,
    last,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from crewbalance.llm.ordering import prefix_sums
from crewbalance.llm.rows import (
    join_decisions,
    checkpoint_and_free_shuffle,
    restore_input_columns,
    prefix_input_columns,
)
from crewbalance.operators.joins import join_summary

VIRTUAL_NODES = 128
_END_OF_RING = (1 << 63) - 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | str = "text",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard.

    Without `slack`, shard row counts differ by at most one. With it, a shard may exceed the mean by that
    fraction, and fewer rows move when shards or rows are added. Rows with the same key are co-located until
    their shard reaches capacity, so even a heavily skewed key cannot overload a shard.

    Rows are ranked by ring position once. Rows between two virtual nodes are then allocated together as a
    range of ranks, so allocation processes one row per virtual node regardless of table size.

    All null keys are treated as one key. Ties are broken by `doc_id`, nulls first, and duplicate rows each
    get a slot. Long texts are not truncated, and empty input gives empty output. Existing `shard` and `slot`
    columns are replaced.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual nodes must be positive, and the slack not negative"
        )
    keyed = prefix_input_columns(
        docs, key=struct(xxhash64(key).alias("position"), "doc_id")
    )
    key_counts = (
        keyed.groupBy("key")
        .agg(count("*").alias("rows"))
        .withColumn("position", col("key.position"))
    )
    ring = key_counts.unionByName(
        _build_hash_ring(docs.sparkSession, num_shards, virtual_nodes),
        allowMissingColumns=True,
    )
    increments = {
        "rank": coalesce("rows", lit(0)),
        "arc": isnotnull("node").cast("long"),
    }
    ranked = checkpoint_and_free_shuffle(
        prefix_sums(ring, ["position", "node", "key"], **increments)
    )

    total_rows = ranked.agg(F.max("rank")).first()[0]
    balanced_capacity = total_rows // num_shards + (
        col("shard") < total_rows % num_shards
    ).cast("long")
    capacity = (
        ceil(lit((1 + slack) * total_rows / num_shards)) if slack else balanced_capacity
    )
    arcs = (
        ranked.filter("node IS NOT NULL")
        .selectExpr("arc", "node.*", "rank AS end")
        .withColumn("capacity", capacity)
    )
    allocated_keys = join_summary(
        ranked.filter("node IS NULL"), _allocate_arcs_to_shards(arcs), ["arc"]
    )

    rank = col("rank") + col("tie")
    allocation = F.filter("shares", lambda candidate: rank < candidate["end"])[0]
    assigned = join_decisions(
        keyed, allocated_keys.select("key", "rank", "shares")
    ).withColumn("share", allocation)
    return restore_input_columns(
        assigned,
        shard=col("share.shard"),
        slot=col("share.slot") + rank - col("share.first"),
    )


def write_shards(assigned: DataFrame, path: str, file_rows: int = 100_000) -> None:
    """Write Parquet partitioned by shard and range of `file_rows` slots, sorted by slot. `path` must not exist."""
    parts = assigned.withColumn("shard_part", expr(f"slot div {file_rows}"))
    ordered = parts.repartition("shard", "shard_part").sortWithinPartitions(
        "shard", "shard_part", "slot"
    )
    ordered.write.partitionBy("shard", "shard_part").parquet(path)


def _build_hash_ring(
    spark: SparkSession, num_shards: int, virtual_nodes: int
) -> DataFrame:
    """Build the virtual nodes, plus a final sentinel with no shard, whose rows wrap around to the first node."""
    node = expr(
        f"struct(int(id % {num_shards}) AS shard, id div {num_shards} AS replica) AS node"
    )
    nodes = (
        spark.range(num_shards * virtual_nodes)
        .select(node)
        .withColumn("position", xxhash64("node"))
    )
    sentinel = spark.range(1).selectExpr(
        "struct(int(NULL) AS shard, id AS replica) AS node",
        f"{_END_OF_RING} AS position",
    )
    return nodes.unionByName(sentinel)


def _allocate_arcs_to_shards(arcs: DataFrame) -> DataFrame:
    """Return each arc's `shares`: rank ranges from `first` to `end`, with their shard and starting slot.

    Each iteration sends an arc's unassigned rows to the next node whose shard has capacity. A shard accepts
    the lowest replicas first, so the same arcs overflow across runs. Every iteration but the last fills a shard.
    The table has one row per virtual node regardless of data size, so it stays in one partition to avoid shuffles.
    """
    ring_window = Window.partitionBy(col("arc") < 0)
    lookahead_window = ring_window.orderBy(desc("arc"))
    target_window = Window.partitionBy("target").orderBy("replica", "shard")
    available_shard = when(
        expr("shard IS NOT NULL AND load < capacity"),
        struct("shard", "load", "capacity"),
    )
    wraparound_shard = last(available_shard, True).over(
        lookahead_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    pending_rows = col("end") - col("first")
    allocation = expr("struct(first, first + taken AS end, target.shard, slot)")

    initial_state = {
        "first": lag("end", 1, 0).over(ring_window.orderBy("arc")),
        "load": lit(0),
        "shares": array(),
    }
    arcs = arcs.coalesce(1).withColumns(initial_state)
    while True:
        assignments = (
            arcs.withColumn(
                "target",
                coalesce(
                    last(available_shard, True).over(lookahead_window), wraparound_shard
                ),
            )
            .withColumn(
                "slot",
                col("target.load")
                + F.sum(pending_rows).over(target_window)
                - pending_rows,
            )
            .withColumn(
                "taken",
                greatest(least(pending_rows, expr("target.capacity - slot")), lit(0)),
            )
        )
        load_deltas = assignments.groupBy("target.shard").agg(
            F.sum("taken").alias("gained")
        )
        updates = {
            "first": expr("first + taken"),
            "load": expr("load + coalesce(gained, 0)"),
            "shares": concat(
                "shares", array_compact(array(when(col("taken") > 0, allocation)))
            ),
        }
        arcs = checkpoint_and_free_shuffle(
            assignments.join(load_deltas, "shard", "left")
            .withColumns(updates)
            .select(*arcs.columns)
        ).coalesce(1)
        if arcs.filter(pending_rows > 0).isEmpty():
            return arcs.select("arc", "shares")
