"""Format reply trees as chat transcripts, with a loss mask over the assistant's messages.

Each turn is written as `<turn>ROLE<text>TEXT</turn>` plus a newline. If a role or text contains one of these
three markers, it is escaped with a backslash after the `<`, in addition to any already there. Content therefore
cannot open or close a turn, escaping is reversible, and all other text is unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    isnotnull,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split_part,
    struct,
    transform,
    when,
)

from crewbalance.functions import ColumnOrName
from crewbalance.llm.rows import checkpoint_and_free_shuffle

OPEN = "<turn>"
SAYS = "<text>"
CLOSE = "</turn>\n"
_REST_OF_MARKER = r"(?=\\*+(?:turn|text|/turn)>)"


def format_reply_trees(
    messages: DataFrame,
    max_branches: int | None = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Build a transcript for each of a conversation's top `max_branches` root-to-leaf paths, or for all if None.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked by highest
    mean score, then greatest depth, then leaf ID. The result has `conv_id`, `branch` (1-based), `leaf_id`,
    `score`, the transcript as `formatted`, and `loss_spans`: the 0-based offsets and lengths of the escaped
    texts of `trained_roles`, in both code points and UTF-8 bytes.

    Null roles and texts default to empty strings, null scores default to 0, and null is a valid conversation ID.
    A message with a null or missing parent is a root. Messages in a cycle, and their descendants, have no root
    and are dropped. Rows are deduplicated by message ID (including null), keeping the highest score. Long texts
    are not truncated. Empty input produces empty output, and extra columns are ignored.
    """
    content = struct(
        coalesce(col("score").cast("double"), lit(0.0)).alias("score"),
        when(isnotnull("parent_id"), _node_key("parent_id")).alias("parent"),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    deduplicated = messages.groupBy(_node_key("message_id").alias("node")).agg(
        F.max(content).alias("content")
    )
    tree = checkpoint_and_free_shuffle(deduplicated.select("node", "content.*"))
    rooted_nodes, ancestor_tables = _build_ancestor_tables(tree)

    leaves = rooted_nodes.join(
        tree.select(col("parent").alias("node")).distinct(), "node", "left_anti"
    )
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        desc("score"), desc("depth"), "node.id"
    )
    ranked = leaves.withColumn("score", expr("total / depth")).withColumn(
        "branch", F.row_number().over(rank_window)
    )
    top_leaves = (
        ranked if max_branches is None else ranked.filter(col("branch") <= max_branches)
    )

    path = struct("node.conv_id", "branch", col("node.id").alias("leaf_id"))
    path_nodes = _expand_paths(
        top_leaves.select(path.alias("path"), "score", "node", "depth"), ancestor_tables
    )
    return _build_transcripts(
        path_nodes.join(tree.drop("score"), "node"), trained_roles
    )


def as_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert flat conversations (`conv_id`, `turn`, `role`, `text`) to linear reply trees.

    Each row's parent is the previous row, and no rows are dropped. Null turns sort last, and ties are
    broken by role and text.
    """
    sort_keys = (asc_nulls_last(name) for name in ("turn", "role", "text"))
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    numbered = turns.select("conv_id", "role", "text", row_number.alias("message_id"))
    return numbered.withColumns(
        {"parent_id": expr("nullif(message_id - 1, 0)"), "score": lit(0.0)}
    )


def escape(text: ColumnOrName) -> Column:
    return regexp_replace(text, f"<{_REST_OF_MARKER}", r"<\\")


def unescape(text: ColumnOrName) -> Column:
    return regexp_replace(text, rf"<\\{_REST_OF_MARKER}", "<")


def read_turns(transcript: ColumnOrName) -> Column:
    """Parse a transcript into an array of turns, each with its unescaped `role` and `text`."""

    def parse_turn(turn: Column) -> Column:
        role, text = (
            unescape(split_part(turn, lit(SAYS), lit(part))) for part in (1, 2)
        )
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        regexp_extract_all(transcript, lit(f"(?s){OPEN}(.*?){CLOSE}")), parse_turn
    )


def read_trained_texts(transcript: str, loss_spans: str) -> Column:
    """Extract and unescape the texts covered by a transcript's loss mask."""

    def extract_spans(data: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: data.substr(span["byte_start"] + 1, span["byte_length"]),
        )

    segments = transform(array(col(transcript).cast("binary")), extract_spans)[0]
    return transform(segments, lambda segment: unescape(segment.cast("string")))


def _node_key(id_column: str) -> Column:
    return struct("conv_id", col(id_column).alias("id"))


def _build_ancestor_tables(tree: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's `depth` and `total` score from its root, plus ancestor tables for 1, 2, 4, ... levels up.

    Uses pointer jumping: each self-join doubles the distance covered by nodes that have not reached a root.
    If an iteration resolves no nodes, the remaining ones are in or below a cycle.
    """
    current = tree.selectExpr("node", "parent AS up", "1L AS depth", "score AS total")
    resolved = []
    ancestor_tables = []
    unresolved_count = None
    while True:
        all_nodes = reduce(DataFrame.unionByName, resolved, current)
        resolved.append(current.filter("up IS NULL"))
        unresolved = current.filter("up IS NOT NULL")
        previous_count = unresolved_count
        unresolved_count = unresolved.count()
        if unresolved_count in (0, previous_count):
            return reduce(DataFrame.unionByName, resolved), ancestor_tables
        ancestor_tables.append(unresolved.select("node", "up"))
        ancestors = all_nodes.toDF("up", "further", "more_depth", "more_total")
        current = checkpoint_and_free_shuffle(
            unresolved.join(ancestors, "up", "left").selectExpr(
                "node",
                "further AS up",
                "depth + nvl(more_depth, 0) AS depth",
                "total + nvl(more_total, 0) AS total",
            )
        )


def _expand_paths(path_nodes: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand each leaf into all nodes on its path. Binary lifting visits each ancestor exactly once."""
    for power, ancestors in reversed(list(enumerate(ancestor_tables))):
        node_and_ancestor = f"array(struct(node, depth), struct(up AS node, depth - {1 << power} AS depth))"
        path_nodes = (
            path_nodes.join(ancestors, "node", "left")
            .selectExpr("path", "score", f"inline({node_and_ancestor})")
            .filter("depth > 0")
        )
    return path_nodes


def _build_transcripts(turns: DataFrame, trained_roles: Sequence[str]) -> DataFrame:
    turn_parts = turns.select(
        "path",
        "score",
        "depth",
        col("role").isin(*trained_roles).alias("trained"),
        concat(lit(OPEN), escape("role"), lit(SAYS)).alias("head"),
        escape("text").alias("body"),
    )
    path_window = Window.partitionBy("path").orderBy("depth")
    span_fields = []
    for prefix, length_fn in (("", F.length), ("byte_", octet_length)):
        length = length_fn("body")
        end_offset = (
            F.sum(length_fn("head") + length + len(CLOSE)).over(path_window).cast("int")
        )
        span_fields += [
            (end_offset - length - len(CLOSE)).alias(f"{prefix}start"),
            length.alias(f"{prefix}length"),
        ]
    line = struct("depth", concat("head", "body", lit(CLOSE)).alias("line"))
    return (
        turn_parts.withColumn("span", when(col("trained"), struct(*span_fields)))
        .groupBy("path")
        .agg(
            F.max("score").alias("score"),
            array_join(sort_array(collect_list(line))["line"], "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
        .select("path.*", "score", "formatted", "loss_spans")
    )
