"""Merge and extend repeats found in individual segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, groupby, islice, pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from crewbalance.llm.arrays import iter_rows
from crewbalance.llm.rows import checkpoint_and_free_shuffle
from crewbalance.operators.joins import join_lookup

_FIRST_REACH, _REACH_GROWTH = 64, 8
_BATCH_ROWS = 10_000
_MEMBERS_SCHEMA = "branch binary, first_branch binary, gain long, occurrences long"


def merge_overlaps(spans: DataFrame, group_column: str) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) spans within each group."""
    window = Window.partitionBy(group_column).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.select(
            group_column, "start", "end", (col("start") > previous_max_end).alias("gap")
        )
        .withColumn("run", count_if("gap").over(window))
        .groupBy(group_column, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def extend_repeats(seeds: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Extend seeds of `length` bytes into maximal repeats and return every occurrence of each.

    `seeds` has one row per occurrence: the seed's `digest`, the document `key` and the `start` offset. Each
    iteration reads further right and splits every group into branches with identical continuations. A repeat
    ends where branches diverge. A branch with two or more occurrences is extended with a longer lookahead
    (`reach`), unless they all have the same preceding byte.
    """
    active_seeds = seeds
    results = []
    reach = _FIRST_REACH
    while not results or not active_seeds.isEmpty():
        occurrences = checkpoint_and_free_shuffle(
            _with_context_bytes(active_seeds, texts, length, reach)
        )
        common_left_byte = expr(
            "if(min(before) = max(before), min(before), X'') AS before"
        )
        branches = checkpoint_and_free_shuffle(
            occurrences.groupBy("digest", "tail", "branch").agg(
                count("*").alias("times"), common_left_byte
            )
        )
        sorted_branches = branches.repartition("digest").sortWithinPartitions(
            "digest", "tail"
        )
        members = checkpoint_and_free_shuffle(
            sorted_branches.mapInArrow(
                partial(_iter_member_batches, reach=reach), _MEMBERS_SCHEMA
            )
        )
        results.append(
            join_lookup(occurrences, members, ["branch"], "inner").withColumn(
                "length", col("gain") + length
            )
        )
        active_branches = branches.filter(
            f"times > 1 AND length(before) = 0 AND length(tail) = {reach}"
        ).select("branch")
        active_occurrences = join_lookup(
            occurrences, active_branches, ["branch"], "inner"
        )
        active_seeds = checkpoint_and_free_shuffle(
            active_occurrences.selectExpr("branch AS digest", "key", "start")
        )
        length = length + reach
        reach = reach * _REACH_GROWTH
    return reduce(DataFrame.unionByName, results).select(
        xxhash64("first_branch", "length").alias("group_id"),
        "length",
        "occurrences",
        "key",
        "start",
    )


def _with_context_bytes(
    occurrences: DataFrame, texts: DataFrame, length: int, reach: int
) -> DataFrame:
    """Add the byte `before` each occurrence, if any, the `tail` after it, and a digest identifying its `branch`."""
    occurrences_by_doc = occurrences.groupBy("key").agg(
        collect_list(struct("digest", "start")).alias("places")
    )
    with_context = occurrences_by_doc.join(texts, "key").selectExpr(
        "key",
        f"""inline(transform(places, place -> struct(
            place.digest AS digest,
            place.start AS start,
            substring(text, int(place.start), int(least(place.start, 1))) AS before,
            substring(text, int(place.start + {length + 1}), {reach}) AS tail)))""",
    )
    return with_context.withColumn("branch", unhex(sha2(concat("digest", "tail"), 256)))


def _iter_member_batches(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    groups = groupby(iter_rows(batches), lambda row: row["digest"])
    members = (
        member for _, branches in groups for member in _scan_branches(branches, reach)
    )
    while rows := list(islice(members, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows)


def _scan_branches(branches: Iterable[dict], reach: int) -> Iterator[dict]:
    """Yield the branches of each maximal repeat ending within `reach`, using a stack scan of one group's sorted tails.

    A range of branches from `left_maximal_index` or earlier through the current one has no common preceding byte.
    """
    branch_ids = []
    stack = [(-1, 0, 0)]
    running_count = 0
    left_maximal_index = -1
    previous_left_byte = None
    for index, (row, next_row) in enumerate(pairwise(chain(branches, [None]))):
        if not row["before"]:
            left_maximal_index = index
        elif row["before"] != previous_left_byte:
            left_maximal_index = index - 1
        branch_ids.append(row["branch"])
        stack.append((len(row["tail"]), index, running_count))
        running_count = running_count + row["times"]
        previous_left_byte = row["before"]
        lcp_length = (
            len(commonprefix([row["tail"], next_row["tail"]])) if next_row else -1
        )
        while stack[-1][0] > lcp_length:
            extension, start_index, start_count = stack.pop()
            if (
                extension < reach
                and running_count - start_count > 1
                and start_index <= left_maximal_index
            ):
                repeat = {
                    "first_branch": branch_ids[start_index],
                    "gain": extension,
                    "occurrences": running_count - start_count,
                }
                yield from (
                    {"branch": branch_id, **repeat}
                    for branch_id in branch_ids[start_index:]
                )
            if stack[-1][0] < lcp_length:
                stack.append((lcp_length, start_index, start_count))
