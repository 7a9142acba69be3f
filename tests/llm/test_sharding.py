from __future__ import annotations

import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import xxhash64

from crewbalance.llm.queries import load_documents, shard_assignments
from crewbalance.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_document_rows,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_rows, collect_sorted_tuples

ROWS = make_document_rows(f"text {number}" for number in range(4001))


def assert_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard) and sum(
        map(len, slots_by_shard)
    ) == len(rows)
    assert max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1


@pytest.mark.parametrize(
    ("slack", "room"), [(0.0, [72] * 3 + [71] * 4), (0.25, [90] * 7)]
)
def test_shard_assignments_match_sequential_reference(spark, slack, room):
    docs = documents(
        spark,
        make_document_rows(["hot"] * 200 + [str(number) for number in range(300)]),
    )
    nodes_df = spark.range(7 * 4).selectExpr(
        "int(id % 7) AS shard", "id div 7 AS replica"
    )
    ring = collect_sorted_tuples(
        nodes_df.select(xxhash64("shard", "replica"), "replica", "shard")
    )
    node_hashes = [node_hash for node_hash, _, _ in ring]
    doc_hashes = collect_sorted_tuples(docs.select(xxhash64("text"), "doc_id"))
    rows = [
        (bisect_left(node_hashes, doc_hash), doc_id) for doc_hash, doc_id in doc_hashes
    ]
    rows.sort(key=lambda row: ring[row[0]][1:] if row[0] < len(ring) else ())
    loads, expected = Counter(), {}
    while len(expected) < len(rows):
        full_shards = {shard for shard in loads if loads[shard] == room[shard]}
        for ring_index, doc_id in rows:
            shard = next(
                shard
                for _, _, shard in ring[ring_index:] + ring
                if shard not in full_shards
            )
            if doc_id not in expected and loads[shard] < room[shard]:
                expected[doc_id] = (doc_id, shard, loads[shard])
                loads[shard] += 1
    assigned_df = assign_shards(docs, 7, slack=slack, virtual_nodes=4)
    assert_same_rows(
        assigned_df.select("doc_id", "shard", "slot").collect(), expected.values()
    )


def test_adding_a_shard_reassigns_few_rows(spark):
    before, after = (
        collect_sorted_tuples(
            assign_shards(documents(spark, ROWS), num_shards), "doc_id", "shard"
        )
        for num_shards in (10, 11)
    )
    assert len(set(after) - set(before)) < 2 * len(ROWS) / 11


def test_duplicate_texts_are_colocated_unless_shard_is_full(spark):
    rows = assign_shards(documents(spark, ROWS * 3), 10).collect()
    assert_balanced_and_contiguous(rows, 10)
    assert (
        sum(
            len({row.shard for row in duplicates}) > 1
            for duplicates in group_rows(rows, "text").values()
        )
        < 10
    )


@pytest.mark.parametrize("shards", [3, 40])
def test_handles_edge_case_rows(spark, shards):
    rows = assign_shards(
        with_conflicting_columns(documents(spark, make_edge_case_rows()), "SHARD"),
        shards,
    ).collect()
    assert_same_rows((row[:3] for row in rows), make_edge_case_rows())
    assert_balanced_and_contiguous(rows, shards)
    assert_conflicting_columns_preserved(rows)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ROWS[:100]), 2),
        str(tmp_path / "shards"),
        file_rows=30,
    )
    partition_df = spark.read.parquet(str(tmp_path / "shards/shard=1/shard_part=1"))
    assert [row.slot for row in partition_df.collect()] == list(range(30, 50))


def test_query_balances_shards_and_reports_document_metadata(spark, sample):
    rows = shard_assignments(spark, sample).collect()
    assert_balanced_and_contiguous(rows, 40)
    texts = [
        (doc.doc_id, doc.text.encode())
        for doc in load_documents(spark, sample).collect()
    ]
    assert_same_rows(
        (row[:4] for row in rows),
        ((doc_id, len(text) + 16, zlib.crc32(text), "rows") for doc_id, text in texts),
    )


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
