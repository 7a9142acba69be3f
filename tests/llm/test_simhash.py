from __future__ import annotations

import random
import string
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from crewbalance.llm.hamming import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
    plan_search,
)
from crewbalance.llm.queries import load_documents, simhash_groups
from crewbalance.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, find_components, create_df

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(codes: set[int], max_distance: int) -> set[frozenset]:
    return find_components(
        (a, b)
        for a, b in combinations(codes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )


def reference_groups(rows: list) -> list[tuple]:
    fingerprints = [(row[0], reference_simhash(row[1])) for row in rows]
    component_by_code = {
        code: members
        for members in reference_components({code for _, code in fingerprints}, 4)
        for code in members
    }

    def get_group_id(code: int) -> int | None:
        return min(
            (
                doc_id
                for doc_id, other_code in fingerprints
                if doc_id is not None
                and other_code in component_by_code.get(code, [code])
            ),
            default=None,
        )

    return [(doc_id, code, get_group_id(code)) for doc_id, code in fingerprints]


def make_clustered_hashes() -> set[int]:
    """Generate hashes by random walks to cover chains, dense clusters and near misses."""
    rng, codes = random.Random(0), set()
    for _ in range(40):
        walk = [rng.getrandbits(64)]
        for _ in range(rng.choice((1, 5, 60))):
            walk.append(
                rng.choice(walk)
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
            )
        codes.update(code - 2**63 for code in walk)
    return codes


def make_near_duplicates() -> list[tuple]:
    words = generate_text(9, 400).split()
    return make_document_rows(
        " ".join([*words[:position], "edit", *words[position + 1 :]])
        for position in range(0, 400, 10)
    )


@pytest.mark.parametrize(
    ("distance", "cell_rows"), [(4, None), (4, 8), (0, None), (7, None)]
)
def test_connected_components_match_brute_force(spark, distance, cell_rows):
    codes = make_clustered_hashes()
    edges = find_hamming_edges(
        create_df(spark, "code long", zip(codes)), distance, cell_rows
    ).collect()
    assert find_components(edges) == reference_components(codes, distance)


def test_thresholds_minimize_cost_with_full_recall():
    costs = list(np.random.default_rng(1).random((3, 50, 5)).cumsum(axis=2))
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for code_index, thresholds in enumerate(allocate_thresholds(costs)):
        total_costs = {
            allocation: sum(
                cost[code_index, t] for cost, t in zip(costs, allocation) if t >= 0
            )
            for allocation in valid_allocations
        }
        assert tuple(thresholds) == min(total_costs, key=total_costs.get)


def test_correlated_bits_share_a_partition():
    cluster_ids = np.arange(64) % 4
    groups = group_correlated_bits((cluster_ids[:, None] == cluster_ids) * 0.8, 4)
    assert sorted(tuple(set(cluster_ids[list(group)])) for group in groups) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_non_selective_partition_is_not_probed(spark):
    rng = random.Random(2)
    codes = [
        rng.getrandbits(31) << 32 | rng.choice((0, 2**32 - 1)) for _ in range(3000)
    ]
    plan = plan_search(create_df(spark, "code long", zip(codes)), 4)
    assert max(plan.partitions[0].bits) < 32
    assert set(plan.thresholds(np.array(codes))[:, 0]) == {-1}


def test_edge_case_rows_match_brute_force(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    actual = near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows), "fingerprint")
    ).collect()
    assert_same_rows(
        ((doc_id, code % 2**64, group_id) for doc_id, code, group_id in actual),
        reference_groups(rows),
    )


def test_query_matches_brute_force(spark, sample):
    expected = reference_groups(load_documents(spark, sample).collect())
    assert_same_rows(
        simhash_groups(spark, sample).collect(),
        ((doc_id, f"{code:016x}", group_id) for doc_id, code, group_id in expected),
    )


def test_deduplication_keeps_one_row_per_group(spark):
    rows = make_edge_case_rows() + make_near_duplicates()
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    expected = {
        (doc_id, code)
        for doc_id, code, group_id in reference_groups(rows)
        if doc_id == group_id
    }
    assert_same_rows(
        ((row.doc_id, reference_simhash(row.text)) for row in deduplicated_rows),
        expected,
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
