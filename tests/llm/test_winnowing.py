from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewbalance.llm.queries import fingerprint_likeness, load_documents
from crewbalance.llm.winnowing import (
    KGRAM_SIZE,
    WINDOW_SIZE,
    Winnower,
    compare_with_edited_copies,
    fingerprint_documents,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

SMALL_WINNOWER = Winnower(3, 5)
DEFAULT_WINNOWER = Winnower()


def reference_winnow(winnower: Winnower, data: bytes) -> list[tuple[int, int]]:
    """Select fingerprints by brute force, hashing each k-gram and scanning each window independently."""
    kgrams = (
        [
            data[pos : pos + winnower.gram]
            for pos in range(max(len(data) - winnower.gram + 1, 1))
        ]
        if data
        else []
    )
    hashes = [
        int(winnower.gram_hashes(np.frombuffer(kgram, np.uint8))[0]) for kgram in kgrams
    ]
    positions = range(len(hashes))
    windows = [
        positions[pos : pos + winnower.window]
        for pos in positions[: max(len(positions) - winnower.window + 1, 1)]
    ]
    return [
        (hashes[pos], pos)
        for pos in sorted(
            {min(w, key=lambda pos: (hashes[pos] >> 20, -pos)) for w in windows}
        )
    ]


def select_fingerprints(winnower: Winnower, data: bytes) -> list[tuple[int, int]]:
    selection = winnower.select(data)
    return list(
        zip(selection.hashes.view(np.uint64).tolist(), selection.positions.tolist())
    )


def reference_comparison(rows: list) -> list[tuple]:
    def jaccard(a: str, b: str) -> float:
        left, right = (
            set(DEFAULT_WINNOWER.select(text.encode()).hashes) for text in (a, b)
        )
        return len(left & right) / len(left | right) if left | right else 1.0

    sorted_docs = sorted(
        ((row[0] is not None, row[0], row[1] or "") for row in rows), reverse=True
    )
    results = []
    for (_, doc_id, text), (_, _, next_text) in zip(
        sorted_docs, sorted_docs[1:] + sorted_docs[:1]
    ):
        edited_text = text[: len(text) - len(text) // 3] + next_text[: len(text) // 3]
        digest = hashlib.sha256(edited_text.encode()).hexdigest()
        results.append(
            (
                doc_id,
                len(text),
                digest,
                jaccard(text, edited_text),
                jaccard(text, next_text),
            )
        )
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("ab", max_size=40))
def test_selects_rightmost_minimum_per_window(text):
    assert select_fingerprints(SMALL_WINNOWER, text.encode()) == reference_winnow(
        SMALL_WINNOWER, text.encode()
    )


def test_blockwise_winnowing_of_long_text_matches_reference():
    data = generate_text(1, 12_000).encode()
    assert select_fingerprints(DEFAULT_WINNOWER, data) == reference_winnow(
        DEFAULT_WINNOWER, data
    )


def test_match_at_guarantee_threshold_shares_fingerprint_at_same_offset():
    rng = random.Random(0)
    for _ in range(200):
        match, prefix_sizes = rng.randbytes(KGRAM_SIZE + WINDOW_SIZE - 1), [
            rng.randint(0, 99) for _ in range(2)
        ]
        texts = [
            rng.randbytes(size) + match + rng.randbytes(50) for size in prefix_sizes
        ]
        left, right = (
            {
                (value, pos - size)
                for value, pos in select_fingerprints(DEFAULT_WINNOWER, t)
            }
            for t, size in zip(texts, prefix_sizes)
        )
        assert any(0 <= offset < WINDOW_SIZE for _, offset in left & right)


def test_fingerprint_documents_handles_edge_cases(spark):
    actual = fingerprint_documents(
        with_conflicting_columns(documents(spark, make_edge_case_rows()), "hashes")
    ).collect()
    assert len(actual) == len(make_edge_case_rows())
    for row in actual:
        fingerprints = [
            (value % 2**64, pos) for value, pos in zip(row.hashes, row.positions)
        ]
        assert fingerprints == select_fingerprints(
            DEFAULT_WINNOWER, (row.text or "").encode()
        ) and bool(fingerprints) == bool(row.text)
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("stripe_bytes", [1, 1500, 10**9])
@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), make_document_rows(["all alone in the table"]), []],
    ids=["odd", "one", "none"],
)
def test_pairs_adjacent_documents_across_stripes(spark, rows, stripe_bytes):
    result_df = compare_with_edited_copies(
        with_conflicting_columns(documents(spark, rows), "guest"),
        stripe_bytes=stripe_bytes,
    )
    assert_same_rows(
        result_df.drop("fingerprint", "edited_fingerprint").collect(),
        reference_comparison(rows),
    )


def test_fingerprint_likeness_scores_edited_copies_above_adjacent_documents(
    spark, sample
):
    docs = load_documents(spark, sample).collect()
    actual = fingerprint_likeness(spark, sample).collect()
    assert_same_rows((row[:3] + row[5:] for row in actual), reference_comparison(docs))
    text_by_id = {doc.doc_id: doc.text for doc in docs}
    pairs = {(text_by_id[row.doc_id], row.fingerprint) for row in actual}
    assert (
        len(pairs)
        == len(set(text_by_id.values()))
        == len({row.fingerprint for row in actual})
    )
    assert sum(row.near_edited > row.near_next for row in actual) > 0.97 * len(actual)
