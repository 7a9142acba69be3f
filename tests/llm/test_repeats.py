from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewbalance.llm.arrays import expand_ranges
from crewbalance.llm.queries import load_documents, repeat_removal
from crewbalance.llm.repeats import remove_repeats, repeat_groups
from crewbalance.llm.suffixes import SuffixArray
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, group_rows, collect_sorted_tuples


def reference_repeat_removal(
    texts: list[str | None], length: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if window_counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = True
        boundaries = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                list(zip(boundaries[::2], boundaries[1::2])),
                np.frombuffer(data, np.uint8)[~removal_mask].tobytes(),
            )
        )
    return results


def reference_maximal_repeats(
    texts: list[bytes], length: int
) -> set[tuple[int, frozenset]]:
    occurrences = defaultdict(set)
    for text_index, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + length, len(text) + 1):
                occurrences[text[start:end]].add((text_index, start))

    def context_differs(positions: set, shift: int) -> bool:
        return (
            len(
                {
                    (
                        texts[i][offset + shift]
                        if 0 <= offset + shift < len(texts[i])
                        else (i, offset)
                    )
                    for i, offset in positions
                }
            )
            > 1
        )

    return {
        (len(s), frozenset(positions))
        for s, positions in occurrences.items()
        if context_differs(positions, -1) and context_differs(positions, len(s))
    }


def assert_matches_brute_force(
    spark, rows: list[tuple], length: int, bucket_rows: int
) -> None:
    actual = remove_repeats(
        with_conflicting_columns(documents(spark, rows), "kept"), length, bucket_rows
    ).collect()
    assert len(actual) == len(rows)
    expected = reference_repeat_removal([row.text for row in actual], length)
    assert [(list(map(tuple, row.removed)), row.kept) for row in actual] == expected
    assert_conflicting_columns_preserved(actual)


def assert_groups_match_brute_force(
    spark, texts: list[str], length: int, bucket_rows: int
) -> None:
    docs = documents(spark, make_document_rows(texts, 0))
    groups = group_rows(
        repeat_groups(docs, length, bucket_rows).collect(), "group_id"
    ).values()
    assert all(rows[0].occurrences == len(rows) for rows in groups)
    actual = {
        (rows[0].length, frozenset((row.doc_id, row.start) for row in rows))
        for rows in groups
    }
    expected = reference_maximal_repeats([text.encode() for text in texts], length)
    assert len(groups) == len(expected)
    assert actual == expected


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 255]), min_size=3, max_size=14).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_array_maximal_repeats_match_brute_force(segments):
    suffix_array = SuffixArray(
        segments,
        *expand_ranges(0, np.array([len(segment) - 2 for segment in segments])),
        3,
    )
    positions = list(zip(suffix_array.owner.tolist(), suffix_array.offset.tolist()))
    actual = {
        (length, frozenset(positions[start:end]))
        for start, end, length in suffix_array.maximal_repeats()
    }
    assert actual == reference_maximal_repeats(segments, 3)


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    passage = generate_text(20, 200).encode("ascii", "ignore").decode()
    texts = [
        *(f"{delimiter}{passage[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[300:500]}{delimiter}" for delimiter in "34"),
        f"{passage[600:850]} twice in one text {passage[600:850]}",
        *(passage[900:1000], passage[1000:1100], passage[900:1100]),
        *(
            "y" * 200,
            "z" * 201,
            "ab " * 3000,
            "é" + passage[1150:1350],
            "ũ" + passage[1150:1350],
        ),
    ]
    assert_matches_brute_force(
        spark, make_edge_case_rows() + make_document_rows(texts), 200, 1024
    )


@pytest.mark.parametrize(("length", "bucket_rows"), [(12, 1024), (12, 2), (1, 50)])
def test_removes_dense_repeats_in_binary_alphabet(spark, length, bucket_rows):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\x00", k=rng.randint(0, 60))) for _ in range(80)]
    assert_matches_brute_force(spark, make_document_rows(texts), length, bucket_rows)


def test_matches_rare_contexts_of_frequent_passage_across_slices(spark):
    passage = generate_text(30, 60)
    texts = [
        f"{generate_text(n, 20)} {generate_text(1000 + n // 2, 4)} {passage} {generate_text(2000 + n, 20)}"
        for n in range(300)
    ]
    assert_matches_brute_force(spark, make_document_rows(texts), 200, 16)


@pytest.mark.parametrize("bucket_rows", [1024, 2])
def test_groups_contain_all_occurrences_of_maximal_repeats(spark, bucket_rows):
    rng = random.Random(bucket_rows)
    blocks = ["".join(rng.choices("abé", k=size)) for size in (3, 9, 14, 20, 90)]
    texts = ["".join(rng.choices(blocks, k=3)) for _ in range(12)] + ["ab" * 15]
    assert_groups_match_brute_force(spark, texts, 10, bucket_rows)


@pytest.mark.parametrize("bucket_rows", [1024, 2])
def test_groups_exact_duplicates_among_near_duplicates(spark, bucket_rows):
    text = generate_text(40, 25)
    texts = [
        text,
        text,
        text[:74],
        text[:73],
        *(f"{text[:i]}#{text[i + 1 :]}" for i in range(5, len(text), 17)),
    ]
    assert_groups_match_brute_force(
        spark, [*texts, "x" * 90, "\x00" * 74, "\x00" * 74], 10, bucket_rows
    )


def test_repeat_groups_handles_edge_case_rows(spark):
    groups_df = repeat_groups(
        with_conflicting_columns(documents(spark, make_edge_case_rows()[:-1]))
    )
    assert (
        collect_sorted_tuples(groups_df.drop("group_id"))
        == [(len(generate_text(3, 70).encode()), 2, 6, 0)] * 2
    )


def test_query_matches_brute_force(spark, sample):
    docs = load_documents(spark, sample).collect()
    expected = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc, (spans, remaining_bytes) in zip(
            docs, reference_repeat_removal([doc.text for doc in docs], 200)
        )
    ]
    assert_same_rows(repeat_removal(spark, sample).collect(), expected)


def test_handles_empty_input(spark):
    assert (
        remove_repeats(documents(spark, [])).collect()
        == repeat_groups(documents(spark, [])).collect()
        == []
    )
