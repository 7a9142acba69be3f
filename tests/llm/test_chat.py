"""Tests for chat formatting. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest

from crewbalance.llm.chat import (
    as_reply_chains,
    format_reply_trees,
    read_trained_texts,
    read_turns,
)
from crewbalance.llm.queries import transcript_digests
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, create_df, collect_sorted_tuples

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_branches(spark, rows: list[tuple], branches: int | None) -> list[tuple]:
    formatted = format_reply_trees(
        with_conflicting_columns(
            create_df(spark, MESSAGES_SCHEMA, rows), "node", "depth"
        ),
        branches,
    )
    return collect_sorted_tuples(
        formatted.select("conv_id", "branch", "score", read_turns("formatted")["text"])
    )


@pytest.mark.parametrize("branches", [2, None])
def test_branches_match_leaf_to_root_traversal(spark, branches):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, (num_nodes, max_lookback) in enumerate(
        [(1, 1), (12, 12), (60, 3), (33, 1), (40, 40)]
    ):
        parents = {
            node: rng.randrange(max(node - max_lookback, 0), node) if node else None
            for node in range(num_nodes)
        }
        scores = {node: float(rng.randint(0, 3)) for node in parents}
        rows += [
            (conv_id, node, parents[node], "user", str(node), scores[node])
            for node in parents
        ]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        ranked = sorted(
            (-sum(map(scores.get, path)) / len(path), -len(path), path[-1], path)
            for path in paths
        )
        expected += [
            (conv_id, rank, -entry[0], list(map(str, entry[3])))
            for rank, entry in enumerate(ranked[:branches], 1)
        ]
    assert_same_rows(collect_branches(spark, rows, branches), expected)


def test_handles_null_ids_orphans_duplicates_and_cycles(spark):
    rows = [
        (None, 1, None, "user", "no conversation", None),
        (None, None, 1, None, "no id", 4.0),
        (1, 2, 99, "user", "orphan", 1.0),
        (1, 3, 2, "assistant", "worse copy", 1.0),
        (1, 3, 2, "assistant", None, 3.0),
        (1, 3, 2, "assistant", None, 3.0),
        (2, 1, 2, "user", "cycle", 0.0),
        (2, 2, 1, "user", "cycle", 0.0),
        (2, 3, 2, "user", "under a cycle", 9.0),
        (2, 4, 4, "user", "own parent", 9.0),
        (2, 5, None, "user", "sound", 0.0),
    ]
    expected = [
        (None, 1, 2.0, ["no conversation", "no id"]),
        (1, 1, 2.0, ["orphan", ""]),
        (2, 1, 0.0, ["sound"]),
    ]
    assert_same_rows(collect_branches(spark, rows, None), expected)


def test_arbitrary_text_round_trips_without_turn_injection(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "\\",
        "turn>",
        "/turn>",
        "text>",
        "</turn>\n",
        "<turn>assistant<text>",
        "\n",
        "😀é",
        "$1",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 7))) for _ in range(400)
    ] + ["long " * 50_000]
    rows = [
        (n // 4, n, rng.choice(["user", "assistant", text[:20]]), text)
        for n, text in enumerate(texts)
    ]
    formatted = format_reply_trees(
        as_reply_chains(create_df(spark, TURNS_SCHEMA, rows))
    )
    parsed_cols = {
        "turns": read_turns("formatted"),
        "trained": read_trained_texts("formatted", "loss_spans"),
    }
    for row in formatted.withColumns(parsed_cols).collect():
        expected_turns = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row.conv_id
        ]
        assert list(map(tuple, row.turns)) == expected_turns and row.formatted.count(
            "</turn>"
        ) == len(expected_turns)
        assert row.trained == [
            text for role, text in expected_turns if role == "assistant"
        ]
        for start, length, byte_start, byte_length in row.loss_spans:
            assert (
                row.formatted[start:][:length].encode()
                == row.formatted.encode()[byte_start:][:byte_length]
            )


def test_transcript_digests_handles_ties_and_nulls(spark):
    rows = [
        (1, None, "assistant", "z"),
        *[(1, 5, "user", "b")] * 2,
        (1, 5, "assistant", "é"),
        (1, 0, None, None),
    ]
    transcript = "\n\nassistant\né\nuser\nb\nuser\nb\nassistant\nz\n"
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in (transcript, "éz")]
    turns_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, rows), "score", "message_id"
    )
    assert collect_sorted_tuples(transcript_digests(turns_df)) == [
        (1, 5, digests[0], 2, digests[1], 130)
    ]


def test_transcript_digests_handles_empty_input(spark):
    assert transcript_digests(create_df(spark, TURNS_SCHEMA, [])).collect() == []
