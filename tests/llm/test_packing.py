from __future__ import annotations

import random
import zlib
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from crewbalance.llm.packing import (
    Packing,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from crewbalance.llm.queries import TOKENIZER, load_documents, packed_pieces
from crewbalance.llm.tokens import TextEncoder, resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_sorted_tuples


def reference_token_ids(
    texts: list[str | None], tokenizer_name: str = TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


def unpack_token_ids(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


def assert_contiguous(pieces: list, offset_column: str, max_length: int) -> None:
    pieces = sorted(pieces, key=lambda piece: piece[offset_column])
    ends = list(accumulate(piece.length for piece in pieces))
    assert [piece[offset_column] for piece in pieces] == [0, *ends[:-1]] and ends[
        -1
    ] <= max_length


@pytest.mark.parametrize("seed", range(20))
def test_cuts_minimize_total_cost(seed):
    rng = random.Random(seed)
    positions = list(accumulate([0, *(rng.randint(1, 10) for _ in range(11))]))
    penalties = {position: rng.choice((0, 2, 7)) for position in positions}

    def compute_cost(cuts: list[int]) -> float:
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise(cuts)
        )

    candidates = (
        [0, *inner_cuts, positions[-1]]
        for size in range(11)
        for inner_cuts in combinations(positions[1:-1], size)
    )
    assert compute_cost(
        find_optimal_cuts(positions, list(penalties.values()), 10)
    ) == min(map(compute_cost, candidates))


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_in_order(spark, name):
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0], row[1] or ""),
    )
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "ids", "copy"
    )
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path(name),
        Packing(end_id=2, length=100),
        stripe_bytes=900,
    ).collect()
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    restored = [
        [i for piece in doc_pieces for i in unpack_token_ids(piece)]
        for doc_pieces in group_rows(pieces, "doc_id", "copy").values()
    ]
    assert restored == reference_token_ids([row[1] for row in rows], name)
    for sequence in group_rows(pieces, "sequence_id").values():
        assert_contiguous(sequence, "offset", 100)


@pytest.mark.parametrize("memory_bytes", [0, 20_000, 600_000, 1 << 30])
def test_cache_eviction_does_not_change_token_ids(memory_bytes):
    encoder = TextEncoder(
        Path(resolve_tokenizer_path(TOKENIZER)).read_text(encoding="utf-8"),
        memory_bytes,
    )
    for texts in [
        [""],
        *(
            [generate_text(seed % 8, 9000), " ", generate_text(seed, 5)]
            for seed in range(10)
        ),
        ["", ""],
    ]:
        stream = encoder.encode(texts)
        assert [
            [*ids.tolist(), 2] for ids in np.split(stream.ids, stream.text_ends[:-1])
        ] == reference_token_ids(texts)
        assert encoder.memory.nbytes <= memory_bytes


def test_cuts_align_with_sentence_boundaries_regardless_of_partitioning(spark):
    docs = documents(
        spark, make_document_rows(generate_text(seed, 300) for seed in range(20))
    )
    packed_dfs = [
        pack_documents(df, resolve_tokenizer_path(TOKENIZER), Packing(2, 512), 20_000)
        for df in (docs, docs.coalesce(1))
    ]
    assert collect_sorted_tuples(packed_dfs[0]) == collect_sorted_tuples(packed_dfs[1])
    assert {unpack_token_ids(piece)[-1] for piece in packed_dfs[0].collect()} == set(
        reference_token_ids(["."])[0]
    )


def test_sequences_are_assembled_and_padded(spark):
    pieces_df = pack_documents(
        documents(spark, make_document_rows(["One. Two.", None])),
        resolve_tokenizer_path(TOKENIZER),
        Packing(2, 8),
    )
    [sequence] = assemble_sequences(pieces_df, 8, pad_id=300).collect()
    assert unpack_token_ids(sequence) == [
        *reference_token_ids(["One. Two."])[0],
        2,
        300,
        300,
    ]
    assert (sequence.tokens, sequence.offsets) == (6, [0, 5])


def test_query_packs_all_tokens_with_little_padding(spark, sample):
    docs = load_documents(spark, sample).collect()
    pieces = packed_pieces(spark, sample).collect()
    by_document = group_rows(pieces, "doc_id")
    for doc, ids in zip(docs, reference_token_ids([doc.text for doc in docs])):
        doc_pieces, token_array = by_document[doc.doc_id,], np.array(ids, "<u4")
        assert_contiguous(doc_pieces, "start", len(ids))
        assert (
            {piece.doc_tokens for piece in doc_pieces}
            == {len(ids)}
            == {sum(piece.length for piece in doc_pieces)}
        )
        assert all(
            piece.ids_crc32 == zlib.crc32(token_array[piece.start :][: piece.length])
            for piece in doc_pieces
        )
    assert sum(piece.length for piece in pieces) > 0.98 * 4096 * len(
        group_rows(pieces, "sequence_id")
    )


def test_handles_empty_input(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(TOKENIZER), Packing(2)
        ).collect()
        == []
    )
