"""Pack documents in order into fixed-length training sequences, minimising padding and cut penalties."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    repeat,
    sort_array,
    struct,
    unhex,
)

from crewbalance.llm.arrays import iter_rows, run_starts, batch_by_text_size
from crewbalance.llm.ordering import Stripes
from crewbalance.llm.tokens import ID_TYPE, TokenStream, broadcast_encoder

STRIPE_BYTES = 2 << 20
_PIECES_SCHEMA = "doc_id long, copy long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Packing:
    """Packing configuration: end-of-document token id, maximum sequence length, and cut penalties in padding tokens.

    Cuts between documents have no penalty. `sentence_penalty` applies to cuts between a document's sentences,
    and `truncation_penalty` to cuts inside a sentence.
    """

    end_id: int
    length: int = 4096
    sentence_penalty: int = 48
    truncation_penalty: int = 256

    def __post_init__(self) -> None:
        if (
            self.length < 1
            or min(self.end_id, self.sentence_penalty, self.truncation_penalty) < 0
        ):
            raise ValueError(
                "the length must be positive, and the end id and penalties not negative"
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: Packing,
    stripe_bytes: int = STRIPE_BYTES,
) -> DataFrame:
    """Pack documents into sequences in `doc_id` order, returning one row per piece. Each token is in exactly one piece.

    A piece has `doc_id`, `copy`, its `start` and `length` within the document's `doc_tokens`, its token `ids` as
    little-endian 32-bit integers, and its `sequence_id` and `offset` in that sequence. Sequence ids are increasing
    but not consecutive. Each stripe of about `stripe_bytes` is optimised independently, which costs at most
    one partially filled sequence per stripe. Texts are shuffled once and tokenized once.

    A null or empty text yields only the end-of-document token. A long text spans multiple sequences. Rows with the
    same id are separate documents, ordered by text and numbered by `copy`; null ids sort first. Empty input
    gives empty output, and other columns are ignored.
    """
    stripes = Stripes(docs, stripe_bytes)
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripe, rows in groupby(
            _number_copies(iter_rows(batches)), itemgetter("stripe")
        ):
            sequence_id = stripe << 32
            for row_batch in batch_by_text_size(rows, 2 * stripe_bytes):
                pieces = _pack_batch(
                    row_batch,
                    get_encoder().encode([row["text"] for row in row_batch]),
                    config,
                    sequence_id,
                )
                sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    texts = docs.select(
        stripes.locate()["stripe"].alias("stripe"),
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    return (
        stripes.deal(texts)
        .sortWithinPartitions("stripe", "doc_id", "text")
        .mapInArrow(pack_stripes, _PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame, max_length: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: `ids` padded to `max_length`, the unpadded `tokens` count, and piece `offsets`."""
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
        F.sum("length").alias("tokens"),
    )
    pad_hex = lit(np.array(pad_id, ID_TYPE).tobytes().hex())
    padding = unhex(repeat(pad_hex, (max_length - col("tokens")).cast("int")))
    ids = concat(
        aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part)), padding
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), "tokens", col("parts.offset").alias("offsets")
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], max_length: int
) -> list[int]:
    """Return the cut positions, including both ends, that minimise padding plus penalties for `max_length` windows.

    A window from i to j costs max_length - (positions[j] - positions[i]) + penalties[j]. Its optimal start is
    therefore the in-range i that minimises cost[i] + positions[i], which a monotonic queue keeps at its head.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for end in range(1, len(positions)):
        while positions[queue[0][1]] < positions[end] - max_length:
            queue.popleft()
        adjusted_cost, predecessors[end] = queue[0]
        adjusted_cost += max_length + penalties[end]
        while queue and queue[-1][0] >= adjusted_cost:
            queue.pop()
        queue.append((adjusted_cost, end))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _number_copies(rows: Iterator[dict]) -> Iterator[dict]:
    for _, group in groupby(rows, itemgetter("doc_id")):
        for copy_index, row in enumerate(group):
            yield {**row, "copy": copy_index}


def _pack_batch(
    rows: list[dict], stream: TokenStream, config: Packing, first_sequence_id: int
) -> pa.RecordBatch:
    ids = np.insert(stream.ids, stream.text_ends, config.end_id)
    doc_bounds = np.append(0, stream.text_ends + np.arange(1, len(rows) + 1))
    sentence_doc_idx = np.searchsorted(stream.text_ends, stream.sentence_ends)
    sentence_ends = (stream.sentence_ends + sentence_doc_idx)[
        stream.sentence_ends < stream.text_ends[sentence_doc_idx]
    ]
    cuts = np.array(
        find_optimal_cuts(
            *_candidate_cuts(doc_bounds, sentence_ends, config), config.length
        )
    )

    piece_bounds = _sorted_union(cuts, doc_bounds)
    doc_idx, sequence_idx = (
        np.searchsorted(bounds, piece_bounds[:-1], side="right") - 1
        for bounds in (doc_bounds, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": pa.array([row["doc_id"] for row in rows], pa.int64()).take(
                doc_idx
            ),
            "copy": np.array([row["copy"] for row in rows])[doc_idx],
            "start": piece_bounds[:-1] - doc_bounds[doc_idx],
            "length": np.diff(piece_bounds),
            "ids": pa.array(
                [piece.tobytes() for piece in np.split(ids, piece_bounds[1:-1])],
                pa.binary(),
            ),
            "doc_tokens": np.diff(doc_bounds)[doc_idx],
            "sequence_id": first_sequence_id + sequence_idx,
            "offset": piece_bounds[:-1] - cuts[sequence_idx],
        }
    )


def _candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, config: Packing
) -> tuple[list[int], list[int]]:
    """Return candidate cut positions and penalties: every boundary, plus 64 points per window inside long sentences."""
    boundaries = _sorted_union(doc_bounds, sentence_ends)
    grid = np.arange(0, doc_bounds[-1], max(config.length // 64, 1))
    sentence_length = np.diff(boundaries)[
        np.searchsorted(boundaries, grid, side="right") - 1
    ]
    positions = _sorted_union(
        boundaries,
        grid[sentence_length > min(config.truncation_penalty, config.length)],
    )
    penalties = np.full(len(positions), config.truncation_penalty)
    penalties[np.searchsorted(positions, sentence_ends)] = config.sentence_penalty
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions.tolist(), penalties.tolist()


def _sorted_union(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge and deduplicate two sorted arrays. A stable sort merges them in a single pass."""
    merged = np.sort(np.append(left, right), kind="stable")
    return merged[run_starts(merged)]
