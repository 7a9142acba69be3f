"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of `kgram_size` bytes is hashed, and the minimum of each sliding window of `window_size` hashes
is selected, taking the rightmost on a tie. Texts with a common substring of kgram_size + window_size - 1
bytes are guaranteed to share a fingerprint within it, and the fingerprint's positions locate the match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewbalance.llm.arrays import iter_rows, run_starts, batch_by_text_size
from crewbalance.llm.ordering import Stripes
from crewbalance.llm.rows import apply_text_udf, with_struct_fields

KGRAM_SIZE = 16
WINDOW_SIZE = 17
CHUNK_BYTES = 1 << 20
_BLOCK_SIZE = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class SelectedFingerprints(NamedTuple):
    """The selected k-grams in text order: their hashes, their positions and the first window that selected each."""

    hashes: np.ndarray
    positions: np.ndarray
    windows: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize all hashes as little-endian int64, followed by all positions as little-endian int32."""
        return (
            self.hashes.astype("<i8").tobytes() + self.positions.astype("<i4").tobytes()
        )


class Winnower:
    """Selects fingerprints one block at a time, so that working memory does not grow with text length."""

    def __init__(
        self, kgram_size: int = KGRAM_SIZE, window_size: int = WINDOW_SIZE
    ) -> None:
        if kgram_size < 1 or not 1 <= window_size <= _BLOCK_SIZE:
            raise ValueError(
                f"the gram must be positive and the window between 1 and {_BLOCK_SIZE}"
            )
        self.gram, self.window = kgram_size, window_size
        self._symbols = np.array(
            [xxhash.xxh64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
        )
        self._rising, self._falling = (
            np.full(_BLOCK_SIZE + kgram_size + window_size, base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def gram_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the polynomial rolling hash of each k-gram in a block from the difference of two prefix sums."""
        kgram_size = min(self.gram, len(data))
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            self._symbols.take(data) * self._falling[: len(data)], out=prefix_sums[1:]
        )
        return (prefix_sums[kgram_size:] - prefix_sums[:-kgram_size]) * self._rising[
            kgram_size : len(data) + 1
        ]

    def select(self, text: bytes) -> SelectedFingerprints:
        """Select the fingerprints of a text. An empty text has none.

        A text shorter than a k-gram counts as one k-gram, and one that cannot fill a window counts as one window.
        """
        if not text:
            return SelectedFingerprints(*np.empty((3, 0), np.int64))
        data = np.frombuffer(text, np.uint8)
        overlap = self.gram + self.window - 2
        starts = range(0, max(len(data) - overlap, 1), _BLOCK_SIZE)
        blocks = [
            self._select_block(data[start : start + _BLOCK_SIZE + overlap], start)
            for start in starts
        ]
        if len(blocks) == 1:
            return blocks[0]
        merged = SelectedFingerprints(*map(np.concatenate, zip(*blocks)))
        unique_indices = run_starts(merged.positions)
        return SelectedFingerprints(*(column[unique_indices] for column in merged))

    def _select_block(self, data: np.ndarray, start: int) -> SelectedFingerprints:
        hashes = self.gram_hashes(data)
        # Store the inverted position in the low bits so that ties resolve to the rightmost k-gram.
        minima = (hashes | _POSITION_MASK) - np.arange(len(hashes), dtype=np.uint64)
        span = 1
        window_size = min(self.window, len(hashes))
        while span < window_size:
            step = min(span, window_size - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        windows = run_starts(minima)
        positions = (~minima[windows] & _POSITION_MASK).view(np.int64)
        return SelectedFingerprints(
            hashes[positions].view(np.int64), start + positions, start + windows
        )


def fingerprint_documents(
    docs: DataFrame, kgram_size: int = KGRAM_SIZE, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Add each text's fingerprint `hashes` and their byte `positions`, in text order.

    Null and empty texts have no fingerprints, all others have at least one, and long texts are not truncated.
    Rows are processed independently, so duplicate rows, null ids and empty input need no special handling.
    Existing `hashes` and `positions` columns are overwritten.
    """
    winnower = Winnower(kgram_size, window_size)
    return_type = "struct<hashes: array<long>, positions: array<long>>"
    return with_struct_fields(
        docs, apply_text_udf(lambda text: winnower.select(text)[:2], return_type)
    )


def compare_with_edited_copies(
    docs: DataFrame,
    kgram_size: int = KGRAM_SIZE,
    window_size: int = WINDOW_SIZE,
    stripe_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Measure how well fingerprints distinguish an edited copy from another document, to help tune thresholds.

    Each document is paired with the next one in descending `doc_id` order, wrapping around at the end. The
    edited copy replaces the last third of its code points with up to as many from the start of the next
    document. The output has `doc_id`, `n_chars`, `edited_sha256`, the original and edited fingerprints
    serialized by `SelectedFingerprints.to_bytes`, and the document's Jaccard similarity to the copy
    (`near_edited`) and to the next document (`near_next`).

    Null text is treated as empty, and two empty texts have similarity 1. Null ids sort last, and ties are
    broken by descending text. A single document is paired with itself, empty input gives empty output, and
    other columns are ignored.
    """
    winnower = Winnower(kgram_size, window_size)
    stripes = Stripes(docs, stripe_bytes)
    output_schema = StructType.fromDDL(
        "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
        "near_edited double, near_next double"
    )
    arrow_schema = to_arrow_schema(output_schema)

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(iter_rows(batches), itemgetter("stripe")):
            fingerprinted = (
                {**row, "prints": winnower.select(row["text"].encode())} for row in rows
            )
            results = (
                _compare_document(row, next_row, winnower)
                for next_row, row in pairwise(fingerprinted)
                if not row["guest"]
            )
            for batch in batch_by_text_size(results, stripe_bytes):
                yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    striped_docs = docs.select(
        stripes.locate().alias("at"),
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8(coalesce("text", lit(""))).alias("text"),
    )
    # Replicate each stripe's last document as a `guest` row in the next stripe, whose first document is paired with it.
    target_stripes = expr(
        f"posexplode(if(at.last, array(at.stripe, (at.stripe + 1) % {stripes.count}), array(at.stripe)))"
    )
    partitioned = stripes.deal(
        striped_docs.select("doc_id", "text", target_stripes.alias("guest", "stripe"))
    )
    return partitioned.sortWithinPartitions(
        "stripe", desc("guest"), "doc_id", "text"
    ).mapInArrow(compare_partition, output_schema)


def jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard index of two sets of fingerprint hashes, or 1 if both are empty."""
    n_left, n_right, n_union = (
        len(run_starts(np.sort(hashes)))
        for hashes in (left, right, np.append(left, right))
    )
    return (n_left + n_right - n_union) / n_union if n_union else 1.0


def _compare_document(row: dict, next_row: dict, winnower: Winnower) -> dict:
    text, fingerprints = row["text"], row["prints"]
    n_replaced = len(text) // 3
    edited_text = (
        text[: len(text) - n_replaced] + next_row["text"][:n_replaced]
    ).encode()
    edited_fingerprints = winnower.select(edited_text)
    return {
        **row,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited_text).hexdigest(),
        "fingerprint": fingerprints.to_bytes(),
        "edited_fingerprint": edited_fingerprints.to_bytes(),
        "near_edited": jaccard_similarity(
            fingerprints.hashes, edited_fingerprints.hashes
        ),
        "near_next": jaccard_similarity(fingerprints.hashes, next_row["prints"].hashes),
    }
