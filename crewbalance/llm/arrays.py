"""NumPy and Arrow helpers shared by executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two flat arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - (np.cumsum(lengths) - lengths))[range_indices],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield a partition's rows as dicts, converting small slices to avoid holding all long texts in memory twice."""
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from batch.slice(start, 64).to_pylist()


def batch_by_text_size(rows: Iterable[dict], target_size: int) -> Iterator[list[dict]]:
    """Batch consecutive rows, yielding each batch once its total `text` length reaches `target_size`."""
    batch, text_size = [], 0
    for row in rows:
        batch.append(row)
        text_size += len(row["text"]) + 1
        if text_size >= target_size:
            yield batch
            batch, text_size = [], 0
    if batch:
        yield batch
