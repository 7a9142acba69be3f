"""Exact substring deduplication: find maximal repeats with suffix arrays and remove them from every document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, expr

from crewbalance.llm.arrays import expand_ranges
from crewbalance.llm.rows import (
    document_key,
    checkpoint_and_free_shuffle,
    restore_input_columns,
    utf8,
    prefix_input_columns,
)
from crewbalance.llm.segments import KEY, bucketed_segments, rebatch_by_bucket
from crewbalance.llm.stretches import extend_repeats, merge_overlaps
from crewbalance.llm.suffixes import SuffixArray
from crewbalance.operators.joins import join_lookup

MIN_LENGTH = 200
BUCKET_ROWS = 1024
_SPANS_SCHEMA = f"{KEY}, start long, end long, digest binary"


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that occurs more than once in the corpus.

    Adds `removed`, the maximal spans of such bytes as `start` and `end` offsets in the UTF-8 text, and
    `kept`, the remaining bytes, which may begin or end mid-character. All occurrences are removed, including
    overlapping ones and those within the same document. Matches never cross document boundaries.

    To limit skew, a very common passage is scanned in slices of about `bucket_rows` rows. Distinct windows
    are then matched across slices by a 128-bit digest, so no repeat is missed.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows count as repeats regardless
    of id, and ids may be null. Empty input gives empty output. Existing `removed` and `kept` columns are replaced.
    """

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bucket(batches):
            suffix_array = _BucketSuffixArray(batch, min_length)
            yield suffix_array.covered()
            yield suffix_array.sliced_prefixes()

    segments = bucketed_segments(docs, min_length, bucket_rows)
    spans = checkpoint_and_free_shuffle(segments.mapInArrow(find_spans, _SPANS_SCHEMA))
    prefixes = spans.filter("digest IS NOT NULL")
    shared_digests = (
        prefixes.groupBy("digest").count().filter("count > 1").select("digest")
    )
    repeated = spans.filter("digest IS NULL").unionByName(
        join_lookup(prefixes, shared_digests, ["digest"], "inner")
    )
    merged = merge_overlaps(repeated, "key")
    spans_by_doc = merged.groupBy("key").agg(
        expr("sort_array(collect_list(struct(start, end))) AS runs")
    )

    joined = prefix_input_columns(docs, key=document_key()).join(
        checkpoint_and_free_shuffle(spans_by_doc), "key", "left"
    )
    removed = coalesce("runs", array())
    return restore_input_columns(
        joined,
        removed=removed,
        kept=arrow_udf(_remove_spans, "binary")(utf8("given_text"), removed),
    )


def repeat_groups(
    docs: DataFrame, min_length: int = MIN_LENGTH, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Return all occurrences of the maximal repeats that `remove_repeats` would remove.

    Each row is one occurrence: `group_id`, the repeat's `length` in bytes, its number of `occurrences`, `doc_id`
    and `start`. No group can be extended left or right. `bucket_rows` does not affect the result. Repeats can
    be nested, so periodic text and clusters of near duplicates can produce far more rows than they have bytes.
    Edge cases are handled as in `remove_repeats`.
    """

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _BucketSuffixArray(batch, min_length).seeds()
            for batch in rebatch_by_bucket(batches)
        )

    seeds = checkpoint_and_free_shuffle(
        bucketed_segments(docs, min_length, bucket_rows).mapInArrow(
            find_seeds, _SPANS_SCHEMA
        )
    )
    texts = docs.select(
        document_key().alias("key"), utf8().alias("text")
    ).dropDuplicates(["key"])
    return extend_repeats(seeds, texts, min_length).select(
        "group_id", "length", "occurrences", "key.doc_id", "start"
    )


class _BucketSuffixArray:
    """A suffix array over complete buckets. Segments are deduplicated, with a second entry to mark repeated ones."""

    def __init__(self, batch: pa.RecordBatch, min_length: int) -> None:
        self.rows, self.min_length = batch, min_length
        encoded = batch["segment"].dictionary_encode()
        self.segments = encoded.dictionary.to_pylist()
        _, first_rows = np.unique(encoded.indices.to_numpy(), return_index=True)
        self.sliced = batch["sliced"].to_numpy(zero_copy_only=False)[first_rows]

        row_ids = pc.list_parent_indices(batch["starts"]).to_numpy()
        copy_segment_ids = encoded.indices.to_numpy()[row_ids]
        order = np.argsort(copy_segment_ids, kind="stable")
        self.copy_row = row_ids[order]
        self.copy_start = batch["starts"].flatten().to_numpy()[order]
        self.copies = np.bincount(copy_segment_ids)

        # The only distinct segment in a bucket can only match full copies of itself, so its first suffix is enough.
        _, bucket_ids, bucket_sizes = np.unique(
            batch["bucket"].to_numpy()[first_rows],
            return_inverse=True,
            return_counts=True,
        )
        window_counts = pc.binary_length(encoded.dictionary).to_numpy() - min_length + 1
        segment_ids, offsets = expand_ranges(
            0, np.where((bucket_sizes[bucket_ids] > 1) | self.sliced, window_counts, 1)
        )
        repeated_ids = np.flatnonzero(self.copies > 1)
        self.array = SuffixArray(
            self.segments,
            np.append(segment_ids, repeated_ids),
            np.append(offsets, 0 * repeated_ids),
            min_length,
        )

    def covered(self) -> pa.RecordBatch:
        """Return the span covered by each segment's maximal repeats, which overlap because all contain its anchor."""
        max_lengths = np.zeros(len(self.array.owner), np.int64)
        for first, end, length in reversed(list(self.array.maximal_repeats())):
            max_lengths[first:end] = length
        segment_ids, offsets, max_lengths = (
            column[max_lengths > 0]
            for column in (self.array.owner, self.array.offset, max_lengths)
        )
        start = np.full(len(self.segments), np.iinfo(np.int64).max)
        end = np.zeros(len(self.segments), np.int64)
        np.minimum.at(start, segment_ids, offsets)
        np.maximum.at(end, segment_ids, offsets + max_lengths)
        matched = np.flatnonzero(end)
        return self._in_documents(
            matched,
            start[matched],
            end[matched],
            self.copies[matched],
            pa.nulls(len(matched), pa.binary()),
        )

    def sliced_prefixes(self) -> pa.RecordBatch:
        """Return one occurrence of each distinct window in the sliced buckets, for matching across slices."""
        first_suffixes = self.array.subtrees()[:-1]
        first_suffixes = first_suffixes[self.sliced[self.array.owner[first_suffixes]]]
        first_suffixes = first_suffixes[
            np.lexsort(
                (self.array.offset[first_suffixes], self.array.owner[first_suffixes])
            )
        ]
        segment_ids = self.array.owner[first_suffixes]
        start = self.array.offset[first_suffixes]
        end = start + self.min_length
        return self._in_documents(
            segment_ids,
            start,
            end,
            np.ones(len(segment_ids), np.int64),
            self._digests(segment_ids, start, end),
        )

    def seeds(self) -> pa.RecordBatch:
        """Return every occurrence of each window that may start a maximal repeat.

        A sliced bucket holds too little of the data to rule any window out, so all its windows are returned.
        """
        is_seed = self.sliced[self.array.owner]
        for first, end, _ in self.array.maximal_repeats():
            is_seed[first:end] = True
        segment_ids, start = np.unique(
            [self.array.owner[is_seed], self.array.offset[is_seed]], axis=1
        )
        end = start + self.min_length
        return self._in_documents(
            segment_ids,
            start,
            end,
            self.copies[segment_ids],
            self._digests(segment_ids, start, end),
        )

    def _digests(
        self, segment_ids: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> pa.Array:
        spans = zip(segment_ids.tolist(), start.tolist(), end.tolist())
        return pa.array(
            [xxhash.xxh3_128_digest(self.segments[i][lo:hi]) for i, lo, hi in spans],
            pa.binary(),
        )

    def _in_documents(
        self,
        segment_ids: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
        copy_counts: np.ndarray,
        digests: pa.Array,
    ) -> pa.RecordBatch:
        """Convert segment spans to document spans for the first `copy_counts` copies of each segment."""
        span_ids, copy_ids = expand_ranges(
            (np.cumsum(self.copies) - self.copies)[segment_ids], copy_counts
        )
        return pa.record_batch(
            {
                "key": self.rows["key"].take(self.copy_row[copy_ids]),
                "start": self.copy_start[copy_ids] + start[span_ids],
                "end": self.copy_start[copy_ids] + end[span_ids],
                "digest": digests.take(span_ids),
            }
        )


def _remove_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    def remove_from_text(text: bytes, spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            len(text),
        ]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    return pa.array(
        [
            remove_from_text(text.as_py(), spans.as_py())
            for text, spans in zip(texts, removed)
        ],
        pa.binary(),
    )
