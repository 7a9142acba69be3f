"""Partition a corpus's suffixes so that those with a long common prefix are co-located.

Winnowing selects an anchor in every window of `min_length` bytes, based only on the window's content, so
identical windows have the same anchor. A *segment* is the text covered by consecutive windows with one anchor,
and a *bucket* holds the segments of one anchor. A unique anchor cannot be part of a repeat, so its segment
is never shuffled. Hashes are only used for routing: a collision adds work but does not affect the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    collect_list,
    count,
    expr,
    isnotnull,
    length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewbalance.llm.arrays import (
    iter_rows,
    expand_ranges,
    run_starts,
    batch_by_text_size,
)
from crewbalance.llm.rows import document_key, checkpoint_and_free_shuffle, utf8
from crewbalance.llm.winnowing import Winnower
from crewbalance.operators.joins import join_summary

KEY = "key struct<doc_id: long, text_hash: long>"
_BATCH_BYTES = 1 << 20
_BATCH_SEGMENTS = 256
# Periodic text repeats one segment at many offsets. Split them across rows so row count reflects a bucket's workload.
_MAX_STARTS_PER_ROW = 128


def bucketed_segments(docs: DataFrame, min_length: int, bucket_rows: int) -> DataFrame:
    """Return each `segment` that may contain a repeat, with its document `key` and `starts`, partitioned by `bucket`.

    An anchor with more than `bucket_rows` segments is salted into buckets of about that size and marked `sliced`.
    """
    if min_length < 1 or bucket_rows < 1:
        raise ValueError("the minimum length and the bucket size must be positive")
    gram_size = (min_length + 1) // 2
    winnower = Winnower(gram_size, min_length - gram_size + 1)
    texts = docs.select(document_key().alias("key"), utf8().alias("text")).where(
        length("text") >= min_length
    )
    schema = StructType.fromDDL(
        f"{KEY}, anchor long, segment binary, starts array<int>"
    )
    arrow_schema = to_arrow_schema(schema)

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_text_size(iter_rows(batches), _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(
                [
                    segment
                    for row in rows
                    for segment in _candidate_segments(row, winnower)
                ],
                arrow_schema,
            )

    segments = checkpoint_and_free_shuffle(
        texts.join(_unique_anchor_bitmaps(texts, winnower), "key", "left").mapInArrow(
            extract_segments, schema
        )
    )
    skewed_anchors = (
        segments.groupBy("anchor")
        .agg(ceil(count("*") / bucket_rows).alias("slices"))
        .where("slices > 1")
    )
    bucket = xxhash64("anchor", pmod(xxhash64("key", "starts"), "slices"))
    return (
        join_summary(segments, skewed_anchors, ["anchor"])
        .select(
            "key",
            "starts",
            "segment",
            bucket.alias("bucket"),
            isnotnull("slices").alias("sliced"),
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )


def rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup a partition of `bucketed_segments` into small batches without splitting any bucket."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        bucket_starts = run_starts(combined["bucket"].to_numpy())
        bounds = bucket_starts[run_starts(bucket_starts // _BATCH_SEGMENTS)].tolist()
        yield from (
            combined.slice(start, end - start) for start, end in zip(bounds, bounds[1:])
        )
        pending = [combined.slice(start) for start in bounds[-1:]]
    yield from pending


def _unique_anchor_bitmaps(texts: DataFrame, winnower: Winnower) -> DataFrame:
    """Return a bitmap of each text's anchors that are unique in the corpus, stored as indexed 64-bit words."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_text_size(iter_rows(batches), _BATCH_BYTES):
            anchors = [winnower.select(row["text"]).hashes for row in rows]
            row_ids, positions = expand_ranges(
                0, np.array([len(hashes) for hashes in anchors])
            )
            keys = {
                name: pa.array([row["key"][name] for row in rows], pa.int64()).take(
                    row_ids
                )
                for name in rows[0]["key"]
            }
            yield pa.record_batch(
                {
                    "anchor": np.concatenate(anchors),
                    **keys,
                    "place": positions.astype(np.int32),
                }
            )

    return checkpoint_and_free_shuffle(
        texts.mapInArrow(
            extract_anchors, "anchor long, doc_id long, text_hash long, place int"
        )
        .groupBy("anchor")
        .agg(
            count("*").alias("times"),
            *(F.max(name).alias(name) for name in ("doc_id", "text_hash", "place")),
        )
        .where("times = 1")
        .select(struct("doc_id", "text_hash").alias("key"), "place")
        .repartition("key")
        .groupBy("key", expr("place div 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, place % 64)) AS bits"))
        .groupBy("key")
        .agg(collect_list(struct("word", "bits")).alias("lone"))
    )


def _candidate_segments(row: dict, winnower: Winnower) -> list[dict]:
    """Return a text's distinct segments whose anchors occur more than once in the corpus."""
    text = row["text"]
    anchors, _, starts = winnower.select(text)
    ends = np.append(starts[1:] + winnower.gram + winnower.window - 2, len(text))
    bitmap = np.zeros(len(anchors) // 64 + 1, "<i8")
    for entry in row["lone"] or ():
        bitmap[entry["word"]] = entry["bits"]
    is_repeated = (
        np.unpackbits(bitmap.view(np.uint8), count=len(anchors), bitorder="little") == 0
    )
    starts_by_segment = defaultdict(list)
    for anchor, start, end in zip(
        *(column[is_repeated].tolist() for column in (anchors, starts, ends))
    ):
        starts_by_segment[anchor, text[start:end]].append(start)
    return [
        {
            "key": row["key"],
            "anchor": anchor,
            "segment": segment,
            "starts": offsets[i : i + _MAX_STARTS_PER_ROW],
        }
        for (anchor, segment), offsets in starts_by_segment.items()
        for i in range(0, len(offsets), _MAX_STARTS_PER_ROW)
    ]
