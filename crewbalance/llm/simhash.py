"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from crewbalance.llm.hamming import BITS, find_hamming_edges
from crewbalance.llm.rows import (
    document_key,
    join_decisions,
    apply_text_udf,
    checkpoint_and_free_shuffle,
    restore_input_columns,
    prefix_input_columns,
)
from crewbalance.operators.components import connected_components
from crewbalance.operators.joins import join_lookup

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a signed 64-bit fingerprint with the bits that are set in over half of the word shingles' XXH64 hashes.

    The text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle, and a blank text returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8),
            bitorder="little",
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")[0]
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. No such pair is missed.

    Null and blank texts have fingerprint 0, which is matched like any other. Long texts are not truncated.
    Duplicate rows are preserved. Rows with null ids still connect texts, but `component_id` is null only if
    every id in the component is null. Empty input gives empty output, and other columns are ignored.
    """
    fingerprints, groups = _group_fingerprints(docs, shingle_words, max_distance)
    grouped = join_lookup(fingerprints, groups, ["code"])
    return grouped.selectExpr(
        "key.doc_id", "code AS fingerprint", "first.key.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, with all its columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by text hash.
    """
    _, groups = _group_fingerprints(docs, shingle_words, max_distance)
    canonical_keys = groups.filter("own = first").select("first.key")
    return restore_input_columns(
        join_decisions(
            prefix_input_columns(docs, key=document_key()), canonical_keys
        ).filter("tie = 0")
    )


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and fingerprint (`code`), and a lookup table of distinct fingerprints.

    In the lookup table, `own` is the fingerprint's canonical document and `first` is its component's.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = apply_text_udf(lambda text: simhash(text, shingle_words), "long")
    fingerprints = checkpoint_and_free_shuffle(
        docs.select(document_key().alias("key"), fingerprint.alias("code"))
    )
    distinct_fingerprints = checkpoint_and_free_shuffle(
        fingerprints.groupBy("code").agg(
            expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS own")
        )
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "code")
    members = distinct_fingerprints.join(components, "code", "left").withColumn(
        "component", coalesce("component", "code")
    )
    canonical_docs = members.groupBy("component").agg(F.min("own").alias("first"))
    return fingerprints, join_lookup(members, canonical_docs, ["component"])
