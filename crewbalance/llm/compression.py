"""Compression-ratio quality filters: prose falls in a narrow band, repetitive text far below it, noise above it."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline_outer, xxhash64

from crewbalance.llm.rows import apply_text_udf, with_struct_fields

# (text length in bytes, min ratio, max ratio) for prose, where ratio is compressed size / raw size.
Band = tuple[int, float, float]

# Fallback for tables too small to fit bands on, wide enough for any prose at zstandard level 3.
# Base64-encoded random bytes fall just above the band at lengths of 256 bytes or more.
PROSE_BANDS = (
    (8, 0.00, 10.0),
    (64, 0.50, 1.30),
    (256, 0.38, 0.92),
    (1024, 0.28, 0.76),
    (4096, 0.22, 0.71),
    (65536, 0.15, 0.70),
    (1048576, 0.10, 0.70),
)
# Approximate ratio by length, used to extrapolate a fitted band to other lengths. Only relative values matter.
_TYPICAL_RATIOS = (
    (64, 1.0),
    (256, 0.72),
    (1024, 0.56),
    (4096, 0.47),
    (65536, 0.39),
    (1048576, 0.35),
)
_LEVEL = 3
_CLASSES_PER_DOUBLING = 2
_RATIO_STEPS = 1000
# A document's weight is split across its chunks. Integer weights keep the sums independent of row order.
_DOCUMENT_WEIGHT = 1 << 22
_MAD_TO_DEVIATION = 1.4826
_HISTOGRAM_ENTRIES_SCHEMA = (
    "array<struct<length_class: int, chunked: boolean, step: int, weight: long>>"
)
_SYMBOLS = b"#*$%&|<>"
_SPACES_AND_CONTINUATIONS = string.whitespace.encode() + bytes(range(0x80, 0xC0))
_RESULT_SCHEMA = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, ratio: double, n_chunks: long, n_odd_chunks: long, reason: string>"""


@dataclass(frozen=True)
class CompressionRules:
    """Document quality thresholds. Limits for lengths between two entries of `bands` are interpolated.

    If `bands` is empty, both it and `chunk_band` are fitted to the corpus. A fitted band spans `deviations_below`
    and `deviations_above` robust standard deviations around the median. It is wider above because names and
    numbers raise the ratio of good text. Each margin is at least `min_margin` times the median, since
    near-duplicates can shrink the deviation to zero. Formal prose reuses terms across pages, so the lower margin
    for whole documents is at least `reuse_margin` times the median.
    """

    bands: tuple[Band, ...] = ()
    chunk_bytes: int = 1024
    max_odd_chunk_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50
    chunk_band: tuple[float, float] | None = None
    deviations_below: float = 3.5
    deviations_above: float = 5.0
    min_margin: float = 0.1
    reuse_margin: float = 0.22
    min_class_documents: int = 30

    def limits(self, size: int) -> tuple[float, float]:
        return _interpolate(self.bands or PROSE_BANDS, size)

    def chunk_limits(self, size: int) -> tuple[float, float]:
        """Return the per-chunk ratio limits for a text of `size` bytes. A short text counts as a single chunk."""
        if self.chunk_band and size >= self.chunk_bytes:
            return self.chunk_band
        return self.limits(min(size, self.chunk_bytes))


def fit_compression_rules(
    docs: DataFrame, rules: CompressionRules = CompressionRules()
) -> CompressionRules:
    """Return `rules` with bands fitted to the median and median absolute deviation of the ratios per length class.

    Distinct texts that pass the base rule are weighted equally. Only ratios are shuffled, and only their
    histogram (bin width 0.001) is collected to the driver. Adjacent classes are pooled until they contain
    `min_class_documents`; a table with fewer such texts in total falls back to `PROSE_BANDS`. Full chunks all
    have the same length, so they form one class regardless of their source document.
    """
    doc_entries = docs.select(
        xxhash64("text"),
        apply_text_udf(
            lambda text: _histogram_entries(text, rules), _HISTOGRAM_ENTRIES_SCHEMA
        ).alias("votes"),
    )
    # With plain `inline`, Spark would infer a filter that runs the compression UDF a second time.
    entries = (
        doc_entries.distinct()
        .select(inline_outer("votes"))
        .filter("weight IS NOT NULL")
    )
    histogram = (
        entries.groupBy("length_class", "chunked", "step")
        .agg(F.sum("weight"))
        .collect()
    )
    return _fit_bands(np.array(histogram, np.int64).reshape(-1, 4), rules)


def evaluate_compression(
    docs: DataFrame, rules: CompressionRules = CompressionRules()
) -> DataFrame:
    """Add text statistics, compression metrics, a `kept` flag and a rejection `reason` to each document.

    `base_failed` flags documents with too few words, or too many words in repeated trigrams. Other documents are
    rejected if their `ratio` of compressed to raw size is outside the band for their length, or if too many of
    their fixed-size chunks are outside the chunk band. Rules without bands are first fitted to `docs`, which
    must then be mostly prose. No text is shuffled.

    Null and empty texts have zero counts and a null ratio, and are rejected as `few_words`. Long texts are not
    truncated. Limits are inclusive. Rows are evaluated independently, so duplicates, null IDs and empty tables
    need no special handling. Result columns overwrite input columns of the same name.
    """
    fitted_rules = rules if rules.bands else fit_compression_rules(docs, rules)
    return with_struct_fields(
        docs,
        apply_text_udf(lambda text: _evaluate_text(text, fitted_rules), _RESULT_SCHEMA),
    )


def _evaluate_text(text: bytes, rules: CompressionRules) -> dict:
    counts = _base_counts(text)
    ratio, chunk_ratios = _compression_ratios(text, rules.chunk_bytes)
    lower, upper = rules.limits(len(text))
    chunk_lower, chunk_upper = rules.chunk_limits(len(text))
    num_outliers = sum(
        not chunk_lower <= chunk_ratio <= chunk_upper for chunk_ratio in chunk_ratios
    )

    base_violations = _base_rule_violations(counts, rules)
    violations = {
        **base_violations,
        "repetitive": ratio is not None and ratio < lower,
        "incompressible": ratio is not None and ratio > upper,
        "odd_chunks": num_outliers > rules.max_odd_chunk_share * len(chunk_ratios),
    }
    reason = next((name for name, violated in violations.items() if violated), None)
    status = {
        "base_failed": any(base_violations.values()),
        "kept": reason is None,
        "reason": reason,
    }
    return {
        **counts,
        **status,
        "ratio": ratio,
        "n_chunks": len(chunk_ratios),
        "n_odd_chunks": num_outliers,
    }


def _compression_ratios(
    text: bytes, chunk_bytes: int
) -> tuple[float | None, list[float]]:
    """Return the compression ratio of the whole text and of each chunk."""
    compress = zstandard.ZstdCompressor(level=_LEVEL, write_content_size=False).compress
    # The last chunk overlaps the previous one, so all chunks have the same length and every byte is covered.
    chunk_size = min(chunk_bytes, len(text))
    starts = [
        min(start, len(text) - chunk_size) for start in range(0, len(text), chunk_bytes)
    ]
    chunk_ratios = [
        len(compress(text[start : start + chunk_size])) / chunk_size for start in starts
    ]
    return len(compress(text)) / len(text) if text else None, chunk_ratios


def _histogram_entries(
    text: bytes, rules: CompressionRules
) -> list[tuple[int, bool, int, int]]:
    if not text or _fails_base_rule(text, rules):
        return []
    ratio, chunk_ratios = _compression_ratios(text, rules.chunk_bytes)
    length_class = int(_CLASSES_PER_DOUBLING * math.log2(len(text)))
    bin_counts = Counter(
        round(chunk_ratio * _RATIO_STEPS)
        for chunk_ratio in chunk_ratios
        if len(text) >= rules.chunk_bytes
    )
    chunk_entries = [
        (length_class, True, ratio_bin, _DOCUMENT_WEIGHT * count // len(chunk_ratios))
        for ratio_bin, count in bin_counts.items()
    ]
    return [
        (length_class, False, round(ratio * _RATIO_STEPS), _DOCUMENT_WEIGHT),
        *chunk_entries,
    ]


def _fit_bands(histogram: np.ndarray, rules: CompressionRules) -> CompressionRules:
    """Fit bands outwards from the median length, skipping pools whose median ratio indicates mostly non-prose."""
    length_class, chunked, ratio_bin, weight = histogram.T
    ratio = ratio_bin / _RATIO_STEPS
    is_document = chunked == 0
    doc_counts = weight * (chunked == 0) // _DOCUMENT_WEIGHT
    min_docs = max(rules.min_class_documents, 1)
    if doc_counts.sum() < min_docs:
        return replace(rules, bands=PROSE_BANDS)
    pool_ids = _pool_length_classes(np.bincount(length_class, doc_counts), min_docs)[
        length_class
    ]

    def estimate_limits(
        mask: np.ndarray, margin_below: float
    ) -> tuple[float, float, float]:
        median = _weighted_median(ratio[mask], weight[mask])
        deviation = _MAD_TO_DEVIATION * _weighted_median(
            abs(ratio[mask] - median), weight[mask]
        )
        below = max(
            rules.deviations_below * deviation,
            rules.min_margin * median,
            margin_below * median,
        )
        above = max(rules.deviations_above * deviation, rules.min_margin * median)
        return median, median - below, median + above

    bands = set()
    valid_pools = []
    median_pool = int(_weighted_median(pool_ids, doc_counts))
    for pool_range, is_beyond in (
        (range(median_pool, -1, -1), np.less),
        (range(median_pool, pool_ids.max() + 1), np.greater),
    ):
        last_band = None
        for pool_id in pool_range:
            mask = is_document & (pool_ids == pool_id)
            size = round(
                2
                ** (
                    (_weighted_median(length_class[mask], doc_counts[mask]) + 0.5)
                    / _CLASSES_PER_DOUBLING
                )
            )
            median, *limits = estimate_limits(mask, rules.reuse_margin)
            _, lower, upper = (
                _extrapolate_band(last_band, size) if last_band else (size, *limits)
            )
            if lower <= median <= upper:
                last_band = (size, *limits)
                bands.add(last_band)
                valid_pools.append(pool_id)
        bands.update(
            _extrapolate_band(last_band, size)
            for size, _ in _TYPICAL_RATIOS
            if is_beyond(size, last_band[0])
        )

    chunk_mask = ~is_document & np.isin(pool_ids, valid_pools)
    has_enough_chunks = round(weight[chunk_mask].sum() / _DOCUMENT_WEIGHT) >= min_docs
    return replace(
        rules,
        bands=tuple(sorted(bands)),
        chunk_band=estimate_limits(chunk_mask, 0.0)[1:] if has_enough_chunks else None,
    )


def _pool_length_classes(doc_counts: np.ndarray, min_docs: int) -> np.ndarray:
    """Return the pool ID of each length class. An undersized final pool is merged into the previous one."""
    pool_ids, pool_id, pool_size = [], 0, 0
    for count in doc_counts:
        pool_ids.append(pool_id)
        pool_size += count
        if pool_size >= min_docs:
            pool_id, pool_size = pool_id + 1, 0
    return np.minimum(pool_ids, pool_id - 1)


def _extrapolate_band(band: Band, size: int) -> Band:
    """Extrapolate a band to `size`, lowering its minimum for longer texts and raising its maximum for shorter ones."""
    source_size, lower, upper = band
    (target_ratio,), (source_ratio,) = (
        _interpolate(_TYPICAL_RATIOS, length) for length in (size, source_size)
    )
    return (
        size,
        lower * min(target_ratio / source_ratio, 1),
        upper * max(target_ratio / source_ratio, 1),
    )


def _interpolate(rows: tuple[tuple, ...], size: int) -> tuple[float, ...]:
    sizes, *columns = zip(*rows)
    log_size = math.log(max(size, 1))
    log_sizes = np.log(sizes)
    return tuple(float(np.interp(log_size, log_sizes, column)) for column in columns)


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return float(
        values[order][
            np.searchsorted(cumulative_weights, (cumulative_weights[-1] + 1) // 2)
        ]
    )


def _fails_base_rule(text: bytes, rules: CompressionRules) -> bool:
    """Return whether a text violates the word count or repetition rule.

    Each duplicate trigram adds at most six repeated words. This upper bound lets most texts skip the exact count.
    """
    words = text.split()
    num_duplicate_trigrams = max(len(words) - 2, 0) - len(
        set(zip(words, words[1:], words[2:]))
    )
    worst_case = {"n_words": len(words), "n_repeat_words": 6 * num_duplicate_trigrams}
    return any(_base_rule_violations(worst_case, rules).values()) and any(
        _base_rule_violations(_base_counts(text), rules).values()
    )


def _base_rule_violations(
    counts: dict[str, int], rules: CompressionRules
) -> dict[str, bool]:
    return {
        "few_words": counts["n_words"] < rules.min_words,
        "repeated_words": 100 * counts["n_repeat_words"]
        > rules.max_repeat_percent * counts["n_words"],
    }


def _base_counts(text: bytes) -> dict[str, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _SPACES_AND_CONTINUATIONS)),
        "n_symbols": len(text) - len(text.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    if len(words) < 4:
        return 0
    word_ids = np.fromiter(
        map({}.setdefault, words, range(len(words))), np.int64, len(words)
    )
    _, bigram_ids = np.unique(
        word_ids[:-2] * len(words) + word_ids[1:-1], return_inverse=True
    )
    _, trigram_ids, counts = np.unique(
        bigram_ids * len(words) + word_ids[2:], return_inverse=True, return_counts=True
    )
    return int(np.count_nonzero(np.convolve(counts[trigram_ids] - 1, [1, 1, 1])))
