"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labellers vote on every text. Expectation-maximisation estimates each labeller's accuracy from
their agreement alone (Dawid and Skene, 1979). The resulting soft labels train a logistic regression on
hashed features, which scores all documents, including those where the labellers abstained or disagreed.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from crewbalance.llm.labellers import JUNK, LABELLERS, PROSE, Labeller, apply_labellers
from crewbalance.llm.rows import (
    apply_text_udf,
    restore_input_columns,
    prefix_input_columns,
)

SAMPLE_ROWS = 10_000
THRESHOLD = 0.5
_FEATURE_BITS = 13
_TRAINING_STEPS = 60_000
_SAMPLE_HASH_RANGE = 1 << 62
# The priors assume a labeller is correct on half of all junk and nearly all prose, with a pseudocount of
# ten texts per class. This prevents label switching in a small or junk-free corpus.
_PRIOR_ON_JUNK = 0.5
_PRIOR_ON_PROSE = 0.98
_PRIOR_PROSE_SHARE = 0.8
_PRIOR_TEXTS = 10
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(0x80, 0x100)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 0x80,
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of prose in the corpus, and each labeller's accuracy on prose and on junk."""

    prose_share: float
    right_on_prose: np.ndarray
    right_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of prose for each row of votes, ignoring abstentions."""
        prose_evidence = (votes == PROSE) @ np.log(
            self.right_on_prose / (1 - self.right_on_junk)
        )
        junk_evidence = (votes == JUNK) @ np.log(
            self.right_on_junk / (1 - self.right_on_prose)
        )
        return _sigmoid(
            np.log(self.prose_share / (1 - self.prose_share))
            + prose_evidence
            - junk_evidence
        )


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression over `hashed_features`, and the label model that produced its training labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        if not text.strip():
            return 0.0
        indices, values = hashed_features(text)
        return float(_sigmoid(self.weights[indices] @ values + self.bias))


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> QualityModel:
    """Fit a quality model on unlabelled texts.

    The label model is fitted on vote pattern counts over all distinct texts. The classifier is fitted on at
    most `sample_rows` of those texts, sampled by a seeded hash. Texts are deduplicated so that a heavily
    duplicated page cannot bias either model. Null and blank texts are ignored; if no texts remain, the
    model predicts the prior probability of prose.
    """
    texts = docs.select(
        "text", pmod(xxhash64(lit(seed), "text"), lit(_SAMPLE_HASH_RANGE)).alias("draw")
    )
    texts = texts.filter(col("text").rlike(r"\S"))
    votes = apply_text_udf(
        lambda text: apply_labellers(text, labellers), "array<byte>"
    ).alias("votes")
    patterns = sorted(
        texts.select("draw", votes).distinct().groupBy("votes").count().collect()
    )
    counts = np.array([pattern["count"] for pattern in patterns])
    label_model = fit_label_model(
        np.array([pattern.votes for pattern in patterns]).reshape(-1, len(labellers)),
        counts,
    )

    fraction = min(1.0, sample_rows / max(counts.sum(), 1))
    features = apply_text_udf(
        hashed_features, "struct<slots: array<short>, values: array<float>>"
    ).alias("features")
    sampled = (
        texts.filter(col("draw") < int(fraction * _SAMPLE_HASH_RANGE))
        .distinct()
        .select("draw", votes, features)
    )
    training_data = sampled.orderBy("draw").limit(sample_rows).toArrow().flatten()
    targets = label_model.posterior(
        np.array(training_data["votes"].to_pylist()).reshape(-1, len(labellers))
    )
    indices, values = (
        training_data[f"features.{name}"].to_numpy() for name in ("slots", "values")
    )
    return QualityModel(
        label_model, *_fit_logistic(indices, values, targets, label_model.prose_share)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `quality`, the probability that a text is prose, and `kept`, whether it is at least `threshold`.

    Null and blank texts score 0. Long texts are not truncated, and identical texts score the same. Rows are
    scored independently without a shuffle, so duplicate rows, null ids and empty input need no special
    handling. Existing `quality` and `kept` columns are replaced.
    """
    scored = prefix_input_columns(docs, quality=apply_text_udf(model.score, "double"))
    return restore_input_columns(
        scored, quality=col("quality"), kept=col("quality") >= threshold
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    return restore_input_columns(
        score_quality(
            prefix_input_columns(docs, text=col("text")), model, threshold
        ).filter("kept")
    )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation on vote patterns and their counts until the posteriors converge."""
    prose_probs = 0.5 ** (votes == JUNK).sum(axis=1) ** 2
    while True:
        prose_counts = counts * prose_probs
        junk_counts = counts * (1 - prose_probs)
        model = LabelModel(
            _smoothed_rate(prose_counts.sum(), counts.sum(), _PRIOR_PROSE_SHARE),
            _smoothed_rate(
                prose_counts @ (votes == PROSE),
                prose_counts @ np.abs(votes),
                _PRIOR_ON_PROSE,
            ),
            _smoothed_rate(
                junk_counts @ (votes == JUNK),
                junk_counts @ np.abs(votes),
                _PRIOR_ON_JUNK,
            ),
        )
        previous_probs = prose_probs
        prose_probs = model.posterior(votes)
        if np.allclose(previous_probs, prose_probs, rtol=0, atol=1e-7):
            return model


def hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a non-blank text's sparse feature vector, as indices and the square roots of their frequencies.

    Three feature groups are weighted equally: words, character shape trigrams, and repetitions. A repetition
    feature encodes the distance to a word's last occurrence and whether the preceding word has the same distance.
    """
    word_hashes = np.fromiter(map(zlib.crc32, text.split()), np.uint32)
    shapes = np.frombuffer(
        b" %b " % text.translate(_CHAR_SHAPE_TABLE), np.uint8
    ).astype(np.uint32)
    order = np.argsort(word_hashes, kind="stable")
    distances = np.zeros(len(word_hashes) + 1, np.int64)
    distances[1 + order[1:]] = np.diff(order) * (
        word_hashes[order[1:]] == word_hashes[order[:-1]]
    )
    repetitions = (
        2 * np.frexp(distances[1:])[1] + (distances[1:] == distances[:-1])
    ).astype(np.uint32)

    frequencies = np.zeros(1 << _FEATURE_BITS, np.float32)
    for group, tokens in enumerate(
        (word_hashes, shapes[:-2] << 16 | shapes[1:-1] << 8 | shapes[2:], repetitions)
    ):
        counts = np.bincount(
            (tokens + np.uint32(group << 24)) * np.uint32(0x9E3779B1)
            >> 32 - _FEATURE_BITS
        )
        frequencies[: len(counts)] += counts.astype(np.float32) / len(tokens)
    indices = np.flatnonzero(frequencies > 0)
    return indices.astype(np.int16), np.sqrt(frequencies[indices])


def _fit_logistic(
    indices: np.ndarray, values: np.ndarray, targets: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Minimise cross entropy against soft targets by SGD, with a learning rate that decays linearly to zero."""
    weights = np.zeros(1 << _FEATURE_BITS)
    bias = np.log(prior / (1 - prior))
    steps = min(max(_TRAINING_STEPS, 3 * len(targets)), 200 * len(targets))
    for step in range(steps):
        row = step % len(targets)
        update = (1 - step / steps) * (
            targets[row] - _sigmoid(weights[indices[row]] @ values[row] + bias)
        )
        weights[indices[row]] += update * values[row]
        bias += update
    return weights, float(bias)


def _smoothed_rate(
    successes: np.ndarray, trials: np.ndarray, prior: float
) -> np.ndarray:
    return (successes + _PRIOR_TEXTS * prior) / (trials + _PRIOR_TEXTS)


def _sigmoid(logit: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logit / 2)
