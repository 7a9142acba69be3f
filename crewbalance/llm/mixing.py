"""Mix sources to target weights using systematic sampling (Madow, 1949)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from crewbalance.llm.ordering import prefix_sums
from crewbalance.llm.rows import (
    document_key,
    join_decisions,
    checkpoint_and_free_shuffle,
    restore_input_columns,
    prefix_input_columns,
)
from crewbalance.operators.joins import join_summary

# Expected copy counts use fixed-point units of 1 / _UNIT, so that sums are exact and order-independent.
_UNIT = 10**12
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mix:
    """Configuration for how much to sample from each source.

    `weights` is either a mapping by source name, where unlisted sources get weight 0, or a list assigned
    cyclically to the sources in code point order, nulls last. A budget of `volume` times the corpus word count
    is split by weight. Each source is capped at `max_epochs` times its size, and the excess is redistributed.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and no negative weight, volume or number of epochs"
            )


def plan_mix(docs: DataFrame, mix: Mix) -> DataFrame:
    """Add each document's `size` in words, its source's `source_size` and `target`, and its number of `copies`.

    A document's expected copy count is target / source_size. These are accumulated per source from a single
    random offset, and a document gets one copy for each integer its interval crosses. Documents are ordered by
    size, so a source misses its target by less than its longest document. The result is deterministic per seed.

    Null is treated as a regular source. Null and blank texts have size 0, and a source with no words is not
    sampled. Long texts are not truncated. Size ties are broken by a seeded hash; duplicate rows and rows with null
    ids are sampled individually. Empty input gives empty output. The four columns are overwritten if present.
    """
    keyed = prefix_input_columns(
        docs, key=struct(document_key().alias("document"), "source")
    )
    word_count = coalesce(regexp_count("given_text", lit(_WORD_PATTERN)), lit(0)).cast(
        "long"
    )
    key_stats = keyed.groupBy("key").agg(
        F.max(word_count).alias("size"), count("*").alias("rows")
    )
    doc_sizes = checkpoint_and_free_shuffle(key_stats.select("*", "key.source"))
    sources = doc_sizes.groupBy("source").agg(
        F.sum(col("size") * col("rows")).alias("source_size")
    )

    expected_copies = coalesce(
        F.round(try_divide("target", "source_size") * _UNIT), lit(0)
    ).cast("decimal(18, 0)")
    with_rates = join_summary(
        doc_sizes,
        source_targets(sources, mix).withColumn("expected", expected_copies),
        ["source"],
    )
    with_tiebreaker = with_rates.withColumn("draw", xxhash64(lit(mix.seed), "key"))
    cumulative = prefix_sums(
        with_tiebreaker,
        ["size", "draw", "key"],
        ["source"],
        before=col("expected") * col("rows"),
    )

    offset = pmod(xxhash64(lit(mix.seed), "source"), lit(_UNIT))
    intervals = join_decisions(keyed, cumulative).withColumn(
        "reached", offset + col("before") + col("tie") * col("expected")
    )
    copies = expr(f"(reached + expected) div {_UNIT} - reached div {_UNIT}")
    return restore_input_columns(
        intervals,
        size=col("size"),
        source_size=col("source_size"),
        target=col("target"),
        copies=copies,
    )


def mix_sources(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each input row, unchanged, repeated by the number of `copies` that `plan_mix` assigns it."""
    plan = plan_mix(
        prefix_input_columns(
            docs, **{name: col(name) for name in ("doc_id", "source", "text")}
        ),
        mix,
    )
    return restore_input_columns(
        plan.withColumn(
            "copy", explode(array_repeat(lit(0), col("copies").cast("int")))
        )
    )


def source_targets(sources: DataFrame, mix: Mix) -> DataFrame:
    """Add the `target` word count for each `source` and `source_size`, using water-filling.

    Once the excess is redistributed, all uncapped sources get the same number of words per unit of weight.
    Sources reach their caps in order of cap / weight. Assuming that only the sources before a given one are
    capped yields a lower bound on that rate, so the true rate is the maximum of these bounds.
    """
    weighted = _with_weights(sources, mix.weights).withColumn(
        "cap", col("source_size") * lit(float(mix.max_epochs))
    )
    weighted = checkpoint_and_free_shuffle(
        weighted.withColumn("full_at", try_divide("cap", "weight"))
    )
    total_words, total_weight = weighted.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    sum_exprs = {"words_before": col("source_size"), "weight_before": col("weight")}
    cumulative = prefix_sums(
        weighted.filter("weight > 0"), ["full_at", "source"], **sum_exprs
    )
    remaining_words = float(mix.volume) * (total_words or 0) - float(
        mix.max_epochs
    ) * col("words_before")
    words_per_weight = (
        cumulative.agg(
            F.max(remaining_words / (lit(total_weight) - col("weight_before")))
        ).first()[0]
        or 0.0
    )
    return weighted.select(
        "source",
        "source_size",
        least("cap", words_per_weight * col("weight")).alias("target"),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    """Add each source's `weight` as a fixed-point integer scaled by 10**9."""

    def to_fixed_point(weight: float) -> Column:
        return lit(round(weight * 10**9)).cast("decimal(20, 0)")

    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), to_fixed_point(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, to_fixed_point(0)))
    numbered = prefix_sums(
        sources.withColumn("unnamed", isnull("source")),
        ["unnamed", "source"],
        number=lit(1),
    )
    return numbered.withColumn(
        "weight", array(*map(to_fixed_point, weights))[col("number") % len(weights)]
    )
