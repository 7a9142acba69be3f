from __future__ import annotations

import math
import random
from collections import Counter
from itertools import cycle

import pytest

from crewbalance.llm.mixing import Mix, mix_sources, plan_mix
from crewbalance.llm.queries import MIX, load_documents, mixture_plan
from tests.llm.corpus import (
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    get_final_plan,
    group_rows,
    collect_sorted_tuples,
)


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(["a", "B", "c", "￿", "😀", None], [50, 20, 3, 9, 1, 9], k=900)
    return [
        (doc_id, "word " * rng.randint(0, 80), source)
        for doc_id, source in enumerate(sources)
    ]


def reference_targets(sizes: Counter, mix: Mix) -> dict:
    """Compute per-source targets by iteratively capping at `max_epochs` and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = (
        mix.weights
        if isinstance(mix.weights, dict)
        else dict(zip(sorted_sources, cycle(mix.weights)))
    )
    fixed_targets = {source: 0 for source in sizes if not weights.get(source)}
    while True:
        uncapped_sources = [source for source in sizes if source not in fixed_targets]
        remaining_budget = mix.volume * sizes.total() - sum(fixed_targets.values())
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        capped_targets = {
            s: mix.max_epochs * sizes[s]
            for s in uncapped_sources
            if shares[s] > mix.max_epochs * sizes[s]
        }
        if not capped_targets:
            return fixed_targets | shares
        fixed_targets |= capped_targets


def assert_valid_mix_plan(plan_rows: list, input_rows: list[tuple], mix: Mix) -> None:
    expected_sizes = [
        (doc_id, source, len(WORD_PATTERN.findall(text or "")))
        for doc_id, text, source in input_rows
    ]
    assert_same_rows(
        ((row.doc_id, row.source, row.size) for row in plan_rows), expected_sizes
    )
    by_source = group_rows(plan_rows, "source")
    sizes = Counter(
        {
            source: sum(row.size for row in source_rows)
            for (source,), source_rows in by_source.items()
        }
    )
    for source, target in reference_targets(sizes, mix).items():
        source_rows, sampling_rate = by_source[source,], target / max(sizes[source], 1)
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


@pytest.mark.parametrize(
    "mix", [MIX, Mix({"a": 1, None: 0.5, "absent": 4}, 0.4), Mix([1], 5, 2.5)]
)
def test_sources_meet_their_targets(spark, mix):
    assert_valid_mix_plan(
        plan_mix(documents(spark, make_skewed_rows()), mix).collect(),
        make_skewed_rows(),
        mix,
    )


def test_handles_edge_case_and_duplicate_rows(spark):
    rows = (
        make_edge_case_rows()
        + [(10, "the same row", "copies")] * 99
        + [(11, "", "wordless")]
    )
    mix = Mix({"copies": 1, "web": 2, None: 1, "wordless": 1}, volume=0.01)
    plan_rows = plan_mix(
        with_conflicting_columns(documents(spark, rows), "size", "target"), mix
    ).collect()
    assert_valid_mix_plan(plan_rows, rows, mix)
    assert_conflicting_columns_preserved(plan_rows)


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = with_conflicting_columns(documents(spark, make_skewed_rows()), "copies")
    copies = dict(collect_sorted_tuples(plan_mix(docs, MIX), "doc_id", "copies"))
    mixed_df = mix_sources(docs.repartition(7), MIX)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(copies)
    assert (
        dict(
            collect_sorted_tuples(
                plan_mix(docs, Mix(MIX.weights, MIX.volume, seed=1)), "doc_id", "copies"
            )
        )
        != copies
    )


def test_rows_are_shuffled_once_with_unused_columns_pruned(spark, sample, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_final_plan(mixture_plan(spark, sample))
    assert (
        plan.count("Exchange hashpartitioning(key#") == 2 and "given_text" not in plan
    )


def test_query_returns_valid_mix_plan(spark, sample):
    plan_rows = mixture_plan(spark, sample).collect()
    assert_valid_mix_plan(
        plan_rows,
        load_documents(spark, sample).select("doc_id", "text", "source").collect(),
        MIX,
    )
    assert all(row.taken == row.copies * row.size for row in plan_rows)


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), MIX).collect() == []
