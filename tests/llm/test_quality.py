from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from crewbalance.llm.labellers import ABSTAIN, JUNK, LABELLERS, PROSE, apply_labellers
from crewbalance.llm.quality import (
    drop_low_quality,
    fit_label_model,
    fit_quality_model,
    score_quality,
)
from crewbalance.llm.queries import quality_scores
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of four ways."""
    words = generate_text(seed, 150).split()
    corrupted_variants = (
        [f"{word}###" for word in words],
        [f"{word.upper()}!!" for word in words[:15]] * 10,
        [f"{word} |" for word in words if len(word) > 5],
        [word for word in words[:6] for _ in range(25)],
    )
    return " ".join(corrupted_variants[seed % 4])


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_text(seed, 5 + seed) for seed in range(300)),
        *map(junk, range(300, 360)),
    ]
    return fit_quality_model(
        with_conflicting_columns(
            documents(spark, make_document_rows(texts) + make_edge_case_rows()),
            "draw",
            "votes",
        )
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    prose_accuracy = np.array([0.99, 0.9, 0.8, 0.95, 0.6])
    junk_accuracy = np.array([0.5, 0.9, 0.7, 0.3, 0.6])
    is_prose = rng.random((100_000, 1)) < 0.7
    is_correct = rng.random((100_000, 5)) < np.where(
        is_prose, prose_accuracy, junk_accuracy
    )
    votes = np.where(
        rng.random((100_000, 5)) < 0.2,
        ABSTAIN,
        np.where(is_correct == is_prose, PROSE, JUNK),
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    estimates = [
        label_model.prose_share,
        *label_model.right_on_prose,
        *label_model.right_on_junk,
    ]
    assert estimates == pytest.approx([0.7, *prose_accuracy, *junk_accuracy], abs=0.02)


def test_labellers_abstain_on_short_text():
    assert set(apply_labellers(b"Hello there", LABELLERS)) == {ABSTAIN}
    assert set(apply_labellers(generate_text(0, 200).encode(), LABELLERS)) == {PROSE}


def test_model_classifies_unseen_texts(model):
    assert all(
        model.score(generate_text(seed, seed % 200 + 1).encode()) > 0.5
        for seed in range(1000, 1200)
    )
    assert all(model.score(junk(seed).encode()) < 0.5 for seed in range(1000, 1040))


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "Quality", "kept"
    )
    scored_rows = score_quality(docs, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows())
    assert {
        (row.quality, row.kept) for row in scored_rows if not (row.text or "").strip()
    } == {(0.0, False)}
    assert all(row.kept for row in scored_rows if row.doc_id in (1, 5, 6, 7))
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.schema.names == docs.schema.names and filtered_df.count() == sum(
        row.kept for row in scored_rows
    )
    assert_conflicting_columns_preserved(scored_rows)


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(
        spark, make_document_rows(generate_text(seed, 100) for seed in range(50))
    )
    assert drop_low_quality(docs, fit_quality_model(docs, sample_rows=20)).count() == 50


def test_duplicates_do_not_bias_model(spark):
    texts = [
        *(generate_text(seed, 100) for seed in range(60)),
        *map(junk, range(12)),
        *[junk(0)] * 500,
    ]
    docs = documents(spark, make_document_rows(texts))
    assert drop_low_quality(docs, fit_quality_model(docs)).count() == 60


def test_query_agrees_with_held_out_labels(spark, sample):
    labels_df = spark.read.parquet(f"{sample}/labels.parquet").select(
        "doc_id", expr("quality = 1 AS good")
    )
    scored_df = quality_scores(spark, sample).join(labels_df, "doc_id")
    retention_rates = dict(
        scored_df.groupBy("good").agg(expr("avg(int(kept))")).collect()
    )
    assert retention_rates[True] > 0.99 and retention_rates[False] < 0.05


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert score_quality(docs, fit_quality_model(docs)).collect() == []
