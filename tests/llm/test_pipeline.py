from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

import corpus_pipeline
from crewbalance.llm.queries import SECRET_CONFIG_KEY, load_documents
from crewbalance.llm.rows import checkpoint_and_free_shuffle
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(autouse=True)
def secret(set_conf):
    set_conf(SECRET_CONFIG_KEY, "made up for the test")


def texts_of(docs: DataFrame) -> Counter:
    return Counter(collect_sorted_tuples(docs, "doc_id", "text"))


def test_each_stage_consumes_previous_stage_output(spark, sample):
    results = [load_documents(spark, sample)]
    for stage in STAGES.values():
        assert results[-1].dtypes == results[0].dtypes
        results.append(checkpoint_and_free_shuffle(stage(spark, results[-1], sample)))
    raw, filtered, deduplicated, pseudonymized, mixed = map(texts_of, results[:-1])
    assert deduplicated < filtered < raw and len(
        {text for _, text in deduplicated}
    ) == len(deduplicated)
    assert [doc_id for doc_id, _ in pseudonymized] == [
        doc_id for doc_id, _ in deduplicated
    ] and pseudonymized != deduplicated
    assert results[3].filter(length("text") != col("n_chars")).isEmpty()
    assert mixed.keys() <= pseudonymized.keys() and set(mixed.values()) == {1, 2}
    assert collect_sorted_tuples(
        results[-1].filter("start = 0"), "doc_id"
    ) == collect_sorted_tuples(results[-2], "doc_id")
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, sample)
    ) == collect_sorted_tuples(results[-1])


@pytest.mark.parametrize("name", STAGES)
def test_each_stage_handles_edge_case_rows(spark, name):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "pii", "kept", "copies", "quality"
    )
    result_df = STAGES[name](spark, docs, "unused")
    if name == "packing":
        assert result_df.filter("start = 0").count() == len(make_edge_case_rows())
    else:
        assert result_df.dtypes == docs.dtypes
        assert_conflicting_columns_preserved(result_df.collect())


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
