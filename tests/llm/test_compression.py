from __future__ import annotations

import base64
import random
import string
from collections import Counter

import pytest

from crewbalance.llm.compression import (
    CompressionRules,
    fit_compression_rules,
    evaluate_compression,
)
from crewbalance.llm.queries import compression_verdicts, load_documents
from tests.llm.corpus import (
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    documents,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_random_base64(size: int) -> str:
    return base64.encodebytes(random.Random(0).randbytes(size)).decode()


def generate_random_words(alphabet: str, size: int, seed: int = 0) -> str:
    """Random words, made up for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=8)) for _ in range(size // 9))


def log_lines(size: int, seed: int = 0) -> str:
    """Lines from one template, made up for the tests."""
    randrange = random.Random(seed).randrange
    template = "2024-05-01T10:{:02}:{:02}Z level=INFO request_id={} handler=checkout status=200 elapsed_ns={}"
    return "\n".join(
        template.format(n // 60 % 60, n % 60, randrange(10**9), randrange(10**9))
        for n in range(size // 95)
    )


def generate_corpus() -> list[str]:
    return [generate_text(seed, round(60 * 1.014**seed)) for seed in range(300)]


def get_rejected_ids(spark, texts: list[str]) -> list[int]:
    results = (
        evaluate_compression(documents(spark, make_document_rows(texts, 0)))
        .drop("text")
        .collect()
    )
    assert not any(row.base_failed for row in results)
    return sorted(row.doc_id for row in results if not row.kept)


def test_edge_case_counts_match_reference(spark):
    rows = make_edge_case_rows() + make_document_rows(
        ["a a a a", "a b c a b c d", "x\nx\n \n \nx \nx\r\nx", "a b c"]
    )
    results = evaluate_compression(
        with_conflicting_columns(documents(spark, rows), "N_WORDS", "kept")
    ).collect()
    assert_same_rows(
        ([row[name] for name in COUNT_COLUMNS] for row in results),
        (reference_counts(*row[:2]) for row in rows),
    )
    assert {(row.kept, row.ratio, row.reason) for row in results if not row.text} == {
        (False, None, "few_words")
    }
    assert_conflicting_columns_preserved(results)


def test_each_rule_reports_rejection_reason(spark):
    # Synthetic texts, most of which deliberately violate a rule.
    counter_text = " ".join(
        f"request-handled-without-any-error-{number:06}" for number in range(300)
    )
    repeated_passage = " ".join(generate_text(3, 25).split()[::-1])
    expected_reasons = {
        generate_text(1, 49): "few_words",
        generate_text(1, 50): None,
        generate_text(2, 40_000): None,
        f"{repeated_passage} {generate_text(4, 50)} {repeated_passage}": None,
        f"{repeated_passage} {generate_text(4, 49)} {repeated_passage}": "repeated_words",
        counter_text: "repetitive",
        generate_random_base64(6000): "incompressible",
        f"{generate_text(5, 2000)} {counter_text}": "odd_chunks",
        f"{generate_text(6, 1000)} {generate_random_base64(5000)}": "odd_chunks",
    }
    results = evaluate_compression(
        documents(spark, make_document_rows(expected_reasons))
    ).collect()
    assert [(row.reason, row.kept) for row in results] == [
        (expected_reasons[r.text], expected_reasons[r.text] is None) for r in results
    ]


def test_rejects_random_and_templated_text_at_any_length(spark):
    alphabets = (
        string.ascii_lowercase,
        string.ascii_lowercase + string.digits,
        "0123456789abcdef",
    )
    sizes = (4096, 75_000, 1 << 20)
    junk = [
        generate_random_words(alphabet, size)
        for alphabet in alphabets
        for size in sizes
    ] + list(map(log_lines, sizes))
    assert get_rejected_ids(
        spark, [*junk, *generate_corpus(), generate_text(1000, 170_000)]
    ) == list(range(len(junk)))


def test_junk_dominating_a_length_bucket_does_not_skew_its_band(spark):
    junk = [
        generate_random_words(string.ascii_lowercase, 40_000, seed)
        for seed in range(40)
    ]
    junk += [log_lines(80_000, seed) for seed in range(40)]
    assert get_rejected_ids(
        spark,
        [
            *junk,
            *generate_corpus(),
            generate_text(1000, 6500),
            generate_text(1001, 13_000),
        ],
    ) == list(range(len(junk)))


def test_bands_adapt_to_corpus(spark):
    # Doubling every letter makes the synthetic prose far more compressible.
    doubled = [
        text.translate({ord(letter): 2 * letter for letter in string.ascii_lowercase})
        for text in generate_corpus()
    ]
    assert get_rejected_ids(spark, doubled) == []
    assert get_rejected_ids(spark, [doubled[150], *generate_corpus()]) == [0]


def test_bands_are_independent_of_duplicates_and_partitioning(spark):
    texts = [*generate_corpus(), log_lines(4096)]
    duplicated_df = documents(
        spark, make_document_rows(texts + texts[-1:] * 1000)
    ).repartition(7)
    assert fit_compression_rules(duplicated_df) == fit_compression_rules(
        documents(spark, make_document_rows(texts))
    )


def test_limits_are_interpolated_by_length():
    rules = CompressionRules(bands=((100, 0.5, 1.0), (10_000, 0.1, 0.6)))
    actual = [limit for size in (0, 1000, 10**9) for limit in rules.limits(size)]
    assert actual == pytest.approx([0.5, 1.0, 0.3, 0.8, 0.1, 0.6])


def test_query_matches_reference_counts_and_keeps_good_documents(spark, sample):
    verdicts_df = compression_verdicts(spark, sample)
    docs = load_documents(spark, sample).collect()
    assert_same_rows(
        verdicts_df.select(*COUNT_COLUMNS).collect(),
        (reference_counts(doc.doc_id, doc.text) for doc in docs),
    )
    high_quality_df = verdicts_df.join(
        spark.read.parquet(f"{sample}/labels.parquet").filter("quality = 1"), "doc_id"
    )
    assert high_quality_df.filter("kept = base_failed").collect() == []


def test_query_rejects_bad_documents_that_pass_base_rule(spark, sample):
    low_quality_df = spark.read.parquet(f"{sample}/labels.parquet").filter(
        "quality = 0"
    )
    assert (
        not compression_verdicts(spark, sample)
        .join(low_quality_df, "doc_id")
        .filter("NOT kept AND NOT base_failed")
        .isEmpty()
    )


def test_handles_empty_input(spark):
    assert evaluate_compression(documents(spark, [])).collect() == []
