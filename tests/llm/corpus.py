"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
_SYLLABLES = (
    "ka",
    "lo",
    "mir",
    "ten",
    "sa",
    "vu",
    "ré",
    "on",
    "di",
    "pel",
    "gri",
    "ho",
    "ast",
    "wen",
    "qu",
    "bi",
)
_STOP_WORDS = ("the", "of", "and", "a", "to", "in", "is")
# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "given_text",
    "key",
    "tie",
    "fields",
    "code",
    "stripe",
    "rank",
    "values",
    "runs",
    "_block",
    "a.b",
    "we`ird",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words mixed with stop words."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        sentence_length = min(rng.randint(5, 16), num_words)
        pseudo_words = (
            "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            for _ in range(sentence_length)
        )
        sentence_words = (
            rng.choice(_STOP_WORDS) if rng.random() < 0.35 else word
            for word in pseudo_words
        )
        sentences.append(
            " ".join(sentence_words).capitalize() + rng.choice((". ", ". ", ".\n"))
        )
        num_words -= sentence_length
    return "".join(sentences).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return `(doc_id, text, source)` rows covering nulls, blank and long texts, and duplicate rows and IDs."""
    return [
        (1, generate_text(1, 120), "web"),
        (2, None, "web"),
        (3, "", None),
        (4, " \t\r\n\x0b\x0c", "books"),
        (5, generate_text(2, 30_000), "books"),
        (6, generate_text(3, 70), "web"),
        (6, generate_text(3, 70), "web"),
        (7, generate_text(4, 90), "Éditions"),
        (7, generate_text(5, 90), "Éditions"),
        (None, generate_text(6, 60), None),
        (None, None, None),
        (-8, "Two WORDS", "web"),
        (
            9,
            "ÀÉ İ ß 漢字。 😀 no break\x00nul\x1c é <|endoftext|> it's #1 <b>&\r\n\r\nend",
            "",
        ),
        (1 << 62, "x" * 700, "web"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(
        spark, "doc_id long, text string, source string", rows
    ).repartition(3)


def make_document_rows(texts: Iterable[str | None], start_id: int = 100) -> list[tuple]:
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts, start_id)]


def with_conflicting_columns(docs: DataFrame, *extra_cols: str) -> DataFrame:
    return docs.select(
        "*", *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_cols))
    )


def assert_conflicting_columns_preserved(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}
