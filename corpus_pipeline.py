"""From raw documents to packed training sequences: filter, deduplicate, pseudonymize, mix and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Every stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewbalance.llm.mixing import mix_sources
from crewbalance.llm.packing import pack_documents
from crewbalance.llm.pseudonyms import pseudonymize
from crewbalance.llm.quality import drop_low_quality, fit_quality_model
from crewbalance.llm.queries import (
    MIX,
    PACKING,
    TOKENIZER,
    load_documents,
    get_pseudonym_secret,
    with_checksums,
)
from crewbalance.llm.rows import (
    checkpoint_and_free_shuffle,
    restore_input_columns,
    prefix_input_columns,
)
from crewbalance.llm.simhash import drop_near_duplicates
from crewbalance.llm.tokens import resolve_tokenizer_path
from crewbalance.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop low-quality ones, including null and blank texts."""
    return drop_low_quality(docs, fit_quality_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group. Blank texts form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. All rows and text lengths are preserved, so `n_chars` stays valid."""
    pseudonymized = pseudonymize(
        prefix_input_columns(docs, text=col("text")), get_pseudonym_secret(spark)
    )
    return restore_input_columns(pseudonymized.withColumn("given_text", col("text")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times so that every source, including null, meets its target."""
    return mix_sources(docs, MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences: one row per segment, with its `ids`. Null text is treated as empty."""
    return with_checksums(
        pack_documents(docs, resolve_tokenizer_path(TOKENIZER), PACKING)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii_pseudonyms", hide_personal_data),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, checkpointing each result to the shared directory.

    Empty input produces empty output. Extra columns pass unchanged through all stages but the last.
    """
    docs = load_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_and_free_shuffle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
