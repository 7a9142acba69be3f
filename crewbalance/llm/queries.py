"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from crewbalance.llm.chat import (
    as_reply_chains,
    format_reply_trees,
    read_trained_texts,
    read_turns,
)
from crewbalance.llm.compression import evaluate_compression
from crewbalance.llm.mixing import Mix, plan_mix
from crewbalance.llm.packing import Packing, pack_documents
from crewbalance.llm.pseudonyms import pseudonymize
from crewbalance.llm.quality import fit_quality_model, score_quality
from crewbalance.llm.repeats import remove_repeats
from crewbalance.llm.rows import utf8
from crewbalance.llm.sharding import assign_shards
from crewbalance.llm.simhash import near_duplicate_groups
from crewbalance.llm.tokens import resolve_tokenizer_path
from crewbalance.llm.winnowing import compare_with_edited_copies

MIX = Mix(weights=(3, 1, 2), volume=1.5, max_epochs=2)
PACKING = Packing(end_id=2, length=4096)
TOKENIZER = "word_bpe_49k.json"
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SECRET_CONFIG_KEY = "spark.crewbalance.pseudonymSecret"
_DEMO_SECRET = "for trials only"


def load_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def load_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/conversations.parquet")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the secret from the session config. If it is unset, warn and fall back to a public demo secret."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
    return secret or _DEMO_SECRET


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(load_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return with_checksums(
        pack_documents(
            load_documents(spark, tables_dir),
            resolve_tokenizer_path(TOKENIZER),
            PACKING,
        )
    ).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's probability of being prose rather than junk, using a model fitted on the same corpus."""
    docs = load_documents(spark, tables_dir)
    return score_quality(docs, fit_quality_model(docs)).select(
        "doc_id", "quality", "kept"
    )


def repeat_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return how much repeated text is removed from each document, with a digest of the remaining bytes."""
    return remove_repeats(
        load_documents(spark, tables_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        length(utf8()).cast("long").alias("n_bytes"),
        (length(utf8()) - length("kept")).cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def fingerprint_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return a digest of each document's fingerprints, and its similarity to an edited copy and to a neighbour."""
    compared = compare_with_edited_copies(load_documents(spark, tables_dir))
    return compared.withColumns(
        {name: sha2(name, 256) for name in ("fingerprint", "edited_fingerprint")}
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations, then hash the turns and loss-span text parsed back from each transcript."""
    parsed = format_reply_trees(as_reply_chains(turns)).select(
        "conv_id",
        read_turns("formatted").alias("turns"),
        array_join(read_trained_texts("formatted", "loss_spans"), "").alias("trained"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def shard_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's shard and slot. Shards are balanced by row count (`law`), so `grown_shard` is null."""
    records = load_documents(spark, tables_dir).select(
        "doc_id",
        (length(utf8()).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(utf8()).alias("text_crc32"),
        lit("rows").alias("law"),
        xxhash64(utf8()).alias("text_hash"),
    )
    assigned = assign_shards(records, SHARDS, key="text_hash").drop("text_hash")
    return assigned.withColumn("grown_shard", lit(None).cast("int"))


def mixture_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return how many words each document contributes to the training mix, with its source's size and target."""
    planned = plan_mix(load_documents(spark, tables_dir), MIX)
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "copies",
        "source",
    )


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, and the number of replacements."""
    pseudonymized = pseudonymize(
        load_documents(spark, tables_dir), get_pseudonym_secret(spark)
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(pii)) AS n_replaced", "pii.kind AS kinds"
    )


def compression_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's word counts and compression ratio, and whether it passes the filter rules."""
    return evaluate_compression(
        load_documents(spark, tables_dir).select("doc_id", "text")
    ).drop("text")
