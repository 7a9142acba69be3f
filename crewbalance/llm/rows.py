"""DataFrame helpers for passing input rows through an operator without column name collisions."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from crewbalance.functions import as_column
from crewbalance.sources.storage import materialize_as_table

_INPUT_PREFIX = "given_"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prefix_input_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Add `working_columns` and prefix the input columns (e.g. `given_text`) to avoid name collisions."""
    input_columns = (as_column(name).alias(_INPUT_PREFIX + name) for name in df.columns)
    return df.select(
        *input_columns,
        *(column.alias(name) for name, column in working_columns.items()),
    )


def restore_input_columns(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Select the input columns under their original names, then `new_columns`, which replace any of the same name."""
    names = [
        name.removeprefix(_INPUT_PREFIX)
        for name in df.columns
        if name.startswith(_INPUT_PREFIX)
    ]
    input_columns = (
        as_column(_INPUT_PREFIX + name).alias(name)
        for name in names
        if name.lower() not in new_columns
    )
    return df.select(
        *input_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any of the same name."""
    prefixed = prefix_input_columns(df, fields=struct_column)
    return restore_input_columns(
        prefixed,
        **{
            name: col("fields")[name]
            for name in prefixed.schema["fields"].dataType.names
        },
    )


def document_key() -> Column:
    """Return a compact, non-null join key that distinguishes different texts with the same `doc_id`."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def join_decisions(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Inner join `decisions` on `key` and add `tie`, a zero-based row number within each key."""
    # Align key nullability up front. If the join did it, the window would trigger a second shuffle.
    key = col("key").cast(df.schema["key"].dataType.toNullable())
    df, decisions = (side.withColumn("key", key) for side in (df, decisions))
    key_window = Window.partitionBy("key").orderBy("key")
    return df.join(decisions, "key").withColumn(
        "tie", row_number().over(key_window) - 1
    )


def utf8(column_name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(column_name, lit("")).cast("binary")


def apply_text_udf(func: Callable[[bytes], Any], result_ddl: str) -> Column:
    """Apply `func` to the bytes of each `text`, in Arrow batches. `result_ddl` is its SQL return type."""
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return apply_to_batch(utf8())


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and delete its upstream shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        return materialize_as_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
