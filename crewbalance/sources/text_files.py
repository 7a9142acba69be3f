"""Read files in parallel while preserving line numbers."""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from crewbalance.operators.joins import join_summary
from crewbalance.sources.storage import materialize, pin_partitioning

SPLIT_KEYS = ("_file", "_split")


def materialize_scan(scan_df: DataFrame, in_place: bool = False) -> DataFrame:
    """Tag each row of a file scan with `_file`, `_split` and a `_row` ID that increases within the split.

    The scan is materialized because splits depend on the executor count, so a rescan could tag rows differently.
    For immutable files, use `in_place` to pin the partitioning without copying any data.
    """
    metadata_exprs = (
        "_metadata.file_path AS _file",
        "_metadata.file_block_start AS _split",
    )
    tagged_df = scan_df.selectExpr(
        "*", *metadata_exprs, "monotonically_increasing_id() AS _row"
    )
    return pin_partitioning(tagged_df) if in_place else materialize(tagged_df)


def summarize_splits(tagged_df: DataFrame, *extra_aggs: Column) -> pd.DataFrame:
    """Return each split, in order, with `extra_aggs`, its file number and the offsets to add to `_row`."""
    counts = tagged_df.groupBy(*SPLIT_KEYS).agg(
        expr("count(*) AS rows"), expr("max(_row) AS last_row"), *extra_aggs
    )
    splits = counts.toArrow().to_pandas().sort_values(list(SPLIT_KEYS))
    by_file = splits.groupby("_file")
    return splits.assign(
        file_no=by_file.ngroup() + 1,
        line_no=by_file["rows"].cumsum() - splits["last_row"],
        place=splits["rows"].cumsum() - splits["last_row"],
    )


def with_row_numbers(
    tagged_df: DataFrame, splits: pd.DataFrame, *extra_cols: str
) -> DataFrame:
    """Add `file_no`, per-file `line_no`, global row number `place` and the integer `extra_cols` from `splits`.

    All three numbers are 1-based, with files ordered by path. As in `zipWithIndex`, this only needs
    one collected count per split and does not shuffle rows.
    """
    int_cols = ["_split", "file_no", "line_no", "place", *extra_cols]
    schema = pa.schema(
        [("_file", pa.string()), *((name, pa.int64()) for name in int_cols)]
    )
    offsets = tagged_df.sparkSession.createDataFrame(
        pa.Table.from_pandas(splits, schema, preserve_index=False)
    )
    row_number_cols = {name: expr(f"{name} + _row") for name in ("line_no", "place")}
    return join_summary(tagged_df, offsets, SPLIT_KEYS).withColumns(row_number_cols)


def read_lines(
    spark: SparkSession, path: str | list[str], in_place: bool = False
) -> DataFrame:
    """Read text files as `raw_line` rows with `path`, `modified_at` and the columns from `with_row_numbers`."""
    scan_df = spark.read.text(path, lineSep="\n").selectExpr(
        "value AS raw_line",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS modified_at",
    )
    lines = materialize_scan(scan_df, in_place)
    return (
        with_row_numbers(lines, summarize_splits(lines))
        .drop("_split", "_row")
        .withColumnRenamed("_file", "path")
    )
