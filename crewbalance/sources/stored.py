"""Parquet tables that jobs update in place, partitioned by month.

Each update writes new data files, then a small commit file listing the directories that make up the table.
A job can therefore read the table it is overwriting, a failed update leaves the table unchanged, and untouched
partitions keep their files. Files are never deleted. Concurrent writers are not supported.

Appends use size-tiered compaction: directories are merged once several of similar size accumulate, so both
the directory count and write amplification grow logarithmically with table size.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Callable, Collection
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from crewbalance.sources.storage import HadoopPath, generate_unique_id

Months = Collection[dt.date]
MergeFunction = Callable[[DataFrame], DataFrame]

_ANY_MONTH = "*"
_DIRS_PER_MERGE = 4


def get_distinct_months(df: DataFrame) -> list[dt.date]:
    """Return the sorted, distinct non-null periods. The range of valid years bounds the collected result."""
    return sorted(
        row.period for row in df.select("period").distinct().collect() if row.period
    )


def filter_by_months(df: DataFrame, months: Months) -> DataFrame:
    return df.filter(
        col("period").cast("string").isin([month.isoformat() for month in months])
    )


class StoredTable:
    """A versioned table stored at `path`. Each commit can include `note` metadata, such as a batch ID."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = HadoopPath(spark, path)

    @property
    def version(self) -> int:
        """The number of commits, found by exponential search because streams create too many files to list."""
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._commit_file(version).exists(),
        )

    @property
    def note(self) -> dict[str, Any]:
        return self._current()["note"]

    def read(self, months: Months | None = None) -> DataFrame:
        """Read the current snapshot. For tables partitioned by month, `months` optionally prunes partitions."""
        commit = self._current()
        if "schema" not in commit:
            raise FileNotFoundError(f"no table at {self._root}")
        partition_keys = (
            commit["folders"]
            if months is None
            else [month.isoformat() for month in months]
        )
        folders = [
            folder
            for key in partition_keys
            for folder in commit["folders"].get(key, [])
        ]
        return self._read(folders, StructType.fromJson(commit["schema"]))

    def overwrite(self, df: DataFrame, **note: Any) -> None:
        self._commit(df, {_ANY_MONTH: [self._write(df)]}, note)

    def append(self, df: DataFrame, **note: Any) -> None:
        self._extend(
            df, {_ANY_MONTH: [self._write(df)]}, lambda combined_df: combined_df, note
        )

    def append_by_month(
        self, df: DataFrame, merge_fn: MergeFunction, **note: Any
    ) -> None:
        """Append rows to their month partitions. `merge_fn` is applied during compaction and may aggregate rows."""
        self._extend(df, self._write_months(df), merge_fn, note)

    def overwrite_by_month(
        self, df: DataFrame, *, rebalance: bool = True, **note: Any
    ) -> None:
        """Overwrite the entire table with `df`, partitioned by `period`, which must be non-null.

        Disable `rebalance` to avoid a shuffle if `df` is already evenly range-partitioned by month.
        """
        self._commit(df, self._write_months(df, rebalance), note)

    def replace_months(self, df: DataFrame, months: Months, **note: Any) -> None:
        """Overwrite the given month partitions with `df`. Those with no rows in `df` become empty."""
        target_months = {month.isoformat() for month in months}
        new_partitions = self._write_months(df)
        if not new_partitions.keys() <= target_months:
            raise ValueError(
                f"rows of {sorted(new_partitions.keys() - target_months)} are outside the months to replace"
            )
        unchanged = {
            month: folders
            for month, folders in self._current()["folders"].items()
            if month not in target_months
        }
        self._commit(df, unchanged | new_partitions, note)

    def compact(self) -> None:
        """Compact the directories created by `append` into one, preserving `note` so a stream can resume."""
        if len(self._current()["folders"].get(_ANY_MONTH, [])) > 1:
            self.overwrite(self.read().hint("rebalance"), **self.note)

    def unused_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for external retention cleanup."""
        referenced = {
            folder.split("/")[0]
            for folders in self._current()["folders"].values()
            for folder in folders
        }
        return [
            f"{self._root}/{name}"
            for name in self._root.names()
            if name.startswith("data-") and name not in referenced
        ]

    def _extend(
        self,
        df: DataFrame,
        new_partitions: dict[str, list[str]],
        merge_fn: MergeFunction,
        note: dict[str, Any],
    ) -> None:
        folders = self._current()["folders"]
        for key, new_folders in new_partitions.items():
            folders[key] = folders.get(key, []) + new_folders
            if (num_candidates := self._newest_alike(folders[key])) >= _DIRS_PER_MERGE:
                merged_df = merge_fn(
                    self._read(folders[key][-num_candidates:], df.schema)
                )
                folders[key][-num_candidates:] = [
                    self._write(merged_df.hint("rebalance"))
                ]
        self._commit(df, folders, note)

    def _newest_alike(self, folders: list[str]) -> int:
        """Count the directories after the last one that is over twice the size of all newer ones combined."""
        cumulative_size = 0
        for index, folder in enumerate(reversed(folders)):
            size = (self._root / folder).size()
            if index and size > 2 * cumulative_size:
                return index
            cumulative_size += size
        return len(folders)

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *(f"{self._root}/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = f"data-{generate_unique_id()}"
        df.write.partitionBy(*partition_by).parquet(f"{self._root}/{folder}")
        return folder

    def _write_months(
        self, df: DataFrame, rebalance: bool = True
    ) -> dict[str, list[str]]:
        # Rebalancing coalesces small months into few files and splits skewed months across tasks.
        output_df = df.withColumn("stored_month", col("period").cast("string"))
        folder = self._write(
            output_df.hint("rebalance", "stored_month") if rebalance else output_df,
            "stored_month",
        )
        partitions = [
            name
            for name in (self._root / folder).names()
            if name.startswith("stored_month=")
        ]
        return {
            dir_name.partition("=")[2]: [f"{folder}/{dir_name}"]
            for dir_name in partitions
        }

    def _current(self) -> dict[str, Any]:
        version = self.version
        return (
            self._commit_file(version).read_json()
            if version
            else {"folders": {}, "note": {}}
        )

    def _commit_file(self, version: int) -> HadoopPath:
        return self._root / f"_commits/{version:010d}.json"

    def _commit(
        self, df: DataFrame, folders: dict[str, list[str]], note: dict[str, Any]
    ) -> None:
        commit = {"schema": df.schema.jsonValue(), "folders": folders, "note": note}
        self._commit_file(self.version + 1).create_json(commit)
