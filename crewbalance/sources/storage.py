"""Utilities for small files and working directories on the file system that Spark is using."""

from __future__ import annotations

import json
import posixpath
import tempfile
import uuid
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from crewbalance.functions import quote_identifier

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Converting to Java strings and dates in an RDD would corrupt non-UTF-8 bytes and dates the local calendar skips.
_TO_RDD = {"string": "binary", "date": "unix_date"}
_FROM_RDD = {"string": "string", "date": "date_from_unix_date"}


class HadoopPath:
    """A path on a Hadoop file system. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches(self) -> list[str]:
        """Return the files and directories that match this path as a glob pattern."""
        return [
            entry.getPath().toString()
            for entry in self._files.globStatus(self._path) or []
        ]

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the total size of this file or directory tree in bytes."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to `target`, which must not already exist."""
        self._files.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Create the JSON file atomically, so readers never see a partial write."""
        temp_path = HadoopPath(
            self.spark,
            f"{self._path.getParent().toString()}/.draft-{generate_unique_id()}",
        )
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_path.move_to(self)


def generate_unique_id() -> str:
    return uuid.uuid4().hex[:12]


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="crewbalance-")
    if posixpath.normpath(urlparse(shared_dir).path) not in (
        sc.getCheckpointDir() or ""
    ):
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if provided, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/crewbalance-{generate_unique_id()}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame to the shared directory, so it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def pin_partitioning(rows: DataFrame) -> DataFrame:
    """Pin the physical plan without persisting the data, so every pass reads the same file splits or shuffle output.

    Operations after the last shuffle are recomputed on each pass, so the source files must not change.
    """

    def build_casts(converters: dict[str, str]) -> list[str]:
        return [
            f"{converters.get(dtype, '')}({quote_identifier(name)}) AS {quote_identifier(name)}"
            for name, dtype in rows.dtypes
        ]

    spark = rows.sparkSession
    encoded_jdf = rows.selectExpr(*build_casts(_TO_RDD))._jdf
    # Equivalent to `createDataFrame(rows.rdd)`, but avoids serializing every row through Python.
    pinned_df = DataFrame(
        spark._jsparkSession.createDataFrame(encoded_jdf.rdd(), encoded_jdf.schema()),
        spark,
    )
    return pinned_df.selectExpr(*build_casts(_FROM_RDD))


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. Use instead of `materialize` for iterative state.

    A checkpoint inherits its plan's size estimate, and every join multiplies those estimates. After a dozen
    iterations the planner stalls on numbers with millions of digits. A table reports its actual size instead.
    """
    output_dir = resolve_output_dir(rows.sparkSession)
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)
