"""Shared source, query setup and exactly-once batch processing for streaming jobs.

Exports can arrive months late and no month is ever finalized, so there is no watermark or state eviction.
State is stored in merge-on-read tables partitioned by month, and each batch appends only its own changes.
Every commit records its batch ID, which makes writes idempotent: when Spark replays a batch after a failure,
it is applied only to the tables that have not yet committed it.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from crewbalance.sources.storage import HadoopPath
from crewbalance.sources.stored import MergeFunction, StoredTable
from crewbalance.sources.tables import SCHEMAS


def read_schedule_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream schedule lines from Parquet files in `landing_dir` and its subdirectories."""
    return spark.readStream.schema(SCHEMAS["flight_schedule"]).parquet(
        landing_dir, recursiveFileLookup=True
    )


class ScheduleStream(ABC):
    """A streaming job that stores its tables and checkpoint in `folder`. Restart with the same path to resume.

    Fails if the checkpoint was reset, or if `needs_whole_exports` is set and an export spans multiple batches.
    """

    needs_whole_exports = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of raw schedule lines."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last applied batch."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger `interval` such as `"5 minutes"`, or with `availableNow` if omitted."""
        writer = stream_df.writeStream.foreachBatch(self._admit).option(
            "checkpointLocation", f"{self._folder}/_progress"
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()

    def table(self, name: str) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder}/{name}")

    def _admit(self, batch_df: DataFrame, batch_id: int) -> None:
        self._check_progress()
        if self.needs_whole_exports:
            self._record_exports(batch_df, batch_id)
        self.apply(batch_df, batch_id)

    def _check_progress(self) -> None:
        """Verify that the tables belong to this query, since batch IDs restart with a new checkpoint."""
        folder = HadoopPath(self._spark, self._folder)
        query_id_file = folder / "_query.json"
        query_id = (folder / "_progress/metadata").read_json()["id"]
        if not query_id_file.exists():
            query_id_file.create_json(query_id)
        if query_id_file.read_json() != query_id:
            raise RuntimeError(
                f"the progress in {folder} was reset, but its tables were not; use a new folder"
            )

    def _record_exports(self, batch_df: DataFrame, batch_id: int) -> None:
        exports_table = self.table("exports")
        export_ids = batch_df.select("export_id").distinct()
        if not is_batch_pending(exports_table, batch_id):
            return
        if exports_table.version:
            error_message_sql = "'export ' || export_id || ' came in an earlier batch too, but must land whole'"
            export_ids = export_ids.join(
                exports_table.read().withColumn("again", lit(True)), "export_id", "left"
            )
            export_ids = export_ids.selectExpr(
                f"if(again, raise_error({error_message_sql}), export_id) AS export_id"
            )
        exports_table.append(export_ids, batch=batch_id)


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return True if the batch has not yet been committed to the table."""
    return table.note.get("batch", -1) < batch_id


def upsert_batch(
    table: StoredTable, batch_id: int, df: DataFrame, merge_fn: MergeFunction
) -> None:
    """Upsert a batch into a table partitioned by month. Cost scales with batch size rather than table size.

    `merge_fn` reduces rows to one per key and must accept its own output. Callers must also apply it on read.
    """
    if is_batch_pending(table, batch_id):
        table.append_by_month(merge_fn(df), merge_fn, batch=batch_id)
