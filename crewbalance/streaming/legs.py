"""Streaming jobs that clean schedule lines and track the latest version of each flight."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crewbalance.operators.joins import join_summary
from crewbalance.operators.scans import compute_block_ends, last_values
from crewbalance.plans.legs import FLIGHT_KEYS, build_legs, get_last_leg_per_block
from crewbalance.plans.schedule import (
    CORE_COLUMNS,
    block_hours,
    forward_fill_lines,
    leg_timestamp,
    parse_lines,
)
from crewbalance.session import JobPool
from crewbalance.sources.storage import materialize
from crewbalance.streaming.base import ScheduleStream, upsert_batch, is_batch_pending


class LegDetailsStream(ScheduleStream):
    """Cleans schedule lines incrementally. An export may span batches, but its lines must arrive in order.

    Each batch stores one state row per export with its last values. Prepending this row to the export's
    next lines lets the regular forward fill continue across batch boundaries.
    """

    needs_whole_exports = False
    TEXTS = ("flt", "reg", "ac", "dep", "arr")
    CLOCKS = ("std", "ata")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        details_table = self.table("leg_details")
        state_table = self.table("last_values")
        if not is_batch_pending(state_table, batch_id):
            return
        detail_cols = (*self.TEXTS, *self.CLOCKS)
        fill_cols = (*CORE_COLUMNS, *detail_cols)
        lines = parse_lines(batch_df, detail_cols).withColumn("is_new", lit(True))
        # Each scan of a batch reads all its columns, so every step except the forward fill uses the block ends.
        block_ends, size = compute_block_ends(lines, fill_cols, "export_id", "line_no")
        if state_table.version:
            export_ids = block_ends.select("export_id").distinct()
            prior_state = materialize(
                join_summary(state_table.read(), export_ids, ["export_id"], "left_semi")
            )
            lines = lines.unionByName(prior_state, allowMissingColumns=True)
            block_ends = block_ends.unionByName(prior_state)

        state_aggs = [
            F.max("line_no").alias("line_no"),
            *last_values(fill_cols, "line_no"),
        ]
        with JobPool(self._spark) as pool:
            state_future = pool.submit(
                materialize, block_ends.groupBy("export_id").agg(*state_aggs)
            )
            # Commit the lines first: cleaning them on replay requires the state from before this batch.
            if is_batch_pending(details_table, batch_id):
                filled_lines = forward_fill_lines(
                    lines, detail_cols, ends=block_ends, size=size
                )
                details_table.append(
                    self._shown(filled_lines.filter("is_new")), batch=batch_id
                )
        state_table.append(state_future.result(), batch=batch_id)

    def read(self) -> DataFrame:
        return self.table("leg_details").read()

    def _shown(self, lines: DataFrame) -> DataFrame:
        return lines.select(
            "export_id",
            "line_no",
            "flight_date",
            *self.TEXTS,
            *(leg_timestamp(time_col).alias(time_col) for time_col in self.CLOCKS),
            block_hours().alias("block_hours"),
            "crew_rank",
            "crew_id",
        )


class LatestLegsStream(ScheduleStream):
    """Maintains the latest version of each flight. Batches must contain complete exports, in any order."""

    def apply(self, batch_df: DataFrame, batch_id: int, **precomputed: Any) -> None:
        # Structs compare field by field, so the first three fields determine version order.
        version_sql = "struct(received_at, export_id, leg_line AS line_no, arr, block_minutes, crew_lines)"
        legs = build_legs(batch_df, ["flt", "dep", "arr"], **precomputed).dropna(
            subset=FLIGHT_KEYS
        )
        updates = legs.selectExpr(
            *FLIGHT_KEYS,
            "period",
            f"{version_sql} AS earliest",
            f"{version_sql} AS latest",
            "1L AS versions",
        )
        upsert_batch(self.table("flights"), batch_id, updates, self._merge)

    def read(self) -> DataFrame:
        latest_fields = (
            "export_id",
            "line_no",
            "received_at",
            "arr",
            "block_minutes",
            "crew_lines",
        )
        block_change_sql = (
            "latest.block_minutes - earliest.block_minutes AS block_change"
        )
        flights = self._merge(self.table("flights").read())
        return flights.selectExpr(
            *FLIGHT_KEYS,
            *(f"latest.{name}" for name in latest_fields),
            "versions",
            block_change_sql,
        )

    def _admit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a batch, reusing the last-leg-per-block scan to record its exports, even those with no legs."""
        self._check_progress()
        block_ends, size = get_last_leg_per_block(batch_df)
        self._record_exports(block_ends, batch_id)
        self.apply(batch_df, batch_id, ends=block_ends, size=size)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*FLIGHT_KEYS, "period").agg(
            F.min("earliest").alias("earliest"),
            F.max("latest").alias("latest"),
            F.sum("versions").alias("versions"),
        )
