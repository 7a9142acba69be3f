"""Process a corpus in global order without moving it to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, octet_length, struct

from crewbalance.operators.scans import assign_range_blocks, with_running_sum

MAX_STRIPES = 1 << 20
_MIN_ID = -(1 << 63)


def prefix_sums(
    df: DataFrame, order: Sequence[str], group_cols: Sequence[str] = (), **exprs: Column
) -> DataFrame:
    """Add the exclusive prefix sum of each named expression, computed per `group_cols` group.

    `order` must have no ties within a group. Group keys may be null, and groups of any size are split into even ranges.
    """
    result = assign_range_blocks(
        df.withColumn("_group", struct(lit(0), *group_cols)),
        [*group_cols, *order],
        "_block",
    )
    for name, expr in exprs.items():
        result = with_running_sum(
            result, expr, name, keys=["_group"], blocks=["_block"], order=order
        )
        result = result.withColumn(name, col(name) - expr)
    return result.drop("_group", "_block")


class Stripes:
    """Contiguous `doc_id` ranges with roughly equal text size. Null ids sort first.

    The bounds are exact rather than sampled, so they are deterministic and independent of partitioning. There
    are at most `MAX_STRIPES` bounds (8 MB in total); a larger corpus gets wider stripes.
    """

    def __init__(self, docs: DataFrame, stripe_bytes: int) -> None:
        row_bytes = coalesce(octet_length("text"), lit(0)) + 1
        sizes = docs.groupBy(self._id().alias("id")).agg(F.sum(row_bytes).alias("size"))
        offsets = prefix_sums(sizes, ["id"], before=col("size"))
        total_bytes = offsets.agg(F.sum("size")).first()[0] or 0
        width = max(stripe_bytes, total_bytes // MAX_STRIPES + 1)
        last_ids = (
            offsets.groupBy(F.expr(f"before div {width}"))
            .agg(F.max("id").alias("id"))
            .select("id")
        )
        bounds = np.sort(last_ids.toArrow()["id"].to_numpy())
        self.count = max(len(bounds), 1)
        self._bounds = docs.sparkSession.sparkContext.broadcast(bounds)

    def locate(self) -> Column:
        """Return a struct with the row's `stripe` and whether its id is the `last` in that stripe."""
        bounds = self._bounds

        @arrow_udf("stripe int, last boolean")
        def find_stripe(ids: pa.Array) -> pa.Array:
            stripe = np.searchsorted(bounds.value, ids.to_numpy())
            is_last = bounds.value[stripe] == ids.to_numpy()
            return pa.StructArray.from_arrays(
                [pa.array(stripe, pa.int32()), pa.array(is_last)], ["stripe", "last"]
            )

        return find_stripe(self._id())

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the `stripe` column, distributing stripes evenly across partitions."""
        num_partitions = min(
            self.count, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        return df.repartitionById(num_partitions, "stripe")

    @staticmethod
    def _id() -> Column:
        return coalesce(col("doc_id").cast("long"), lit(_MIN_ID))
