"""Column expressions for outlier classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from crewbalance.config import ABOVE, BELOW, WITHIN
from crewbalance.functions import ColumnOrName, as_column


def verdict(exceeds_threshold: Column, deviation: Column) -> Column:
    """Return `WITHIN` if the threshold is not exceeded, otherwise `ABOVE` or `BELOW` by the deviation's sign."""
    return when(~exceeds_threshold, WITHIN).when(deviation >= 0, ABOVE).otherwise(BELOW)


def classify(deviation: Column, threshold: Column | float) -> Column:
    """Label a signed deviation. A deviation exactly at the threshold is not an outlier."""
    return verdict(F.abs(deviation) > threshold, deviation)


def is_outlier(label: ColumnOrName = "label_fixed") -> Column:
    return as_column(label).isin(ABOVE, BELOW)
