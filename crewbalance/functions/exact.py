"""Deterministic arithmetic that is independent of row order and partitioning.

Hours are summed as integer thousandths (legs) or hundredths (months) and converted to a double once,
at the end. Floating-point sums could fall on either side of a rounding tie from one run to the next.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    rint,
    sqrt,
    try_divide,
    try_multiply,
    when,
)

from crewbalance.functions import ColumnOrName, as_column


def to_wide_decimal(value: ColumnOrName) -> Column:
    """Cast to `decimal(38,0)`, for products that could overflow a long."""
    return as_column(value).cast("decimal(38,0)")


def to_hundredths(hours: Column) -> Column:
    """Scale by 100 in double precision and round half to even. `round` and `bround` both differ from this on ties."""
    return rint(hours * 100).cast("long")


def round_measure(value: Column) -> Column:
    """Round to two decimals in the same way as `to_hundredths`, preserving infinity."""
    return rint(value * 100) / 100


def block_thousandths(minutes: ColumnOrName) -> Column:
    """Convert a leg's block minutes to integer thousandths of an hour."""
    return rint(as_column(minutes) * 1000 / 60).cast("long")


def monthly_hundredths(thousandths: ColumnOrName) -> Column:
    """Round a monthly total from thousandths to hundredths of an hour, treating null as 0."""
    return to_hundredths(coalesce(thousandths, lit(0)) / 1000)


def report_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide using the report convention: null for 0 / 0, infinity for a positive value / 0."""
    return when(denominator != 0, numerator / denominator).when(
        numerator > 0, float("inf")
    )


@dataclass(frozen=True)
class Moments:
    """Count, sum and sum of squares of integers. They merge exactly across partitions."""

    count: Column
    total: Column
    squares: Column

    @staticmethod
    def aggregates(value: str, weight: str | None = None) -> list[Column]:
        """Return aggregate expressions for the columns `members`, `total` and `squares`."""
        weight_sql = weight or "1"
        return [
            expr(f"sum({weight_sql}) AS members"),
            expr(f"sum({value} * {weight_sql}) AS total"),
            expr(
                f"sum(CAST({value} AS DECIMAL(38, 0)) * {value} * {weight_sql}) AS squares"
            ),
        ]

    @classmethod
    def of_columns(cls) -> Moments:
        """Build moments from the columns produced by `aggregates`."""
        return cls(as_column("members"), as_column("total"), as_column("squares"))

    def without(self, value: Column) -> Moments:
        return Moments(
            self.count - 1,
            self.total - value,
            self.squares - to_wide_decimal(value) * value,
        )

    def scatter(self) -> Column:
        """Return the count times the sum of squared deviations from the mean, which is an integer."""
        return self.squares * self.count - to_wide_decimal(self.total) * self.total

    def mean(self, unit: int = 1) -> Column:
        """Return the mean in multiples of `unit`; null for an empty group."""
        return try_divide(self.total, self.count * unit)

    def sd(self, unit: int = 1) -> Column:
        """Return the sample standard deviation in multiples of `unit`; null for fewer than two members."""
        denominator = self.count.cast("double") * (self.count - 1)
        return sqrt(try_divide(self.scatter().cast("double"), denominator)) / unit

    def is_beyond(self, value: Column, sigmas: int) -> Column:
        """Return whether a value is strictly more than `sigmas` standard deviations from the mean.

        With d = n * value - total, the test is n * (d^2 - sigmas^2 * scatter) > d^2, in integer
        arithmetic. If the left side overflows, its sign determines the result.
        """
        deviation = to_wide_decimal(value) * self.count - self.total
        margin = deviation * deviation - self.scatter() * sigmas**2
        return coalesce(
            try_multiply(margin, self.count) > deviation * deviation, margin > 0
        )
