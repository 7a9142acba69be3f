"""Refresh cohort KPIs incrementally, without rereading old exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crewbalance.config import STANDARD_RULES, Rules
from crewbalance.functions.cells import parse_period
from crewbalance.operators.joins import join_summary
from crewbalance.plans.kpis import cohort_kpis
from crewbalance.plans.roster import CREW_MONTH_KEYS
from crewbalance.plans.schedule import dated_lines
from crewbalance.plans.view import judge_roster
from crewbalance.sources.storage import materialize
from crewbalance.sources.stored import (
    Months,
    StoredTable,
    filter_by_months,
    get_distinct_months,
)
from crewbalance.sources.tables import InputTables


class KpiStore:
    """Store of cohort KPIs partitioned by month, with subtotals of hours per export and crew month.

    No cohort spans months, so new exports only affect the months they contain. Those months are
    recomputed from the stored subtotals of all exports. Reapplying an export overwrites its own
    subtotals, so a refresh is idempotent. Corrections arrive as new exports.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = STANDARD_RULES
    ) -> None:
        self.subtotals = StoredTable(spark, f"{folder}/export_hours")
        self.kpis = StoredTable(spark, f"{folder}/cohort_kpis")
        self._rules = rules

    def refresh(self, inputs: InputTables) -> list[dt.date]:
        """Apply complete exports and return the affected months. Requires the full roster and status list."""
        lines = dated_lines(inputs.schedule)
        incoming = materialize(
            lines.groupBy("export_id", *CREW_MONTH_KEYS).agg(
                F.sum("thousandths").alias("thousandths")
            )
        )
        months = get_distinct_months(incoming)
        self.subtotals.replace_months(
            self._with_other_exports(incoming, months), months
        )

        roster, status = (
            _filter_to_months(df, months) for df in (inputs.roster, inputs.status)
        )
        labeled_roster = judge_roster(
            self.subtotals.read(months).drop("export_id"), roster, status, self._rules
        )
        kpis = cohort_kpis(labeled_roster, self._rules, drop_excluded=True).withColumns(
            {
                "period": parse_period("MONTH", "YEAR"),
                "version": lit(self.kpis.version + 1),
            }
        )
        self.kpis.replace_months(kpis, months)
        return months

    def read(self) -> DataFrame:
        """Read the stored KPIs; `refreshed` flags the rows recomputed by the latest refresh."""
        return self.kpis.read().selectExpr(
            "* EXCEPT (period, version)", f"version = {self.kpis.version} AS refreshed"
        )

    def _with_other_exports(self, incoming: DataFrame, months: Months) -> DataFrame:
        if not self.subtotals.version:
            return incoming
        unchanged = join_summary(
            self.subtotals.read(months),
            incoming.select("export_id").distinct(),
            ["export_id"],
            "left_anti",
        )
        return incoming.unionByName(unchanged)


def _filter_to_months(df: DataFrame, months: Months) -> DataFrame:
    return filter_by_months(
        df.withColumn("period", parse_period("month_no", "year_no")), months
    ).drop("period")
