"""Streaming jobs for monthly hours, labels, alerts and feed metrics. Batches must contain complete exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from crewbalance.config import REPORTING_DAYS, STANDARD_RULES, Rules
from crewbalance.functions.crew import is_identified
from crewbalance.functions.exact import monthly_hundredths
from crewbalance.operators.joins import join_summary
from crewbalance.operators.scans import get_block_id, with_running_sum
from crewbalance.plans.cohorts import judge_people
from crewbalance.plans.roster import (
    CREW_MONTH_KEYS,
    clean_roster,
    clean_status,
    build_roster_entries,
)
from crewbalance.plans.schedule import dated_lines, compute_flown_hours, monthly_totals
from crewbalance.sources.storage import materialize
from crewbalance.sources.stored import filter_by_months, get_distinct_months
from crewbalance.streaming.base import ScheduleStream, upsert_batch, is_batch_pending


class MonthlyHoursStream(ScheduleStream):
    """Maintains hours per crew month. Totals are stored unrounded so batch boundaries do not affect results."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = dated_lines(batch_df)
        updates = lines.selectExpr(
            *CREW_MONTH_KEYS,
            "thousandths",
            "1L AS line_count",
            "received_at AS last_received",
        )
        upsert_batch(self.table("monthly_hours"), batch_id, updates, self._merge)

    def read(self) -> DataFrame:
        hours = (monthly_hundredths("thousandths") / 100).alias("hours")
        return self._merge(self.table("monthly_hours").read()).select(
            *CREW_MONTH_KEYS, hours, "line_count", "last_received"
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("thousandths", "line_count")]
        return df.groupBy(*CREW_MONTH_KEYS).agg(
            *sums, F.max("last_received").alias("last_received")
        )


class OutlierLabelsStream(ScheduleStream):
    """Maintains outlier labels for assignable crew. A late-arriving leg triggers a recompute of its entire month."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        roster: DataFrame,
        status: DataFrame,
        rules: Rules = STANDARD_RULES,
    ) -> None:
        super().__init__(spark, folder)
        self._listings = (clean_roster(roster), clean_status(status))
        self._rules = rules

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_table = self.table("monthly_totals")
        labels_table = self.table("labels")
        if not is_batch_pending(labels_table, batch_id):
            return
        batch_totals = materialize(monthly_totals(compute_flown_hours(batch_df)))
        months = get_distinct_months(batch_totals)
        upsert_batch(totals_table, batch_id, batch_totals, monthly_totals)
        roster, status = (filter_by_months(df, months) for df in self._listings)
        labeled_crew = judge_people(
            build_roster_entries(roster, status, totals_table.read(months)), self._rules
        )
        output_cols = (
            *CREW_MONTH_KEYS,
            "cohort",
            "hours",
            "average",
            "sd",
            *(rule.label_column for rule in self._rules),
        )
        labels_table.replace_months(
            labeled_crew.select(*output_cols), months, batch=batch_id
        )

    def read(self) -> DataFrame:
        return self.table("labels").read()


class HoursAlertStream(ScheduleStream):
    """Emits one alert per crew month, at the first line where cumulative hours exceed the limit.

    Exports are ordered by arrival time, then by ID.
    """

    def __init__(
        self, spark: SparkSession, folder: str, limit_hours: float = 100
    ) -> None:
        super().__init__(spark, folder)
        self._limit = round(limit_hours * 1000)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        totals_table = self.table("monthly_totals")
        alerts_table = self.table("alerts")
        if not is_batch_pending(totals_table, batch_id):
            return
        lines = materialize(
            dated_lines(batch_df)
            .filter(is_identified())
            .drop("crew_rank", "block_minutes")
        )
        batch_totals = materialize(monthly_totals(lines))
        partial_totals = batch_totals.withColumn("before", lit(0))
        if totals_table.version:
            prior_totals = join_summary(
                totals_table.read(get_distinct_months(batch_totals)),
                batch_totals.select(*CREW_MONTH_KEYS),
                CREW_MONTH_KEYS,
                "left_semi",
            )
            partial_totals = partial_totals.unionByName(
                prior_totals.withColumn("before", col("thousandths"))
            )
        totals = partial_totals.groupBy(*CREW_MONTH_KEYS).agg(
            *(F.sum(name).alias(name) for name in ("thousandths", "before"))
        )

        # Commit alerts first: recomputing them on replay requires the totals from before this batch.
        if is_batch_pending(alerts_table, batch_id):
            alerts_table.append(
                self._crossing_lines(batch_df, lines, totals), batch=batch_id
            )
        totals_table.append_by_month(batch_totals, monthly_totals, batch=batch_id)

    def read(self) -> DataFrame:
        return self.table("alerts").read()

    def _crossing_lines(
        self, batch_df: DataFrame, lines: DataFrame, totals: DataFrame
    ) -> DataFrame:
        """Find the lines that trigger alerts, sorting only the crew months that cross the limit in this batch."""
        new_breaches = totals.filter(
            f"before <= {self._limit} AND thousandths > {self._limit}"
        ).drop("thousandths")
        arrival_times = batch_df.groupBy("export_id").agg(
            F.min("received_at").alias("arrived")
        )
        candidates = join_summary(
            join_summary(lines, new_breaches, CREW_MONTH_KEYS, "inner"),
            arrival_times,
            ["export_id"],
        )
        window_args = {
            "keys": CREW_MONTH_KEYS,
            "blocks": ["arrived", "export_id", "block"],
            "order": ["line_no"],
        }
        return (
            with_running_sum(
                candidates.withColumn("block", get_block_id("line_no")),
                col("thousandths"),
                "added",
                **window_args,
            )
            .withColumn("so_far", expr("before + added"))
            .filter(f"so_far > {self._limit} AND so_far - thousandths <= {self._limit}")
            .withColumn("hours_so_far", expr("so_far / 1000"))
            .select(
                *CREW_MONTH_KEYS,
                "export_id",
                "line_no",
                "received_at",
                "flight_date",
                "hours_so_far",
            )
        )


class LateArrivalsStream(ScheduleStream):
    """Maintains feed metrics by arrival date and flight month, flagging data received after the reporting week."""

    KEYS = ("received_day", "period")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        export_metrics = (
            dated_lines(batch_df)
            .withColumn("received_day", col("received_at").cast("date"))
            .groupBy(*self.KEYS, "export_id")
            .agg(
                expr("count(*) AS line_count"),
                expr("1L AS exports"),
                expr("sum(thousandths) AS thousandths"),
                count_if(~is_identified()).alias("no_id_lines"),
            )
        )
        upsert_batch(self.table("arrivals"), batch_id, export_metrics, self._merge)

    def read(self) -> DataFrame:
        delay_days_sql = "datediff(received_day, last_day(period))"
        metric_exprs = (
            "line_count",
            "exports",
            "thousandths / 1000 AS hours",
            "no_id_lines",
        )
        lateness_exprs = (
            f"{delay_days_sql} AS days_after_close",
            f"{delay_days_sql} > {REPORTING_DAYS} AS late",
        )
        return self._merge(self.table("arrivals").read()).selectExpr(
            *self.KEYS, *metric_exprs, *lateness_exprs
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in ("line_count", "exports", "thousandths", "no_id_lines")
        ]
        return df.groupBy(*self.KEYS).agg(*sums)
