"""Lists and summaries for management review."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    xxhash64,
    year,
)

from crewbalance.catalog import query
from crewbalance.config import ABOVE, BELOW
from crewbalance.functions.crew import is_identified
from crewbalance.functions.exact import monthly_hundredths
from crewbalance.functions.labels import is_outlier
from crewbalance.operators.joins import join_summary
from crewbalance.operators.scans import get_block_id, with_running_sum
from crewbalance.plans.cohorts import sum_headcount, load_headcount_entries, load_people
from crewbalance.plans.roster import CREW_MONTH_KEYS
from crewbalance.plans.schedule import compute_flown_hours, monthly_totals
from crewbalance.sources.tables import load_schedule

ROLLUP_DIMENSIONS = ("year_no", "base", "ac", "crew_type")
STRATUM_COLUMNS = ("period", "crew_type", "label_fixed")

# The top 16 bits of a 64-bit hash split each stratum into evenly sized blocks.
SAMPLE_BLOCK_BITS = 48


@query
def top_outliers(spark: SparkSession, tables: str, places: int = 10) -> DataFrame:
    """Rank the most overworked and most underused crew per month, base and crew type.

    Spark applies the window group limit in each task before the shuffle, so large groups are not a problem.
    """
    partition_keys = ("period", "base", "crew_type", "label_fixed")
    return (
        load_people(spark, tables, "crew_name")
        .filter(is_outlier())
        .withColumn("gap", F.abs("excess") / 100)
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy(*partition_keys).orderBy(desc("gap"), "crew_id")
            ),
        )
        .filter(col("place") <= places)
        .select(
            *partition_keys,
            "place",
            "crew_id",
            "crew_name",
            "cohort",
            "hours",
            "average",
            "gap",
        )
    )


@query
def kpi_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate outlier KPIs by year, base, aircraft type and crew type, with all subtotals.

    `rolled_up` is a bitmask of the omitted dimensions. Each grouping set is first aggregated per person,
    so exact distinct counts of people reduce to row counts.
    """
    grouping_sets = [
        dims
        for size in range(len(ROLLUP_DIMENSIONS) + 1)
        for dims in combinations(ROLLUP_DIMENSIONS, size)
    ]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("heads", "hundredths", "above", "below")
    ]
    grouping_id = sum(
        isnull(name).cast("int") * 2**bit
        for bit, name in enumerate(reversed(ROLLUP_DIMENSIONS))
    )
    return (
        load_headcount_entries(spark, tables)
        .filter("cohort IS NOT NULL")
        .withColumn("year_no", year("period").cast("string"))
        .groupBy(*ROLLUP_DIMENSIONS, "crew_id")
        .agg(
            sum_headcount().alias("heads"),
            expr("sum(hundredths * copies) AS hundredths"),
            sum_headcount(col("label_fixed") == ABOVE).alias("above"),
            sum_headcount(col("label_fixed") == BELOW).alias("below"),
        )
        .groupingSets(
            [(*dims, "crew_id") for dims in grouping_sets],
            *ROLLUP_DIMENSIONS,
            "crew_id",
        )
        .agg(*sum_exprs)
        .groupBy(*ROLLUP_DIMENSIONS)
        .agg(
            *sum_exprs,
            expr("count(*) AS people"),
            expr("count_if(above + below > 0) AS people_flagged"),
        )
        .withColumn("rolled_up", grouping_id)
        .fillna("ALL", list(ROLLUP_DIMENSIONS))
        .selectExpr(
            "rolled_up",
            *ROLLUP_DIMENSIONS,
            "heads",
            "people",
            "hundredths / 100 AS hours",
            "above",
            "below",
            "people_flagged",
            "(above + below) / heads AS outlier_share",
        )
    )


@query
def annual_hours_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot monthly hours to one row per crew member and year. Months with no schedule lines are null, not 0."""
    return (
        monthly_totals(
            compute_flown_hours(load_schedule(spark, tables)).filter(is_identified())
        )
        .withColumns(
            {
                "hundredths": monthly_hundredths("thousandths"),
                "month": F.month("period"),
            }
        )
        .groupBy("crew_id", year("period").alias("year_no"))
        .agg(
            *(
                expr(
                    f"max(if(month = {month}, hundredths, NULL)) / 100 AS m{month:02d}"
                )
                for month in range(1, 13)
            ),
            expr("count_if(hundredths > 0) AS months_flown"),
            expr("sum(hundredths) / 100 AS total_hours"),
            expr("max_by(month, hundredths * 12 - month) AS peak_month"),
        )
    )


def stratified_sample(
    people: DataFrame, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Sample exactly ceil(size / `sampling_interval`) rows per stratum, taking those with the lowest key hashes."""
    hashed = people.select(
        "crew_id",
        *STRATUM_COLUMNS,
        "hours",
        xxhash64(lit(seed), *CREW_MONTH_KEYS).alias("lot"),
    )
    hashed = hashed.withColumn("block", get_block_id("lot", SAMPLE_BLOCK_BITS))
    ranked = with_running_sum(
        hashed,
        lit(1),
        "place",
        keys=STRATUM_COLUMNS,
        blocks=["block"],
        order=["lot", "crew_id"],
    )
    stratum_sizes = people.groupBy(*STRATUM_COLUMNS).agg(
        expr("count(*) AS stratum_heads")
    )
    sample_size = f"(stratum_heads + {sampling_interval - 1}) DIV {sampling_interval}"
    return (
        join_summary(ranked, stratum_sizes, STRATUM_COLUMNS)
        .filter(f"place <= {sample_size}")
        .selectExpr(
            "* EXCEPT (lot, block, place)", f"stratum_heads / ({sample_size}) AS weight"
        )
    )


@query
def review_sample(spark: SparkSession, tables: str) -> DataFrame:
    """Draw a reproducible stratified sample of crew months for manual checks against logbooks.

    Samples one in twenty from each month, crew type and label. `weight` scales the sample to the population.
    """
    return stratified_sample(load_people(spark, tables))
