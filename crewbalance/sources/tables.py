"""Input table schemas and readers. Feed values are raw strings, exactly as exported."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Required CSV headers for each feed, mapped to their table column names.
FEED_HEADERS = {
    "schedule": {
        "DATE": "flight_date",
        "FLT": "flt",
        "TYPE": "flight_type",
        "REG": "reg",
        "AC": "ac",
        "DEP": "dep",
        "ARR": "arr",
        "STD": "std",
        "STA": "sta",
        "ATD": "atd",
        "ATA": "ata",
        "BLOCK": "block_time",
        "Crew #": "crew_count",
        "Crew": "crew",
    },
    "roster": {
        "ID": "crew_id",
        "NAME": "crew_name",
        "BASE": "base",
        "AC": "ac",
        "POS": "pos",
        "MONTH": "month_no",
        "YEAR": "year_no",
    },
    "status": {
        "ID": "crew_id",
        "MONTH": "month_no",
        "YEAR": "year_no",
        "STATUS": "status_code",
    },
}

# Additional columns are nested in this struct column to avoid name collisions.
EXTRAS_COLUMN = "extra_cells"


def _feed_columns_ddl(feed: str) -> str:
    return ", ".join(f"{column} string" for column in FEED_HEADERS[feed].values())


SCHEMAS = {
    "flight_schedule": f"export_id bigint, line_no bigint, received_at timestamp_ntz, {_feed_columns_ddl('schedule')}",
    "crew_roster": f"roster_line bigint, {_feed_columns_ddl('roster')}, remark string",
    "crew_status": f"{_feed_columns_ddl('status')}, remark string",
    "inbox_lines": "file_id bigint, line_no bigint, feed string, received_at timestamp_ntz, raw_line string",
    "outlier_rules": "rule_id bigint, rule_name string, rule_kind string, amount double, crew_type string",
}


class InputTables(NamedTuple):
    """The three source DataFrames for the reports, in their table schemas."""

    schedule: DataFrame
    roster: DataFrame
    status: DataFrame


def deduplicate_column_names(
    names: Iterable[str], reserved_names: Iterable[str] = ()
) -> list[str]:
    """Make column names unique for Spark by suffixing case-insensitive collisions with `_2`, `_3`, etc."""
    used_names = {name.lower() for name in reserved_names}
    result = []
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in used_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        used_names.add(candidate.lower())
        result.append(candidate)
    return result


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `tables_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def load_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_schedule")


def load_inputs(spark: SparkSession, tables_dir: str) -> InputTables:
    roster = read_table(spark, tables_dir, "crew_roster")
    return InputTables(
        load_schedule(spark, tables_dir),
        roster.selectExpr(
            "* EXCEPT (remark)", f"named_struct('REMARK', remark) AS {EXTRAS_COLUMN}"
        ),
        read_table(spark, tables_dir, "crew_status"),
    )
