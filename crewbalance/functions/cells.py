"""Parsers for text cells: missing values, dates, clock times, block times, ids and months.

Every parser returns null unless the entire cell is valid. A `cell` is a column name or any other SQL
string expression. These expressions run on every line of every job, and are written to keep the
generated code small.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_substr, replace

from crewbalance.functions import ColumnOrName

# Null markers written by spreadsheets and export tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Years outside this range are treated as typos. The range also bounds the number of distinct months and days.
FIRST_YEAR, LAST_YEAR = 1678, 2261

_SPACE = r"\p{IsWhite_Space}"
_MISSING = ", ".join(f"'{token}'" for token in MISSING_TOKENS)


def has_value(cell: str) -> str:
    """Return a SQL predicate checking that a non-null cell is not a null marker."""
    return f"{cell} NOT IN ({_MISSING})"


def matches(cell: str, pattern: str) -> str:
    """Return a SQL predicate checking that the entire cell matches the pattern."""
    return rf"{cell} RLIKE r'\A(?:{pattern})\z'"


def present(cell: str) -> Column:
    """Convert null markers to null, leaving other values unchanged."""
    return expr(f"if({has_value(cell)}, {cell}, NULL)")


def any_present(cells: Iterable[str]) -> Column:
    """Return whether at least one of the cells has a value; never null."""
    return expr(f"({' OR '.join(map(has_value, cells))}) IS TRUE")


def trimmed(cell: str) -> Column:
    """Trim Unicode whitespace, skipping the regex if the text starts and ends with visible ASCII."""
    is_trimmed = (
        f"{cell} BETWEEN '!' AND '~' AND substring({cell}, -1) BETWEEN '!' AND '~'"
    )
    return expr(
        rf"if({is_trimmed}, {cell}, regexp_replace({cell}, r'\A{_SPACE}+|{_SPACE}+\z', ''))"
    )


def remove_spaces(text: ColumnOrName) -> Column:
    """Remove all ASCII spaces, so that `N 210` and `N210` normalize to the same aircraft type."""
    return replace(text, lit(" "))


def parse_date(cell: str) -> Column:
    """Parse a valid day/month/year date, with or without zero padding."""
    well_formed = matches(cell, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")
    year_in_range = f"substring({cell}, -4) BETWEEN '{FIRST_YEAR}' AND '{LAST_YEAR}'"
    iso_date = f"concat_ws('-', reverse(split({cell}, '/')))"
    return expr(
        f"if({well_formed} AND {year_in_range}, try_cast({iso_date} AS DATE), NULL)"
    )


def parse_clock(cell: str) -> Column:
    """Parse a clock time up to 23:59 into minutes since midnight."""
    return _minutes(cell, hours_pattern="[01]?[0-9]|2[0-3]")


def parse_block(cell: str) -> Column:
    """Parse a block (gate-to-gate) time up to 99:59 into minutes."""
    return _minutes(cell, hours_pattern="[0-9]{1,2}")


def parse_count(cell: str) -> Column:
    """Parse a head count of one to three digits."""
    return expr(f"if({matches(cell, '[0-9]{1,3}')}, try_cast({cell} AS INT), NULL)")


def parse_id(cell: str) -> Column:
    """Parse a crew id as a trimmed string, preserving leading zeros; null if blank."""
    non_whitespace = f"[^{_SPACE}]"
    return regexp_substr(
        present(cell), lit(f"(?s){non_whitespace}(?:.*{non_whitespace})?")
    )


def parse_period(month_cell: str, year_cell: str) -> Column:
    """Parse month and year cells into the first day of that month."""
    month, year = (
        rf"try_cast(regexp_extract({cell}, r'\A{_SPACE}*({pattern}){_SPACE}*\z') AS INT)"
        for cell, pattern in ((month_cell, "0?[1-9]|1[0-2]"), (year_cell, "[0-9]{4}"))
    )
    return expr(
        f"make_date(if({year} BETWEEN {FIRST_YEAR} AND {LAST_YEAR}, {year}, NULL), {month}, 1)"
    )


def _minutes(cell: str, hours_pattern: str) -> Column:
    well_formed = matches(cell, f"(?:{hours_pattern}):[0-5][0-9]")
    minutes = f"try_cast(substring_index({cell}, ':', 1) AS INT) * 60 + try_cast(substring({cell}, -2) AS INT)"
    return expr(f"if({well_formed}, {minutes}, NULL)")
