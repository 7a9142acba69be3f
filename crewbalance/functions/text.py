"""Parse `;`-delimited lines and format values for the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    expr,
    length,
    lit,
    lpad,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, DoubleType

from crewbalance.functions import ColumnOrName, as_column
from crewbalance.functions.cells import matches

SEPARATOR = ";"

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_OPEN_QUOTED = '"(?:[^"]++|"")*+'
_CELL = f'{_OPEN_QUOTED}"|(?!")[^;]*+'
_RECORD = f"(?:{_CELL})(?:;(?:{_CELL}))*+"


def line_content(raw_line: ColumnOrName) -> Column:
    """Strip one leading byte order mark and one trailing carriage return, if present."""
    line = as_column(raw_line)
    bom_length, cr_length = (
        found.cast("int") for found in (line.startswith("\ufeff"), line.endswith("\r"))
    )
    return line.substr(1 + bom_length, length(line) - bom_length - cr_length)


def split_cells(line: str) -> Column:
    """Split a line into unquoted cells; null if a quoted cell is not properly closed."""

    def unquote(cell: Column) -> Column:
        inner = cell.substr(lit(2), length(cell) - 2)
        return when(
            cell.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(cell)

    cells = transform(
        regexp_extract_all(concat(line, lit(SEPARATOR)), lit(f"({_CELL});"), 1), unquote
    )
    return when(~as_column(line).contains('"'), split(line, SEPARATOR)).when(
        expr(matches(line, _RECORD)), cells
    )


def count_cells(line: str) -> Column:
    """Count the cells that `split_cells` would return, without building the array."""
    separators = octet_length(line) - octet_length(replace(line, lit(SEPARATOR)))
    cell_count = regexp_count(concat(line, lit(SEPARATOR)), lit(f"({_CELL});"))
    return when(~as_column(line).contains('"'), separators + 1).when(
        expr(matches(line, _RECORD)), cell_count
    )


def ends_inside_quotes(line: str) -> Column:
    """Return whether a record's first line ends inside a quoted cell."""
    return as_column(line).contains('"') & expr(
        matches(line, f"(?:(?:{_CELL});)*+{_OPEN_QUOTED}")
    )


def quote_cell(text: Column) -> Column:
    """Format a CSV cell, quoting only when required. Null becomes an empty string."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike('[;"\r\n]'), quoted).otherwise(coalesce(text, lit("")))


def value_text(value: Column, data_type: DataType) -> Column:
    """Format a value for report output."""
    return (
        decimal_text(value)
        if isinstance(data_type, DoubleType)
        else value.cast("string")
    )


def decimal_text(value: Column) -> Column:
    """Format a measure in plain notation with one to three decimals: `70.0`, `1.417`, `inf`."""
    return when(value == float("inf"), "inf").otherwise(
        call_function("format_number", value, lit("0.0##"))
    )


def duration_text(minutes: ColumnOrName) -> Column:
    """A block time in the form `0 days 01:25:00`."""
    minutes = as_column(minutes)
    days = (minutes / 1440).cast("int")
    hours = (minutes / 60).cast("int") % 24
    time_parts = [lpad(part.cast("string"), 2, "0") for part in (hours, minutes % 60)]
    return concat(
        days.cast("string"),
        lit(" days "),
        time_parts[0],
        lit(":"),
        time_parts[1],
        lit(":00"),
    )
