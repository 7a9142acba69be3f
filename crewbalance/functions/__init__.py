"""Native Spark column expressions, with no Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

ColumnOrName = Column | str


def quote_identifier(name: str) -> str:
    """Quote a column name for Spark SQL, since file headers can contain arbitrary characters."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    return expr(quote_identifier(value)) if isinstance(value, str) else value
