"""Helpers for referencing, quoting and coalescing columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in expressions, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def coalesce_pair(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return ``first``, falling back to ``second`` when null. Empty strings are not treated as null."""
    return coalesce(first, second)


def coalesce_by_flag(
    flag: ColumnOrName, first: ColumnOrName, second: ColumnOrName
) -> Column:
    """Coalesce two columns, preferring ``first`` when ``flag`` is true and ``second`` when it is false or null."""
    return when(as_column(flag), coalesce_pair(first, second)).otherwise(
        coalesce_pair(second, first)
    )


def weighted_mode(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate function: return the non-null value with the highest weight, breaking ties by smallest value."""
    value = as_column(value)
    sort_key = struct((-as_column(weight)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]
