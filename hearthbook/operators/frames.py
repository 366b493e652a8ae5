"""DataFrame helpers for column validation, schema alignment and sorting."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, lit
from pyspark.sql.types import StructType

from hearthbook.functions.columns import quoted


def require_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing all missing columns."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in columns if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"missing columns: {', '.join(missing_cols)}")
    return df


def select_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns in order. Raise ``ValueError`` if any is missing."""
    return require_columns(df, columns).selectExpr(*map(quoted, columns))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename several columns at once, so names can be swapped. Raise ``ValueError`` if any is missing."""
    return require_columns(df, mapping).toDF(
        *[mapping.get(name, name) for name in df.columns]
    )


def add_default_columns(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Any] | None = None
) -> DataFrame:
    """Conform ``df`` to the column order and types of ``schema``, matching by name.

    Missing columns are filled with their default, or null if there is none. Columns not in the schema are dropped.
    """
    existing_cols = set(df.columns)
    default_cols = {
        name: lit(value)
        for name, value in (defaults or {}).items()
        if name not in existing_cols
    }
    if default_cols:
        df = df.withColumns(default_cols)
    source_exprs = {name: quoted(name) for name in existing_cols | default_cols.keys()}
    return df.selectExpr(
        *[
            f"CAST({source_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in schema
        ]
    )


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike ``dropna``, this supports predicate pushdown."""
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sort_rows(
    df: DataFrame, column: str, descending: bool = False, tiebreak: Sequence[str] = ()
) -> DataFrame:
    """Sort by ``column``, with nulls last when ascending and first when descending.

    Pass a unique ``tiebreak`` to avoid skew on large results: rows with equal sort keys go to the same partition.
    """
    sort_order = desc_nulls_first(column) if descending else asc_nulls_last(column)
    return df.orderBy(sort_order, *tiebreak)
