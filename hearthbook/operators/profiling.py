"""Exact profiling statistics for a table or for each group within it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    nanvl,
    posexplode,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, NumericType

from hearthbook.functions.columns import quoted
from hearthbook.operators.frames import union_by_name
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.quality import row_count
from hearthbook.operators.quantiles import values_at_ranks
from hearthbook.operators.sampling import head_rows, sample_rows, tail_rows
from hearthbook.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

PREVIEW_ROWS = 10
SAMPLE_ROWS = 5

# Below this row count, the tail and sample would only repeat the head.
MIN_ROWS_FOR_TAIL = 12


def column_info(df: DataFrame) -> DataFrame:
    """Return each column's name, position, data type and non-null count in a single scan."""
    non_null_counts = array(*[count(quoted(name)) for name in df.columns])
    names, types = zip(*df.dtypes, strict=True)
    return (
        df.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
        .select("row_count", posexplode("filled").alias("index", "non_null_count"))
        .select(
            get(lit(list(names)), "index").alias("column_name"),
            (col("index") + 1).alias("column_no"),
            get(lit(list(types)), "index").alias("data_type"),
            "row_count",
            "non_null_count",
        )
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str] | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact interpolated quartiles for numeric and date columns.

    Dates are reported as days since 1970-01-01, with no standard deviation. The input is scanned once
    and aggregated to value counts per column.
    """
    types = {field.name: field.dataType for field in df.schema if field.name not in per}
    columns = columns or [
        name
        for name, dtype in types.items()
        if isinstance(dtype, NumericType | DateType)
    ]
    date_cols = [name for name in columns if isinstance(types[name], DateType)]
    numeric_exprs = {
        name: unix_date(quoted(name)) if name in date_cols else col(quoted(name))
        for name in columns
    }
    numeric_exprs = {
        name: nanvl(expr.cast("double"), lit(None))
        for name, expr in numeric_exprs.items()
    }

    keys = [*per, "column_name"]
    long_df = _unpivot(df, per, numeric_exprs)
    if not per:
        # Add a null placeholder so that an empty table still produces one output row per column.
        long_df = union_by_name(
            long_df,
            df.sparkSession.range(1).select(
                explode(lit(list(columns))).alias("column_name")
            ),
        )
    value_counts = materialize(
        long_df.groupBy(*keys, "value").agg(count("value").alias("copies"))
    )
    ranks, quartiles = {}, []
    for name, fraction in QUARTILES.items():
        offset = (col("value_count") - 1) * fraction
        ranks |= {f"{name}_below": floor(offset) + 1, f"{name}_above": ceil(offset) + 1}
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        quartiles.append(
            (lower + (upper - lower) * (offset - floor(offset))).alias(name)
        )
    quartile_bounds = values_at_ranks(
        value_counts, keys, "value", ranks, copies="copies"
    ).drop("value_count")
    stddev = when(~col("column_name").isin(date_cols), col("std_value")).alias(
        "std_value"
    )
    return lookup_join(
        _moments(value_counts, keys), quartile_bounds, keys, "left", null_safe=True
    ).select(
        *keys, "value_count", "mean_value", stddev, "min_value", *quartiles, "max_value"
    )


def column_modes(
    df: DataFrame, columns: Sequence[str] | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Return the modes of each column as strings. All ties are kept and nulls are ignored."""
    columns = columns or [name for name in df.columns if name not in per]
    long_df = _unpivot(
        df, per, {name: col(quoted(name)).cast("string") for name in columns}
    )
    return modes(long_df, [*per, "column_name"])


def modes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most frequent ``value`` per key, including ties."""
    counts = (
        df.filter("value IS NOT NULL")
        .groupBy(*keys, col("value").alias("mode_value"))
        .agg(count("*").alias("occurrences"))
    )
    max_counts = counts.groupBy(*keys).agg(F.max("occurrences").alias("occurrences"))
    return lookup_join(
        counts, max_counts, [*keys, "occurrences"], "left_semi", null_safe=True
    )


def profile_table(
    df: DataFrame, order_by: Sequence[str], seed: int = 0
) -> dict[str, DataFrame]:
    """Return a table's pre-load profiling reports, keyed by name. ``order_by`` defines the row order."""
    reports = {"head": head_rows(df, order_by, PREVIEW_ROWS)}
    if not df.offset(MIN_ROWS_FOR_TAIL - 1).isEmpty():
        reports |= {
            "tail": tail_rows(df, order_by, PREVIEW_ROWS),
            "sample": sample_rows(df, SAMPLE_ROWS, seed),
        }
    reports |= {
        "size": row_count(df),
        "columns": column_info(df),
        "modes": column_modes(df),
    }
    if any(isinstance(field.dataType, NumericType | DateType) for field in df.schema):
        reports["statistics"] = describe_columns(df)
    return reports


def _moments(value_counts: DataFrame, keys: list[str]) -> DataFrame:
    stats = value_counts.groupBy(*keys).agg(
        F.sum("copies").alias("value_count"),
        F.expr("try_divide(sum(copies * value), sum(copies)) AS mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    stddev_sql = "sqrt(try_divide(sum(copies * pow(value - mean_value, 2)), value_count - 1)) AS std_value"
    return (
        lookup_join(value_counts, stats, keys, null_safe=True)
        .groupBy(*stats.columns)
        .agg(F.expr(stddev_sql))
    )


def _unpivot(
    df: DataFrame, per: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    """Unpivot to long format, with one row per input row and entry in ``values``."""
    wide_df = df.select(*per, *[value.alias(name) for name, value in values.items()])
    return wide_df.unpivot(
        list(per), [quoted(name) for name in values], "column_name", "value"
    )
