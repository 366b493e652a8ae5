"""Validate and parse manually edited history, whose dates are stored as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull

from hearthbook.functions.dates import is_iso_date, try_iso_date
from hearthbook.operators.frames import select_columns
from hearthbook.operators.joins import anti_join
from hearthbook.schemas import DATE, HISTORY, HOUSEHOLD_KEY


def history_date(history: DataFrame) -> Column:
    """Return ``transaction_date`` as a date column, parsing it if needed. Invalid strings become null."""
    if history.schema["transaction_date"].dataType == DATE:
        return col("transaction_date")
    return try_iso_date("transaction_date")


def has_bad_date(history: DataFrame) -> Column:
    """Return a predicate matching non-null dates that fail strict ISO date parsing."""
    return col("transaction_date").isNotNull() & history_date(history).isNull()


def with_typed_dates(history: DataFrame) -> DataFrame:
    """Return all history rows with parsed dates. Invalid dates become null, for callers that can ignore them."""
    return history.withColumn("transaction_date", history_date(history))


def date_conformance(history: DataFrame) -> DataFrame:
    """Count null, ISO-formatted and valid dates per household, and flag whether it can be promoted."""
    counts = history.groupBy(*HOUSEHOLD_KEY).agg(
        count("*").alias("row_count"),
        count_if(isnull("transaction_date")).alias("null_count"),
        count_if(is_iso_date("transaction_date")).alias("shaped_count"),
        count(history_date(history)).alias("valid_count"),
    )
    return counts.withColumn(
        "promotable", col("null_count") + col("valid_count") == col("row_count")
    )


def bad_dates(history: DataFrame) -> DataFrame:
    """Count each invalid date string per household. Any invalid date blocks the household's promotion."""
    return (
        history.filter(has_bad_date(history))
        .groupBy(
            *HOUSEHOLD_KEY, col("transaction_date").cast("string").alias("bad_value")
        )
        .agg(count("*").alias("row_count"))
    )


def promote_history(history: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Return typed history for households with no invalid dates. Pass ``rejected`` to reuse a :func:`bad_dates` result."""
    rejected = bad_dates(history) if rejected is None else rejected
    return with_typed_dates(
        anti_join(select_columns(history, HISTORY.names), rejected, HOUSEHOLD_KEY)
    )
