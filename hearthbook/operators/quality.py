"""Data quality checks to run before and after a load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    shiftright,
    zeroifnull,
)

from hearthbook.functions.money import is_debit
from hearthbook.operators.frames import sort_rows, drop_null_rows
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.silver import EXPENSES
from hearthbook.schemas import IDENTITY_KEY


def row_count(
    df: DataFrame, where: Column | None = None, per: Sequence[str] = ()
) -> DataFrame:
    """Count rows overall or per group, optionally only those matching ``where``."""
    count_expr = count("*") if where is None else count_if(where)
    return df.groupBy(*per).agg(count_expr.alias("row_count"))


def date_coverage(
    df: DataFrame, per: Sequence[str] = (), column: str = "transaction_date"
) -> DataFrame:
    """Return the row count and date range, overall or per group."""
    return df.groupBy(*per).agg(
        count("*").alias("row_count"),
        F.min(column).alias("first_date"),
        F.max(column).alias("last_date"),
    )


def id_completeness(df: DataFrame, column: str = "row_id") -> DataFrame:
    """Return a single row with the row count, non-null id count and exact distinct id count.

    Ids are packed into 64-bit bitmaps before the shuffle, which compresses sequential ids 64-fold.
    """
    mask = expr(f"shiftleft(1L, CAST({column} & 63 AS INT))")
    bucket_counts = df.groupBy(shiftright(column, 6)).agg(
        count("*").alias("rows"),
        count(column).alias("ids"),
        bit_count(bit_or(mask)).alias("different"),
    )
    counts = bucket_counts.agg(
        zeroifnull(F.sum("rows")).alias("row_count"),
        zeroifnull(F.sum("ids")).alias("id_count"),
        zeroifnull(F.sum("different")).alias("distinct_ids"),
    )
    return counts.withColumn("is_complete", col("id_count") == col("row_count"))


def validate_row_ids(ledger: DataFrame) -> None:
    """Raise ``ValueError`` unless every row has a unique, non-null ``row_id``."""
    counts = id_completeness(ledger).first()
    if counts.distinct_ids != counts.row_count:
        raise ValueError(
            f"the ledger has {counts.row_count} rows but {counts.distinct_ids} different row ids"
        )


def sign_violations(review: DataFrame) -> DataFrame:
    """Return rows with a negative amount and a non-debit type. Run this before signs are dropped."""
    return review.filter((col("amount") < 0) & ~is_debit())


def sign_breakdown(staged: DataFrame) -> DataFrame:
    """Count staged rows by source transaction type and whether the amount is positive, largest count first."""
    counts = staged.groupBy(
        col("transaction_type").alias("source_transaction_type"),
        (col("amount") > 0).alias("net_positive"),
    ).agg(count("*").alias("cnt"))
    return sort_rows(counts, "cnt", descending=True)


def positive_expenses(staged: DataFrame, label: str = EXPENSES) -> DataFrame:
    """Return staged rows that the bank labels as expenses but that have a positive amount, largest first."""
    anomalies = staged.filter((col("transaction_type") == label) & (col("amount") > 0))
    return sort_rows(
        anomalies, "amount", descending=True, tiebreak=["extract_id", "line_no"]
    )


def duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Return ledger rows that duplicate an earlier transaction. Some are real double charges, so none are removed."""
    valid_ledger = drop_null_rows(ledger, ["transaction_date", "amount"]).select(
        "row_id", *IDENTITY_KEY
    )
    duplicate_keys = (
        valid_ledger.groupBy(*IDENTITY_KEY)
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("copy_count"))
        .filter("copy_count > 1")
    )
    return (
        lookup_join(valid_ledger, duplicate_keys, IDENTITY_KEY, null_safe=True)
        .filter("row_id > first_row_id")
        .select(
            "row_id",
            "household_id",
            "transaction_date",
            "amount",
            "first_row_id",
            "copy_count",
        )
    )
