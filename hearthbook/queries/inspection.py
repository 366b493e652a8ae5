"""Data quality and profiling queries, both exact and approximate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hearthbook.operators import profiling, quality, sketches
from hearthbook.operators.frames import union_by_name
from hearthbook.operators.sampling import head_rows, tail_rows
from hearthbook.schemas import ARRIVAL_ORDER, HOUSEHOLD_KEY
from hearthbook.sources.inputs import HISTORY, LEDGER, REVIEW, STAGED


def staged_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first and last ``count`` staged rows by arrival order, as sections 'head' and 'tail'."""
    staged_df = STAGED.read(spark, data_dir)
    sections = {
        "head": head_rows(staged_df, ARRIVAL_ORDER, count),
        "tail": tail_rows(staged_df, ARRIVAL_ORDER, count),
    }
    return union_by_name(
        *[
            df.select(lit(section).alias("section"), "*")
            for section, df in sections.items()
        ]
    )


def staged_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of the staged amounts and dates."""
    return profiling.describe_columns(
        STAGED.read(spark, data_dir), ["amount", "transaction_date"]
    )


def staged_column_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values of each bank-provided column in the staged rows, per household."""
    return profiling.column_modes(
        STAGED.read(spark, data_dir).drop(*ARRIVAL_ORDER), per=HOUSEHOLD_KEY
    )


def ledger_column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, data type and non-null count of each ledger column."""
    return profiling.column_info(LEDGER.read_as_stored(spark, data_dir))


def id_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null and distinct values in each ID column of the ledger and history tables."""
    return union_by_name(
        *[
            quality.id_completeness(table.read(spark, data_dir), column).select(
                lit(table.name).alias("table_name"),
                lit(column).alias("column_name"),
                "*",
            )
            for table, column in (
                (LEDGER, "row_id"),
                (HISTORY, "row_id"),
                (HISTORY, "serial_id"),
            )
        ]
    )


def sign_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows by source transaction type and amount sign."""
    return quality.sign_breakdown(STAGED.read(spark, data_dir))


def positive_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged expenses with a positive amount, largest first."""
    return quality.positive_expenses(STAGED.read(spark, data_dir)).drop(
        "loaded_at", "transaction_type"
    )


def sign_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review rows with a negative amount and a transaction type other than debit."""
    return quality.sign_violations(REVIEW.read(spark, data_dir))


def duplicate_ledger_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ledger transactions, excluding the first occurrence of each."""
    return quality.duplicate_rows(LEDGER.read(spark, data_dir))


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of ledger amounts per subcategory."""
    return sketches.approx_quartiles(LEDGER.read(spark, data_dir), per=["subcategory"])


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of each ledger column."""
    return sketches.approx_cardinality(LEDGER.read_as_stored(spark, data_dir))


def approx_frequent_payees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent payees across all households, to show where a new rule would help most."""
    return sketches.approx_frequent_payees(LEDGER.read(spark, data_dir))


def approx_overlap_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of transactions present in both history and the ledger, per month."""
    return sketches.approx_overlap_size(
        HISTORY.read(spark, data_dir), LEDGER.read(spark, data_dir)
    )
