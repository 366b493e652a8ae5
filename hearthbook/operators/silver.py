"""Conform staged bank rows to the ledger's conventions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower, when

from hearthbook.functions.money import (
    CREDIT,
    DEBIT,
    direction,
    is_credit,
    is_debit,
    abs_amount,
)
from hearthbook.operators.frames import add_default_columns, rename_columns
from hearthbook.schemas import SILVER

# Column renames that preserve the bank's values and free the original column names for manual edits.
BANK_COLUMNS = {
    "transaction_type": "source_transaction_type",
    "category": "source_category",
    "subcategory": "source_subcategory",
    "description": "original_description",
}

# Transaction types as reported by the bank.
EXPENSES = "Expenses"
INCOME = "Income"
TRANSFERS = "Transfers"


def staging_to_silver(staged: DataFrame) -> DataFrame:
    """Split each signed amount into absolute value and direction, and add empty columns for manual edits."""
    normalized = rename_columns(staged, BANK_COLUMNS).withColumns(
        {"transaction_type": direction("amount"), "amount": abs_amount("amount")}
    )
    return add_default_columns(normalized, SILVER, {"itemized": False})


def bank_direction() -> Column:
    """Map the bank's type (case-insensitive) to debit for expenses, credit for income, and null otherwise."""
    bank_type = lower("source_transaction_type")
    return when(bank_type == EXPENSES.lower(), DEBIT).when(
        bank_type == INCOME.lower(), CREDIT
    )


def direction_from_bank_type(staged: DataFrame) -> DataFrame:
    """Classify expenses as debits and income as credits, falling back to the amount's sign for other types.

    The amount stays signed. ``sign_conflict`` flags the rows where type and sign disagree.
    """
    amount = col("amount")
    conflict = when(is_credit() & (amount < 0), "negative_credit").when(
        is_debit() & (amount > 0), "positive_debit"
    )
    return (
        rename_columns(staged, {"transaction_type": "source_transaction_type"})
        .withColumn("transaction_type", bank_direction().otherwise(direction(amount)))
        .withColumn("sign_conflict", conflict)
    )
