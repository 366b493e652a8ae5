"""Retroactive corrections to ledger rows. Each function returns the full updated ledger."""

import datetime
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nullif, when

from hearthbook.functions.dates import audit_date
from hearthbook.functions.money import is_credit, is_debit
from hearthbook.functions.text import tidy, tidy_list
from hearthbook.operators.categories import apply_taxonomy
from hearthbook.operators.joins import lookup_join
from hearthbook.scratch import materialize

# Taxonomy labels with a special meaning: the two sides of a loan payment, and hidden rows.
LOAN_RECEIVED_LABEL = "Transfer to Loan Account"
LOAN_PAID_LABEL = "Student Loan"
HIDE_LABEL = "Hide from budgets and trends"


def apply_rule(
    df: DataFrame, condition: Column, assignments: Mapping[str, Any]
) -> DataFrame:
    """Assign values or expressions to rows matching ``condition``. All are evaluated against the original row."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in assignments.items()
        }
    )


def correct_loan_credits(
    ledger: DataFrame, loan_account: str, as_of: datetime.date | None = None
) -> DataFrame:
    """Mark every credit on the loan account as an unshared transfer and set ``date_updated`` to the run date."""
    return apply_rule(
        ledger,
        _is_loan_credit(loan_account),
        {
            "subcategory": LOAN_RECEIVED_LABEL,
            "shared": False,
            "strictly_shared": False,
            "date_updated": audit_date(as_of),
        },
    )


def label_loan_payments(
    ledger: DataFrame, taxonomy: DataFrame, loan_account: str
) -> DataFrame:
    """Label both sides of loan payments, recorded in ``loan_side``, and then refresh all categories.

    The paying side is any debit on another account for an amount that the household's loan received.
    """
    is_receipt = _is_loan_credit(loan_account)
    instalments = materialize(
        ledger.filter(is_receipt).select("household_id", "amount").distinct()
    )
    joined = lookup_join(
        ledger,
        instalments.withColumn("_instalment", lit(True)),
        ["household_id", "amount"],
        "left",
    )
    is_payment = (
        col("_instalment") & is_debit() & ~col("account_name").eqNullSafe(loan_account)
    )
    label = (
        when(is_receipt, LOAN_RECEIVED_LABEL)
        .when(is_payment, LOAN_PAID_LABEL)
        .otherwise(col("subcategory"))
    )
    labelled = joined.withColumns(
        {
            "loan_side": when(is_receipt, "received").when(is_payment, "paid"),
            "subcategory": label,
        }
    )
    return apply_taxonomy(labelled.drop("_instalment"), taxonomy)


def migrate_hidden_flag(ledger: DataFrame, hide_label: str = HIDE_LABEL) -> DataFrame:
    """Convert the hide label to an ``is_hidden`` flag and restore the bank's labels. Hidden rows stay hidden."""
    is_hidden = (
        col("is_hidden").eqNullSafe(True)
        if "is_hidden" in ledger.columns
        else lit(False)
    )
    restored_labels = {}
    for name in ("category", "subcategory"):
        has_hide_label = col(name).eqNullSafe(hide_label)
        is_hidden |= has_hide_label
        restored_labels[name] = when(
            has_hide_label, nullif(f"source_{name}", lit(hide_label))
        ).otherwise(col(name))
    return ledger.withColumns({**restored_labels, "is_hidden": is_hidden})


def clean_typed_text(ledger: DataFrame) -> DataFrame:
    """Normalize the manually entered ``merchant``, ``labels`` and ``tags`` columns."""
    return ledger.withColumns(
        {
            "merchant": tidy("merchant"),
            "labels": tidy_list("labels"),
            "tags": tidy_list("tags"),
        }
    )


def _is_loan_credit(loan_account: str) -> Column:
    return (col("account_name") == loan_account) & is_credit()
