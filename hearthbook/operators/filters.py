"""Common ledger filters. Strings are matched exactly, and every predicate is pushed down to the file scan."""

import datetime
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    last_day,
    lit,
    trunc,
    unix_date,
)

from hearthbook.functions.money import DEBIT, to_money
from hearthbook.operators.frames import sort_rows


def filter_by_date_range(
    df: DataFrame, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return the rows dated between ``start`` and ``end``, inclusive."""
    return df.filter(col("transaction_date").between(start, end))


def batch_months_predicate(batch: DataFrame, undated: bool = False) -> Column:
    """Build a predicate matching the months present in the batch, plus null dates if ``undated`` is true.

    Consecutive months are merged into one date range, and the scan can skip the files of all other months.
    Only distinct months are collected to the driver, so the result stays small.
    """
    date = col("transaction_date")
    month_bounds = batch.filter(date.isNotNull()).select(
        unix_date(trunc(date, "month")), unix_date(last_day(date))
    )
    date_ranges: list[list[int]] = []
    for month_start, month_end in sorted(month_bounds.distinct().collect()):
        if date_ranges and date_ranges[-1][1] + 1 == month_start:
            date_ranges[-1][1] = month_end
        else:
            date_ranges.append([month_start, month_end])
    predicates = [
        date.between(*(date_from_unix_date(lit(day)) for day in bounds))
        for bounds in date_ranges
    ]
    return reduce(or_, predicates, date.isNull() if undated else lit(False))


def filter_from_batch_min(
    batch: DataFrame, existing: DataFrame, column: str
) -> DataFrame:
    """Return the ``existing`` rows where ``column`` is at least its minimum value in the batch.

    Tables are appended roughly in time order, so this lets an incremental job skip most of their files.
    """
    return existing.filter(col(column) >= batch.agg(F.min(column)).scalar())


def filter_by_accounts(ledger: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """Return the rows for the given accounts, sorted by date descending with nulls first."""
    filtered = ledger.filter(col("account_name").isin(list(accounts)))
    return sort_rows(filtered, "transaction_date", descending=True, tiebreak=["row_id"])


def account_activity(
    ledger: DataFrame, account: str, transaction_type: str
) -> DataFrame:
    """Return one account's credits or debits, newest first."""
    return filter_by_accounts(
        ledger.filter(col("transaction_type") == transaction_type), [account]
    )


def find_by_amount(
    ledger: DataFrame, amount: Decimal, transaction_type: str = DEBIT
) -> DataFrame:
    """Return the rows of the given transaction type that match ``amount`` to the cent."""
    return ledger.filter(
        (col("amount") == to_money(lit(amount)))
        & (col("transaction_type") == transaction_type)
    )


def filter_by_subcategory(ledger: DataFrame, subcategory: str) -> DataFrame:
    """Return the rows in the given subcategory."""
    return ledger.filter(col("subcategory") == subcategory)
