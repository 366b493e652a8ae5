"""Lookup queries that filter the ledger."""

import datetime
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from hearthbook.functions.money import CREDIT
from hearthbook.operators import filters
from hearthbook.queries import defaults
from hearthbook.queries.workspace import ROW_SUMMARY_COLUMNS
from hearthbook.sources.inputs import LEDGER
from hearthbook.sources.warehouse import Warehouse


def ledger_date_window(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = defaults.WINDOW_START,
    end: datetime.date = defaults.WINDOW_END,
) -> DataFrame:
    """Return rows dated from ``start`` to ``end`` inclusive, and save them as the ``ledger_window`` snapshot."""
    return Warehouse.scratch(spark).snapshot(
        "ledger_window",
        filters.filter_by_date_range(_read_ledger_summary(spark, data_dir), start, end),
    )


def subcategory_drilldown(
    spark: SparkSession,
    data_dir: str,
    subcategory: str = defaults.DRILLDOWN_SUBCATEGORY,
) -> DataFrame:
    """Return the rows in the given subcategory."""
    return filters.filter_by_subcategory(
        _read_ledger_summary(spark, data_dir), subcategory
    )


def loan_account_rows(
    spark: SparkSession, data_dir: str, accounts: Sequence[str] = defaults.LOAN_ACCOUNTS
) -> DataFrame:
    """Return the rows for the given loan accounts, newest first."""
    return filters.filter_by_accounts(_read_ledger_summary(spark, data_dir), accounts)


def loan_account_credits(
    spark: SparkSession,
    data_dir: str,
    account: str = defaults.LOAN_ACCOUNT,
    direction: str = CREDIT,
) -> DataFrame:
    """Return a loan account's transactions in the given direction (credits by default), newest first."""
    return filters.account_activity(
        _read_ledger_summary(spark, data_dir), account, direction
    )


def debits_by_amount(
    spark: SparkSession, data_dir: str, amount: Decimal = defaults.LOAN_INSTALMENT
) -> DataFrame:
    """Return debits of exactly ``amount``, to help find the outgoing leg of a transfer."""
    return filters.find_by_amount(_read_ledger_summary(spark, data_dir), amount)


def _read_ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return LEDGER.read(spark, data_dir).select(*ROW_SUMMARY_COLUMNS)
