"""Expressions for amounts, transaction types and totals. Amounts are always decimal because they are join keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, replace, when

from hearthbook.functions.columns import ColumnOrName, as_column
from hearthbook.schemas import MONEY, MONEY_TOTAL

CREDIT = "credit"
DEBIT = "debit"

# Pattern an amount must match after dollar signs and commas are stripped.
PLAIN_DECIMAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"


def to_money(value: ColumnOrName) -> Column:
    """Cast a number to ``MONEY``, rounding half up to the nearest cent."""
    return as_column(value).cast(MONEY)


def try_parse_currency(text: ColumnOrName) -> Column:
    """Parse a currency string such as ``-$1,234.50`` as ``MONEY``, or return null if it is invalid."""
    stripped = replace(replace(text, lit("$")), lit(","))
    return when(stripped.rlike(PLAIN_DECIMAL), stripped.try_cast(MONEY))


def parse_currency(text: ColumnOrName) -> Column:
    """Like :func:`try_parse_currency`, but fail the job on unparseable input. Nulls are preserved."""
    parse_error = raise_error(concat(lit("not an amount: "), text))
    return when(
        as_column(text).isNotNull(), coalesce(try_parse_currency(text), parse_error)
    )


def abs_amount(amount: ColumnOrName) -> Column:
    """Return the absolute amount, as stored in the ledger."""
    return F.abs(amount)


def direction(amount: ColumnOrName) -> Column:
    """Infer a bank row's transaction type: credit if positive, debit if negative, null if zero or null."""
    amount = as_column(amount)
    return when(amount > 0, CREDIT).when(amount < 0, DEBIT)


def infer_sheet_transaction_type(amount: ColumnOrName) -> Column:
    """Infer a spreadsheet row's transaction type: credit if non-negative, debit if negative or null."""
    return when(as_column(amount) >= 0, CREDIT).otherwise(DEBIT)


def is_credit() -> Column:
    """Check whether ``transaction_type`` is exactly ``credit``."""
    return col("transaction_type") == CREDIT


def is_debit() -> Column:
    """Check whether ``transaction_type`` is exactly ``debit``."""
    return col("transaction_type") == DEBIT


def is_spending() -> Column:
    """Check whether a row is a debit with a positive amount."""
    return is_debit() & (col("amount") > 0)


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: sum the amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def sum_or_zero(amount: ColumnOrName, condition: Column | None = None) -> Column:
    """Aggregate function: sum the amounts, optionally filtered by ``condition``, returning zero if there are none."""
    filtered_amount = (
        amount if condition is None else when(condition, as_column(amount))
    )
    return coalesce(F.sum(filtered_amount), lit(0)).cast(MONEY_TOTAL)
