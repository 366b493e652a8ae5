"""DuckDB SQL equivalents of the ledger lookup queries."""

from hearthbook.queries import defaults
from hearthbook.queries.shared_sql import SUMMARY_COLUMNS_SQL

_SELECT_SUMMARY = f"SELECT {SUMMARY_COLUMNS_SQL} FROM ledger_transactions"

LEDGER_DATE_WINDOW = f"{_SELECT_SUMMARY} WHERE transaction_date BETWEEN '{defaults.WINDOW_START}' AND '{defaults.WINDOW_END}'"

SUBCATEGORY_DRILLDOWN = (
    f"{_SELECT_SUMMARY} WHERE subcategory = '{defaults.DRILLDOWN_SUBCATEGORY}'"
)

LOAN_ACCOUNT_ROWS = f"{_SELECT_SUMMARY} WHERE account_name IN {defaults.LOAN_ACCOUNTS}"

LOAN_ACCOUNT_CREDITS = f"{_SELECT_SUMMARY} WHERE account_name = '{defaults.LOAN_ACCOUNT}' AND transaction_type = 'credit'"

DEBITS_BY_AMOUNT = f"{_SELECT_SUMMARY} WHERE amount = {defaults.LOAN_INSTALMENT} AND transaction_type = 'debit'"
