"""DuckDB SQL equivalents of the exact data quality and profiling queries."""


def _describe_sql(column: str, value_expr: str, stddev_expr: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count(x) AS value_count, avg(x) AS mean_value, {stddev_expr} AS std_value,
       min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50,
       quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (SELECT ({value_expr})::DOUBLE AS x FROM staged_transactions)"""


def _id_counts(table: str, column: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, count({column}) AS id_count,
       count(DISTINCT {column}) AS distinct_ids, count({column}) = count(*) AS is_complete
FROM {table}"""


STAGED_PREVIEW = """
(SELECT 'head' AS section, * FROM staged_transactions ORDER BY loaded_at, extract_id, line_no LIMIT 10)
UNION ALL
(SELECT 'tail', * FROM staged_transactions ORDER BY loaded_at DESC, extract_id DESC, line_no DESC LIMIT 10)"""

STAGED_DESCRIBE = f"""{_describe_sql("amount", "amount", "stddev_samp(x)")}
UNION ALL {_describe_sql("transaction_date", "transaction_date - DATE '1970-01-01'", "NULL")}"""

STAGED_COLUMN_MODES = """
SELECT household_id, column_name, mode_value, count(*) AS occurrences
FROM (UNPIVOT (SELECT household_id, COLUMNS(* EXCLUDE (household_id, extract_id, line_no, loaded_at))::VARCHAR
               FROM staged_transactions)
      ON COLUMNS(* EXCLUDE (household_id)) INTO NAME column_name VALUE mode_value)
GROUP BY household_id, column_name, mode_value
QUALIFY occurrences = max(occurrences) OVER (PARTITION BY household_id, column_name)"""

LEDGER_COLUMN_INFO = """
SELECT column_name, ordinal_position::INTEGER AS column_no,
       replace(lower(c.data_type), 'varchar', 'string') AS data_type,
       (SELECT count(*) FROM ledger_transactions) AS row_count, non_null_count
FROM information_schema.columns c
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM ledger_transactions)
      ON COLUMNS(*) INTO NAME column_name VALUE non_null_count) USING (column_name)
WHERE table_name = 'ledger_transactions'"""

ID_COMPLETENESS = f"""{_id_counts("ledger_transactions", "row_id")}
UNION ALL {_id_counts("historical_transactions", "row_id")}
UNION ALL {_id_counts("historical_transactions", "serial_id")}"""

SIGN_BREAKDOWN = """
SELECT transaction_type AS source_transaction_type, amount > 0 AS net_positive, count(*) AS cnt
FROM staged_transactions GROUP BY ALL"""

POSITIVE_EXPENSES = """
SELECT * EXCLUDE (loaded_at, transaction_type) FROM staged_transactions
WHERE transaction_type = 'Expenses' AND amount > 0"""

SIGN_VIOLATIONS = (
    "SELECT * FROM review_transactions WHERE amount < 0 AND transaction_type <> 'debit'"
)

DUPLICATE_LEDGER_ROWS = """
SELECT row_id, household_id, transaction_date, amount, min(row_id) OVER copies AS first_row_id,
       count(*) OVER copies AS copy_count
FROM ledger_transactions WHERE transaction_date IS NOT NULL AND amount IS NOT NULL
WINDOW copies AS (
    PARTITION BY household_id, transaction_date, amount, transaction_type, account_name, original_description)
QUALIFY row_id > first_row_id"""
