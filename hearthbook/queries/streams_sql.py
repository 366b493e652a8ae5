"""DuckDB reference SQL that computes each streaming query's final output in a single batch."""

from hearthbook.queries.bank_exports_sql import PARSED_EXPORTS
from hearthbook.queries.reports_sql import TRANSFER_CANDIDATES
from hearthbook.queries.shared_sql import ARRIVALS_CTE

STREAM_BANK_EXPORT_INGEST = f"""
WITH {PARSED_EXPORTS},
contents AS (
    SELECT household_id, file_text, accepted, record_count, last_date, count(*) AS copies FROM files GROUP BY ALL)
SELECT household_id, sum(copies)::BIGINT AS files_seen, count(*) AS distinct_files,
       count(*) FILTER (NOT accepted) AS rejected_files,
       coalesce(sum(record_count) FILTER (accepted), 0)::BIGINT AS record_count,
       max(last_date) FILTER (accepted) AS last_date
FROM contents GROUP BY household_id"""

# Excludes ``row_id`` because ID assignment order is not guaranteed.
STREAM_LEDGER_LOAD = f"""
WITH {ARRIVALS_CTE}
SELECT extract_id, line_no, household_id, transaction_date, amount, transaction_type, account_name, original_description
FROM arrivals WHERE inserted"""

STREAM_REPULL_UPSERT = """
SELECT household_id, transaction_date, amount, account_name, description,
       transaction_type AS source_transaction_type, category AS source_category, subcategory AS source_subcategory,
       extract_id AS last_extract_id, count(*) OVER pulls AS times_seen
FROM staged_transactions
WINDOW pulls AS (PARTITION BY household_id, transaction_date, amount, account_name, description)
QUALIFY row_number() OVER (pulls ORDER BY loaded_at DESC, extract_id DESC, line_no DESC) = 1"""

STREAM_SUBCATEGORY_TOTALS = """
SELECT household_id, subcategory, sum(amount)::DECIMAL(28,2) AS amt_in_subcat_alltime,
       count(*) FILTER (streamed) AS streamed_rows
FROM (SELECT household_id, subcategory, amount, false AS streamed FROM ledger_transactions
      UNION ALL
      SELECT household_id, coalesce(new_name, category), abs(amount), true
      FROM review_transactions LEFT JOIN subcategory_aliases ON old_name = category)
GROUP BY ALL"""

STREAM_WEEKLY_TOTALS = """
SELECT household_id, date_trunc('week', transaction_date)::DATE AS week_start, count(*) AS transaction_count,
       sum(greatest(amount, 0))::DECIMAL(28,2) AS money_in, sum(greatest(-amount, 0))::DECIMAL(28,2) AS money_out,
       count(*) FILTER (first_seen::DATE - transaction_date > 60) AS late_count
FROM (SELECT household_id, transaction_date, amount, account_name, description, min(loaded_at) AS first_seen
      FROM staged_transactions WHERE transaction_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""

STREAM_ACCOUNT_FRESHNESS = """
SELECT *, (max(most_recent_date) OVER (PARTITION BY household_id) - most_recent_date)::INTEGER AS days_behind,
       days_behind > 45 AS is_stale
FROM (SELECT household_id, account_name, max(transaction_date) AS most_recent_date
      FROM (SELECT household_id, account_name, transaction_date FROM ledger_transactions
            UNION ALL SELECT household_id, account_name, transaction_date FROM staged_transactions)
      WHERE account_name IS NOT NULL AND transaction_date IS NOT NULL GROUP BY ALL)"""

STREAM_TRANSFER_MATCHING = f"WITH {TRANSFER_CANDIDATES} SELECT * FROM candidates"
