"""DuckDB SQL equivalents of the loading queries."""

from hearthbook.queries.shared_sql import (
    ARRIVALS_CTE,
    DIRECTION,
    SILVER,
    SUMMARY_COLUMNS_SQL,
    match_key_condition,
)
from hearthbook.schemas import IDENTITY_KEY

_IDENTITY = ", ".join(IDENTITY_KEY)
_SAME_IDENTITY = " AND ".join(
    f"l.{column} IS NOT DISTINCT FROM s.{column}" for column in IDENTITY_KEY
)

STAGING_TO_SILVER = f"""
WITH {SILVER}
SELECT extract_id, line_no, household_id, NULL::VARCHAR AS transaction_owner, transaction_date, amount,
       source_transaction_type, transaction_type, account_name, source_category, NULL::VARCHAR AS category,
       source_subcategory, NULL::VARCHAR AS subcategory, original_description, NULL::VARCHAR AS description,
       false AS itemized, NULL::BOOLEAN AS shared, NULL::DECIMAL(18,2) AS amount_owed_to_partner,
       NULL::VARCHAR AS merchant, NULL::VARCHAR AS labels, NULL::VARCHAR AS tags
FROM silver"""

DIRECTION_FROM_BANK_TYPE = f"""
SELECT *, CASE WHEN transaction_type = 'credit' AND amount < 0 THEN 'negative_credit'
               WHEN transaction_type = 'debit' AND amount > 0 THEN 'positive_debit' END AS sign_conflict
FROM (SELECT extract_id, line_no, household_id, amount, s.transaction_type AS source_transaction_type,
             CASE lower(s.transaction_type) WHEN 'expenses' THEN 'debit' WHEN 'income' THEN 'credit'
                  ELSE {DIRECTION} END AS transaction_type
      FROM staged_transactions s)"""

LOAD_PREVIEW = f"""
WITH {SILVER}
SELECT household_id, count(*) AS row_count, min(transaction_date) AS first_date, max(transaction_date) AS last_date
FROM silver s ANTI JOIN ledger_transactions l ON {match_key_condition("l", "s")} GROUP BY household_id"""

# Omit ``row_id`` because the order of ID assignment is unspecified.
LEDGER_INCREMENTAL_LOAD = f"""
WITH {SILVER}
SELECT extract_id, line_no, household_id, transaction_date, amount, source_transaction_type, transaction_type,
       account_name, source_category, source_subcategory, original_description, false AS itemized
FROM silver s WHERE NOT EXISTS (SELECT 1 FROM ledger_transactions l WHERE {match_key_condition("l", "s")})"""

LEDGER_LOAD_RESUME = f"""
WITH {ARRIVALS_CTE}
SELECT extract_id, household_id, count(*) AS offered_rows, count(*) FILTER (inserted) AS inserted_rows,
       count(*) FILTER (NOT inserted) AS skipped_rows,
       coalesce(sum(amount) FILTER (inserted), 0)::DECIMAL(28,2) AS inserted_amount
FROM arrivals GROUP BY ALL"""

LATE_ROWS_BACKFILL = f"""
WITH {SILVER},
at_bank AS (
    SELECT {_IDENTITY}, max(n) AS bank_count
    FROM (SELECT {_IDENTITY}, extract_id, count(*) AS n FROM silver
          WHERE transaction_date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
    GROUP BY ALL),
compared AS (
    SELECT *, (SELECT count(*) FROM ledger_transactions l WHERE {_SAME_IDENTITY}) AS ledger_count FROM at_bank s)
SELECT *, bank_count - ledger_count AS added_count,
       coalesce(transaction_date < (SELECT max(transaction_date) FROM ledger_transactions l
                                    WHERE l.household_id = c.household_id AND l.amount IS NOT NULL), false) AS is_late
FROM compared c WHERE bank_count > ledger_count"""

LEDGER_UPSERT_REPULL = f"""
WITH {SILVER},
winners AS (
    SELECT * FROM silver
    QUALIFY row_number() OVER (PARTITION BY {_IDENTITY} ORDER BY loaded_at DESC, extract_id DESC, line_no DESC) = 1)
SELECT l.row_id AS old_row_id,
       CASE WHEN l.row_id IS NULL THEN 'inserted'
            WHEN s.line_no IS NOT NULL AND (l.source_transaction_type IS DISTINCT FROM s.source_transaction_type
                 OR l.source_category IS DISTINCT FROM s.source_category
                 OR l.source_subcategory IS DISTINCT FROM s.source_subcategory) THEN 'updated'
            ELSE 'kept' END AS change_kind,
       {", ".join(f"coalesce(l.{column}, s.{column}) AS {column}" for column in IDENTITY_KEY)},
       if(s.line_no IS NULL, l.source_transaction_type, s.source_transaction_type) AS source_transaction_type,
       if(s.line_no IS NULL, l.source_category, s.source_category) AS source_category,
       if(s.line_no IS NULL, l.source_subcategory, s.source_subcategory) AS source_subcategory,
       category, subcategory
FROM ledger_transactions l FULL JOIN winners s ON {_SAME_IDENTITY}"""

LOAD_KEY_COLLISIONS = """
SELECT extract_id, line_no, s.household_id, s.transaction_date, s.amount, s.account_name, s.description,
       count(*) AS blocking_count, min(row_id) AS blocking_row_id
FROM staged_transactions s JOIN ledger_transactions l
  ON l.household_id = s.household_id AND l.transaction_date = s.transaction_date AND l.amount = abs(s.amount)
GROUP BY ALL
HAVING NOT bool_or(l.account_name IS NOT DISTINCT FROM s.account_name
                   AND l.original_description IS NOT DISTINCT FROM s.description)"""

NEXT_EXTRACT_START = f"""
SELECT {SUMMARY_COLUMNS_SQL}, max(transaction_date) OVER (PARTITION BY household_id) AS most_recent_date
FROM ledger_transactions QUALIFY transaction_date = most_recent_date"""

EXTRACT_COVERAGE_GAPS = """
WITH spans AS (
    SELECT household_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date
    FROM staged_transactions GROUP BY household_id, extract_id
    UNION ALL
    SELECT household_id, min(transaction_date), max(transaction_date) FROM ledger_transactions GROUP BY household_id),
covered AS (
    SELECT DISTINCT household_id, first_date + unnest(range(last_date - first_date + 1))::INTEGER AS day FROM spans)
SELECT household_id, day + 1 AS gap_start, next_day - 1 AS gap_end, (next_day - day - 1)::INTEGER AS gap_days
FROM (SELECT *, lead(day) OVER (PARTITION BY household_id ORDER BY day) AS next_day FROM covered)
WHERE next_day > day + 1"""
