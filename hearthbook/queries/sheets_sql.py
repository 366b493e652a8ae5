"""DuckDB reference SQL for the spreadsheet queries."""

from hearthbook.queries.defaults import LOAN_ACCOUNT
from hearthbook.queries.shared_sql import currency, parse_export_date_sql

_VALID_SHEETS_CTE = f"""
priced AS (SELECT *, {currency("amount_text")} AS amount FROM sheet_rows),
readable AS (
    SELECT *, CASE WHEN amount >= 0 THEN 'credit' ELSE 'debit' END AS transaction_type,
           institution || ' ' || account AS account_name
    FROM priced WHERE sheet_id NOT IN (SELECT sheet_id FROM priced WHERE amount_text IS NOT NULL AND amount IS NULL))"""

_RELABELLED_REVIEW_CTE = """
relabelled AS (
    SELECT r.* REPLACE (coalesce(new_name, r.category) AS subcategory), coalesce(t.category, t.subcategory) AS parent
    FROM review_transactions r
    LEFT JOIN subcategory_aliases ON old_name = r.category
    LEFT JOIN subcategories t ON t.subcategory = coalesce(new_name, r.category))"""

SHEET_NORMALIZE_EXPORT = f"""
WITH {_VALID_SHEETS_CTE}
SELECT sheet_id, row_no, household_id, transaction_owner, date_text, NULL::VARCHAR AS description,
       r.description AS original_description, amount, transaction_type, category, NULL::VARCHAR AS subcategory,
       account_name, NULL::BOOLEAN AS itemized, NULL::VARCHAR AS labels, NULL::VARCHAR AS merchant,
       NULL::BOOLEAN AS shared, NULL::VARCHAR AS tags, NULL::VARCHAR AS automatic_actions
FROM readable r LEFT JOIN account_owners USING (household_id, account)"""

SHEET_REJECTIONS = f"""
WITH {_VALID_SHEETS_CTE}
SELECT sheet_id, arg_min(household_id, row_no) AS household_id, count(*) AS bad_rows,
       min(row_no) AS first_bad_row_no, arg_min(amount_text, row_no) AS first_bad_amount
FROM priced WHERE amount_text IS NOT NULL AND amount IS NULL GROUP BY sheet_id"""

PENDING_SETTLEMENT = f"""
WITH parsed AS (
    SELECT *, {parse_export_date_sql("date_text")} AS day, {currency("amount_text")} AS amount FROM sheet_rows
    WHERE day IS NOT NULL AND amount IS NOT NULL)
SELECT p.sheet_id, p.row_no, p.household_id, s.sheet_id AS posted_sheet_id, s.row_no AS posted_row_no,
       (s.day - p.day)::INTEGER AS days_to_post, (s.amount - p.amount)::DECIMAL(18,2) AS amount_change
FROM parsed p LEFT JOIN (SELECT * FROM parsed WHERE is_pending = 'No') s
  ON s.household_id = p.household_id AND s.institution = p.institution AND s.account = p.account
 AND s.description = p.description AND s.day BETWEEN p.day AND p.day + 5
WHERE p.is_pending = 'Yes'
QUALIFY row_number() OVER (PARTITION BY p.sheet_id, p.row_no ORDER BY s.day, s.sheet_id, s.row_no) = 1"""

ALIAS_IMPACT_COUNTS = """
SELECT old_name, new_name, count(household_id) AS row_count, count(DISTINCT household_id) AS household_count
FROM subcategory_aliases LEFT JOIN review_transactions ON category = old_name GROUP BY ALL"""

CATEGORY_PREVIEW = f"""
WITH {_RELABELLED_REVIEW_CTE}
SELECT household_id, transaction_date, amount, subcategory, category AS old_category,
       coalesce(parent, subcategory) AS new_category
FROM relabelled"""

# Excludes ``row_id`` because ID assignment order is not guaranteed.
REVIEW_CATEGORIZE_APPEND = f"""
WITH {_RELABELLED_REVIEW_CTE}
SELECT * EXCLUDE (parent) REPLACE (abs(amount) AS amount, coalesce(parent, category) AS category) FROM relabelled"""

SHEET_TO_SUBCATEGORY_STATS = f"""
WITH {_VALID_SHEETS_CTE},
loaded AS (
    SELECT household_id, amount, transaction_type, account_name, subcategory FROM ledger_transactions
    UNION ALL
    SELECT household_id, abs(amount), transaction_type, account_name, coalesce(new_name, category)
    FROM readable LEFT JOIN subcategory_aliases ON old_name = category),
totals AS (
    SELECT household_id, sum(amount) AS total,
           CASE WHEN account_name = '{LOAN_ACCOUNT}' AND transaction_type = 'credit'
                THEN 'Transfer to Loan Account' ELSE l.subcategory END AS subcategory
    FROM loaded l GROUP BY ALL)
SELECT household_id, subcategory,
       CASE WHEN subcategory IN (SELECT subcategory FROM subcategories) THEN total
            ELSE s.total_in_subcategory_over_alltime END::DECIMAL(18,2) AS total_in_subcategory_over_alltime
FROM subcategory_stats s LEFT JOIN totals USING (household_id, subcategory)"""

TAXONOMY_CSV_LOAD = (
    "SELECT subcategory, nullif(category, '') AS category FROM subcategories"
)

LEDGER_SHEET_EXPORT = """
SELECT row_id, household_id, nullif(COLUMNS(* EXCLUDE (row_id, household_id))::VARCHAR, '')
FROM (SELECT row_id, household_id, transaction_owner, transaction_date, description, original_description, amount,
             transaction_type, category, subcategory, account_name, itemized, labels, merchant, shared, tags,
             amount_owed_to_partner
      FROM ledger_transactions)"""
