"""DuckDB SQL equivalents of the reporting queries."""

from hearthbook.queries.shared_sql import PAYEE


def _sum_amount_sql(direction: str) -> str:
    return f"coalesce(sum(amount) FILTER (transaction_type = '{direction}'), 0)::DECIMAL(28,2)"


TRANSFER_CANDIDATES = """
legs AS (
    SELECT * FROM ledger_transactions
    WHERE source_transaction_type = 'Transfers' AND transaction_type IN ('debit', 'credit')
      AND transaction_date IS NOT NULL AND amount IS NOT NULL AND account_name IS NOT NULL),
candidates AS (
    SELECT d.row_id AS debit_row_id, c.row_id AS credit_row_id, household_id, amount,
           d.transaction_date AS debit_date, (c.transaction_date - d.transaction_date)::INTEGER AS day_gap
    FROM legs d JOIN legs c USING (household_id, amount)
    WHERE d.transaction_type = 'debit' AND c.transaction_type = 'credit' AND d.account_name <> c.account_name
      AND day_gap BETWEEN 0 AND 5)"""

SUBCATEGORY_TOTALS = """
SELECT subcategory, sum(amount)::DECIMAL(28,2) AS amt_in_subcat_alltime FROM ledger_transactions GROUP BY ALL"""

TAXONOMY_TOTALS = """
SELECT subcategory, t.category, sum(amount)::DECIMAL(28,2) AS amt_in_subcat_alltime
FROM subcategories t LEFT JOIN ledger_transactions USING (subcategory) GROUP BY ALL"""

SUBCATEGORY_STATS_REFRESH = """
SELECT household_id, subcategory,
       CASE WHEN subcategory IN (SELECT subcategory FROM subcategories)
            THEN (SELECT sum(amount) FROM ledger_transactions l
                  WHERE l.household_id = s.household_id AND l.subcategory = s.subcategory)
            ELSE s.total_in_subcategory_over_alltime END::DECIMAL(18,2) AS total_in_subcategory_over_alltime
FROM subcategory_stats s"""

MONTHLY_CATEGORY_ROLLUP = f"""
SELECT household_id,
       CASE grouping(month_start, category, subcategory)
            WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' WHEN 3 THEN 'month' ELSE 'household' END AS total_level,
       month_start, category, subcategory, count(*) AS row_count,
       {_sum_amount_sql("debit")} AS debit_total, {_sum_amount_sql("credit")} AS credit_total,
       (credit_total - debit_total)::DECIMAL(28,2) AS net_total
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM ledger_transactions)
GROUP BY household_id, ROLLUP (month_start, category, subcategory)"""

PARTNER_BALANCES = """
SELECT *, (sum(owed_in_month) OVER (PARTITION BY household_id, transaction_owner ORDER BY month_start))::DECIMAL(28,2)
          AS owed_to_date
FROM (SELECT household_id, transaction_owner, date_trunc('month', transaction_date)::DATE AS month_start,
             count(*) AS shared_rows, count(*) - count(amount_owed_to_partner) AS unpriced_rows,
             coalesce(sum(if(transaction_type = 'credit', -amount_owed_to_partner, amount_owed_to_partner)), 0)
                 ::DECIMAL(28,2) AS owed_in_month
      FROM ledger_transactions WHERE shared AND transaction_date IS NOT NULL GROUP BY ALL)"""

ACCOUNT_RUNNING_NET = f"""
SELECT household_id, account_name, transaction_date, (credits - debits)::DECIMAL(28,2) AS day_net,
       (sum(credits - debits) OVER days)::DECIMAL(28,2) AS running_net,
       (sum(debits) OVER (days RANGE INTERVAL 29 DAYS PRECEDING))::DECIMAL(28,2) AS debits_30_days
FROM (SELECT household_id, account_name, transaction_date, {_sum_amount_sql("credit")} AS credits, {_sum_amount_sql("debit")} AS debits
      FROM ledger_transactions
      WHERE transaction_date IS NOT NULL AND amount IS NOT NULL AND transaction_type IN ('credit', 'debit')
      GROUP BY ALL)
WINDOW days AS (PARTITION BY household_id, account_name ORDER BY transaction_date)"""

TRANSFER_PAIRS = f"""
WITH {TRANSFER_CANDIDATES},
mutual AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY debit_row_id ORDER BY day_gap, credit_row_id) = 1
        AND row_number() OVER (PARTITION BY credit_row_id ORDER BY day_gap, debit_row_id) = 1),
partners AS (
    SELECT debit_row_id AS row_id, credit_row_id AS partner_row_id, day_gap FROM mutual
    UNION ALL SELECT credit_row_id, debit_row_id, day_gap FROM mutual)
SELECT row_id, household_id, transaction_type, transaction_date, amount, partner_row_id, day_gap
FROM legs LEFT JOIN partners USING (row_id)"""

RECURRING_PAYMENTS = f"""
WITH days AS (
    SELECT household_id, {PAYEE} AS payee, transaction_type, transaction_date AS day, max(amount) AS amount
    FROM ledger_transactions
    WHERE payee IS NOT NULL AND day IS NOT NULL AND transaction_type IN ('credit', 'debit') GROUP BY ALL),
gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY household_id, payee, transaction_type ORDER BY day) AS gap FROM days)
SELECT household_id, payee, transaction_type,
       CASE WHEN 4 * count(*) FILTER (gap BETWEEN 6 AND 8) >= 3 * count(gap) THEN 'weekly'
            WHEN 4 * count(*) FILTER (gap BETWEEN 13 AND 15) >= 3 * count(gap) THEN 'fortnightly'
            WHEN 4 * count(*) FILTER (gap BETWEEN 26 AND 35) >= 3 * count(gap) THEN 'monthly' END AS cadence,
       count(*) AS date_count, min(day) AS first_date, max(day) AS last_date, last(amount ORDER BY day) AS last_amount
FROM gaps GROUP BY household_id, payee, transaction_type HAVING date_count >= 4 AND cadence IS NOT NULL"""

TOP_PAYEES = f"""
SELECT household_id, calendar_year, (row_number() OVER (one_year ORDER BY debit_total DESC, payee))::INTEGER
           AS payee_rank,
       payee, debit_total, row_count, debit_total::DOUBLE / (sum(debit_total) OVER one_year)::DOUBLE AS share_of_year
FROM (SELECT household_id, year(transaction_date)::INTEGER AS calendar_year, {PAYEE} AS payee,
             sum(amount)::DECIMAL(28,2) AS debit_total, count(*) AS row_count
      FROM ledger_transactions
      WHERE payee IS NOT NULL AND transaction_date IS NOT NULL AND transaction_type = 'debit' AND amount > 0
      GROUP BY ALL)
WINDOW one_year AS (PARTITION BY household_id, calendar_year)
QUALIFY payee_rank <= 5"""

UNUSUAL_AMOUNTS = """
WITH debits AS (
    SELECT row_id, household_id, subcategory, amount FROM ledger_transactions
    WHERE transaction_type = 'debit' AND amount IS NOT NULL AND subcategory IS NOT NULL),
quartiles AS (
    SELECT household_id, subcategory, count(*) AS group_rows,
           list(amount ORDER BY amount)[ceil(count(*) / 4)::BIGINT] AS q1_amount,
           list(amount ORDER BY amount)[ceil(3 * count(*) / 4)::BIGINT] AS q3_amount
    FROM debits GROUP BY household_id, subcategory HAVING count(*) >= 12)
SELECT * FROM debits JOIN quartiles USING (household_id, subcategory)
WHERE amount > q3_amount + 3 * (q3_amount - q1_amount)"""

REFUND_PURCHASE_MATCH = """
WITH RECURSIVE expenses AS (
    SELECT *, CASE WHEN transaction_date IS NOT NULL
                   THEN household_id || '/' || amount || '/' || original_description END AS charge
    FROM ledger_transactions WHERE source_transaction_type = 'Expenses'),
purchases AS (
    SELECT charge, list({id: row_id, day: transaction_date} ORDER BY transaction_date DESC, row_id DESC) AS offers
    FROM expenses WHERE transaction_type = 'debit' GROUP BY charge),
refunds AS (
    SELECT *, row_number() OVER (PARTITION BY charge ORDER BY transaction_date, row_id) AS turn
    FROM expenses WHERE transaction_type = 'credit'),
choices(charge, turn, refund, taken) AS (
    SELECT charge, 0::BIGINT, NULL::BIGINT, []::BIGINT[] FROM purchases
    UNION ALL
    SELECT charge, r.turn, r.row_id,
           list_append(taken,
                       [p.id FOR p IN offers IF p.day <= r.transaction_date AND NOT list_contains(taken, p.id)][1])
    FROM choices c JOIN purchases USING (charge) JOIN refunds r USING (charge) WHERE r.turn = c.turn + 1)
SELECT r.row_id, r.household_id, r.transaction_date, r.amount, p.row_id AS purchase_row_id,
       p.subcategory AS purchase_subcategory, (r.transaction_date - p.transaction_date)::INT AS days_to_refund
FROM refunds r LEFT JOIN choices c ON c.refund = r.row_id LEFT JOIN expenses p ON p.row_id = c.taken[-1]"""
