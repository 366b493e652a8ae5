"""DuckDB SQL equivalents of the reconciliation queries."""

from hearthbook.queries.shared_sql import (
    SILVER,
    parse_iso_date_sql,
    match_key_condition,
)

_DATED_CTE = f"""
dated AS (
    SELECT * REPLACE ({parse_iso_date_sql("transaction_date")} AS transaction_date), h.transaction_date AS date_text
    FROM historical_transactions h)"""

_PROMOTED_CTES = f"""{_DATED_CTE},
promoted AS (
    SELECT * EXCLUDE (date_text) FROM dated WHERE household_id NOT IN (
        SELECT household_id FROM dated WHERE date_text IS NOT NULL AND transaction_date IS NULL))"""


def _overlap_ctes(ledger_table: str = "ledger_transactions") -> str:
    """Build CTEs for per-household overlap ``windows`` and the history (``h``) and ledger (``l``) rows within them."""
    return f"""{_PROMOTED_CTES},
coverage AS (
    SELECT household_id, min(ledger_date) AS ledger_first, max(ledger_date) AS ledger_last,
           min(history_date) AS history_first, max(history_date) AS history_last
    FROM (SELECT household_id, transaction_date AS ledger_date FROM {ledger_table}
          UNION ALL BY NAME SELECT household_id, transaction_date AS history_date FROM promoted
          UNION ALL BY NAME SELECT household_id FROM historical_transactions)
    GROUP BY household_id),
windows AS (
    SELECT * EXCLUDE (meet), CASE WHEN meet THEN greatest(ledger_first, history_first) END AS window_start,
           CASE WHEN meet THEN least(ledger_last, history_last) END AS window_end
    FROM (SELECT *, ledger_first <= history_last AND history_first <= ledger_last AS meet FROM coverage)),
h AS (SELECT t.* FROM promoted t JOIN windows USING (household_id)
      WHERE transaction_date BETWEEN window_start AND window_end),
l AS (SELECT t.* FROM {ledger_table} t JOIN windows USING (household_id)
      WHERE transaction_date BETWEEN window_start AND window_end)"""


def _coalesce_columns(*columns: str) -> str:
    return ", ".join(
        f"coalesce(h.{column}, l.{column}) AS {column}" for column in columns
    )


def _label(column: str) -> str:
    return f"if(h.itemized, coalesce(h.{column}, l.source_{column}), coalesce(l.source_{column}, h.{column}))"


def _comparison_columns(*columns: str) -> str:
    return ", ".join(
        f"h.{column} AS {column}_enriched, l.{column} AS {column}_raw, coalesce(h.{column}, l.{column}) AS {column}_final"
        for column in columns
    )


_OVERLAP_JOIN = f"h FULL JOIN l ON {match_key_condition('h', 'l')}"

_MATCH_COUNTS_CTE = f"""
matches AS (
    SELECT {_coalesce_columns("household_id")},
           count(*) FILTER (h.household_id = l.household_id) AS matched_pairs,
           count(*) FILTER (l.household_id IS NULL) AS history_only,
           count(*) FILTER (h.household_id IS NULL) AS ledger_only, count(*) AS joined_rows
    FROM {_OVERLAP_JOIN} GROUP BY 1)"""


def _household_row_count(table: str) -> str:
    return f"(SELECT count(*) FROM {table} t WHERE t.household_id = w.household_id)"


HISTORY_DATE_CONFORMANCE = f"""
WITH {_DATED_CTE}
SELECT household_id, count(*) AS row_count, count(*) - count(date_text) AS null_count,
       count(*) FILTER (regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')) AS shaped_count,
       count(transaction_date) AS valid_count, count(transaction_date) = count(date_text) AS promotable
FROM dated GROUP BY household_id"""

HISTORY_BAD_DATES = f"""
WITH {_DATED_CTE}
SELECT household_id, date_text AS bad_value, count(*) AS row_count
FROM dated WHERE date_text IS NOT NULL AND transaction_date IS NULL GROUP BY ALL"""

HISTORY_PROMOTE = f"WITH {_PROMOTED_CTES} SELECT * FROM promoted"

OVERLAP_WINDOWS = f"WITH {_overlap_ctes()} SELECT * FROM windows"

OVERLAP_SIDE_BY_SIDE = f"""
WITH {_overlap_ctes()}
SELECT {_coalesce_columns("household_id", "transaction_date", "amount")},
       h.row_id AS row_id_enriched, l.row_id AS row_id_raw, l.row_id AS row_id_final,
       {_comparison_columns("transaction_owner")}, source_transaction_type AS source_transaction_type_raw,
       {_comparison_columns("transaction_type", "account_name")},
       h.category AS category_enriched, source_category AS source_category_raw, {_label("category")} AS category_final,
       h.subcategory AS subcategory_enriched, source_subcategory AS source_subcategory_raw,
       {_label("subcategory")} AS subcategory_final,
       {_comparison_columns("original_description")}, h.description AS description_enriched,
       {_comparison_columns("itemized", "shared", "amount_owed_to_partner", "merchant", "labels", "tags")}
FROM {_OVERLAP_JOIN}"""

OVERLAP_RECONCILE = f"""
WITH {_overlap_ctes()}
SELECT {_coalesce_columns("household_id")}, l.row_id, {_coalesce_columns("transaction_owner", "transaction_date", "amount")},
       source_transaction_type, {_coalesce_columns("transaction_type", "account_name")},
       {_label("category")} AS category, {_label("subcategory")} AS subcategory,
       {_coalesce_columns("original_description")}, h.description,
       {_coalesce_columns("itemized", "shared", "amount_owed_to_partner", "merchant", "labels", "tags")}
FROM {_OVERLAP_JOIN}"""

OVERLAP_AUDIT_COUNTS = f"""
WITH {_overlap_ctes()}, {_MATCH_COUNTS_CTE},
ambiguous AS (
    SELECT h.household_id FROM h JOIN l ON {match_key_condition("h", "l")}
    GROUP BY h.household_id, h.transaction_date, h.amount HAVING count(*) > 1)
SELECT household_id, {_household_row_count("h")} AS history_rows, {_household_row_count("l")} AS ledger_rows,
       matched_pairs, history_only, ledger_only, joined_rows, {_household_row_count("ambiguous")} AS ambiguous_keys
FROM matches w"""

HISTORY_UNMATCHED = f"WITH {_overlap_ctes()} SELECT * FROM h ANTI JOIN l ON {match_key_condition('h', 'l')}"

BANK_ONLY_ROWS = f"""
WITH {_overlap_ctes()}
SELECT row_id, household_id, transaction_date, amount, transaction_type, account_name, original_description,
       (history_last - transaction_date)::INTEGER AS days_before_history_end
FROM (SELECT * FROM l ANTI JOIN h ON {match_key_condition("h", "l")}) JOIN windows USING (household_id)"""

ITEMIZED_SPLIT_MATCH = f"""
WITH {_DATED_CTE},
splits AS (
    SELECT household_id, transaction_date, original_description, count(*) AS item_count, sum(amount) AS amount
    FROM (SELECT DISTINCT * FROM dated WHERE itemized AND transaction_date IS NOT NULL
                                         AND amount IS NOT NULL AND original_description IS NOT NULL)
    GROUP BY ALL HAVING count(*) >= 2)
SELECT s.household_id, s.transaction_date, s.original_description, item_count, s.amount::DECIMAL(28,2) AS split_total,
       count(row_id) AS candidate_count, min(row_id) AS ledger_row_id
FROM splits s LEFT JOIN ledger_transactions l ON {match_key_condition("s", "l")} GROUP BY ALL"""

_DAY_OFFSETS = (0, 1, -1, 2, -2, 3, -3)


def _build_pairing_round(round_no: int, day_offset: int) -> str:
    """Build CTEs pairing a date's n-th unmatched history row with the n-th unmatched ledger row at ``day_offset``."""
    row_number_expr = "row_number() OVER (PARTITION BY household_id, amount, transaction_date ORDER BY id) AS n"
    return f"""
pairs{round_no} AS MATERIALIZED (
    SELECT l.id AS row_id, l.household_id, l.amount, l.transaction_date, h.transaction_date AS history_date,
           {day_offset} AS day_gap, h.id AS history_id
    FROM (SELECT *, {row_number_expr} FROM h{round_no}) h JOIN (SELECT *, {row_number_expr} FROM l{round_no}) l
      ON l.household_id = h.household_id AND l.amount = h.amount AND l.n = h.n
     AND l.transaction_date = h.transaction_date + ({day_offset})),
h{round_no + 1} AS MATERIALIZED (SELECT * FROM h{round_no} WHERE id NOT IN (SELECT history_id FROM pairs{round_no})),
l{round_no + 1} AS MATERIALIZED (SELECT * FROM l{round_no} WHERE id NOT IN (SELECT row_id FROM pairs{round_no}))"""


OVERLAP_NEAR_DATE_PAIRING = f"""
WITH {_DATED_CTE},
h0 AS MATERIALIZED (SELECT row_number() OVER () AS id, household_id, amount, transaction_date FROM dated),
l0 AS (SELECT row_id AS id, household_id, amount, transaction_date FROM ledger_transactions),
{",".join(_build_pairing_round(round_no, day_offset) for round_no, day_offset in enumerate(_DAY_OFFSETS))}
{" UNION ALL ".join(f"SELECT * EXCLUDE (history_id) FROM pairs{round_no}" for round_no in range(len(_DAY_OFFSETS)))}"""

ACCOUNT_ALIAS_GROUPS = f"""
WITH RECURSIVE {_DATED_CTE},
h AS (SELECT * FROM dated QUALIFY count(*) OVER (PARTITION BY household_id, transaction_date, amount) = 1),
l AS (SELECT * FROM ledger_transactions
      QUALIFY count(*) OVER (PARTITION BY household_id, transaction_date, amount) = 1),
witnessed AS (
    SELECT h.household_id, h.account_name AS one, l.account_name AS other
    FROM h JOIN l ON {match_key_condition("h", "l")} WHERE one <> other GROUP BY ALL HAVING count(*) >= 2),
links AS (SELECT * FROM witnessed UNION SELECT household_id, other, one FROM witnessed),
reach AS (
    SELECT household_id, account_name, account_name AS reached
    FROM (SELECT household_id, account_name FROM dated
          UNION SELECT household_id, account_name FROM ledger_transactions)
    WHERE account_name IS NOT NULL
    UNION
    SELECT r.household_id, account_name, other
    FROM reach r JOIN links k ON k.household_id = r.household_id AND one = reached)
SELECT household_id, account_name, min(reached) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL"""

_COMPARED_COLUMNS = "transaction_date, amount, transaction_type, account_name, original_description, category, subcategory"
_OUTSIDE_WINDOW_CLAUSE = "JOIN windows USING (household_id) WHERE (transaction_date BETWEEN window_start AND window_end) IS NOT TRUE"

LEDGER_STITCH_HISTORY = f"""
WITH {_overlap_ctes()}
SELECT {_coalesce_columns("household_id")}, 'merged' AS origin, l.row_id AS ledger_row_id,
       {_coalesce_columns("transaction_date", "amount", "transaction_type", "account_name", "original_description")},
       {_label("category")} AS category, {_label("subcategory")} AS subcategory
FROM {_OVERLAP_JOIN}
UNION ALL SELECT household_id, 'history', NULL, {_COMPARED_COLUMNS} FROM promoted {_OUTSIDE_WINDOW_CLAUSE}
UNION ALL SELECT household_id, 'ledger', row_id, {_COMPARED_COLUMNS} FROM ledger_transactions {_OUTSIDE_WINDOW_CLAUSE}"""

LAYERED_LOAD_AND_RECONCILE = f"""
WITH {SILVER},
inserted AS (SELECT * FROM silver s ANTI JOIN ledger_transactions k ON {match_key_condition("s", "k")}),
loaded AS (SELECT * FROM ledger_transactions UNION ALL BY NAME SELECT * FROM inserted),
{_overlap_ctes("loaded")}, {_MATCH_COUNTS_CTE}
SELECT w.household_id, {_household_row_count("inserted")} AS inserted_rows, {_household_row_count("loaded")} AS ledger_rows,
       {_household_row_count("promoted")} AS promoted_rows, window_start, window_end,
       coalesce(m.matched_pairs, 0) AS matched_pairs, coalesce(m.history_only, 0) AS history_only,
       coalesce(m.ledger_only, 0) AS ledger_only
FROM windows w LEFT JOIN matches m ON m.household_id = w.household_id"""
