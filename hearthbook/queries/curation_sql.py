"""DuckDB reference SQL for the curation queries."""

from hearthbook.operators.corrections import HIDE_LABEL
from hearthbook.queries.defaults import LOAN_ACCOUNT, RUN_DATE
from hearthbook.queries.shared_sql import tidy

_LOAN_CREDIT = f"account_name = '{LOAN_ACCOUNT}' AND transaction_type = 'credit'"


def _normalize_list(column: str) -> str:
    items = f"[{tidy('item')} FOR item IN regexp_split_to_array({column}, '[,;]')]"
    return f"nullif(array_to_string(list_sort(list_distinct({items})), ','), '')"


def _replace_hidden_label(column: str) -> str:
    return f"CASE WHEN l.{column} = '{HIDE_LABEL}' THEN nullif(source_{column}, '{HIDE_LABEL}') ELSE l.{column} END"


def _account_mode(column: str) -> str:
    return f"""(SELECT {column} FROM keyed k
        WHERE k.household_id = a.household_id AND k.account_key = a.account_key AND {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


LOAN_CREDIT_CORRECTION = f"""
SELECT row_id, household_id, account_name, transaction_type, amount, category,
       if(hit, 'Transfer to Loan Account', subcategory) AS subcategory, if(hit, false, shared) AS shared,
       if(hit, false, strictly_shared) AS strictly_shared, if(hit, DATE '{RUN_DATE}', date_updated) AS date_updated
FROM (SELECT *, {_LOAN_CREDIT} AS hit FROM ledger_transactions)"""

LOAN_PAYMENT_RECATEGORIZE = f"""
WITH sides AS (
    SELECT *, CASE WHEN {_LOAN_CREDIT} THEN 'received'
                   WHEN transaction_type = 'debit' AND account_name IS DISTINCT FROM '{LOAN_ACCOUNT}' AND EXISTS (
                       SELECT 1 FROM ledger_transactions r
                       WHERE {_LOAN_CREDIT} AND r.household_id = l.household_id AND r.amount = l.amount)
                   THEN 'paid' END AS loan_side
    FROM ledger_transactions l),
labelled AS (
    SELECT * REPLACE (CASE loan_side WHEN 'received' THEN 'Transfer to Loan Account' WHEN 'paid' THEN 'Student Loan'
                           ELSE subcategory END AS subcategory)
    FROM sides)
SELECT row_id, household_id, amount, loan_side, l.subcategory,
       coalesce(t.category, t.subcategory, l.category) AS category
FROM labelled l LEFT JOIN subcategories t ON t.subcategory = l.subcategory"""

RULE_CATEGORIZE = """
WITH texts AS (
    SELECT row_id, transaction_type, match_field, lower(content) AS content
    FROM (UNPIVOT (SELECT * FROM ledger_transactions WHERE itemized IS NOT TRUE)
          ON original_description, account_name INTO NAME match_field VALUE content)),
hits AS (
    SELECT row_id, min(rule_no) AS rule_no, arg_min(subcategory, rule_no) AS subcategory
    FROM texts t JOIN category_rules r USING (match_field)
    WHERE (r.transaction_type IS NULL OR r.transaction_type = t.transaction_type)
      AND CASE match_kind WHEN 'contains' THEN contains(content, lower(match_text))
                          WHEN 'equals' THEN content = lower(match_text) END
    GROUP BY row_id)
SELECT row_id, household_id, rule_no, coalesce(h.subcategory, l.subcategory) AS subcategory,
       coalesce(t.category, t.subcategory, l.category) AS category
FROM ledger_transactions l LEFT JOIN hits h USING (row_id) LEFT JOIN subcategories t ON t.subcategory = h.subcategory"""

HIDDEN_FLAG_MIGRATION = f"""
SELECT row_id, household_id, ('{HIDE_LABEL}' IN (l.category, l.subcategory)) IS TRUE AS is_hidden,
       {_replace_hidden_label("category")} AS category, {_replace_hidden_label("subcategory")} AS subcategory
FROM ledger_transactions l"""

LEDGER_TEXT_CLEANUP = f"""
SELECT row_id, household_id, {tidy("merchant")} AS merchant, {_normalize_list("labels")} AS labels,
       {_normalize_list("tags")} AS tags
FROM ledger_transactions"""

ACCOUNT_DIMENSION = f"""
WITH keyed AS (SELECT *, {tidy("account_name")} AS account_key FROM ledger_transactions WHERE account_key IS NOT NULL),
accounts AS (
    SELECT household_id, account_key, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
           count(*) AS row_count
    FROM keyed GROUP BY ALL)
SELECT household_id, account_key, {_account_mode("account_name")} AS account_name,
       {_account_mode("transaction_owner")} AS transaction_owner, first_date, last_date, row_count
FROM accounts a"""

LEDGER_CLEAN_AND_ENRICH = f"""
WITH directed AS (
    SELECT l.* REPLACE (
        coalesce(a.account_name, l.account_name) AS account_name,
        coalesce(l.transaction_owner, a.transaction_owner) AS transaction_owner,
        CASE lower(source_transaction_type) WHEN 'expenses' THEN 'debit' WHEN 'income' THEN 'credit'
             ELSE transaction_type END AS transaction_type)
    FROM ledger_transactions l
    LEFT JOIN ({ACCOUNT_DIMENSION}) a ON a.household_id = l.household_id AND account_key = {tidy("l.account_name")}),
ruled AS (WITH ledger_transactions AS (FROM directed) FROM ({RULE_CATEGORIZE}))
SELECT row_id, l.household_id, account_name, transaction_owner, transaction_type, amount,
       coalesce(t.category, t.subcategory, l.category) AS category,
       coalesce(new_name, r.subcategory, source_subcategory) AS subcategory, {tidy("merchant")} AS merchant
FROM directed l JOIN ruled r USING (row_id)
LEFT JOIN subcategory_aliases ON old_name = coalesce(r.subcategory, source_subcategory)
LEFT JOIN subcategories t ON t.subcategory = coalesce(new_name, r.subcategory, source_subcategory)"""

# DuckDB's levenshtein operates on bytes, so use slices to detect single-code-point edits.
MERCHANT_SPELLING_GROUPS = f"""
WITH RECURSIVE spellings AS (
    SELECT household_id, {tidy("merchant")} AS spelling, count(*) AS row_count
    FROM ledger_transactions WHERE spelling IS NOT NULL GROUP BY ALL),
cuts AS (
    SELECT *, [spelling[1:i - 1] || spelling[i + 1:] FOR i IN range(1, length(spelling) + 1)] AS shortened
    FROM spellings WHERE length(spelling) >= 6),
links AS (
    SELECT a.household_id, a.spelling AS one, b.spelling AS other
    FROM cuts a JOIN cuts b ON a.household_id = b.household_id AND abs(length(a.spelling) - length(b.spelling)) <= 1
    WHERE list_contains(a.shortened, b.spelling) OR list_contains(b.shortened, a.spelling)
       OR (list_has_any(a.shortened, b.shortened)
           AND list_bool_or([pair[1] = pair[2] FOR pair IN list_zip(a.shortened, b.shortened)]))),
reach AS (
    SELECT household_id, spelling, row_count, spelling AS reached FROM spellings
    UNION
    SELECT r.household_id, spelling, row_count, other
    FROM reach r JOIN links k ON k.household_id = r.household_id AND one = reached)
SELECT r.household_id, r.spelling, r.row_count, first(reached ORDER BY s.row_count DESC, reached) AS canonical_name,
       count(*) AS group_size
FROM reach r JOIN spellings s ON s.household_id = r.household_id AND s.spelling = reached GROUP BY ALL"""

SUBCATEGORY_ALIAS_CLOSURE = """
WITH RECURSIVE walk AS (
    SELECT subcategory, count(*) AS row_count, subcategory AS name, 0 AS hops
    FROM historical_transactions WHERE subcategory IS NOT NULL GROUP BY subcategory
    UNION ALL
    SELECT subcategory, row_count, new_name, hops + 1 FROM walk JOIN subcategory_aliases ON old_name = name
    WHERE hops <= (SELECT count(*) FROM subcategory_aliases)),
ends AS (
    SELECT *, hops > (SELECT count(*) FROM subcategory_aliases) AS endless
    FROM walk QUALIFY hops = max(hops) OVER (PARTITION BY subcategory))
SELECT subcategory, row_count, if(endless, NULL, name) AS final_name, if(endless, NULL, hops) AS hop_count,
       CASE WHEN endless THEN 'cycle' WHEN name IN (SELECT subcategory FROM subcategories) THEN 'listed'
            ELSE 'unlisted' END AS status
FROM ends"""

BANK_LABEL_AGREEMENT = """
SELECT *, row_count / sum(row_count) OVER (PARTITION BY source_subcategory) AS label_share,
       row_number() OVER (PARTITION BY source_subcategory ORDER BY row_count DESC, subcategory) = 1 AS is_usual
FROM (SELECT source_subcategory, subcategory, count(*) AS row_count, count(DISTINCT household_id) AS household_count
      FROM ledger_transactions WHERE source_subcategory IS NOT NULL AND subcategory IS NOT NULL GROUP BY ALL)"""

KEYWORD_RULE_MINING = r"""
WITH words AS (
    SELECT DISTINCT row_id, household_id, subcategory,
           unnest(regexp_extract_all(lower(original_description), '\pL+')) AS keyword
    FROM ledger_transactions WHERE subcategory IN (SELECT subcategory FROM subcategories)),
counted AS (
    SELECT keyword, subcategory, (sum(count(*)) OVER (PARTITION BY keyword))::BIGINT AS keyword_rows,
           count(*) AS hit_rows, count(DISTINCT household_id) AS household_count
    FROM words WHERE length(keyword) >= 3 GROUP BY keyword, subcategory)
SELECT *, hit_rows / keyword_rows AS hit_share FROM counted
WHERE hit_rows >= 20 AND 5 * hit_rows >= 4 * keyword_rows AND household_count >= 3"""
