"""DuckDB reference SQL for the bank export queries."""

from hearthbook.queries.shared_sql import (
    currency,
    parse_export_date_sql,
    match_key_condition,
)


def _field(header: str) -> str:
    return f"nullif(fields[list_position(header, '{header}')], '')"


# ``files`` has one row per export and ``records`` one per record of an accepted export.
PARSED_EXPORTS = f"""
split AS (
    SELECT *, regexp_split_to_array(regexp_replace(file_text, '\\r?\\n\\z', ''), '\\r?\\n') AS lines FROM bank_exports),
framed AS (
    SELECT * EXCLUDE (lines),
           [[CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
             FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
            FOR line IN lines[2:greatest(len(lines) - 40, 0)] IF line <> ''] AS body
    FROM split),
cells AS (
    SELECT export_id, body[1] AS header, unnest(body[2:]) AS fields, unnest(range(1, len(body))) AS record_no
    FROM framed),
texts AS (SELECT *, {_field("Date")} AS date_text, {_field("Amount")} AS amount_text FROM cells),
typed AS (SELECT *, {parse_export_date_sql("date_text")} AS transaction_date, {currency("amount_text")} AS amount FROM texts),
files AS (
    SELECT export_id, household_id, downloaded_at, file_text, body[1] AS header,
           greatest(len(body) - 1, 0) AS record_count, first_date, last_date,
           CASE WHEN NOT coalesce(list_contains(body[1], 'Date'), false) THEN 'no_date_column'
                WHEN has_bad_date THEN 'bad_date' WHEN first_date IS NULL THEN 'no_dates' ELSE 'ok' END AS status,
           status IN ('ok', 'no_dates') AS accepted
    FROM framed LEFT JOIN (
        SELECT export_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
               bool_or(date_text IS NOT NULL AND transaction_date IS NULL) AS has_bad_date
        FROM typed GROUP BY export_id) USING (export_id)),
records AS (
    SELECT t.*, household_id, downloaded_at, record_count FROM typed t JOIN files USING (export_id) WHERE accepted)"""

BANK_EXPORT_INGEST = f"""
WITH {PARSED_EXPORTS}
SELECT export_id, record_no, household_id, transaction_date, amount, {_field("Description")} AS description,
       {_field("Account Name")} AS account_name, {_field("Transaction Type")} AS transaction_type,
       {_field("Category")} AS category, {_field("Subcategory")} AS subcategory
FROM records"""

BANK_EXPORT_REJECTIONS = f"""
WITH {PARSED_EXPORTS}
SELECT export_id, household_id, status AS reason,
       (SELECT min(record_no) FROM typed t
        WHERE t.export_id = f.export_id AND date_text IS NOT NULL AND transaction_date IS NULL) AS first_bad_record
FROM files f WHERE NOT accepted"""

BANK_EXPORT_ARCHIVE = f"""
WITH {PARSED_EXPORTS}
SELECT export_id, household_id, status, CASE WHEN accepted THEN f.record_count END AS record_count,
       CASE WHEN status = 'ok' THEN f.first_date END AS first_date,
       CASE WHEN status = 'ok' THEN f.last_date END AS last_date,
       CASE WHEN status = 'ok' THEN 'transactions_' || f.first_date || '_to_' || f.last_date || '.csv' END
           AS archive_name
FROM files f"""

BANK_EXPORT_PROFILE = f"""
WITH {PARSED_EXPORTS},
named AS (SELECT DISTINCT export_id, record_count, unnest(header) AS column_name FROM files WHERE accepted),
counted AS (
    SELECT export_id, column_name, fields[list_position(header, column_name)] AS cell, count(*) AS n
    FROM named JOIN records USING (export_id) WHERE cell <> '' GROUP BY ALL),
ranked AS (SELECT *, n = max(n) OVER (PARTITION BY export_id, column_name) AS is_mode FROM counted)
SELECT export_id, column_name, record_count, coalesce(sum(n), 0)::BIGINT AS non_null_count,
       coalesce(max(n), 0) AS top_count, count(*) FILTER (is_mode) AS mode_count,
       min(cell) FILTER (is_mode) AS first_mode
FROM named LEFT JOIN ranked USING (export_id, column_name) GROUP BY ALL"""

BANK_EXPORT_PREVIEW = f"""
WITH {PARSED_EXPORTS}
SELECT export_id, section, record_no, transaction_date, {_field("Description")} AS description, amount_text
FROM (SELECT 'head' AS section, * FROM records WHERE record_no <= 10
      UNION ALL SELECT 'tail', * FROM records WHERE record_count >= 12 AND record_no > record_count - 10)"""

BANK_EXPORTS_TO_LEDGER = f"""
WITH {PARSED_EXPORTS},
keyed AS (SELECT export_id, household_id, downloaded_at, transaction_date, abs(amount) AS amount FROM records),
inserted AS (
    SELECT * FROM keyed k
    WHERE NOT EXISTS (SELECT 1 FROM ledger_transactions l WHERE {match_key_condition("l", "k")})
      AND NOT EXISTS (SELECT 1 FROM keyed e WHERE {match_key_condition("e", "k")} AND e.downloaded_at < k.downloaded_at))
SELECT f.export_id, f.household_id, accepted, CASE WHEN accepted THEN f.record_count ELSE 0 END AS record_count,
       count(i.export_id) AS inserted_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS inserted_amount
FROM files f LEFT JOIN inserted i ON i.export_id = f.export_id GROUP BY ALL"""
