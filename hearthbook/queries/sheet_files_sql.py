"""DuckDB reference SQL for the spreadsheet file queries."""

from hearthbook.operators.edits import FLAG_COLUMNS, TEXT_COLUMNS
from hearthbook.queries.defaults import RUN_DATE
from hearthbook.queries.shared_sql import currency
from hearthbook.queries.sheet_files import IMPORTED_COLUMNS
from hearthbook.sources.spreadsheets import SHEET_HEADERS

_CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^,\n]*?)(,|\r?\n)'


def _build_records_cte(table: str, key: str) -> str:
    """Build CTEs that parse each CSV file into ``cells`` lists numbered from 1, with the first record as ``header``."""
    return f"""
texts AS (SELECT {key}, regexp_replace(file_text, '^' || chr(65279), '') || chr(10) AS text FROM {table}),
matches AS (
    SELECT {key}, regexp_extract_all(text, '{_CSV_FIELD_PATTERN}', 1) AS raws,
           regexp_extract_all(text, '{_CSV_FIELD_PATTERN}', 2) AS endings FROM texts),
pieces AS (
    SELECT {key}, unnest(raws) AS raw, unnest(endings) AS ending, generate_subscripts(raws, 1) AS n FROM matches),
placed AS (
    SELECT *, nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '') AS cell,
           count(*) FILTER (ending != ',') OVER (PARTITION BY {key} ORDER BY n DESC) AS lines_left FROM pieces),
lines AS (
    SELECT {key}, row_number() OVER (PARTITION BY {key} ORDER BY lines_left DESC) AS row_no,
           list(cell ORDER BY n) AS cells
    FROM placed GROUP BY {key}, lines_left HAVING count(*) > 1 OR max(raw) != ''),
records AS (SELECT *, first(cells) OVER (PARTITION BY {key} ORDER BY row_no) AS header FROM lines)"""


def _cell(header: str) -> str:
    return f"cells[list_position(header, '{header}')]"


def _typed_cell(name: str) -> str:
    if name in FLAG_COLUMNS:
        return f"CASE lower({_cell(name)}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return _cell(name) if name in TEXT_COLUMNS else currency(_cell(name))


def _is_invalid_cell(name: str) -> str:
    return f"({_cell(name)} IS NOT NULL AND {_typed_cell(name)} IS NULL)"


def _latest_edit(name: str) -> str:
    return f"""last([{_typed_cell(name)}] ORDER BY uploaded_at, upload_id, row_no)
        FILTER (list_contains(header, '{name}') AND NOT {_is_invalid_cell(name)}) AS {name}"""


def _apply_edit(name: str) -> str:
    return f"if(e.{name} IS NULL OR (e.{name}[1] IS NULL AND l.{name}::VARCHAR = ''), l.{name}, e.{name}[1])"


_HAS_ALL_COLUMNS = f"list_has_all(header[1:8], {list(SHEET_HEADERS.values())})"

SHEET_DOWNLOAD_INGEST = f"""
WITH {_build_records_cte("sheet_files", "sheet_id")}
SELECT sheet_id, row_no, household_id, {", ".join(f"{_cell(header)} AS {name}" for name, header in SHEET_HEADERS.items())}
FROM records JOIN sheet_files USING (sheet_id) WHERE row_no > 1 AND {_HAS_ALL_COLUMNS}"""

SHEET_DOWNLOADS_TO_REVIEW = f"""
WITH {_build_records_cte("sheet_files", "sheet_id")},
body AS (
    SELECT sheet_id, household_id, {_cell("Account")} AS account, {_cell("Amount")} AS amount_text,
           {currency("amount_text")} AS amount
    FROM records JOIN sheet_files USING (sheet_id) WHERE row_no > 1),
sums AS (
    SELECT sheet_id, count(amount_text) > count(amount) AS is_bad, count(*) AS row_count, sum(amount) AS net_amount,
           count(transaction_owner) AS owned_rows, count(*) FILTER (amount >= 0) AS credit_rows
    FROM body LEFT JOIN account_owners USING (household_id, account) GROUP BY sheet_id)
SELECT sheet_id, household_id,
       CASE WHEN header IS NULL THEN 'empty' WHEN NOT {_HAS_ALL_COLUMNS} THEN 'missing_column'
            WHEN is_bad THEN 'bad_amount' ELSE 'written' END AS status,
       if(status = 'written', coalesce(row_count, 0), NULL) AS row_count,
       if(status = 'written', coalesce(owned_rows, 0), NULL) AS owned_rows,
       if(status = 'written', coalesce(credit_rows, 0), NULL) AS credit_rows,
       if(status = 'written', coalesce(net_amount, 0), NULL)::DECIMAL(28,2) AS net_amount
FROM sheet_files LEFT JOIN (FROM records WHERE row_no = 1) USING (sheet_id) LEFT JOIN sums USING (sheet_id)"""

LEDGER_SHEET_IMPORT = f"""
WITH {_build_records_cte("edited_ledger_sheets", "upload_id")},
edits AS (
    SELECT household_id, TRY_CAST({_cell("row_id")} AS BIGINT) AS row_id,
           {", ".join(map(_latest_edit, IMPORTED_COLUMNS))},
           sum({" + ".join(f"{_is_invalid_cell(name)}::INT" for name in IMPORTED_COLUMNS)}) AS unreadable_cells
    FROM records JOIN edited_ledger_sheets USING (upload_id)
    WHERE row_no > 1 AND regexp_full_match({_cell("row_id")}, '[0-9]+') GROUP BY 1, 2)
SELECT row_id, household_id, transaction_date, amount,
       {", ".join(f"{_apply_edit(name)} AS {name}" for name in IMPORTED_COLUMNS)},
       if({" OR ".join(f"({_apply_edit(name)} IS DISTINCT FROM l.{name})" for name in IMPORTED_COLUMNS)},
          DATE '{RUN_DATE}', date_updated) AS date_updated,
       coalesce(unreadable_cells, 0)::BIGINT AS unreadable_cells
FROM ledger_transactions l LEFT JOIN edits e USING (row_id, household_id)"""
