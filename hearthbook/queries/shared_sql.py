"""DuckDB SQL expressions and CTEs shared by several queries."""

from hearthbook.queries.workspace import ROW_SUMMARY_COLUMNS

SUMMARY_COLUMNS_SQL = ", ".join(ROW_SUMMARY_COLUMNS)


def parse_iso_date_sql(expr: str) -> str:
    """Return SQL that strictly parses ``expr`` as an ISO date, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} NOT LIKE '0000%'
        THEN TRY_CAST({expr} AS DATE) END"""


def parse_export_date_sql(expr: str) -> str:
    """Return SQL that strictly parses ``expr`` as an ISO or MM/DD/YYYY date, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND {expr} NOT LIKE '%0000'
        THEN try_strptime({expr}, '%m/%d/%Y')::DATE ELSE {parse_iso_date_sql(expr)} END"""


def currency(expr: str) -> str:
    """Return SQL that strips dollar signs and commas and parses a plain decimal, yielding null if invalid."""
    cleaned = f"replace(replace({expr}, '$', ''), ',', '')"
    return f"CASE WHEN regexp_full_match({cleaned}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({cleaned} AS DECIMAL(18,2)) END"


def tidy(expr: str) -> str:
    """Return SQL that lowercases and trims ``expr`` and collapses repeated spaces, yielding null if blank."""
    return f"nullif(trim(regexp_replace(lower({expr}), ' +', ' ', 'g'), ' '), '')"


PAYEE = tidy("regexp_replace(original_description, '[0-9#]', '', 'g')")

DIRECTION = "CASE WHEN amount > 0 THEN 'credit' WHEN amount < 0 THEN 'debit' END"

# Staged rows mapped to the ledger schema.
SILVER = f"""silver AS (
    SELECT extract_id, line_no, loaded_at, household_id, transaction_date, account_name,
           {DIRECTION} AS transaction_type, abs(amount) AS amount, s.transaction_type AS source_transaction_type,
           category AS source_category, subcategory AS source_subcategory, description AS original_description
    FROM staged_transactions s)"""


def match_key_condition(left: str, right: str) -> str:
    """Return the condition that joins two tables on household, transaction date and amount."""
    return " AND ".join(
        f"{left}.{name} = {right}.{name}"
        for name in ("household_id", "transaction_date", "amount")
    )


# Silver rows, flagged with whether they are inserted when loaded in arrival order.
ARRIVALS_CTE = f"""{SILVER},
arrivals AS (
    SELECT s.*,
           NOT EXISTS (SELECT 1 FROM ledger_transactions l WHERE {match_key_condition("l", "s")})
           AND NOT EXISTS (SELECT 1 FROM silver e WHERE {match_key_condition("e", "s")} AND e.loaded_at < s.loaded_at) AS inserted
    FROM silver s)"""
