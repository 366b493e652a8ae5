"""Definitions of the persistent warehouse tables, by layer."""

from hearthbook import schemas
from hearthbook.operators.exports import HEADERS
from hearthbook.operators.overlap import STITCHED
from hearthbook.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    MONEY,
    MONEY_TOTAL,
    TEXT,
    TIMESTAMP,
    layout,
)
from hearthbook.sources.warehouse import TableSpec

_EXPORT = layout(
    export_id=BIGINT,
    household_id=BIGINT,
    downloaded_at=TIMESTAMP,
    path=TEXT,
    digest=TEXT,
)

# Staging: data as ingested.
EXPORT_LINES = TableSpec(
    "staging.export_lines",
    layout(
        _EXPORT,
        has_date_column=BOOLEAN,
        record_count=BIGINT,
        record_no=BIGINT,
        **dict.fromkeys(HEADERS, TEXT),
        transaction_date=DATE,
        amount=MONEY,
    ),
)
EXPORTS = TableSpec(
    "staging.exports",
    layout(
        _EXPORT,
        status=TEXT,
        accepted=BOOLEAN,
        first_bad_record=BIGINT,
        record_count=BIGINT,
        first_date=DATE,
        last_date=DATE,
        archive_name=TEXT,
        is_copy=BOOLEAN,
    ),
)
REJECTED_EXPORTS = TableSpec(
    "staging.rejected_exports",
    layout(
        export_id=BIGINT,
        household_id=BIGINT,
        path=TEXT,
        reason=TEXT,
        first_bad_record=BIGINT,
    ),
)
STAGED = TableSpec("staging.transactions", schemas.STAGED)
SET_ASIDE = TableSpec("staging.set_aside", schemas.STAGED)

# Silver: typed and cleaned.
SILVER = TableSpec("silver.transactions", schemas.SILVER)
HISTORY = TableSpec("silver.historical_transactions", schemas.HISTORY)

# Mart: ledgers, dimensions and aggregates.
LEDGER = TableSpec("mart.transactions", schemas.LEDGER, by_month=True)
STITCHED_LEDGER = TableSpec("mart.stitched_transactions", STITCHED)
TAXONOMY = TableSpec("mart.subcategories", schemas.TAXONOMY)
STATS = TableSpec("mart.subcategory_stats", schemas.SUBCATEGORY_STATS)
ACCOUNTS = TableSpec(
    "mart.accounts",
    layout(
        household_id=BIGINT,
        account_key=TEXT,
        account_name=TEXT,
        transaction_owner=TEXT,
        first_date=DATE,
        last_date=DATE,
        row_count=BIGINT,
    ),
)

# Audit: what each load inserted or skipped. The journal is a write-ahead log for the ledger.
LOAD_JOURNAL = TableSpec("audit.load_journal", layout(schemas.SILVER, row_id=BIGINT))
LOAD_LOG = TableSpec(
    "audit.load_log",
    layout(
        extract_id=BIGINT,
        household_id=BIGINT,
        loaded_at=TIMESTAMP,
        offered_rows=BIGINT,
        inserted_rows=BIGINT,
        skipped_rows=BIGINT,
        inserted_amount=MONEY_TOTAL,
    ),
)
LOADED_SHEETS = TableSpec(
    "audit.loaded_sheets", layout(sheet_id=BIGINT, row_count=BIGINT)
)
