"""Streaming jobs that load bank rows into the ledger, maintain current transactions and match transfers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from hearthbook.operators.filters import filter_from_batch_min
from hearthbook.operators.joins import anti_join
from hearthbook.operators.silver import staging_to_silver
from hearthbook.operators.transfers import LEGS, new_transfer_candidates, transfer_legs
from hearthbook.plans import tables
from hearthbook.plans.loads import load_arrivals
from hearthbook.schemas import (
    ARRIVAL_ORDER,
    BANK_LABEL_COLUMNS,
    BIGINT,
    DATE,
    INT,
    MONEY,
    STAGED_KEY,
    TEXT,
    layout,
)
from hearthbook.scratch import materialize
from hearthbook.sources.warehouse import TableSpec, Warehouse
from hearthbook.streaming.keyed_table import KeyedTable
from hearthbook.streaming.runner import run_stream

CURRENT_TRANSACTIONS = TableSpec(
    "silver.current_transactions",
    layout(
        STAGED_KEY,
        **dict.fromkeys(BANK_LABEL_COLUMNS, TEXT),
        last_extract_id=BIGINT,
        times_seen=BIGINT
    ),
)
TRANSFER_LEGS = TableSpec("silver.transfer_legs", LEGS, by_month=True)
TRANSFER_MATCHES = TableSpec(
    "reports.transfer_matches",
    layout(
        debit_row_id=BIGINT,
        credit_row_id=BIGINT,
        household_id=BIGINT,
        amount=MONEY,
        debit_date=DATE,
        day_gap=INT,
    ),
)


def load_ledger(
    warehouse: Warehouse, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Insert the earliest-arriving staged rows for each date and amount, with no cutoff for late data."""

    def write_batch(batch: DataFrame, label: str) -> None:
        processed = filter_from_batch_min(
            batch, warehouse.table(tables.LOAD_JOURNAL).read(), "loaded_at"
        )
        unprocessed = anti_join(batch, processed, ["household_id", *ARRIVAL_ORDER])
        load_arrivals(warehouse, staging_to_silver(materialize(unprocessed)), label)

    return run_stream(warehouse, "ledger_load", staged, write_batch, interval)


def current_transactions(warehouse: Warehouse) -> KeyedTable:
    """Return the table of deduplicated bank transactions, each with the labels from its latest extract."""
    return KeyedTable(warehouse, CURRENT_TRANSACTIONS, STAGED_KEY.names)


def track_repulls(
    warehouse: Warehouse, staged: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain :func:`current_transactions`. Out-of-order extracts never overwrite newer values."""
    latest = F.max(
        struct(*ARRIVAL_ORDER, "transaction_type", "category", "subcategory")
    )
    updates = staged.groupBy(*STAGED_KEY.names).agg(
        latest["transaction_type"].alias("source_transaction_type"),
        latest["category"].alias("source_category"),
        latest["subcategory"].alias("source_subcategory"),
        latest["extract_id"].alias("last_extract_id"),
        count("*").alias("times_seen"),
    )
    target = current_transactions(warehouse)
    return run_stream(
        warehouse, "repulls", updates, lambda batch, _: target.upsert(batch), interval
    )


def match_transfers(
    warehouse: Warehouse, ledger_rows: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Record each candidate pair of transfer legs once, in the micro-batch where its second leg arrives."""
    legs = warehouse.table(TRANSFER_LEGS)
    matches = warehouse.table(TRANSFER_MATCHES)

    def write_batch(batch: DataFrame, label: str) -> None:
        new_legs = legs.append(transfer_legs(batch), label)
        matches.append(
            lambda: new_transfer_candidates(new_legs, legs.read(before=label)), label
        )

    return run_stream(warehouse, "transfers", ledger_rows, write_batch, interval)
