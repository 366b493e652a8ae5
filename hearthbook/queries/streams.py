"""Queries that replay an input table through a streaming job and return its output table.

The input is split into ``deliveries`` batches, and the job is stopped and resumed between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthbook.operators.transfers import LEGS
from hearthbook.plans.loads import inserted_rows
from hearthbook.queries.workspace import create_seeded_warehouse
from hearthbook.schemas import IDENTITY_KEY
from hearthbook.sources.inputs import ALIASES, DOWNLOADS, LEDGER, REVIEW, STAGED
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming import exports, summaries, transactions
from hearthbook.streaming.replay import replay_downloads, replay_rows


def stream_bank_export_ingest(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Ingest all exports from a watched directory, and return each household's ingestion summary."""
    warehouse = Warehouse.scratch(spark)
    replay_downloads(
        DOWNLOADS.read(spark, data_dir),
        deliveries,
        partial(exports.watch_exports, warehouse),
    )
    return exports.intake_summary(warehouse).read()


def stream_ledger_load(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Stream the staged rows into the ledger, and return the inserted rows."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    replay_rows(
        STAGED.read(spark, data_dir),
        "loaded_at",
        deliveries,
        partial(transactions.load_ledger, warehouse),
    )
    return inserted_rows(warehouse).select(
        "extract_id", "line_no", "row_id", *IDENTITY_KEY
    )


def stream_repull_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Upsert a stream of overlapping extracts, and return the latest row for each bank transaction."""
    warehouse = Warehouse.scratch(spark)
    replay_rows(
        STAGED.read(spark, data_dir),
        "loaded_at",
        deliveries,
        partial(transactions.track_repulls, warehouse),
    )
    return transactions.current_transactions(warehouse).read()


def stream_subcategory_totals(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return all-time subcategory totals across the ledger and the streamed review rows."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    review = REVIEW.read(spark, data_dir)
    job = partial(
        summaries.track_subcategory_totals,
        warehouse,
        aliases=ALIASES.read(spark, data_dir),
    )
    replay_rows(review, F.hash(*review.columns), deliveries, job)
    return summaries.subcategory_totals(warehouse).read()


def stream_weekly_totals(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return each household's weekly inflows and outflows, deduplicating re-extracted rows."""
    warehouse = Warehouse.scratch(spark)
    job = partial(summaries.track_weekly_totals, warehouse)
    replay_rows(STAGED.read(spark, data_dir), "loaded_at", deliveries, job)
    return summaries.weekly_totals(warehouse).read()


def stream_account_freshness(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Return each account's latest transaction date across the ledger and the stream, flagging stale bank feeds."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    job = partial(summaries.track_account_freshness, warehouse)
    replay_rows(STAGED.read(spark, data_dir), "loaded_at", deliveries, job)
    return summaries.account_status(warehouse).read()


def stream_transfer_matching(
    spark: SparkSession, data_dir: str, deliveries: int = 2
) -> DataFrame:
    """Stream the ledger rows, and return all candidate matches between outgoing and incoming transfers."""
    warehouse = Warehouse.scratch(spark)
    ledger = LEDGER.read(spark, data_dir).select(*LEGS.names, "source_transaction_type")
    replay_rows(
        ledger, "row_id", deliveries, partial(transactions.match_transfers, warehouse)
    )
    return warehouse.table(transactions.TRANSFER_MATCHES).read()
