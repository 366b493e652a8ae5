"""Queries that load staged bank rows into the ledger and plan the next extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from hearthbook.operators import incremental, silver
from hearthbook.operators.quality import date_coverage
from hearthbook.plans import loads, tables
from hearthbook.queries.workspace import ROW_SUMMARY_COLUMNS, create_seeded_warehouse
from hearthbook.schemas import (
    BANK_LABEL_COLUMNS,
    HOUSEHOLD_KEY,
    IDENTITY_KEY,
    MATCH_KEY,
)
from hearthbook.sources.inputs import LEDGER, STAGED
from hearthbook.sources.warehouse import Warehouse


def staging_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the staged rows, write them to the silver table and return its contents."""
    warehouse = Warehouse.scratch(spark, in_catalog=True)
    loads.write_silver(warehouse, STAGED.read(spark, data_dir))
    return warehouse.table(tables.SILVER).read().drop("loaded_at")


def direction_from_bank_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify staged rows as debit or credit by source transaction type, and write negative credits to a report."""
    classified_df = silver.direction_from_bank_type(STAGED.read(spark, data_dir))
    Warehouse.scratch(spark).report(
        "negative_credits", classified_df.filter("sign_conflict = 'negative_credit'")
    )
    type_columns = ["source_transaction_type", "transaction_type", "sign_conflict"]
    return classified_df.select(
        "extract_id", "line_no", "household_id", "amount", *type_columns
    )


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load, returning the count and date range of new staged rows per household."""
    silver_df = silver.staging_to_silver(STAGED.read(spark, data_dir))
    return date_coverage(
        incremental.get_new_rows(silver_df, LEDGER.read(spark, data_dir)), HOUSEHOLD_KEY
    )


def ledger_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all staged rows with a new match key in one batch, and return them with their assigned IDs."""
    inserted_df = loads.load_ledger(
        create_seeded_warehouse(spark, data_dir),
        silver.staging_to_silver(STAGED.read(spark, data_dir)),
    )
    return inserted_df.select(
        "extract_id",
        "line_no",
        "row_id",
        *MATCH_KEY,
        "source_transaction_type",
        "transaction_type",
        "account_name",
        "source_category",
        "source_subcategory",
        "original_description",
        "itemized",
    )


def ledger_load_resume(
    spark: SparkSession, data_dir: str, commits: int = 3, pause_after: int = 1
) -> DataFrame:
    """Load extracts in arrival order over several commits, stopping and resuming once, and return the load log."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    staged_df = STAGED.read(spark, data_dir)
    completed_commits = loads.load_backlog(
        warehouse, staged_df, commits, stop_after=pause_after
    )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    loads.load_backlog(
        reopened_warehouse, staged_df, max(commits - completed_commits, 1)
    )
    return loads.load_log(reopened_warehouse)


def late_rows_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill transaction occurrences missing from the ledger, and return the number added per transaction."""
    return loads.backfill(
        create_seeded_warehouse(spark, data_dir), STAGED.read(spark, data_dir)
    ).drop(*BANK_LABEL_COLUMNS)


def ledger_upsert_repull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest extracted version of each transaction, and return the ledger with each row's change type."""
    ledger_df = loads.upsert_repull(
        create_seeded_warehouse(spark, data_dir), STAGED.read(spark, data_dir)
    )
    old_row_id = when(col("change_kind") != "inserted", col("row_id")).alias(
        "old_row_id"
    )
    return ledger_df.select(
        old_row_id,
        "change_kind",
        *IDENTITY_KEY,
        *BANK_LABEL_COLUMNS,
        "category",
        "subcategory",
    )


def load_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows a load would skip because their date and amount collide with a different transaction."""
    return incremental.key_collisions(
        STAGED.read(spark, data_dir), LEDGER.read(spark, data_dir)
    )


def next_extract_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's latest transaction date and the rows already loaded for that date."""
    return incremental.latest_day(LEDGER.read(spark, data_dir)).select(
        *ROW_SUMMARY_COLUMNS, "most_recent_date"
    )


def extract_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in date coverage that each household needs to re-extract."""
    return incremental.coverage_gaps(
        STAGED.read(spark, data_dir), LEDGER.read(spark, data_dir)
    )
