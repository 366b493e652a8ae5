"""Queries over spreadsheet files. The stored file contents are staged in a scratch directory and read from there."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators.edits import with_invalid_cell_counts
from hearthbook.plans import sheet_flow, updates
from hearthbook.queries.defaults import RUN_DATE
from hearthbook.queries.workspace import create_seeded_warehouse
from hearthbook.schemas import MATCH_KEY
from hearthbook.scratch import new_scratch_path
from hearthbook.sources.inputs import LEDGER_UPLOADS, OWNERS, SHEET_FILES
from hearthbook.sources.sheet_files import write_ledger_uploads, write_sheet_downloads
from hearthbook.sources.warehouse import Warehouse

IMPORTED_COLUMNS = (
    "transaction_owner",
    "description",
    "category",
    "subcategory",
    "itemized",
    "labels",
    "merchant",
    "shared",
    "tags",
    "amount_owed_to_partner",
)


def sheet_download_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows of sheet downloads that have all eight columns, and write each file's status to a report."""
    return sheet_flow.ingest_downloads(
        Warehouse.scratch(spark), _stage_sheet_downloads(spark, data_dir)
    )


def sheet_downloads_to_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid sheet download to a review file, and return the status log for all downloads."""
    warehouse = Warehouse.scratch(spark)
    owners = OWNERS.read(spark, data_dir)
    status_log = sheet_flow.export_downloads(
        warehouse,
        _stage_sheet_downloads(spark, data_dir),
        owners,
        warehouse.path("review"),
    )
    return status_log.drop("path", "missing_columns")


def ledger_sheet_import(
    spark: SparkSession, data_dir: str, as_of: datetime.date = RUN_DATE
) -> DataFrame:
    """Import all edited ledger exports, and return the updated ledger with each row's invalid cell count."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    upload_dir = new_scratch_path(spark, "uploads")
    write_ledger_uploads(LEDGER_UPLOADS.read(spark, data_dir), upload_dir)
    ledger = updates.import_edits(warehouse, upload_dir, as_of)
    ledger_with_counts = with_invalid_cell_counts(
        ledger, warehouse.read("reports.unreadable_cells")
    )
    return ledger_with_counts.select(
        "row_id", *MATCH_KEY, *IMPORTED_COLUMNS, "date_updated", "unreadable_cells"
    )


def _stage_sheet_downloads(spark: SparkSession, data_dir: str) -> str:
    staging_dir = new_scratch_path(spark, "sheets")
    write_sheet_downloads(SHEET_FILES.read(spark, data_dir), staging_dir)
    return staging_dir
