"""Jobs that export spreadsheet rows for review, load the review files into the ledger, and refresh its totals."""

import datetime

from pyspark.sql import DataFrame

from hearthbook.operators.categories import Aliases
from hearthbook.operators.frames import require_columns, union_by_name
from hearthbook.operators.joins import anti_join
from hearthbook.operators.numbering import with_position
from hearthbook.operators.quality import row_count
from hearthbook.operators.sheets import (
    Owners,
    download_status,
    downloaded_rows,
    normalize_sheet,
    rejected_sheets,
    review_log,
    to_review_buffer,
)
from hearthbook.plans import loads, tables, updates
from hearthbook.schemas import SHEET
from hearthbook.scratch import materialize
from hearthbook.sources.sheet_files import read_sheet_downloads
from hearthbook.sources.spreadsheets import read_review_csv, write_review_csv
from hearthbook.sources.warehouse import Warehouse

REVIEW_FILES = "review"


def export_for_review(
    warehouse: Warehouse, sheets: DataFrame, owners: Owners
) -> DataFrame:
    """Normalize sheets, report the rejected ones, and write the rest as CSV. Returns the normalized rows.

    Nothing is written if the input is empty.
    """
    if require_columns(sheets, SHEET.names).isEmpty():
        return normalize_sheet(sheets, owners)
    normalized = normalize_sheet(
        sheets, owners, warehouse.report("rejected_sheets", rejected_sheets(sheets))
    )
    _queue_for_loading(warehouse, normalized)
    return normalized


def ingest_downloads(warehouse: Warehouse, folder: str) -> DataFrame:
    """Read raw rows from a folder of sheet downloads, and report each file's status in ``sheet_downloads``."""
    records = read_sheet_downloads(warehouse.spark, folder)
    warehouse.report("sheet_downloads", download_status(records))
    return downloaded_rows(records)


def export_downloads(
    warehouse: Warehouse, folder: str, owners: Owners, path: str
) -> DataFrame:
    """Write each valid download as a review file under ``path`` for editing before load. Returns the review log.

    A header-only download produces a header-only file. Empty or invalid downloads are skipped without failing the job.
    """
    records = read_sheet_downloads(warehouse.spark, folder)
    sheets = downloaded_rows(records)
    rejected = warehouse.report("rejected_sheets", rejected_sheets(sheets))
    normalized = normalize_sheet(sheets, owners, rejected)
    log = materialize(review_log(download_status(records), rejected, normalized))
    sheets_to_write = log.filter("status = 'written'").select(
        "sheet_id", "household_id"
    )
    if not sheets_to_write.isEmpty():
        write_review_csv(
            union_by_name(normalized, sheets_to_write), path, rows_per_file=None
        )
    return warehouse.report("review_log", log)


def load_edited_files(
    warehouse: Warehouse, path: str, taxonomy: DataFrame, aliases: Aliases
) -> None:
    """Append manually edited review files to the ledger, skipping sheets that are already loaded."""
    edited = with_position(read_review_csv(warehouse.spark, path, line_ending=None))
    _queue_for_loading(warehouse, edited.withColumnRenamed("position", "row_no"))
    load_review_files(warehouse, taxonomy, aliases)


def load_review_files(
    warehouse: Warehouse, taxonomy: DataFrame, aliases: Aliases
) -> None:
    """Append each batch of review files to the ledger unless it is already logged as loaded."""
    files = warehouse.files(REVIEW_FILES)
    log = warehouse.table(tables.LOADED_SHEETS)
    for label in files.labels_missing_from(log):
        pending = _exclude_loaded_sheets(
            warehouse, read_review_csv(warehouse.spark, files.path_of(label))
        )
        loads.categorize_and_append(
            warehouse, to_review_buffer(pending), taxonomy, aliases, label
        )
        log.append(row_count(pending, per=["sheet_id"]), label)


def run_sheet_flow(
    warehouse: Warehouse,
    sheets: DataFrame,
    owners: Owners,
    taxonomy: DataFrame,
    aliases: Aliases,
    loan_account: str,
    as_of: datetime.date | None = None,
) -> DataFrame:
    """Run the sheet pipeline: normalize, categorize, append, correct loan credits and refresh the stored totals.

    Sheets loaded by an earlier or an interrupted run are not appended again. Returns the totals.
    """
    load_review_files(warehouse, taxonomy, aliases)
    export_for_review(warehouse, _exclude_loaded_sheets(warehouse, sheets), owners)
    load_review_files(warehouse, taxonomy, aliases)
    updates.correct_loan_credits(warehouse, loan_account, as_of)
    return updates.refresh_stats(warehouse, taxonomy)


def _queue_for_loading(warehouse: Warehouse, normalized: DataFrame) -> None:
    files = warehouse.files(REVIEW_FILES)
    files.add(
        lambda path: write_review_csv(normalized, path), files.next_label("sheets")
    )


def _exclude_loaded_sheets(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    return anti_join(df, warehouse.table(tables.LOADED_SHEETS).read(), ["sheet_id"])
