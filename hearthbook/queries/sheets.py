"""Queries for the spreadsheet pipeline and its CSV imports and exports."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthbook import schemas
from hearthbook.operators import categories
from hearthbook.operators.sampling import sample_rows
from hearthbook.operators.sheets import rejected_sheets, settle_pending
from hearthbook.plans import loads, sheet_flow, updates
from hearthbook.queries.defaults import LOAN_ACCOUNT, RUN_DATE, SEED
from hearthbook.queries.workspace import create_seeded_warehouse
from hearthbook.scratch import new_scratch_path
from hearthbook.sources.inputs import ALIASES, LEDGER, OWNERS, REVIEW, SHEETS, TAXONOMY
from hearthbook.sources.spreadsheets import read_ledger_csv, write_csv, write_ledger_csv
from hearthbook.sources.warehouse import Warehouse


def sheet_normalize_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all valid sheets to the review schema, export them as CSV, and return the rows."""
    sheets = SHEETS.read_checked(spark, data_dir)
    owners = OWNERS.read(spark, data_dir)
    return sheet_flow.export_for_review(Warehouse.scratch(spark), sheets, owners)


def sheet_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets rejected for invalid amounts, with the first invalid cell in each."""
    return rejected_sheets(SHEETS.read(spark, data_dir))


def pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pending sheet row to the posted row that settles it, to avoid double-counting the charge."""
    return settle_pending(SHEETS.read(spark, data_dir))


def review_spot_check(
    spark: SparkSession, data_dir: str, count: int = 10, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of each household's review buffer."""
    return sample_rows(
        REVIEW.read(spark, data_dir), count, seed, per=schemas.HOUSEHOLD_KEY
    )


def alias_impact_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the review rows and households that each alias would affect."""
    return categories.alias_impact(
        REVIEW.read(spark, data_dir), ALIASES.read(spark, data_dir)
    )


def category_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review row's current and proposed category without persisting any changes."""
    return categories.preview_categories(
        *[table.read(spark, data_dir) for table in (REVIEW, TAXONOMY, ALIASES)]
    )


def review_categorize_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the categorized review buffer to the ledger, and return the new rows."""
    review, taxonomy, aliases = (
        table.read(spark, data_dir) for table in (REVIEW, TAXONOMY, ALIASES)
    )
    appended = loads.categorize_and_append(
        create_seeded_warehouse(spark, data_dir), review, taxonomy, aliases
    )
    return appended.select("row_id", *review.columns)


def sheet_to_subcategory_stats(
    spark: SparkSession,
    data_dir: str,
    loan_account: str = LOAN_ACCOUNT,
    as_of: datetime.date = RUN_DATE,
) -> DataFrame:
    """Load all sheets into the ledger, correct loan credits, and return the refreshed subcategory totals."""
    warehouse = create_seeded_warehouse(spark, data_dir, with_stats=True)
    sheets = SHEETS.read_checked(spark, data_dir)
    owners, taxonomy, aliases = (
        table.read(spark, data_dir) for table in (OWNERS, TAXONOMY, ALIASES)
    )
    return sheet_flow.run_sheet_flow(
        warehouse, sheets, owners, taxonomy, aliases, loan_account, as_of
    )


def taxonomy_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the taxonomy as CSV, reload it with key validation, and return the taxonomy table."""
    path = new_scratch_path(spark, "taxonomy")
    write_csv(TAXONOMY.read(spark, data_dir), path)
    return updates.load_taxonomy(Warehouse.scratch(spark), path, line_ending="\n")


def ledger_sheet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as CSV, then read it back and return the raw cell values."""
    path = new_scratch_path(spark, "ledger-sheet")
    write_ledger_csv(LEDGER.read(spark, data_dir), path)
    return read_ledger_csv(spark, path)
