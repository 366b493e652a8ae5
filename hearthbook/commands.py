"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import (
    habits,
    incremental,
    profiling,
    quality,
    refunds,
    totals,
    transfers,
)
from hearthbook.operators.silver import staging_to_silver
from hearthbook.plans import bank_flow, history_flow, loads, sheet_flow, tables, updates
from hearthbook.queries.catalog import all_queries
from hearthbook.sources.bank_csv import ExportReadOptions
from hearthbook.sources.spreadsheets import read_ledger_csv, write_ledger_csv
from hearthbook.sources.warehouse import Warehouse
from hearthbook.streaming import exports

LOAD_POLICIES = {
    "new": lambda warehouse, staged: loads.load_ledger(
        warehouse, staging_to_silver(staged)
    ),
    "backfill": loads.backfill,
    "upsert": loads.upsert_repull,
}

LEDGER_REPORTS = {
    "totals": totals.subcategory_totals,
    "months": totals.monthly_rollup,
    "partners": totals.partner_balances,
    "accounts": totals.account_running_net,
    "transfers": transfers.pair_transfers,
    "refunds": refunds.match_refunds,
    "recurring": habits.recurring_payments,
    "unusual": habits.unusual_amounts,
    "duplicates": quality.duplicate_rows,
    "latest-day": incremental.latest_day,
}


def query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query over a directory of input tables."""
    return all_queries()[options.name](spark, options.data)


def init(spark: SparkSession, options: Namespace) -> DataFrame:
    """Initialize a warehouse from a taxonomy file and, optionally, an existing ledger and its totals."""
    warehouse = _get_warehouse(spark, options)
    warehouse.table(tables.LEDGER, opening=options.ledger)
    warehouse.table(tables.STATS, opening=options.stats)
    return updates.load_taxonomy(warehouse, options.taxonomy)


def profile_exports(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile the bank exports in a directory without loading them."""
    return bank_flow.profile_exports(
        _get_warehouse(spark, options), options.folder, _get_framing(options)
    )["columns"]


def archive_exports(spark: SparkSession, options: Namespace) -> DataFrame:
    """Copy valid bank exports to an archive, naming each file by its date range."""
    return bank_flow.archive_exports(
        _get_warehouse(spark, options),
        options.folder,
        options.archive,
        _get_framing(options),
    )


def load_exports(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load new bank exports from a directory into the ledger."""
    return bank_flow.load_bank_exports(
        _get_warehouse(spark, options), options.folder, _get_framing(options)
    )


def watch_exports(spark: SparkSession, options: Namespace) -> DataFrame:
    """Stage bank exports as they arrive in a directory."""
    warehouse = _get_warehouse(spark, options)
    exports.watch_exports(
        warehouse, options.folder, _get_framing(options), interval=options.interval
    ).awaitTermination()
    return exports.intake_summary(warehouse).read()


def load_staged(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load a table of staged bank rows into the ledger."""
    return LOAD_POLICIES[options.policy](
        _get_warehouse(spark, options), spark.read.parquet(options.staged)
    )


def load_sheets(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load new sheet downloads from a directory into the ledger without review, and refresh the stored totals."""
    warehouse = _get_warehouse(spark, options)
    owners = _read_optional_table(spark, options.owners)
    aliases = _read_optional_table(spark, options.aliases)
    sheets = sheet_flow.ingest_downloads(warehouse, options.folder)
    taxonomy = _read_taxonomy(warehouse)
    return sheet_flow.run_sheet_flow(
        warehouse,
        sheets,
        owners,
        taxonomy,
        aliases,
        options.loan_account,
        options.as_of,
    )


def review_sheets(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert sheet downloads into review files that can be edited before loading."""
    owners = _read_optional_table(spark, options.owners)
    return sheet_flow.export_downloads(
        _get_warehouse(spark, options), options.folder, owners, options.to
    )


def load_review(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load edited review files into the ledger, and refresh the stored totals."""
    warehouse = _get_warehouse(spark, options)
    taxonomy = _read_taxonomy(warehouse)
    sheet_flow.load_edited_files(
        warehouse,
        options.folder,
        taxonomy,
        _read_optional_table(spark, options.aliases),
    )
    return updates.refresh_stats(warehouse, taxonomy)


def reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load staged rows, promote history and merge the overlapping period."""
    staged = spark.read.parquet(options.staged)
    history = spark.read.parquet(options.history)
    return history_flow.run_layered_flow(
        _get_warehouse(spark, options), staged, history, options.run_id
    )


def correct_loans(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reclassify credits on a loan account as unshared transfers."""
    return updates.correct_loan_credits(
        _get_warehouse(spark, options), options.loan_account, options.as_of
    )


def apply_rules(spark: SparkSession, options: Namespace) -> DataFrame:
    """Recategorize ledger rows using ordered text-matching rules."""
    warehouse = _get_warehouse(spark, options)
    return updates.apply_category_rules(
        warehouse, spark.read.parquet(options.rules), _read_taxonomy(warehouse)
    )


def refresh_stats(spark: SparkSession, options: Namespace) -> DataFrame:
    """Recompute the all-time totals from the ledger and overwrite the stored values."""
    warehouse = _get_warehouse(spark, options)
    return updates.refresh_stats(warehouse, _read_taxonomy(warehouse))


def export_ledger(spark: SparkSession, options: Namespace) -> DataFrame:
    """Export the ledger as CSV for use in a spreadsheet."""
    write_ledger_csv(
        _get_warehouse(spark, options).read(tables.LEDGER.name), options.to
    )
    return read_ledger_csv(spark, options.to)


def import_ledger(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import edited ledger exports back into the ledger."""
    return updates.import_edits(
        _get_warehouse(spark, options), options.folder, options.as_of
    )


def clean_ledger(spark: SparkSession, options: Namespace) -> DataFrame:
    """Normalize the ledger's accounts, owners, transaction types, labels and free-text fields."""
    warehouse = _get_warehouse(spark, options)
    aliases = _read_optional_table(spark, options.aliases)
    return updates.clean_and_enrich(
        warehouse, spark.read.parquet(options.rules), _read_taxonomy(warehouse), aliases
    )


def old_versions(spark: SparkSession, options: Namespace) -> DataFrame:
    """List a table's directories whose data files belong only to superseded versions and can be deleted."""
    paths = (
        _get_warehouse(spark, options)
        .existing(options.table)
        .superseded_paths(options.keep)
    )
    return spark.createDataFrame([(path,) for path in paths], "folder string")


def report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Generate a report from the ledger."""
    return LEDGER_REPORTS[options.name](
        _get_warehouse(spark, options).read(tables.LEDGER.name)
    )


def profile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Profile a stored table, save each section as a report named after the table, and show the column profile."""
    warehouse = _get_warehouse(spark, options)
    prefix = options.table.replace(".", "_")
    sections = profiling.profile_table(warehouse.read(options.table), options.order_by)
    return {
        name: warehouse.report(f"{prefix}_{name}", df) for name, df in sections.items()
    }["columns"]


def show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a stored table, report or snapshot."""
    return _get_warehouse(spark, options).read(options.table).filter(options.where)


def _get_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.catalog_prefix)


def _read_taxonomy(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(tables.TAXONOMY.name)


def _get_framing(options: Namespace) -> ExportReadOptions:
    return ExportReadOptions(options.title_lines, options.footer_lines)


def _read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | dict:
    return spark.read.parquet(path) if path else {}
