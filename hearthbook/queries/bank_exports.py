"""Queries over downloaded bank exports. The downloads table is written out as files, which are then ingested."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators.exports import STAGED_NAMES, rejected_exports
from hearthbook.plans import bank_flow
from hearthbook.queries.defaults import SEED
from hearthbook.queries.workspace import create_seeded_warehouse
from hearthbook.scratch import new_scratch_path
from hearthbook.sources.bank_csv import write_downloads
from hearthbook.sources.inputs import DOWNLOADS
from hearthbook.sources.warehouse import Warehouse


def bank_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return the typed records of every export that has a date column and no invalid dates."""
    staged = bank_flow.ingest_bank_exports(
        Warehouse.scratch(spark), _export_folder(spark, data_dir)
    )
    return staged.withColumnsRenamed(
        {staged_name: name for name, staged_name in STAGED_NAMES.items()}
    ).select(
        "export_id",
        "record_no",
        "household_id",
        "transaction_date",
        "amount",
        "description",
        "account_name",
        "transaction_type",
        "category",
        "subcategory",
    )


def bank_export_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected exports that must be downloaded again, with the reason and the first invalid record."""
    return rejected_exports(
        bank_flow.check_exports(spark, _export_folder(spark, data_dir))
    ).drop("digest", "path")


def bank_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each valid export, named by its date range, and return the status of every export."""
    warehouse = Warehouse.scratch(spark)
    manifest = bank_flow.archive_exports(
        warehouse, _export_folder(spark, data_dir), warehouse.path("archive")
    )
    return manifest.select(
        "export_id",
        "household_id",
        "status",
        "record_count",
        "first_date",
        "last_date",
        "archive_name",
    )


def bank_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each accepted export, and return the non-null count and mode of each column."""
    profile = bank_flow.profile_exports(
        Warehouse.scratch(spark), _export_folder(spark, data_dir)
    )
    return profile["columns"].drop("household_id", "digest", "data_type")


def bank_export_preview(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Return the first and last ten records of each accepted export, and report a random sample of five."""
    preview = bank_flow.preview_exports(
        Warehouse.scratch(spark), _export_folder(spark, data_dir), seed
    )
    return preview.drop("household_id", "digest")


def bank_exports_to_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all exports through staging and silver into the ledger, and return a load summary per export."""
    return bank_flow.load_bank_exports(
        create_seeded_warehouse(spark, data_dir), _export_folder(spark, data_dir)
    )


def _export_folder(spark: SparkSession, data_dir: str) -> str:
    folder = new_scratch_path(spark, "downloads")
    write_downloads(DOWNLOADS.read(spark, data_dir), folder)
    return folder
