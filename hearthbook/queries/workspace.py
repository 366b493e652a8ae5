"""Shared query helpers: scratch warehouse setup and the standard ledger summary columns."""

from pyspark.sql import SparkSession

from hearthbook.plans import tables
from hearthbook.sources import inputs
from hearthbook.sources.warehouse import Warehouse

ROW_SUMMARY_COLUMNS = [
    "row_id",
    "household_id",
    "transaction_owner",
    "transaction_date",
    "amount",
    "transaction_type",
    "account_name",
    "category",
    "subcategory",
    "original_description",
    "description",
]


def create_seeded_warehouse(
    spark: SparkSession,
    data_dir: str,
    with_stats: bool = False,
    in_catalog: bool = False,
) -> Warehouse:
    """Create a scratch warehouse seeded with the input ledger and, optionally, the subcategory stats."""
    warehouse = Warehouse.scratch(spark, in_catalog)
    warehouse.table(tables.LEDGER, opening=inputs.LEDGER.path(data_dir))
    if with_stats:
        warehouse.table(tables.STATS, opening=inputs.STATS.path(data_dir))
    return warehouse
