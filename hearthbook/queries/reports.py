"""Spending and cash flow reporting queries."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import habits, totals
from hearthbook.operators.refunds import match_refunds
from hearthbook.operators.transfers import pair_transfers
from hearthbook.plans import updates
from hearthbook.queries.workspace import create_seeded_warehouse
from hearthbook.sources.inputs import LEDGER, TAXONOMY


def subcategory_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross amount per subcategory across the whole ledger, largest first."""
    return totals.subcategory_totals(LEDGER.read(spark, data_dir))


def taxonomy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time gross amount for each taxonomy entry, including unused entries."""
    return totals.taxonomy_totals(
        TAXONOMY.read(spark, data_dir), LEDGER.read(spark, data_dir)
    )


def subcategory_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each household's all-time totals from the ledger, overwrite the stored values and return them."""
    return updates.refresh_stats(
        create_seeded_warehouse(spark, data_dir, with_stats=True),
        TAXONOMY.read(spark, data_dir),
    )


def monthly_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's monthly totals by subcategory, with category, month and all-time subtotals."""
    return totals.monthly_rollup(LEDGER.read(spark, data_dir))


def partner_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly and cumulative amounts each person owes their partner."""
    return totals.partner_balances(LEDGER.read(spark, data_dir))


def account_running_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's daily net flow, running total and rolling 30-day debit total."""
    return totals.account_running_net(LEDGER.read(spark, data_dir))


def transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg of a transfer between a household's accounts, with its matching leg if there is one."""
    return pair_transfers(LEDGER.read(spark, data_dir))


def refund_purchase_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund (an expense credit) to its original purchase."""
    return match_refunds(LEDGER.read(spark, data_dir))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect payments that recur at regular intervals, such as paychecks, rent and subscriptions."""
    return habits.recurring_payments(LEDGER.read(spark, data_dir))


def top_payees(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top ``count`` payees by spending for each household and year."""
    return habits.top_payees(LEDGER.read(spark, data_dir), count)


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits whose amounts are high outliers for their household and subcategory."""
    return habits.unusual_amounts(LEDGER.read(spark, data_dir))
