"""Queries that correct the ledger's labels and names, or identify candidates for correction."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import categories, names, rules
from hearthbook.plans import updates
from hearthbook.queries.defaults import LOAN_ACCOUNT, RUN_DATE
from hearthbook.queries.workspace import create_seeded_warehouse
from hearthbook.sources.inputs import ALIASES, HISTORY, LEDGER, RULES, TAXONOMY

_ROW = ["row_id", "household_id"]


def loan_credit_correction(
    spark: SparkSession,
    data_dir: str,
    loan_account: str = LOAN_ACCOUNT,
    as_of: datetime.date = RUN_DATE,
) -> DataFrame:
    """Reclassify credits on the loan account as unshared transfers, and return the updated ledger."""
    return updates.correct_loan_credits(
        create_seeded_warehouse(spark, data_dir), loan_account, as_of
    ).select(
        *_ROW,
        "account_name",
        "transaction_type",
        "amount",
        "category",
        "subcategory",
        "shared",
        "strictly_shared",
        "date_updated",
    )


def loan_payment_recategorize(
    spark: SparkSession, data_dir: str, loan_account: str = LOAN_ACCOUNT
) -> DataFrame:
    """The stored ledger after both sides of loan payments are labelled and all categories refreshed."""
    ledger = updates.label_loan_payments(
        create_seeded_warehouse(spark, data_dir),
        TAXONOMY.read(spark, data_dir),
        loan_account,
    )
    return ledger.select(*_ROW, "amount", "loan_side", "subcategory", "category")


def rule_categorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the ordered text rules, and return the updated ledger with each row's matched rule."""
    category_rules = RULES.read(spark, data_dir)
    taxonomy = TAXONOMY.read(spark, data_dir)
    ledger = updates.apply_category_rules(
        create_seeded_warehouse(spark, data_dir), category_rules, taxonomy
    )
    return ledger.select(*_ROW, "rule_no", "subcategory", "category")


def hidden_flag_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the hide label to the ``is_hidden`` flag, and return the updated ledger."""
    ledger = updates.migrate_hidden_flag(create_seeded_warehouse(spark, data_dir))
    return ledger.select(*_ROW, "is_hidden", "category", "subcategory")


def ledger_text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and return the stored ledger's merchants, labels and tags."""
    return updates.clean_typed_text(create_seeded_warehouse(spark, data_dir)).select(
        *_ROW, "merchant", "labels", "tags"
    )


def ledger_clean_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize accounts, owners, transaction types, labels and free text, and return the updated ledger."""
    lookup_tables = [
        table.read(spark, data_dir) for table in (RULES, TAXONOMY, ALIASES)
    ]
    return updates.clean_and_enrich(
        create_seeded_warehouse(spark, data_dir), *lookup_tables
    ).select(
        *_ROW,
        "account_name",
        "transaction_owner",
        "transaction_type",
        "amount",
        "category",
        "subcategory",
        "merchant",
    )


def account_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the account dimension, with one row per household and account."""
    return updates.rebuild_accounts(create_seeded_warehouse(spark, data_dir))


def merchant_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each household's merchant spellings by edit distance, with one canonical name per cluster."""
    return names.merchant_spelling_groups(LEDGER.read(spark, data_dir))


def subcategory_alias_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each historical subcategory to its current name by following aliases transitively."""
    return categories.resolve_subcategories(
        *[table.read(spark, data_dir) for table in (HISTORY, ALIASES, TAXONOMY)]
    )


def bank_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of user-assigned labels for each bank subcategory."""
    return rules.bank_label_agreement(LEDGER.read(spark, data_dir))


def keyword_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine candidate rules from keywords in bank descriptions that strongly predict one subcategory."""
    return rules.mine_keyword_rules(
        LEDGER.read(spark, data_dir), TAXONOMY.read(spark, data_dir)
    )
