"""Jobs that atomically rewrite a table. New data becomes visible only after the write completes."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from hearthbook.functions.columns import coalesce_pair
from hearthbook.functions.money import CREDIT, DEBIT, is_credit
from hearthbook.operators import (
    categories,
    corrections,
    edits,
    names,
    rules,
    silver,
    totals,
)
from hearthbook.plans import tables
from hearthbook.schemas import BIGINT, BOOLEAN, IDENTITY_KEY, TEXT
from hearthbook.scratch import materialize
from hearthbook.sources.sheet_files import read_ledger_uploads
from hearthbook.sources.spreadsheets import read_taxonomy
from hearthbook.sources.warehouse import Warehouse


def correct_loan_credits(
    warehouse: Warehouse, loan_account: str, as_of: datetime.date | None = None
) -> DataFrame:
    """Reclassify credits on a loan account as unshared transfers. Returns the updated ledger."""
    ledger = warehouse.table(tables.LEDGER)
    return ledger.update(
        lambda df: corrections.correct_loan_credits(df, loan_account, as_of)
    )


def label_loan_payments(
    warehouse: Warehouse, taxonomy: DataFrame, loan_account: str
) -> DataFrame:
    """Label both sides of loan payments and refresh categories. The ledger gains the column ``loan_side``."""
    ledger = warehouse.table(tables.LEDGER)
    ledger.add_columns(loan_side=TEXT)
    return ledger.update(
        lambda df: corrections.label_loan_payments(df, taxonomy, loan_account)
    )


def apply_category_rules(
    warehouse: Warehouse, category_rules: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Recategorize the ledger using ordered rules. Adds a ``rule_no`` column identifying the matched rule."""
    ledger = warehouse.table(tables.LEDGER)
    ledger.add_columns(rule_no=BIGINT)
    return ledger.update(
        lambda df: rules.apply_category_rules(df, category_rules, taxonomy)
    )


def migrate_hidden_flag(warehouse: Warehouse) -> DataFrame:
    """Migrate the hide label to a new ``is_hidden`` ledger column."""
    ledger = warehouse.table(tables.LEDGER)
    ledger.add_columns(is_hidden=BOOLEAN)
    return ledger.update(corrections.migrate_hidden_flag)


def clean_typed_text(warehouse: Warehouse) -> DataFrame:
    """Normalize the ledger's merchants, labels and tags."""
    return warehouse.table(tables.LEDGER).update(corrections.clean_typed_text)


def clean_and_enrich(
    warehouse: Warehouse,
    category_rules: DataFrame,
    taxonomy: DataFrame,
    aliases: categories.Aliases,
) -> DataFrame:
    """Normalize free text and accounts, derive debit/credit from the bank's types, and recategorize in one commit.

    Also rebuilds the account dimension, and reports ``direction_conflicts`` and ``unlabelled_rows``.
    """
    categories.validate_taxonomy(taxonomy)
    ledger = warehouse.table(tables.LEDGER)
    df = names.with_canonical_account(
        corrections.clean_typed_text(ledger.read()), rebuild_accounts(warehouse)
    )
    direction = silver.bank_direction().otherwise(col("transaction_type"))
    df = df.withColumns(
        {"old_type": col("transaction_type"), "transaction_type": direction}
    )
    df = rules.label_by_rules(df, category_rules)
    df = df.withColumn(
        "subcategory", coalesce_pair("subcategory", "source_subcategory")
    )
    df = materialize(
        categories.apply_taxonomy(
            categories.recode_values(df, "subcategory", aliases), taxonomy
        )
    )

    was_reversed = lower("old_type").isin(CREDIT, DEBIT) & (
        lower("old_type") != lower("transaction_type")
    )
    flags = {
        "is_negative_credit": is_credit() & (col("amount") < 0),
        "was_reversed": was_reversed,
    }
    flagged = df.select(
        "row_id",
        *IDENTITY_KEY,
        *[flag.eqNullSafe(True).alias(name) for name, flag in flags.items()]
    )
    warehouse.report("direction_conflicts", flagged.filter(" OR ".join(flags)))
    unmatched = df.join(taxonomy, "subcategory", "left_anti")
    warehouse.report(
        "unlabelled_rows", unmatched.select("row_id", *IDENTITY_KEY, "subcategory")
    )
    return ledger.replace(df)


def import_edits(
    warehouse: Warehouse, folder: str, as_of: datetime.date | None = None
) -> DataFrame:
    """Merge a folder of edited ledger exports into the ledger's user-editable columns.

    Rejected input is reported in ``unreadable_cells``, ``stray_records`` and ``uploads_without_ids``.
    """
    ledger = warehouse.table(tables.LEDGER)
    bound_edits = materialize(
        edits.bind_edits(read_ledger_uploads(warehouse.spark, folder), ledger.read())
    )
    warehouse.report("unreadable_cells", edits.unreadable_cells(bound_edits))
    warehouse.report("stray_records", edits.stray_records(bound_edits))
    warehouse.report("uploads_without_ids", edits.files_without_ids(bound_edits))
    return ledger.update(lambda df: edits.apply_edits(df, bound_edits, as_of))


def refresh_stats(warehouse: Warehouse, taxonomy: DataFrame) -> DataFrame:
    """Recompute the all-time totals from the ledger and overwrite the stats table."""
    ledger = warehouse.table(tables.LEDGER).read()
    return warehouse.table(tables.STATS).update(
        lambda stats: totals.refresh_stats(stats, taxonomy, ledger)
    )


def rebuild_accounts(warehouse: Warehouse) -> DataFrame:
    """Rebuild the account dimension from the ledger."""
    return warehouse.table(tables.ACCOUNTS).replace(
        names.account_dimension(warehouse.table(tables.LEDGER).read())
    )


def load_taxonomy(
    warehouse: Warehouse, csv_path: str, line_ending: str | None = None
) -> DataFrame:
    """Overwrite the taxonomy table from a CSV file. Nothing is written if a key is empty or duplicated."""
    taxonomy = read_taxonomy(warehouse.spark, csv_path, line_ending)
    return warehouse.table(tables.TAXONOMY).replace(taxonomy)
