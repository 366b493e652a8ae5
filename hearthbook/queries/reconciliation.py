"""Queries that reconcile manually edited history with the ledger."""

from pyspark.sql import DataFrame, SparkSession

from hearthbook.operators import matching, names, overlap
from hearthbook.operators.history import bad_dates, date_conformance
from hearthbook.plans import history_flow
from hearthbook.queries.defaults import SEED
from hearthbook.queries.workspace import create_seeded_warehouse
from hearthbook.schemas import IDENTITY_KEY
from hearthbook.sources.inputs import HISTORY, LEDGER, STAGED
from hearthbook.sources.warehouse import Warehouse


def history_date_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each household's valid history dates and flag whether its history can be promoted."""
    return date_conformance(HISTORY.read(spark, data_dir))


def history_bad_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid date strings that block promotion of each household's history."""
    return bad_dates(HISTORY.read(spark, data_dir))


def history_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the typed history of households with no invalid dates."""
    return history_flow.promote_and_store_history(
        Warehouse.scratch(spark), HISTORY.read(spark, data_dir)
    )


def overlap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's ledger and history date ranges and their overlap window."""
    return overlap.overlap_windows(*_read_history_and_ledger(spark, data_dir))


def overlap_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot and return the history, ledger and resolved values of each field in the overlap window."""
    comparison_df = overlap.compare_overlap(_read_overlap(spark, data_dir))
    return Warehouse.scratch(spark).snapshot("overlap_side_by_side", comparison_df)


def overlap_spot_check(
    spark: SparkSession, data_dir: str, count: int = 10, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of comparison rows per household, for manual review of the merge rules."""
    return overlap.sample_comparison(_read_overlap(spark, data_dir), count, seed)


def overlap_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the rows in the overlap window, and snapshot the result and both input slices."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    overlap_slices = history_flow.snapshot_overlap(
        warehouse, HISTORY.read(spark, data_dir)
    )
    return history_flow.merge_overlap(warehouse, overlap_slices)


def overlap_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merge's matched pairs, unmatched rows and ambiguous keys per household."""
    return overlap.overlap_counts(_read_overlap(spark, data_dir))


def history_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows in the overlap window with no ledger match on date and amount, oldest first."""
    return overlap.unmatched_history(_read_overlap(spark, data_dir))


def bank_only_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched ledger rows in the overlap window, with the number of days to the last history date."""
    return overlap.bank_only_rows(_read_overlap(spark, data_dir)).select(
        "row_id", *IDENTITY_KEY, "days_before_history_end"
    )


def itemized_split_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each group of itemized history rows to the bank charge that equals its total."""
    return matching.match_itemized_splits(*_read_history_and_ledger(spark, data_dir))


def overlap_near_date_pairing(
    spark: SparkSession, data_dir: str, max_days: int = 3
) -> DataFrame:
    """Match ledger and history rows one-to-one on amount, with dates at most ``max_days`` apart."""
    return matching.pair_near_dates(
        *_read_history_and_ledger(spark, data_dir), max_days
    )


def account_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the account names in history and the ledger that refer to the same account, per household."""
    return names.account_alias_groups(*_read_history_and_ledger(spark, data_dir))


def ledger_stitch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine history, the merged overlap and bank rows into one continuous ledger, then save and return it."""
    combined_df = history_flow.stitch_ledger(
        create_seeded_warehouse(spark, data_dir), HISTORY.read(spark, data_dir)
    )
    household_column, *identity_columns = IDENTITY_KEY
    return combined_df.select(
        household_column,
        "origin",
        "ledger_row_id",
        *identity_columns,
        "category",
        "subcategory"
    )


def layered_load_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every pipeline layer from staging to the merged overlap, and return audit counts per household."""
    staged_df = STAGED.read(spark, data_dir)
    history_df = HISTORY.read(spark, data_dir)
    return history_flow.run_layered_flow(
        create_seeded_warehouse(spark, data_dir), staged_df, history_df, run_id="first"
    )


def _read_history_and_ledger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return HISTORY.read(spark, data_dir), LEDGER.read(spark, data_dir)


def _read_overlap(spark: SparkSession, data_dir: str) -> overlap.Overlap:
    return overlap.find_overlap(*_read_history_and_ledger(spark, data_dir))
