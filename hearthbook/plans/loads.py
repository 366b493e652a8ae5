"""Jobs that load rows into the ledger."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from hearthbook.functions.money import total
from hearthbook.operators import incremental
from hearthbook.operators.categories import Aliases, categorize, validate_taxonomy
from hearthbook.operators.joins import anti_join
from hearthbook.operators.numbering import assign_row_ids, repeat_rows, range_bucket_id
from hearthbook.operators.quality import validate_row_ids, sign_violations
from hearthbook.operators.silver import staging_to_silver
from hearthbook.plans import tables
from hearthbook.schemas import ARRIVAL_ORDER, HOUSEHOLD_KEY, MATCH_KEY, TEXT
from hearthbook.sources.warehouse import Table, Warehouse


def write_silver(warehouse: Warehouse, staged: DataFrame, label: str = "") -> DataFrame:
    """Clean staged rows, append them to the silver table, and return the written rows."""
    return warehouse.table(tables.SILVER).append(staging_to_silver(staged), label)


def load_ledger(
    warehouse: Warehouse,
    silver: DataFrame,
    keys: Sequence[str] = MATCH_KEY,
    label: str | None = None,
) -> DataFrame:
    """Insert batch rows whose key is not in the ledger, validate row IDs, and return the inserted rows."""
    inserted = _journal_and_load(
        warehouse, lambda ledger: incremental.flag_new_rows(silver, ledger, keys), label
    )
    validate_row_ids(warehouse.table(tables.LEDGER).read())
    return inserted


def load_arrivals(
    warehouse: Warehouse, silver: DataFrame, label: str | None = None
) -> DataFrame:
    """Load overlapping extracts as if processed sequentially by ``loaded_at``, and return the inserted rows."""

    def flag_new_rows(ledger: DataFrame) -> DataFrame:
        return incremental.flag_first_arrivals(silver, ledger, inserted_rows(warehouse))

    return _journal_and_load(warehouse, flag_new_rows, label)


def load_backlog(
    warehouse: Warehouse, staged: DataFrame, loads: int, stop_after: int | None = None
) -> int:
    """Load extracts missing from the load log, oldest first, in up to ``loads`` commits.

    ``stop_after`` caps the commits in this run; a later run resumes from there. Returns the number of commits.
    """
    recover_ledger(warehouse)
    pending = anti_join(
        staged,
        warehouse.table(tables.LOAD_LOG).read(),
        [*HOUSEHOLD_KEY, "extract_id", "loaded_at"],
    )
    bucket_id, num_batches = range_bucket_id(pending, "loaded_at", loads)
    num_commits = num_batches if stop_after is None else min(num_batches, stop_after)
    for batch_id in range(num_commits):
        load_arrivals(
            warehouse, staging_to_silver(pending.filter(bucket_id == batch_id))
        )
    return num_commits


def recover_ledger(warehouse: Warehouse) -> Table:
    """Replay pending journal entries into the ledger and then the load log, and return the ledger table.

    Every job that adds rows calls this first, so IDs allocated by an interrupted load are never reused.
    """
    journal, ledger, log = map(
        warehouse.table, (tables.LOAD_JOURNAL, tables.LEDGER, tables.LOAD_LOG)
    )
    for label in journal.labels_missing_from(log):
        journal_rows = journal.written(label)
        ledger.append(_filter_inserted(journal_rows), label)
        log.append(incremental.load_counts(journal_rows), label)
    return ledger


def inserted_rows(warehouse: Warehouse) -> DataFrame:
    """Return all inserted rows in the load journal, with their source extract and line."""
    return _filter_inserted(warehouse.table(tables.LOAD_JOURNAL).read())


def load_log(warehouse: Warehouse) -> DataFrame:
    """Sum the offered, inserted and skipped row counts and the inserted amount per extract and household."""
    sums = [
        F.sum(name).alias(name)
        for name in ("offered_rows", "inserted_rows", "skipped_rows")
    ]
    entries = warehouse.table(tables.LOAD_LOG).read()
    return entries.groupBy("extract_id", "household_id").agg(
        *sums, total("inserted_amount").alias("inserted_amount")
    )


def backfill(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Insert the occurrences of each transaction that are missing from the ledger, and return the backfill report.

    Rows with a null date or amount cannot be matched on later runs, so they are quarantined instead.
    """
    ledger = recover_ledger(warehouse)
    quarantine = warehouse.table(tables.SET_ASIDE)
    incomplete = staged.filter("transaction_date IS NULL OR amount IS NULL")
    quarantine.append(anti_join(incomplete, quarantine.read(), ARRIVAL_ORDER))
    missing = warehouse.report(
        "backfill",
        incremental.find_missing_occurrences(staging_to_silver(staged), ledger.read()),
    )
    ledger.append(
        _with_new_ids(
            ledger,
            repeat_rows(missing, "added_count").withColumn("itemized", lit(False)),
        )
    )
    return missing


def upsert_repull(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Upsert in a single commit: update the bank's labels on matched transactions and insert unmatched ones.

    Returns the ledger with an added ``change_kind`` column: 'inserted', 'updated' or 'kept'.
    """
    ledger = recover_ledger(warehouse)
    detected_changes = incremental.repull_changes(
        staging_to_silver(staged), ledger.read()
    )
    is_insert = col("change_kind") == "inserted"
    with_ids = detected_changes.filter(~is_insert).unionByName(
        _with_new_ids(ledger, detected_changes.filter(is_insert))
    )
    changes = warehouse.report("repull_changes", with_ids)
    ledger.add_columns(change_kind=TEXT)
    return ledger.update(lambda df: incremental.apply_changes(df, changes))


def categorize_and_append(
    warehouse: Warehouse,
    review_buffer: DataFrame,
    taxonomy: DataFrame,
    aliases: Aliases,
    label: str = "",
) -> DataFrame:
    """Categorize and append the entire review buffer without deduplication, and return the new ledger rows.

    Negative amounts not typed as debits are reported first, while the original sign is still available.
    """
    validate_taxonomy(taxonomy)
    warehouse.report("sign_violations", sign_violations(review_buffer), label)
    ledger = recover_ledger(warehouse)
    return ledger.append(
        lambda: _with_new_ids(ledger, categorize(review_buffer, taxonomy, aliases)),
        label,
    )


def _journal_and_load(
    warehouse: Warehouse, flag_fn: Callable[[DataFrame], DataFrame], label: str | None
) -> DataFrame:
    """Write a batch to the journal, apply it to the ledger, and return the inserted rows.

    Rows that ``flag_fn`` marks as new are journaled in full with IDs; the rest keep only household and arrival columns.
    """
    ledger = recover_ledger(warehouse)
    journal = warehouse.table(tables.LOAD_JOURNAL)

    def build_journal_rows() -> DataFrame:
        flagged = flag_fn(ledger.read())
        is_new = col("is_new")
        payload_columns = [
            name
            for name in flagged.columns
            if name not in ("is_new", *HOUSEHOLD_KEY, *ARRIVAL_ORDER)
        ]
        masked = flagged.withColumns(
            {name: when(is_new, col(name)) for name in payload_columns}
        )
        return _with_new_ids(ledger, masked).withColumn(
            "row_id", when(is_new, col("row_id"))
        )

    journal_rows = journal.append(
        build_journal_rows, label or journal.next_label("load")
    )
    recover_ledger(warehouse)
    return _filter_inserted(journal_rows)


def _with_new_ids(ledger: Table, df: DataFrame) -> DataFrame:
    return assign_row_ids(df, start_after=ledger.last_id())


def _filter_inserted(journal_rows: DataFrame) -> DataFrame:
    return journal_rows.filter("row_id IS NOT NULL")
