"""Reconcile manually edited history with the ledger."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from hearthbook.operators import overlap as overlaps
from hearthbook.operators.frames import union_by_name
from hearthbook.operators.history import bad_dates, promote_history
from hearthbook.operators.numbering import assign_row_ids
from hearthbook.plans import loads, tables
from hearthbook.schemas import HOUSEHOLD_KEY
from hearthbook.sources.warehouse import Warehouse


def promote_and_store_history(
    warehouse: Warehouse, raw_history: DataFrame, label: str = ""
) -> DataFrame:
    """Store the typed history of every household whose dates are all valid, and report the rest as rejected."""
    return warehouse.table(tables.HISTORY).replace(
        _validate_history(warehouse, raw_history, label), label
    )


def snapshot_overlap(
    warehouse: Warehouse,
    history: DataFrame,
    start: datetime.date | None = None,
    end: datetime.date | None = None,
) -> overlaps.Overlap:
    """Save each side's rows in the overlapping period as the snapshots ``overlap_history`` and ``overlap_ledger``."""
    overlap = overlaps.find_overlap(
        history, warehouse.table(tables.LEDGER).read(), start, end
    )
    return overlaps.Overlap(
        overlap.windows,
        warehouse.snapshot("overlap_history", overlap.history),
        warehouse.snapshot("overlap_ledger", overlap.ledger),
    )


def merge_overlap(
    warehouse: Warehouse, overlap: overlaps.Overlap, label: str = ""
) -> DataFrame:
    """Save the merged rows as the snapshot ``overlap_merged``, without modifying the ledger or history."""
    return warehouse.snapshot(
        "overlap_merged", overlaps.reconcile_overlap(overlap), label
    )


def stitch_ledger(warehouse: Warehouse, raw_history: DataFrame) -> DataFrame:
    """Write history and the ledger as one continuous ledger in a separate table, leaving the current one in use.

    Unchanged bank rows keep their ids. History rows and merged rows are assigned new ones.
    """
    ledger_table = loads.recover_ledger(warehouse)
    stitched = overlaps.stitch(
        _validate_history(warehouse, raw_history), ledger_table.read()
    )
    unchanged_rows = stitched.filter("origin = 'ledger'").withColumn(
        "row_id", col("ledger_row_id")
    )
    new_rows = assign_row_ids(
        stitched.filter("origin != 'ledger'"), start_after=ledger_table.last_id()
    )
    return warehouse.table(tables.STITCHED_LEDGER).replace(
        unchanged_rows.unionByName(new_rows)
    )


def run_layered_flow(
    warehouse: Warehouse, staged: DataFrame, raw_history: DataFrame, run_id: str
) -> DataFrame:
    """Load staged rows through silver into the ledger, then promote history and merge the overlap.

    Returns audit metrics per household. Rerunning with the same ``run_id`` skips completed stages.
    """
    silver = loads.write_silver(warehouse, staged, run_id)
    inserted = loads.load_ledger(warehouse, silver, label=run_id)
    history = promote_and_store_history(warehouse, raw_history, run_id)
    ledger = warehouse.table(tables.LEDGER).read()
    overlap = overlaps.find_overlap(history, ledger)
    merge_overlap(warehouse, overlap, run_id)

    count_sources = {
        "inserted_rows": inserted,
        "ledger_rows": ledger,
        "promoted_rows": history,
    }
    window_cols = ["window_start", "window_end"]
    match_count_cols = ["matched_pairs", "history_only", "ledger_only"]
    audit_rows = union_by_name(
        silver.select(*HOUSEHOLD_KEY),
        raw_history.select(*HOUSEHOLD_KEY),
        *[
            df.select(*HOUSEHOLD_KEY, lit(1).alias(name))
            for name, df in count_sources.items()
        ],
        overlap.windows.select(*HOUSEHOLD_KEY, *window_cols),
        overlaps.overlap_counts(overlap).select(*HOUSEHOLD_KEY, *match_count_cols),
    )
    return audit_rows.groupBy(*HOUSEHOLD_KEY).agg(
        *[count(name).alias(name) for name in count_sources],
        *[F.max(name).alias(name) for name in window_cols],
        *[zeroifnull(F.sum(name)).alias(name) for name in match_count_cols],
    )


def _validate_history(
    warehouse: Warehouse, raw_history: DataFrame, label: str = ""
) -> DataFrame:
    return promote_history(
        raw_history, warehouse.report("rejected_history", bad_dates(raw_history), label)
    )
