"""Streaming ingestion of bank exports from a watched folder."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from hearthbook.operators.frames import union_by_name
from hearthbook.operators.numbering import assign_row_ids
from hearthbook.plans import tables
from hearthbook.plans.bank_flow import stage_pending_batches, stage_exports
from hearthbook.schemas import BIGINT, DATE, HOUSEHOLD_KEY, TEXT, layout
from hearthbook.scratch import materialize
from hearthbook.sources.bank_csv import (
    DEFAULT_READ_OPTIONS,
    ExportReadOptions,
    read_listed_bank_csv,
    stream_bank_csv,
)
from hearthbook.sources.warehouse import TableSpec, Warehouse
from hearthbook.streaming.keyed_table import KeyedTable
from hearthbook.streaming.runner import run_stream

_COUNT_COLUMNS = ["files_seen", "distinct_files", "rejected_files", "record_count"]

INTAKE_SUMMARY = TableSpec(
    "reports.intake_summary",
    layout(
        household_id=BIGINT, **dict.fromkeys(_COUNT_COLUMNS, BIGINT), last_date=DATE
    ),
)

INGESTED_FILES = TableSpec("checkpoints.taken_exports", layout(path=TEXT))


def intake_summary(warehouse: Warehouse) -> KeyedTable:
    """Return the per-household ingestion summary: file counts, plus record statistics for distinct files."""
    return KeyedTable(warehouse, INTAKE_SUMMARY, HOUSEHOLD_KEY)


def watch_exports(
    warehouse: Warehouse,
    folder: str,
    framing: ExportReadOptions = DEFAULT_READ_OPTIONS,
    files_per_batch: int = 200_000,
    interval: str | None = None,
) -> StreamingQuery:
    """Stage each distinct export once, record rejected files, and update the ingestion summary.

    New files are processed oldest first, ``files_per_batch`` at a time. A file is checkpointed only after all other
    writes commit. If the job stops before then, the file is reread and the manifest prevents duplicate staging.
    """
    ingested_files = warehouse.table(INGESTED_FILES)

    def process_batch(listing: DataFrame, _label: str) -> None:
        stage_pending_batches(warehouse, skip_copies=True)
        _summarize_intakes(warehouse)
        # Force a sort-merge join: paths compress so well that the on-disk size understates the broadcast size.
        new_files = listing.join(
            ingested_files.read().hint("merge"), "path", "left_anti"
        )
        if not new_files.count():
            return
        pending_files = assign_row_ids(
            materialize(new_files), order_by=["modified_millis", "path"]
        )
        for offset in range(0, pending_files.count(), files_per_batch):
            files = pending_files.filter(
                col("row_id").between(offset + 1, offset + files_per_batch)
            ).drop("row_id")
            stage_exports(
                warehouse,
                read_listed_bank_csv(files, folder, framing),
                skip_copies=True,
                listing=files,
            )
            _summarize_intakes(warehouse)
            ingested_files.append(files.select("path"))

    return run_stream(
        warehouse,
        "export_listings",
        stream_bank_csv(warehouse.spark, folder),
        process_batch,
        interval,
    )


def _summarize_intakes(warehouse: Warehouse) -> None:
    manifests = warehouse.table(tables.EXPORTS)
    summary = intake_summary(warehouse)
    is_distinct = ~col("is_copy").eqNullSafe(True)
    for label in manifests.labels_missing_from(summary.table):
        file_stats = manifests.written(label).select(
            *HOUSEHOLD_KEY,
            lit(1).alias("files_seen"),
            when(is_distinct, 1).alias("distinct_files"),
            when(is_distinct & ~col("accepted"), 1).alias("rejected_files"),
            when(is_distinct, col("record_count")).alias("record_count"),
            "last_date",
        )
        sum_exprs = [zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS]
        # Avoid a broadcast join here too, since a batch has nearly as many households as files.
        by_household = union_by_name(
            file_stats, summary.touched_by(file_stats.hint("merge"))
        ).groupBy(*HOUSEHOLD_KEY)
        summary.upsert(
            by_household.agg(*sum_exprs, F.max("last_date").alias("last_date")), label
        )
