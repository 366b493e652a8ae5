"""Archive, profile and stage a folder of bank exports, and load them into the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from hearthbook.operators import exports
from hearthbook.operators.joins import semi_join, lookup_join
from hearthbook.operators.profiling import describe_columns
from hearthbook.plans import loads, tables
from hearthbook.scratch import materialize
from hearthbook.sources.bank_csv import (
    DEFAULT_READ_OPTIONS,
    ExportReadOptions,
    copy_to_archive,
    read_bank_csv,
    with_export_metadata,
)
from hearthbook.sources.warehouse import Warehouse


def stage_exports(
    warehouse: Warehouse,
    lines: DataFrame,
    skip_copies: bool = False,
    listing: DataFrame | None = None,
) -> None:
    """Ingest the exports that are not yet in the warehouse, and stage the records of those that pass validation.

    The files are read once into a landing table of lines. From there they are validated, recorded in the
    manifest, and either staged or logged as rejected. With ``skip_copies``, a file is not staged if its
    household has already sent a byte-identical one.

    If the source file ``listing`` is given, lines are compared only with existing exports that have the same
    export id and household. There are usually none, which avoids shuffling the lines or broadcasting the manifest.
    """
    landing_table = warehouse.table(tables.EXPORT_LINES)
    stage_pending_batches(warehouse, skip_copies)
    existing_exports = warehouse.table(tables.EXPORTS).read()
    if listing is not None:
        existing_exports = materialize(
            semi_join(
                existing_exports.hint("merge"),
                with_export_metadata(listing),
                ["export_id", "household_id"],
            )
        )
    new_lines = exports.exclude_files(lines, existing_exports)
    landing_table.append(
        exports.parse_fields(new_lines), landing_table.next_label("intake")
    )
    stage_pending_batches(warehouse, skip_copies)


def ingest_bank_exports(
    warehouse: Warehouse,
    folder: str,
    read_options: ExportReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Stage the new exports in a folder and return the full staging table."""
    stage_exports(warehouse, read_bank_csv(warehouse.spark, folder, read_options))
    return warehouse.table(tables.STAGED).read()


def load_bank_exports(
    warehouse: Warehouse,
    folder: str,
    read_options: ExportReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Load bank exports through staging and silver into the ledger, and return load statistics per export."""
    ingest_bank_exports(warehouse, folder, read_options)
    staging_table = warehouse.table(tables.STAGED)
    log_table = warehouse.table(tables.LOAD_LOG)
    for label in staging_table.labels_missing_from(log_table):
        loads.load_arrivals(
            warehouse,
            loads.write_silver(warehouse, staging_table.written(label), label),
            label,
        )

    column_mapping = {
        "extract_id": "export_id",
        "loaded_at": "downloaded_at",
        "inserted_rows": "inserted_count",
    }
    load_stats = log_table.read().withColumnsRenamed(column_mapping)
    metric_cols = ["record_count", "inserted_count", "inserted_amount"]
    export_stats = (
        warehouse.table(tables.EXPORTS)
        .read()
        .join(load_stats, ["export_id", "household_id", "downloaded_at"], "left")
    )
    return export_stats.select(
        "export_id", "household_id", "accepted", *metric_cols
    ).fillna(0, metric_cols)


def archive_exports(
    warehouse: Warehouse,
    folder: str,
    archive_folder: str,
    read_options: ExportReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Copy each valid export to the archive under a date-based file name, and return the stored manifest.

    The source files are left in place.
    """
    manifest = materialize(check_exports(warehouse.spark, folder, read_options))
    return warehouse.report(
        "archive_manifest", copy_to_archive(manifest, folder, archive_folder)
    )


def check_exports(
    spark: SparkSession,
    folder: str,
    read_options: ExportReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Return a folder's manifest, with each export's status and date range. Nothing is written."""
    return exports.extract_manifest(_read_export_lines(spark, folder, read_options))


def preview_exports(
    warehouse: Warehouse,
    folder: str,
    seed: int = 0,
    read_options: ExportReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Report a random sample of each accepted export, and return each export's first and last records."""
    lines = _filter_accepted_lines(
        warehouse,
        _read_export_lines(warehouse.spark, folder, read_options).drop(
            "header", "fields"
        ),
    )
    warehouse.report("export_samples", exports.sample_records(lines, seed))
    return exports.preview_records(lines)


def profile_exports(
    warehouse: Warehouse,
    folder: str,
    read_options: ExportReadOptions = DEFAULT_READ_OPTIONS,
) -> dict[str, DataFrame]:
    """Store and return the profile of each accepted export: its 'columns', 'modes' and 'statistics'."""
    lines = _filter_accepted_lines(
        warehouse, _read_export_lines(warehouse.spark, folder, read_options)
    )
    modes = warehouse.report("export_modes", exports.export_modes(lines))
    statistics = describe_columns(
        lines, ["amount", "transaction_date"], per=exports.FILE_KEY
    )
    return {
        "columns": warehouse.report(
            "export_columns", exports.export_columns(lines, modes)
        ),
        "modes": modes,
        "statistics": warehouse.report("export_statistics", statistics),
    }


def _read_export_lines(
    spark: SparkSession, folder: str, read_options: ExportReadOptions
) -> DataFrame:
    return exports.parse_fields(read_bank_csv(spark, folder, read_options))


def _filter_accepted_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Read the files once, report the rejected exports, and return the lines of the accepted ones."""
    lines = materialize(lines)
    rejected = warehouse.report(
        "rejected_exports", exports.rejected_exports(exports.extract_manifest(lines))
    )
    return exports.exclude_files(lines, rejected)


def stage_pending_batches(warehouse: Warehouse, skip_copies: bool) -> None:
    landing_table, manifest_table, staging_table = map(
        warehouse.table, (tables.EXPORT_LINES, tables.EXPORTS, tables.STAGED)
    )
    for label in landing_table.labels_missing_from(staging_table):
        lines = landing_table.written(label)
        manifest = exports.extract_manifest(lines)
        manifest = manifest_table.append(
            (
                _flag_duplicate_files(manifest, manifest_table.read())
                if skip_copies
                else manifest
            ),
            label,
        )
        warehouse.table(tables.REJECTED_EXPORTS).append(
            exports.rejected_exports(manifest), label
        )
        excluded_exports = manifest.filter("NOT accepted OR is_copy")
        staging_table.append(
            exports.to_staging(exports.exclude_files(lines, excluded_exports)), label
        )


def _flag_duplicate_files(
    manifest: DataFrame, existing_exports: DataFrame
) -> DataFrame:
    """Set ``is_copy`` on files with the same household and digest as an existing or lower-numbered export.

    Every input has one row per file. Sort-merge joins are used because a broadcast would collect
    all of those rows on the driver.
    """
    dedup_key = ["household_id", "digest"]
    manifest = materialize(manifest)
    occurrences = manifest.selectExpr(*dedup_key, "export_id", "false AS known").union(
        semi_join(existing_exports.hint("merge"), manifest, dedup_key).selectExpr(
            *dedup_key, "export_id", "true"
        )
    )
    originals = occurrences.groupBy(*dedup_key).agg(
        when(~bool_or("known"), F.min("export_id")).alias("original")
    )
    joined = lookup_join(manifest, originals.hint("merge"), dedup_key)
    return joined.withColumn("is_copy", ~col("export_id").eqNullSafe(col("original")))
