"""Validate, parse and profile bank exports.

All functions take the lines that ``sources.bank_csv`` reads: one row per record, plus a sentinel row per
file with ``record_no`` 0, so that files without records are still represented.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from hearthbook.functions.csv_fields import get_field_by_name
from hearthbook.functions.dates import build_archive_name, try_parse_date
from hearthbook.functions.money import try_parse_currency
from hearthbook.operators.frames import rename_columns, select_columns
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.profiling import (
    MIN_ROWS_FOR_TAIL,
    PREVIEW_ROWS,
    SAMPLE_ROWS,
    modes,
)
from hearthbook.operators.sampling import top_per_group
from hearthbook.schemas import STAGED

# Maps each string column extracted from an export to its CSV header.
HEADERS = {
    "date_text": "Date",
    "description": "Description",
    "amount_text": "Amount",
    "account_name": "Account Name",
    "transaction_type": "Transaction Type",
    "category": "Category",
    "subcategory": "Subcategory",
}

# Exports are staged with the same column names as any other extract.
STAGED_NAMES = {
    "export_id": "extract_id",
    "record_no": "line_no",
    "downloaded_at": "loaded_at",
}

PREVIEW_COLUMNS = ["record_no", "transaction_date", "description", "amount_text"]

# Ids in file names may not be unique, so the key also includes the household and the content digest.
FILE_KEY = ["export_id", "household_id", "digest"]

_FILE_COLUMN = [*FILE_KEY, "column_name"]


def parse_fields(lines: DataFrame) -> DataFrame:
    """Extract the known fields by header name and parse the date and amount."""
    extracted = lines.withColumns(
        {name: get_field_by_name(lit(header)) for name, header in HEADERS.items()}
    )
    return extracted.withColumns(
        {
            "has_date_column": array_contains(
                "header", HEADERS["date_text"]
            ).eqNullSafe(True),
            "transaction_date": try_parse_date("date_text"),
            "amount": try_parse_currency("amount_text"),
        }
    )


def extract_manifest(lines: DataFrame) -> DataFrame:
    """Aggregate parsed lines to one row per file, with its ``status``, ``accepted`` flag and archive name.

    Status 'no_date_column' or 'bad_date' rejects the entire file. An accepted file is 'ok', or 'no_dates'
    if it has no dates to build an archive name from.
    """
    is_invalid_date = isnotnull("date_text") & isnull("transaction_date")
    metadata_cols = ["export_id", "household_id", "downloaded_at", "path", "digest"]
    file_stats = lines.groupBy(*metadata_cols, "record_count", "has_date_column").agg(
        F.min(when(is_invalid_date, col("record_no"))).alias("first_bad_record"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    status = (
        when(~col("has_date_column"), "no_date_column")
        .when(isnotnull("first_bad_record"), "bad_date")
        .when(isnull("first_date"), "no_dates")
        .otherwise("ok")
    )
    is_accepted = col("status").isin("ok", "no_dates")
    has_date_range = col("status") == "ok"
    return file_stats.withColumn("status", status).select(
        *metadata_cols,
        "status",
        is_accepted.alias("accepted"),
        "first_bad_record",
        when(is_accepted, col("record_count")).alias("record_count"),
        when(has_date_range, col("first_date")).alias("first_date"),
        when(has_date_range, col("last_date")).alias("last_date"),
        when(has_date_range, build_archive_name("first_date", "last_date")).alias(
            "archive_name"
        ),
    )


def rejected_exports(manifest: DataFrame) -> DataFrame:
    """Return the files that failed validation, with the rejection reason."""
    return manifest.filter("NOT accepted").selectExpr(
        *FILE_KEY, "path", "status AS reason", "first_bad_record"
    )


def exclude_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Drop the lines that belong to the given files."""
    return lookup_join(lines, files.select(*FILE_KEY), FILE_KEY, "left_anti")


def to_staging(lines: DataFrame) -> DataFrame:
    """Convert parsed lines to the staging schema, dropping sentinel rows."""
    return select_columns(
        rename_columns(lines.filter("record_no > 0"), STAGED_NAMES), STAGED.names
    )


def preview_records(lines: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return each file's first records as section 'head' and, if it is long enough, its last records as 'tail'."""
    record_no = col("record_no")
    record_count = col("record_count")
    head = when(record_no <= num_rows, "head")
    tail = when(
        (record_count >= MIN_ROWS_FOR_TAIL) & (record_no > record_count - num_rows),
        "tail",
    )
    return (
        lines.filter(record_no > 0)
        .select(
            *FILE_KEY, explode(array(head, tail)).alias("section"), *PREVIEW_COLUMNS
        )
        .filter("section IS NOT NULL")
    )


def sample_records(
    lines: DataFrame, seed: int, num_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return a random sample from each file with at least ``MIN_ROWS_FOR_TAIL`` records."""
    records = lines.filter(
        (col("record_no") > 0) & (col("record_count") >= MIN_ROWS_FOR_TAIL)
    )
    sample_hash = xxhash64(lit(seed), "export_id", "record_no")
    return top_per_group(records, FILE_KEY, [sample_hash], num_rows).select(
        *FILE_KEY, *PREVIEW_COLUMNS
    )


def export_modes(lines: DataFrame) -> DataFrame:
    """Return the most frequent values per file and column, including ties."""
    return modes(_unpivot_fields(lines), _FILE_COLUMN)


def export_columns(lines: DataFrame, column_modes: DataFrame) -> DataFrame:
    """Return the inferred type, non-null count and a summary of ``column_modes`` per file and column."""
    non_null_count = count("value")
    data_type = (
        when(col("column_name") == HEADERS["date_text"], "date")
        .when(
            (non_null_count > 0)
            & (count(try_parse_currency("value")) == non_null_count),
            "decimal(18,2)",
        )
        .otherwise("string")
    )
    column_stats = (
        _unpivot_fields(lines)
        .groupBy(*_FILE_COLUMN, "record_count")
        .agg(non_null_count.alias("non_null_count"), data_type.alias("data_type"))
    )
    mode_stats = column_modes.groupBy(*_FILE_COLUMN).agg(
        F.max("occurrences").alias("top_count"),
        count("*").alias("mode_count"),
        F.min("mode_value").alias("first_mode"),
    )
    return column_stats.join(mode_stats, _FILE_COLUMN, "left").fillna(
        0, ["top_count", "mode_count"]
    )


def _unpivot_fields(lines: DataFrame) -> DataFrame:
    exploded = lines.withColumn("column_name", explode(array_distinct("header")))
    return exploded.select(
        *_FILE_COLUMN,
        "record_count",
        get_field_by_name(col("column_name")).alias("value"),
    )
