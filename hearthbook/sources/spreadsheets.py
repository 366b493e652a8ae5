"""Readers and writers for spreadsheet-compatible CSV files."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    floor,
    isnotnull,
    lit,
    struct,
    to_csv,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from hearthbook.operators.categories import validate_taxonomy
from hearthbook.schemas import BIGINT, HISTORY, NORMALIZED_SHEET, TAXONOMY, TEXT, layout
from hearthbook.sources.files import write_lines
from hearthbook.sources.paths import (
    build_household_path,
    extract_household_id,
    extract_path_int,
)
from hearthbook.storage import Location

# CSV headers for the eight raw sheet columns.
SHEET_HEADERS = {
    "date_text": "Date",
    "description": "Description",
    "institution": "Institution",
    "account": "Account",
    "category": "Category",
    "is_hidden": "Is Hidden",
    "is_pending": "Is Pending",
    "amount_text": "Amount",
}

# CSV headers for the fifteen review columns, in output order.
REVIEW_HEADERS = {
    "transaction_owner": "Owner",
    "date_text": "Date",
    "description": "Description",
    "original_description": "Original Description",
    "amount": "Amount",
    "transaction_type": "Type",
    "category": "Category",
    "subcategory": "Subcategory",
    "account_name": "Account Name",
    "itemized": "Itemized?",
    "labels": "Labels",
    "merchant": "Merchant",
    "shared": "Shared?",
    "tags": "Tags",
    "automatic_actions": "Automatic Actions",
}

ROWS_PER_REVIEW_FILE = 100_000

# Ledger exports use the same columns as manually edited history, so they can be re-imported as history.
LEDGER_SHEET = layout(
    row_id=BIGINT,
    household_id=BIGINT,
    **{
        name: TEXT
        for name in HISTORY.names
        if name not in ("household_id", "row_id", "serial_id")
    },
)

# Spark's defaults would escape quotes with a backslash, drop quoted NUL characters and trim whitespace.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, keep_empty_text: bool = False) -> None:
    """Write CSV files with a header to a new folder.

    Nulls are written as empty fields. So are empty strings, unless ``keep_empty_text`` is set.
    """
    writer = df.write.options(**_CSV_OPTIONS)
    writer.csv(
        path, header=True, lineSep="\n", emptyValue='""' if keep_empty_text else ""
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headers: Mapping[str, str] | None = None,
    keep_empty_text: bool = False,
    line_ending: str | None = "\n",
) -> DataFrame:
    """Read CSV files with the given schema, failing on malformed records.

    The header must match the schema's column names, after applying the optional ``headers`` mapping.
    If ``line_ending`` is None, it is detected per file and line breaks inside fields are normalized to LF.
    """
    csv_schema = StructType(
        [
            StructField((headers or {}).get(field.name, field.name), field.dataType)
            for field in schema
        ]
    )
    # Spark reads quoted empty strings as null unless nullValue is a sentinel that never occurs in the data.
    null_value = uuid.uuid4().hex if keep_empty_text else ""
    reader = spark.read.options(
        **_CSV_OPTIONS,
        header=True,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
    )
    df = reader.csv(
        path,
        schema=csv_schema,
        lineSep=line_ending,
        nullValue=null_value,
        recursiveFileLookup=True,
    )
    return df.toDF(*schema.names)


def read_taxonomy(
    spark: SparkSession, path: str, line_ending: str | None = None
) -> DataFrame:
    """Read the taxonomy from a ``subcategory,category`` CSV, raising ``ValueError`` on empty or duplicate keys."""
    return validate_taxonomy(read_csv(spark, path, TAXONOMY, line_ending=line_ending))


def write_review_csv(
    normalized_df: DataFrame,
    path: str,
    rows_per_file: int | None = ROWS_PER_REVIEW_FILE,
) -> None:
    """Write one CSV per sheet with the fifteen review columns in row order, overwriting any existing file.

    File names encode the household and sheet IDs. Large sheets are split into parts by row number unless
    ``rows_per_file`` is None. A row with a null ``row_no`` is a placeholder that ensures its sheet gets a header.
    """
    part_number = (
        floor(zeroifnull("row_no") / rows_per_file) if rows_per_file else lit(0)
    )
    options = {
        **{name: str(value) for name, value in _CSV_OPTIONS.items()},
        "emptyValue": '""',
    }
    line = concat(to_csv(struct(*REVIEW_HEADERS), options), lit("\n"))
    file_path = build_household_path("sheet=%d_part=%d", "sheet_id", part_number).alias(
        "path"
    )
    lines = normalized_df.select(
        file_path, "row_no", when(isnotnull("row_no"), line).alias("line")
    )
    write_lines(
        lines, path, ["row_no", "line"], ",".join(REVIEW_HEADERS.values()) + "\n"
    )
    folder = Location(normalized_df.sparkSession, path)
    if not folder.find("_SUCCESS"):
        folder.write_text("_SUCCESS", "")


def read_review_csv(
    spark: SparkSession, path: str, line_ending: str | None = "\n"
) -> DataFrame:
    """The rows of review files, with the ``household_id`` and ``sheet_id`` that each file's path names.

    A file that has lost those pieces belongs to household 0 and is known by its name, size and time.
    """
    schema = StructType([NORMALIZED_SHEET[name] for name in REVIEW_HEADERS])
    df = read_csv(
        spark,
        path,
        schema,
        REVIEW_HEADERS,
        keep_empty_text=True,
        line_ending=line_ending,
    )
    metadata = col("_metadata")
    fallback_id = xxhash64(
        metadata["file_name"], metadata["file_size"], metadata["file_modification_time"]
    )
    return df.select(
        "*", metadata["file_path"].alias("path"), fallback_id.alias("sheet_id")
    ).select(
        coalesce(extract_path_int("sheet"), "sheet_id").alias("sheet_id"),
        extract_household_id().alias("household_id"),
        *REVIEW_HEADERS,
    )


def write_ledger_csv(ledger: DataFrame, path: str) -> None:
    """Export the ledger as CSV for editing in a spreadsheet."""
    write_csv(
        ledger.selectExpr(
            *[f"CAST({name} AS STRING) AS {name}" for name in LEDGER_SHEET.names]
        ),
        path,
    )


def read_ledger_csv(
    spark: SparkSession, path: str, line_ending: str | None = "\n"
) -> DataFrame:
    """Read an exported ledger, with IDs as integers and all other columns as strings."""
    return read_csv(spark, path, LEDGER_SHEET, line_ending=line_ending)
