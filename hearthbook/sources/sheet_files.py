"""Read and write folders of spreadsheet CSV files: sheet downloads and edited ledger uploads.

Each file has its own header and may contain multiline fields, so it is parsed by a single task.
Spreadsheet limits bound the file size. See ``paths`` for how the household is encoded in the path.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    size,
    substring_index,
    xxhash64,
    zeroifnull,
)

from hearthbook.functions.csv_fields import (
    get_field_by_name,
    split_fields,
    split_records,
)
from hearthbook.schemas import SHEET
from hearthbook.scratch import materialize
from hearthbook.sources.files import list_files, read_files, write_files
from hearthbook.sources.paths import (
    build_household_path,
    extract_household_id,
    extract_path_int,
    extract_path_timestamp,
    format_path_timestamp,
)
from hearthbook.sources.spreadsheets import SHEET_HEADERS


def read_sheet_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read sheet downloads as one row per record, mapping the first eight fields by each file's header.

    The header is ``row_no`` 1, and an empty file still yields that row. Each row includes its file's
    ``path``, ``record_count`` (including the header) and ``missing_columns``. If the path has no
    ``sheet=<id>`` segment, the sheet ID is a hash of the household, file name and content, so a modified
    download is treated as a new sheet.
    """
    num_columns = len(SHEET_HEADERS)
    household_id = extract_household_id()
    file_hash = xxhash64(household_id, substring_index("path", "/", -1), "content")
    files = _read_and_split_files(spark, folder).withColumns(
        {
            "sheet_id": coalesce(extract_path_int("sheet"), file_hash),
            "household_id": household_id,
            "missing_columns": array_except(
                lit(list(SHEET_HEADERS.values())), F.slice("header", 1, num_columns)
            ),
        }
    )
    field_columns = {
        name: get_field_by_name(lit(header)) for name, header in SHEET_HEADERS.items()
    }
    records = _explode_records(files).withColumns(
        {"row_no": col("record_no") + 1, **field_columns}
    )
    return materialize(
        records.select(*SHEET.names, "path", "record_count", "missing_columns")
    )


def read_ledger_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read ledger uploads as one row per record, with its ``fields`` and its file's ``header``.

    The header is ``record_no`` 0, and an empty file still yields that row. Each row also includes its
    file's ``path``, ``household_id``, ``upload_id`` and ``uploaded_at``. The last two are parsed from
    the ``upload=`` and ``uploaded=`` path segments.
    """
    metadata_columns = {
        "upload_id": coalesce(extract_path_int("upload"), xxhash64("path")),
        "household_id": extract_household_id(),
        "uploaded_at": extract_path_timestamp("uploaded"),
    }
    records = _explode_records(
        _read_and_split_files(spark, folder).withColumns(metadata_columns)
    )
    return records.select(*metadata_columns, "path", "header", "record_no", "fields")


def write_sheet_downloads(sheet_files: DataFrame, folder: str) -> int:
    """Write each downloaded sheet's ``file_text`` to its own file and return the file count."""
    path = build_household_path("sheet=%d", "sheet_id")
    return write_files(
        sheet_files.select(path.alias("path"), col("file_text").alias("content")),
        folder,
    )


def write_ledger_uploads(uploads: DataFrame, folder: str) -> int:
    """Write each upload's ``file_text`` to its own file and return the file count."""
    path = build_household_path(
        "upload=%d_uploaded=%s", "upload_id", format_path_timestamp("uploaded_at")
    )
    return write_files(
        uploads.select(path.alias("path"), col("file_text").alias("content")), folder
    )


def _read_and_split_files(spark: SparkSession, folder: str) -> DataFrame:
    files = read_files(materialize(list_files(spark, folder)), folder).withColumn(
        "records", split_records("content")
    )
    return files.withColumns(
        {"header": split_fields(get("records", 0)), "record_count": size("records")}
    )


def _explode_records(files: DataFrame) -> DataFrame:
    records = files.select(
        "*", posexplode_outer("records").alias("record_no", "record")
    )
    record_no = zeroifnull("record_no").cast("bigint")
    return records.withColumns(
        {"record_no": record_no, "fields": split_fields("record")}
    )
