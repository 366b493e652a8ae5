"""Read and write bank CSV exports: a title line, a header, one record per line, and a fixed-length footer.

Export metadata is parsed from ``key=value`` segments in directory or file names::

    household=417/export=12_downloaded=2026-01-08T15.52.49.csv

If absent, the household defaults to 0, the download time to the modification time, and the export ID to a hash.

Nearly all exports are a few kilobytes. Spark's ``binaryFile`` scan reads them whole, and they are parsed
without a shuffle. Files that the scan skips (those larger than ``whole_file_bytes``, empty files,
and names with a leading underscore) are read in parallel blocks, producing the same output.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    format_string,
    get,
    greatest,
    lit,
    make_valid_utf8,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    transform,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from hearthbook.functions.csv_fields import split_fields, strip_bom
from hearthbook.operators.frames import add_default_columns, union_by_name
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.numbering import row_number_by_key
from hearthbook.schemas import BIGINT, TEXT, layout
from hearthbook.scratch import materialize
from hearthbook.sources.files import (
    LISTING_SCHEMA,
    copy_files,
    list_files,
    read_files,
    relative_path,
    stream_listings,
    write_files,
)
from hearthbook.sources.paths import (
    build_household_path,
    extract_household_id,
    extract_path_int,
    extract_path_timestamp,
    format_path_timestamp,
)

# Matches the temporary names that Hadoop tools give to files and directories still being written.
_INCOMPLETE_PATH_PATTERN = r"(^|/)(_[^/=]*|[^/]*\._COPYING_)(/|\z)"
_FILE_NAME_TEMPLATE = "export=%d_downloaded=%s"
_DIGEST_SEEDS = (1, 2)


@dataclass(frozen=True)
class ExportReadOptions:
    """Number of title and footer lines to skip, and the size threshold and block size for large files."""

    skip_head: int = 1
    skip_foot: int = 40
    whole_file_bytes: int = 8 * 1024 * 1024
    block_bytes: int = 2 * 1024 * 1024


DEFAULT_READ_OPTIONS = ExportReadOptions()


def read_bank_csv(
    spark: SparkSession,
    export_dir: str,
    options: ExportReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Recursively read all exports under ``export_dir``, skipping title, footer and empty lines.

    Each row has its file's ``export_id``, ``household_id``, ``downloaded_at``, ``path``, ``digest``,
    ``header`` and ``record_count``, and its own ``record_no`` and ``fields``. Every file also has
    one metadata row with ``record_no`` 0 and null ``fields``.
    """
    scan = spark.read.format("binaryFile").load(export_dir, recursiveFileLookup=True)
    small_files = scan.filter(col("length") <= options.whole_file_bytes).select(
        relative_path(spark, export_dir, "path").alias("path"),
        col("length").alias("size"),
        unix_millis("modificationTime").alias("modified_millis"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )
    lines = _parse_whole_files(small_files.filter(~_is_hidden_path()), options)
    return append_unscanned_lines(
        lines, list_files(spark, export_dir), export_dir, options
    )


def stream_bank_csv(spark: SparkSession, export_dir: str) -> DataFrame:
    """Stream file listings for :func:`read_listed_bank_csv`. Each batch lists all exports received so far."""
    return stream_listings(spark, export_dir).filter(
        ~col("path").rlike(_INCOMPLETE_PATH_PATTERN)
    )


def read_listed_bank_csv(
    files: DataFrame, export_dir: str, options: ExportReadOptions = DEFAULT_READ_OPTIONS
) -> DataFrame:
    """Like :func:`read_bank_csv`, but read only the listed ``files``, without collecting their paths to the driver."""
    lines = _parse_whole_files(
        read_files(files.filter(_is_scannable(options)), export_dir), options
    )
    return append_unscanned_lines(lines, files, export_dir, options)


def with_export_metadata(files: DataFrame) -> DataFrame:
    """Add what a listing tells without opening a file: its ``export_id``, ``household_id`` and ``downloaded_at``."""
    return files.withColumns(
        {
            "export_id": coalesce(
                extract_path_int("export"), xxhash64("path", "modified_millis")
            ),
            "household_id": extract_household_id(),
            "downloaded_at": extract_path_timestamp("downloaded"),
        }
    )


def append_unscanned_lines(
    lines: DataFrame,
    files: DataFrame,
    export_dir: str,
    options: ExportReadOptions = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Append the lines of any listed ``files`` that the whole-file scan skips."""
    unscanned_files = materialize(files.filter(~_is_scannable(options)))
    return (
        lines
        if unscanned_files.isEmpty()
        else union_by_name(
            lines, _parse_files_in_blocks(unscanned_files, export_dir, options)
        )
    )


def write_downloads(downloads: DataFrame, export_dir: str) -> int:
    """Write each download as an export file under ``export_dir``, and return the number of files."""
    path = build_household_path(
        _FILE_NAME_TEMPLATE, "export_id", format_path_timestamp("downloaded_at")
    )
    return write_files(
        downloads.select(path.alias("path"), col("file_text").alias("content")),
        export_dir,
    )


def copy_to_archive(
    manifest: DataFrame, export_dir: str, archive_dir: str
) -> DataFrame:
    """Copy every export that has an ``archive_name``, and return the manifest with each copy's ``archive_path``.

    Each export gets a subdirectory derived from its metadata and content digest to avoid file name collisions.
    """
    metadata_columns = (
        "household_id",
        "export_id",
        format_path_timestamp("downloaded_at"),
    )
    subdir = format_string(
        f"household=%d/{_FILE_NAME_TEMPLATE}_%08x/", *metadata_columns, crc32("digest")
    )
    manifest_with_paths = manifest.withColumn(
        "archive_path", concat(subdir, "archive_name")
    )
    files_to_copy = manifest_with_paths.filter("archive_path IS NOT NULL").selectExpr(
        "path AS source", "archive_path AS path"
    )
    copy_files(files_to_copy, export_dir, archive_dir)
    return manifest_with_paths


def _is_hidden_path() -> Column:
    return col("path").rlike("(^|/)_")


def _is_scannable(options: ExportReadOptions) -> Column:
    return col("size").between(1, options.whole_file_bytes) & ~_is_hidden_path()


def _split_lines(text: Column) -> Column:
    """Split ``text`` on LF or CRLF. A trailing newline does not produce an extra empty line."""
    return regexp_extract_all(
        text, lit(r"(?!\z)((?:[^\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)"), 1
    )


def _line_hash(seed: int, line_no: Column, line: Column) -> Column:
    return xxhash64(lit(seed), line_no.cast("bigint"), line)


def _parse_whole_files(
    file_contents: DataFrame, options: ExportReadOptions
) -> DataFrame:
    def hash_lines(seed: int) -> Column:
        hashes = transform(
            "lines", lambda line, index: _line_hash(seed, index + 1, line)
        )
        return aggregate(
            hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
        )

    body_line_count = greatest(
        size("lines") - options.skip_head - options.skip_foot, lit(0)
    )
    files = (
        file_contents.withColumn("lines", _split_lines(strip_bom("content")))
        .withColumn("digest", concat_ws("/", "size", *map(hash_lines, _DIGEST_SEEDS)))
        .withColumn(
            "body",
            array_remove(F.slice("lines", options.skip_head + 1, body_line_count), ""),
        )
        .withColumns(
            {
                "header_line": get("body", 0),
                "record_count": greatest(size("body") - 1, lit(0)),
            }
        )
    )
    return _select_line_columns(
        _with_metadata_and_header(files).select(
            "*", posexplode_outer("body").alias("record_no", "line")
        )
    )


def _parse_files_in_blocks(
    files: DataFrame, export_dir: str, options: ExportReadOptions
) -> DataFrame:
    """Number all lines to drop the title and footer, then renumber the rest to find the header and count records."""
    non_empty_files = files.filter("size > 0")
    if non_empty_files.isEmpty():
        return _select_line_columns(_build_file_metadata_rows(files))
    text = when(col("block") == 0, strip_bom("content")).otherwise(col("content"))
    blocks = read_files(non_empty_files, export_dir, options.block_bytes)
    lines = materialize(
        blocks.select(
            "path", "block", posexplode(_split_lines(text)).alias("position", "line")
        )
    )
    lines = materialize(row_number_by_key(lines, ["path"], "block", "position"))
    is_body_line = col("place").between(
        options.skip_head + 1, col("group_rows") - options.skip_foot
    )
    body = lines.filter(is_body_line & (col("line") != "")).drop("place", "group_rows")
    body = materialize(row_number_by_key(body, ["path"], "block", "position"))

    hashes = [
        bit_xor(_line_hash(seed, col("place"), col("line"))) for seed in _DIGEST_SEEDS
    ]
    digests = lines.groupBy("path").agg(concat_ws("/", *hashes).alias("hashes"))
    headers = body.filter("place = 1").selectExpr(
        "path", "line AS header_line", "group_rows - 1 AS record_count"
    )
    file_metadata = materialize(
        _build_file_metadata_rows(
            files.join(digests, "path", "left").join(headers, "path", "left")
        )
    )
    records = body.filter("place > 1").selectExpr(
        "path", "line", "place - 1 AS record_no"
    )
    return _select_line_columns(
        union_by_name(
            file_metadata,
            lookup_join(records, file_metadata.drop("line", "record_no"), ["path"]),
        )
    )


def _build_file_metadata_rows(files: DataFrame) -> DataFrame:
    """Build one metadata row per listed file, filling missing values with the defaults for an empty file."""
    schema = layout(
        LISTING_SCHEMA,
        hashes=TEXT,
        header_line=TEXT,
        record_count=BIGINT,
        line=TEXT,
        record_no=BIGINT,
    )
    empty_file_defaults = {
        "hashes": "/".join("0" * len(_DIGEST_SEEDS)),
        "record_count": 0,
    }
    files_with_defaults = add_default_columns(files, schema).fillna(empty_file_defaults)
    return _with_metadata_and_header(
        files_with_defaults.withColumn("digest", concat_ws("/", "size", "hashes"))
    )


def _with_metadata_and_header(files: DataFrame) -> DataFrame:
    """Add the columns computed once per file: the export metadata and the parsed header."""
    return with_export_metadata(files).withColumn("header", split_fields("header_line"))


def _select_line_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "export_id",
        "household_id",
        "downloaded_at",
        "header",
        "path",
        "digest",
        col("record_count").cast("bigint"),
        zeroifnull("record_no").cast("bigint").alias("record_no"),
        when(col("record_no") > 0, split_fields("line")).alias("fields"),
    )
