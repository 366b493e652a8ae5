"""File I/O that Spark's built-in sources do not support: listing empty files and writing to exact file names.

Listing, reading and writing all run on executors. Each file is written to a temporary path and renamed
on completion, so a failed or retried task never leaves a partial file at the target path.
"""

import math
import re
import uuid
from collections import deque
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    make_valid_utf8,
    regexp_replace,
    sequence,
    substr,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from hearthbook.functions.columns import ColumnOrName
from hearthbook.schemas import BIGINT, TEXT, layout
from hearthbook.storage import Location

# Paths are relative to the listed folder. During listing, a null size marks a directory.
LISTING_SCHEMA = layout(path=TEXT, size=BIGINT, modified_millis=BIGINT)

PARALLEL_LISTING_THRESHOLD = 64
FILES_PER_TASK = 1_000
# Small-file writes are I/O-bound, so each task runs several concurrently.
MAX_CONCURRENT_WRITES = 4

_COPY_CHUNK_BYTES = 8 * 1024 * 1024
_LOOK_AHEAD_BYTES = 4096
_URI_PREFIX_PATTERN = r"^[^/]+:(//[^/]*)?"


def list_files(
    spark: SparkSession,
    folder: str,
    parallel_threshold: int = PARALLEL_LISTING_THRESHOLD,
) -> DataFrame:
    """Recursively list files as ``LISTING_SCHEMA`` rows, including empty files and skipping dot-prefixed names.

    A single task walks the tree until more than ``parallel_threshold`` directories are pending.
    Those are then listed in parallel.
    """
    return _build_listing(spark.range(1, numPartitions=1), folder, parallel_threshold)


def stream_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stream in which each micro-batch is a fresh :func:`list_files` result.

    Spark's file stream source collects every file status on the driver several times per batch.
    This keeps the listing on the executors instead.
    """
    trigger_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return _build_listing(trigger_df, folder, PARALLEL_LISTING_THRESHOLD)


def _build_listing(start: DataFrame, folder: str, parallel_threshold: int) -> DataFrame:
    """List the folder, using the single-partition DataFrame ``start`` to launch the initial task."""
    store, base_path = _resolve_filesystem(start.sparkSession, folder)
    schema = to_arrow_schema(LISTING_SCHEMA)

    def to_listing_row(entry: fs.FileInfo) -> dict:
        return dict(
            zip(
                schema.names,
                (
                    entry.path[len(base_path) + 1 :],
                    entry.size,
                    (entry.mtime_ns or 0) // 10**6,
                ),
            )
        )

    def walk(directories: list[dict], max_pending: float):
        pending_dirs, files = deque(directories), []
        while 0 < len(pending_dirs) <= max_pending:
            for entry in store.get_file_info(
                fs.FileSelector(f"{base_path}/{pending_dirs.popleft()['path']}")
            ):
                if not entry.base_name.startswith("."):
                    (files if entry.is_file else pending_dirs).append(
                        to_listing_row(entry)
                    )
            yield pa.RecordBatch.from_pylist(files, schema)
            files = []
        yield pa.RecordBatch.from_pylist(list(pending_dirs), schema)

    def list_pending_dirs(batches):
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            yield from walk(batch.filter(batch["size"].is_null()).to_pylist(), math.inf)

    partial_listing = start.mapInArrow(
        lambda _: walk([{"path": ""}], parallel_threshold), LISTING_SCHEMA
    )
    listing = _repartition_for_io(partial_listing, "path").mapInArrow(
        list_pending_dirs, LISTING_SCHEMA
    )
    return listing.where(substring_index("path", "/", -1) != "_SUCCESS")


def read_files(
    files: DataFrame, folder: str, block_bytes: int | None = None
) -> DataFrame:
    """Read the listed files into a ``content`` column, replacing invalid UTF-8 sequences.

    If ``block_bytes`` is set, files are split into blocks of that size so they can be read in parallel.
    Each ``block`` yields one row with the lines that start in it. An empty file still yields one row.
    """
    store, base_path = _resolve_filesystem(files.sparkSession, folder)

    def find_line_start(file, offset: int, size: int) -> int:
        while 0 < offset < size and (
            buffer := file.read_at(_LOOK_AHEAD_BYTES, offset - 1)
        ):
            if b"\n" in buffer:
                return offset + buffer.index(b"\n")
            offset += len(buffer)
        return min(offset, size)

    def read_block(path: str, size: int, block: int) -> bytes:
        with store.open_input_file(f"{base_path}/{path}") as file:
            start, end = (
                find_line_start(file, offset, size)
                for offset in (block, block + (block_bytes or size))
            )
            return file.read_at(end - start, start)

    def read_batches(batches):
        for batch in batches:
            start_row, contents, buffered_bytes = 0, [], 0
            for end_row, row in enumerate(
                batch.select(["path", "size", "block"]).to_pylist(), 1
            ):
                contents.append(read_block(**row))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _COPY_CHUNK_BYTES or end_row == len(batch):
                    yield batch[start_row:end_row].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    start_row = end_row
                    contents = []
                    buffered_bytes = 0

    blocks = files.select(*LISTING_SCHEMA.names, lit(0).cast("bigint").alias("block"))
    if block_bytes:
        block_offsets = sequence(
            "block", greatest(col("size") - 1, "block"), lit(block_bytes)
        )
        blocks = blocks.withColumn("block", explode(block_offsets))
    schema = layout(blocks.schema, content=BinaryType())
    content_df = _repartition_for_io(blocks, "path", "block").mapInArrow(
        read_batches, schema
    )
    return content_df.withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )


def write_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``content`` to its ``path`` under the folder and return the file count."""
    binary_df = files.select("path", col("content").cast("binary"))
    return _write_in_tasks(binary_df, folder, pa.BufferReader)


def write_lines(
    lines: DataFrame, folder: str, order_by: Sequence[str], header: str
) -> int:
    """Write one file per ``path`` and return the file count.

    Each file contains the header followed by its non-null ``line`` values, sorted by ``order_by``.
    Spark's sort spills to disk and large files are streamed out, so they never have to fit in memory.
    """
    store, base_path = _resolve_filesystem(lines.sparkSession, folder)
    store.create_dir(base_path)

    def write_file(path: str, chunks) -> None:
        target = f"{base_path}/{path}"
        store.create_dir(target.rpartition("/")[0])
        with _open_atomic_output(store, target) as writer:
            writer.write(header.encode())
            for _, chunk in chunks:
                writer.write(chunk)

    def iter_chunks(batches):
        for batch in batches:
            for path, rows in groupby(
                zip(batch["path"].to_pylist(), batch["line"].to_pylist()), itemgetter(0)
            ):
                yield path, b"".join(line for _, line in rows if line)

    def write_batches(batches):
        file_count, futures = 0, deque()
        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
            for path, chunks in groupby(iter_chunks(batches), itemgetter(0)):
                first_chunks = list(islice(chunks, 2))
                if len(first_chunks) == 1:
                    futures.append(pool.submit(write_file, path, first_chunks))
                else:
                    write_file(path, chain(first_chunks, chunks))
                if len(futures) > MAX_CONCURRENT_WRITES:
                    futures.popleft().result()
                file_count += 1
        for future in futures:
            future.result()
        yield pa.record_batch({"files": [file_count]})

    # An explicit partition count stops AQE from coalescing thousands of small files into one task.
    num_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_lines = lines.repartition(num_partitions, "path").sortWithinPartitions(
        "path", *order_by
    )
    counts = sorted_lines.select("path", col("line").cast("binary")).mapInArrow(
        write_batches, "files bigint"
    )
    return counts.agg(F.sum("files")).first()[0] or 0


def copy_files(files: DataFrame, source_folder: str, target_folder: str) -> int:
    """Copy each row's ``source`` file byte for byte to its ``path`` and return the file count."""
    source_store, source_base_path = _resolve_filesystem(
        files.sparkSession, source_folder
    )

    def open_source(source: str):
        return source_store.open_input_stream(
            f"{source_base_path}/{source}", compression=None
        )

    # Rows are tiny but each triggers a file transfer, so size partitions by file count.
    num_partitions = max(1, math.ceil(files.count() / FILES_PER_TASK))
    return _write_in_tasks(
        files.select("path", "source").repartition(num_partitions, "path"),
        target_folder,
        open_source,
    )


def relative_path(spark: SparkSession, folder: str, uri: ColumnOrName) -> Column:
    """Convert a file URI to a path relative to the folder."""
    base_path = re.sub(_URI_PREFIX_PATTERN, "", Location(spark, folder).uri).rstrip("/")
    return substr(regexp_replace(uri, _URI_PREFIX_PATTERN, ""), lit(len(base_path) + 2))


def _repartition_for_io(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, since the rows are small but each one triggers slow I/O."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def _write_in_tasks(df: DataFrame, folder: str, open_content) -> int:
    store, base_path = _resolve_filesystem(df.sparkSession, folder)
    store.create_dir(base_path)

    def write_file(target: str, content) -> None:
        with open_content(content) as reader, _open_atomic_output(
            store, target
        ) as writer:
            while chunk := reader.read_buffer(_COPY_CHUNK_BYTES):
                writer.write(chunk)

    def write_batches(batches):
        for batch in batches:
            targets = [f"{base_path}/{path}" for path in batch["path"].to_pylist()]
            parent_dirs = [target.rpartition("/")[0] for target in targets]
            with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
                list(pool.map(store.create_dir, set(parent_dirs)))
                list(pool.map(write_file, targets, batch[1].to_pylist()))
            yield pa.record_batch({"files": [batch.num_rows]})

    return (
        df.mapInArrow(write_batches, "files bigint").agg(F.sum("files")).first()[0] or 0
    )


@contextmanager
def _open_atomic_output(store: fs.FileSystem, target: str) -> Iterator[pa.NativeFile]:
    """Open an output stream to a temporary file that is renamed to ``target`` on success."""
    temp_path = f"{target.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with store.open_output_stream(temp_path, compression=None) as writer:
        yield writer
    store.move(temp_path, target)


def _resolve_filesystem(spark: SparkSession, folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = Location(spark, folder).uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
