"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import math
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from hearthbook.llm.arrays import (
    compress,
    decompress,
    find_equal_runs,
    lengths_to_offsets,
)
from hearthbook.scratch import materialize, new_scratch_path
from hearthbook.storage import Location

Columns = Mapping[str, Any]

CHUNK_BYTES = 1 << 20
ARROW_BATCH_BYTES = 4 << 20
BROADCAST_IDS = 2_000_000
MAX_TASKS = 100_000

_ROW_OVERHEAD_BYTES = 64
_STRIPE_SLOTS = 4096
_ARCHIVE = "hearthbook-sources.zip"
_SHIPPING = threading.Lock()
_ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column name to values."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(function(batches), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` with a function that yields column mappings. ``keys`` must bound the group size."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            function(pa.Table.from_batches(batches)), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def map_numbered_groups(
    df: DataFrame,
    part: str,
    num_groups: int,
    function: Callable[[pa.Table], Iterable[Columns]],
    schema: str,
    groups_per_task: int = 1,
) -> DataFrame:
    """Run :func:`map_groups` on the group ids in column ``part``, which lie in ``[0, num_groups)``.

    Groups are small but compute-heavy, so the partition count is fixed to stop adaptive query execution
    from coalescing them. If the count would exceed ``MAX_TASKS``, each task is assigned more consecutive
    groups and processes them one at a time.
    """
    groups_per_task = max(groups_per_task, num_parts(num_groups, MAX_TASKS))
    assigned_df = df.withColumn(
        "task", expr(f"CAST({part} DIV {groups_per_task} AS INT)")
    )
    return map_groups(
        assigned_df.repartitionById(num_parts(num_groups, groups_per_task), "task"),
        ["task", part],
        function,
        schema,
    )


def make_text_udf(
    spark: SparkSession, function: Callable[..., Sequence], returns: str
) -> Callable[..., Column]:
    """Create an Arrow UDF over a text column and optional extra columns, evaluated in chunks of rows.

    ``function`` receives a list of UTF-8 texts, with nulls as ``b""``, plus one list per extra column.
    """
    _prepare_session(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(returns))

    def evaluate_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(
                function(*[column[row_slice].to_pylist() for column in columns]),
                arrow_type,
            )
            for row_slice in chunk_slices(columns[0])
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    # Mark as nondeterministic so the optimizer does not duplicate the expensive call in a filter on its result.
    udf = arrow_udf(evaluate_in_chunks, returns).asNondeterministic()
    return lambda text, *args: udf(to_utf8(text), *args)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    nested_df = df.select(struct("*").alias("old"), struct_col.alias("new"))
    field_names = nested_df.schema["new"].dataType.names
    passthrough_cols = [
        col("old")[name].alias(name)
        for name in df.columns
        if name.lower() not in field_names
    ]
    return nested_df.select(*passthrough_cols, "new.*")


def sum_counts(
    values: DataFrame, get_buckets: Callable[[Any], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Build a histogram of the bucket indices that ``get_buckets`` returns for a single column's values.

    Each task counts into a local array and emits it in stripes, which are then summed by stripe offset.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for value in batch[0]:
                np.add.at(counts, get_buckets(value.as_py()), 1)
        offsets = [
            offset
            for offset in range(0, num_buckets, _STRIPE_SLOTS)
            if counts[offset : offset + _STRIPE_SLOTS].any()
        ]
        yield {
            "first": offsets,
            "counts": [
                compress(counts[offset : offset + _STRIPE_SLOTS]) for offset in offsets
            ],
        }

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, compressed in zip(*batch.to_pydict().values()):
                sums[offset] = sums.get(offset, 0) + decompress(compressed, np.int64)
        yield {"first": list(sums), "counts": list(map(compress, sums.values()))}

    schema = "first int, counts binary"
    totals = np.zeros(num_buckets, np.int64)
    for offset, compressed in map_batches(
        map_batches(values, count_partition, schema).repartition("first"),
        merge_counts,
        schema,
    ).collect():
        totals[offset : offset + _STRIPE_SLOTS] = decompress(compressed, np.int64)
    return totals


def to_utf8(text: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(text).cast("string"), lit("")).cast("binary")


def chunk_slices(
    texts: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES
) -> list[slice]:
    """Return consecutive row slices, each with at most ``chunk_bytes`` of text excluding its last row."""
    sizes = np.asarray(pc.binary_length(texts)) + _ROW_OVERHEAD_BYTES
    starts, lengths = find_equal_runs(lengths_to_offsets(sizes)[:-1] // chunk_bytes)
    return [
        slice(start, start + length)
        for start, length in zip(starts.tolist(), lengths.tolist())
    ]


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying :func:`chunk_slices` to its ``text`` column."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], chunk_bytes):
            yield batch[row_slice]


def num_parts(total: float | None, part_size: float) -> int:
    """Return the number of parts of ``part_size`` needed to hold ``total``, with a minimum of one."""
    return max(1, math.ceil((total or 0) / part_size))


def estimate_text_bytes() -> Column:
    """Return an aggregate estimating the ``text`` column's in-memory bytes, including per-row overhead."""
    return F.sum(octet_length(to_utf8("text")) + _ROW_OVERHEAD_BYTES)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its upstream shuffle files.

    By default, shuffle files remain until the next JVM garbage collection, so the shuffles from
    an operator's successive steps would accumulate on disk.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def materialize_id_filter(ids: DataFrame) -> DataFrame:
    """Materialize a column of integer ids for filtering documents without shuffling their text.

    The ids are counted and broadcast if there are at most ``BROADCAST_IDS``. Larger sets use a shuffle join.
    """
    ids = stored(ids)
    return broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def _to_record_batches(
    outputs: Iterable[Columns], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in outputs:
        yield pa.RecordBatch.from_pydict(columns, arrow_schema)
    # Python workers are reused across tasks, and Arrow's pool would otherwise retain this task's memory.
    pa.default_memory_pool().release_unused()


def _prepare_session(spark: SparkSession) -> None:
    """Configure a session for Python text-processing tasks.

    With documents, Spark's default batch of 10,000 rows is so large that its JVM and Python copies use
    more memory than the processing itself. A byte limit already set on the session is preserved.
    """
    if spark.conf.get(_ARROW_BATCH, None) is None:
        spark.conf.set(_ARROW_BATCH, ARROW_BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Distribute the library to executors so tasks can import it even if it is not installed there."""
    with _SHIPPING:
        if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("hearthbook"), "hearthbook"
            ):
                archive.writestr(name, source)
        scratch_dir = Location(spark, new_scratch_path(spark, "library"))
        scratch_dir.write_bytes(_ARCHIVE, buffer.getvalue())
        scratch_dir.expire_on_exit()
        spark.sparkContext.addPyFile(f"{scratch_dir.uri}/{_ARCHIVE}")


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
