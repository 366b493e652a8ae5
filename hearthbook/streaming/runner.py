"""Helpers for running Structured Streaming queries against a warehouse."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from hearthbook.sources.warehouse import Warehouse
from hearthbook.storage import Location

# State never expires, so use RocksDB to keep it on disk instead of on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories, regardless of file age."""
    reader = spark.readStream.schema(schema).options(maxFileAge="36500d")
    if files_per_batch:
        reader = reader.options(maxFilesPerTrigger=files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Run ``stream``, calling ``write_batch`` with each micro-batch and a label that is stable across replays."""
    sc = warehouse.spark.sparkContext

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so include the query ID to keep labels unique.
        query_id = sc.getLocalProperty("sql.streaming.queryId")
        write_batch(batch, f"{name}-{query_id[:8]}-{batch_id}")

    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path(f"checkpoints.{name}"))
        .foreachBatch(process_batch)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    # Cap listing parallelism: Spark re-lists every file in a batch, using one task per file by default.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            sc.defaultParallelism
        )
    }
    with _use_default_settings(
        stream.sparkSession, STATE_STORE_SETTINGS | listing_settings
    ):
        query = writer.start()
        if not interval:
            query.awaitTermination()
    return query


def list_batch_files(warehouse: Warehouse, label: str) -> DataFrame:
    """Return the ``uri`` of each input file in the micro-batch identified by ``label``.

    The stream must have a single file source. Paths come from its checkpoint to avoid re-listing the source directory.
    """
    spark = warehouse.spark
    name, _, batch_id = label.rsplit("-", 2)
    checkpoint = Location(spark, warehouse.path(f"checkpoints.{name}"))

    def read_offset(batch: int) -> int:
        return (
            json.loads(checkpoint.read_text(f"offsets/{batch}").splitlines()[-1])[
                "logOffset"
            ]
            if batch >= 0
            else -1
        )

    offsets = range(read_offset(int(batch_id) - 1) + 1, read_offset(int(batch_id)) + 1)
    log_paths = [
        f"{checkpoint.uri}/sources/0/{{{offset},{offset}.compact}}"
        for offset in offsets
    ]
    files = (
        spark.read.schema("path string, batchId long")
        .json(log_paths)
        .filter(col("batchId").isin(*offsets))
    )
    return files.select(url_decode(replace("path", lit("+"), lit("%2B"))).alias("uri"))


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
