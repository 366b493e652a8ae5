"""Replay stored rows through a streaming job to backfill or rebuild its tables.

Both functions populate a source directory one batch at a time and run the job after each batch, so the
job stops and resumes between batches as it would under a scheduler.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthbook.functions.columns import ColumnOrName
from hearthbook.operators.numbering import range_bucket_id
from hearthbook.scratch import new_scratch_path
from hearthbook.sources.bank_csv import write_downloads
from hearthbook.storage import Location
from hearthbook.streaming.runner import read_parquet_stream


def replay_rows(
    df: DataFrame,
    order_by: ColumnOrName,
    num_batches: int,
    job: Callable[[DataFrame], object],
) -> None:
    """Stream ``df`` to ``job`` in batches that cover ascending ranges of ``order_by``."""
    spark = df.sparkSession
    feed = Location(spark, new_scratch_path(spark, "feed"))
    batch_col, _ = range_bucket_id(df, order_by, num_batches)
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        f"{feed.uri}/waiting"
    )
    Location(spark, f"{feed.uri}/arrived").create()
    stream = read_parquet_stream(spark, f"{feed.uri}/arrived", df.schema)
    batch_ids = sorted(
        int(path.rpartition("=")[2]) for path in feed.find("waiting/delivery=*")
    )
    for batch_id in batch_ids:
        feed.rename(f"waiting/delivery={batch_id}", f"arrived/{batch_id}")
        job(stream)
    if not batch_ids:
        job(stream)


def replay_downloads(
    downloads: DataFrame, num_batches: int, job: Callable[[str], object]
) -> None:
    """Write ``downloads`` as export files, oldest first, calling ``job`` with their directory after each batch."""
    export_dir = new_scratch_path(downloads.sparkSession, "downloads")
    batch_col, batch_count = range_bucket_id(downloads, "downloaded_at", num_batches)
    for batch_id in range(batch_count):
        write_downloads(downloads.filter(batch_col == batch_id), export_dir)
        job(export_dir)
