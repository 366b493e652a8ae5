"""Row numbering, replication and range bucketing without moving a whole table or group into one task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    from_json,
    get,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    sequence,
    shiftright,
    signum,
    sqrt,
    xxhash64,
    zeroifnull,
)

from hearthbook.functions.columns import ColumnOrName, as_column
from hearthbook.scratch import checkpoint

# monotonically_increasing_id stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

COPIES_PER_CHUNK = 100_000


def with_position(df: DataFrame) -> DataFrame:
    """Add a ``position`` column that is unique even across exact duplicates.

    The input is checkpointed first, so a retried task assigns the same positions.
    """
    return checkpoint(df).withColumn("position", monotonically_increasing_id())


def assign_row_ids(
    df: DataFrame, start_after: int = 0, order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Set ``row_id`` to consecutive numbers after ``start_after``.

    Each partition gets its own id range, so only one count per partition is collected, and the
    rows are shuffled only if ``order_by`` is given.
    """
    indexed = with_position(df.orderBy(*order_by) if order_by else df)
    partition_id = shiftright("position", _ROW_OFFSET_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    counts = [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))]
    first_ids = from_json(
        lit(json.dumps(list(accumulate(counts, initial=start_after + 1)))),
        "array<bigint>",
    )
    row_offset = col("position").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return indexed.withColumn("row_id", get(first_ids, partition_id) + row_offset).drop(
        "position"
    )


def id_block(id_col: str) -> Column:
    """Return an order-preserving block id for :func:`row_number_by_key`.

    Ids up to n produce sqrt(n) blocks of at most 2 * sqrt(n) rows.
    """
    return (signum(id_col) * floor(sqrt(F.abs(col(id_col).cast("double"))))).cast(
        "bigint"
    )


def row_number_by_key(
    df: DataFrame, keys: Sequence[str], block: ColumnOrName, order_col: str
) -> DataFrame:
    """Add ``place``, the 1-based row number within each key, and ``group_rows``, the key's row count.

    Rows are ordered by ``block`` and then ``order_col``, as in :func:`running_total`.
    """
    numbered = running_total(df, keys, block, [order_col], lit(1))
    return numbered.withColumnsRenamed(
        {"running_total": "place", "group_total": "group_rows"}
    )


def number_duplicates(
    df: DataFrame, keys: Sequence[str], content_hash: str
) -> DataFrame:
    """Apply :func:`row_number_by_key` ordered by a 64-bit hash, so row numbers do not depend on partitioning."""
    return row_number_by_key(df, keys, shiftright(content_hash, 52), content_hash)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    block: ColumnOrName,
    order_cols: Sequence[ColumnOrName],
    value: Column,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value`` within each key, and the key's ``group_total``.

    Rows are ordered by ``block`` and then ``order_cols``. The caller must choose a ``block`` that splits
    every group into blocks of bounded size. Each block is sorted separately and then offset by the
    sum of the preceding blocks. Keys must not be null.
    """
    df = df.withColumn("_block", as_column(block))
    group_window = Window.partitionBy(*keys)
    offsets = (
        df.groupBy(*keys, "_block")
        .agg(F.sum(value).alias("_sum"))
        .select(
            *keys,
            "_block",
            (F.sum("_sum").over(group_window.orderBy("_block")) - col("_sum")).alias(
                "_before"
            ),
            F.sum("_sum").over(group_window).alias("group_total"),
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Use a sort-merge join: there can be nearly as many blocks as rows, and the window needs this shuffle anyway.
    return (
        df.join(offsets.hint("merge"), [*keys, "_block"])
        .withColumn("running_total", col("_before") + F.sum(value).over(block_window))
        .drop("_block", "_before")
    )


def repeat_rows(
    df: DataFrame, count_col: str, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``. Large counts are distributed across tasks."""
    count = col(count_col)
    unchunked = df.filter(count <= chunk).withColumn("_copies", count)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunked = (
        df.filter(count > chunk)
        .withColumn("_done", explode(sequence(lit(0), count - 1, lit(chunk))))
        .repartition(num_partitions, xxhash64(*df.columns, "_done"))
        .withColumn("_copies", least(count - col("_done"), lit(chunk)))
        .drop("_done")
    )
    copies = explode(array_repeat(lit(True), col("_copies").cast("int")))
    return unchunked.unionByName(chunked).withColumn("_copies", copies).drop("_copies")


def range_bucket_id(
    df: DataFrame, order_col: ColumnOrName, slices: int
) -> tuple[Column, int]:
    """Split ``df`` by ``order_col`` into up to ``slices`` range buckets of similar size.

    Returns the 0-based bucket id expression and the number of buckets. Equal values always
    share a bucket, and nulls go in the first one.
    """
    if slices < 1:
        raise ValueError("slices must be at least 1")
    order_col = as_column(order_col)
    order_type = df.select(order_col).schema[0].dataType
    fractions = [i / slices for i in range(1, slices + 1)]
    quantiles, max_value = df.agg(
        percentile_approx(order_col, fractions).cast("array<string>"),
        F.max(order_col).cast("string"),
    ).first()
    if max_value is None:
        return lit(0), 0
    bounds = sorted(set(quantiles[:-1]) - {max_value})
    bucket_id = sum(
        ((order_col > lit(bound).cast(order_type)).cast("int") for bound in bounds),
        lit(0),
    )
    return zeroifnull(bucket_id), len(bounds) + 1
