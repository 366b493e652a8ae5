"""Select head, tail and random samples of rows for manual inspection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    desc,
    explode,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from hearthbook.functions.columns import ColumnOrName, quoted


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows of each group, ranked from 1.

    For limits up to 1,000, Spark also applies the limit before the shuffle, so each task sends at most
    ``count`` rows per group regardless of group size.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= count)


def head_rows(df: DataFrame, order_by: Sequence[str], count: int = 10) -> DataFrame:
    """Return the first ``count`` rows in the given order."""
    return df.orderBy(*order_by).limit(count)


def tail_rows(df: DataFrame, order_by: Sequence[str], count: int = 10) -> DataFrame:
    """Return the last ``count`` rows, sorted in the given order."""
    return df.orderBy(*map(desc, order_by)).limit(count).orderBy(*order_by)


def sample_rows(
    df: DataFrame, count: int, seed: int, per: Sequence[str] = ()
) -> DataFrame:
    """Sample ``count`` rows without replacement, overall or from each group defined by ``per``."""
    frequencies = df.groupBy(*map(quoted, df.columns)).agg(
        F.count("*").alias("_copies")
    )
    return sample_rows_by_frequency(frequencies, "_copies", count, seed, per).drop(
        "_copies"
    )


def sample_rows_by_frequency(
    df: DataFrame, frequency_col: str, count: int, seed: int, per: Sequence[str] = ()
) -> DataFrame:
    """Sample like :func:`sample_rows`, from distinct rows whose occurrence counts are in ``frequency_col``.

    Each row gets an exponentially distributed arrival time from a hash of the seed and its content. The
    earliest arrivals are selected, so the sample is independent of row order and partitioning. Duplicates
    are counted rather than numbered: with ``n`` remaining, the next interarrival time is Exp(1) / ``n``.
    """

    def interarrival_time(draw_index):
        bits = shiftrightunsigned(xxhash64("_content", draw_index), 11)
        return -log((bits + 1) / float(2**53)) / (col(frequency_col) - draw_index)

    def arrival_time(copy_index):
        return aggregate(
            sequence(lit(0), copy_index),
            lit(0.0),
            lambda acc, i: acc + interarrival_time(i),
        )

    content = struct(*[quoted(name) for name in df.columns if name != frequency_col])
    candidates = (
        df.withColumn("_content", xxhash64(lit(seed), to_json(content)))
        .withColumn(
            "_copy", explode(sequence(lit(0), least(frequency_col, lit(count)) - 1))
        )
        .withColumn("_due", arrival_time(col("_copy")))
    )
    sampled = (
        top_per_group(candidates, per, ["_due"], count, "_rank")
        if per
        else head_rows(candidates, ["_due"], count)
    )
    return sampled.select(*map(quoted, df.columns))


def sample_distinct_indices(count: Column, upper_bound: Column, seed: Column) -> Column:
    """Sample an array of ``count`` distinct integers uniformly from ``[0, upper_bound)`` using Floyd's algorithm."""

    def append_index(acc: Column, max_index: Column) -> Column:
        candidate = pmod(xxhash64(seed, max_index), max_index + 1)
        return array_append(
            acc, when(array_contains(acc, candidate), max_index).otherwise(candidate)
        )

    return aggregate(
        sequence(upper_bound - count, upper_bound - 1),
        array().cast("array<bigint>"),
        append_index,
    )
