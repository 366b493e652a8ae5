"""Exact order statistics for groups of any size.

Spark's exact ``percentile`` collects every distinct value of a group in one task. This module first
builds a histogram with narrow logarithmic buckets. Cumulative counts identify the bucket containing
each requested rank, and only that bucket's distinct values are sorted.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, log1p, signum, when

from hearthbook.operators.joins import lookup_join

# Buckets have a relative width of 0.1%, so all possible monetary amounts fit in 74,000 buckets.
BUCKETS_PER_LOG_UNIT = 1_000


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Column],
    min_rows: int = 1,
    copies: str | None = None,
) -> DataFrame:
    """Return the values at the given ascending ranks for each key.

    ``ranks`` maps each output column to a 1-based rank expressed in terms of the ``value_count``
    column, which is also returned. Null values are ignored, a null key forms its own group, and groups
    with fewer than ``min_rows`` values are dropped. ``copies`` names an optional frequency weight column.
    """
    bucket = (
        signum(value_col) * floor(log1p(F.abs(value_col)) * BUCKETS_PER_LOG_UNIT)
    ).try_cast("bigint")
    weight = (col(copies) if copies else lit(1)).alias("weight")
    bucketed = df.filter(col(value_col).isNotNull()).select(
        *keys, value_col, weight, bucket.alias("band")
    )
    weighted_count = F.sum("weight").alias("count")

    def contains_rank(rank: Column) -> Column:
        return rank.between(col("through") - col("count") + 1, col("through"))

    window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "band")
        .agg(weighted_count)
        .withColumns(
            {
                "through": F.sum("count").over(window.orderBy("band")),
                "value_count": F.sum("count").over(window),
            }
        )
        .filter(
            (col("value_count") >= min_rows)
            & reduce(or_, map(contains_rank, ranks.values()))
        )
        .select(
            *keys,
            "band",
            "value_count",
            (col("through") - col("count")).alias("before"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    return (
        lookup_join(bucketed, target_buckets, [*keys, "band"], null_safe=True)
        .groupBy(*keys, "band", "value_count", "before", value_col)
        .agg(weighted_count)
        .withColumn("through", col("before") + F.sum("count").over(bucket_window))
        .groupBy(*keys, "value_count")
        .agg(
            *[
                F.max(when(contains_rank(rank), col(value_col))).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )
