"""Feature hashing for transactions. Model statistics are keyed by 64-bit feature hashes."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode_outer,
    floor,
    lit,
    log1p,
    transform,
    xxhash64,
)

from hearthbook.functions.columns import ColumnOrName
from hearthbook.functions.text import keywords
from hearthbook.scratch import materialize

# Weights are stored as fixed-point integers (millionths) so that sums do not depend on row order.
WEIGHT_UNIT = 1_000_000

CLUES_PER_TASK = 1_000_000

# Features exceeding this fraction of a task's rows are treated as hot keys and use a broadcast join.
_COMMON_SHARE = 0.1

# Caps the size of the hot-key broadcast. Any remaining hot keys fall back to the shuffle join.
MAX_COMMON_CLUES = 100_000


def clue(kind: str, *values: ColumnOrName) -> Column:
    """Return the 64-bit hash of a feature type and its values."""
    return xxhash64(lit(kind), *values)


def explode_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Explode to one row per feature hash (``clue``): the given features plus one per description token in ``words``."""
    word_features = transform("words", lambda word: clue("word", word))
    tokenized = df.withColumn(
        "words", keywords(coalesce("original_description", lit("")), min_length=2)
    )
    return tokenized.withColumn(
        "clue", explode_outer(concat(array_compact(array(*features)), word_features))
    )


def look_up_features(
    model: DataFrame, df: DataFrame, features: Sequence[Column], key: Sequence[str]
) -> DataFrame:
    """Left-join each row's features to the model, returning ``key``, ``clue`` and model columns partitioned by ``key``.

    The partition count scales so that each task sorts or aggregates about ``CLUES_PER_TASK`` rows. Some
    features occur on most rows, so their model rows are broadcast to avoid skewing the shuffle on ``clue``.
    """
    exploded = materialize(explode_features(df, features).select(*key, "clue"))
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(exploded.count() / CLUES_PER_TASK),
    )
    hot_features = (
        exploded.groupBy("clue")
        .count()
        .filter(col("count") > CLUES_PER_TASK * _COMMON_SHARE)
    )
    hot_features = (
        hot_features.orderBy(desc("count"), "clue")
        .limit(MAX_COMMON_CLUES)
        .select("clue")
    )
    model = model.repartition(num_partitions, "clue")
    hot_features = broadcast(
        materialize(
            hot_features.repartition(num_partitions, "clue").join(
                model.hint("merge"), "clue", "left"
            )
        )
    )
    rare_features = exploded.join(hot_features, "clue", "left_anti").repartition(
        num_partitions, "clue"
    )
    joined = exploded.join(hot_features, "clue").unionByName(
        rare_features.join(model.hint("merge"), "clue", "left")
    )
    return joined.repartition(num_partitions, *key)


def amount_bucket(amount: ColumnOrName) -> Column:
    """Bucket the absolute amount on a log scale. All possible amounts fall into 74 buckets."""
    return floor(log1p(F.abs(amount)) * 2)
