"""Skew-tolerant equi-joins.

None of these joins forces a broadcast of input rows. Spark broadcasts a side only if its size is under the
session's threshold, and each function documents how it handles skewed keys above that threshold.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    xxhash64,
    zeroifnull,
)

from hearthbook.functions.columns import quoted
from hearthbook.operators.frames import union_by_name
from hearthbook.operators.numbering import with_position
from hearthbook.scratch import materialize

TILE_ROWS = 2_000
MAX_TILES_PER_SIDE = 65_536

# This many tiles per key in each shuffle partition are enough to balance the load.
TILES_PER_PARTITION = 8

# Maximum Bloom filter size for :func:`split_by_bloom_filter`, in 64-bit words (16 MiB).
BLOOM_FILTER_WORDS = 2**21

# Bits set per key, all in one word. With a single bit, ten million keys would give a 7% false positive rate.
_BITS_PER_KEY = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a lookup table with one or a few rows per key, letting Spark split skewed keys across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly
    from a shuffle. If one side was just grouped by the join keys, the join reuses its partitioning
    and the skewed key stays in one task. Adding a hash of the keys to the join condition prevents
    that reuse, at the cost of one extra shuffle of the aggregated side.
    """
    equality_op = "<=>" if null_safe else "="
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    left = df.selectExpr("*", f"{key_hash} AS _left_hash")
    right = lookup_df.selectExpr("*", f"{key_hash} AS _right_hash").withColumnsRenamed(
        aliases
    )
    conditions = [
        "_left_hash = _right_hash",
        *[f"{quoted(key)} {equality_op} {alias}" for key, alias in aliases.items()],
    ]
    return left.join(right, expr(" AND ".join(conditions)), how).drop(
        "_left_hash", "_right_hash", *aliases.values()
    )


def semi_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return rows of ``df`` with a match in ``other``, whose keys are deduplicated before the shuffle."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_semi", null_safe)


def anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return rows of ``df`` with no match in ``other``. Keys containing nulls never match unless ``null_safe``."""
    return lookup_join(df, other.select(*keys).distinct(), keys, "left_anti", null_safe)


def split_by_bloom_filter(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``other`` and rows that definitely do not.

    The keys of ``other`` are hashed into a size-bounded Bloom filter, which is broadcast. Key types
    must be the same on both sides. The false positive rate rises as the filter fills up.
    """
    return _sieve(other, keys, words)(df)


def filter_tables_by_keys(
    tables: Sequence[DataFrame],
    keys_df: DataFrame,
    keys: Sequence[str],
    words: int = BLOOM_FILTER_WORDS,
) -> list[DataFrame]:
    """Filter each table to the distinct keys given in ``keys_df``, using null-safe equality.

    Only keys are shuffled, to find the Bloom filter's false positives (see :func:`split_by_bloom_filter`). These
    are far fewer than the requested keys, so rows avoid a shuffle even well after ``keys_df`` is too large to broadcast.
    """
    split = _sieve(keys_df, keys, words)
    candidate_dfs = [split(df)[0] for df in tables]
    candidate_keys = union_by_name(*[df.select(*keys) for df in candidate_dfs])
    false_positives = materialize(
        lookup_join(
            candidate_keys, keys_df, keys, "left_anti", null_safe=True
        ).distinct()
    )
    return [
        lookup_join(df, false_positives, keys, "left_anti", null_safe=True)
        for df in candidate_dfs
    ]


def key_counts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` per key, and set ``matched`` if the key would match in a join."""
    combined = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    counts = combined.groupBy(*keys).agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )
    conditions = [
        "left_rows > 0",
        "right_rows > 0",
        *[f"{quoted(key)} IS NOT NULL" for key in keys],
    ]
    return counts.withColumn("matched", expr(" AND ".join(conditions)))


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    tile_rows: int = TILE_ROWS,
    suspects: DataFrame | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``full`` join with duplicate keys on both sides.

    Spark cannot split a full join's partitions, and it detects skew from a partition's input size,
    which is small compared with a many-to-many join's output. Rows are therefore counted per key first.
    Keys with more than ``tile_rows`` rows on either side are salted into tiles spread across the
    cluster or, if unmatched, passed through without a shuffle. The result equals a regular join.

    If skew is known to be limited to certain values of some key columns, such as specific
    households, pass those values as ``suspects``. Only their rows are then counted.
    """
    if how not in ("inner", "full"):
        raise ValueError(f"how must be 'inner' or 'full', not {how!r}")
    keys = list(keys)
    count_inputs = [left, right]
    if suspects is not None:
        count_inputs = [
            df.join(suspects, suspects.columns, "left_semi") for df in count_inputs
        ]
    hot_keys = materialize(
        key_counts(*count_inputs, keys).filter(
            greatest("left_rows", "right_rows") > tile_rows
        )
    )
    if hot_keys.isEmpty():
        return left.join(right, keys, how)

    cold_left, cold_right = (
        lookup_join(df, hot_keys, keys, "left_anti", null_safe=True)
        for df in (left, right)
    )
    hot_left, hot_right = (
        with_position(lookup_join(df, hot_keys, keys, null_safe=True))
        for df in (left, right)
    )
    cold_joined = cold_left.join(cold_right, keys, how)
    hot_joined = _replicate_to_tiles(hot_left, keys, "left", "right", tile_rows).join(
        _replicate_to_tiles(hot_right, keys, "right", "left", tile_rows),
        [*keys, "left_tile", "right_tile"],
    )
    unmatched_dfs = (
        [df.filter(~col("matched")) for df in (hot_left, hot_right)]
        if how == "full"
        else []
    )
    return union_by_name(cold_joined, hot_joined, *unmatched_dfs).select(
        *cold_joined.columns
    )


def _sieve(
    other: DataFrame, keys: Sequence[str], words: int
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    key_hash = xxhash64(*map(quoted, keys))
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(words))
    offsets = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [
            call_function("shiftleft", lit(1).cast("bigint"), offset)
            for offset in offsets
        ],
    )
    bitmap = materialize(
        other.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = zeroifnull("_bits").bitwiseAND(mask) == mask

    def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        joined = df.join(broadcast(bitmap), word_index == col("_word"), "left")
        return joined.filter(might_contain).drop(*bitmap.columns), joined.filter(
            ~might_contain
        ).drop(*bitmap.columns)

    return split


def _replicate_to_tiles(
    df: DataFrame, keys: list[str], side: str, other_side: str, tile_rows: int
) -> DataFrame:
    """Assign each row to one salt bucket on its own side and replicate it for every bucket on the other side.

    Once a key has enough tiles for all partitions, tiles grow in size instead of number, which keeps
    replication proportional to the input rows rather than the output pairs.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs_per_tile = (
        col("left_rows") / (TILES_PER_PARTITION * num_partitions) * col("right_rows")
    )
    rows_per_bucket = greatest(lit(tile_rows), sqrt(pairs_per_tile))

    def count_buckets(join_side: str) -> Column:
        return least(
            ceil(col(f"{join_side}_rows") / rows_per_bucket), lit(MAX_TILES_PER_SIDE)
        )

    # An explicit partition count stops AQE from coalescing tiles based on their small input size.
    return (
        df.filter("matched")
        .withColumn(f"{side}_tile", pmod(xxhash64("position"), count_buckets(side)))
        .withColumn(
            f"{other_side}_tile",
            explode(sequence(lit(0), count_buckets(other_side) - 1)),
        )
        .drop("left_rows", "right_rows", "matched", "position")
        .repartition(num_partitions, *keys, "left_tile", "right_tile")
    )
