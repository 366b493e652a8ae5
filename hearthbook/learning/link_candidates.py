"""Candidate pair generation (blocking) for record linkage between history and the ledger.

Two records from the same household are candidates if they are within ``SEARCH_DAYS`` of each other and
share a feature: the amount, the text or a word. Pairs are not filtered by amount difference, since the
text or account may favour a record whose amount is further off.

Pairs can far outnumber records, so only records are shuffled, along with their comparison fields. Small
households are blocked by period. Large ones are blocked by period and feature, and each pair is kept only
for its first shared feature to avoid duplicates. Skewed blocks are split into tiles across multiple tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from hearthbook.learning.clues import clue
from hearthbook.operators.joins import TILE_ROWS, lookup_join, many_to_many_join
from hearthbook.schemas import HOUSEHOLD_KEY
from hearthbook.scratch import materialize

SEARCH_DAYS = 14

PAIR_KEY = ["history_id", "ledger_id"]

_BLOCKING_KEY = [*HOUSEHOLD_KEY, "trait", "period"]

# Indices into a record's array of blocking features.
_AMOUNT, _TEXT, _FIRST_WORD = range(3)


def generate_candidate_pairs(
    records: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return one row per candidate pair: ``PAIR_KEY`` plus the records' remaining fields as structs ``h`` and ``l``."""
    fields = struct(*records.drop("id", "is_history", *HOUSEHOLD_KEY).columns)
    # A broadcast join generates pairs in the streamed side's partitions, so spread households out to avoid skew.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    records = materialize(records.repartition(num_partitions, xxhash64("id")))
    large_households = materialize(
        records.groupBy(*HOUSEHOLD_KEY)
        .agg((count("*") > tile_rows).alias("is_busy"))
        .filter("is_busy")
    )
    blocking_features = concat(
        array(when(isnotnull("amount"), clue("amount", "amount")), "text"), "words"
    )
    blocked_records = (
        lookup_join(records, large_households, HOUSEHOLD_KEY, "left")
        .select(
            "*",
            posexplode(
                when(col("is_busy"), blocking_features).otherwise(lit([0]))
            ).alias("place", "trait"),
        )
        .filter("trait IS NOT NULL")
        .withColumn("period", floor(col("day") / SEARCH_DAYS))
        .withColumn("fields", fields)
    )

    history = blocked_records.filter("is_history").selectExpr(
        *_BLOCKING_KEY, "is_busy", "place", "id AS history_id", "fields AS h"
    )
    history = history.withColumn(
        "period", explode(sequence(col("period") - 1, col("period") + 1))
    )
    ledger = blocked_records.filter("NOT is_history").selectExpr(
        *_BLOCKING_KEY, "id AS ledger_id", "fields AS l"
    )
    pairs = many_to_many_join(history, ledger, _BLOCKING_KEY, tile_rows=tile_rows)
    in_search_window = F.abs(col("l.day") - col("h.day")) <= SEARCH_DAYS
    return pairs.filter(in_search_window & _is_first_matching_block()).select(
        *PAIR_KEY, "h", "l"
    )


def _is_first_matching_block() -> Column:
    """Check that a pair shares a feature and, if blocked by feature, that it shares no earlier one."""
    same_amount, same_text = (
        expr(f"(h.{name} = l.{name}) IS TRUE") for name in ("amount", "text")
    )
    feature_index = col("place")

    def has_shared_feature(words: Column) -> Column:
        return same_amount | same_text | arrays_overlap(words, "l.words")

    return (
        when(isnull("is_busy"), has_shared_feature(col("h.words")))
        .when(feature_index == _AMOUNT, True)
        .when(feature_index == _TEXT, ~same_amount)
        .otherwise(
            ~has_shared_feature(F.slice("h.words", 1, feature_index - _FIRST_WORD))
        )
    )
