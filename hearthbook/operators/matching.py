"""Fallback matching for rows left unmatched by an exact join of history and ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    element_at,
    get,
    greatest,
    lit,
    size,
    unix_date,
    zeroifnull,
)

from hearthbook.functions.money import total
from hearthbook.operators.frames import union_by_name, drop_null_rows
from hearthbook.operators.history import with_typed_dates
from hearthbook.operators.joins import key_counts, lookup_join
from hearthbook.operators.numbering import id_block, row_number_by_key
from hearthbook.schemas import MATCH_KEY, MONEY_TOTAL
from hearthbook.scratch import checkpoint

SPLIT_KEY = ["household_id", "transaction_date", "original_description"]


def split_items(history: DataFrame) -> DataFrame:
    """Return the distinct itemized history rows that could be part of a split bank charge."""
    return drop_null_rows(
        with_typed_dates(history).filter("itemized"), [*SPLIT_KEY, "amount"]
    ).distinct()


def match_itemized_splits(history: DataFrame, ledger: DataFrame) -> DataFrame:
    """Group itemized rows by household, date and description, and find ledger rows matching each group's total."""
    splits = (
        split_items(history)
        .groupBy(*SPLIT_KEY)
        .agg(count("*").alias("item_count"), total("amount").alias("split_total"))
        .filter("item_count >= 2")
    )
    join_keys = ["household_id", "transaction_date", "split_total"]
    charges = (
        ledger.withColumn("split_total", col("amount").cast(MONEY_TOTAL))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("candidate_count"), F.min("row_id").alias("ledger_row_id")
        )
    )
    return lookup_join(splits, charges, join_keys, "left").fillna(
        0, ["candidate_count"]
    )


def pair_near_dates(
    history: DataFrame, ledger: DataFrame, max_days: int = 3
) -> DataFrame:
    """Match rows one-to-one on household and amount, nearest dates first.

    Date gaps (ledger date minus history date) are tried in the order 0, 1, -1, 2, -2 and so on. Matching
    runs on daily row counts, producing a quota for each ledger date and gap. Ledger rows are then
    allocated to these quotas in ``row_id`` order.
    """
    gaps = sorted(range(-max_days, max_days + 1), key=lambda gap: (abs(gap), -gap))
    valid_ledger = drop_null_rows(ledger, MATCH_KEY).select("row_id", *MATCH_KEY)
    daily_counts = key_counts(
        drop_null_rows(with_typed_dates(history), MATCH_KEY), valid_ledger, MATCH_KEY
    )
    candidates = checkpoint(
        lookup_join(valid_ledger, _gap_quotas(daily_counts, gaps), MATCH_KEY)
    )
    ranked = union_by_name(
        candidates.filter("ledger_rows = 1").withColumn("place", lit(1)),
        row_number_by_key(
            candidates.filter("ledger_rows > 1"),
            MATCH_KEY,
            id_block("row_id"),
            "row_id",
        ),
    )
    gap_index = size(
        F.filter(
            "paired_through",
            lambda cumulative_matches: cumulative_matches < col("place"),
        )
    )
    return (
        ranked.filter(col("place") <= element_at("paired_through", -1))
        .withColumn("day_gap", get(lit(gaps), gap_index))
        .withColumn("history_date", date_sub("transaction_date", "day_gap"))
        .select(
            "row_id",
            "household_id",
            "amount",
            "transaction_date",
            "history_date",
            "day_gap",
        )
    )


def _gap_quotas(daily_counts: DataFrame, gaps: list[int]) -> DataFrame:
    """Return the cumulative match count after each gap, for each ledger date with at least one match."""
    day_window = Window.partitionBy("household_id", "amount").orderBy("day")
    gap_window = day_window.rangeBetween(min(gaps), max(gaps))
    daily_counts = (
        daily_counts.withColumn("day", unix_date("transaction_date"))
        .withColumn(
            "contested",
            (F.max("left_rows").over(gap_window) > 0)
            & (F.max("right_rows").over(gap_window) > 0),
        )
        .filter("contested")
        .withColumns(
            {"history_free": col("left_rows"), "ledger_free": col("right_rows")}
        )
    )

    def count_unmatched(count_col: str, other_col: str, offset: int) -> Column:
        other_count = (
            F.max(other_col).over(day_window.rangeBetween(offset, offset))
            if offset
            else col(other_col)
        )
        return greatest(col(count_col) - zeroifnull(other_count), lit(0))

    for gap_index, gap in enumerate(gaps):
        daily_counts = daily_counts.withColumns(
            {
                "ledger_free": count_unmatched("ledger_free", "history_free", -gap),
                "history_free": count_unmatched("history_free", "ledger_free", gap),
            }
        ).withColumn(f"paired_{gap_index}", col("right_rows") - col("ledger_free"))
    return daily_counts.filter("ledger_free < right_rows").select(
        *MATCH_KEY,
        col("right_rows").alias("ledger_rows"),
        array(*[f"paired_{gap_index}" for gap_index in range(len(gaps))]).alias(
            "paired_through"
        ),
    )
