"""Match the debit and credit legs of transfers between a household's own accounts.

A debit and a credit form a candidate pair if household and amount are equal, the accounts differ, and the
credit follows within a few days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    col,
    collect_list,
    date_add,
    date_sub,
    explode,
    lit,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from hearthbook.functions.money import is_credit, is_debit
from hearthbook.operators.filters import batch_months_predicate
from hearthbook.operators.frames import union_by_name, drop_null_rows
from hearthbook.operators.joins import semi_join, lookup_join, many_to_many_join
from hearthbook.operators.sampling import top_per_group
from hearthbook.operators.silver import TRANSFERS
from hearthbook.schemas import BIGINT, DATE, MONEY, TEXT, layout
from hearthbook.scratch import materialize

MAX_TRANSIT_DAYS = 5

LEGS = layout(
    row_id=BIGINT,
    household_id=BIGINT,
    transaction_type=TEXT,
    transaction_date=DATE,
    amount=MONEY,
    account_name=TEXT,
)

_AMOUNT_KEY = ["household_id", "amount"]


def transfer_legs(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that are eligible to be one leg of a transfer."""
    transfers = ledger.filter(
        (col("source_transaction_type") == TRANSFERS) & (is_debit() | is_credit())
    )
    return drop_null_rows(
        transfers, ["transaction_date", "amount", "account_name"]
    ).select(*LEGS.names)


def pair_transfers(ledger: DataFrame, max_days: int = MAX_TRANSIT_DAYS) -> DataFrame:
    """Return every leg, pairing those that are each other's nearest candidate by date (lowest id breaks ties).

    Among legs with the same household, amount, type and date, only two can be matched: the lowest id and,
    for legs on that leg's account, the lowest id on a different account. Each group is pruned to these two
    before comparison, so the cost stays linear regardless of how many identical transfers there are.
    """
    legs = transfer_legs(ledger)
    group_key = [*_AMOUNT_KEY, "transaction_type", "transaction_date"]
    first_per_account = legs.groupBy(*group_key, "account_name").agg(
        F.min("row_id").alias("row_id")
    )
    candidates = top_per_group(first_per_account, group_key, ["row_id"], 2).withColumn(
        "day", unix_date("transaction_date")
    )
    match_window = (
        Window.partitionBy(*_AMOUNT_KEY)
        .orderBy("day")
        .rangeBetween(-max_days, max_days)
    )

    def score_candidate(other):
        day_gap = when(is_debit(), other["day"] - col("day")).otherwise(
            col("day") - other["day"]
        )
        is_opposite_type = other["transaction_type"] != col("transaction_type")
        is_eligible = (
            is_opposite_type
            & (other["account_name"] != col("account_name"))
            & (day_gap >= 0)
        )
        return when(
            is_eligible,
            struct(day_gap.alias("day_gap"), other["row_id"].alias("partner_row_id")),
        )

    neighbours = collect_list(
        struct("row_id", "transaction_type", "account_name", "day")
    ).over(match_window)
    mutual_matches = (
        candidates.withColumn("neighbours", neighbours)
        .withColumn("choice", array_min(transform("neighbours", score_candidate)))
        .select(*_AMOUNT_KEY, "day", "row_id", "choice.*")
        .withColumn(
            "choices",
            collect_list(array("row_id", "partner_row_id")).over(match_window),
        )
        .filter(array_contains("choices", array("partner_row_id", "row_id")))
        .select("row_id", "partner_row_id", "day_gap")
    )
    return legs.drop("account_name").join(mutual_matches, "row_id", "left")


def new_transfer_candidates(
    new_legs: DataFrame, existing_legs: DataFrame, max_days: int = MAX_TRANSIT_DAYS
) -> DataFrame:
    """Return every candidate pair that has at least one new leg.

    Debits are joined first to the distinct accounts credited with the same amount, and then to the credit
    rows. This avoids generating same-account pairs, or pairs of two existing legs, only to filter them out.
    """
    date_range = sequence(
        date_sub("transaction_date", max_days), date_add("transaction_date", max_days)
    )
    candidate_dates = (
        new_legs.select("transaction_date")
        .distinct()
        .select(explode(date_range).alias("transaction_date"))
    )
    existing_candidates = semi_join(
        existing_legs.filter(batch_months_predicate(candidate_dates)),
        new_legs,
        _AMOUNT_KEY,
    )
    legs = materialize(
        union_by_name(
            new_legs.withColumn("is_new", lit(True)),
            existing_candidates.withColumn("is_new", lit(False)),
        )
    )
    credit_date_key = [*_AMOUNT_KEY, "credit_date"]
    credit_account_key = [*credit_date_key, "credit_account", "credit_is_new"]
    credits = legs.filter(is_credit()).selectExpr(
        *_AMOUNT_KEY,
        "transaction_date AS credit_date",
        "account_name AS credit_account",
        "is_new AS credit_is_new",
        "row_id AS credit_row_id",
    )
    debits = (
        legs.filter(is_debit())
        .withColumn("day_gap", explode(lit(list(range(max_days + 1)))))
        .withColumn("credit_date", date_add("transaction_date", "day_gap"))
    )
    matched_debits = lookup_join(
        debits, credits.select(*credit_account_key).distinct(), credit_date_key
    ).filter("account_name != credit_account AND (is_new OR credit_is_new)")
    return many_to_many_join(matched_debits, credits, credit_account_key).selectExpr(
        "row_id AS debit_row_id",
        "credit_row_id",
        *_AMOUNT_KEY,
        "transaction_date AS debit_date",
        "day_gap",
    )
