"""Match refunds (credits that the bank classifies as expenses) to their original purchases."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, datediff, lag, struct, when

from hearthbook.functions.money import is_credit, is_debit
from hearthbook.operators.frames import drop_null_rows
from hearthbook.operators.joins import semi_join
from hearthbook.operators.numbering import id_block, running_total
from hearthbook.operators.silver import EXPENSES
from hearthbook.schemas import MATCH_KEY
from hearthbook.scratch import materialize

_CHARGE_KEY = ["household_id", "amount", "original_description"]


def match_refunds(ledger: DataFrame) -> DataFrame:
    """Match each refund to the latest unmatched purchase with the same household, amount and description.

    This works like bracket matching: a running total gives each row a nesting depth, and a refund
    matches the preceding purchase at the same depth. This avoids pairwise comparison, and each depth
    has at most two rows per day, however often a charge repeats.
    """
    expenses = ledger.filter(
        (col("source_transaction_type") == EXPENSES) & (is_credit() | is_debit())
    ).select(
        "row_id",
        *_CHARGE_KEY,
        "transaction_date",
        "subcategory",
        is_credit().alias("is_refund")
    )
    refunds = expenses.filter("is_refund")
    events = materialize(
        semi_join(drop_null_rows(expenses, ["transaction_date"]), refunds, _CHARGE_KEY)
    )

    block = struct("transaction_date", "is_refund", id_block("row_id"))
    with_totals = running_total(
        events, _CHARGE_KEY, block, ["row_id"], when(col("is_refund"), -1).otherwise(1)
    )
    depth = col("running_total") + col("is_refund").cast("int")
    depth_window = Window.partitionBy(*_CHARGE_KEY, depth).orderBy(
        "transaction_date", "is_refund"
    )
    matches = (
        with_totals.withColumn(
            "purchase",
            lag(struct("row_id", "subcategory", "transaction_date")).over(depth_window),
        )
        .filter("is_refund")
        .select(
            "row_id",
            col("purchase.row_id").alias("purchase_row_id"),
            col("purchase.subcategory").alias("purchase_subcategory"),
            datediff("transaction_date", "purchase.transaction_date").alias(
                "days_to_refund"
            ),
        )
    )
    return refunds.select("row_id", *MATCH_KEY).join(matches, "row_id", "left")
