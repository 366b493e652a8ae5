"""Aggregate totals by label and by period.

Running totals are computed after grouping by day or month, so a window partition holds at most one row
per calendar period, regardless of how many transactions a household has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, unix_date, when

from hearthbook.functions.dates import month_start
from hearthbook.functions.money import is_credit, is_debit, to_money, total, sum_or_zero
from hearthbook.operators.corrections import apply_rule
from hearthbook.operators.frames import sort_rows, drop_null_rows
from hearthbook.operators.joins import lookup_join
from hearthbook.schemas import HOUSEHOLD_KEY, MONEY_TOTAL

ALL_TIME = "amt_in_subcat_alltime"
STORED_TOTAL = "total_in_subcategory_over_alltime"


def gross_volume(ledger: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum the unsigned amounts per subcategory. Direction is ignored, so a refund increases the total."""
    return ledger.groupBy(*per, "subcategory").agg(total("amount").alias(ALL_TIME))


def subcategory_totals(ledger: DataFrame) -> DataFrame:
    """Return the gross volume of every subcategory in use, including null, in descending order."""
    return sort_rows(gross_volume(ledger), ALL_TIME, descending=True)


def taxonomy_totals(taxonomy: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the gross volume per taxonomy entry in descending order. Unused entries sort first, with a null total."""
    return sort_rows(
        taxonomy.join(gross_volume(ledger), "subcategory", "left"),
        ALL_TIME,
        descending=True,
    )


def refresh_stats(
    stats: DataFrame, taxonomy: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Recompute the stored totals of subcategories in the taxonomy (null if unused). No rows are added or removed."""
    joined = stats.join(
        taxonomy.selectExpr("subcategory", "true AS listed"), "subcategory", "left"
    )
    joined = lookup_join(
        joined,
        gross_volume(ledger, HOUSEHOLD_KEY),
        [*HOUSEHOLD_KEY, "subcategory"],
        "left",
    )
    return apply_rule(joined, col("listed"), {STORED_TOTAL: to_money(ALL_TIME)}).select(
        *stats.columns
    )


def monthly_rollup(ledger: DataFrame) -> DataFrame:
    """Roll up debits and credits by household, month, category and subcategory, with subtotals at each level."""
    rollup_cols = [*HOUSEHOLD_KEY, "month_start", "category", "subcategory"]
    level = (
        when(grouping("month_start") == 1, "household")
        .when(grouping("category") == 1, "month")
        .when(grouping("subcategory") == 1, "category")
        .otherwise("subcategory")
    )
    debits = sum_or_zero("amount", is_debit())
    credits = sum_or_zero("amount", is_credit())
    return (
        ledger.withColumn("month_start", month_start("transaction_date"))
        .groupingSets(
            [rollup_cols[:depth] for depth in range(1, len(rollup_cols) + 1)],
            *rollup_cols,
        )
        .agg(
            level.alias("total_level"),
            count("*").alias("row_count"),
            debits.alias("debit_total"),
            credits.alias("credit_total"),
            (credits - debits).cast(MONEY_TOTAL).alias("net_total"),
        )
        .select(
            rollup_cols[0],
            "total_level",
            *rollup_cols[1:],
            "row_count",
            "debit_total",
            "credit_total",
            "net_total",
        )
    )


def partner_balances(ledger: DataFrame) -> DataFrame:
    """Compute what each person owes their partner for shared rows, by month and to date. Credits reduce the debt."""
    owner_key = [*HOUSEHOLD_KEY, "transaction_owner"]
    owed = col("amount_owed_to_partner")
    cumulative_window = Window.partitionBy(*owner_key).orderBy("month_start")
    return (
        ledger.filter("shared AND transaction_date IS NOT NULL")
        .groupBy(*owner_key, month_start("transaction_date").alias("month_start"))
        .agg(
            count("*").alias("shared_rows"),
            count_if(owed.isNull()).alias("unpriced_rows"),
            sum_or_zero(when(is_credit(), -owed).otherwise(owed)).alias(
                "owed_in_month"
            ),
        )
        .withColumn(
            "owed_to_date",
            F.sum("owed_in_month").over(cumulative_window).cast(MONEY_TOTAL),
        )
    )


def account_running_net(ledger: DataFrame) -> DataFrame:
    """Compute each account's daily net flow, its running total, and a rolling sum of debits over 30 calendar days."""
    account_key = [*HOUSEHOLD_KEY, "account_name"]
    account_window = Window.partitionBy(*account_key).orderBy("day")
    return (
        drop_null_rows(ledger, ["transaction_date", "amount"])
        .filter(is_credit() | is_debit())
        .groupBy(*account_key, "transaction_date")
        .agg(
            sum_or_zero("amount", is_credit()).alias("credits"),
            sum_or_zero("amount", is_debit()).alias("debits"),
        )
        .withColumn("day", unix_date("transaction_date"))
        .withColumn("day_net", (col("credits") - col("debits")).cast(MONEY_TOTAL))
        .select(
            *account_key,
            "transaction_date",
            "day_net",
            F.sum("day_net")
            .over(account_window)
            .cast(MONEY_TOTAL)
            .alias("running_net"),
            F.sum("debits")
            .over(account_window.rangeBetween(-29, 0))
            .cast(MONEY_TOTAL)
            .alias("debits_30_days"),
        )
    )
