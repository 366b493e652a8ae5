"""Household spending analysis: recurring payments, top payees and outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    isnotnull,
    lag,
    max_by,
    when,
    year,
)

from hearthbook.functions.money import is_credit, is_debit, is_spending, total
from hearthbook.functions.text import has_payee, payee
from hearthbook.operators.frames import drop_null_rows
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.quantiles import values_at_ranks
from hearthbook.operators.sampling import top_per_group
from hearthbook.schemas import HOUSEHOLD_KEY
from hearthbook.scratch import checkpoint

# Minimum and maximum number of days between consecutive payments for each cadence.
CADENCES = {"weekly": (6, 8), "fortnightly": (13, 15), "monthly": (26, 35)}


def recurring_payments(
    ledger: DataFrame, min_dates: int = 4, min_share: float = 0.75
) -> DataFrame:
    """Find debit or credit series per household and payee where at least ``min_share`` of the intervals fit one cadence.

    Each series is aggregated to one row per date before sorting, which bounds the window partition size.
    """
    series_keys = [*HOUSEHOLD_KEY, "payee", "transaction_type"]
    previous_date = lag("transaction_date").over(
        Window.partitionBy(*series_keys).orderBy("transaction_date")
    )
    gap = col("gap")
    cadence = coalesce(
        *[
            when(count_if(gap.between(*bounds)) >= count(gap) * min_share, name)
            for name, bounds in CADENCES.items()
        ]
    )
    return (
        _dated_payments(ledger.filter(is_credit() | is_debit()))
        .groupBy(*series_keys, "transaction_date")
        .agg(F.max("amount").alias("amount"))
        .withColumn("gap", datediff("transaction_date", previous_date))
        .groupBy(*series_keys)
        .agg(
            cadence.alias("cadence"),
            count("*").alias("date_count"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
            max_by("amount", "transaction_date").alias("last_amount"),
        )
        .filter(isnotnull("cadence") & (col("date_count") >= min_dates))
    )


def top_payees(ledger: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top payees by spending per household and year, with their share of that year's total."""
    year_keys = [*HOUSEHOLD_KEY, "calendar_year"]
    payee_totals = checkpoint(
        _dated_payments(ledger.filter(is_spending()))
        .groupBy(
            *HOUSEHOLD_KEY, year("transaction_date").alias("calendar_year"), "payee"
        )
        .agg(total("amount").alias("debit_total"), count("*").alias("row_count"))
    )
    ranked_payees = top_per_group(
        payee_totals, year_keys, [desc("debit_total"), "payee"], top_n, "payee_rank"
    )
    year_totals = payee_totals.groupBy(*year_keys).agg(
        F.sum("debit_total").cast("double").alias("year_total")
    )
    share = col("debit_total").cast("double") / col("year_total")
    return ranked_payees.join(year_totals, year_keys).select(
        *year_keys,
        "payee_rank",
        "payee",
        "debit_total",
        "row_count",
        share.alias("share_of_year")
    )


def unusual_amounts(
    ledger: DataFrame, min_rows: int = 12, spreads: int = 3
) -> DataFrame:
    """Return outlier debits above Q3 + ``spreads`` * IQR for their household and subcategory."""
    keys = [*HOUSEHOLD_KEY, "subcategory"]
    debits = drop_null_rows(
        ledger.filter(is_debit()), ["amount", "subcategory"]
    ).select("row_id", *keys, "amount")
    ranks = {
        "q1_amount": expr("(value_count + 3) DIV 4"),
        "q3_amount": expr("(3 * value_count + 3) DIV 4"),
    }
    quartiles = values_at_ranks(
        debits, keys, "amount", ranks, min_rows
    ).withColumnRenamed("value_count", "group_rows")
    upper_fence = col("q3_amount") + (col("q3_amount") - col("q1_amount")) * spreads
    return lookup_join(debits, quartiles, keys).filter(col("amount") > upper_fence)


def _dated_payments(ledger: DataFrame) -> DataFrame:
    payments = ledger.filter(
        isnotnull("transaction_date") & has_payee("original_description")
    )
    return payments.withColumn("payee", payee("original_description"))
