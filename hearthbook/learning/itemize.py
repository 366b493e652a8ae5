"""Propose line-item splits for new purchases based on a household's past splits for the same payee."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnotnull,
    lit,
    row_number,
    struct,
    transform,
    try_divide,
    when,
)

from hearthbook.functions.money import is_spending, to_money, total
from hearthbook.functions.text import has_payee, payee
from hearthbook.learning.clues import amount_bucket
from hearthbook.operators.history import with_typed_dates
from hearthbook.operators.joins import lookup_join
from hearthbook.operators.matching import SPLIT_KEY, split_items
from hearthbook.schemas import HOUSEHOLD_KEY
from hearthbook.scratch import materialize

_PAYEE_KEY = [*HOUSEHOLD_KEY, "payee"]


def propose_items(
    history: DataFrame, ledger: DataFrame, min_splits: int = 2, min_rate: float = 0.5
) -> DataFrame:
    """Propose line items for unitemized debits dated after a household's history. Items sum exactly to the purchase amount.

    A purchase is eligible if the household has at least ``min_splits`` past splits for that payee. Labels,
    proportions and partner shares come from the latest split in the nearest amount bucket.
    ``split_rate`` is the estimated probability that the household would split the purchase.
    Proposals with a rate of at least ``min_rate`` are marked ``recommended``; the rest are drafts.
    """
    history = with_typed_dates(history)
    past_purchases = history.filter(
        is_spending()
        & isnotnull("transaction_date")
        & has_payee("original_description")
    )
    templates = materialize(_build_split_templates(past_purchases))
    eligible_payees = materialize(
        _find_frequently_split_payees(past_purchases, templates, min_splits)
    )
    has_partner_share = (
        col("shared") & (col("amount") > 0) & isnotnull("amount_owed_to_partner")
    )
    household_stats = history.groupBy(*HOUSEHOLD_KEY).agg(
        F.max("transaction_date").alias("history_end"),
        _partner_share(has_partner_share).alias("usual_partner_share"),
    )

    payee_name = coalesce(payee("original_description"), lit(""))
    purchases = ledger.filter(is_spending() & ~col("itemized").eqNullSafe(True)).select(
        "row_id",
        *SPLIT_KEY,
        payee_name.alias("payee"),
        col("amount").alias("purchase_amount"),
    )
    new_purchases = lookup_join(
        lookup_join(purchases, eligible_payees, _PAYEE_KEY),
        household_stats,
        HOUSEHOLD_KEY,
    ).filter("transaction_date > history_end")
    items = lookup_join(
        new_purchases.withColumn("split", _nearest_split()),
        templates.drop("payee"),
        [*HOUSEHOLD_KEY, "split"],
    )

    def cumulative_amount(fraction_col: str) -> Column:
        return to_money(col("purchase_amount") * col(fraction_col))

    amount_owed = col("amount") * coalesce("partner_share", "usual_partner_share")
    return items.withColumn(
        "amount", cumulative_amount("part_through") - cumulative_amount("part_before")
    ).select(
        "row_id",
        "item_no",
        *SPLIT_KEY,
        "purchase_amount",
        "category",
        "subcategory",
        to_money("amount").alias("amount"),
        "shared",
        when(col("shared"), to_money(amount_owed)).alias("amount_owed_to_partner"),
        col("split.transaction_date").alias("modelled_on"),
        "split_rate",
        (col("split_rate") >= min_rate).alias("recommended"),
    )


def _nearest_split() -> Column:
    def distance_key(candidate: Column) -> Column:
        return struct(
            F.abs(candidate["band"] - amount_bucket("purchase_amount")),
            candidate["split"].alias("split"),
        )

    return array_min(transform("splits", distance_key))["split"]


def _partner_share(condition: Column) -> Column:
    """Aggregate function: return the fraction owed to the partner over rows matching ``condition``, clamped to [0, 1]."""
    share = F.sum(when(condition, col("amount_owed_to_partner"))) / F.sum(
        when(condition, col("amount"))
    )
    return when(share > 1, 1).when(share < 0, 0).otherwise(share).cast("decimal(7,6)")


def _build_split_templates(past_purchases: DataFrame) -> DataFrame:
    """Return the line items of past splits spanning multiple subcategories, with their cumulative fractions of the total."""
    item_key = ["subcategory", "category", "shared"]
    split_window = Window.partitionBy(*SPLIT_KEY)
    ordered_window = split_window.orderBy(desc("amount"), *item_key)
    split_total = F.sum("amount").over(split_window)
    running_total = F.sum("amount").over(ordered_window)
    partner_share = _partner_share(isnotnull("amount_owed_to_partner"))

    def fraction_of_total(amount: Column) -> Column:
        return (amount.cast("double") / split_total.cast("double")).cast(
            "decimal(13,12)"
        )

    return (
        split_items(past_purchases.filter("subcategory IS NOT NULL"))
        .groupBy(*SPLIT_KEY, *item_key)
        .agg(total("amount").alias("amount"), partner_share.alias("partner_share"))
        .select(
            *HOUSEHOLD_KEY,
            payee("original_description").alias("payee"),
            struct("transaction_date", "original_description").alias("split"),
            amount_bucket(split_total).alias("band"),
            (
                F.min("subcategory").over(split_window)
                < F.max("subcategory").over(split_window)
            ).alias("is_mixed"),
            row_number().over(ordered_window).alias("item_no"),
            *item_key,
            "partner_share",
            fraction_of_total(running_total - col("amount")).alias("part_before"),
            fraction_of_total(running_total).alias("part_through"),
        )
        .filter("is_mixed")
    )


def _find_frequently_split_payees(
    past_purchases: DataFrame, templates: DataFrame, min_splits: int
) -> DataFrame:
    """Return household payees with at least ``min_splits`` splits, with the split rate and latest split per amount bucket."""
    charges = past_purchases.select(*SPLIT_KEY).distinct()
    purchase_counts = charges.groupBy(
        *HOUSEHOLD_KEY, payee("original_description").alias("payee")
    ).agg(count("*").alias("visits"))
    splits = (
        templates.filter("item_no = 1")
        .groupBy(*_PAYEE_KEY, "band")
        .agg(F.max("split").alias("split"), count("*").alias("split_count"))
        .groupBy(*_PAYEE_KEY)
        .agg(
            collect_list(struct("band", "split")).alias("splits"),
            F.sum("split_count").alias("split_count"),
        )
    )
    payee_stats = materialize(
        purchase_counts.join(splits, _PAYEE_KEY, "left").fillna(0, ["split_count"])
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("split_count", "visits")]
    global_rate = (
        payee_stats.agg(*sum_exprs)
        .select(try_divide("split_count", "visits"))
        .first()[0]
        or 0.0
    )
    payee_rates = _add_smoothed_split_rate(
        payee_stats.groupBy("payee")
        .agg(*sum_exprs)
        .withColumn("prior", lit(global_rate))
    )
    household_rates = _add_smoothed_split_rate(
        lookup_join(
            payee_stats,
            payee_rates.selectExpr("payee", "split_rate AS prior"),
            ["payee"],
        )
    )
    return household_rates.filter(col("split_count") >= min_splits).select(
        *_PAYEE_KEY, "splits", "split_rate"
    )


def _add_smoothed_split_rate(counts: DataFrame) -> DataFrame:
    """Add ``split_rate``: the observed rate with empirical Bayes shrinkage towards ``prior``.

    Shrinkage depends on the intraclass correlation between purchases in the same group, estimated by the
    method of moments. The correlation is 0 if splits occur at random, in which case every row keeps its prior.
    """
    split_count, purchase_count, prior = (
        col(name).cast("double") for name in ("split_count", "visits", "prior")
    )
    covariance = (
        (split_count - purchase_count * prior) ** 2
        - split_count * (1 - 2 * prior)
        - purchase_count * prior**2
    )
    max_covariance = purchase_count * (purchase_count - 1) * prior * (1 - prior)
    correlation = min(
        max(
            counts.agg(try_divide(F.sum(covariance), F.sum(max_covariance))).first()[0]
            or 0,
            0,
        ),
        1,
    )
    return counts.withColumn(
        "split_rate",
        (correlation * split_count + (1 - correlation) * prior)
        / (correlation * purchase_count + 1 - correlation),
    )
