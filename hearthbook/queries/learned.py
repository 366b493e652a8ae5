"""Model-based queries. They have no SQL equivalent, so the tests evaluate them on held-out rows."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from hearthbook.learning.forecast import forecast_month
from hearthbook.learning.itemize import propose_items
from hearthbook.learning.linkage import link_unmatched_history
from hearthbook.learning.segments import segment_households
from hearthbook.plans import suggestions
from hearthbook.queries.defaults import SEED, TRAINING_CUTOFF
from hearthbook.sources.inputs import HISTORY, LEDGER, TAXONOMY
from hearthbook.sources.warehouse import Warehouse


def learned_subcategory(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a subcategory for each new or unlabelled row, and save the model and its accuracy."""
    ledger_df = LEDGER.read(spark, data_dir)
    taxonomy_df = TAXONOMY.read(spark, data_dir)
    return suggestions.suggest_subcategories(
        Warehouse.scratch(spark), ledger_df, taxonomy_df, cutoff
    )


def learned_shared_flag(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that partners share each new or unlabelled row, and save the model and its metrics."""
    return suggestions.suggest_shared_flags(
        Warehouse.scratch(spark), LEDGER.read(spark, data_dir), cutoff
    )


def learned_merchant_names(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Extract a clean merchant name from the bank description of each row that is new or has no merchant."""
    return suggestions.suggest_merchants(
        Warehouse.scratch(spark), LEDGER.read(spark, data_dir), cutoff
    )


def learned_spending_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, seed: int = SEED
) -> DataFrame:
    """Cluster households by spending profile and measure how typical each is of its segment."""
    return segment_households(LEDGER.read(spark, data_dir), segments, seed)


def learned_monthly_forecast(
    spark: SparkSession, data_dir: str, month: datetime.date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each household's spending per category for ``month``, as a suggested budget."""
    return forecast_month(LEDGER.read(spark, data_dir), month)


def learned_history_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link history rows that have no exact match to their most likely ledger rows."""
    return link_unmatched_history(
        HISTORY.read(spark, data_dir), LEDGER.read(spark, data_dir)
    )


def auto_itemize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest line items, with probabilities, for new purchases at payees the household has itemized before."""
    return propose_items(HISTORY.read(spark, data_dir), LEDGER.read(spark, data_dir))
