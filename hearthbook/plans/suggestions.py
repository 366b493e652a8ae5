"""Jobs that train a model, save it with its suggestions, and report metrics on a time-based holdout set."""

import datetime
import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from hearthbook.functions.text import tidy
from hearthbook.learning import merchants, shared_flag, subcategory
from hearthbook.learning.evaluation import accuracy, ranking_quality, split_train_test
from hearthbook.session import wider_shuffles
from hearthbook.sources.warehouse import TableSpec, Warehouse

SUBCATEGORY_MODEL = TableSpec("models.subcategory", subcategory.MODEL)
SHARED_FLAG_MODEL = TableSpec("models.shared_flag", shared_flag.MODEL)

ROWS_PER_TASK = 500_000


def suggest_subcategories(
    warehouse: Warehouse, ledger: DataFrame, taxonomy: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Train on rows before ``cutoff`` whose subcategory is in the taxonomy, and predict one for the remaining rows."""
    labeled = ledger.join(
        taxonomy.selectExpr("subcategory", "subcategory AS listed_label"),
        "subcategory",
        "left",
    )
    train_df, test_df = split_train_test(labeled, cutoff, isnotnull("listed_label"))
    with _scale_shuffle_partitions(ledger):
        warehouse.table(SUBCATEGORY_MODEL).replace(subcategory.fit(train_df))
        suggestions = warehouse.report(
            "subcategory_suggestions", apply_subcategory_model(warehouse, test_df)
        )
        eval_df = _with_ground_truth(suggestions, test_df, "listed_label", cutoff)
        warehouse.report(
            "subcategory_accuracy",
            accuracy(eval_df, "listed_label", "predicted_subcategory"),
        )
    return suggestions


def apply_subcategory_model(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Predict subcategories for newly loaded rows using the saved model."""
    return subcategory.predict(warehouse.table(SUBCATEGORY_MODEL).read(), df)


def suggest_shared_flags(
    warehouse: Warehouse, ledger: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Train on rows before ``cutoff`` with a non-null ``shared`` flag, and predict it for the remaining rows."""
    train_df, test_df = split_train_test(ledger, cutoff, isnotnull("shared"))
    with _scale_shuffle_partitions(ledger):
        model = warehouse.table(SHARED_FLAG_MODEL).replace(shared_flag.fit(train_df))
        suggestions = warehouse.report(
            "shared_flag_suggestions", shared_flag.predict(model, test_df)
        )
        eval_df = _with_ground_truth(suggestions, test_df, "shared", cutoff)
        warehouse.report(
            "shared_flag_quality",
            ranking_quality(eval_df, "shared", "shared_probability"),
        )
    return suggestions


def suggest_merchants(
    warehouse: Warehouse, ledger: DataFrame, cutoff: datetime.date
) -> DataFrame:
    """Train on user-entered merchants before ``cutoff``, and predict one for the remaining rows with a description."""
    with_description = ledger.filter("original_description IS NOT NULL")
    train_df, test_df = split_train_test(
        with_description, cutoff, col("merchant").rlike("[^ ]")
    )
    with _scale_shuffle_partitions(ledger):
        suggestions = warehouse.report(
            "merchant_suggestions", merchants.predict(merchants.fit(train_df), test_df)
        )
        eval_df = _with_ground_truth(
            suggestions,
            test_df.withColumn("merchant", tidy("merchant")),
            "merchant",
            cutoff,
        )
        warehouse.report(
            "merchant_accuracy", accuracy(eval_df, "merchant", "predicted_merchant")
        )
    return suggestions


def _scale_shuffle_partitions(ledger: DataFrame) -> AbstractContextManager[None]:
    """Scale shuffle partitions with the ledger's row count, since models and suggestions grow with it."""
    return wider_shuffles(
        ledger.sparkSession, math.ceil(ledger.count() / ROWS_PER_TASK)
    )


def _with_ground_truth(
    suggestions: DataFrame, df: DataFrame, label_col: str, cutoff: datetime.date
) -> DataFrame:
    holdout_df = df.filter((col("transaction_date") >= cutoff) & isnotnull(label_col))
    return suggestions.join(holdout_df.select("row_id", label_col), "row_id")
