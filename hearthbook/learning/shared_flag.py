"""Prediction of whether a transaction is shared between partners.

The probability is a weighted mean of the "shared" rate observed for each of the transaction's features.
A feature's weight increases with its training row count and as its rate approaches 0 or 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    count_if,
    floor,
    isnotnull,
    least,
    lit,
    when,
)

from hearthbook.learning.clues import (
    WEIGHT_UNIT,
    clue,
    look_up_features,
    explode_features,
)
from hearthbook.schemas import BIGINT, layout

MODEL = layout(clue=BIGINT, weight=BIGINT, weight_for_shared=BIGINT)

# A feature seen in this many rows gets half its full weight.
_HALF_WEIGHT_ROWS = 20


def fit(examples: DataFrame) -> DataFrame:
    """Build the model table from rows with a known ``shared`` flag."""
    row_count = count("*")
    shared_rate = (count_if("shared") + 1) / (row_count + 2)
    weight = (
        row_count
        / (row_count + _HALF_WEIGHT_ROWS)
        / (4 * shared_rate * (1 - shared_rate)) ** 2
    )
    weight = least(weight, row_count) * WEIGHT_UNIT
    return (
        explode_features(examples, _build_features())
        .groupBy("clue")
        .agg(
            ceil(weight).alias("weight"),
            floor(weight * shared_rate).alias("weight_for_shared"),
        )
    )


def predict(model: DataFrame, df: DataFrame) -> DataFrame:
    """Return each row's ``predicted_shared`` and ``shared_probability`` (0.5 if it has no known features)."""
    key_cols = ["row_id", "household_id"]
    probability = coalesce(F.sum("weight_for_shared") / F.sum("weight"), lit(0.5))
    return (
        look_up_features(model, df, _build_features(), key_cols)
        .groupBy(*key_cols)
        .agg(
            probability.alias("shared_probability"),
            (probability >= 0.5).alias("predicted_shared"),
        )
    )


def _build_features() -> list[Column]:
    has_subcategory = isnotnull("subcategory")
    return [
        clue("category", "transaction_type", "category"),
        when(has_subcategory, clue("subcategory", "subcategory")),
        when(has_subcategory, clue("own subcategory", "household_id", "subcategory")),
        clue("own account", "household_id", "account_name", "transaction_owner"),
    ]
