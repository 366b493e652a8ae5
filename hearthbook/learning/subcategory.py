"""Subcategory prediction, trained on user-assigned labels and never on the bank's.

Each feature of a transaction votes for its most frequent label. Votes are weighted by the square of
that label's share, so one discriminative word outweighs several generic ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, size, when, zeroifnull

from hearthbook.functions.columns import weighted_mode
from hearthbook.learning.clues import (
    WEIGHT_UNIT,
    clue,
    look_up_features,
    explode_features,
    amount_bucket,
)
from hearthbook.schemas import BIGINT, TEXT, layout

MODEL = layout(clue=BIGINT, label=TEXT, vote=BIGINT)

# Smoothing term added to the vote total to keep confidence low when there is little evidence.
_DOUBT = WEIGHT_UNIT // 5


def fit(examples: DataFrame) -> DataFrame:
    """Build the model table from rows with a trusted ``subcategory``."""
    share = F.max("count") / (F.sum("count") + 1)
    return (
        explode_features(examples, [*_build_features(), clue("any")])
        .groupBy("clue", "subcategory")
        .count()
        .groupBy("clue")
        .agg(
            weighted_mode("subcategory", "count").alias("label"),
            ceil(share * share * WEIGHT_UNIT).alias("vote"),
        )
    )


def predict(model: DataFrame, df: DataFrame) -> DataFrame:
    """Each row's ``predicted_subcategory`` and ``confidence``. Without any known clue it is the commonest label."""
    key_cols = ["row_id", "household_id"]
    fallback = model.filter(col("clue") == clue("any")).agg(F.min("label")).scalar()
    votes = look_up_features(model, df, _build_features(), key_cols)
    confidence = F.max("votes") / (F.sum("votes") + _DOUBT)
    return (
        votes.groupBy(*key_cols, "label")
        .agg(zeroifnull(F.sum("vote")).alias("votes"))
        .groupBy(*key_cols)
        .agg(
            weighted_mode("label", "votes").alias("label"),
            confidence.alias("confidence"),
        )
        .select(
            *key_cols,
            coalesce("label", fallback).alias("predicted_subcategory"),
            "confidence"
        )
    )


def _build_features() -> list[Column]:
    fallback_account = when(size("words") == 0, col("account_name"))
    return [
        clue("size", "transaction_type", amount_bucket("amount")),
        clue("own amount", "household_id", "transaction_type", "amount"),
        clue("own payee", "household_id", "words", fallback_account),
    ]
