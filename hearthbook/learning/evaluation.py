"""Time-based train/test splitting and evaluation metrics."""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    floor,
    isnotnull,
    lit,
    sort_array,
    struct,
    try_divide,
    zeroifnull,
)

SCORE_BINS = 1_000


def split_train_test(
    ledger: DataFrame, cutoff: datetime.date, is_labelled: Column
) -> tuple[DataFrame, DataFrame]:
    """Split the ledger into a training set (labelled rows before ``cutoff``) and a test set (all other rows)."""
    is_train = (is_labelled & (col("transaction_date") < cutoff)).eqNullSafe(True)
    return ledger.filter(is_train), ledger.filter(~is_train)


def accuracy(predictions: DataFrame, truth: str, prediction: str) -> DataFrame:
    """Return one row with the count and accuracy of rows with a non-null ``truth``. Null predictions count as incorrect."""
    is_correct = col(prediction).eqNullSafe(col(truth)).cast("int")
    return predictions.filter(isnotnull(truth)).agg(
        count("*").alias("scored_rows"), avg(is_correct).alias("accuracy")
    )


def ranking_quality(predictions: DataFrame, truth: str, probability: str) -> DataFrame:
    """Return one row with the accuracy at a 0.5 threshold, the Brier score and the ROC AUC.

    AUC is approximated from a histogram of ``SCORE_BINS`` bins to avoid a global sort.
    """
    label, score = col(truth), col(probability)
    bins = (
        predictions.filter(label.isNotNull())
        .groupBy(floor(score * SCORE_BINS).alias("bin"))
        .agg(
            count_if(label).cast("double").alias("yes"),
            count_if(~label).cast("double").alias("no"),
            count_if((score >= 0.5) == label).alias("right"),
            F.sum((score - label.cast("int")) ** 2).alias("squared_error"),
        )
    )

    def accumulate_bin(acc: Column, next_bin: Column) -> Column:
        concordant_pairs = acc[1] + next_bin["yes"] * (acc[0] + next_bin["no"] / 2)
        return array(acc[0] + next_bin["no"], concordant_pairs)

    histogram = sort_array(collect_list(struct("bin", "yes", "no")))
    auc = try_divide(
        aggregate(histogram, lit([0.0, 0.0]), accumulate_bin)[1],
        F.sum("yes") * F.sum("no"),
    )
    scored_count = F.sum("yes") + F.sum("no")
    return bins.agg(
        zeroifnull(scored_count).cast("bigint").alias("scored_rows"),
        (F.sum("right") / scored_count).alias("accuracy"),
        (F.sum("squared_error") / scored_count).alias("brier_score"),
        auc.alias("roc_auc"),
    )
