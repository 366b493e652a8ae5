"""Size-bounded sampling for model training."""

from collections.abc import Hashable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    count_if,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from hearthbook.llm.tasks import stored, to_utf8
from hearthbook.operators.joins import lookup_join

# Prefilter rows to about this multiple of the sample size; otherwise every task would emit a full sample.
_OVERSAMPLING_FACTOR = 8


@dataclass(frozen=True)
class Sample:
    """Untruncated UTF-8 texts, their labels, and each sampled label's row count in the full dataset."""

    texts: list[bytes]
    labels: list[Hashable]
    label_rows: dict[Hashable, int]


def hash_sample(df: DataFrame, row_hash: Column, size: int) -> DataFrame:
    """Sample at most ``size`` rows by a 64-bit hash, so the result is independent of partitioning."""
    modulus = max(
        1,
        df.agg(approx_count_distinct(row_hash)).first()[0]
        // (_OVERSAMPLING_FACTOR * size),
    )
    return df.filter(pmod(row_hash, lit(modulus)) == 0).orderBy(row_hash).limit(size)


def draw_balanced_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Draw a class-balanced sample of at most ``max_rows`` distinct texts and ``max_bytes`` in total.

    ``labels`` must have ``doc_id`` and ``label`` columns. Texts are taken in hash order, approximately
    round-robin across labels, so rare labels are represented and the sample is independent of partitioning.
    Selection uses only hashes and sizes to avoid shuffling the corpus text.
    """
    texts_df = docs.select("doc_id", to_utf8("text").alias("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    sizes_df = texts_df.select(
        "doc_id", "text_hash", octet_length("text").alias("size")
    )
    labeled_df = sizes_df.join(
        labels.select("doc_id", "label").dropna(), "doc_id"
    ).drop("doc_id")
    text_counts_df = stored(
        labeled_df.groupBy(*labeled_df.columns).agg(count("*").alias("copies"))
    )
    within_limit = col("size") <= max_bytes
    label_counts_df = text_counts_df.groupBy("label").agg(
        F.sum("copies").alias("label_rows"),
        count_if(within_limit).alias("label_offers"),
    )
    candidates_df = lookup_join(
        text_counts_df.filter(within_limit), label_counts_df, ["label"]
    )
    # Estimate rank within a label as normalized hash times candidate count, to avoid sorting a label in one task.
    approx_rank = (col("text_hash") / 2.0**64 + 0.5) * (col("label_offers") - 1)
    prefiltered_df = candidates_df.filter(
        approx_rank <= _OVERSAMPLING_FACTOR * max_rows
    )
    selected, remaining_bytes = [], max_bytes
    for row in (
        prefiltered_df.orderBy(approx_rank, "text_hash", "label")
        .limit(max_rows)
        .collect()
    ):
        if row.size <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.size

    hashes = pa.table(
        {"text_hash": pa.array([row.text_hash for row in selected], pa.int64())}
    )
    hashes_df = broadcast(docs.sparkSession.createDataFrame(hashes))
    sampled_df = (
        texts_df.join(hashes_df, "text_hash", "left_semi")
        .select("text_hash", "text")
        .distinct()
    )
    text_by_hash = {text_hash: bytes(text) for text_hash, text in sampled_df.collect()}
    label_rows = {row.label: row.label_rows for row in selected}
    return Sample(
        [text_by_hash[row.text_hash] for row in selected],
        [row.label for row in selected],
        label_rows,
    )
