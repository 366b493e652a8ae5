"""Exact candidate generation for a set similarity join across different components.

Shingles are sorted by ascending frequency. Two similar sets must share a shingle in their prefixes,
with enough shingles remaining after it in both (the prefix and positional filters of Xiao et al.,
2008). Boilerplate sorts last, so it generates no candidate pairs.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, struct

from hearthbook.llm.tasks import Columns, map_batches, sum_counts, text_chunks
from hearthbook.operators.joins import lookup_join

_FREQUENCY_SLOTS = 1 << 21
_PARITY_WORDS = 16
_POSTING_SCHEMA = (
    "doc_id long, size long, shingle long, reach long, parities array<long>"
)


def build_prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build a posting for each prefix shingle, i.e. any that could be a set's first overlap with a similar set.

    Each posting has ``doc_id``, ``size``, ``shingle``, ``reach`` and ``parities``. ``reach`` is the
    maximum size of a set that still meets the threshold if all shingles from this one on are shared.
    ``parities`` is a bitmap with one bit per hash slot, set if the slot holds an odd number of the
    set's shingles. Any consistent global ordering is correct, so frequencies are approximated with
    a fixed-size table of hashed counts.
    """
    counts = sum_counts(sets.select("shingles"), _frequency_slots, _FREQUENCY_SLOTS)
    frequencies = sets.sparkSession.sparkContext.broadcast(counts.astype(np.float32))

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in text_chunks(batches):
            shingle_sets = [
                np.frombuffer(packed, np.int64) for packed in chunk["text"].to_pylist()
            ]
            prefixes = [
                _compute_prefix(shingles, frequencies.value, threshold)
                for shingles in shingle_sets
            ]
            row_indices = np.repeat(
                np.arange(len(chunk)), [prefix.shape[1] for prefix in prefixes]
            )
            yield {
                "doc_id": chunk["doc_id"].take(row_indices),
                "size": np.array([len(shingles) for shingles in shingle_sets])[
                    row_indices
                ],
                **dict(zip(("shingle", "reach"), np.hstack(prefixes))),
                "parities": pa.array(map(_parity_bitmap, shingle_sets)).take(
                    row_indices
                ),
            }

    return map_batches(
        sets.withColumnRenamed("shingles", "text"), generate_postings, _POSTING_SCHEMA
    )


def find_candidate_component_pairs(postings: DataFrame) -> DataFrame:
    """Return the component pairs (``small``, ``large``) that pass the size filter for each ``shingle``.

    Postings are aggregated by component first, so members of the same component are never paired.
    """
    representative = max_by("doc_id", struct(col("reach") - col("size"), "doc_id"))
    component_stats = (
        postings.groupBy("shingle", "component_id")
        .agg(count("*"), F.min("size"), F.max("reach"), representative)
        .toDF("shingle", "component_id", "members", "size", "reach", "leader")
        .select(
            "shingle",
            struct("members", "component_id", "size", "reach", "leader").alias("one"),
        )
    )
    # The smaller of two similar sets always has reach >= size at their first shared shingle.
    index_side = component_stats.filter("one.reach >= one.size").withColumnRenamed(
        "one", "other"
    )
    pairs = lookup_join(component_stats, index_side, ["shingle"]).filter(
        "one.component_id != other.component_id"
    )
    return (
        pairs.filter(_passes_size_filter("one", "other"))
        .selectExpr(
            "shingle", "least(one, other) AS small", "greatest(one, other) AS large"
        )
        .distinct()
    )


def select_representative_pairs(component_pairs: DataFrame) -> DataFrame:
    """Return the most promising document pair (``one``, ``other``) where both components have multiple members."""
    return (
        component_pairs.filter("small.members > 1")
        .selectExpr("small.leader AS one", "large.leader AS other")
        .distinct()
    )


def expand_member_pairs(
    component_pairs: DataFrame, postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Expand component pairs into all candidate document pairs (``one``, ``other``).

    The Hamming distance between parity bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes et al., 2020). The bound is evaluated inside the join, so pairing an outlier
    with a very large component produces almost no rows.
    """

    def join_members(df: DataFrame, side: str, alias: str) -> DataFrame:
        join_keys = ["shingle", "component_id"]
        member = struct("doc_id", "size", "reach", "parities").alias(alias)
        return lookup_join(
            df.withColumn("component_id", df[side]["component_id"]),
            postings.select(*join_keys, member),
            join_keys,
        )

    small_members = join_members(component_pairs, "small", "one").filter(
        _passes_size_filter("one", "large")
    )
    hamming_distance = expr(
        " + ".join(
            f"bit_count(one.parities[{n}] ^ other.parities[{n}])"
            for n in range(_PARITY_WORDS)
        )
    )
    num, denom = threshold.as_integer_ratio()
    return (
        join_members(small_members, "large", "other")
        .filter(_passes_size_filter("one", "other"))
        .filter(
            hamming_distance.cast("long") * (denom + num)
            <= (col("one.size") + col("other.size")) * (denom - num)
        )
        .selectExpr("one.doc_id AS one", "other.doc_id AS other")
        .distinct()
    )


def _passes_size_filter(left: str, right: str) -> Column:
    return expr(f"{left}.size <= {right}.reach AND {right}.size <= {left}.reach")


def _compute_prefix(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a two-row array: the prefix shingles with frequency above 1, and the ``reach`` of each."""
    num, denom = threshold.as_integer_ratio()
    counts = frequencies[shingles % _FREQUENCY_SLOTS]
    order = np.argsort(counts, kind="stable")
    max_match_sizes = np.arange(len(shingles), 0, -1) * (num + denom) // num - len(
        shingles
    )
    return np.stack([shingles[order], max_match_sizes])[
        :, (max_match_sizes * denom >= len(shingles) * num) & (counts[order] > 1)
    ]


def _parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    num_slots = 64 * _PARITY_WORDS
    return np.packbits(np.bincount(shingles % num_slots, minlength=num_slots) % 2).view(
        np.int64
    )


def _frequency_slots(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64) % _FREQUENCY_SLOTS
