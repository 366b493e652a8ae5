"""Generate candidate pairs from MinHash signatures with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a key taken from a different offset in the signature. Similar
documents share long key prefixes, so they sort close together. The sort is range-partitioned,
which spreads even a very large group of near-duplicates over many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, concat, explode, lit, substring

from hearthbook.llm.arrays import splitmix64
from hearthbook.llm.tasks import Columns, map_batches

_LABEL_BYTES = 2
_SHINGLES_PER_BATCH = 512
_CANDIDATE_SCHEMA = (
    "doc_id long, other_id long, depth int, in_crowd boolean, crowded_region binary"
)


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters.

    A region (LSH bucket) is the set of documents that share a prefix in one tree. Two documents with
    similarity s share a region of ``min_depth`` labels in at least one tree with probability
    1 - (1 - s^min_depth)^trees; the defaults miss three pairs in a million at s = 0.8. A region with
    more than ``region_size`` documents is "crowded" and is split on longer prefixes, up to ``max_depth``.
    """

    trees: int = 24
    min_depth: int = 4
    max_depth: int = 12
    region_size: int = 6

    def __post_init__(self):
        if (
            not 1 <= self.min_depth <= self.max_depth <= self.trees * self.min_depth
            or self.region_size < 2
        ):
            raise ValueError(
                "need 1 <= min_depth <= max_depth <= trees * min_depth and region_size >= 2"
            )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return splitmix64(np.arange(1, self.trees * self.min_depth + 1))[
            :, None
        ] | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> bytes:
        """Compute the MinHash signature: one 16-bit label for each of ``trees * min_depth`` permutations."""
        batch_min_hashes = [
            (self._multipliers * shingles[start : start + _SHINGLES_PER_BATCH]).min(
                axis=1
            )
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH)
        ]
        return splitmix64(np.minimum.reduce(batch_min_hashes)).astype("<u2").tobytes()

    def search(self, signatures: DataFrame, threshold: float) -> DataFrame:
        """Find candidate pairs and crowded regions from (``doc_id``, ``n_shingles``, ``signature``) rows.

        Candidate rows have ``doc_id``, ``other_id``, ``depth`` (their common prefix length) and
        ``in_crowd``. Rows with a non-null ``crowded_region`` instead mark the document as a member of
        a region at ``min_depth`` whose pairs were not all emitted as candidates.
        """
        doubled_signature = concat("signature", "signature")
        keys = [
            concat(
                lit(tree.to_bytes(_LABEL_BYTES)),
                substring(
                    doubled_signature,
                    1 + tree * self.min_depth * _LABEL_BYTES,
                    self.max_depth * _LABEL_BYTES,
                ),
            )
            for tree in range(self.trees)
        ]
        leaves = signatures.select(
            "doc_id", "n_shingles", explode(array(*keys)).alias("key")
        )
        sorted_leaves = leaves.repartitionByRange("key", "doc_id").sortWithinPartitions(
            "key", "doc_id"
        )

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                yield from self._walk(batch, threshold)

        return map_batches(sorted_leaves, scan_partition, _CANDIDATE_SCHEMA)

    def _walk(self, leaves: pa.RecordBatch, threshold: float) -> Iterator[Columns]:
        doc_ids = leaves["doc_id"].to_numpy()
        shingle_counts = leaves["n_shingles"].to_numpy()
        keys = np.frombuffer(
            b"".join(leaves["key"].to_numpy(zero_copy_only=False)), "<u2"
        ).reshape(len(leaves), -1)
        # The first label is the tree index, so adjacent rows from different trees get a prefix length of -1.
        prefix_lengths = (
            np.logical_and.accumulate(keys[1:] == keys[:-1], axis=1).sum(axis=1) - 1
        )
        crowded_depths = self._crowded_depths(prefix_lengths)

        depths = prefix_lengths
        for distance in range(1, self.region_size):
            # Adjacent rows only need min_depth; other pairs must also match beyond their region's crowded depth.
            required_depth = (
                np.maximum(crowded_depths[: len(depths)] + 1, self.min_depth)
                if distance > 1
                else self.min_depth
            )
            left_idx = np.flatnonzero(depths >= required_depth)
            size_ratios = shingle_counts[left_idx] / shingle_counts[left_idx + distance]
            left_idx = left_idx[
                np.minimum(size_ratios, 1 / size_ratios) >= threshold - 1e-9
            ]
            # Shared boilerplate fills a region with false positives; filter them out by comparing deeper labels.
            match_rate = (
                keys[left_idx, self.min_depth :]
                == keys[left_idx + distance, self.min_depth :]
            ).mean(axis=1)
            left_idx = left_idx[
                (crowded_depths[left_idx] < self.min_depth)
                | (match_rate >= threshold**2)
            ]
            yield {
                "doc_id": np.minimum(doc_ids[left_idx], doc_ids[left_idx + distance]),
                "other_id": np.maximum(doc_ids[left_idx], doc_ids[left_idx + distance]),
                "depth": depths[left_idx],
                "in_crowd": crowded_depths[left_idx] >= self.min_depth,
                "crowded_region": pa.nulls(len(left_idx)),
            }
            depths = np.minimum(depths[:-1], prefix_lengths[distance:])

        # The first and last regions may cross a batch boundary, so treat them as crowded too.
        region_ids = np.concatenate([[0], np.cumsum(prefix_lengths < self.min_depth)])
        crowded_idx = np.flatnonzero(
            (crowded_depths >= self.min_depth)
            | (region_ids == 0)
            | (region_ids == region_ids[-1])
        )
        yield {
            "doc_id": doc_ids[crowded_idx],
            "other_id": pa.nulls(len(crowded_idx)),
            "depth": pa.nulls(len(crowded_idx)),
            "in_crowd": pa.nulls(len(crowded_idx)),
            "crowded_region": [
                prefix.tobytes() for prefix in keys[crowded_idx, : self.min_depth + 1]
            ],
        }

    def _crowded_depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Return the length of the longest prefix each leaf shares with at least ``region_size`` others."""
        padded = np.pad(prefix_lengths, self.region_size, constant_values=-1)
        window_prefix_lengths = sliding_window_view(padded, self.region_size).min(
            axis=1
        )
        return sliding_window_view(window_prefix_lengths, self.region_size + 1).max(
            axis=1
        )
