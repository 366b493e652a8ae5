"""Approximate maximum inner product search with a permutation index (Amato and Savino, 2008).

A vector is represented by its nearest pivots in order, and is added to each one's posting list.
Vectors with similar pivot rankings are close, so a query ranks a shard by Spearman's footrule
distance between the rankings and computes exact scores for the top fraction only.

Pivot rankings are independent of a vector's norm. Each shard therefore holds vectors of
nearly equal norm, among which the nearest direction has the largest inner product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    exists,
    forall,
    pmod,
    xxhash64,
)

from hearthbook.llm.arrays import list_array, run_positions
from hearthbook.llm.sharded_search import (
    BLOCK_QUERIES,
    deduplicate_by_id,
    search_shards,
)
from hearthbook.llm.tasks import Columns, map_batches, stored
from hearthbook.llm.training_sample import hash_sample

SHARD_VECTORS = 8192

_BANDS_PER_DOUBLING = 4
# Footrule distances that differ by less than this fraction of the maximum distance are treated as ties.
_BLUR = 0.06
_QUERIES_PER_BATCH = 128
_VECTORS_PER_BATCH = 2048


@dataclass(frozen=True)
class PermutationIndex:
    """``entries`` has one row per vector, with ``vec_id``, ``embedding``, ordered ``nearest_pivots`` and ``shard``."""

    entries: DataFrame
    shards: int
    pivots: np.ndarray
    prefix_length: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_fraction: float = 0.1,
        min_reranked: int = 300,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Find the approximate top ``k`` for each row of ``queries`` (``vec_id``, ``embedding``), excluding its own id.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact inner product in
        double precision. Ties go to the smaller id, and a query gets fewer rows only if there are
        fewer vectors. Each shard reranks ``rerank_fraction`` of its vectors by exact score: at least
        ``min_reranked``, and more if many are nearly tied. Invalid and duplicate queries are handled as in
        :func:`build_index`.
        """
        encoded_queries = _describe(
            _filter_valid_vectors(queries), self.pivots, self.prefix_length
        ).withColumnRenamed("vec_id", "query_id")
        search_fn = partial(
            _search_shard,
            k=k,
            pivots=len(self.pivots),
            share=rerank_fraction,
            least=max(min_reranked, k + 1),
        )
        return search_shards(
            self.entries,
            self.shards,
            stored(encoded_queries),
            search_fn,
            "double",
            k,
            block_queries,
        )


def build_index(
    vectors: DataFrame,
    pivots: int = 512,
    prefix_length: int = 128,
    shard_vectors: int = SHARD_VECTORS,
) -> PermutationIndex:
    """Index every row of ``vectors`` (``vec_id``, ``embedding``). Pivots come from a sample of 4 x ``pivots`` rows.

    A row is dropped if its id is null, or its vector is null, empty, zero or has a null or
    non-finite component. Shorter vectors are zero-padded, and rows with duplicate ids count
    once. Other columns are ignored. Empty input produces an index that returns no results.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    pivot_vectors = _choose_pivots(valid_vectors, pivots)
    prefix_length = min(prefix_length, len(pivot_vectors))
    entries = stored(_describe(valid_vectors, pivot_vectors, prefix_length))

    # Doubles span about 2,100 powers of two, which bounds the number of bands for any input.
    bands = entries.groupBy("band").agg(
        ceil(count("*") / shard_vectors).alias("band_shards")
    )
    bands = stored(
        bands.withColumn(
            "shards_so_far", F.sum("band_shards").over(Window.orderBy("band"))
        )
    )
    shard = col("shards_so_far") - 1 - pmod(xxhash64("vec_id"), col("band_shards"))
    entries = entries.join(broadcast(bands), "band").select(
        *entries.columns, shard.alias("shard")
    )
    return PermutationIndex(
        entries,
        bands.agg(F.max("shards_so_far")).first()[0] or 1,
        pivot_vectors,
        prefix_length,
    )


class InvertedFiles:
    """Posting lists for one shard: for each pivot, the vectors whose prefix contains it and its rank weight in each."""

    def __init__(self, nearest_pivots: np.ndarray, pivots: int):
        self._size, self._prefix_length = nearest_pivots.shape
        order = np.argsort(nearest_pivots.ravel(), kind="stable")
        split_points = np.searchsorted(
            nearest_pivots.ravel()[order], np.arange(1, pivots)
        )
        self._sum_type = np.min_scalar_type(
            self._prefix_length * (self._prefix_length + 1)
        )
        self._rows = np.split(order // self._prefix_length, split_points)
        self._leads = np.split(
            self._prefix_length - order % self._prefix_length, split_points
        )

    def nearest(
        self, query_pivots: np.ndarray, num_candidates: int, k: int
    ) -> list[np.ndarray]:
        """Return each query's ``num_candidates`` nearest rows by footrule distance, plus near-ties with the ``k``-th.

        Pivot rankings in a dense cluster are too similar to tell apart, so the whole cluster is returned.
        """
        distances = self.footrule_distances(query_pivots)
        sorted_distances = np.sort(distances, axis=1).astype(np.int64)
        tolerance = _BLUR * self._prefix_length * (self._prefix_length + 1)
        thresholds = np.maximum(
            sorted_distances[:, :num_candidates][:, -1],
            sorted_distances[:, : k + 1][:, -1] + int(tolerance),
        )
        return [
            np.flatnonzero(row <= threshold)
            for row, threshold in zip(distances, thresholds.tolist())
        ]

    def footrule_distances(self, query_pivots: np.ndarray) -> np.ndarray:
        """Return a (queries, vectors) matrix of summed rank differences, ranking absent pivots just after the prefix.

        A pivot's weight (``_leads``) is the prefix length minus its 0-based rank. The distance is that of
        disjoint prefixes minus twice the smaller weight of every shared pivot.
        """
        query_weights = np.zeros((len(self._rows), len(query_pivots)), self._sum_type)
        query_weights[query_pivots, np.arange(len(query_pivots))[:, None]] = np.arange(
            self._prefix_length, 0, -1
        )
        overlap = np.zeros((self._size, len(query_pivots)), self._sum_type)
        all_weights = np.arange(self._prefix_length + 1, dtype=self._sum_type)[:, None]
        for pivot in np.unique(query_pivots):
            sums = np.minimum(all_weights, query_weights[pivot]).take(
                self._leads[pivot], axis=0
            )
            sums += overlap.take(self._rows[pivot], axis=0)
            overlap[self._rows[pivot]] = sums
        return self._prefix_length * (
            self._prefix_length + 1
        ) - 2 * np.ascontiguousarray(overlap.T)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    ).filter(
        col("vec_id").isNotNull()
        & forall("embedding", lambda x: F.abs(x) < math.inf)
        & exists("embedding", lambda x: x != 0)
    )


def _choose_pivots(valid_vectors: DataFrame, pivots: int) -> np.ndarray:
    """Choose unit-length pivots from a sample by farthest-first traversal.

    Random selection would put many redundant pivots in the same dense cluster.
    """
    sample = hash_sample(valid_vectors, xxhash64("vec_id"), 4 * pivots).toArrow()
    unit_vectors = np.unique(
        _normalize(_to_padded_matrix(sample["embedding"]))[0], axis=0
    )
    selected = []
    max_similarity = np.full(len(unit_vectors), -np.inf)
    for _ in range(min(pivots, len(unit_vectors))):
        selected.append(unit_vectors[max_similarity.argmin()])
        max_similarity = np.maximum(max_similarity, unit_vectors @ selected[-1])
    return np.array(selected or [[1.0]])


def _describe(
    valid_vectors: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in pa.table(batch).to_batches(_VECTORS_PER_BATCH):
                unit_vectors, log_norms = _normalize(
                    _to_padded_matrix(chunk["embedding"], pivots.shape[1])
                )
                nearest = np.argsort(
                    -unit_vectors[:, : pivots.shape[1]] @ pivots.T, axis=1
                )[:, :prefix_length]
                yield {
                    **dict(zip(chunk.column_names, chunk.columns)),
                    "nearest_pivots": list_array(
                        nearest.ravel(), [prefix_length] * len(chunk)
                    ),
                    "band": np.rint(log_norms * _BANDS_PER_DOUBLING).astype(np.int32),
                }

    schema = "vec_id long, embedding array<double>, content_hash long, nearest_pivots array<short>, band int"
    return map_batches(
        valid_vectors.withColumn("content_hash", xxhash64("embedding")),
        encode_batches,
        schema,
    )


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 1
) -> np.ndarray:
    """Convert an Arrow list array to a zero-padded matrix with one row per list."""
    lengths = np.asarray(pc.list_value_length(lists))
    values = np.asarray(pc.list_flatten(lists))
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[run_positions(lengths)] = values
    return matrix


def _normalize(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalized rows and the log2 of each row's norm, avoiding overflow and underflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    norms = np.linalg.norm(matrix / max_abs, axis=1, keepdims=True)
    return matrix / max_abs / norms, (np.log2(max_abs) + np.log2(norms)).ravel()


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, pivots: int, share: float, least: int
) -> Iterator[Columns]:
    shard = deduplicate_by_id(shard, "vec_id")
    block = deduplicate_by_id(block, "query_id")
    vec_ids = shard["vec_id"].to_numpy()
    vectors = _to_padded_matrix(shard["embedding"])
    inverted_index = InvertedFiles(_to_padded_matrix(shard["nearest_pivots"]), pivots)
    num_candidates = max(least, math.ceil(share * len(shard)))
    dim = vectors.shape[1]
    for batch in block.to_batches(_QUERIES_PER_BATCH):
        candidates = inverted_index.nearest(
            _to_padded_matrix(batch["nearest_pivots"]), num_candidates, k
        )
        hits: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        for query_id, query, rows in zip(
            batch["query_id"].to_pylist(),
            _to_padded_matrix(batch["embedding"], dim),
            candidates,
        ):
            rows = rows[vec_ids[rows] != query_id]
            # Unlike a matrix product, einsum sums every row in the same order, so duplicate vectors tie exactly.
            scores = np.einsum("ij,j->i", vectors[rows], query[:dim])
            top_k = np.argsort(-scores, kind="stable")[:k]
            hits["query_id"] += [query_id] * len(top_k)
            hits["vec_id"] += vec_ids[rows[top_k]].tolist()
            hits["score"] += scores[top_k].tolist()
        yield hits
