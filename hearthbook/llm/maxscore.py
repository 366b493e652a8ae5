"""Exact top-k search by integer inner product with MaxScore (Turtle and Flood, 1995).

Each shard of vectors is an inverted index that stores every term's minimum and maximum weight, which
bound a query term's contribution to any score. Terms whose upper bounds sum to less than the k-th
best score are non-essential: they cannot put a vector in the top k on their own. Only the essential
terms' posting lists are traversed; the others are probed for vectors that can still reach the top k.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    forall,
    lit,
    map_from_entries,
    map_keys,
    map_values,
    pmod,
    struct,
    transform,
    xxhash64,
)

from hearthbook.llm.arrays import find_equal_runs, find_sorted
from hearthbook.llm.sharded_search import (
    BLOCK_QUERIES,
    deduplicate_by_id,
    search_shards,
)
from hearthbook.llm.tasks import Columns, num_parts

SHARD_POSTINGS = 600_000

# No partial sum of an inner product exceeds the larger squared norm, so scores fit in 64 bits.
_MAX_SQUARED_LENGTH = 2**61
_SEED_CANDIDATES_PER_HIT = 4


def quantize(vectors: DataFrame, scale: int) -> DataFrame:
    """Quantize (``vec_id``, ``embedding``) rows to (``vec_id``, ``weights``).

    ``weights`` maps each dimension to floor(``scale`` * component). A vector is dropped if it is null
    or has a component that is null, non-finite or too large after scaling.
    """
    components = col("embedding").cast("array<double>")
    weights = transform(
        components, lambda x, dimension: struct(dimension, floor(x * scale))
    )
    return vectors.filter(
        forall(components, lambda x: F.abs(x * scale) < math.sqrt(_MAX_SQUARED_LENGTH))
    ).select("vec_id", map_from_entries(weights).alias("weights"))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_postings: int = SHARD_POSTINGS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product, excluding the query's own id.

    Both inputs have ``vec_id`` and ``weights``, a map from integer terms to signed integer weights.
    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; ties go to the smaller id.
    Vectors that share no term with the query, including empty ones, score 0 and are still ranked.

    A row is dropped if its id, map or any weight is null, or its squared norm is at least 2^61.
    Rows are deduplicated by id. Other columns are ignored, and empty input gives an empty result.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    num_shards = num_parts(
        vectors.agg(F.sum(F.size("terms") + 1)).first()[0], shard_postings
    )
    index = vectors.withColumn("shard", pmod(xxhash64("vec_id"), lit(num_shards)))
    return search_shards(
        index,
        num_shards,
        queries,
        partial(_search_shard, k=k),
        "long",
        k,
        block_queries,
    )


class InvertedIndex:
    """Inverted index over one shard's vectors, which are identified by 0-based row index."""

    def __init__(
        self, size: int, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ):
        order = np.lexsort((rows, terms))
        order = order[weights[order] != 0]
        self._size = size
        self._rows = rows[order]
        self._weights = weights[order]
        starts, counts = find_equal_runs(terms[order])
        self._terms = terms[order[starts]]
        self._lists = [
            slice(start, start + count)
            for start, count in zip(starts.tolist(), counts.tolist())
        ]
        self._keys = np.repeat(np.arange(len(starts)), counts) * size + self._rows
        self._least = np.minimum.reduceat(self._weights, starts)
        self._greatest = np.maximum.reduceat(self._weights, starts)
        # Posting lists that cover most rows are also stored as dense arrays, to add and probe without a search.
        self._by_row = {
            list_id: self._probe(list_id, np.arange(size))
            for list_id in np.flatnonzero(2 * counts > size).tolist()
        }
        self.traversed = 0

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows for a query and their scores, breaking ties by smaller row index."""
        k = min(k, self._size)
        list_ids, weights, remaining_bounds = self._by_falling_bound(terms, weights)
        scores = np.zeros(self._size, np.int64)
        threshold = -math.inf
        num_essential = 0
        next_update = 1
        while (
            num_essential < len(list_ids)
            and remaining_bounds[num_essential] >= threshold
        ):
            self._traverse(list_ids[num_essential], weights[num_essential], scores)
            num_essential += 1
            # The threshold cannot end the traversal until some score exceeds the remaining terms' upper bound.
            if (
                num_essential >= next_update
                and num_essential < len(list_ids)
                and scores.max() > remaining_bounds[num_essential]
            ):
                next_update = 2 * num_essential
                threshold = max(
                    threshold,
                    self._kth_of_leaders(
                        scores, list_ids[num_essential:], weights[num_essential:], k
                    ),
                )

        rows = np.arange(self._size)
        for term_idx in range(num_essential, len(list_ids)):
            competitive_idx = np.flatnonzero(
                scores >= threshold - remaining_bounds[term_idx]
            )
            rows = rows[competitive_idx]
            dense_weights = self._by_row.get(list_ids[term_idx])
            row_weights = (
                self._probe(list_ids[term_idx], rows)
                if dense_weights is None
                else dense_weights[rows]
            )
            scores = scores[competitive_idx] + weights[term_idx] * row_weights
        candidate_idx = np.flatnonzero(scores >= threshold)
        top_idx = candidate_idx[np.argsort(-scores[candidate_idx], kind="stable")[:k]]
        return rows[top_idx], scores[top_idx]

    def _traverse(self, list_id: int, weight: int, scores: np.ndarray) -> None:
        postings = self._lists[list_id]
        if list_id in self._by_row:
            scores += weight * self._by_row[list_id]
        else:
            scores[self._rows[postings]] += weight * self._weights[postings]
        self.traversed += postings.stop - postings.start

    def _by_falling_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[int]]:
        """Return the query's posting list ids and weights by descending upper bound, and the bounds' suffix sums."""
        list_ids = find_sorted(self._terms, terms)
        contributes = (list_ids >= 0) & (weights != 0)
        list_ids = list_ids[contributes]
        weights = weights[contributes]
        bounds = np.maximum(
            weights
            * np.where(weights > 0, self._greatest[list_ids], self._least[list_ids]),
            0,
        )
        order = np.argsort(-bounds, kind="stable")
        remaining_bounds = np.cumsum(bounds[order][::-1].astype(object))[::-1]
        return (
            list_ids[order],
            weights[order],
            [min(total, 2 * _MAX_SQUARED_LENGTH) for total in remaining_bounds],
        )

    def _kth_of_leaders(
        self, scores: np.ndarray, list_ids: np.ndarray, weights: np.ndarray, k: int
    ) -> int:
        """Compute a lower bound on the final k-th score by fully scoring the rows with the best partial scores."""
        num_candidates = min(_SEED_CANDIDATES_PER_HIT * k, self._size)
        top_rows = np.argpartition(scores, -num_candidates)[-num_candidates:]
        return int(
            np.sort(
                scores[top_rows] + weights @ self._probe(list_ids[:, None], top_rows)
            )[-k]
        )

    def _probe(self, list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up the rows' weights in the posting lists by binary search, returning 0 where absent."""
        positions = find_sorted(self._keys, list_ids * self._size + rows)
        return np.where(positions >= 0, self._weights[positions], 0)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    weights = col("weights").cast("map<long, long>")
    squared_length = aggregate(
        "weights", lit(0.0), lambda acc, weight: acc + F.pow(weight, 2)
    )
    return (
        vectors.select(
            col("vec_id").cast("long"), map_keys(weights), map_values(weights)
        )
        .toDF("vec_id", "terms", "weights")
        .filter(col("vec_id").isNotNull() & (squared_length < _MAX_SQUARED_LENGTH))
        .withColumn("content_hash", xxhash64("terms", "weights"))
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> Iterator[Columns]:
    shard, block = deduplicate_by_id(shard, "vec_id"), deduplicate_by_id(
        block, "query_id"
    )
    terms, weights = (
        pc.list_flatten(shard[name]).to_numpy() for name in ("terms", "weights")
    )
    index = InvertedIndex(
        len(shard), pc.list_parent_indices(shard["terms"]).to_numpy(), terms, weights
    )
    vec_ids = shard["vec_id"].to_numpy()
    hits: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    for query_id, *query in zip(
        block["query_id"].to_pylist(),
        block["terms"].to_numpy(),
        block["weights"].to_numpy(),
    ):
        rows, scores = index.best(*query, k + (query_id in vec_ids))
        non_self_idx = np.flatnonzero(vec_ids[rows] != query_id)[:k]
        hits["query_id"] += [query_id] * len(non_self_idx)
        hits["vec_id"] += vec_ids[rows[non_self_idx]].tolist()
        hits["score"] += scores[non_self_idx].tolist()
    yield hits
