"""Candidate generation for passage matching: pair each document segment with the earlier segments to compare.

Comparing every document with every shard would be quadratic. Instead, each window of words gets a
64-bit fingerprint, and a segment (a fixed number of consecutive window starts) is routed to the
segment of an earlier document with the same fingerprint.

Fingerprints are shuffled in compressed blocks, at about nine bytes each. Every text chunk and bucket
deduplicates locally: it emits routes for its duplicates and forwards each fingerprint only for its
earliest document. Even a passage in a third of all documents therefore reaches its bucket once per chunk.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from hearthbook.llm.arrays import (
    compress,
    decompress,
    find_equal_runs,
    ngram_hashes,
    run_positions,
)
from hearthbook.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    map_numbered_groups,
    num_parts,
    text_chunks,
    estimate_text_bytes,
)
from hearthbook.llm.words import word_hashes

SEGMENT_WINDOWS = 64
BUCKET_TEXT_BYTES = 4 << 20
FAN_OUT = 1024

_CHUNK_BYTES = 2 << 20
_BUCKETS_PER_TASK = 3
_ROUTE_COLUMNS = ("doc_id", "segment", "source_id", "source_segment")
_BLOCK_SCHEMA = (
    "bucket int, fingerprints binary, doc_steps binary, segments binary, routes binary"
)


class _Windows(NamedTuple):
    fingerprints: np.ndarray
    doc_ids: np.ndarray
    segments: np.ndarray

    def take(self, indices: np.ndarray) -> "_Windows":
        return _Windows(*(column[indices] for column in self))


def find_routes(
    texts: DataFrame,
    window: int,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return distinct (``doc_id``, ``segment``, ``source_id``, ``source_segment``) routes.

    Expects non-null ids and UTF-8 texts. Every window that also occurs in a document with a smaller id
    has a route to such an occurrence. A corpus that needs more than ``fan_out`` buckets is partitioned
    in several stages, so blocks stay large.
    """
    buckets = num_parts(texts.agg(estimate_text_bytes()).first()[0], bucket_text_bytes)
    num_stages = max(1, math.ceil(math.log(buckets, fan_out)))
    split_factor = math.ceil(buckets ** (1 / num_stages))
    bucket_counts = [split_factor**stage for stage in range(1, num_stages + 1)]

    # Sort deterministically so that a retried task produces the same chunks, and so the same blocks.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    blocks = map_batches(
        sorted_texts,
        partial(_build_fingerprint_blocks, window=window, buckets=bucket_counts[0]),
        _BLOCK_SCHEMA,
    )
    for bucket_count in bucket_counts[1:]:
        salted = blocks.withColumn(
            "salt",
            pmod(xxhash64("fingerprints", "doc_steps", "routes"), lit(split_factor)),
        )
        blocks = map_groups(
            salted,
            ["bucket", "salt"],
            partial(_split_blocks, buckets=bucket_count),
            _BLOCK_SCHEMA,
        )
    schema = ", ".join(f"{name} long" for name in _ROUTE_COLUMNS)
    return map_numbered_groups(
        blocks,
        "bucket",
        bucket_counts[-1],
        _find_bucket_routes,
        schema,
        _BUCKETS_PER_TASK,
    ).distinct()


def _build_fingerprint_blocks(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[Columns]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        hashes = [word_hashes(text) for text in chunk["text"].to_pylist()]
        lengths = np.array([len(doc_hashes) for doc_hashes in hashes])
        rows, positions = run_positions(lengths)
        starts = np.flatnonzero(positions + window <= lengths[rows])
        fingerprints = ngram_hashes(np.concatenate(hashes), window)[starts]
        segments = (positions[starts] // SEGMENT_WINDOWS).astype(np.int32)
        earliest, routes = _route_duplicate_windows(
            _Windows(fingerprints, chunk["doc_id"].to_numpy()[rows[starts]], segments)
        )
        yield _to_blocks(earliest, routes, buckets)


def _split_blocks(blocks: pa.Table, buckets: int) -> Iterator[Columns]:
    yield _to_blocks(*_merge_blocks(blocks), buckets)


def _find_bucket_routes(blocks: pa.Table) -> Iterator[Columns]:
    _, routes = _merge_blocks(blocks)
    yield dict(zip(_ROUTE_COLUMNS, routes.T))


def _route_duplicate_windows(windows: _Windows) -> tuple[_Windows, np.ndarray]:
    """Return each fingerprint's windows in its earliest document, and the routes to them from later documents."""
    order = np.argsort(windows.fingerprints)
    starts, counts = find_equal_runs(windows.fingerprints[order])
    doc_ids = windows.doc_ids[order]
    in_first_doc = doc_ids == np.repeat(np.minimum.reduceat(doc_ids, starts), counts)
    source_indices = np.empty_like(order)
    source_indices[order] = np.repeat(
        np.minimum.reduceat(np.where(in_first_doc, order, len(order)), starts), counts
    )

    is_duplicate = windows.doc_ids > windows.doc_ids[source_indices]
    duplicate_indices = np.flatnonzero(is_duplicate)
    duplicates = windows.take(duplicate_indices)
    sources = windows.take(source_indices[duplicate_indices])
    routes = np.column_stack(
        [duplicates.doc_ids, duplicates.segments, sources.doc_ids, sources.segments]
    )
    is_new_route = np.ones(len(routes), bool)
    is_new_route[1:] = (routes[1:] != routes[:-1]).any(axis=1)
    return windows.take(np.flatnonzero(~is_duplicate)), routes[is_new_route]


def _to_blocks(windows: _Windows, routes: np.ndarray, buckets: int) -> Columns:
    """Partition windows by fingerprint into one block per non-empty bucket, spreading resolved routes evenly."""
    bucket_ids = (windows.fingerprints % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, counts = find_equal_runs(bucket_ids[order])
    partitions = [
        windows.take(order[start : start + count])
        for start, count in zip(starts, counts)
    ]
    return {
        "bucket": bucket_ids[order[starts]],
        "fingerprints": [partition.fingerprints.tobytes() for partition in partitions],
        "doc_steps": [
            compress(np.diff(partition.doc_ids, prepend=0)) for partition in partitions
        ],
        "segments": [compress(partition.segments) for partition in partitions],
        "routes": [
            compress(routes[i :: len(partitions)].ravel())
            for i in range(len(partitions))
        ],
    }


def _merge_blocks(blocks: pa.Table) -> tuple[_Windows, np.ndarray]:
    def decompress_column(column: str, dtype: type) -> list[np.ndarray]:
        return [decompress(frame, dtype) for frame in blocks[column].to_pylist()]

    windows = _Windows(
        np.frombuffer(b"".join(blocks["fingerprints"].to_pylist()), np.uint64),
        np.concatenate(
            [np.cumsum(deltas) for deltas in decompress_column("doc_steps", np.int64)]
        ),
        np.concatenate(decompress_column("segments", np.int32)),
    )
    earliest, new_routes = _route_duplicate_windows(windows)
    resolved_routes = np.concatenate(decompress_column("routes", np.int64)).reshape(
        -1, len(_ROUTE_COLUMNS)
    )
    return earliest, np.concatenate([resolved_routes, new_routes])
