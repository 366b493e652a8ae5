"""Pack tokenized documents into as few training sequences as possible, without unnecessary splits.

Documents are hash-partitioned by id and text into pools of bounded size, so each pool is a
representative sample of the corpus's document lengths. One task tokenizes and packs each pool. The
text is shuffled once, and the much larger token ids are never shuffled. A pool fills thousands of
sequences, so packing pools independently loses very little packing efficiency.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from hearthbook.llm.arrays import list_array, lengths_to_offsets, run_positions
from hearthbook.llm.bin_search import pack
from hearthbook.llm.tasks import (
    Columns,
    chunk_slices,
    materialize_id_filter,
    map_numbered_groups,
    num_parts,
    stored,
    estimate_text_bytes,
    to_utf8,
)
from hearthbook.llm.tokenizer import checksums, load_encoder

POOL_TEXT_BYTES = 12 << 20

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
_SEQUENCE_BITS = 32
_SEQUENCES_PER_BATCH = 256


def pack_documents(
    docs: DataFrame,
    vocabulary_file: str,
    end_id: int,
    capacity: int = 2048,
    with_ids: bool = True,
    pool_text_bytes: int = POOL_TEXT_BYTES,
) -> DataFrame:
    """Tokenize ``docs``, append ``end_id`` to each and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the others
    are full. Returns one row per piece: ``doc_id``, ``piece`` (0-based), ``start`` (within the document),
    ``length``, ``ids_crc32``, ``sequence_id``, ``offset`` (within the sequence, without gaps) and,
    if ``with_ids`` is set, ``ids``.

    A null or empty text is encoded as just ``end_id``. Every row is packed, even with a null or duplicate
    ``doc_id``. Pieces of equal length are ordered by id and text, so the result is deterministic.
    Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    texts = docs.select(col("doc_id").cast("long"), to_utf8("text").alias("text"))
    pooled_texts, num_pools = _assign_pools(texts, pool_text_bytes)
    pack_pool = partial(
        _pack_pool, vocabulary_file=vocabulary_file, end_id=end_id, capacity=capacity
    )
    return map_numbered_groups(
        pooled_texts,
        "pool",
        num_pools,
        pack_pool,
        _PIECE_SCHEMA + ", ids array<int>" * with_ids,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _assign_pools(texts: DataFrame, pool_text_bytes: int) -> tuple[DataFrame, int]:
    """Return the rows with a ``pool`` column, and the number of pools.

    Duplicate rows with enough total volume to skew a pool are distributed round-robin.
    """
    keyed_texts = texts.withColumn("key", xxhash64("doc_id", "text"))
    key_stats = stored(
        keyed_texts.groupBy("key").agg(
            estimate_text_bytes().alias("volume"), count("*").alias("copies")
        )
    )
    num_pools = num_parts(key_stats.agg(F.sum("volume")).first()[0], pool_text_bytes)
    skewed_keys = key_stats.filter(
        (col("copies") > 1) & (col("volume") > pool_text_bytes / 8)
    ).select("key")
    pooled_texts = keyed_texts.withColumn("pool", pmod("key", lit(num_pools)))
    if not skewed_keys.isEmpty():
        skewed_keys = materialize_id_filter(skewed_keys)
        # Sort so that a retried task assigns the duplicates to the same pools.
        skewed_rows = keyed_texts.join(
            skewed_keys, "key", "left_semi"
        ).sortWithinPartitions("key")
        round_robin_pool = pmod(
            F.hash(spark_partition_id()) + monotonically_increasing_id(), lit(num_pools)
        )
        pooled_texts = pooled_texts.join(skewed_keys, "key", "left_anti").unionByName(
            skewed_rows.withColumn("pool", round_robin_pool)
        )
    return pooled_texts.drop("key"), num_pools


def _pack_pool(
    pool: pa.Table, vocabulary_file: str, end_id: int, capacity: int
) -> Iterator[Columns]:
    pool = pool.take(
        pc.sort_indices(pool, [("doc_id", "ascending"), ("text", "ascending")])
    )
    doc_ids = pool["doc_id"].combine_chunks()
    doc_tokens: list[np.ndarray] = []
    for row_slice in chunk_slices(pool["text"]):
        token_ids, token_counts = load_encoder(vocabulary_file).encode(
            pool["text"][row_slice].to_pylist(), end_id
        )
        doc_tokens += np.split(token_ids, np.cumsum(token_counts)[:-1])
    doc_idx, piece_numbers, starts, lengths = _split_into_pieces(
        np.array([len(token_ids) for token_ids in doc_tokens]), capacity
    )

    next_sequence_id = pool["pool"][0].as_py() << _SEQUENCE_BITS
    for sequences in batched(pack(lengths.tolist(), capacity), _SEQUENCES_PER_BATCH):
        pieces = np.concatenate(sequences)
        sequence_numbers, positions = run_positions(
            [len(sequence) for sequence in sequences]
        )
        batch_offsets = lengths_to_offsets(lengths[pieces])[:-1]
        token_ids = np.concatenate(
            [
                doc_tokens[doc_idx[piece]][starts[piece] :][: lengths[piece]]
                for piece in pieces
            ]
        )
        yield {
            "doc_id": doc_ids.take(doc_idx[pieces]),
            "piece": piece_numbers[pieces],
            "start": starts[pieces],
            "length": lengths[pieces],
            "ids_crc32": checksums(token_ids, lengths[pieces]),
            "sequence_id": next_sequence_id + sequence_numbers,
            "offset": batch_offsets - batch_offsets[np.arange(len(pieces)) - positions],
            "ids": list_array(token_ids, lengths[pieces]),
        }
        next_sequence_id += len(sequences)


def _split_into_pieces(
    doc_lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's document index, piece number, start offset and length."""
    doc_idx, piece_numbers = run_positions(-(-doc_lengths // capacity))
    ends = (doc_lengths[doc_idx] - 1) % capacity + 1 + piece_numbers * capacity
    starts = np.maximum(ends - capacity, 0)
    return doc_idx, piece_numbers, starts, ends - starts
