"""On-disk storage for a tokenized corpus, with each shard compressed as a Re-Pair grammar.

A store is a directory containing two Parquet tables:

``shards``  One row per run of consecutive documents: their ids, their token counts and the grammar.
            ``left``, ``right``, ``expansion_lengths`` and ``sequence`` are int32 arrays serialized
            by :func:`hearthbook.llm.arrays.compress`. Files and rows are sorted by ``doc_id``.
``parts``   One row per file, with the cumulative token count of all preceding files.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from hearthbook.llm.arrays import compress, decompress, list_array, lengths_to_offsets
from hearthbook.llm.pair_grammar import Grammar, build_grammar
from hearthbook.llm.tasks import Columns, map_batches, text_chunks, to_utf8
from hearthbook.llm.tokenizer import checksums, load_encoder

SHARD_TEXT_BYTES = 1 << 20

_GRAMMAR_ARRAYS = ("left", "right", "expansion_lengths", "sequence")
_SHARD_SCHEMA = (
    "part int, start_in_part long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "first_rule int, left binary, right binary, expansion_lengths binary, sequence binary"
)
# Rows are large, so the Parquet writer must check the row group size after every row.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TokenStore:
    """Reader for a store created by :func:`write_token_store`."""

    spark: SparkSession
    path: str

    def shards(self) -> DataFrame:
        """Read the ``shards`` table, which holds one grammar per row."""
        return self.spark.read.schema(_SHARD_SCHEMA).parquet(f"{self.path}/shards")

    def documents(self, with_ids: bool = True) -> DataFrame:
        """Decode all documents into ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and optionally ``ids``.

        ``start`` is the document's global token offset. The checksum is computed from the decoded token ids.
        """
        optional_cols = ["ids"] if with_ids else []
        schema = (
            "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long"
        )
        decoded_df = map_batches(
            self.shards(), _decode_documents, schema + ", ids array<int>" * with_ids
        )
        start = (col("part_start") + col("start_in_part")).alias("start")
        return decoded_df.join(self._parts(), "part").select(
            "doc_id", start, "n_tokens", "ids_crc32", *optional_cols
        )

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at global offsets ``[start, stop)`` as one (``start``, ``ids``) row per shard.

        Files outside the range are skipped using Parquet statistics. Within a shard, only the rules
        that overlap the range are expanded.
        """
        parts_df = self._parts().filter(
            (col("part_start") < stop)
            & (col("part_start") + col("part_tokens") > start)
        )
        first_part, last_part = parts_df.agg(F.min("part"), F.max("part")).first()
        shards_df = (
            self.shards()
            .filter(col("part").between(first_part, last_part))
            .join(parts_df, "part")
            .withColumn("start", col("part_start") + col("start_in_part"))
            .filter(
                greatest("start", lit(start))
                < least(col("start") + col("n_tokens"), lit(stop))
            )
        )
        return map_batches(
            shards_df,
            partial(_decode_range, start=start, stop=stop),
            "start long, ids array<int>",
        )

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(
            "part int, part_tokens long, part_start long"
        ).parquet(f"{self.path}/parts")


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary_file: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> TokenStore:
    """Tokenize ``docs``, append ``end_id`` to each and write them to a new directory in ``doc_id`` order.

    A null or empty text is stored as just ``end_id``. A text larger than the shard size is not split and
    produces an oversized shard. No rows are dropped: null ids sort first, and ties are broken by text hash.
    Other columns are ignored. Empty input produces an empty store.
    """
    sorted_df = (
        docs.select(col("doc_id").cast("long"), to_utf8("text").alias("text"))
        .repartitionByRange("doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
        .withColumn("part", spark_partition_id())
    )
    encode = partial(
        _encode_shards,
        vocabulary_file=vocabulary_file,
        end_id=end_id,
        shard_text_bytes=shard_text_bytes,
    )
    map_batches(sorted_df, encode, _SHARD_SCHEMA).write.options(
        **_SMALL_ROW_GROUPS
    ).parquet(f"{path}/shards")

    store = TokenStore(docs.sparkSession, path)
    parts_df = (
        store.shards().groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    )
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
    parts_df.withColumn("part_start", part_start).write.parquet(f"{path}/parts")
    return store


def _encode_shards(
    batches: Iterator[pa.RecordBatch],
    vocabulary_file: str,
    end_id: int,
    shard_text_bytes: int,
) -> Iterator[Columns]:
    token_offset = 0
    for shard in text_chunks(batches, shard_text_bytes):
        ids, token_counts = load_encoder(vocabulary_file).encode(
            shard["text"].to_pylist(), end_id
        )
        grammar = build_grammar(ids)
        yield {
            "part": shard["part"][:1],
            "start_in_part": [token_offset],
            "n_tokens": [len(ids)],
            "doc_ids": list_array(shard["doc_id"], [len(shard)]),
            "doc_tokens": [token_counts],
            "first_rule": [grammar.first_rule],
            **{name: [compress(getattr(grammar, name))] for name in _GRAMMAR_ARRAYS},
        }
        token_offset += len(ids)


def _deserialize_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar(
                shard["first_rule"],
                *[decompress(shard[name], np.int32) for name in _GRAMMAR_ARRAYS],
            )


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for shard, grammar in _deserialize_grammars(batches):
        ids = grammar.decode()
        lengths = np.array(shard["doc_tokens"])
        yield {
            "part": [shard["part"]] * len(lengths),
            "doc_id": shard["doc_ids"],
            "start_in_part": shard["start_in_part"] + lengths_to_offsets(lengths)[:-1],
            "n_tokens": lengths,
            "ids_crc32": checksums(ids, lengths),
            "ids": list_array(ids, lengths),
        }


def _decode_range(
    batches: Iterator[pa.RecordBatch], start: int, stop: int
) -> Iterator[Columns]:
    for shard, grammar in _deserialize_grammars(batches):
        ids = grammar.decode(start - shard["start"], stop - shard["start"])
        yield {"start": [max(start, shard["start"])], "ids": [ids]}
