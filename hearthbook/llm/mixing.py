"""Mix the sources of a corpus to target weights, in fixed-length blocks of words.

1. Each source's documents are concatenated in a seeded order and split into blocks.
2. Every output shard samples how many of its slots each source fills (see ``mixing_draws``).
3. A source's n-th slot is assigned the n-th block of a pseudorandom permutation. Each epoch has
   its own permutation, so blocks are sampled without replacement within an epoch.
4. Slots are joined to blocks on source and block index.

No task has to hold an entire source: its layout is a two-level cumulative sum, and the join is keyed
by block. Only one row per source is collected to the driver.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from hearthbook.llm.mixing_draws import SLOT_SCHEMA, SamplingSchedule, allocate_targets
from hearthbook.llm.tasks import Columns, map_batches, num_parts, stored, make_text_udf
from hearthbook.llm.words import extract_word_spans, split_words
from hearthbook.operators.joins import lookup_join

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Sequence[float]]

MAX_SOURCES = 100_000
BUCKET_DOCUMENTS = 2_000

_IDENTITY = ["doc_id", "doc_key"]


@dataclass(frozen=True)
class MixPlan:
    """The assignment of document fragments to the output slots of a mix.

    ``layout`` has one row per document. ``fragments`` has one row per document fragment in a slot:
    ``shard``, ``slot``, ``offset`` (within the block), ``epoch``, ``doc_id``, ``start`` and ``length``.
    """

    docs: DataFrame
    layout: DataFrame
    fragments: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, source ``target`` and words ``taken``."""
        sampled_counts = self.fragments.groupBy(*_IDENTITY).agg(
            F.sum("length").alias("taken")
        )
        return lookup_join(
            self.layout, sampled_counts, _IDENTITY, "left", null_safe=True
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return the mix as one row per block: ``shard``, ``slot``, ``source`` and ``words``."""
        doc_fragments = collect_list(
            struct("shard", "slot", "offset", "start", "length")
        ).alias("wanted")
        fragment_words = (
            self._with_rows(self.fragments.groupBy(*_IDENTITY).agg(doc_fragments))
            .select("row.source", split_words("row.text").alias("words"), "wanted")
            .select("source", "words", inline("wanted"))
            .withColumn("words", F.slice("words", col("start") + 1, col("length")))
        )
        sorted_fragments = array_sort(collect_list(struct("offset", "words")))
        return fragment_words.groupBy("shard", "slot", "source").agg(
            flatten(sorted_fragments["words"]).alias("words")
        )

    def documents(self) -> DataFrame:
        """Return the mix in the input schema, with one row per document for each epoch that samples it.

        If an epoch samples only some of a document's blocks, ``text`` contains just those words.
        """
        spans = array_sort(
            collect_list(array("start", col("start") + col("length")))
        ).alias("spans")
        sampled_docs = self._with_rows(
            self.fragments.groupBy(*_IDENTITY, "epoch").agg(spans)
        )
        extract_udf = make_text_udf(
            self.docs.sparkSession,
            lambda *columns: list(map(_extract_partial_text, *columns)),
            "binary",
        )
        text = coalesce(extract_udf("row.text", "spans").cast("string"), "row.text")
        return sampled_docs.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")

    def _with_rows(self, df: DataFrame) -> DataFrame:
        rows = _wrap_rows(self.docs).dropDuplicates(_IDENTITY)
        return lookup_join(df, rows, _IDENTITY, null_safe=True)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 512,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``source``, ``text``) with ``total_share`` times as many words.

    ``weights`` maps sources to weights (0 if absent), or is a function that takes the sources, sorted
    by code point with null last, and returns their weights. The word budget is allocated by weight.
    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed among the
    others. Each source contributes its target, rounded to the nearest word.

    A null source is treated as a separate source. A null or empty text has size 0 and is never sampled,
    and a long text spans multiple blocks. Rows are deduplicated on id, source and text; a null id is
    treated like any other id. Other columns pass through :meth:`MixPlan.documents`. The result is
    deterministic for the same rows and seed, and empty input gives an empty mix. Raises ``ValueError``
    if there are more than ``MAX_SOURCES`` sources.
    """
    if min(block_words, shard_blocks, max_epochs) < 1 or total_share < 0:
        raise ValueError(
            "block_words, shard_blocks and max_epochs must be positive, and total_share not negative"
        )
    spark = docs.sparkSession
    count_words = make_text_udf(
        spark, lambda texts: [len(text.split()) for text in texts], "long"
    )
    source = col("row.source").cast("string").alias("source")
    doc_sizes = stored(
        _wrap_rows(docs)
        .select(*_IDENTITY, source, count_words("row.text").alias("size"))
        .distinct()
    )

    sources = _plan_sources(doc_sizes, weights, total_share, max_epochs)
    layout = stored(
        _assign_word_positions(doc_sizes, spark.createDataFrame(sources), seed)
    )
    quotas = sources["target"].to_numpy().round().astype("int64")
    schedule = SamplingSchedule(
        sources["source_size"].to_numpy(), quotas, block_words, shard_blocks, seed
    )
    num_partitions = max(
        1, min(schedule.shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )
    slots = map_batches(
        spark.range(schedule.shards, numPartitions=num_partitions),
        partial(_slots, schedule=schedule),
        SLOT_SCHEMA,
    )
    return MixPlan(docs, layout, _join_slots_to_documents(slots, layout, block_words))


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Wrap each input row in a ``row`` struct so its column names cannot collide with internal ones."""
    doc_key = xxhash64("doc_id", isnull("source"), "source", "text").alias("doc_key")
    return docs.select(col("doc_id").cast("long"), doc_key, struct("*").alias("row"))


def _plan_sources(
    doc_sizes: DataFrame, weights: Weights, total_share: float, max_epochs: int
) -> pa.Table:
    agg_exprs = [F.sum("size").alias("source_size"), count("*").alias("documents")]
    sources = (
        doc_sizes.groupBy("source")
        .agg(*agg_exprs)
        .orderBy(asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them into fewer before mixing"
        )
    names = sources["source"].to_pylist()
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_targets(
        sources["source_size"].to_pylist(), source_weights, total_share, max_epochs
    )
    bucket_counts = [
        num_parts(doc_count, BUCKET_DOCUMENTS)
        for doc_count in sources["documents"].to_pylist()
    ]
    return (
        sources.append_column("source_no", pa.array(range(len(names)), pa.int32()))
        .append_column("target", pa.array(targets, pa.float64()))
        .append_column("buckets", pa.array(bucket_counts, pa.int64()))
    )


def _assign_word_positions(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add each document's word ``position`` in its source: its bucket's offset plus its offset in the bucket."""
    bucketed_docs = (
        lookup_join(doc_sizes, broadcast(sources), ["source"], null_safe=True)
        .withColumn("order", xxhash64("doc_key", lit(seed)))
        .withColumn("bucket", pmod("order", "buckets"))
    )
    bucket_sizes = bucketed_docs.groupBy("source_no", "bucket").agg(
        F.sum("size").alias("size")
    )
    bucket_start = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("bucket")
    ) - col("size")
    bucket_offsets = bucket_sizes.select(
        "source_no", "bucket", bucket_start.alias("bucket_start")
    )
    bucket_window = Window.partitionBy("source_no", "bucket").orderBy("order", "doc_id")
    position = col("bucket_start") + F.sum("size").over(bucket_window) - col("size")
    return bucketed_docs.join(bucket_offsets, ["source_no", "bucket"]).select(
        *_IDENTITY,
        "size",
        "source_no",
        "source_size",
        "target",
        position.alias("position"),
    )


def _slots(
    batches: Iterator[pa.RecordBatch], schedule: SamplingSchedule
) -> Iterator[Columns]:
    for batch in batches:
        yield from map(schedule.slots, batch["id"].to_pylist())


def _join_slots_to_documents(
    slots: DataFrame, layout: DataFrame, block_words: int
) -> DataFrame:
    """Join each slot to the document fragments in its block."""
    block_range_sql = (
        f"sequence(position DIV {block_words}, (position + size - 1) DIV {block_words})"
    )
    doc_blocks = layout.filter("size > 0").withColumn(
        "block", explode(expr(block_range_sql))
    )
    block_start = col("block") * block_words
    start = greatest("position", block_start)
    end = least(col("position") + col("size"), block_start + col("words"))
    # Force a sort-merge join: Spark estimates the slots' size from the small shard range and would broadcast them.
    return (
        slots.hint("merge")
        .join(doc_blocks, ["source_no", "block"])
        .filter(end > start)
        .withColumns(
            {
                "offset": start - block_start,
                "start": start - col("position"),
                "length": end - start,
            }
        )
        .select("shard", "slot", "offset", "epoch", *_IDENTITY, "start", "length")
    )


def _extract_partial_text(text: bytes, spans: list[list[int]]) -> bytes | None:
    """Return the words in ``spans``, or None if the spans cover the entire text."""
    covers_full_text = sum(end - start for start, end in spans) == len(text.split())
    return None if covers_full_text else extract_word_spans(text, spans)
