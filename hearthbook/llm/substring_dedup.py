"""Cross-document substring deduplication using matching statistics on suffix automata.

1. ``passage_routes`` finds the segments that later documents may repeat. These passages are
   partitioned into shards of bounded size, and a suffix automaton is built for each shard.
2. Documents probe the automata they are routed to. This gives, at every word, the length of the
   longest match in an earlier document.
3. Matches that meet the threshold are merged into maximal spans and removed.

The automata of the hottest shards are broadcast, up to a fixed number of passages, and matched
without a shuffle. A full corpus has too many shards to broadcast, so the rest are salted: each is
replicated only to the tasks that probe it, with the number of salts proportional to its probe count.
"""

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from hearthbook.llm.arrays import run_positions, find_true_runs
from hearthbook.llm.passage_routes import SEGMENT_WINDOWS, find_routes
from hearthbook.llm.suffix_automaton import SuffixAutomaton, build_automaton
from hearthbook.llm.tasks import (
    Columns,
    map_batches,
    map_groups,
    num_parts,
    stored,
    text_chunks,
    make_text_udf,
    to_utf8,
)
from hearthbook.llm.words import extract_word_spans, word_hashes
from hearthbook.operators.joins import lookup_join

SHARD_PASSAGES = 1024
# An automaton uses about 50 bytes per word, so this limits the broadcast to roughly 30 MB.
BROADCAST_PASSAGES = 8192
EXCERPTS_PER_PASSAGE = 8

_EXCERPT_SCHEMA = "shard long, is_passage boolean, doc_id long, text_hash long, first_word long, text binary"
_MATCH_SCHEMA = "doc_id long, text_hash long, start long, end long"
_RESULT_SCHEMA = "struct<n_words: long, n_removed: long, removed_spans: array<struct<start: long, end: long>>, kept: binary>"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    shard_passages: int = SHARD_PASSAGES,
    broadcast_passages: int = BROADCAST_PASSAGES,
) -> DataFrame:
    """Remove every run of ``min_words`` or more words that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``text`` (the remaining text), ``n_words``,
    ``n_removed`` and ``removed_spans`` (maximal spans in word offsets, end exclusive). Runs are matched
    against the original input, and repeats within a document are kept. Texts with no matches,
    including null and empty ones, are returned unchanged. Long texts are never truncated. Rows with
    the same id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Other columns are ignored, and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    texts = docs.filter(col("doc_id").isNotNull()).withColumn("text", to_utf8("text"))
    excerpts = stored(
        _build_excerpts(
            texts, stored(find_routes(texts, min_words)), min_words, shard_passages
        )
    )
    matches = _find_matches(excerpts, min_words, shard_passages, broadcast_passages)
    matches_by_doc = stored(
        matches.groupBy("doc_id", "text_hash").agg(
            collect_set(array("start", "end")).alias("matches")
        )
    )

    remove_spans_udf = make_text_udf(
        docs.sparkSession,
        lambda *columns: list(map(_remove_matched_spans, *columns)),
        _RESULT_SCHEMA,
    )
    return (
        docs.join(matches_by_doc, ["doc_id", "text_hash"], "left")
        .withColumn("outcome", remove_spans_udf("text", "matches"))
        .withColumn("text", coalesce(col("outcome.kept").cast("string"), "text"))
        .select(
            "doc_id",
            "text",
            "outcome.n_words",
            "outcome.n_removed",
            "outcome.removed_spans",
        )
    )


def _build_excerpts(
    texts: DataFrame, routes: DataFrame, min_words: int, shard_passages: int
) -> DataFrame:
    """Extract the text of each shard's passages and of the segments that probe it."""
    num_passages = routes.agg(
        approx_count_distinct(xxhash64("source_id", "source_segment"))
    ).first()[0]
    # Co-locate adjacent passages in a shard, since a duplicate routed to one usually needs the next too.
    shard = pmod(
        xxhash64("source_id", expr("source_segment DIV 16")),
        lit(num_parts(num_passages, shard_passages)),
    )
    unpivot_expr = "stack(2, doc_id, segment, false, source_id, source_segment, true) AS (doc_id, segment, is_passage)"
    segments_by_doc = (
        routes.select(shard.alias("shard"), expr(unpivot_expr))
        .groupBy("doc_id")
        .agg(collect_set(struct("shard", "is_passage", "segment")).alias("wanted"))
    )
    return map_batches(
        texts.join(segments_by_doc, "doc_id"),
        partial(_extract_excerpts, min_words=min_words),
        _EXCERPT_SCHEMA,
    )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[Columns]:
    length = SEGMENT_WINDOWS + min_words - 1
    for chunk in text_chunks(batches):
        words = [text.split() for text in chunk["text"].to_pylist()]
        segments, row_indices = (
            chunk["wanted"].flatten(),
            pc.list_parent_indices(chunk["wanted"]).to_numpy(),
        )
        starts = segments.field("segment").to_numpy() * SEGMENT_WINDOWS
        yield {
            "shard": segments.field("shard"),
            "is_passage": segments.field("is_passage"),
            "doc_id": chunk["doc_id"].take(row_indices),
            "text_hash": chunk["text_hash"].take(row_indices),
            "first_word": starts,
            "text": [
                b" ".join(words[row][start : start + length])
                for row, start in zip(row_indices, starts)
            ],
        }


def _find_matches(
    excerpts: DataFrame, min_words: int, shard_passages: int, broadcast_passages: int
) -> DataFrame:
    count_exprs = [
        count_if("is_passage").alias("passages"),
        count_if(~col("is_passage")).alias("demand"),
    ]
    shard_stats = stored(excerpts.groupBy("shard").agg(*count_exprs))
    is_broadcast = col("shard").isin(
        _select_hot_shards(shard_stats, broadcast_passages)
    )
    return _match_by_broadcast(excerpts.filter(is_broadcast), min_words).union(
        _match_by_salting(
            excerpts.filter(~is_broadcast),
            shard_stats,
            min_words,
            shard_passages * EXCERPTS_PER_PASSAGE,
        )
    )


def _select_hot_shards(shard_stats: DataFrame, max_passages: int) -> list[int]:
    """Return the most frequently probed shards, up to a combined total of ``max_passages`` passages."""
    hot_shards = (
        shard_stats.orderBy(desc("demand"), "shard").limit(max_passages).collect()
    )
    running_totals = np.cumsum([row.passages for row in hot_shards])
    return [
        row.shard
        for row, total in zip(hot_shards, running_totals)
        if total <= max_passages
    ]


def _match_by_broadcast(excerpts: DataFrame, min_words: int) -> DataFrame:
    automata_df = map_groups(
        excerpts.filter("is_passage"),
        ["shard"],
        _build_pickled_automaton,
        "shard long, automaton binary",
    )
    automata = {row.shard: pickle.loads(row.automaton) for row in automata_df.collect()}
    broadcast_automata = excerpts.sparkSession.sparkContext.broadcast(automata)
    return map_batches(
        excerpts.filter("NOT is_passage"),
        partial(_match_batches, automata=broadcast_automata, min_words=min_words),
        _MATCH_SCHEMA,
    )


def _build_pickled_automaton(passages: pa.Table) -> Iterator[Columns]:
    yield {
        "shard": [passages["shard"][0].as_py()],
        "automaton": [pickle.dumps(_build_passage_automaton(passages))],
    }


def _match_batches(
    batches: Iterator[pa.RecordBatch], automata: Broadcast, min_words: int
) -> Iterator[Columns]:
    for batch in batches:
        for shard in batch["shard"].unique().to_pylist():
            yield _find_maximal_matches(
                automata.value[shard],
                batch.filter(pc.equal(batch["shard"], shard)),
                min_words,
            )


def _match_by_salting(
    excerpts: DataFrame, shard_stats: DataFrame, min_words: int, excerpts_per_salt: int
) -> DataFrame:
    """Match each shard's probe excerpts in salted groups of bounded size, replicating its passages to every group."""
    num_salts = ceil(col("demand") / excerpts_per_salt)
    salt = pmod(xxhash64("doc_id", "first_word"), num_salts)
    salted = lookup_join(excerpts, shard_stats, ["shard"]).withColumn(
        "lane",
        explode(
            when(col("is_passage"), sequence(lit(0), num_salts - 1)).otherwise(
                array(salt)
            )
        ),
    )
    return map_groups(
        salted,
        ["shard", "lane"],
        partial(_match_salted_group, min_words=min_words),
        _MATCH_SCHEMA,
    )


def _match_salted_group(lane: pa.Table, min_words: int) -> Iterator[Columns]:
    probes = lane.filter(pc.invert(lane["is_passage"]))
    if len(probes):
        yield _find_maximal_matches(
            _build_passage_automaton(lane.filter(lane["is_passage"])), probes, min_words
        )


def _build_passage_automaton(passages: pa.Table) -> SuffixAutomaton:
    return build_automaton(
        list(map(word_hashes, passages["text"].to_pylist())),
        passages["doc_id"].to_numpy(),
    )


def _find_maximal_matches(
    automaton: SuffixAutomaton, excerpts: pa.Table | pa.RecordBatch, min_words: int
) -> Columns:
    """Return the matches of at least ``min_words`` words that cannot be extended to the right."""
    texts = list(map(word_hashes, excerpts["text"].to_pylist()))
    doc_ids = excerpts["doc_id"].to_numpy()
    lengths = automaton.matching_statistics(texts, doc_ids)
    maximal_indices = np.flatnonzero(
        (lengths >= min_words) & (np.append(lengths[1:], 0) <= lengths)
    )
    row_indices, offsets = (
        values[maximal_indices]
        for values in run_positions([len(text) for text in texts])
    )
    ends = excerpts["first_word"].to_numpy()[row_indices] + offsets + 1
    text_hashes = excerpts["text_hash"].to_numpy()[row_indices]
    return {
        "doc_id": doc_ids[row_indices],
        "text_hash": text_hashes,
        "start": ends - lengths[maximal_indices],
        "end": ends,
    }


def _remove_matched_spans(
    text: bytes, matches: list[list[int]] | None
) -> tuple[int, int, list, bytes | None]:
    n_words = len(text.split())
    if not matches:
        return n_words, 0, [], None
    is_removed = np.zeros(n_words, bool)
    for start, end in matches:
        is_removed[start:end] = True
    return (
        n_words,
        int(is_removed.sum()),
        list(zip(*find_true_runs(is_removed))),
        extract_word_spans(text, zip(*find_true_runs(~is_removed))),
    )
