"""Tests for sequence packing: each token is packed exactly once, using few sequences."""

import random
import zlib
from collections import Counter
from itertools import chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import queries
from hearthbook.llm.bin_search import best_fit_decreasing, improve_by_swaps, pack
from hearthbook.llm.packing import assemble_sequences, pack_documents
from hearthbook.llm.tokenizer import default_vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows


def compute_bin_sizes(bins, sizes):
    assert sorted(chain(*bins)) == list(range(len(sizes)))
    return [sum(sizes[item] for item in items) for items in bins]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 30), max_size=50))
def test_local_search_preserves_items_and_never_decreases_squared_fill(sizes):
    for initial_bins in (
        best_fit_decreasing(sizes, 30),
        [[item] for item in range(len(sizes))],
    ):
        before, after = compute_bin_sizes(initial_bins, sizes), compute_bin_sizes(
            improve_by_swaps(initial_bins, sizes, 30), sizes
        )
        assert all(0 < fill <= 30 for fill in after)
        assert np.dot(after, after) >= np.dot(before, before)


def test_local_search_uses_fewer_bins_than_best_fit():
    assert [
        len(method([5, 4, 3, 3, 3, 2], 10)) for method in (best_fit_decreasing, pack)
    ] == [3, 2]
    rng = random.Random(1)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(200)]
    triplets = [
        size
        for first, second in pairs
        for size in (first, second, 1000 - first - second)
    ]
    assert len(pack(triplets, 1000)) - 200 < 0.4 * (
        len(best_fit_decreasing(triplets, 1000)) - 200
    )


def test_sequences_contain_each_document_chunk_exactly_once(spark, plain_ids):
    rows = [
        *EDGE_CASE_ROWS,
        *[(i, generate_text(i, i)) for i in range(60)],
        (70, " a" * 63),
        (71, " a" * 127),
    ]
    expected = []
    for doc_id, text in rows:
        ids = [*plain_ids(text), 0]
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        expected += [
            (doc_id, n, max(end - 64, 0), tuple(ids[max(end - 64, 0) : end]))
            for n, end in enumerate(ends)
        ]

    def run_packing(num_partitions):
        return pack_documents(
            documents(spark, rows, num_partitions),
            default_vocabulary(),
            0,
            64,
            pool_text_bytes=120_000,
        )

    chunks = run_packing(3).collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(run_packing(3)).collect()
    }
    actual = [
        (
            c.doc_id,
            c.piece,
            c.start,
            tuple(sequences[c.sequence_id][c.offset :][: c.length]),
        )
        for c in chunks
    ]
    assert Counter(actual) == Counter(expected)
    assert max(map(len, sequences.values())) == 64
    assert all(
        chunk.ids_crc32 == zlib.crc32(np.array(chunk.ids, "<u4")) for chunk in chunks
    )
    assert_same_rows(run_packing(1), run_packing(3).drop("ids"))


def test_duplicate_rows_are_distributed_across_pools(spark):
    duplicates_df = documents(spark, [(7, " a" * 15)] * 400)
    chunks_df = pack_documents(
        duplicates_df, default_vocabulary(), 0, 64, pool_text_bytes=10_000
    )
    pool_counts = Counter(chunk.sequence_id >> 32 for chunk in chunks_df.collect())
    assert pool_counts.total() == 400
    assert max(pool_counts.values()) < 110


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(documents(spark, []), default_vocabulary(), 0).isEmpty()


def test_packing_query_is_within_one_sequence_of_lower_bound(spark, corpus_dir):
    chunks_pdf = (
        queries.sequence_packing(spark, corpus_dir).toPandas().sort_values("offset")
    )
    lengths_by_sequence = chunks_pdf.groupby("sequence_id").length
    assert (lengths_by_sequence.cumsum() - chunks_pdf.length == chunks_pdf.offset).all()
    assert lengths_by_sequence.sum().max() == 2048
    assert len(lengths_by_sequence) == pytest.approx(
        np.ceil(chunks_pdf.length.sum() / 2048), abs=1
    )
