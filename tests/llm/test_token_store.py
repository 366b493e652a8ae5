"""Exact round-trip tests for tokenization, Re-Pair grammars and the token store."""

import struct
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hearthbook.llm import queries
from hearthbook.llm.pair_grammar import build_grammar
from hearthbook.llm.token_store import TokenStore, write_token_store
from hearthbook.llm.tokenizer import Encoder, default_vocabulary, load_encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import session_settings, values

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZ1é\x1c\x85\xa0  　😀",
    "  ",
    "\n\n",
    "'s",
    "the",
    "...",
    "<|endoftext|>",
]


def expected_documents(rows, plain_ids):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    ids_by_doc = [[*plain_ids(text), 2] for _, text in sorted_rows]
    starts = accumulate(map(len, ids_by_doc), initial=0)
    return [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            token_ids,
        )
        for (doc_id, _), start, token_ids in zip(sorted_rows, starts, ids_by_doc)
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_fragment_encoding_matches_full_text_encoding(plain_ids, texts):
    ids, lengths = load_encoder(default_vocabulary()).encode(
        [text.encode() for text in texts], 2
    )
    ids_by_text = np.split(ids, np.cumsum(lengths)[:-1])
    assert [token_ids.tolist() for token_ids in ids_by_text] == [
        [*plain_ids(text), 2] for text in texts
    ]


def test_other_tokenizer_types_receive_unsplit_text():
    path = str(Path(default_vocabulary()).with_name("word_bpe_49k.json"))
    text = "Hello,  World.\nAgain"
    ids, _ = Encoder(path).encode([text.encode()], 0)
    assert (
        ids[:-1].tolist()
        == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=60),
    st.integers(1, 9),
    st.integers(2, 4),
    st.slices(200),
)
def test_grammar_round_trips_full_input_and_any_range(
    pattern, repeats, min_uses, bounds
):
    ids = pattern * repeats
    grammar = build_grammar(np.array(ids, np.int32), min_uses)
    start = abs(bounds.start or 0)
    stop = abs(bounds.stop or 0)
    assert grammar.decode().tolist() == ids
    assert grammar.decode(start, stop).tolist() == ids[start:stop]


def test_repeated_sequences_compress_to_nested_rules():
    passage = np.random.default_rng(0).integers(0, 50_000, 500)
    grammar = build_grammar(
        np.concatenate([np.tile(passage, 64), np.zeros(10_000, int)])
    )
    assert len(grammar.sequence) + len(grammar.left) < 700
    assert grammar.expansion_lengths.max() >= 500


def test_sharded_multi_file_store_round_trips_rows_in_order(spark, tmp_path, plain_ids):
    rows = [
        *EDGE_CASE_ROWS,
        *[(7 * i % 200, generate_text(i, i % 9)) for i in range(200)],
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            documents(spark, rows),
            str(tmp_path),
            default_vocabulary(),
            2,
            shard_text_bytes=5000,
        )
    store = TokenStore(spark, str(tmp_path))
    expected = expected_documents(rows, plain_ids)
    assert values(store.documents().orderBy("start")) == expected

    files = sorted(tmp_path.glob("shards/*.parquet"))
    stored_doc_ids = [
        doc_id
        for file in files
        for shard in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in shard
    ]
    assert len(files) > 1
    assert stored_doc_ids == [row[0] for row in expected]

    token_stream = list(chain.from_iterable(row[-1] for row in expected))
    for start, stop in (
        (3, 30_000),
        (len(token_stream) - 1, len(token_stream) + 9),
        (len(token_stream), len(token_stream) + 9),
    ):
        chunks = store.token_range(start, stop).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.ids] == token_stream[
            start:stop
        ]


def test_empty_input_writes_empty_store(spark, tmp_path):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), default_vocabulary(), 2)
        .documents()
        .isEmpty()
    )


def test_token_store_query_returns_all_documents(spark, small_dir, plain_ids):
    rows = values(queries.read_table(spark, small_dir, "documents"), "doc_id text")
    actual = values(queries.token_store(spark, small_dir).orderBy("doc_id"))
    assert actual == [row[:-1] for row in expected_documents(rows, plain_ids)]
