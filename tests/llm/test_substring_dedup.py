"""Tests for substring deduplication against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import queries, queries_sql
from hearthbook.llm.passage_routes import SEGMENT_WINDOWS, find_routes
from hearthbook.llm.substring_dedup import remove_repeated_passages
from hearthbook.llm.suffix_automaton import build_automaton
from hearthbook.llm.tasks import to_utf8
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_matches_sql, values


def repeated_window_starts(rows, window):
    """Yield each row's ID, words and start offsets of windows that also occur in a document with a lower ID."""
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    min_id_by_window = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_window.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenized:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        yield doc_id, words, [
            start
            for start in starts
            if min_id_by_window[words[start : start + window]] < doc_id
        ]


def brute_force_substring_dedup(rows, window):
    for doc_id, words, starts in repeated_window_starts(rows, window):
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), tuple(
            word for i, word in enumerate(words) if i not in removed
        )


def generate_overlapping_documents(count):
    """Generate documents from overlapping excerpts of a few passages, repeating some within a document."""
    rng = random.Random(3)
    passages = [generate_text(150, seed).split() for seed in range(4)]

    def sample_excerpt():
        start = rng.randrange(140)
        return " ".join(
            rng.choice(passages)[start : start + rng.choice((5, 12, 13, 14, 90))]
        )

    fillers = [generate_text(rng.randrange(70), i + 10) for i in range(count)]
    texts = [
        "\n".join([sample_excerpt(), filler, sample_excerpt()] * rng.choice((1, 3)))
        for filler in fillers
    ]
    return list(zip(rng.sample(range(500), count), texts))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.text("abc", min_size=1, max_size=12)),
        min_size=2,
        max_size=8,
    )
)
def test_matching_statistics_return_longest_matches_in_earlier_documents(rows):
    passages, query_rows = rows[::2], rows[1::2]

    def to_arrays(batch):
        return [
            np.array(list(text.encode()), np.uint64) for _, text in batch
        ], np.array([doc for doc, _ in batch])

    def get_match_length(text, doc_id):
        earlier_text = "|".join(
            passage for other_id, passage in passages if other_id < doc_id
        )
        return max(
            len(text) - start
            for start in range(len(text) + 1)
            if text[start:] in earlier_text
        )

    expected = [
        get_match_length(text[: end + 1], doc_id)
        for doc_id, text in query_rows
        for end in range(len(text))
    ]
    assert (
        build_automaton(*to_arrays(passages))
        .matching_statistics(*to_arrays(query_rows))
        .tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("shard_passages", "broadcast_passages"), [(1024, 8192), (4, 12), (1, 0)]
)
def test_matches_brute_force_across_shard_and_broadcast_sizes(
    spark, shard_passages, broadcast_passages
):
    rows = [
        *generate_overlapping_documents(60),
        *EDGE_CASE_ROWS,
        (950, LONG_TEXT[-900:]),
        (950, "same id"),
        (951, "a " * 300),
        (952, "a " * 13),
    ]
    result = remove_repeated_passages(
        documents(spark, rows), 13, shard_passages, broadcast_passages
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in result
    ]
    assert Counter(actual) == Counter(brute_force_substring_dedup(rows, 13))
    assert {(row.doc_id, row.text) for row in result if not row.n_removed} <= set(rows)


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d"), (2, "c d e f"), (3, "x\ny  a b\tc d e f z\n\nw")]
    result_df = remove_repeated_passages(documents(spark, rows), min_words=3).filter(
        "doc_id = 3"
    )
    assert values(result_df, "text removed_spans") == [("x\ny  z\n\nw", [(2, 8)])]


def test_multi_step_routing_covers_all_duplicate_segments(spark):
    rows = generate_overlapping_documents(40)
    routes_df = find_routes(
        documents(spark, rows).withColumn("text", to_utf8("text")),
        13,
        bucket_text_bytes=2000,
        fan_out=3,
    )
    duplicates = repeated_window_starts(rows, 13)
    expected = {
        (doc_id, start // SEGMENT_WINDOWS)
        for doc_id, _, starts in duplicates
        for start in starts
    }
    assert set(values(routes_df, "doc_id segment")) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_substring_dedup_query_matches_reference_sql(spark, corpus_dir):
    result_df = queries.substring_dedup(spark, corpus_dir)
    assert_matches_sql(result_df, queries_sql.SUBSTRING_DEDUP_SQL, corpus_dir)
