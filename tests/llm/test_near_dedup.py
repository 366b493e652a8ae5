"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from hearthbook.llm import near_dedup, queries, queries_sql
from hearthbook.llm.lsh_forest import ForestConfig
from hearthbook.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from hearthbook.llm.shingle_sets import shingle_set
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_matches_sql, assert_rows


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force_near_dedup(rows, shingle_size):
    shingled = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingled}
    for (id_a, set_a), (id_b, set_b) in combinations(
        [row for row in shingled if row[0] is not None and row[1]], 2
    ):
        overlap = len(set_a & set_b)
        if id_b not in groups[id_a] and 5 * overlap >= 4 * (
            len(set_a) + len(set_b) - overlap
        ):
            merged = groups[id_a] | groups[id_b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (doc_id, len(ngrams), min(groups[doc_id]), doc_id == min(groups[doc_id]))
        for doc_id, ngrams in shingled
    ]


def edited(text, num_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"typo{rng.random()}"
    return " ".join(words)


def test_signature_match_rate_approximates_jaccard_similarity():
    words = generate_text(1000, 1).encode().split()
    shingle_sets = [
        shingle_set(b" ".join(part), 2) for part in (words[:750], words[250:])
    ]
    sig_a, sig_b = (
        np.frombuffer(ForestConfig(trees=250).signature(ngrams), np.uint16)
        for ngrams in shingle_sets
    )
    assert (sig_a == sig_b).mean() == pytest.approx(0.5, abs=0.05)


def test_large_clusters_near_similarity_threshold_match_brute_force(spark):
    rng = random.Random(5)
    original = generate_text(100, "original")
    boilerplate = generate_text(60, "boilerplate")
    variant = edited(original, 4, rng)
    texts = [original, *(edited(original, rng.randint(4, 7), rng) for _ in range(200))]
    texts += [edited(variant, 1, rng) for _ in range(60)]
    texts += [
        f"{boilerplate} {generate_text(rng.randint(5, 40), seed)}"
        for seed in range(120)
    ]
    rows = list(zip(rng.sample(range(800), len(texts)), texts))
    assert_rows(
        near_duplicate_groups(documents(spark, rows), shingle_words=2),
        None,
        *brute_force_near_dedup(rows, 2),
    )


def test_handles_transitive_matches_exact_threshold_and_edge_case_rows(
    monkeypatch, spark
):
    monkeypatch.setattr(near_dedup, "LINKS_PER_TASK", 8)
    words = generate_text(400, "chain").split()
    rows = [(50 - step, " ".join(words[10 * step :][:94])) for step in range(25)]
    rows += [
        (60, " ".join(words[251:][:94])),
        (61, "ONE"),
        (62, "Éa b"),
        (63, "éa b"),
        (64, f"{LONG_TEXT} more"),
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (65, None),
        (66, generate_text(30, "no id")),
        *[(100 + i, "A  copy") for i in range(300)],
    ]
    expected = brute_force_near_dedup(rows, 5)
    assert {(50, 90, 26, False), (60, 90, 60, True)} <= set(expected)
    assert_rows(near_duplicate_groups(documents(spark, rows)), None, *expected)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = documents(
        spark, [(2, "a b"), (1, "A B"), (1, "A B"), (3, None), (None, "a b")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated,
        "doc_id text kept",
        (1, "A B", "extra"),
        (3, None, "extra"),
        (None, "a b", "extra"),
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.near_dedup(spark, corpus_dir),
        queries_sql.NEAR_DUPLICATE_COMPONENTS_SQL,
        corpus_dir,
    )
