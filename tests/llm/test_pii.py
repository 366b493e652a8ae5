"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthbook.llm import queries
from hearthbook.llm.pii import (
    find_personal_data,
    fit_tagger_to_corpus,
    redact,
    redact_personal_data,
)
from hearthbook.llm.pii_examples import generate_synthetic_examples
from hearthbook.llm.pii_patterns import PATTERN_KINDS, pattern_spans
from hearthbook.llm.skip_chain import Beliefs, TokenGraph
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import assert_rows, assert_same_rows, values

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return len(digits) in range(16, 20) and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return kind == "email" or len(digits) in range(8, 16)


def find_reference_spans(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, corpus_dir):
    return fit_tagger_to_corpus(queries.read_table(spark, corpus_dir, "documents"))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.-+ (1é٣",
                "a@b.c",
                "1.22",
                ".0255",
                ".256",
                "+1 555",
                "4111 1111",
                "1111",
            ]
        )
    )
)
def test_linear_time_patterns_match_reference_patterns(fragments):
    assert pattern_spans("".join(fragments)) == find_reference_spans("".join(fragments))


def test_patterns_do_not_hang_on_long_character_runs():
    assert pattern_spans(f"{'a' * 500_000} @ {'1' * 500_000} {'9' * 9000}.1.1.1") == []


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.6, (num_rows, 3))
        for name, num_rows in (("token", 5), ("chain", 3), ("skip", 3))
    }
    exact = np.zeros((5, 3))
    for labels in product(range(3), repeat=5):
        edge_score = (
            weights["chain"][labels[:-1], labels[1:]].sum()
            + weights["skip"][labels[0], labels[4]]
        )
        exact[range(5), labels] += np.exp(
            weights["token"][range(5), labels].sum() + edge_score
        )
    graph = TokenGraph(
        np.arange(5)[None], 5, np.array([[1, 2, 3, 4, -1], [4, -1, -1, -1, -1]])
    )
    assert Beliefs(weights, graph).marginals == pytest.approx(
        exact / exact[0].sum(), abs=0.02
    )


def test_name_label_propagates_to_distant_mentions(tagger):
    texts = [
        f"Okafor left. {LONG_TEXT} with Dr. Amara Okafor in Lisbon, said OKAFOR.",
        "Okafor left Lisbon.",
    ]
    spans_with_context, spans_without_context = tagger.find(texts)
    assert (
        redact(texts[0], spans_with_context)
        == f"[NAME] left. {LONG_TEXT} with Dr. [NAME] in Lisbon, said [NAME]."
    )
    assert spans_without_context == []


def test_detects_entities_in_unseen_examples(tagger):
    examples = generate_synthetic_examples([], 300, seed=99)
    expected = {
        (i, span) for i, example in enumerate(examples) for span in example.spans
    }
    spans_by_text = tagger.find([example.text for example in examples])
    actual = {
        (i, span)
        for i, spans in enumerate(spans_by_text)
        for span in spans
        if span.kind not in PATTERN_KINDS
    }
    assert len(actual & expected) > 0.9 * max(len(actual), len(expected))


def test_redacts_only_detected_spans_and_preserves_edge_case_rows(spark, tagger):
    before = "é😀 a@b.org, 10.0.0.1; 4111 1111 1111 1111 or +1 (555) 010-9999 password=x7k2m9q4 SSN 900-12-3456"
    after = "é😀 [EMAIL], [IP]; [CARD] or [PHONE] password=[SECRET] SSN [ID_NUMBER]"
    clean_rows = [
        *EDGE_CASE_ROWS,
        (3, "300.1.1.1 and 4111 1111 1111 1112"),
        (4, "Buy Now " * 200),
    ]
    docs = documents(spark, [*clean_rows, (1, before), (2, "to 10.0.0.1@b.org")])
    assert_same_rows(
        redact_personal_data(docs, tagger),
        documents(spark, [*clean_rows, (1, after), (2, "to [EMAIL]")]),
    )
    assert values(
        find_personal_data(docs, tagger).filter("doc_id = 1").selectExpr("spans[0]")
    ) == [(("email", 3, 10),)]


def test_handles_empty_corpus_and_empty_texts(spark):
    empty_df = documents(spark, [])
    tagger = fit_tagger_to_corpus(empty_df)
    assert find_personal_data(empty_df, tagger).isEmpty()
    assert tagger.find(["", ""]) == [[], []]


def test_pii_query_matches_reference_patterns_and_adds_only_secrets(spark, corpus_dir):
    texts = dict(
        values(queries.read_table(spark, corpus_dir, "documents"), "doc_id text")
    )
    result_df = queries.personal_data(spark, corpus_dir)
    expected = []
    for doc_id, text in texts.items():
        spans = find_reference_spans(text)
        digest = hashlib.sha256(
            ",".join("{}:{}:{}".format(*span) for span in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PATTERNS
                ),
                digest,
            )
        )
    assert_rows(result_df.drop("spans"), None, *expected)
    ids_with_secrets = [
        (doc_id,)
        for doc_id, text in texts.items()
        if re.search("AKIA|(?i:password=|token = )", text)
    ]
    assert_rows(
        result_df.filter("spans RLIKE 'name|secret|id_number'"),
        "doc_id",
        *ids_with_secrets,
    )
