"""PII detection and redaction using regex patterns and a skip-chain conditional random field (CRF).

Patterns detect values with a fixed format. The CRF adds entities that depend on context: names,
secrets and ID numbers. Because it links all mentions of a token, a name that is introduced
once with a title is also detected without one, even pages earlier or later.

The tagger is fitted on a bounded set of examples. Tagging is a map-only step that broadcasts the
tagger, whose size is bounded by its vocabulary size.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from hearthbook.llm.adam import Parameters
from hearthbook.llm.pii_examples import CUES, Example, generate_synthetic_examples
from hearthbook.llm.pii_patterns import Span, pattern_spans
from hearthbook.llm.pii_tokens import Tokens
from hearthbook.llm.skip_chain import OUTSIDE, Beliefs, fit_weights
from hearthbook.llm.tasks import make_text_udf
from hearthbook.llm.training_sample import hash_sample

LEARNED_KINDS = tuple(CUES)
SAMPLE_ROWS = 700
EXCERPT_CHARACTERS = 200

_NUM_LABELS = len(LEARNED_KINDS) + 1
_NUM_EXAMPLES = 1_100
_VOCABULARY_WORDS = 2_000
_MIN_EXAMPLES_PER_WORD = 12


@dataclass(frozen=True)
class Tagger:
    """A fitted PII tagger. Label 0 marks non-entity tokens; the other labels are ``LEARNED_KINDS`` in order."""

    vocabulary: dict[str, int]
    hints: np.ndarray
    weights: Parameters

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return each text's pattern spans, then its CRF spans, both ordered by kind and start.

        CRF spans that overlap a pattern span are dropped.
        """
        encoded = [text.encode() for text in texts]
        spans_by_text = list(map(pattern_spans, texts))
        for text_index, entities in self._entities(encoded).items():
            char_offsets = _byte_to_char_offsets(encoded[text_index])
            in_pattern = np.zeros(len(texts[text_index]), bool)
            for span in spans_by_text[text_index]:
                in_pattern[span.start : span.end] = True
            spans = [
                Span(LEARNED_KINDS[label - 1], *char_offsets[[start, end]].tolist())
                for label, start, end in sorted(entities)
            ]
            spans_by_text[text_index] += [
                span for span in spans if not in_pattern[span.start : span.end].any()
            ]
        return spans_by_text

    def _entities(
        self, texts: Sequence[bytes]
    ) -> dict[int, list[tuple[int, int, int]]]:
        """Return entity labels and byte ranges by text index, merging same-label tokens separated by one space."""
        tokens = Tokens(texts)
        graph = tokens.describe(self.vocabulary).graph(self.hints, _NUM_LABELS)
        labels = Beliefs(self.weights, graph).marginals.argmax(axis=1)
        entities: dict[int, list[tuple[int, int, int]]] = {}
        for token in filter(tokens.core, np.flatnonzero(labels != OUTSIDE)):
            text_index, label, (start, end) = (
                int(tokens.texts[token]),
                int(labels[token]),
                tokens.byte_range(token),
            )
            text_entities = entities.setdefault(text_index, [])
            if (
                text_entities
                and text_entities[-1][0] == label
                and texts[text_index][text_entities[-1][2] : start] == b" "
            ):
                start = text_entities.pop()[1]
            text_entities.append((label, start, end))
        return entities


def fit_tagger(examples: Sequence[Example]) -> Tagger:
    """Train a tagger on annotated texts. Every span's kind must be in ``LEARNED_KINDS``."""
    encoded = [example.text.encode() for example in examples]
    label_by_byte = []
    for example, text in zip(examples, encoded):
        labels = np.full(len(example.text) + 1, OUTSIDE)
        for kind, start, end in example.spans:
            labels[start:end] = LEARNED_KINDS.index(kind) + 1
        label_by_byte.append(labels[_byte_to_char_offsets(text)])

    tokens = Tokens(encoded)
    labels = np.array(
        [
            label_by_byte[text_index][tokens.byte_range(token)[0]]
            for token, text_index in enumerate(tokens.texts)
        ]
    )
    word_text_pairs = {
        (tokens.core(token).lower(), tokens.texts[token])
        for token in np.flatnonzero(labels == OUTSIDE)
    }
    common_words = Counter(word for word, _ in sorted(word_text_pairs)).most_common(
        _VOCABULARY_WORDS
    )
    vocabulary = {
        word: word_id
        for word_id, (word, count) in enumerate(common_words, 1)
        if count >= _MIN_EXAMPLES_PER_WORD
    }
    features = tokens.describe(vocabulary)
    hints = features.learn_hints(labels, _NUM_LABELS)
    return Tagger(
        vocabulary,
        hints,
        fit_weights(features.graph(hints, _NUM_LABELS), labels, _NUM_LABELS),
    )


def fit_tagger_to_corpus(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0
) -> Tagger:
    """Train without annotations by inserting synthetic entities into short excerpts of at most ``sample_rows`` texts."""
    doc_hash = xxhash64("doc_id", lit(seed))
    start = (
        pmod(doc_hash, greatest(length("text") - EXCERPT_CHARACTERS, lit(1))).cast(
            "int"
        )
        + 1
    )
    sample = hash_sample(
        docs.select("doc_id", substring("text", start, EXCERPT_CHARACTERS)),
        doc_hash,
        sample_rows,
    )
    excerpts = sorted({excerpt for _, excerpt in sample.collect() if excerpt})
    return fit_tagger(
        generate_synthetic_examples(excerpts, max(_NUM_EXAMPLES, sample_rows), seed)
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` (code points, exclusive) of PII found in ``text``.

    Null and empty texts have no spans, and a text of any length is tagged as one graph. Rows are tagged
    independently, so duplicate rows and null ids need no special handling. Other columns are preserved,
    but an existing ``spans`` column is overwritten.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    return_type = "array<struct<kind: string, start: long, end: long>>"
    find_spans_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_tagger.value.find(_decode_texts(texts)),
        return_type,
    )
    return docs.withColumn("spans", find_spans_udf("text"))


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, e.g. ``[EMAIL]``. Null texts and all other data are unchanged."""
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def redact_batch(encoded: list[bytes]) -> list[str | None]:
        texts = _decode_texts(encoded)
        return [
            redact(text, spans) if spans else None
            for text, spans in zip(texts, broadcast_tagger.value.find(texts))
        ]

    return docs.withColumn(
        "text",
        coalesce(
            make_text_udf(docs.sparkSession, redact_batch, "string")("text"), "text"
        ),
    )


def redact(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder. Overlapping spans are merged and use the first span's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _byte_to_char_offsets(text: bytes) -> np.ndarray:
    """Map each UTF-8 byte offset, including the end offset, to its character offset."""
    return np.cumsum(np.frombuffer(text + b" ", np.uint8) & 0xC0 != 0x80) - 1
