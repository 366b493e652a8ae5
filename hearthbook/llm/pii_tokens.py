"""Build the PII tagger's input graph from texts: tokens, their features, and skip edges between mentions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache

import numpy as np
import pyarrow as pa

from hearthbook.llm.arrays import find_equal_runs, lengths_to_offsets, run_positions
from hearthbook.llm.skip_chain import OUTSIDE, TokenGraph

Shape = IntEnum(
    "Shape",
    "NONE OTHER LOWER TITLE UPPER NUMBER LONG_NUMBER MIXED LONG_MIXED ACCESS_KEY",
    start=0,
)
Gap = IntEnum("Gap", "NONE SPACE STOP COMMA ASSIGNMENT OTHER", start=0)

# Access key prefixes of widely used cloud, code-hosting and chat services.
KEY_PREFIXES = ("AIza", "AKIA", "ASIA", "ghp_", "sk_live_", "xoxb-")

_SEPARATORS = "\t\n\v\f\r \"'(),:;<=>[]{}"
_TRAILING_CHARS = _SEPARATORS + ".!?"
_IS_SEPARATOR = bytes(chr(byte) in _SEPARATORS for byte in range(256))
_UNKNOWN_WORD = 0
_MIN_SKIP_TOKEN_LENGTH = 3
_CHANCE_OCCURRENCES = 6


class Tokens:
    """Tokenized UTF-8 texts.

    A token's fragment extends to the next token; its core excludes trailing punctuation and whitespace.
    """

    def __init__(self, texts: Sequence[bytes]):
        content = b"".join(texts)
        self._text_bounds = lengths_to_offsets([len(text) for text in texts])
        is_separator = np.frombuffer(
            b"\1" + content.translate(_IS_SEPARATOR) + b"\1", bool
        )
        is_start = is_separator[:-1] & ~is_separator[1:]
        is_start[self._text_bounds] = True
        self._starts = np.flatnonzero(is_start)
        buffers = [None, pa.py_buffer(self._starts), pa.py_buffer(content)]
        fragments = pa.Array.from_buffers(
            pa.large_string(), len(self._starts) - 1, buffers
        ).dictionary_encode()
        self._fragments = fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._cores = [fragment.rstrip(_TRAILING_CHARS) for fragment in self._fragments]
        self._codes = fragments.indices.to_numpy()
        self.texts = np.repeat(
            np.arange(len(texts)),
            np.diff(np.searchsorted(self._starts, self._text_bounds)),
        )

    def core(self, token: int) -> str:
        """Return the token's text without trailing punctuation or whitespace."""
        return self._cores[self._codes[token]]

    def byte_range(self, token: int) -> tuple[int, int]:
        """Return the start and end byte offsets of the token's core within its text."""
        start = int(self._starts[token] - self._text_bounds[self.texts[token]])
        return start, start + len(self.core(token).encode())

    def describe(self, vocabulary: Mapping[str, int]) -> "Description":
        """Extract per-token features. ``vocabulary`` maps common lowercase words to ids starting at 1."""
        word_ids = [vocabulary.get(core.lower(), _UNKNOWN_WORD) for core in self._cores]
        shapes = list(map(_classify_shape, self._cores))
        gaps = [
            _classify_gap(fragment[len(core) :][:4])
            for fragment, core in zip(self._fragments, self._cores)
        ]
        mention_ids = self._mention_numbers(word_ids, shapes)
        word, shape, gap, mention = (
            np.array(x, np.int32)[self._codes]
            for x in (word_ids, shapes, gaps, mention_ids)
        )

        cue = word * len(Gap) + gap
        gap_before = self._shifted(gap, -1)
        cues = np.stack(
            [self._shifted(cue, -1), self._shifted(cue, -2) * (gap_before == Gap.SPACE)]
        )
        # Entities never continue past punctuation, so break the chain there.
        links_to_next = self._shifted(np.ones_like(word), 1) & (gap == Gap.SPACE)
        chain = np.where(links_to_next, np.arange(len(word)) + 1, -1)
        mention_tokens = np.flatnonzero(mention)
        mention_tokens = mention_tokens[
            np.argsort(mention[mention_tokens], kind="stable")
        ]
        _, group_sizes = find_equal_runs(
            mention[mention_tokens].astype(np.int64) * len(self._text_bounds)
            + self.texts[mention_tokens]
        )
        return Description(
            len(vocabulary) + 1,
            word,
            shape,
            gap_before,
            cues,
            chain,
            mention_tokens,
            group_sizes,
        )

    def _mention_numbers(self, word_ids: list[int], shapes: list[Shape]) -> list[int]:
        """Assign the same id to uncommon tokens that match ignoring case and punctuation; ordinary words get 0."""
        id_by_token: dict[str, int] = {}
        mention_ids = [0] * len(word_ids)
        for i, (core, word_id, shape) in enumerate(zip(self._cores, word_ids, shapes)):
            if (
                shape > Shape.LOWER
                and word_id == _UNKNOWN_WORD
                and len(core) >= _MIN_SKIP_TOKEN_LENGTH
            ):
                normalized = (
                    core if core.isalnum() else "".join(filter(str.isalnum, core))
                )
                mention_ids[i] = id_by_token.setdefault(
                    normalized.casefold(), len(id_by_token) + 1
                )
        return mention_ids

    def _shifted(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` positions from each token, or 0 if that falls outside the token's text."""
        window = slice(abs(offset) + offset, abs(offset) + offset + len(values))
        return np.where(
            np.pad(self.texts, abs(offset))[window] == self.texts,
            np.pad(values, abs(offset))[window],
            0,
        )


@dataclass(frozen=True)
class Description:
    """Per-token features.

    ``cues`` encodes the word and gap of each of the two preceding tokens. ``tied`` lists token indices
    ordered by mention group, and ``group_sizes`` holds the number of tokens in each group.
    """

    words: int
    word: np.ndarray
    shape: np.ndarray
    gap_before: np.ndarray
    cues: np.ndarray
    chain: np.ndarray
    tied: np.ndarray
    group_sizes: np.ndarray

    def learn_hints(self, labels: np.ndarray, num_labels: int) -> np.ndarray:
        """Return the most frequent label of mentions one and two tokens after each cue. Repeated mentions count once."""
        counts = np.zeros((len(self.cues), self.words * len(Gap), num_labels), int)
        group_ids, _ = run_positions(self.group_sizes)
        for counts_by_cue, cues in zip(counts, self.cues):
            cue, label, _ = np.unique(
                [cues[self.tied], labels[self.tied], group_ids], axis=1
            )
            np.add.at(counts_by_cue, (cue, label), 1)
        counts[:, : len(Gap)] = 0
        # Entities sometimes follow ordinary words by chance, so a cue's label must beat OUTSIDE by a clear margin.
        counts[..., OUTSIDE] = 3 * counts[..., OUTSIDE] + _CHANCE_OCCURRENCES
        return counts.argmax(axis=2)

    def graph(self, hints: np.ndarray, num_labels: int) -> TokenGraph:
        """Build the token graph. Skip edges link successive mentions, and any mention's hint propagates to its group."""
        hint = np.take_along_axis(hints, self.cues, axis=1).max(axis=0)
        is_title_case_pair = (
            (self.chain[:-1] >= 0)
            & (self.shape[:-1] == Shape.TITLE)
            & (self.shape[1:] == Shape.TITLE)
        )
        hint[1:] = np.maximum(hint[1:], hint[:-1] * is_title_case_pair)
        group_offsets = lengths_to_offsets(self.group_sizes)
        hint[self.tied] = np.repeat(
            np.maximum.reduceat(hint[self.tied], group_offsets[:-1]), self.group_sizes
        )
        skip_edges = np.full(len(hint), -1)
        skip_edges[self.tied[:-1]] = self.tied[1:]
        skip_edges[self.tied[group_offsets[1:] - 1]] = -1
        templates = [
            (self.shape * num_labels + hint, len(Shape) * num_labels),
            (self.shape * len(Gap) + self.gap_before, len(Shape) * len(Gap)),
            (self.word, self.words),
        ]
        feature_offsets = lengths_to_offsets([size for _, size in templates])
        features = np.stack(
            [values + offset for (values, _), offset in zip(templates, feature_offsets)]
        )
        return TokenGraph(
            features, int(feature_offsets[-1]), np.stack([self.chain, skip_edges])
        )


def _classify_shape(core: str) -> Shape:
    if len(core) >= 20 and core.startswith(KEY_PREFIXES):
        return Shape.ACCESS_KEY
    if core.isalpha() or core.replace("-", "").isalpha():
        return (
            Shape.LOWER
            if not core[0].isupper()
            else Shape.UPPER if core.isupper() else Shape.TITLE
        )
    num_digits = sum(map(str.isdigit, core))
    if not num_digits or "/" in core or "@" in core:
        return Shape.OTHER
    if any(map(str.isalpha, core)):
        return Shape.LONG_MIXED if len(core) >= 16 else Shape.MIXED
    return Shape.LONG_NUMBER if num_digits >= 7 else Shape.NUMBER


@lru_cache(maxsize=4096)
def _classify_gap(marks: str) -> Gap:
    for gap, chars in ((Gap.ASSIGNMENT, ":="), (Gap.COMMA, ",;"), (Gap.STOP, ".!?\n")):
        if any(char in marks for char in chars):
            return gap
    return Gap.SPACE if marks.isspace() else Gap.OTHER
