"""Feature extraction for the toxicity model: words, character n-grams and overlapping word windows."""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from hearthbook.llm.arrays import (
    find_sorted,
    ngram_hashes,
    lengths_to_offsets,
    run_positions,
)
from hearthbook.llm.words import code_points, word_hashes

WINDOW_WORDS = 128
STRIDE_WORDS = 96

# Apostrophes and symbols that replace letters in obfuscated words are not treated as separators.
_SEPARATORS = b'!"#%&()+,-./:;<=>?[\\]^_`{|}~'
_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_NGRAM_LENGTHS = range(3, 9)
_WORDS_PER_BATCH = 8192
_HASH_PARTS = 16
_SHARED_BITS = 18
_SHARED_SHIFT = np.uint64(64 - _SHARED_BITS)
# Placeholder for an empty text. It is a separator, so it cannot collide with a real word.
_PAD_WORD = b"."

_NUM_COMMON_WORDS = 300
_NUM_DISCRIMINATIVE_FEATURES = 2_000
_MIN_RATE_RATIO = 5.0
_SIMILARITY_THRESHOLD = 0.8
# Log-likelihood ratio in nats. The best of several hundred thousand features reaches about this level by chance.
_MIN_EVIDENCE = 10.0


@dataclass(frozen=True)
class Vocabulary:
    """Maps any word or n-gram to an embedding row.

    Features whose 64-bit hash is in the sorted ``keys`` array have a dedicated row. All others are
    bucketed into the remaining rows by the high bits of their hash.
    """

    keys: np.ndarray

    @property
    def size(self) -> int:
        """The total number of embedding rows."""
        return len(self.keys) + (1 << _SHARED_BITS)

    @cached_property
    def _sieve(self) -> np.ndarray:
        bucket_has_key = np.zeros(1 << _SHARED_BITS, bool)
        bucket_has_key[self.keys >> _SHARED_SHIFT] = True
        return bucket_has_key

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """Return each hash's embedding row, searching ``keys`` only for hashes whose high bits match a key's."""
        high_bits = (hashes >> _SHARED_SHIFT).astype(np.int32)
        candidates = np.flatnonzero(self._sieve.take(high_bits))
        dedicated_rows = find_sorted(self.keys, hashes[candidates])
        rows = high_bits + len(self.keys)
        rows[candidates[dedicated_rows >= 0]] = dedicated_rows[dedicated_rows >= 0]
        return rows


class Windows:
    """Texts split into overlapping windows that cover every word. An empty text has one empty window.

    Each distinct word is assigned an integer id, with 0 reserved for padding.
    """

    def __init__(self, texts: Sequence[bytes], vocabulary: Vocabulary):
        words_by_text = pc.ascii_split_whitespace(
            pa.array([_normalize(text) or _PAD_WORD for text in texts], pa.string())
        )
        encoded = words_by_text.flatten().dictionary_encode()
        unique_words = encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        word_ids = np.arange(1, len(unique_words) + 1, dtype=np.int32) * (
            unique_words != _PAD_WORD
        )
        self._vocabulary = vocabulary
        self._spellings = unique_words
        self.spellings = len(unique_words) + 1

        offsets = words_by_text.offsets.to_numpy()
        window_counts = 1 + -(
            -np.maximum(np.diff(offsets) - WINDOW_WORDS, 0) // STRIDE_WORDS
        )
        self.texts, window_positions = run_positions(window_counts)
        self.firsts = lengths_to_offsets(window_counts)[:-1]
        starts = offsets[self.texts] + window_positions * STRIDE_WORDS
        padded_ids = np.pad(word_ids[encoded.indices.to_numpy()], (0, WINDOW_WORDS))
        self.words = sliding_window_view(padded_ids, WINDOW_WORDS)[starts]
        self.words *= (
            np.arange(WINDOW_WORDS) < (offsets[1:][self.texts] - starts)[:, None]
        )

    def features(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield batches of (input name, positions in ``word_ids``, embedding rows) for the given words."""
        positions = np.flatnonzero(word_ids)
        words = self._spellings[word_ids[positions] - 1]
        yield "word", positions, self._vocabulary.rows(word_hashes(b" ".join(words)))
        for word_indices, hashes in _ngrams(words):
            yield "character", positions[word_indices], self._vocabulary.rows(hashes)

    def highest(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-scoring window."""
        return np.lexsort((-scores, self.texts))[self.firsts]


def choose_vocabulary(
    toxic: Sequence[bytes], clean: Sequence[bytes]
) -> tuple[Vocabulary, np.ndarray]:
    """Return a vocabulary of common words and features overrepresented in toxic texts, plus their weights.

    Labels apply to whole texts, although only a word or two may be toxic. A network trained from scratch
    overfits such texts before it identifies those words, so its embeddings are initialized from these
    weights, which are log rate ratios. The shared rows used by all other features are initialized to zero.
    """
    counts_by_label = [_count_word_contexts(texts) for texts in (toxic, clean)]
    words = sorted(set().union(*counts_by_label))
    word_counts = np.array(
        [[counts[word] for word in words] for counts in counts_by_label], np.float64
    )
    hashed_words = word_hashes(b" ".join(words))
    common_hashes = hashed_words[
        np.argsort(-word_counts.sum(axis=0), kind="stable")[:_NUM_COMMON_WORDS]
    ]

    def select_features(word_counts: np.ndarray) -> dict[int, float]:
        return _select_predictive_features(
            (
                _extract_features(words, hashed_words, partition)
                for partition in range(_HASH_PARTS)
            ),
            word_counts,
        )

    weights = select_features(word_counts)
    # Rare insults are not significant across all toxic texts, so rerun selection on those with no frequent insult.
    toxic_words = _select_high_weight_words(
        words, hashed_words, *_with_rows(weights, common_hashes)
    )
    if unmatched_texts := [
        text for text in toxic if toxic_words.isdisjoint(_normalize(text).split())
    ]:
        doc_frequencies = Counter(
            word for text in unmatched_texts for word in set(_normalize(text).split())
        )
        counts = _count_word_contexts(unmatched_texts) & doc_frequencies
        weights = (
            select_features(
                np.array([[counts[word] for word in words], word_counts[1]])
            )
            | weights
        )
    return _with_rows(weights, common_hashes)


def _with_rows(
    weights: dict[int, float], common_hashes: np.ndarray
) -> tuple[Vocabulary, np.ndarray]:
    keys = np.union1d(np.array(list(weights), np.uint64), common_hashes)
    return Vocabulary(keys), np.array(
        [weights.get(key, 0) for key in keys.tolist()], np.float32
    )


def _select_high_weight_words(
    words: list[bytes],
    hashed_words: np.ndarray,
    vocabulary: Vocabulary,
    weights: np.ndarray,
) -> set:
    """Return the words whose feature weights sum to at least ``log(_MIN_RATE_RATIO)``."""
    row_weights = np.pad(weights, (0, vocabulary.size - len(weights)))
    totals = row_weights[vocabulary.rows(hashed_words)]
    for word_indices, hashes in _ngrams(words):
        np.add.at(totals, word_indices, row_weights[vocabulary.rows(hashes)])
    return set(compress(words, totals >= np.log(_MIN_RATE_RATIO)))


def _count_word_contexts(texts: Sequence[bytes]) -> Counter:
    """Count each word's distinct trigram contexts, so repeated lines and near-duplicates count only once."""
    texts = list(map(_normalize, texts))
    contexts = np.concatenate(
        [ngram_hashes(np.pad(word_hashes(text), 1), 3) for text in texts]
    )
    is_first = np.zeros(len(contexts), bool)
    is_first[np.unique(contexts, return_index=True)[1]] = True
    return Counter(compress(chain.from_iterable(map(bytes.split, texts)), is_first))


def _extract_features(
    words: Sequence[bytes], hashed_words: np.ndarray, partition: int
) -> tuple[np.ndarray, ...]:
    """Return the word indices and hashes of the word and n-gram features in one hash-range partition."""
    chunks = []
    for word_indices, hashes in chain(
        [(np.arange(len(words), dtype=np.int32), hashed_words)], _ngrams(words)
    ):
        in_partition = np.flatnonzero(
            hashes // np.uint64(2**64 // _HASH_PARTS) == partition
        )
        chunks.append((word_indices[in_partition], hashes[in_partition]))
    return tuple(map(np.concatenate, zip(*chunks)))


def _select_predictive_features(
    features: Iterable[tuple[np.ndarray, np.ndarray]], word_counts: np.ndarray
) -> dict[int, float]:
    """Greedily select features by log-likelihood ratio, excluding the words covered after each step.

    Features that cover those words about equally well split the weight, so a benign word containing
    only one of them receives a small share.
    """
    totals = word_counts.sum(axis=1, keepdims=True) + 1
    candidates = []
    for word_indices, hashes in features:
        _, feature_ids = np.unique(hashes, return_inverse=True)
        is_candidate = (
            _evidence(feature_ids, word_counts[:, word_indices], totals)[0]
            >= _MIN_EVIDENCE
        )[feature_ids]
        candidates.append((word_indices[is_candidate], hashes[is_candidate]))
    word_indices, hashes = map(np.concatenate, zip(*candidates))
    keys, feature_ids = np.unique(hashes, return_inverse=True)

    weights: dict[int, float] = {}
    llr, log_rate_ratios = _evidence(feature_ids, word_counts[:, word_indices], totals)
    while (max_llr := llr.max(initial=0)) >= _MIN_EVIDENCE and len(
        weights
    ) < _NUM_DISCRIMINATIVE_FEATURES:
        word_counts = word_counts.copy()
        word_counts[:, word_indices[feature_ids == llr.argmax()]] = 0
        residual_stats = _evidence(feature_ids, word_counts[:, word_indices], totals)
        similar_features = np.flatnonzero(
            llr - residual_stats[0] >= _SIMILARITY_THRESHOLD * max_llr
        )
        weights |= zip(
            keys[similar_features].tolist(),
            log_rate_ratios[similar_features] / len(similar_features),
        )
        llr, log_rate_ratios = residual_stats
    return weights


def _evidence(
    feature_ids: np.ndarray, word_counts: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's log-likelihood ratio (LLR) and log toxic-to-clean rate ratio.

    The LLR is zero for features whose rate ratio is below ``_MIN_RATE_RATIO``.
    """
    counts = np.array([np.bincount(feature_ids, row) for row in word_counts])
    priors = totals / totals.sum()
    llr = (
        counts
        * np.log(np.maximum(counts, 1) / (priors * np.maximum(counts.sum(axis=0), 1)))
    ).sum(axis=0)
    toxic_rate, clean_rate = counts / priors + 1
    return llr * (toxic_rate >= _MIN_RATE_RATIO * clean_rate), np.log(
        toxic_rate / clean_rate
    )


def _normalize(text: bytes) -> bytes:
    return text.decode(errors="replace").lower().encode().translate(_TO_SPACES).strip()


def _ngrams(words: Sequence[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (word indices, hashes) for the words' character n-grams, including boundary spaces."""
    for start in range(0, len(words), _WORDS_PER_BATCH):
        characters = code_points(
            f" {b' '.join(words[start : start + _WORDS_PER_BATCH]).decode()} "
        )
        word_indices = start + np.cumsum(characters == ord(" "), dtype=np.int32) - 1
        hashes = np.ones(len(characters) + 1, np.uint64)
        for length in range(1, min(_NGRAM_LENGTHS.stop, len(characters) + 1)):
            hashes = (hashes[:-1] ^ characters[length - 1 :]) * np.uint64(
                0x9E3779B97F4A7C15
            )
            if length in _NGRAM_LENGTHS:
                within_word = np.flatnonzero(
                    word_indices[: len(hashes)] == word_indices[length - 2 : -1]
                )
                yield word_indices[within_word], hashes[within_word]
