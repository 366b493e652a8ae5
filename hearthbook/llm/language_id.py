"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are counted over all labelled documents. The weights are fitted on a bounded
sample by FTRL-Proximal (McMahan et al., 2013), whose elastic-net penalty leaves most of them at
exactly zero. Probabilities are then calibrated by temperature scaling on held-out texts (Guo et
al., 2017). Prediction is a map over the documents using a broadcast model, whose size is fixed by
the number of hash slots.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hearthbook.llm.arrays import find_equal_runs
from hearthbook.llm.tasks import sum_counts, make_text_udf, to_utf8, expand_struct
from hearthbook.llm.training_sample import draw_balanced_sample
from hearthbook.llm.words import code_points

UNDETERMINED = "und"
SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 16 << 20

_HASH_BITS = 18
_MAX_NGRAM_LENGTH = 4
_SNIPPET_CHARACTERS = (6, 10, 16, 30, 100)
_CALIBRATION_INTERVAL = 5
_TEMPERATURES = np.geomspace(0.2, 20, 81)

Example = tuple[str, int]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has shape (languages, hash slots); ``idf`` has one value per slot."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, text: str) -> np.ndarray:
        """Return the uncalibrated score for each language."""
        slots, values = tf_idf(text, self.idf)
        return self.weights.take(slots, axis=1) @ values

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language and its probability, breaking ties by name."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], float(probabilities.max())


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal with L1/L2 penalties and per-coordinate learning rates ``alpha / (beta + sqrt(sum(grad**2)))``."""

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01

    def fit(
        self, examples: Sequence[Example], idf: np.ndarray, num_classes: int
    ) -> np.ndarray:
        """Apply one sparse update per example and return weights of shape (classes, hash slots)."""
        z = np.zeros((len(idf), num_classes), np.float32)
        grad_norms = np.zeros_like(z)
        for text, label in examples:
            slots, values = tf_idf(text, idf)
            active_z = z.take(slots, axis=0)
            grad_norm = grad_norms.take(slots, axis=0)
            weights = self._weights(active_z, grad_norm)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            grad_norms[slots] = new_grad_norm = np.sqrt(grad_norm**2 + gradient**2)
            z[slots] = (
                active_z + gradient - (new_grad_norm - grad_norm) / self.alpha * weights
            )
        return np.ascontiguousarray(self._weights(z, grad_norms).T)

    def _weights(self, z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + grad_norm) / self.alpha + self.l2
        )


DEFAULT_FTRL = Ftrl()


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    ftrl: Ftrl = DEFAULT_FTRL,
) -> LanguageModel:
    """Fit the classifier on rows with non-null ``doc_id``, ``text`` and ``lang``.

    Training uses at most ``sample_rows`` distinct texts and ``sample_bytes`` in total, balanced across
    languages, plus a random snippet of each so that the model also handles short texts. If no sampled
    text contains a letter, the model has no languages.
    """
    labelled = docs.select(
        "doc_id", "text", col("lang").cast("string").alias("label")
    ).dropna()
    texts = labelled.select(to_utf8("text"))
    doc_freqs = sum_counts(texts, _document_frequency_slots, (1 << _HASH_BITS) + 1)
    idf = (np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1).astype(np.float32)

    sample = draw_balanced_sample(labelled, labelled, sample_rows, sample_bytes)
    decoded = [
        (text.decode(errors="replace"), label)
        for text, label in zip(sample.texts, sample.labels)
    ]
    rng = np.random.default_rng(0)
    shuffled = [
        decoded[index]
        for index in rng.permutation(len(decoded))
        if _has_letter(decoded[index][0])
    ]
    languages = sorted({label for _, label in shuffled})
    training, calibration = _split_train_calibration(
        [(text, languages.index(label)) for text, label in shuffled]
    )
    snippets = [
        _sample_snippet(example, rng.choice(_SNIPPET_CHARACTERS), rng)
        for example in training
    ]
    model = LanguageModel(
        languages,
        idf,
        ftrl.fit(list(chain(*zip(training, snippets))), idf, len(languages)),
    )
    calibration += [
        _sample_snippet(example, length, rng)
        for example in calibration
        for length in _SNIPPET_CHARACTERS
    ]
    return replace(model, temperature=_fit_temperature(model, calibration))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, based only on the full ``text``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no
    languages. Rows are scored independently, so duplicates and null ids need no special handling.
    Existing ``lang_pred`` and ``score`` columns are overwritten; all other columns are preserved.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: list[bytes]) -> list[tuple[str, float]]:
        return [
            broadcast_model.value.predict(text.decode(errors="replace"))
            for text in texts
        ]

    return expand_struct(
        docs,
        make_text_udf(docs.sparkSession, predict, "lang_pred string, score double")(
            "text"
        ),
    )


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slots of a text's n-grams and their L2-normalised, sublinear TF-IDF values."""
    slots, counts = _count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(slots)
    return slots, values / np.linalg.norm(values)


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    characters = code_points(f" {text.lower()} ")
    hashes = np.ones(len(characters) + 1, np.uint32)
    hashes_by_length = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ characters[offset:]) * np.uint32(0x9E3779B1)
        hashes_by_length.append(hashes)
    slots = np.sort(np.concatenate(hashes_by_length) >> np.uint32(32 - _HASH_BITS))
    starts, counts = find_equal_runs(slots)
    return slots[starts].astype(np.intp), counts


def _document_frequency_slots(text: bytes) -> np.ndarray:
    """Return a text's distinct hash slots, plus a trailing sentinel slot used to count documents."""
    return np.append(_count_ngrams(text.decode(errors="replace"))[0], 1 << _HASH_BITS)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _split_train_calibration(
    examples: list[Example],
) -> tuple[list[Example], list[Example]]:
    """Hold out a calibration set stratified by language. Each language's first examples always go to training."""
    training, calibration, label_counts = [], [], {}
    for example in examples:
        label_counts[example[1]] = label_counts.get(example[1], 0) + 1
        (
            training
            if label_counts[example[1]] % _CALIBRATION_INTERVAL
            else calibration
        ).append(example)
    return training, calibration


def _sample_snippet(example: Example, length: int, rng: np.random.Generator) -> Example:
    text, label = example
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length], label


def _fit_temperature(model: LanguageModel, examples: list[Example]) -> float:
    """Grid-search the temperature that minimises log loss, skipping letterless texts, which get no prediction."""
    examples = [example for example in examples if _has_letter(example[0])]
    if not examples:
        return 1.0
    logits = np.array([model.logits(text) for text, _ in examples], np.float64)
    margins = (
        logits
        - logits[np.arange(len(examples)), [label for _, label in examples]][:, None]
    )
    losses = [
        np.logaddexp.reduce(margins / temperature, axis=1).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
