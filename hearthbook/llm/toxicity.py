"""Toxicity scoring using a bidirectional GRU with attention pooling over word and character inputs.

Each word is represented by its word embedding concatenated with the sum of its character n-gram
embeddings, so the model generalizes to unseen spellings of a known stem. A text's score is the
maximum over its overlapping windows, so an insult counts equally regardless of text length or
position. Training likewise uses each text's highest-scoring window. Every word and n-gram maps to
a trainable embedding, regardless of frequency.

The network is trained in NumPy on a bounded sample. Scoring is a map-only operation using a
broadcast model, whose size is bounded by the vocabulary size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hearthbook.llm.adam import Adam, Parameters
from hearthbook.llm.attention_gru import ForwardPass, init_network, sigmoid
from hearthbook.llm.tasks import make_text_udf
from hearthbook.llm.toxicity_inputs import Vocabulary, Windows, choose_vocabulary
from hearthbook.llm.training_sample import Sample, draw_balanced_sample

SAMPLE_ROWS = 3_000
SAMPLE_BYTES = 8 << 20
THRESHOLD = 0.3

_INPUTS = ("word", "character")
_EMBEDDING, _HIDDEN = 6, 12
_LR_SCALE_BY_EPOCH = (1.0, 0.7, 0.25)
_STEPS_PER_EPOCH, _WINDOWS_PER_STEP = 50, 64
_WINDOWS_PER_BATCH = 512
_SHARED_LEARNING_RATE = 0.003


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``weights`` holds the network parameters and the ``word`` and ``character`` embeddings."""

    vocabulary: Vocabulary
    weights: Parameters

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each UTF-8 text is toxic."""
        windows = Windows(texts, self.vocabulary)
        return sigmoid(
            np.maximum.reduceat(
                _window_logits(self.weights, windows), windows.firsts
            ).astype(np.float64)
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> ToxicityModel:
    """Train a model on the documents whose ``doc_id`` has a non-null ``toxic`` flag in ``labels``.

    Uses a class-balanced sample of at most ``sample_rows`` distinct texts and ``sample_bytes`` in total,
    then corrects the scores for the true class priors. With only one class, the model always predicts
    that class. With no labels, it predicts that every text is clean.
    """
    binary_labels = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    return train(
        draw_balanced_sample(docs, binary_labels, sample_rows, sample_bytes),
        np.random.default_rng(seed),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``), based only on the full ``text``.

    A null or empty text is scored as having no known features. Rows are scored independently, so
    duplicates and null ids need no special handling. Existing ``score`` and ``predicted`` columns
    are overwritten; all others are preserved.
    """
    scored_df = docs.withColumn("score", _build_score_column(docs.sparkSession, model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_build_score_column(docs.sparkSession, model) < threshold)


def train(sample: Sample, rng: np.random.Generator) -> ToxicityModel:
    """Train all weights by minimizing log loss on each text's highest-scoring window."""
    weights = init_network(len(_INPUTS) * _EMBEDDING, _HIDDEN, rng)
    toxic, clean = (
        [text for text, label in zip(sample.texts, sample.labels) if label == x]
        for x in (True, False)
    )
    if not toxic or not clean:
        weights["bias"] += 7 if toxic else -7
        vocabulary = Vocabulary(np.empty(0, np.uint64))
        weights |= {
            name: np.zeros((vocabulary.size, _EMBEDDING), np.float32)
            for name in _INPUTS
        }
        return ToxicityModel(vocabulary, weights)

    vocabulary, feature_weights = choose_vocabulary(toxic, clean)
    padding = (0, vocabulary.size - len(feature_weights)), (0, _EMBEDDING - 1)
    weights |= {name: np.pad(feature_weights[:, None] / 4, padding) for name in _INPUTS}
    # Initialize so that a feature weight has the same effect through the word and character inputs.
    weights["input"][..., _EMBEDDING] = weights["input"][..., 0]

    windows = Windows(sample.texts, vocabulary)
    targets = np.array(sample.labels, np.float32)[windows.texts]
    initial_scores = (
        _embed(weights, windows, np.arange(windows.spellings))
        .sum(axis=1)[windows.words]
        .sum(axis=1)
    )
    dedicated_rows = slice(len(feature_weights))
    shared_rows = slice(len(feature_weights), None)
    # Dedicated rows need a low learning rate, or the model could overfit a small sample on common words alone.
    embedding_optimizer = Adam(
        {name: weights[name][dedicated_rows] for name in _INPUTS}, rate=0.001, floor=0.1
    )
    network_optimizer = Adam(weights, rate=0.03)
    for epoch, lr_scale in enumerate(_LR_SCALE_BY_EPOCH):
        top_windows = windows.highest(
            _window_logits(weights, windows) if epoch else initial_scores
        )
        # Every window of a clean text is clean, so random ones can serve as extra negative examples.
        train_windows = np.concatenate(
            [top_windows, rng.choice(np.flatnonzero(targets == 0), len(clean) // 2)]
        )
        for batch in rng.choice(train_windows, (_STEPS_PER_EPOCH, _WINDOWS_PER_STEP)):
            gradients = _compute_gradients(weights, windows, batch, targets[batch])
            # Plain SGD keeps a rare word's update proportional to its error; Adam would normalize the step sizes.
            for name in _INPUTS:
                weights[name][shared_rows] -= (
                    lr_scale * _SHARED_LEARNING_RATE * gradients[name][shared_rows]
                )
            embedding_optimizer.step(
                {name: gradients.pop(name)[dedicated_rows] for name in _INPUTS},
                lr_scale,
            )
            network_optimizer.step(gradients, lr_scale)
    weights["bias"] += np.log(sample.label_rows[True] / len(toxic)) - np.log(
        sample.label_rows[False] / len(clean)
    )
    return ToxicityModel(vocabulary, weights)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(model)
    return make_text_udf(
        spark, lambda texts: broadcast_model.value.score(texts), "double"
    )("text")


def _embed(weights: Parameters, windows: Windows, word_ids: np.ndarray) -> np.ndarray:
    """Return the concatenated word and character embedding for each word id."""
    embeddings = {
        name: np.zeros((len(word_ids), _EMBEDDING), np.float32) for name in _INPUTS
    }
    for name, positions, rows in windows.features(word_ids):
        run_starts = np.flatnonzero(np.diff(positions, prepend=-1))
        embeddings[name][positions[run_starts]] += np.add.reduceat(
            weights[name].take(rows, axis=0), run_starts
        )
    return np.hstack(list(embeddings.values()))


def _sum_by_group(
    group_ids: np.ndarray, vectors: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in vectors.T], axis=1
    ).astype(np.float32)


def _inputs(embeddings: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
    return embeddings.T.take(word_indices.T, axis=1).swapaxes(0, 1)


def _window_logits(weights: Parameters, windows: Windows) -> np.ndarray:
    embeddings = np.asfortranarray(
        _embed(weights, windows, np.arange(windows.spellings))
    )
    batches = np.split(
        windows.words, range(_WINDOWS_PER_BATCH, len(windows.words), _WINDOWS_PER_BATCH)
    )
    return np.concatenate(
        [
            ForwardPass(weights, _inputs(embeddings, word_ids)).logits
            for word_ids in batches
        ]
    )


def _compute_gradients(
    weights: Parameters, windows: Windows, batch: np.ndarray, targets: np.ndarray
) -> Parameters:
    word_ids, inverse = np.unique(windows.words[batch], return_inverse=True)
    forward = ForwardPass(
        weights, _inputs(_embed(weights, windows, word_ids), inverse), for_training=True
    )
    gradients, d_inputs = forward.backward(
        (sigmoid(forward.logits) - targets) / len(batch)
    )
    d_embeddings = _sum_by_group(
        inverse.ravel(),
        d_inputs.transpose(2, 0, 1).reshape(inverse.size, -1),
        len(word_ids),
    )
    d_embeddings_by_input = dict(zip(_INPUTS, np.hsplit(d_embeddings, len(_INPUTS))))
    gradients |= {name: np.zeros_like(weights[name]) for name in _INPUTS}
    for name, positions, rows in windows.features(word_ids):
        np.add.at(gradients[name], rows, d_embeddings_by_input[name][positions])
    return gradients
