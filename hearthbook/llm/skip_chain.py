"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Each token is connected to its two neighbours and, by skip edges, to the previous and next mention
of the same word at any distance. Skip edges create cycles, so marginals are approximated with loopy
belief propagation, and training uses the likelihood gradient computed from those marginals.
"""

from dataclasses import dataclass

import numpy as np

from hearthbook.llm.adam import Adam, Parameters

OUTSIDE = 0

_EDGE_KINDS = ("chain", "skip")
_MAX_SWEEPS = 50
_TOLERANCE = 0.02


@dataclass(frozen=True)
class TokenGraph:
    """Token features and edges. ``features`` holds feature ids with shape (templates, tokens). ``successors``
    holds the target of each token's forward edge for each edge kind (chain, skip), or -1 if there is none.
    """

    features: np.ndarray
    feature_count: int
    successors: np.ndarray


class Beliefs:
    """Per-token ``marginals``, computed by sum-product message passing.

    After the first sweep, only tokens whose incoming messages changed send new ones. Most tokens
    converge immediately, and each text's result is independent of the other texts in the graph.
    """

    def __init__(self, weights: Parameters, graph: TokenGraph):
        self._graph = graph
        scores = sum(
            weights["token"].take(feature_ids, axis=0) for feature_ids in graph.features
        )
        self._evidence = np.exp(np.clip(scores - scores[:, OUTSIDE, None], -30, 30))
        # Directions 2k and 2k + 1 are forward and backward along edges of kind k.
        self._potentials = [
            np.exp(log_potential)
            for kind in _EDGE_KINDS
            for log_potential in (weights[kind], weights[kind].T)
        ]
        self._neighbours = [
            neighbours
            for successors in graph.successors
            for neighbours in (successors, _invert_edges(successors))
        ]
        # Initialise incoming messages as if every neighbour were known to be OUTSIDE.
        self._heard = [
            np.stack(
                [
                    np.ones_like(potential[OUTSIDE]),
                    _normalize_rows(potential[:, OUTSIDE]),
                ]
            ).take(neighbours >= 0, axis=0)
            for neighbours, potential in zip(self._neighbours, self._potentials)
        ]
        all_tokens = senders = np.arange(len(scores))
        for _ in range(_MAX_SWEEPS):
            if not len(senders := self._sweep(senders)):
                break
        self.marginals = _normalize_rows(self._belief(all_tokens))

    def unaided_marginals(self) -> np.ndarray:
        """Return marginals from the unary potentials alone, ignoring all messages."""
        return _normalize_rows(self._evidence)

    def expected_pairs(self, kind: int) -> np.ndarray:
        """Return the expected count of each label pair over edges of the given kind."""
        sources = np.flatnonzero(self._graph.successors[kind] >= 0)
        targets = self._graph.successors[kind][sources]
        left = _normalize_rows(
            self._belief(sources) / self._heard[2 * kind].take(sources, axis=0)
        )
        right = _normalize_rows(
            self._belief(targets) / self._heard[2 * kind + 1].take(targets, axis=0)
        )
        potential = self._potentials[2 * kind]
        return potential * ((left / _row_sums((left @ potential) * right)).T @ right)

    def _belief(self, tokens: np.ndarray) -> np.ndarray:
        belief = self._evidence.take(tokens, axis=0)
        for incoming in self._heard:
            belief *= incoming.take(tokens, axis=0)
        return belief

    def _sweep(self, senders: np.ndarray) -> np.ndarray:
        beliefs = self._belief(senders)
        is_updated = np.zeros(len(self._evidence), bool)
        outgoing = []
        for neighbours, incoming, potential in zip(
            self._neighbours, self._heard, self._potentials
        ):
            connected = np.flatnonzero(neighbours[senders] >= 0)
            cavity_beliefs = beliefs.take(connected, axis=0) / incoming.take(
                senders[connected], axis=0
            )
            outgoing.append(
                (
                    neighbours[senders[connected]],
                    _normalize_rows(cavity_beliefs @ potential),
                )
            )
        for direction, (receivers, messages) in enumerate(outgoing):
            incoming = self._heard[direction ^ 1]
            changed = np.flatnonzero(
                _row_sums(np.abs(messages / incoming.take(receivers, axis=0) - 1))
                > _TOLERANCE
            )
            incoming[receivers[changed]] = messages[changed]
            is_updated[receivers[changed]] = True
        return np.flatnonzero(is_updated)


def fit_weights(
    graph: TokenGraph,
    labels: np.ndarray,
    label_count: int,
    steps: int = 50,
    l2: float = 0.3,
) -> Parameters:
    """Fit the feature weights and the chain and skip edge potentials by L2-regularised maximum likelihood.

    The objective adds a unary-only likelihood to the CRF likelihood. Without it, the model could rely on
    neighbours alone to label a capitalised word OUTSIDE, and would tag a long run of them as an entity.
    """
    feature_count = graph.feature_count
    weights = {
        kind: np.zeros((label_count, label_count), np.float32) for kind in _EDGE_KINDS
    }
    weights["token"] = np.zeros((feature_count, label_count), np.float32)
    one_hot = np.eye(label_count, dtype=np.float32)[labels]
    observed_pairs = [
        one_hot[successors >= 0].T @ one_hot[successors[successors >= 0]]
        for successors in graph.successors
    ]
    optimiser = Adam(weights, rate=0.2, floor=1.0, square_decay=0.9)
    for _ in range(steps):
        beliefs = Beliefs(weights, graph)
        errors = np.tile(
            (beliefs.marginals + beliefs.unaided_marginals() - 2 * one_hot).T,
            len(graph.features),
        )
        gradients = {
            name: beliefs.expected_pairs(kind) - observed_pairs[kind]
            for kind, name in enumerate(_EDGE_KINDS)
        }
        for name in _EDGE_KINDS:
            # Edges only penalise disagreement. A reward for agreement would grow with mention count
            # or run length until it outweighed the unary potentials.
            np.fill_diagonal(gradients[name], 0)
        gradients["token"] = np.stack(
            [
                np.bincount(graph.features.ravel(), error, feature_count)
                for error in errors
            ],
            1,
        )
        optimiser.step(
            {
                name: gradient + l2 * weights[name]
                for name, gradient in gradients.items()
            }
        )
    return weights


def _invert_edges(successors: np.ndarray) -> np.ndarray:
    predecessors = np.full_like(successors, -1)
    predecessors[successors[successors >= 0]] = np.flatnonzero(successors >= 0)
    return predecessors


def _row_sums(values: np.ndarray) -> np.ndarray:
    return values @ np.ones((values.shape[-1], 1), values.dtype)


def _normalize_rows(values: np.ndarray) -> np.ndarray:
    return values / _row_sums(values)
