"""Suffix automaton (Blumer et al., 1985) over one shard of passages, stored in flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from hearthbook.llm.arrays import find_sorted, lengths_to_offsets

_ROOT = 0


@dataclass(frozen=True)
class SuffixAutomaton:
    """Accepts every word sequence that occurs in a passage and tracks the first document containing it.

    ``edges`` holds the sorted transition keys ``state * len(alphabet) + symbol``, and ``targets`` holds
    their target states. ``links``, ``lengths`` and ``first_docs`` are indexed by state.
    """

    alphabet: np.ndarray
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    first_docs: np.ndarray

    def matching_statistics(
        self, texts: Sequence[np.ndarray], doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending at each word, concatenated across ``texts``.

        Only matches in documents with a smaller id count. All texts advance in lockstep, each
        following one transition or suffix link per iteration.
        """
        symbols = find_sorted(self.alphabet, np.concatenate(texts))
        statistics = np.zeros(len(symbols), np.int64)
        offsets = lengths_to_offsets([len(text) for text in texts])
        cursors, ends = offsets[:-1], offsets[1:]
        states, match_lengths = np.full(len(texts), _ROOT), np.zeros(
            len(texts), np.int64
        )
        while (active := cursors < ends).any():
            cursors, ends, states, match_lengths, doc_ids = (
                x[active] for x in (cursors, ends, states, match_lengths, doc_ids)
            )
            edge_indices = find_sorted(
                self.edges, states * len(self.alphabet) + symbols[cursors]
            )
            targets = self.targets[edge_indices]
            can_extend = (
                (symbols[cursors] >= 0)
                & (edge_indices >= 0)
                & (self.first_docs[targets] < doc_ids)
            )
            consumed = can_extend | (states == _ROOT)
            states = np.where(
                can_extend, targets, np.maximum(self.links[states], _ROOT)
            ).astype(np.int64)
            match_lengths = np.where(
                can_extend, match_lengths + 1, self.lengths[states]
            )
            statistics[cursors] = match_lengths
            cursors = cursors + consumed
        return statistics


def build_automaton(
    passages: Sequence[np.ndarray], doc_ids: np.ndarray
) -> SuffixAutomaton:
    """Build an automaton from passages of word hashes and their document ids. Requires at least one word."""
    alphabet, symbols = np.unique(np.concatenate(passages), return_inverse=True)
    offsets = lengths_to_offsets([len(passage) for passage in passages])
    builder = _AutomatonBuilder()
    # Insert in id order so the document that creates a state is the first to contain its strings.
    for i in np.argsort(doc_ids, kind="stable").tolist():
        builder.add(symbols[offsets[i] : offsets[i + 1]].tolist(), int(doc_ids[i]))

    sources = np.repeat(
        np.arange(len(builder.moves)),
        [len(transitions) for transitions in builder.moves],
    )
    edges = sources * len(alphabet) + np.fromiter(
        chain.from_iterable(builder.moves), np.int64
    )
    targets = np.fromiter(
        chain.from_iterable(map(dict.values, builder.moves)), np.int32
    )
    order = np.argsort(edges)
    links = np.array(builder.links, np.int32)
    lengths = np.array(builder.lengths, np.int32)
    return SuffixAutomaton(
        alphabet,
        edges[order],
        targets[order],
        links,
        lengths,
        np.array(builder.first_docs),
    )


class _AutomatonBuilder:
    """Online suffix automaton builder that restarts at the root for each passage."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.first_docs = [0]

    def add(self, symbols: list[int], doc_id: int) -> None:
        transitions, links = self.moves, self.links
        last = _ROOT
        for symbol in symbols:
            if symbol in transitions[last]:
                last = self._exact_target(last, symbol)
                continue
            state = last
            last = self._new_state({}, _ROOT, self.lengths[last] + 1, doc_id)
            while state >= 0 and symbol not in transitions[state]:
                transitions[state][symbol] = last
                state = links[state]
            if state >= 0:
                links[last] = self._exact_target(state, symbol)

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning the target if needed."""
        target = self.moves[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        clone = self._new_state(
            dict(self.moves[target]),
            self.links[target],
            length,
            self.first_docs[target],
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _new_state(
        self, transitions: dict[int, int], link: int, length: int, first_doc: int
    ) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        self.first_docs.append(first_doc)
        return len(self.moves) - 1
