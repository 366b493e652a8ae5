"""Re-Pair grammar compression for one shard of ids (Larsson and Moffat, 1999).

The textbook algorithm replaces one pair at a time. Here each pass replaces every occurrence of a
frequent pair that outranks the two pairs overlapping it, so a shard needs only a few vectorized passes.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from hearthbook.llm.arrays import (
    find_equal_runs,
    lengths_to_offsets,
    run_positions,
    splitmix64,
    find_true_runs,
)


@dataclass(frozen=True)
class Grammar:
    """Symbols below ``first_rule`` are terminal ids; symbol ``first_rule + r`` expands to ``left[r]``, ``right[r]``."""

    first_rule: int
    left: np.ndarray
    right: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.concatenate(
            [np.ones(self.first_rule, np.int32), self.expansion_lengths]
        )

    @cached_property
    def _bounds(self) -> np.ndarray:
        return lengths_to_offsets(self._lengths[self.sequence])

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the symbols that overlap that range."""
        total = int(self._bounds[-1])
        start = max(start, 0)
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.empty(0, np.int32)
        ids = np.empty(stop - start, np.int32)
        overlapping = slice(
            np.searchsorted(self._bounds, start, "right") - 1,
            np.searchsorted(self._bounds, stop),
        )
        symbols = self.sequence[overlapping]
        offsets = self._bounds[overlapping] - start
        while len(symbols):
            is_terminal = symbols < self.first_rule
            terminals = np.flatnonzero(is_terminal)
            nonterminals = np.flatnonzero(~is_terminal)
            ids[offsets[terminals]] = symbols[terminals]
            rules = symbols[nonterminals] - self.first_rule
            offsets = offsets[nonterminals]
            left, right = self.left[rules], self.right[rules]
            right_offsets = offsets + self._lengths[left]
            need_left = right_offsets > 0
            need_right = right_offsets < len(ids)
            symbols = np.concatenate([left[need_left], right[need_right]])
            offsets = np.concatenate([offsets[need_left], right_offsets[need_right]])
        return ids


def build_grammar(ids: np.ndarray, min_count: int = 4) -> Grammar:
    """Replace frequent pairs until no new rule would be used at least ``min_count`` times.

    A rule is stored as three integers, so the default is the smallest count at which it saves space.
    """
    if min_count < 2:
        raise ValueError("min_uses must be at least 2")
    sequence = np.array(ids, np.int32)
    first_rule = int(sequence.max(initial=0)) + 1
    lengths = np.ones(first_rule, np.int32)
    left = right = np.empty(0, np.int32)
    # A pair of existing symbols never becomes more frequent, so infrequent pairs are not recounted.
    is_candidate = np.ones(len(sequence), bool)
    while len(positions := np.flatnonzero(is_candidate[:-1])):
        is_candidate[:] = False
        positions, counts, tie_breakers = _find_frequent_pairs(
            sequence, positions, len(lengths), min_count
        )
        pair_ids = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        is_selected = _select_non_overlapping(
            positions, (counts << 24 | tie_breakers)[pair_ids], len(sequence)
        )
        selected_counts = np.bincount(pair_ids[is_selected], minlength=len(counts))
        is_rule = selected_counts >= min_count
        # Selected occurrences too few to form a rule stop being candidates, so every pass makes progress.
        is_candidate[positions[~is_selected]] = True
        replaced = positions[is_selected & is_rule[pair_ids]]
        first_occurrences = replaced[lengths_to_offsets(selected_counts[is_rule])[:-1]]
        new_left = sequence[first_occurrences]
        new_right = sequence[first_occurrences + 1]
        sequence[replaced] = np.repeat(
            len(lengths) + np.arange(len(first_occurrences)), selected_counts[is_rule]
        )
        left = np.concatenate([left, new_left])
        right = np.concatenate([right, new_right])
        lengths = np.concatenate([lengths, lengths[new_left] + lengths[new_right]])
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[replaced + 1] = False
        is_candidate[replaced] = is_candidate[replaced - 1] = True
        keep_indices = np.flatnonzero(keep_mask)
        sequence = sequence[keep_indices]
        is_candidate = is_candidate[keep_indices]
    return Grammar(first_rule, left, right, lengths[first_rule:], sequence)


def _find_frequent_pairs(
    sequence: np.ndarray, positions: np.ndarray, num_symbols: int, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions of frequent pairs, grouped by pair, with each pair's count and 24-bit tie-breaker."""
    keys = sequence[positions].astype(np.int64) * num_symbols + sequence[1:][positions]
    position_bits = len(sequence).bit_length()
    if 2 * num_symbols.bit_length() + position_bits < 64:
        # Sorting keys with the position packed into their low bits is several times faster than argsort.
        packed = np.sort(keys << position_bits | positions)
        keys = packed >> position_bits
        positions = packed & ((1 << position_bits) - 1)
    else:
        order = np.argsort(keys, kind="stable")
        keys, positions = keys[order], positions[order]
    starts, counts = find_equal_runs(keys)
    is_frequent = counts >= min_count
    tie_breakers = (splitmix64(keys[starts[is_frequent]]) >> np.uint64(40)).astype(
        np.int64
    )
    return positions[np.repeat(is_frequent, counts)], counts[is_frequent], tie_breakers


def _select_non_overlapping(
    positions: np.ndarray, ranks: np.ndarray, sequence_length: int
) -> np.ndarray:
    """Return a mask of occurrences ranked no lower than their neighbours, keeping every other one in a tied run."""
    padded = np.zeros(sequence_length + 2, np.int64)
    padded[1:][positions] = ranks
    is_selected = (
        (padded[1:-1] >= padded[:-2])
        & (padded[1:-1] >= padded[2:])
        & (padded[1:-1] > 0)
    )
    starts, ends = find_true_runs(is_selected[:-1] & is_selected[1:])
    run_ids, offsets = run_positions((ends - starts + 1) // 2)
    is_selected[starts[run_ids] + 2 * offsets + 1] = False
    return is_selected[positions]
