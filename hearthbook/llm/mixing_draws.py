"""Sampling logic for a mix: source targets, per-shard source counts and slot-to-block assignment.

Sampling is deterministic given the seed and shard index, so any task can sample a shard
independently, and a retried task produces the same result.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from hearthbook.llm.arrays import run_positions, splitmix64

SLOT_SCHEMA = "shard long, slot int, source_no int, epoch int, block long, words long"

_FEISTEL_ROUNDS = 6


def allocate_targets(
    sizes: Sequence[int], weights: Sequence[float], total_share: float, max_epochs: int
) -> list[float]:
    """Allocate ``total_share`` of the total size across sources by weight.

    Each source is capped at ``max_epochs`` times its size, and the excess is redistributed.
    """
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("every source needs one weight, and none may be negative")
    nonzero_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(total_share) * sum(sizes)
    remaining_weight = sum(nonzero_weights.values())
    targets = [0.0] * len(sizes)
    for source in sorted(
        nonzero_weights, key=lambda source: sizes[source] / nonzero_weights[source]
    ):
        target = min(
            remaining_words * nonzero_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - nonzero_weights[source]
    return targets


def permute(indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(count)`` selected by its key.

    Uses a Feistel network over the next power of four, cycle-walking until the result is in range.
    """
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    permuted = indexes.astype(np.uint64)
    pending = np.arange(len(permuted))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for round_idx in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(right + splitmix64(keys[pending] + np.uint64(round_idx)))
                & mask
            )
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= counts[pending]]
    return permuted.astype(np.int64)


@dataclass(frozen=True)
class SamplingSchedule:
    """Deterministic assignment of source blocks to shard slots.

    ``sizes`` and ``quotas`` hold the available and target word counts, indexed by source number.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def draws(self) -> np.ndarray:
        """The total number of slots each source fills."""
        full_epochs, remaining_words = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return full_epochs * self._blocks_for(self.sizes) + self._blocks_for(
            remaining_words
        )

    @property
    def shards(self) -> int:
        """The number of shards; all but the last have ``shard_blocks`` slots."""
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count in all preceding shards, and in this shard.

        Bisects the shard range until one shard remains. At each step, the left half's counts are a
        multinomial sample from the range's counts, so the totals are met exactly.
        """
        start, end, counts = 0, self.shards, self.draws
        prior_counts = np.zeros_like(counts)
        while end - start > 1:
            middle = (start + end) // 2
            rng = np.random.default_rng([self.seed, start, end])
            left_counts = _sample_capped_multinomial(
                rng, (middle - start) * self.shard_blocks, counts
            )
            if shard < middle:
                end, counts = middle, left_counts
            else:
                start = middle
                counts = counts - left_counts
                prior_counts = prior_counts + left_counts
        return prior_counts, counts

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return the shard's slots as columns matching ``SLOT_SCHEMA``.

        A source's partial block comes last in each epoch, and its final slot is truncated to meet the quota.
        """
        prior_counts, counts = self.source_counts(shard)
        sources, positions = run_positions(counts)
        sizes = self.sizes[sources]
        epochs, draw_idx = np.divmod(
            prior_counts[sources] + positions, self._blocks_for(sizes)
        )
        is_full = draw_idx < sizes // self.block_words
        keys = splitmix64(
            splitmix64(sources + (self.seed << 32)) + epochs.astype(np.uint64)
        )
        blocks = draw_idx.copy()
        blocks[is_full] = permute(
            draw_idx[is_full], sizes[is_full] // self.block_words, keys[is_full]
        )
        remaining_epoch_words = (
            np.minimum(sizes, self.quotas[sources] - epochs * sizes)
            - draw_idx * self.block_words
        )
        return {
            "shard": np.full(len(sources), shard),
            "slot": np.random.default_rng([self.seed, shard, shard + 1]).permutation(
                len(sources)
            ),
            "source_no": sources,
            "epoch": epochs,
            "block": blocks,
            "words": np.minimum(remaining_epoch_words, self.block_words),
        }

    def _blocks_for(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)


def _sample_capped_multinomial(
    rng: np.random.Generator, num_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to and capped at ``available``, resampling any excess."""
    counts = np.zeros_like(available)
    while unfilled_slots := num_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(unfilled_slots, remaining / remaining.sum()), remaining
        )
    return counts
