"""Assign blocks from multiple sources to shards uniformly at random, without a global shuffle.

The root of a binary tree holds every source's quota of blocks. Each node assigns a multivariate
hypergeometric sample of its blocks to its left child and the rest to its right, so the quotas are
met exactly. A node's sample depends only on the seed and its position in the tree, so each task can
compute its own shards independently.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from leadweave.llm.arrays import lengths_to_segment_ids, concat_ranges, mix64

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class SplittingTree:
    """Distributes ``quotas[s]`` blocks of each source ``s`` over ``shards`` equal-sized shards."""

    quotas: np.ndarray
    shards: int
    seed: int

    def deal(self, shard_range: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard in ``shard_range`` with the source and index of each of its blocks."""
        stack = [(0, self.shards, np.zeros_like(self.quotas), self.quotas)]
        total_blocks = int(self.quotas.sum())
        while stack:
            low, high, starts, counts = stack.pop()
            if high <= shard_range.start or low >= shard_range.stop:
                continue
            if high - low == 1:
                # Shards hold disjoint index ranges, so their permuted blocks are also disjoint.
                sources = lengths_to_segment_ids(counts)
                keys = mix64(mix64(sources) + np.uint64(self.seed))
                yield low, sources, permute(
                    concat_ranges(starts, counts), self.quotas[sources], keys
                )
                continue
            middle = (low + high) // 2
            left_size = (
                total_blocks * middle // self.shards - total_blocks * low // self.shards
            )
            left_counts = sample_hypergeometric(
                np.random.default_rng([self.seed, low, high]), counts, left_size
            )
            stack += [
                (middle, high, starts + left_counts, counts - left_counts),
                (low, middle, starts, left_counts),
            ]


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, size: int
) -> np.ndarray:
    """Sample ``size`` items without replacement and return the count per category.

    Supports any population size, whereas NumPy's sampler is limited to a billion items. Takes a
    Bernoulli sample, then repeatedly corrects the surplus or shortfall the same way. All items are
    treated symmetrically, so the final subset is uniform.
    """
    sampled = np.zeros_like(counts)
    while shortfall := size - int(sampled.sum()):
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materializing it.

    Uses a Feistel network over the next larger perfect square, with cycle walking: out-of-range
    results are permuted again.
    """
    radices = np.sqrt(sizes).astype(np.int64) + 1
    permuted = indices.copy()
    pending = np.arange(len(indices))
    while len(pending):
        radix = radices[pending]
        left, right = np.divmod(permuted[pending], radix)
        for round_idx in range(_FEISTEL_ROUNDS):
            round_hash = (
                mix64(mix64(right * _FEISTEL_ROUNDS + round_idx) ^ keys[pending]) >> 2
            )
            left, right = right, (left + round_hash.astype(np.int64)) % radix
        permuted[pending] = left * radix + right
        pending = pending[permuted[pending] >= sizes[pending]]
    return permuted
