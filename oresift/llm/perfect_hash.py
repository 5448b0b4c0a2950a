"""A single shard of a count index: a minimal perfect hash into a fingerprint array and a count array.

The hash is a cascade of bit arrays (Limasset et al., 2017). Each key is placed at the first level where it has no
collision, and its slot is the rank of its bit (the number of set bits before it). This takes about three bits per key.
Keys are not stored, so each slot holds a fingerprint to reject unindexed keys that happen to map to it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from oresift.llm.batches import sizes_to_offsets
from oresift.llm.words import extend_hash, mix64

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (
        mix64(extend_hash(mix64(keys[:, 0] + level), keys[:, 1])) % int(n_bits)
    ).astype(np.int64)


@dataclass
class CountShard:
    """Maps 128-bit keys to counts. Each key is a row of two uint64 words, the second of which is the fingerprint."""

    level_offsets: np.ndarray
    bits: np.ndarray
    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> CountShard:
        """Build a shard from ``keys``, which must be non-empty and unique. Counts saturate at the uint32 maximum."""
        levels = []
        placed = []
        pending = np.arange(len(keys))
        while len(pending):
            n_bits = 64 * (_BITS_PER_KEY * len(pending) // 64 + 1)
            positions = _bit_positions(keys[pending], len(levels), n_bits)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            collision_free = levels[-1][positions]
            placed.append(
                pending[collision_free][np.argsort(positions[collision_free])]
            )
            pending = pending[~collision_free]
        order = np.concatenate(placed)
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        capped_counts = np.minimum(counts[order], np.iinfo(np.uint32).max).astype("<u4")
        return cls(
            sizes_to_offsets([len(level) for level in levels]),
            bits,
            keys[order, 1],
            capped_counts,
        )

    @classmethod
    def from_buffers(cls, buffers: list[bytes]) -> CountShard:
        """Deserialize a shard from the output of :meth:`to_buffers`."""
        return cls(*map(np.frombuffer, buffers, ("<i8", "<u8", "<u8", "<u4")))

    def to_buffers(self) -> list[bytes]:
        """Serialize the shard's four arrays to bytes."""
        return [
            array.tobytes()
            for array in (self.level_offsets, self.bits, self.fingerprints, self.counts)
        ]

    @cached_property
    def _ranks(self) -> np.ndarray:
        return sizes_to_offsets(np.bitwise_count(self.bits))

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the count for each key, or 0 if the key is not in the index."""
        counts = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(pairwise(self.level_offsets)):
            word, bit = np.divmod(
                start + _bit_positions(keys[pending], level, end - start), 64
            )
            prefix_bits = self.bits[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots = (
                self._ranks[word[is_set]] + np.bitwise_count(prefix_bits[is_set]) - 1
            )
            resolved = pending[is_set]
            pending = pending[~is_set]
            counts[resolved] = np.where(
                self.fingerprints[slots] == keys[resolved, 1], self.counts[slots], 0
            )
            if not len(pending):
                break
        return counts
