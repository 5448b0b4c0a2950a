"""Edit-distance search over fixed-length word sequences: CGK embedding, sampling LSH and exact verification.

The embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk that emits the word at the cursor and
advances if a random bit derived from that word and step is set. Two walks misaligned by an edit tend to
resynchronize, so a small edit distance becomes a small Hamming distance. Sequences whose embeddings agree at a few
sampled coordinates are candidate matches (Zhang and Zhang, 2017).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from oresift.llm.words import extend_hash

PADDING = np.uint64(0)

_STEPS_PER_WORD = 2
_SAMPLES_PER_WALK = 8
_COORDINATES_PER_SAMPLE = 3
_TRIALS = 400


def _random_odd_uint64(
    rng: np.random.Generator, shape: int | tuple[int, ...]
) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | np.uint64(1)


@dataclass
class CGKHasher:
    """LSH over CGK embeddings, defined by a hash multiplier per step and walk and by the sampled coordinates."""

    multipliers: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def draw(cls, length: int, n_walks: int, rng: np.random.Generator) -> CGKHasher:
        """Create a hasher with ``n_walks`` independent random walks over sequences of ``length`` words."""
        n_steps = _STEPS_PER_WORD * length
        coordinates = rng.integers(
            n_steps, size=(_COORDINATES_PER_SAMPLE, n_walks * _SAMPLES_PER_WALK)
        )
        return cls(_random_odd_uint64(rng, (n_steps, n_walks, 1)), coordinates)

    @classmethod
    def calibrated(
        cls, length: int, n_edits: int, recall: float, seed: int = 1
    ) -> CGKHasher:
        """Double the number of walks until the hasher reaches ``recall`` on random sequences with ``n_edits`` edits."""
        rng = np.random.default_rng([seed, length])
        originals = _random_odd_uint64(rng, (_TRIALS, length))
        edited = _apply_random_edits(originals, n_edits, rng)
        n_walks = 2
        while True:
            hasher = cls.draw(length, n_walks, rng)
            if (hasher.keys(originals) == hasher.keys(edited)).any(
                axis=0
            ).mean() >= recall:
                return hasher
            n_walks *= 2

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Embed rows of word hashes into an array indexed by step, walk and row. Walks do not advance past padding."""
        padded = np.pad(windows, ((0, 0), (0, 1)), constant_values=PADDING)
        n_steps, n_walks, _ = self.multipliers.shape
        cursors = np.tile(np.arange(len(padded)) * padded.shape[1], (n_walks, 1))
        embeddings = np.empty((n_steps, *cursors.shape), np.uint64)
        for step, multipliers in enumerate(self.multipliers):
            embeddings[step] = padded.take(cursors)
            cursors += (embeddings[step] * multipliers >> 63).view(np.int64)
        return embeddings

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return the LSH bucket keys for rows of word hashes, indexed by hash table and row."""
        embeddings = self.embed(windows)
        table_ids = np.arange(self.coordinates.shape[1])
        keys = table_ids.astype(np.uint64)[:, None]
        for steps in self.coordinates:
            keys = extend_hash(keys, embeddings[steps, table_ids // _SAMPLES_PER_WALK])
        return keys


def _apply_random_edits(
    rows: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random deletions, substitutions and insertions, then truncate or pad with random words to keep the length."""
    n_rows, length = rows.shape
    rows = np.hstack([rows, _random_odd_uint64(rng, (n_rows, n_edits))])
    positions = np.arange(length + n_edits)
    for _ in range(n_edits):
        edit_pos = rng.integers(length, size=(n_rows, 1))
        shift = rng.integers(-1, 2, size=(n_rows, 1))
        rows = np.take_along_axis(
            rows,
            np.minimum(positions + shift * (positions >= edit_pos), positions[-1]),
            axis=1,
        )
        rows = np.where(
            (positions == edit_pos) & (shift <= 0),
            _random_odd_uint64(rng, (n_rows, 1)),
            rows,
        )
    return rows[:, :length]


def find_best_match_end(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any substring of the text, and the first such match's end.

    Uses the bit-parallel algorithm of Myers (1999), which stores a column of the dynamic programming matrix as two
    bit vectors: its positive and negative vertical deltas.
    """
    masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << position
    high_bit = 1 << len(pattern) - 1
    all_ones = (1 << len(pattern)) - 1
    v_pos, v_neg, distance = all_ones, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, 1):
        match_mask = masks.get(word, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_ones
        v_neg = h_pos << 1 & diag_zero & all_ones
        if distance < best[0]:
            best = (distance, end)
    return best
