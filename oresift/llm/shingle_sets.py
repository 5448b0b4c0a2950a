"""Executor-side helpers for the Jaccard join: shingle sets, adaptive prefix filtering and per-tile clustering."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd

from oresift.llm.batches import sizes_to_offsets, offsets_to_parent_indices
from oresift.llm.words import Words, ngram_hashes, mix64

SKETCH_BITS = 16

_COUNT_SHIFT = 48
_MAX_MATCHES = 12
# Cost model: the expected number of other documents in the posting list of an apparently unique shingle, and the
# fraction of false-positive candidates that remain as each additional shared token is required.
_EXPECTED_RANDOM_MATCHES = 0.05
_SURVIVAL = 0.25 ** np.arange(_MAX_MATCHES)
_SKETCH_POINTS = mix64(np.arange(SKETCH_BITS))


def shingle_hashes(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return each text's 64-bit shingle hashes, with duplicates. Fewer than ``shingle_size`` words form one shingle."""
    words = Words.between_blanks(texts)
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, shingle_size)
    return [
        (
            ngrams[start : end - shingle_size + 1]
            if end - start >= shingle_size
            else ngram_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def distinct(hashes: np.ndarray) -> np.ndarray:
    """Return the distinct values in sorted order."""
    sorted_hashes = np.sort(hashes)
    return np.concatenate(
        [sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]]]
    )


def bit_sketch(shingles: np.ndarray) -> int:
    """Compute a 1-bit MinHash sketch of a sorted set from the shingles that follow fixed points on the hash ring."""
    if not len(shingles):
        return 0
    return int.from_bytes(
        np.packbits(
            shingles.take(shingles.searchsorted(_SKETCH_POINTS), mode="wrap") & 1
        ).tobytes()
    )


def sketch_cells(hashes: np.ndarray, n_cells: int) -> np.ndarray:
    """Return each shingle's cell index in a count sketch. ``n_cells`` must be a power of two."""
    return (hashes & n_cells - 1).view(np.int64)


class ShingleOrder:
    """Global shingle ordering by estimated frequency, rarest first. Sketch errors affect runtime, never results."""

    def __init__(self, counts: np.ndarray):
        min_count = counts.min()
        median_count = np.median(counts)
        self._levels = np.minimum(counts - min_count, np.iinfo(np.uint16).max).astype(
            np.uint16
        )
        self._noise = median_count - min_count + 3 * math.sqrt(median_count) + 1

    def prefix(
        self, shingles: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, int]:
        """Return a set's prefix tokens and the minimum number of matches that a prefix of this length guarantees.

        If two sets are similar and one has n shingles, they share a token among their first n - ceil(t n) + 1, plus one
        more for each token added to both prefixes (Wang, Li and Feng, 2012). The prefix is extended while scanning
        another posting list is estimated to cost less than verifying the candidates that it prunes.
        """
        if not len(shingles):
            return shingles, 0
        frequencies = self._levels[sketch_cells(shingles, len(self._levels))].astype(
            np.uint64
        )
        max_misses = len(shingles) - math.ceil(threshold * len(shingles))
        tokens = np.sort(frequencies << _COUNT_SHIFT | shingles >> 64 - _COUNT_SHIFT)[
            : max_misses + _MAX_MATCHES
        ]
        scan_cost = np.maximum(
            (tokens >> _COUNT_SHIFT) - self._noise, _EXPECTED_RANDOM_MATCHES
        ).cumsum()[max_misses:]
        min_matches = (
            int(
                (scan_cost * (1 + len(shingles) * _SURVIVAL[: len(scan_cost)])).argmin()
            )
            + 1
        )
        return tokens[: max_misses + min_matches], min_matches


class _Bitmaps:
    """One bitmap per set. Elements unique to one set are omitted, so near-duplicates need only a few 64-bit words."""

    def __init__(self, sets: Sequence[np.ndarray]):
        codes, _ = pd.factorize(np.concatenate(sets))
        is_shared = np.bincount(codes) > 1
        mask = is_shared[codes]
        rows = offsets_to_parent_indices(
            sizes_to_offsets([len(members) for members in sets])
        )[mask]
        bits = is_shared.cumsum()[codes[mask]]
        self._words = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
        np.bitwise_or.at(
            self._words, (rows, bits >> 6), np.uint64(1) << (bits & 63).view(np.uint64)
        )

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the intersection size between the set at index ``probe`` and each set in ``candidates``."""
        nonzero = np.flatnonzero(self._words[probe])
        return np.bitwise_count(
            self._words[candidates[:, None], nonzero] & self._words[probe, nonzero]
        ).sum(1, np.int64)


def find_set_components(
    sets: Sequence[np.ndarray],
    prefixes: Sequence[np.ndarray],
    min_matches: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Label each set with the smallest index in its connected component of the Jaccard similarity graph.

    Each set is compared only with unvisited sets, using a size filter, a prefix filter, then exact verification.
    """
    sizes = np.array([len(members) for members in sets])
    set_bitmaps = _Bitmaps(sets)
    prefix_bitmaps = _Bitmaps(prefixes)
    numer, denom = threshold.as_integer_ratio()
    labels = np.arange(len(sets))
    unvisited = np.arange(len(sets))
    frontier = []
    while len(unvisited):
        probe, unvisited = (
            (frontier.pop(), unvisited) if frontier else (unvisited[0], unvisited[1:])
        )
        candidates = unvisited[
            (denom * sizes[unvisited] >= numer * sizes[probe])
            & (denom * sizes[probe] >= numer * sizes[unvisited])
        ]
        candidates = candidates[
            prefix_bitmaps.overlaps(probe, candidates)
            >= np.minimum(min_matches[probe], min_matches[candidates])
        ]
        overlap = set_bitmaps.overlaps(probe, candidates)
        neighbors = candidates[
            denom * overlap >= numer * (sizes[probe] + sizes[candidates] - overlap)
        ]
        labels[neighbors] = labels[probe]
        unvisited = unvisited[labels[unvisited] == unvisited]
        frontier.extend(neighbors.tolist())
    return labels
