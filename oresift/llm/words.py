"""Vectorized word splitting for a batch of documents, and 64-bit hashing of words and n-grams."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from oresift.llm.batches import sizes_to_offsets, segment_sums, concat_ranges

# SplitMix64 constants: the increment and the two finalizer multipliers.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

# Inclusive code point ranges of scripts written without spaces: Thai, Lao, Chinese and Japanese.
UNSPACED_SCRIPTS = ((0x0E00, 0x0EFF), (0x2E80, 0x9FFF), (0x20000, 0x3FFFF))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers where every output bit depends on every input bit."""
    mixed = values.astype(np.uint64, copy=False) + _GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def extend_hash(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with the hash of one more element."""
    return hashes * _GOLDEN_RATIO_64 + next_hashes


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive element hashes."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngrams = hashes[:n_ngrams]
    for shift in range(1, ngram_size):
        ngrams = extend_hash(ngrams, hashes[shift : shift + n_ngrams])
    return mix64(ngrams)


def fold_letter(character: str) -> int:
    """Return the lowercase code point of a letter or combining mark, or 0 for any other character."""
    return (
        ord(character.lower()[0]) if unicodedata.category(character)[0] in "LM" else 0
    )


def fold_alphanumeric(character: str) -> int:
    """Like :func:`fold_letter`, but also keep digits."""
    return ord(character) if character.isdigit() else fold_letter(character)


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the texts, each text newline-terminated, and the offset of each text."""
    codepoints = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
    return codepoints, sizes_to_offsets([len(text) + 1 for text in texts])


def translate(codepoints: np.ndarray, char_fn: Callable[[str], int]) -> np.ndarray:
    """Map code points through ``char_fn`` using a lookup table, so it is called once per distinct character."""
    lookup = np.zeros(codepoints.max(initial=0) + 1, np.uint32)
    lookup[codepoints] = 1
    distinct_codepoints = np.flatnonzero(lookup)
    lookup[distinct_codepoints] = [
        char_fn(chr(codepoint)) for codepoint in distinct_codepoints
    ]
    return lookup[codepoints]


@dataclass
class Words:
    """The words of a batch of texts, stored as flat arrays.

    Word ``i`` is ``symbols[bounds[i]:bounds[i + 1]]``, and text ``j`` has the words ``offsets[j]:offsets[j + 1]``.
    ``starts`` holds the start position of each word within its text.
    """

    symbols: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    @classmethod
    def from_runs(
        cls, symbols: np.ndarray, in_word: np.ndarray, text_offsets: np.ndarray
    ) -> Words:
        """Build words from the maximal runs of the ``in_word`` mask, which must be false at each text's last symbol."""
        transitions = np.flatnonzero(np.diff(in_word, prepend=False))
        starts, ends = transitions[::2], transitions[1::2]
        offsets = np.searchsorted(starts, text_offsets)
        relative_starts = starts - np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(
            symbols[in_word], sizes_to_offsets(ends - starts), offsets, relative_starts
        )

    @classmethod
    def folded(cls, texts: Sequence[str], fold_fn: Callable[[str], int]) -> Words:
        """Normalize characters with ``fold_fn`` and split on those that it maps to 0."""
        codepoints, text_offsets = code_points(texts)
        symbols = translate(codepoints, fold_fn)
        return cls.from_runs(symbols, symbols != 0, text_offsets)

    @classmethod
    def between_blanks(cls, texts: Sequence[bytes]) -> Words:
        """Split byte strings on ASCII whitespace, lowercasing A-Z."""
        symbols = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
        is_whitespace = (symbols == 0x20) | ((symbols >= 0x09) & (symbols <= 0x0D))
        return cls.from_runs(
            symbols, ~is_whitespace, sizes_to_offsets([len(text) + 1 for text in texts])
        )

    def with_unspaced_apart(self) -> Words:
        """Return these words with each character of an unspaced script split off as a separate word."""
        if self.symbols.max(initial=0) < UNSPACED_SCRIPTS[0][0]:
            return self
        script_masks = [
            (self.symbols >= first) & (self.symbols <= last)
            for first, last in UNSPACED_SCRIPTS
        ]
        unspaced_indices = np.flatnonzero(np.any(script_masks, axis=0))
        bounds = np.unique(
            np.concatenate([self.bounds, unspaced_indices, unspaced_indices + 1])
        )
        parent_indices = np.searchsorted(self.bounds, bounds[:-1], "right") - 1
        starts = self.starts[parent_indices] + bounds[:-1] - self.bounds[parent_indices]
        return Words(
            self.symbols,
            bounds,
            np.searchsorted(bounds, self.bounds[self.offsets]),
            starts,
        )

    def ends(self, indices: np.ndarray | int) -> np.ndarray:
        """Return the end position of each given word within its text."""
        return self.starts[indices] + self.bounds[indices + 1] - self.bounds[indices]

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its (position, symbol) pairs."""
        sizes = np.diff(self.bounds)
        packed_pairs = concat_ranges(np.zeros_like(sizes), sizes).view(np.uint64)
        packed_pairs <<= 21
        packed_pairs |= self.symbols
        return segment_sums(mix64(packed_pairs), self.bounds)
