"""A linear-chain conditional random field for word-level language identification (Lafferty et al., 2001).

A word's features are its character n-grams, its prefixes and suffixes, and its entry in a lexicon of frequent words.
Features are hashed into a fixed-size table, so the model does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from oresift.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    segment_sums,
    concat_ranges,
)
from oresift.llm.words import Words, extend_hash, fold_letter, mix64

_TABLE_BITS = 18
_NGRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_LEXICON_MIN_COUNT = 3

_BLOCK_WORDS = 128
_EPSILON = 1e-12

_MEAN_RUN_WORDS = 16
_TRAINING_CHAIN_WORDS = 32
_STEP_WORDS = 4096
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.5


def _messages(
    potentials: np.ndarray, factors: np.ndarray, has_next: np.ndarray
) -> np.ndarray:
    """Compute the normalized forward message into each word. ``has_next`` flags words with a successor in their chain.

    To avoid one long sequential loop over a long chain, propagation starts from every block of words at once. Each
    pass continues into the next block, overwriting its messages until the new values converge to the stored ones.
    """
    ones = np.ones_like(factors)
    is_first = ~np.roll(has_next, 1)
    frontier = np.flatnonzero(
        is_first | (np.arange(len(potentials)) % _BLOCK_WORDS == 0)
    )
    messages = np.zeros_like(potentials)
    messages[frontier] = 1 / len(factors)
    while len(frontier := frontier[has_next[frontier]]):
        updated = (
            messages.take(frontier, axis=0)
            * potentials.take(frontier, axis=0)
            @ factors
        )
        updated /= updated @ ones
        frontier += 1
        changed = (
            np.abs(messages.take(frontier, axis=0) / updated - 1) @ ones[0] > _EPSILON
        )
        messages[frontier] = updated
        frontier = frontier[changed]
    return messages


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's marginal label probabilities and the expected transition counts, summed over all chains."""
    scores = emissions.astype(np.float64)
    factors = np.exp(transitions)
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    ones = np.ones_like(factors)
    is_linked = np.ones(len(scores) + 1, bool)
    is_linked[offsets] = False
    forward = potentials * _messages(potentials, factors, is_linked[1:])
    backward = _messages(potentials[::-1].copy(), factors.T, is_linked[-2::-1])[::-1]
    marginals = forward * backward
    left = forward[:-1]
    right = (potentials * backward)[1:]
    scaled_left = left * is_linked[1:-1, None] / ((left @ factors * right) @ ones)
    return marginals / (marginals @ ones), scaled_left.T @ right * factors


@dataclass
class _WordFeatures:
    """Hashed feature indices for the distinct words in a sequence; ``codes`` maps each position to its word."""

    codes: np.ndarray
    bounds: np.ndarray
    of_characters: list[np.ndarray]
    of_words: list[np.ndarray]


@dataclass
class LanguageModel:
    """Feature and transition weights. ``lexicon`` holds sorted word hashes, and ``lexicon_tags`` their languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: np.ndarray
    lexicon_tags: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[tuple[str, str]], steps: int, seed: int = 1
    ) -> LanguageModel:
        """Fit by maximum likelihood on synthetic code-switched chains sampled from (language, text) examples."""
        examples = sorted(
            example for example in examples if any(map(str.isalpha, example[1]))
        )
        languages, text_labels = np.unique(
            [language for language, _ in examples], return_inverse=True
        )
        words = Words.folded([text for _, text in examples], fold_letter)
        hashes, n_labels = words.hashes(), len(languages)
        lang_offsets = words.offsets[
            np.searchsorted(text_labels, np.arange(n_labels + 1))
        ]
        weights = np.zeros((1 << _TABLE_BITS, n_labels), np.float32)
        transitions = np.zeros((n_labels, n_labels))
        model = cls(
            languages.tolist(),
            weights,
            transitions,
            *_build_lexicon(hashes, lang_offsets),
        )
        grad_sq_sum = np.ones_like(weights)
        transition_grad_sq_sum = np.ones_like(transitions)
        rng = np.random.default_rng(seed)
        for _ in range(steps if n_labels else 0):
            rows, grad, transition_grad = model._gradients(
                words, hashes, *_sample_mixed_language_runs(lang_offsets, rng)
            )
            grad_sq_sum[rows] += grad**2
            weights[rows] += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum[rows])
            transition_grad_sq_sum += transition_grad**2
            transitions += (
                _TRANSITION_LEARNING_RATE
                * transition_grad
                / np.sqrt(transition_grad_sq_sum)
            )
        return model

    def scores(self, words: Words) -> np.ndarray:
        """Return each word's emission score for each language, ignoring context."""
        return self._emissions(
            self._features(words, words.hashes(), np.arange(len(words.starts)))
        )

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal probability of each language, conditioned on its whole text."""
        return forward_backward(self.scores(words), self.transitions, words.offsets)[0]

    def _features(
        self, words: Words, hashes: np.ndarray, sequence: np.ndarray
    ) -> _WordFeatures:
        codes, unique_hashes = pd.factorize(hashes[sequence])
        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[codes] = sequence
        sizes = words.bounds[word_indices + 1] - words.bounds[word_indices]
        bounds = sizes_to_offsets(sizes)
        # ngrams[k] hashes the k characters that end at each position, or fewer at the start of a word.
        ngrams = {
            1: mix64(words.symbols[concat_ranges(words.bounds[word_indices], sizes)])
        }
        for size in range(2, max(_NGRAM_SIZES + _AFFIX_SIZES) + 1):
            shifted = np.roll(ngrams[size - 1], 1)
            shifted[bounds[:-1]] = 0
            ngrams[size] = extend_hash(shifted, ngrams[1])
        prefixes = [
            ngrams[size][bounds[:-1] + np.minimum(sizes, size) - 1]
            for size in _AFFIX_SIZES
        ]
        suffixes = [ngrams[size][bounds[1:] - 1] for size in _AFFIX_SIZES]
        entries = np.searchsorted(self.lexicon, unique_hashes, "right") - 1
        entries[self.lexicon[entries] != unique_hashes] = 0
        features = [
            *(ngrams[size] for size in _NGRAM_SIZES),
            *prefixes,
            *suffixes,
            entries,
            self.lexicon_tags[entries],
        ]
        rows = [
            (mix64(values + (i << 32)) >> 64 - _TABLE_BITS).view(np.int64)
            for i, values in enumerate(features)
        ]
        return _WordFeatures(
            codes, bounds, rows[: len(_NGRAM_SIZES)], rows[len(_NGRAM_SIZES) :]
        )

    def _emissions(self, features: _WordFeatures) -> np.ndarray:
        def sum_weights(feature_rows: list[np.ndarray]) -> np.ndarray:
            return sum(self.weights.take(rows, axis=0) for rows in feature_rows)

        scores = segment_sums(
            sum_weights(features.of_characters), features.bounds
        ) + sum_weights(features.of_words)
        return scores.take(features.codes, axis=0)

    def _gradients(
        self, words: Words, hashes: np.ndarray, sequence: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the active weight rows, their gradient and the transition gradient (observed - expected counts)."""
        features = self._features(words, hashes, sequence)
        n_labels = len(self.languages)
        chain_offsets = np.append(
            np.arange(0, len(sequence), _TRAINING_CHAIN_WORDS), len(sequence)
        )
        marginals, expected_transitions = forward_backward(
            self._emissions(features), self.transitions, chain_offsets
        )
        one_hot = np.eye(n_labels)[labels]
        non_initial = np.flatnonzero(np.arange(len(sequence)) % _TRAINING_CHAIN_WORDS)
        errors = [
            np.bincount(features.codes, error) for error in (one_hot - marginals).T
        ]
        word_ids = np.arange(len(features.bounds) - 1)
        feature_word_ids = np.concatenate(
            [offsets_to_parent_indices(features.bounds)] * len(_NGRAM_SIZES)
            + [word_ids] * len(features.of_words)
        )
        row_codes, rows = pd.factorize(
            np.concatenate(features.of_characters + features.of_words)
        )
        grad = np.column_stack(
            [np.bincount(row_codes, error[feature_word_ids]) for error in errors]
        )
        return (
            rows,
            grad,
            one_hot[non_initial - 1].T @ one_hot[non_initial] - expected_transitions,
        )


def _build_lexicon(
    hashes: np.ndarray, lang_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of frequent words and an id for each word's language set. Entry 0 is for all others."""
    labels_by_word: dict[int, tuple[int, ...]] = {0: ()}
    for label, (start, end) in enumerate(pairwise(lang_offsets)):
        unique_hashes, counts = np.unique(hashes[start:end], return_counts=True)
        for word in unique_hashes[counts >= _LEXICON_MIN_COUNT].tolist():
            labels_by_word[word] = (*labels_by_word.get(word, ()), label)
    tags = {
        labels: tag for tag, labels in enumerate(sorted(set(labels_by_word.values())))
    }
    entries = sorted(labels_by_word)
    return np.array(entries, np.uint64), np.array(
        [tags[labels_by_word[word]] for word in entries]
    )


def _sample_mixed_language_runs(
    lang_offsets: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample runs of consecutive words, each at a random offset in a random language; return indices and labels."""
    labels = rng.integers(len(lang_offsets) - 1, size=_STEP_WORDS // _MEAN_RUN_WORDS)
    available = np.diff(lang_offsets)[labels]
    sizes = np.minimum(rng.geometric(1 / _MEAN_RUN_WORDS, len(labels)), available)
    return concat_ranges(
        lang_offsets[labels] + rng.integers(available - sizes + 1), sizes
    ), np.repeat(labels, sizes)
