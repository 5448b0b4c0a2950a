"""Synthetic text generators for the tests. None of the resulting words, pages or benchmark items are real."""

from __future__ import annotations

import random

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "north": ["th", "wh", "ing", "er", "ck", "oo", "sh", "ed"],
    "south": ["ci", "ón", "la", "ñe", "do", "ra", "os", "que"],
    "east": ["жа", "ко", "ни", "ст", "во", "ль", "ры", "ще"],
}


def words(seed: int | str, n_words: int, language: str = "north") -> list[str]:
    """Generate random words of two to five syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(n_words)
    ]


def generate_text(seed: int | str, n_words: int, language: str = "north") -> str:
    """Return the output of :func:`words` as one space-separated line."""
    return " ".join(words(seed, n_words, language))


def apply_random_edits(original: list[str], n_edits: int, seed: int) -> list[str]:
    """Return a copy of the words with random insertions, deletions and substitutions."""
    rng, result = random.Random(seed), list(original)
    for i in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randrange(len(result)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        result[position : position + n_deleted] = [f"new{seed}x{i}"] * n_inserted
    return result
