"""Score document quality by weighted k-nearest-neighbour voting over labelled examples in a latent semantic space.

A text's terms are its words, its runs of other non-whitespace characters, the shape of each token (case, digits and
length), and indicators for repeated words and phrases. The hashed, weighted term counts are projected onto the leading
singular vectors of a bounded labelled sample (Deerwester et al., 1990). The sample's vectors are broadcast, and every
document is compared with all of them in blocks, without a shuffle.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.llm.batches import (
    Columns,
    as_text,
    map_slices,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from oresift.llm.corpus import texts
from oresift.llm.words import (
    Words,
    code_points,
    extend_hash,
    ngram_hashes,
    mix64,
    translate,
)

# Votes are weighted by cosine similarity to this power, so a few close but rare examples outweigh many distant ones.
SHARPNESS = 16

_N_TERMS = 2048
_BLOCK_ROWS = 256
_PHRASE_WORDS = 4
_MAX_SHAPE_LENGTH = 12
# Upweight repetition, which has only two terms compared with thousands for the vocabulary.
_REPETITION_WEIGHT = 3

_BLANK = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_OTHER = 8
# The first term indices are reserved, not hashed: two for repetition, then one per (character classes, length) pair.
_REPEATED_WORD = 0
_REPEATED_PHRASE = 1
_FIRST_SHAPE = 2
_WORD_TERM_OFFSET = _FIRST_SHAPE + _OTHER * _MAX_SHAPE_LENGTH


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LM":
        return _UPPER if character.isupper() else _LOWER
    return _BLANK if character.isspace() else _DIGIT if character.isdigit() else _OTHER


def count_terms(strings: Sequence[str]) -> np.ndarray:
    """Return the term count matrix, with one row per text and one column per term."""
    codepoints, text_offsets = code_points(strings)
    char_classes = translate(codepoints, _classify_character).astype(np.uint8)
    runs = run_offsets(
        (char_classes != _BLANK).view(np.uint8) + (char_classes == _OTHER)
    )
    is_token = char_classes[runs[:-1]] != _BLANK
    starts = runs[:-1][is_token]
    lengths = np.diff(runs)[is_token]
    lowercased = translate(
        codepoints[char_classes != _BLANK], lambda character: ord(character.lower()[0])
    )
    tokens = Words(
        lowercased,
        sizes_to_offsets(lengths),
        np.searchsorted(starts, text_offsets),
        starts,
    )
    token_hashes = tokens.hashes()
    token_rows = offsets_to_parent_indices(tokens.offsets)

    class_masks = np.bitwise_or.reduceat(char_classes, starts).astype(np.int64)
    shapes = (
        (class_masks - 1) * _MAX_SHAPE_LENGTH
        + np.minimum(lengths, _MAX_SHAPE_LENGTH)
        - 1
    )
    word_rows = token_rows[class_masks != _OTHER]
    word_hashes = extend_hash(mix64(word_rows), token_hashes[class_masks != _OTHER])
    repeated_phrases = np.flatnonzero(
        pd.Series(ngram_hashes(word_hashes, _PHRASE_WORDS)).duplicated()
    )
    flat_indices = [
        token_rows * _N_TERMS
        + _WORD_TERM_OFFSET
        + (token_hashes % (_N_TERMS - _WORD_TERM_OFFSET)).view(np.int64),
        token_rows * _N_TERMS + _FIRST_SHAPE + shapes,
        word_rows[1:][word_hashes[1:] == word_hashes[:-1]] * _N_TERMS + _REPEATED_WORD,
        word_rows[repeated_phrases] * _N_TERMS + _REPEATED_PHRASE,
    ]
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(strings) * _N_TERMS
    )
    return counts.reshape(len(strings), _N_TERMS).astype(np.float32)


def _l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def _blocks(matrix: np.ndarray) -> list[np.ndarray]:
    return np.array_split(matrix, len(matrix) // _BLOCK_ROWS + 1)


@dataclass
class QualityModel:
    """Holds the ``projection`` of square-root term counts into the latent space and the labelled unit ``vectors``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(
        cls, counts: np.ndarray, labels: np.ndarray, rank: int, iterations: int = 4
    ) -> QualityModel:
        """Find the leading singular vectors of the TF-IDF matrix by subspace iteration."""
        idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
        idf[:_FIRST_SHAPE] *= _REPETITION_WEIGHT
        basis = np.random.default_rng(1).standard_normal(
            (_N_TERMS, max(1, min(rank, len(counts))))
        )
        for _ in range(iterations):
            tfidf_blocks = (
                _l2_normalize_rows(np.sqrt(block) * idf) for block in _blocks(counts)
            )
            basis = np.linalg.qr(
                sum(block.T @ (block @ basis) for block in tfidf_blocks)
            ).Q
        projection = idf[:, None] * basis
        return cls(
            projection,
            np.vstack(
                [_l2_normalize_rows(np.sqrt(b) @ projection) for b in _blocks(counts)]
            ),
            labels,
        )

    def scores(self, counts: np.ndarray, n_neighbors: int) -> np.ndarray:
        """Return the similarity-weighted mean label of each row's nearest neighbours."""
        prior = self.labels.mean() if len(self.labels) else 0.5
        block_scores = []
        for block in _blocks(counts):
            cosines = (
                _l2_normalize_rows(np.sqrt(block) @ self.projection) @ self.vectors.T
            )
            cutoff = (
                np.partition(cosines, -n_neighbors)[:, [-n_neighbors]]
                if len(self.labels) > n_neighbors
                else 0
            )
            row, neighbor = np.nonzero(cosines >= np.maximum(cutoff - 1e-12, 1e-12))
            weights = cosines[row, neighbor] ** SHARPNESS
            total, positive = (
                np.bincount(row, w, len(block))
                for w in (weights, weights * self.labels[neighbor])
            )
            block_scores.append(
                np.divide(
                    positive, total, out=np.full(len(block), prior), where=total > 0
                )
            )
        return np.concatenate(block_scores).round(9)


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, *, max_examples: int = 4096, rank: int = 32
) -> QualityModel:
    """Fit a model on up to ``max_examples`` documents, sampled by ID hash, whose ``quality`` in ``labels`` is 0 or 1.

    Null labels and labels with no matching document are ignored. If an ID has several labels, they are averaged. If it
    has several texts, the first in byte order is used.
    """
    labelled = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    labelled = labelled.join(documents.select("doc_id").distinct(), "doc_id")
    sample = labelled.orderBy(F.xxhash64("doc_id")).limit(max_examples)
    examples = texts(documents).join(F.broadcast(sample), "doc_id")
    examples = examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))

    def to_sparse_counts(batch: pa.RecordBatch) -> Columns:
        term_counts = count_terms(as_text(batch["text"]))
        term_indices = [
            np.flatnonzero(row).astype(np.int16).tobytes() for row in term_counts
        ]
        return (
            batch["doc_id"],
            batch["label"],
            term_indices,
            [row[row > 0].tobytes() for row in term_counts],
        )

    rows = sorted(
        map_slices(
            examples,
            to_sparse_counts,
            "doc_id long, label double, terms binary, counts binary",
        ).collect()
    )
    counts = np.zeros((len(rows), _N_TERMS), np.float32)
    for dense_row, row in zip(counts, rows):
        dense_row[np.frombuffer(row.terms, np.int16)] = np.frombuffer(
            row.counts, np.float32
        )
    return QualityModel.fit(counts, np.array([row.label for row in rows]), rank)


def score_quality(
    documents: DataFrame, model: QualityModel, *, n_neighbors: int = 15
) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, where higher means label 1 is more likely.

    The score depends only on the full ``text``, so duplicate rows get the same score. All examples tied with the k-th
    nearest neighbour vote, and examples without a positive cosine similarity do not. A text with no votes, such as a
    null or empty one, gets the mean label of the examples, or 0.5 if there are none. Empty input yields an empty
    result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], QualityModel(**broadcast_model.value).scores(
            count_terms(as_text(batch["text"])), n_neighbors
        )

    return map_slices(
        texts(documents).drop("text_hash"), score_batch, "doc_id long, score double"
    )
