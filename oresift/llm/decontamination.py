"""Benchmark decontamination: find exact and approximate matches of benchmark items in documents.

An item is a sequence of symbols: words, or characters if it has too few words to allow an edit. An item-length window
slides over every document. Candidate windows are embedded and looked up with :mod:`oresift.llm.cgk`, and each
collision is verified by exact edit distance. An edit changes only a few of an item's n-grams, so windows with too few
matching n-grams are skipped with no loss of recall.

The embedding's distortion grows with the number of edits, so a long item is split into passages for lookup and then
verified in full. In any match, at least one passage is within the allowed edit ratio. The index is broadcast, and
documents are not shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oresift.llm.batches import (
    Columns,
    BroadcastHandle,
    as_text,
    map_slices,
    sizes_to_offsets,
    concat_ranges,
)
from oresift.llm.cgk import PADDING, CGKHasher, find_best_match_end
from oresift.llm.corpus import DOCUMENT_KEY, save, texts, row_struct
from oresift.llm.words import Words, fold_alphanumeric, ngram_hashes, mix64
from oresift.operators.relational import skew_join, union_all

_MIN_WORDS = 6
_MAX_PASSAGE_SYMBOLS = 64
_MIN_EXCERPT_WORDS = 13
_BLOOM_BITS_PER_NGRAM = 32
_WINDOW_BATCH_SIZE = 256
_LEAK_SCHEMA = "doc_id long, text_hash long, item_id long, n_words int, n_edits int, start long, end long, unit string"


class _TokenizedTexts(NamedTuple):
    """A batch of tokenized texts: symbol ``hashes``, per-text ``offsets``, and each symbol's code point range."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _fold_non_whitespace(character: str) -> int:
    return 0 if character.isspace() else ord(character)


@dataclass(frozen=True)
class _SymbolTokenizer:
    """Splits texts into word or character symbols (``unit``). ``gram`` is the n-gram size used for filtering."""

    unit: str
    gram: int
    fold: Callable[[str], int]

    def words(self, strings: Sequence[str]) -> Words:
        return Words.folded(strings, self.fold).with_unspaced_apart()

    def read(self, strings: Sequence[str]) -> _TokenizedTexts:
        """Tokenize texts. Character mode puts one separator around each word so no item matches inside a word."""
        words = self.words(strings)
        if self.unit == "word":
            return _TokenizedTexts(
                words.hashes(),
                words.offsets,
                words.starts,
                words.starts + np.diff(words.bounds),
            )
        positions = concat_ranges(words.starts, np.diff(words.bounds))
        n_words = np.diff(words.offsets)
        text_starts = words.bounds[words.offsets[:-1][n_words > 0]]
        sep_indices = np.concatenate([words.bounds[1:], text_starts])
        next_starts = positions.take(sep_indices, mode="clip")
        prev_ends = positions[sep_indices - 1] + 1
        offsets = sizes_to_offsets(
            np.diff(words.bounds[words.offsets]) + n_words + (n_words > 0)
        )
        hashes = mix64(np.insert(words.symbols, sep_indices, 0))
        return _TokenizedTexts(
            hashes,
            offsets,
            np.insert(positions, sep_indices, next_starts),
            np.insert(positions + 1, sep_indices, prev_ends),
        )


_WORD_TOKENIZER = _SymbolTokenizer("word", 3, fold_alphanumeric)
_ALPHANUMERIC_TOKENIZER = _SymbolTokenizer("character", 8, fold_alphanumeric)
_NON_WHITESPACE_TOKENIZER = _SymbolTokenizer("character", 8, _fold_non_whitespace)


@dataclass(frozen=True)
class LeakSettings:
    """Matching thresholds for leak detection.

    An item matches with up to ``edit_share`` of its symbols edited; ``recall`` is the fraction of leaks found at that
    limit. With ``excerpts``, a line of 13 words or more, or one passage of a long item, also counts as a leak.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    excerpts: bool = True

    def __post_init__(self) -> None:
        if not 0 < self.recall < 1 or not 0 <= self.edit_share <= 0.25:
            raise ValueError(
                "Use a recall between 0 and 1, and an edit share of at most 0.25."
            )

    def max_edits(self, n_symbols: int, ngram_size: int = _WORD_TOKENIZER.gram) -> int:
        """Return the number of edits allowed in ``n_symbols`` symbols, capped so that one n-gram stays intact."""
        return min(int(self.edit_share * n_symbols + 1e-9), n_symbols // ngram_size - 1)


@dataclass(frozen=True, eq=False)
class _SearchTarget:
    """A benchmark item or an excerpt of one."""

    item_id: int | None
    n_words: int
    symbols: np.ndarray


def _find_best_match(
    pattern: np.ndarray, hashes: np.ndarray, start: int, end: int, max_edits: int
) -> Iterator[tuple]:
    """Yield the edit distance and first and last symbol index of a region's best match, if within ``max_edits``."""
    query = pattern.tolist()
    region = hashes[start:end].tolist()
    n_edits, match_end = find_best_match_end(query, region)
    if n_edits <= max_edits:
        yield n_edits, start + match_end - find_best_match_end(
            query[::-1], region[:match_end][::-1]
        )[1], start + match_end - 1


class _LengthIndex:
    """An LSH index of equal-length passages. ``uses`` lists the (target, offset) occurrences of each passage."""

    def __init__(
        self,
        uses_by_passage: dict[bytes, list[tuple[_SearchTarget, int]]],
        ngram_size: int,
        settings: LeakSettings,
    ):
        self.uses = list(uses_by_passage.values())
        self.passages = np.frombuffer(b"".join(uses_by_passage), np.uint64).reshape(
            len(uses_by_passage), -1
        )
        self.length = self.passages.shape[1]
        self.gram = ngram_size
        self.max_edits = settings.max_edits(self.length, ngram_size)
        self.grams = np.unique(
            np.concatenate(
                [ngram_hashes(passage, ngram_size) for passage in self.passages]
            )
        )
        self.hasher = CGKHasher.calibrated(self.length, self.max_edits, settings.recall)
        keys = np.hstack(
            [self.hasher.keys(batch) for batch in _iter_window_batches(self.passages)]
        ).ravel()
        order = np.argsort(keys)
        self.keys, self.passage_of = keys[order], (order % len(self.passages)).astype(
            np.int32
        )

    def _promising_starts(self, hits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start positions of windows with enough n-gram hits to contain a passage within the edit limit."""
        min_hits = self.length + 1 - self.gram * (self.max_edits + 1)
        max_span = self.length + self.max_edits - self.gram
        earliest = np.maximum(hits[min_hits - 1 :] - max_span, 0)
        latest = hits[: len(earliest)]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        starts = concat_ranges(earliest, np.maximum(latest - earliest + 1, 0))
        ends = np.minimum(
            starts + max_span,
            offsets[np.searchsorted(offsets, starts, "right")] - self.gram,
        )
        return starts[
            np.searchsorted(hits, ends, "right") - np.searchsorted(hits, starts)
            >= min_hits
        ]

    def _collisions(
        self, hashes: np.ndarray, offsets: np.ndarray, starts: np.ndarray
    ) -> Iterable[tuple[int, ...]]:
        """Return the distinct (text index, passage index, window start) LSH collisions, ordered by start."""
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        positions = starts[:, None] + np.arange(self.length)
        keys = self.hasher.keys(
            np.where(
                positions < offsets[text_idx + 1, None],
                hashes.take(positions, mode="clip"),
                PADDING,
            )
        )
        lo, hi = (
            np.searchsorted(self.keys, keys.ravel(), side) for side in ("left", "right")
        )
        window_idx = np.repeat(np.arange(keys.size) % len(starts), hi - lo)
        pairs = np.unique(
            window_idx * len(self.uses) + self.passage_of[concat_ranges(lo, hi - lo)]
        )
        window_idx, passage_idx = np.divmod(pairs, len(self.uses))
        return zip(
            text_idx[window_idx].tolist(),
            passage_idx.tolist(),
            starts[window_idx].tolist(),
        )

    def search(
        self, hashes: np.ndarray, offsets: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        """Yield (text index, passage index, edit distance, first symbol, last symbol) for each match.

        ``hits`` holds the positions of n-grams that occur in this index.
        """
        regions: dict[tuple[int, int], list[list[int]]] = defaultdict(list)
        for starts in _iter_window_batches(self._promising_starts(hits, offsets)):
            for text_idx, passage_idx, start in self._collisions(
                hashes, offsets, starts
            ):
                intervals = regions[text_idx, passage_idx]
                if not intervals or intervals[-1][1] < start - self.length:
                    intervals.append([start - self.length, 0])
                intervals[-1][1] = start + 2 * self.length
        for (text_idx, passage_idx), intervals in regions.items():
            for start, end in np.clip(
                intervals, offsets[text_idx], offsets[text_idx + 1]
            ).tolist():
                for match in _find_best_match(
                    self.passages[passage_idx], hashes, start, end, self.max_edits
                ):
                    yield text_idx, passage_idx, *match


def _iter_window_batches(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _WINDOW_BATCH_SIZE]
        for start in range(0, len(rows), _WINDOW_BATCH_SIZE)
    )


def _iter_search_targets(
    item_id: int | None, text: str, settings: LeakSettings
) -> Iterator[tuple[_SymbolTokenizer, _SearchTarget]]:
    """Choose a tokenizer for an item and yield (tokenizer, target) for the item and each of its excerpts."""
    n_words = len(_WORD_TOKENIZER.words([text]).starts)
    tokenizer = (
        _WORD_TOKENIZER
        if n_words >= _MIN_WORDS
        else _ALPHANUMERIC_TOKENIZER if n_words else _NON_WHITESPACE_TOKENIZER
    )
    symbols = tokenizer.read([text]).hashes
    if len(symbols):
        yield tokenizer, _SearchTarget(item_id, n_words, symbols)
    if settings.excerpts and tokenizer is _WORD_TOKENIZER:
        lines = np.split(symbols, _WORD_TOKENIZER.words(text.split("\n")).offsets[1:-1])
        for excerpt in (*lines, *_split_into_passages(symbols)):
            if _MIN_EXCERPT_WORDS <= len(excerpt) < len(symbols):
                yield tokenizer, _SearchTarget(item_id, len(excerpt), excerpt)


def _split_into_passages(symbols: np.ndarray) -> list[np.ndarray]:
    return np.array_split(symbols, math.ceil(len(symbols) / _MAX_PASSAGE_SYMBOLS))


class _NgramIndex:
    """The per-length indexes that share a tokenizer and n-gram size, with a Bloom filter over their n-grams."""

    def __init__(
        self,
        length_groups: Iterable[dict[bytes, list[tuple[_SearchTarget, int]]]],
        ngram_size: int,
        settings: LeakSettings,
    ):
        self.gram, self.settings = ngram_size, settings
        self.indexes = [
            _LengthIndex(uses_by_passage, ngram_size, settings)
            for uses_by_passage in length_groups
        ]
        n_ngrams = sum(len(index.grams) for index in self.indexes)
        bloom_bits = np.zeros(
            8 << (_BLOOM_BITS_PER_NGRAM * n_ngrams // 8).bit_length(), bool
        )
        for index in self.indexes:
            bloom_bits[index.grams & len(bloom_bits) - 1] = True
        self.known = np.packbits(bloom_bits, bitorder="little")

    def search(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, _SearchTarget, int, int, int]]:
        """Yield (text index, target, edit distance, first symbol, last symbol) for each match."""
        ngrams = ngram_hashes(hashes, self.gram)
        bit_indices = (ngrams & 8 * len(self.known) - 1).view(np.int64)
        positions = np.flatnonzero(
            self.known[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        )
        positions = positions[np.argsort(ngrams[positions])]
        ngrams, partial_matches = ngrams[positions], set()
        for index in self.indexes:
            hits = np.sort(
                positions[
                    index.grams.take(np.searchsorted(index.grams, ngrams), mode="clip")
                    == ngrams
                ]
            )
            for text_idx, passage_idx, n_edits, first, last in index.search(
                hashes, offsets, hits
            ):
                for target, offset in index.uses[passage_idx]:
                    if len(target.symbols) == index.length:
                        yield text_idx, target, n_edits, first, last
                    else:
                        partial_matches.add(
                            (text_idx, target, (first - offset) // len(target.symbols))
                        )
        for text_idx, target, bucket in partial_matches:
            length = len(target.symbols)
            region = np.clip(
                [(bucket - 1) * length, (bucket + 3) * length],
                offsets[text_idx],
                offsets[text_idx + 1],
            )
            for match in _find_best_match(
                target.symbols,
                hashes,
                *region.tolist(),
                self.settings.max_edits(length, self.gram),
            ):
                yield text_idx, target, *match


class _BenchmarkIndex:
    """The n-gram indexes for a set of benchmark items, grouped by tokenizer."""

    def __init__(self, items: Iterable[tuple[int | None, str]], settings: LeakSettings):
        uses: dict[tuple[_SymbolTokenizer, int], dict] = defaultdict(
            lambda: defaultdict(lambda: defaultdict(list))
        )
        for tokenizer, target in (
            pair for item in items for pair in _iter_search_targets(*item, settings)
        ):
            passages = _split_into_passages(target.symbols)
            for passage, offset in zip(
                passages, sizes_to_offsets(list(map(len, passages))).tolist()
            ):
                uses[tokenizer, min(tokenizer.gram, len(passage))][len(passage)][
                    passage.tobytes()
                ].append((target, offset))
        self.indexes: dict[_SymbolTokenizer, list[_NgramIndex]] = {}
        for (tokenizer, ngram_size), uses_by_length in uses.items():
            self.indexes.setdefault(tokenizer, []).append(
                _NgramIndex(uses_by_length.values(), ngram_size, settings)
            )

    def scan(self, batch: pa.RecordBatch) -> Columns:
        """Return the best match per document and item: most unedited symbols, then fewest edits, then earliest."""
        documents = as_text(batch["text"])
        matches = defaultdict(list)
        for tokenizer, indexes in self.indexes.items():
            hashes, offsets, starts, ends = tokenizer.read(documents)
            candidates = (
                match for index in indexes for match in index.search(hashes, offsets)
            )
            for text_idx, target, n_edits, first, last in candidates:
                match = (
                    target.n_words,
                    n_edits,
                    starts[first],
                    ends[last],
                    tokenizer.unit,
                )
                matches[text_idx, target.item_id].append(
                    (n_edits - len(target.symbols), n_edits, starts[first], match)
                )
        rows = [(*key, *min(candidates)[-1]) for key, candidates in matches.items()]
        text_idx, *columns = zip(*rows) if rows else [()] * 7
        return (
            *batch.select(DOCUMENT_KEY).take(pa.array(text_idx, pa.int64())).columns,
            *columns,
        )


def _scan(documents: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = BroadcastHandle(documents.sparkSession, index)
    return save(
        map_slices(
            texts(documents),
            lambda batch: broadcast_index.value.scan(batch),
            _LEAK_SCHEMA,
        ),
        "leaks",
    )


def _match_benchmark(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings, block_bytes: int
) -> DataFrame:
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter(F.isnotnull("text"))
        .distinct()
    )
    n_blocks = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    match_dfs = []
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        match_dfs.append(_scan(documents, _BenchmarkIndex(block.collect(), settings)))
    return union_all(match_dfs)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    *,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it, in full or as an excerpt.

    Words are case-insensitive runs of letters and digits; in Chinese, Japanese, Thai and Lao each character is a word.
    Items with fewer than six words are compared by the characters of their words, and items with no words by their
    non-whitespace characters. The output has ``doc_id``, ``item_id`` and the best match: the ``n_words`` of the item or
    excerpt, the exact ``n_edits``, the code point range from ``start`` to ``end`` (exclusive), and the ``unit`` of the
    edits. Ties go to the earliest match.

    Null and empty texts never match, and every item that is not null or blank is searched for. Texts are never
    truncated. Duplicate documents are each reported, duplicate items are deduplicated, and empty input gives no rows. A
    benchmark larger than ``block_bytes`` is split into blocks of that size, with one pass over the documents per block.
    """
    return _match_benchmark(documents, benchmark, settings, block_bytes).drop(
        "text_hash"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    *,
    min_words: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop documents in which :func:`find_leaks` finds a leak of at least ``min_words`` words, keeping all columns."""
    leaks = _match_benchmark(documents, benchmark, settings, block_bytes).filter(
        F.col("n_words") >= min_words
    )
    keyed_df = texts(documents, row_struct()).drop("text")
    contaminated_keys = leaks.select(*DOCUMENT_KEY).distinct()
    return skew_join(
        keyed_df, contaminated_keys, DOCUMENT_KEY, "left_anti", null_safe=True
    ).select("row.*")
