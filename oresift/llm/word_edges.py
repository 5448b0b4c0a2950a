"""Task-side operations on a word-level de Bruijn graph: packing edges by shard and summing their flows per shard.

Each word starts one edge, the n-gram of that word and those that follow. Near the end of a text segment the edge is
padded with empty words; these correction edges make the flow out of a phrase equal to its occurrence count.

An edge's *key* concatenates a few hash bits of its language and of each word. Edges with a common prefix are therefore
adjacent in key order, and a shard, which is a key range, holds the entire flow of all but its boundary phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from oresift.llm.batches import (
    Columns,
    as_bytes,
    build_list_array,
    sizes_to_offsets,
    run_offsets,
)

PACKED_SCHEMA = "block int, low long, high long, lang string, origin long, words array<binary>, weights binary, places binary"
FLOW_SCHEMA = (
    "lang string, size int, phrase string, count long, origin long, place long"
)

_BLANK, _BREAK = 0x20, 0x0A
# Map tabs to spaces, segment delimiters to newlines, and A-Z to lowercase.
_NORMALIZATION_TABLE = bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" " + b"\n" * 9).lower()

_LANGUAGE_BITS, _WORD_BITS = 7, 56
MAX_KEY = 2 ** (_LANGUAGE_BITS + _WORD_BITS) - 1


def _build_binary_array(data: np.ndarray | pa.Buffer, offsets: np.ndarray) -> pa.Array:
    """Build an array of the values ``data[offsets[i]:offsets[i + 1]]`` without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_offsets(values: pa.Array) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)


def _dictionary_encode_words(word_bytes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and codes of a buffer of space-terminated words. Words keep their trailing space."""
    encoded = _build_binary_array(
        word_bytes, np.append(0, np.flatnonzero(word_bytes == _BLANK) + 1)
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


@dataclass(frozen=True)
class _KeySpace:
    """The key layout for one language's edges of ``size`` words."""

    lang: str
    size: int

    def root(self) -> int:
        return zlib.crc32(self.lang.encode()) % 2**_LANGUAGE_BITS << _WORD_BITS

    def free_bits(self, n_words: int) -> int:
        """Return the number of low-order key bits not determined by the first ``n_words`` words."""
        return _WORD_BITS - n_words * (_WORD_BITS // self.size)

    def cells(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the hash bits that each word contributes to a key."""
        checksums = np.fromiter(
            map(zlib.crc32, as_bytes(vocabulary)), np.int64, len(vocabulary)
        )
        return checksums % 2 ** (_WORD_BITS // self.size)


@dataclass
class Edges:
    """One edge per word in a batch of texts. ``codes[j]`` holds each edge's ``j``-th word; 0 is the empty word."""

    vocabulary: pa.Array
    codes: list[np.ndarray]
    keys: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, lang: str, texts: Sequence[bytes], ngram_size: int) -> Edges:
        symbols = np.frombuffer(
            b"\n".join([*texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
        )
        is_break = symbols == _BREAK
        in_word = ~is_break & (symbols != _BLANK)
        word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        in_word[word_ends] = True
        vocabulary, codes = _dictionary_encode_words(
            np.insert(np.where(is_break, _BLANK, symbols)[in_word], 0, _BLANK)
        )

        continues_segment = np.ones(len(word_ends) + 1, bool)
        continues_segment[
            np.searchsorted(word_ends, np.flatnonzero(is_break), "right")
        ] = False
        columns = [codes[1:]]
        for _ in range(1, ngram_size):
            columns.append(np.roll(columns[-1], -1) * continues_segment[1:])

        key_space = _KeySpace(lang, ngram_size)
        word_hashes = key_space.cells(vocabulary)
        keys = np.full(len(word_ends), key_space.root())
        for n_words, column in enumerate(columns, 1):
            keys |= (word_hashes << key_space.free_bits(n_words))[column]
        return cls(
            vocabulary,
            columns,
            keys,
            np.searchsorted(
                word_ends, sizes_to_offsets([len(text) + 1 for text in texts])
            ),
        )


def pack_edges(
    lang: str, texts: Sequence[bytes], ngram_size: int, split_points: np.ndarray
) -> Columns:
    """Pack the texts' weighted edges into one row per non-empty shard. Shard ``i`` ends before ``split_points[i]``.

    Each edge carries the position of its first occurrence in this batch of texts, whose hash is stored as ``origin``.
    """
    edges = Edges.of(lang, texts, ngram_size)
    order = np.argsort(edges.keys)
    codes = [column[order] for column in edges.codes]
    run_starts = np.flatnonzero(
        np.any([np.diff(column, prepend=-1) != 0 for column in codes], axis=0)
    )
    weights = np.diff(run_starts, append=len(order)).astype(np.uint32)
    positions = (
        np.minimum.reduceat(order, run_starts) * (codes[-1][run_starts] != 0)
    ).astype(np.uint32)

    edge_shards = np.searchsorted(split_points, edges.keys[order[run_starts]], "right")
    shard_offsets = run_offsets(edge_shards)
    shards = edge_shards[shard_offsets[:-1]]
    word_columns = (edges.vocabulary.take(column[run_starts]) for column in codes)
    by_position = pa.concat_arrays(
        [
            _build_binary_array(words.buffers()[2], _get_offsets(words)[shard_offsets])
            for words in word_columns
        ]
    )
    by_shard = by_position.take(
        np.arange(len(by_position)).reshape(ngram_size, -1).T.ravel()
    )
    return (
        shards,
        np.append(0, split_points)[shards],
        np.append(split_points - 1, MAX_KEY)[shards],
        pa.repeat(lang, len(shards)),
        np.full(len(shards), xxhash.xxh3_64_intdigest(b"\n".join(texts)) >> 1),
        build_list_array(by_shard, np.arange(len(shard_offsets)) * ngram_size),
        _build_binary_array(weights, shard_offsets * weights.itemsize),
        _build_binary_array(positions, shard_offsets * positions.itemsize),
    )


def _concat_binary_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(as_bytes(column)), dtype)


def _find_first_occurrences(
    packed: pa.Table, edge_ids: np.ndarray, is_selected: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest (origin, position) pair among the entries of each selected edge."""
    entries = np.flatnonzero(is_selected[edge_ids])
    row_ends = np.cumsum(pc.binary_length(packed["places"]).to_numpy() // 4)
    origins = packed["origin"].to_numpy()[np.searchsorted(row_ends, entries, "right")]
    positions = _concat_binary_column(packed["places"], np.uint32)[entries]
    order = np.lexsort([positions, origins, edge_ids[entries]])
    first_indices = order[run_offsets(edge_ids[entries][order])[:-1]]
    return origins[first_indices], positions[first_indices]


def sum_flows(
    lang: str, packed: pa.Table, ngram_size: int, min_count: int
) -> Iterator[Columns]:
    """Merge one language's edges within a shard and roll their weights up into successively shorter prefixes.

    Yields the phrases with a flow of at least ``min_count``, and those whose flow may continue in an adjacent shard.
    The flow of the empty phrase is the word count.
    """
    word_buffers = pa.chunked_array(
        [
            pc.list_element(packed["words"], i).combine_chunks()
            for i in range(ngram_size)
        ]
    )
    vocabulary, codes = _dictionary_encode_words(
        _concat_binary_column(word_buffers, np.uint8)
    )
    codes = codes.reshape(ngram_size, -1)
    key_space = _KeySpace(lang, ngram_size)
    word_hashes = key_space.cells(vocabulary)
    is_word = np.diff(_get_offsets(vocabulary)) > 1
    low = packed["low"][0].as_py()
    high = packed["high"][0].as_py()

    # Build a trie: each level indexes the distinct prefixes of one length by their parent prefix and last word.
    levels = []
    phrase_ids = np.zeros(codes.shape[1], np.int64)
    keys = np.array([key_space.root()])
    for n_words, column in enumerate(codes, 1):
        prefixes, phrase_ids = np.unique(phrase_ids << 32 | column, return_inverse=True)
        parents, last_words = (prefixes >> 32).astype(np.int32), prefixes.astype(
            np.int32
        )
        keys = keys[parents] | (word_hashes << key_space.free_bits(n_words))[last_words]
        levels.append(
            (
                parents,
                last_words,
                (keys < low) | (keys | 2 ** key_space.free_bits(n_words) - 1 > high),
            )
        )

    def decode_phrases(ids: np.ndarray) -> pa.Array:
        words = []
        for parents, last_words, _ in reversed(levels):
            words.insert(0, vocabulary.take(last_words[ids]).cast(pa.binary()))
            ids = parents[ids]
        return pc.binary_slice(pc.binary_join_element_wise(*words, b""), 0, -1)

    flows = np.bincount(phrase_ids, _concat_binary_column(packed["weights"], np.uint32))
    while levels:
        parents, last_words, spans_shards = levels[-1]
        is_selected = is_word[last_words] & (spans_shards | (flows >= min_count))
        selected_ids = np.flatnonzero(is_selected)
        first_occurrences = (
            _find_first_occurrences(packed, phrase_ids, is_selected)
            if len(levels) == ngram_size
            else [np.zeros_like(selected_ids)] * 2
        )
        yield pa.repeat(lang, len(selected_ids)), np.full(
            len(selected_ids), len(levels)
        ), decode_phrases(selected_ids), flows[selected_ids], *first_occurrences
        flows = np.bincount(parents, flows)
        levels.pop()
    yield [lang], [0], [""], flows, [0], [0]
