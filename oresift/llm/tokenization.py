"""Tokenization of documents into token ids, split into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oresift.llm.batches import (
    Batches,
    Columns,
    as_bytes,
    as_text,
    map_batches,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    slice_batches,
)
from oresift.llm.corpus import texts

_SLICE_BYTES = 2 << 20
_WORDS_PER_CALL = 512
_WORD_CACHE_SIZE = 1 << 19


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _token_sizes(tokenizer_json: str) -> np.ndarray | None:
    """Return the byte length of each token of a plain byte-level BPE tokenizer, or None for any other tokenizer.

    Such a tokenizer always starts a new token at a space followed by a visible character, and at a period or comma
    that follows a letter.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type", "BPE")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or model.get("dropout")
        )
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            set(" .,") & set(token["content"]) or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
    return np.array(
        [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)], np.int32
    )


def _binary_column(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class _Encoder:
    """Encodes batches of texts, caching the token ids of each word if the tokenizer allows it."""

    def __init__(self, tokenizer: Tokenizer, token_sizes: np.ndarray | None):
        self._tokenizer = tokenizer
        self._token_sizes = token_sizes
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = sizes_to_offsets([])

    def _forget_all_but(self, n_words: int) -> None:
        """Evict all but the first ``n_words`` cached words, since the earliest seen are likely the most frequent."""
        self._words, self._bounds = self._words[:n_words], self._bounds[: n_words + 1]
        self._ids = self._ids[: self._bounds[-1]]

    def _encode_whole(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([string], add_special_tokens=False)[0].ids, "<u4")
            for string in strings
        ]
        return np.concatenate([np.zeros(0, "<u4"), *ids]), sizes_to_offsets(
            [len(part) for part in ids]
        )

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words. Space-prefixed words never merge when joined, so many are encoded per call."""
        strings = words.cast(pa.large_string()).to_pylist()
        batch_starts = [
            i
            for i, word in enumerate(strings)
            if i % _WORDS_PER_CALL == 0 or not _starts_at_token_boundary(word)
        ]
        ids, _ = self._encode_whole(
            [
                "".join(strings[start:end])
                for start, end in pairwise([*batch_starts, len(strings)])
            ]
        )
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        bounds = np.searchsorted(np.cumsum(self._token_sizes[ids]), word_ends, "right")
        self._bounds = np.concatenate([self._bounds, len(self._ids) + bounds])
        self._words, self._ids = pa.concat_arrays([self._words, words]), np.concatenate(
            [self._ids, ids]
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        if self._token_sizes is None:
            return self._encode_whole(as_text(column))
        if len(self._words) > _WORD_CACHE_SIZE:
            self._forget_all_but(_WORD_CACHE_SIZE * 3 // 4)
        words, text_offsets = _split_words(as_bytes(column))
        dict_array = words.dictionary_encode()
        # Look up the cached words in the batch's dictionary, not the reverse, to keep the hash table small.
        dict_indices = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(dict_array.dictionary.take(cache_misses))
        word_codes = cache_indices[dict_array.indices.to_numpy()]
        token_counts = np.diff(self._bounds)[word_codes]
        return (
            self._ids[concat_ranges(self._bounds[word_codes], token_counts)],
            sizes_to_offsets(token_counts)[text_offsets],
        )


def _starts_at_token_boundary(word: str) -> bool:
    return len(word) > 1 and word[0] == " " and not word[1].isspace()


def _split_words(values: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed byte-level token boundaries, and return the words and each text's offset into them."""
    joined = b"".join(values)
    text_starts = sizes_to_offsets([len(value) for value in values])
    data = np.frombuffer(joined, np.uint8)
    is_visible = np.arange(256) > 0x20
    # UTF-8 lead bytes of non-ASCII whitespace.
    is_visible[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: max(len(data) - 1, 0)] = (data[:-1] == 0x20) & is_visible[data[1:]]
    is_boundary[1:-1] |= (
        (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
        & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    )
    is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary)
    return _binary_column(joined, bounds), np.searchsorted(bounds, text_starts)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, *, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Only longer documents are split; the first piece holds the remainder and all others are full. Returns ``doc_id``,
    ``piece`` (zero-based), ``start`` (token offset within the document), ``length``, and ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text yields one piece containing only ``end_id``, duplicate rows are
    each tokenized, and empty input yields empty output. ``tokenizer_path`` is a JSON file for the ``tokenizers``
    library and only needs to be readable on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"parts": (tokenizer, _token_sizes(tokenizer_json))}
    )

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Workers keep broadcast values across tasks, so storing the encoder there preserves its word cache.
        encoder = broadcast_state.value.setdefault(
            "encoder", _Encoder(*broadcast_state.value["parts"])
        )
        for batch in slice_batches(batches, n_bytes=_SLICE_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            n_pieces = -(-sizes // capacity)
            row_indices = offsets_to_parent_indices(sizes_to_offsets(n_pieces))
            piece_indices = concat_ranges(np.zeros_like(sizes), n_pieces)
            ends = (
                sizes[row_indices]
                - (n_pieces[row_indices] - 1 - piece_indices) * capacity
            )
            starts = np.maximum(ends - capacity, 0)
            packed_ids = _binary_column(
                ids, ids.itemsize * sizes_to_offsets(ends - starts)
            )
            yield batch["doc_id"].take(
                row_indices
            ), piece_indices, starts, ends - starts, packed_ids

    text_df = texts(documents).select("doc_id", F.make_valid_utf8("text").alias("text"))
    return map_batches(
        text_df,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )
