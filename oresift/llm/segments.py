"""Executor-side helpers for substring deduplication: splitting texts into segments and finding repeated spans.

A window is a substring of the minimum duplicate length. Its anchor is its minimizer, the shorter fixed-length substring
with the smallest hash (Roberts et al., 2004), so identical windows have identical anchors regardless of position. A
segment is a run of consecutive windows with the same anchor, and its key is the hash of that anchor.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from oresift.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    run_offsets,
)
from oresift.llm.suffix_array import compute_lcp_array, build_suffix_array

_CHUNK_WINDOWS = 1 << 16
_SEGMENT_WINDOWS = 2048
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class Segments(NamedTuple):
    """Segments of a batch of texts. A segment can have internal repeats only if its anchor occurs in it repeatedly."""

    text: np.ndarray
    start: np.ndarray
    n_bytes: np.ndarray
    key: np.ndarray
    n_anchors: np.ndarray


def _doubling_shifts(size: int) -> Iterator[int]:
    """Yield the shifts that extend a per-position aggregate to ``size`` consecutive positions by doubling."""
    covered = 1
    while covered < size:
        yield (shift := min(covered, size - covered))
        covered += shift


def _find_minimizers(
    data: np.ndarray, window_size: int, anchor_size: int
) -> np.ndarray:
    """Return the start offset of each window's leftmost minimum-hash substring."""
    hashes = data.astype(np.uint32)
    for shift in _doubling_shifts(anchor_size):
        hashes = hashes[:-shift] * _HASH_MULTIPLIER + hashes[shift:]
        hashes ^= hashes >> 15
    ranks = (hashes * _HASH_MULTIPLIER).astype(np.int64) << 31 | np.arange(len(hashes))
    for shift in _doubling_shifts(window_size - anchor_size + 1):
        ranks = np.minimum(ranks[:-shift], ranks[shift:])
    return ranks & 2**31 - 1


def split_into_segments(
    texts: Sequence[bytes], window_size: int, anchor_size: int
) -> Segments:
    """Split texts so that each window belongs to exactly one segment. Windows never cross text boundaries."""
    joined = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    data = np.frombuffer(joined, np.uint8)
    n_windows = len(joined) - window_size + 1
    starts, anchor_pos = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for first in range(0, n_windows, _CHUNK_WINDOWS):
        anchors = _find_minimizers(
            data[first : first + _CHUNK_WINDOWS + window_size - 1],
            window_size,
            anchor_size,
        )
        text_starts = (
            offsets[(offsets >= first) & (offsets < first + len(anchors))] - first
        )
        boundaries = np.union1d(run_offsets(anchors)[:-1], text_starts)
        starts.append(first + boundaries)
        anchor_pos.append(first + anchors[boundaries])
    starts, anchor_pos = np.concatenate(starts), np.concatenate(anchor_pos)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], n_windows), offsets[text_idx + 1] - window_size + 1
    )
    text_idx, anchor_pos, starts, ends = (
        column[starts < ends] for column in (text_idx, anchor_pos, starts, ends)
    )
    keys = np.array(
        [
            xxhash.xxh3_64_intdigest(joined[pos : pos + anchor_size])
            for pos in anchor_pos.tolist()
        ],
        np.uint64,
    )

    # Periodic text repeats the same anchor once per period; merge those occurrences into a single run.
    runs = np.union1d(run_offsets(keys), run_offsets(text_idx))
    first, last = runs[:-1], runs[1:] - 1
    n_parts = -(-(ends[last] - starts[first]) // _SEGMENT_WINDOWS)
    first = np.repeat(first, n_parts)
    last = np.repeat(last, n_parts)
    start = starts[first] + _SEGMENT_WINDOWS * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    n_bytes = np.minimum(ends[last] - start, _SEGMENT_WINDOWS) + window_size - 1
    n_anchors = 1 + (anchor_pos[first] != anchor_pos[last])
    return Segments(
        text_idx[first],
        start - offsets[text_idx[first]],
        n_bytes,
        keys[first].view(np.int64),
        n_anchors,
    )


def find_repeated_spans(
    segments: Sequence[bytes], window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index and start and end byte offsets of each run of windows duplicated in ``segments``."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    offsets = sizes_to_offsets([len(segment) for segment in segments])
    segment_idx = offsets_to_parent_indices(offsets)
    suffixes = build_suffix_array(data, window_size)
    window_starts = suffixes[
        suffixes + window_size <= offsets[segment_idx[suffixes] + 1]
    ]
    equals_next = compute_lcp_array(data, window_starts, window_size) == window_size
    is_repeated = np.zeros(len(data), bool)
    is_repeated[window_starts[:-1][equals_next]] = is_repeated[
        window_starts[1:][equals_next]
    ] = True
    runs = run_offsets(np.where(is_repeated, segment_idx, -1))
    starts = runs[:-1][is_repeated[runs[:-1]]]
    ends = runs[1:][is_repeated[runs[:-1]]]
    segment_starts = offsets[segment_idx[starts]]
    return (
        segment_idx[starts],
        starts - segment_starts,
        ends - segment_starts + window_size - 1,
    )
