"""Suffix array construction for one shard of bytes by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

Only the S-type suffixes (those smaller than their successors, about half) are sorted by comparison. A single scan
over the first-byte buckets then induces the rank of each L-type suffix from that of its successor.
"""

from __future__ import annotations

from collections import deque
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from oresift.llm.batches import run_offsets

# Maximum number of suffix bytes copied for comparison at a time.
_COMPARED_BYTES = 4 << 20


def _prefix_view(data: np.ndarray, depth: int) -> np.ndarray:
    """Return a view whose row ``i`` holds the first ``depth`` bytes of suffix ``i``, zero-padded past the end."""
    return sliding_window_view(np.pad(data, (0, depth)), depth)


def flag_s_type_suffixes(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes: those whose leading run of equal bytes is followed by a larger byte."""
    run_bounds = run_offsets(data)
    run_values = data[run_bounds[:-1]]
    return np.repeat(run_values < np.append(run_values[1:], 0), np.diff(run_bounds))


def _sort_directly(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first eight bytes as integers, then break ties in batches by the first ``depth`` bytes."""
    prefix_keys = _prefix_view(data, 8)[suffixes].view(">u8").ravel().astype(np.uint64)
    order = np.argsort(prefix_keys)
    suffixes = suffixes[order]
    tie_offsets = run_offsets(prefix_keys[order])
    prefixes = _prefix_view(data, depth)
    for start, end in pairwise(
        tie_offsets[run_offsets(tie_offsets[:-1] * 2 * depth // _COMPARED_BYTES)]
    ):
        # To bound memory, a very large group of ties is sorted in several stable passes, last bytes first.
        width = max(_COMPARED_BYTES // (end - start), 1)
        for offset in reversed(range(0, depth, width)):
            keys = np.ascontiguousarray(
                prefixes[suffixes[start:end], offset : offset + width]
            )
            key_array = pa.Array.from_buffers(
                pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
            )
            suffixes[start:end] = suffixes[start:end][
                pc.sort_indices(key_array).to_numpy()
            ]
    return suffixes


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    ``data`` must not be empty. A suffix shorter than ``depth`` compares as if it were zero-padded.
    """
    is_s_type = flag_s_type_suffixes(data)
    sorted_s_type = _sort_directly(data, np.flatnonzero(is_s_type), depth)
    bucket_tails = np.split(
        sorted_s_type, np.bincount(data[sorted_s_type], minlength=256).cumsum()[:-1]
    )
    bucket_heads: list[deque[np.ndarray]] = [deque() for _ in bucket_tails]
    bucket_heads[data[-1]].append(np.array([len(data) - 1]))
    sorted_chunks = []

    def emit_and_induce(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes[suffixes > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        predecessors = predecessors[np.argsort(data[predecessors], kind="stable")]
        for start, end in pairwise(run_offsets(data[predecessors]).tolist()):
            bucket_heads[data[predecessors[start]]].append(predecessors[start:end])

    for head, tail in zip(bucket_heads, bucket_tails):
        while head:
            induced = np.concatenate(head)
            head.clear()
            emit_and_induce(induced)
        if len(tail):
            emit_and_induce(tail)
    return np.concatenate(sorted_chunks)


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes, capped at ``depth`` bytes."""
    prefixes = _prefix_view(data, depth)
    batch_size = max(_COMPARED_BYTES // depth, 1)
    lengths = [np.zeros(0, np.int64)]
    for start in range(0, len(suffixes) - 1, batch_size):
        batch = prefixes[suffixes[start : start + batch_size + 1]]
        mismatches = batch[1:] != batch[:-1]
        first_mismatch = mismatches.argmax(axis=1)
        lengths.append(
            np.where(
                mismatches[np.arange(len(first_mismatch)), first_mismatch],
                first_mismatch,
                depth,
            )
        )
    return np.minimum(
        np.concatenate(lengths), len(data) - np.maximum(suffixes[1:], suffixes[:-1])
    )
