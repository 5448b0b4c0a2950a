"""Task-level kernels for one chunk of baskets, stored as one bitmap per item with one bit per basket.

:mod:`oresift.operators.mining.index` assigns baskets and candidates to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_BITS = 64

_WORDS_PER_STEP = 2**16
_SETS_PER_BATCH = 20_000
_ITEMSET = pa.list_(pa.string())


def _bitmap_matrix(bitmaps: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(bitmaps["bits"].to_pylist()), np.uint64).reshape(
        len(bitmaps), -1
    )


def _row_supports(rows: np.ndarray) -> np.ndarray:
    return np.bitwise_count(rows).sum(axis=1, dtype=np.int64)


def pack(rows: pa.Table) -> Iterator[pa.Table]:
    """Transpose baskets, given as a bit ``mask`` per ``stripe`` of item codes, into ``bits`` per item ``code``."""
    baskets = rows["basket_id"].combine_chunks().dictionary_encode()
    stripes, stripe_idx = np.unique(rows["stripe"].to_numpy(), return_inverse=True)
    masks = (
        pc.list_flatten(rows["mask"])
        .to_numpy()
        .astype("<i8")
        .view(np.uint8)
        .reshape(len(rows), -1)
    )
    n_bits = math.ceil(len(baskets.dictionary) / WORD_BITS) * WORD_BITS
    dense_masks = np.zeros((len(stripes), masks.shape[1], n_bits), np.uint8)
    dense_masks[stripe_idx, :, baskets.indices.to_numpy()] = masks
    matrix = np.stack(
        [np.packbits(dense_masks & (1 << bit), axis=2) for bit in range(8)], axis=2
    ).reshape(-1, n_bits // 8)
    stripe_length = 8 * masks.shape[1]
    codes = np.add.outer(stripes * stripe_length, np.arange(stripe_length)).ravel()
    is_present = matrix.any(axis=1)
    yield pa.table(
        {
            "code": codes[is_present],
            "bits": pa.array(
                [row.tobytes() for row in matrix[is_present]], pa.binary()
            ),
        }
    )


def mine(bitmaps: pa.Table, max_size: float, budget: float) -> Iterator[pa.Table]:
    """Yield the itemsets that meet the chunk's ``chunk_min``, with their local support, in small batches.

    Itemsets with a common prefix are extended depth-first, rarest item first. Starting items are assigned
    round-robin to the chunk's ``n_parts`` parts, and this call mines one ``part``. If there are more than ``budget``
    itemsets, which the subsets of one long itemset can already prove, the search ends with a row of null ``items``.
    """
    min_count, part, n_parts = (
        bitmaps[name][0].as_py() for name in ("chunk_min", "part", "n_parts")
    )
    bitmaps = bitmaps.sort_by("item")
    names = bitmaps["item"].to_pylist()
    matrix = _bitmap_matrix(bitmaps)
    support_order = np.argsort(_row_supports(matrix), kind="stable")
    itemsets, supports, stack = [], [], []

    def collect_frequent(
        prefix: list[str], items: np.ndarray, rows: np.ndarray
    ) -> None:
        counts = _row_supports(rows)
        frequent = np.flatnonzero(counts >= min_count)
        part_slice = slice(None) if prefix else slice(part, None, n_parts)
        itemsets.extend(
            sorted([*prefix, names[item]]) for item in items[frequent[part_slice]]
        )
        supports.extend(counts[frequent[part_slice]].tolist())
        if len(prefix) + 1 < max_size:
            prefix_class = prefix, items[frequent], rows[frequent]
            stack.extend(
                (prefix_class, idx)
                for idx in reversed(range(len(frequent) - 1)[part_slice])
            )

    collect_frequent([], support_order, matrix[support_order])
    n_emitted = 0
    while stack or itemsets:
        if len(itemsets) >= _SETS_PER_BATCH or not stack:
            yield pa.table(
                {
                    "items": pa.array(itemsets, _ITEMSET),
                    "support": pa.array(supports, pa.int64()),
                }
            )
            n_emitted, itemsets, supports = n_emitted + len(itemsets), [], []
            continue
        (prefix, items, rows), idx = stack.pop()
        if max(n_emitted + len(itemsets), 2 ** len(prefix)) > budget:
            yield pa.table(
                {"items": pa.nulls(1, _ITEMSET), "support": pa.nulls(1, pa.int64())}
            )
            return
        collect_frequent(
            [*prefix, names[items[idx]]], items[idx + 1 :], rows[idx + 1 :] & rows[idx]
        )


def bundle(candidates: pa.Table) -> Iterator[pa.Table]:
    """Dictionary-encode candidates into one row of distinct item ``names``, flattened ``codes`` and ``sizes``."""
    itemsets = candidates["items"].combine_chunks()
    encoded = itemsets.flatten().dictionary_encode("encode")
    dtype = np.min_scalar_type(len(encoded.dictionary))
    codes, sizes = (
        array.to_numpy().astype(dtype).tobytes()
        for array in (encoded.indices, itemsets.value_lengths())
    )
    yield pa.table(
        {
            "names": pa.array([encoded.dictionary.to_pylist()], _ITEMSET),
            "codes": [codes],
            "sizes": [sizes],
        }
    )


def _itemset_supports(
    matrix: np.ndarray, item_rows: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute each itemset's support. ``item_rows`` holds the matrix row indices of all itemsets, concatenated."""
    supports = np.zeros(len(sizes), np.int64)
    last_idx = np.cumsum(sizes) - 1
    batch_size = math.ceil(_WORDS_PER_STEP / matrix.shape[1])
    for start in range(0, len(sizes), batch_size):
        batch = slice(start, start + batch_size)
        intersection = matrix[item_rows[last_idx[batch]]]
        for offset in range(1, sizes[batch].max()):
            intersection &= matrix[
                item_rows[last_idx[batch] - np.minimum(offset, sizes[batch] - 1)]
            ]
        supports[batch] = _row_supports(intersection)
    return supports


def count(rows: pa.Table) -> Iterator[pa.Table]:
    """Count each candidate's support in the chunk. Each input row is a bitmap or a batch from :func:`bundle`.

    Only the first chunk emits candidates with zero support.
    """
    bitmaps = rows.select(["item", "bits"]).drop_null()
    matrix = (
        np.pad(_bitmap_matrix(bitmaps), ((0, 1), (0, 0)))
        if len(bitmaps)
        else np.zeros((1, 1), np.uint64)
    )
    for names, *buffers in zip(
        *rows.select(["names", "codes", "sizes"]).drop_null().columns
    ):
        codes, sizes = (
            np.frombuffer(buffer.as_py(), np.min_scalar_type(len(names))).astype(
                np.int32
            )
            for buffer in buffers
        )
        code_to_row = (
            pc.index_in(names.values, bitmaps["item"].combine_chunks())
            .fill_null(len(bitmaps))
            .to_numpy()
        )
        supports = _itemset_supports(matrix, code_to_row[codes], sizes)
        items = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(sizes)).astype(np.int32), names.values.take(codes)
        )
        result = pa.table({"items": items.cast(_ITEMSET), "support": supports})
        yield result.filter(supports > 0) if rows["chunk"][0].as_py() else result
