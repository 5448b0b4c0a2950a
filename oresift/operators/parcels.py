"""Rows on their way to a block as *parcels* of compressed columns: what the sending and the receiving task do.

A shuffle pads every row and compresses it lightly. The same rows, column by column, take less than half the bytes, and
a row that many blocks need is copied only here, after it has left the JVM. Nothing is rounded or left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PARCEL_SCHEMA = "block int, parcel binary"

# A task gathers about this many bytes of rows before it wraps a parcel for each block that they name.
_GATHERED_BYTES = 1 << 23

_SIZE_BYTES = 8

Batches = Iterator[pa.RecordBatch]


def compress(content: pa.Buffer | np.ndarray) -> bytes:
    """Some bytes, compressed, after their number."""
    return len(content).to_bytes(_SIZE_BYTES) + pa.compress(
        content, "zstd", asbytes=True
    )


def decompress(packed: pa.BinaryScalar) -> pa.Buffer:
    """The bytes that were given to :func:`compress`."""
    buffer = packed.as_buffer()
    return pa.decompress(
        buffer[_SIZE_BYTES:], int.from_bytes(buffer[:_SIZE_BYTES].to_pybytes()), "zstd"
    )


def byte_shuffle(numbers: np.ndarray) -> np.ndarray:
    """The first byte of every number, then the second, and so on. High bytes are alike, and compress well together."""
    return numbers.ravel().view(np.uint8).reshape(-1, numbers.itemsize).T.ravel()


def byte_unshuffle(planes: pa.Buffer | np.ndarray, kind: np.dtype) -> np.ndarray:
    """The numbers that were given to :func:`to_planes`."""
    return (
        np.frombuffer(planes, np.uint8).reshape(kind.itemsize, -1).T.ravel().view(kind)
    )


def _delta_encode(numbers: np.ndarray) -> np.ndarray:
    return byte_shuffle(np.diff(numbers, prepend=numbers.dtype.type(0))).view(
        numbers.dtype
    )


def _delta_decode(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(byte_unshuffle(gaps, gaps.dtype), dtype=gaps.dtype)


def _transform_columns(
    rows: pa.RecordBatch,
    names: Sequence[str],
    recode: Callable[[np.ndarray], np.ndarray],
) -> pa.RecordBatch:
    columns = [
        (
            pa.ListArray.from_arrays(
                one.offsets, recode(one.values.to_numpy()), one.type
            )
            if name in names
            else one
        )
        for name, one in zip(rows.schema.names, rows.columns)
    ]
    return pa.record_batch(columns, schema=rows.schema)


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    held, n_bytes = [], 0
    for batch in filter(len, batches):
        held.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= _GATHERED_BYTES:
            yield pa.Table.from_batches(held)
            held, n_bytes = [], 0
    if held:
        yield pa.Table.from_batches(held)


def wrap(batches: Batches, content: pa.Schema, rising: Sequence[str]) -> Batches:
    """Parcels that take the ``content`` of each row to all of its ``blocks``.

    The ``rising`` columns hold lists of integers without nulls. They travel as gaps, which are small in sorted lists.
    """
    for gathered in _coalesce_batches(batches):
        [rows] = (
            gathered.select(content.names).cast(content).combine_chunks().to_batches()
        )
        addresses = gathered["blocks"].combine_chunks()
        receivers = addresses.flatten().to_numpy()
        sources = pc.list_parent_indices(addresses).to_numpy()[
            np.argsort(receivers, kind="stable")
        ]
        blocks, sizes = np.unique(receivers, return_counts=True)
        for block, chosen in zip(blocks.tolist(), np.split(sources, np.cumsum(sizes))):
            parcel = compress(
                _transform_columns(rows.take(chosen), rising, _delta_encode).serialize()
            )
            yield pa.record_batch(
                {
                    "block": pa.array([block], pa.int32()),
                    "parcel": pa.array([parcel], pa.binary()),
                }
            )


def deserialize_batches(
    batches: Batches, content: pa.Schema, rising: Sequence[str]
) -> Batches:
    """The rows in the parcels of :func:`wrap`."""
    for batch in batches:
        for parcel in batch["parcel"]:
            yield _transform_columns(
                pa.ipc.read_record_batch(decompress(parcel), content),
                rising,
                _delta_decode,
            )
