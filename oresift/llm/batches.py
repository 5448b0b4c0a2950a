"""Helpers for running NumPy code over a partition in size-bounded Arrow batches."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Sequence[Any]
Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 20
# Fixed overhead added to each row's size, which caps the number of short rows in a slice.
_ROW_BYTES = 512
_ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class BroadcastHandle:
    """A size-bounded model or index, broadcast with its class definitions and deserialized once per worker."""

    def __init__(self, spark: SparkSession, value: Any):
        self._box = spark.sparkContext.broadcast({"packed": cloudpickle.dumps(value)})

    @property
    def value(self) -> Any:
        cache = self._box.value
        if "packed" in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield the output columns as arrays or lists.

    Sets a byte limit on Arrow batches unless the session already has one. Without it, batches of documents are so
    large that their off-heap copies take hundreds of megabytes.
    """
    if df.sparkSession.conf.get(_ARROW_MAX_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_MAX_BYTES_CONF, 4 * SLICE_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                (
                    column.cast(field.type)
                    if isinstance(column, pa.Array)
                    else pa.array(column, field.type)
                )
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    by: str = "text",
) -> DataFrame:
    """Apply ``func`` to batch slices holding about one megabyte of column ``by``. Rows are never split."""
    return map_batches(
        df, lambda batches: map(func, slice_batches(batches, by)), schema
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text", n_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices of about ``n_bytes`` of column ``by``, exceeding that by less than one row."""
    for batch in batches:
        sizes = pc.binary_length(batch[by]).fill_null(0).to_numpy() + np.int64(
            _ROW_BYTES
        )
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // n_bytes)
        ):
            yield batch.slice(start, end - start)


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[Batches]:
    """Yield an iterator of batches per ``key`` value. The partition must be sorted by this non-null integer column."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys)):
                yield keys[start], batch.slice(start, end - start)

    for _, group in groupby(iter_runs(), itemgetter(0)):
        yield (batch for _, batch in group)


def as_bytes(column: pa.Array) -> list[bytes]:
    """Convert a string or binary column to a list of bytes. Nulls become empty values."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_text(column: pa.Array) -> list[str]:
    """Convert a string column to a list of strings, replacing invalid UTF-8. Nulls become empty strings."""
    return [value.decode(errors="replace") for value in as_bytes(column)]


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero, and booleans are summed as integers."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums
