"""Task-level kernels for one block of users or items: pack its ratings, receive messages, and send messages.

:mod:`oresift.operators.graph.blocks` assigns ids to blocks. Messages contain no ids: the sender and the receiver both
store the ratings between them, so both know which ids a message covers and process them in key order.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oresift.operators.parcels import compress, decompress, byte_unshuffle, byte_shuffle

BLOCK_SCHEMA = "block int, ids array<string>, arrays array<binary>"
MESSAGE_SCHEMA = "block int, sender int, is_sum boolean, numbers binary, task int"
VALUE_SCHEMA = "id string, n_ratings bigint, values array<double>"

_LOW_BITS = 2**32 - 1


class SparseRatings(NamedTuple):
    """Ratings in compressed sparse row (CSR) format.

    The entries of id ``i`` are at ``bounds[i]:bounds[i + 1]``. Each holds the mean ``rating`` of ``times`` input rows.
    """

    bounds: np.ndarray
    partner: np.ndarray
    times: np.ndarray
    rating: np.ndarray


class UpdateRule:
    """Base class for computing an id's ``width`` values from its neighbors' values, using sums over its ratings."""

    width: int

    def sums(self, ratings: SparseRatings, neighbor_values: np.ndarray) -> np.ndarray:
        """Return one row of sums per id. Partial sums over subsets of an id's ratings must add up to the total."""
        raise NotImplementedError

    def from_sums(self, sums: np.ndarray) -> np.ndarray:
        """Compute each id's values from its sums."""
        raise NotImplementedError

    def values(self, ratings: SparseRatings, neighbor_values: np.ndarray) -> np.ndarray:
        """Compute the values of ids whose ratings are all stored locally."""
        return self.from_sums(self.sums(ratings, neighbor_values))


@dataclass(frozen=True)
class KCorePeeling(UpdateRule):
    """Set each id's value to its number of neighbors with a positive value, or 0 if that count is below ``least``."""

    least: int
    width: int = 1

    def sums(self, ratings: SparseRatings, neighbor_values: np.ndarray) -> np.ndarray:
        return np.diff(
            np.append(0, np.cumsum(neighbor_values[ratings.partner, 0] > 0))[
                ratings.bounds
            ]
        )[:, None].astype(float)

    def from_sums(self, sums: np.ndarray) -> np.ndarray:
        return sums * (sums >= self.least)


def _dictionary_encode(chunks: list[pa.Array]) -> np.ndarray:
    """Encode each value as its zero-based index among the sorted distinct values."""
    return (
        pc.rank(pa.chunked_array(chunks), tiebreaker="dense")
        .to_numpy()
        .astype(np.int32)
        - 1
    )


def _read_rows(
    batches: Iterator[pa.RecordBatch],
) -> tuple[pa.Array, dict[str, np.ndarray]]:
    """Return a block's ids in key order, and its columns with the ids dictionary-encoded.

    The columns of a batch share one buffer, so each is copied separately and freed as soon as it is converted.
    """
    chunks = {
        name: []
        for name in (
            "id",
            "other_id",
            "other_block",
            "busy",
            "other_busy",
            "times",
            "rating",
        )
    }
    id_lookup = []
    for batch in batches:
        block = batch["block"][:1]
        if "name" in batch.schema.names:
            id_lookup.append(
                batch.select(["id", "name"]).filter(batch["name"].is_valid())
            )
            batch = batch.filter(batch["name"].is_null())
        for name, parts in chunks.items():
            parts.append(pa.concat_arrays([batch[name]], pa.system_memory_pool()))
    columns = {"block": block, "other": _dictionary_encode(chunks.pop("other_id"))}
    id_column = pa.chunked_array(chunks.pop("id"))
    ids = id_column.unique().sort()
    columns["own"] = pc.index_in(id_column, ids).to_numpy()
    del id_column
    if id_lookup:
        id_lookup = pa.Table.from_batches(id_lookup)
        ids = id_lookup["name"].take(pc.index_in(ids, id_lookup["id"])).combine_chunks()
    for name in list(chunks):
        columns[name] = np.concatenate(
            [part.to_numpy(zero_copy_only=False) for part in chunks.pop(name)]
        )
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return ids, columns


def _composite_keys(blocks: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Pack each block and code into one 64-bit key that sorts by block first."""
    return blocks.astype(np.int64, copy=False) << 32 | codes


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative keys. Sorting in place uses far less memory than ``np.unique``."""
    keys.sort()
    return keys[np.diff(keys, prepend=-1) > 0]


def _serialize_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def _deserialize_arrays(
    columns: dict[str, np.ndarray], n_ids: int
) -> Iterator[np.ndarray]:
    """Build the arrays of a :class:`Block` from its columns and yield them one at a time."""
    own_codes, other_codes, other_blocks, is_hot, other_is_hot, counts, ratings = (
        columns.pop(name)
        for name in (
            "own",
            "other",
            "other_block",
            "busy",
            "other_busy",
            "times",
            "rating",
        )
    )

    def index_neighbors_by_block(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort the masked rows' distinct neighbors by block. Return their blocks and each row's neighbor index."""
        neighbor_blocks, positions = np.full((2, other_codes.max() + 1), -1, np.int32)
        neighbor_blocks[other_codes[mask]] = other_blocks[mask]
        neighbors = np.argsort(neighbor_blocks, kind="stable")[
            np.count_nonzero(neighbor_blocks < 0) :
        ]
        positions[neighbors] = np.arange(len(neighbors), dtype=np.int32)
        return neighbor_blocks[neighbors], positions[other_codes[mask]]

    def build_csr_arrays(
        mask: np.ndarray, row_idx: np.ndarray, n_rows: int, col_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        order = np.argsort(_composite_keys(row_idx, col_idx))
        yield np.append(0, np.cumsum(np.bincount(row_idx, minlength=n_rows)))
        yield col_idx[order]
        order = np.flatnonzero(mask).astype(np.int32)[order]
        del row_idx, col_idx
        yield counts[order]
        yield ratings[order]

    yield np.bincount(own_codes, counts).astype(np.int64)
    yield _sorted_unique(
        _composite_keys(other_blocks[~other_is_hot], own_codes[~other_is_hot])
    )
    hot_neighbor_blocks, hot_neighbor_idx = index_neighbors_by_block(other_is_hot)
    yield hot_neighbor_blocks
    yield _sorted_unique(
        _composite_keys(other_blocks[is_hot], own_codes[is_hot])
    ) & _LOW_BITS
    yield from build_csr_arrays(
        ~is_hot, own_codes[~is_hot], n_ids, index_neighbors_by_block(~is_hot)[1]
    )
    yield from build_csr_arrays(
        other_is_hot,
        hot_neighbor_idx,
        len(hot_neighbor_blocks),
        own_codes[other_is_hot],
    )


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a block's ratings, given as one row each, into a single row.

    A regular id's ratings are stored in its own block, which receives its neighbors' values. The ratings of a hot
    (``busy``) id are stored in its neighbors' blocks instead, each of which sends it one row of partial sums.

    If the ratings use surrogate keys instead of ids, one extra row per key provides the original id in ``name``.
    """
    ids, columns = _read_rows(batches)
    id_list = pa.ListArray.from_arrays([0, len(ids)], ids)
    arrays = list(map(_serialize_array, _deserialize_arrays(columns, len(ids))))
    yield pa.record_batch(
        {"block": columns["block"], "ids": id_list, "arrays": [arrays]}
    )


def _concat_payloads(messages: pa.Table, is_sum: bool) -> np.ndarray:
    """Decode and concatenate the payloads of all messages of one type, ordered by sender."""
    payloads = messages.filter(pc.equal(messages["is_sum"], is_sum)).sort_by("sender")[
        "numbers"
    ]
    return np.concatenate(
        [
            np.zeros(0),
            *(
                byte_unshuffle(decompress(payload), np.dtype(float))
                for payload in payloads
            ),
        ]
    )


class Block:
    """A deserialized output row of :func:`pack`. The ``ids`` column is optional."""

    def __init__(self, packed: pa.Table):
        self.packed = packed
        arrays = [
            np.load(pa.BufferReader(serialized.as_buffer()))
            for serialized in packed["arrays"][0].values
        ]
        self.n_ratings, self.routes, self.borrower_blocks, self.summed = arrays[:4]
        self.own = SparseRatings(*arrays[4:8])
        self.lent = SparseRatings(*arrays[8:])

    def arrange(self, value_table: pa.Table, width: int) -> np.ndarray:
        """Align the table's ``values`` to the block's ``id`` order, filling in zeros for missing ids."""
        values = np.append(
            pc.list_flatten(value_table["values"]).to_numpy(), np.zeros(width)
        ).reshape(-1, width)
        return values[
            pc.index_in(pc.list_flatten(self.packed["ids"]), value_table["id"])
            .fill_null(-1)
            .to_numpy()
        ]

    def receive(self, messages: pa.Table, rule: UpdateRule) -> np.ndarray:
        """Compute the values of the block's ids from incoming messages."""
        values = rule.values(
            self.own, _concat_payloads(messages, False).reshape(-1, rule.width)
        )
        if len(self.summed):
            order = np.argsort(self.summed, kind="stable")
            hot_codes, offsets = np.unique(self.summed[order], return_index=True)
            partial_sums = _concat_payloads(messages, True).reshape(len(order), -1)
            values[hot_codes] = rule.from_sums(
                np.add.reduceat(partial_sums[order], offsets)
            )
        return values

    def send(self, values: np.ndarray, rule: UpdateRule, n_tasks: int) -> pa.Table:
        """Build the messages that the other side's blocks need to apply ``rule``, each with its target ``task``."""
        messages = [
            self._messages(self.routes >> 32, values[self.routes & _LOW_BITS], False)
        ]
        if len(self.borrower_blocks):
            messages.append(
                self._messages(self.borrower_blocks, rule.sums(self.lent, values), True)
            )
        outgoing = pa.concat_tables(messages)
        return outgoing.append_column(
            "task", pa.array(outgoing["block"].to_numpy() % n_tasks)
        )

    def listed(self, values: np.ndarray) -> pa.Table:
        """Return a table with ``id``, ``n_ratings`` and ``values`` for every id."""
        rows = pa.ListArray.from_arrays(
            np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
        )
        return pa.table(
            {
                "id": pc.list_flatten(self.packed["ids"]),
                "n_ratings": self.n_ratings,
                "values": rows,
            }
        )

    def _messages(
        self, receivers: np.ndarray, rows: np.ndarray, is_sum: bool
    ) -> pa.Table:
        blocks, offsets = np.unique(receivers, return_index=True)
        payloads = pa.array(
            [compress(byte_shuffle(part)) for part in np.split(rows, offsets)[1:]],
            pa.binary(),
        )
        senders, sum_flags = (
            pa.repeat(value, len(blocks)) for value in (self.packed["block"][0], is_sum)
        )
        return pa.table(
            {
                "block": blocks.astype(np.int32),
                "sender": senders,
                "is_sum": sum_flags,
                "numbers": payloads,
            }
        )
